"""What the marts and their columns mean. The texts are stored with the tables."""

from __future__ import annotations

MARTS = {
    "order_commission_mart": "One row per valid order with its product hierarchy and the commission it earns.",
    "nps_mart": "Net Promoter Score per survey month, in total and for each product group, type and product.",
}

COLUMNS = {
    "order_commission_mart": {
        "order_id": "Number of the order.",
        "product_name": "Product that was ordered.",
        "product_type": "Type of the product on the creation date.",
        "product_group": "Group of the product on the creation date.",
        "is_placement": "Whether a partner placed the order.",
        "current_status": "Status that the order reached last.",
        "creation_date": "Day on which the order was created.",
        "forwarding_date": "Day on which work on the order began, or on which it was decided.",
        "confirmation_date": "Day on which the order was confirmed.",
        "cancellation_date": "Day on which the order was cancelled.",
        "is_forwarded": "Whether the order has a forwarding date.",
        "is_confirmed": "Whether the order was confirmed.",
        "is_cancelled": "Whether the order was cancelled.",
        "gross_base_provision": "Base commission in EUR, whatever became of the order. Empty if no rule covers it.",
        "net_base_provision": "Base commission in EUR that is paid, as the order was confirmed.",
        "gross_placement_provision": "Extra commission in EUR for a placed order, whatever became of it.",
        "net_placement_provision": "Extra commission in EUR for a placed order that was confirmed.",
        "gross_proportional_provision": "Volume bonus in EUR by the month's count of all orders.",
        "net_proportional_provision": "Volume bonus in EUR by the month's count of confirmed orders.",
    },
    "nps_mart": {
        "survey_calendar_year": "Year of the ratings.",
        "survey_calendar_month": "Month of the ratings, 1 to 12.",
        "product_group": "Product group, or TOTAL where groups are taken together.",
        "product_type": "Product type, or TOTAL where types are taken together.",
        "product_name": "Product, or TOTAL where products are taken together.",
        "participants": "Number of ratings.",
        "detractors": "Number of ratings from 0 to 6.",
        "indifferents": "Number of ratings of 7 or 8.",
        "promotors": "Number of ratings of 9 or 10.",
        "detractors_share": "Detractors in percent of the participants.",
        "indifferents_share": "Indifferents in percent of the participants.",
        "promotors_share": "Promotors in percent of the participants.",
        "net_promotor_score": "Share of promotors minus share of detractors.",
        "aggregation_level": "Level of the row: TOTAL, PRODUCT_GROUP, PRODUCT_TYPE or PRODUCT_NAME.",
    },
}
