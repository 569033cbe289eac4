"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

import pytest

from salesledger import jobs
from salesledger.plans import checks_sql as KS
from salesledger.plans import commissions_sql as CS
from salesledger.plans import orders_sql as OS
from salesledger.plans import ratings_sql as RS
from salesledger.plans import reports_sql as QS
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

PAIRS = {
    "stage_order_events": OS.STAGE_ORDER_EVENTS_SQL,
    "stage_placements": OS.STAGE_PLACEMENTS_SQL,
    "stage_ratings": RS.STAGE_RATINGS_SQL,
    "stage_exchange_rates": QS.STAGE_EXCHANGE_RATES_SQL,
    "stage_partners": KS.STAGE_PARTNERS_SQL,
    "dense_audit_ids": KS.DENSE_AUDIT_IDS_SQL,
    "clean_order_events": OS.CLEAN_ORDER_EVENTS_SQL,
    "clean_ratings": RS.CLEAN_RATINGS_SQL,
    "clean_commission_rules": CS.CLEAN_COMMISSION_RULES_SQL,
    "base_commission_rules": CS.BASE_COMMISSION_RULES_SQL,
    "placement_commission_rules": CS.PLACEMENT_COMMISSION_RULES_SQL,
    "bonus_commission_rules": CS.BONUS_COMMISSION_RULES_SQL,
    "test_orders": OS.TEST_ORDERS_SQL,
    "order_lifecycle": OS.ORDER_LIFECYCLE_SQL,
    "monthly_order_counts": OS.MONTHLY_ORDER_COUNTS_SQL,
    "flat_commissions": CS.FLAT_COMMISSIONS_SQL,
    "volume_bonus": CS.VOLUME_BONUS_SQL,
    "enriched_ratings": RS.ENRICHED_RATINGS_SQL,
    "order_commission_mart": CS.ORDER_COMMISSION_MART_SQL,
    "nps_mart": RS.NPS_MART_SQL,
    "commissions_in_currency": QS.COMMISSIONS_IN_CURRENCY_SQL,
    "volume_nps_correlation": QS.VOLUME_NPS_CORRELATION_SQL,
    "order_commission_usd": QS.ORDER_COMMISSION_USD_SQL,
    "commission_rollup": QS.COMMISSION_ROLLUP_SQL,
    "lookback_window": KS.LOOKBACK_WINDOW_SQL,
    "upsert_staged_events": KS.UPSERT_STAGED_EVENTS_SQL,
    "null_check_staged_events": KS.NULL_CHECK_STAGED_EVENTS_SQL,
    "unique_transaction_check": KS.UNIQUE_TRANSACTION_CHECK_SQL,
    "unique_order_status_check": KS.UNIQUE_ORDER_STATUS_CHECK_SQL,
    "accepted_values_check": KS.ACCEPTED_VALUES_CHECK_SQL,
    "empty_bonus_check": KS.EMPTY_BONUS_CHECK_SQL,
    "range_checks": KS.RANGE_CHECKS_SQL,
    "lifecycle_expression_checks": KS.LIFECYCLE_EXPRESSION_CHECKS_SQL,
    "blank_string_check": KS.BLANK_STRING_CHECK_SQL,
    "rule_relationship_check": KS.RULE_RELATIONSHIP_CHECK_SQL,
    "valid_rating_share": KS.VALID_RATING_SHARE_SQL,
    "malformed_transaction_ids": RS.MALFORMED_TRANSACTION_IDS_SQL,
    "latest_status_per_event": KS.LATEST_STATUS_PER_EVENT_SQL,
    "events_per_order": KS.EVENTS_PER_ORDER_SQL,
    "distinct_statuses_per_order": KS.DISTINCT_STATUSES_PER_ORDER_SQL,
    "orders_without_creation": KS.ORDERS_WITHOUT_CREATION_SQL,
    "orphan_references": KS.ORPHAN_REFERENCES_SQL,
    "overlapping_rules": KS.OVERLAPPING_RULES_SQL,
    "late_event_report": KS.LATE_EVENT_REPORT_SQL,
    "missing_rate_months": QS.MISSING_RATE_MONTHS_SQL,
}

ODD_CORE = ["stage_order_events", "clean_ratings", "order_lifecycle", "volume_bonus", "order_commission_mart", "nps_mart",
            "accepted_values_check", "orders_without_creation", "latest_status_per_event"]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name):
    raw = data_dir("sf0.001")
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, raw)), rows_of_sql(duck(raw), PAIRS[name]))


@pytest.mark.parametrize("name", ODD_CORE)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    raw = data_dir("odd")
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, raw)), rows_of_sql(duck(raw), PAIRS[name]))
