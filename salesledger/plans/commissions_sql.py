"""Reference SQL (DuckDB) for the commission jobs; see :mod:`salesledger.plans.sql`."""

from salesledger.plans.orders_sql import MONTHLY_ORDER_COUNTS, ORDER_STEPS
from salesledger.plans.sql import chain

STAGED_RULES = """
SELECT _id,
       md5(concat_ws('-', load_result->>'productName', load_result->>'start', load_result->>'end')) AS _check_sum,
       load_result->>'productName' AS product_name,
       CAST(load_result->>'start' AS DATE) AS start_date,
       CAST(load_result->>'end' AS DATE) AS end_date,
       TRY_CAST(load_result->'provision'->>'baseProvision' AS DOUBLE) AS base_provision,
       TRY_CAST(load_result->'provision'->>'placementProvision' AS DOUBLE) AS placement_provision,
       CAST(load_result->'provision'->'proportionalProvision' AS VARCHAR) AS proportional_provision
FROM commission_rules"""

CLEAN_RULES = """
SELECT r._check_sum, m.product_name, r.start_date, r.end_date,
       r.base_provision AS base_provision_value,
       r.placement_provision AS placement_provision_value,
       CASE WHEN regexp_full_match(trim(proportional_provision->>'target'), '[+-]?[0-9]+')
            THEN CAST(trim(proportional_provision->>'target') AS BIGINT) END AS proportional_provision_target_value,
       proportional_provision->>'unit' AS proportional_provision_target_unit,
       TRY_CAST(proportional_provision->>'value' AS DOUBLE) AS proportional_provision_value
FROM (SELECT * FROM staged_rules QUALIFY row_number() OVER (PARTITION BY _check_sum ORDER BY _id) = 1) r
JOIN rule_product_map m ON r.product_name = m.provision_rules_product_name"""

FLAT = """
SELECT l.order_id,
       b.base_provision_value AS gross_base_provision,
       CASE WHEN l.is_confirmed THEN b.base_provision_value ELSE 0 END AS net_base_provision,
       coalesce(CASE WHEN l.is_placement THEN p.placement_provision_value END, 0) AS gross_placement_provision,
       CASE WHEN l.is_confirmed THEN coalesce(CASE WHEN l.is_placement THEN p.placement_provision_value END, 0) ELSE 0 END
         AS net_placement_provision
FROM lifecycle l
JOIN clean_rules b ON l.product_name = b.product_name AND l.creation_date BETWEEN b.start_date AND b.end_date
LEFT JOIN (SELECT * FROM clean_rules WHERE placement_provision_value IS NOT NULL) p
  ON l.product_name = p.product_name AND l.creation_date BETWEEN p.start_date AND p.end_date"""

BONUS = """
SELECT o.order_id,
       CASE WHEN o.gross_rank > r.proportional_provision_target_value THEN r.proportional_provision_value ELSE 0 END
         AS gross_proportional_provision,
       CASE WHEN o.is_confirmed AND coalesce(n.cnt_orders, 0) > r.proportional_provision_target_value
                 AND o.net_rank > r.proportional_provision_target_value
            THEN r.proportional_provision_value ELSE 0 END AS net_proportional_provision
FROM (SELECT *, CAST(date_trunc('month', creation_date) AS DATE) AS creation_month,
             row_number() OVER (PARTITION BY product_name, date_trunc('month', creation_date)
                                ORDER BY creation_date, order_id) AS gross_rank,
             CASE WHEN is_confirmed THEN row_number() OVER (PARTITION BY product_name, date_trunc('month', creation_date), is_confirmed
                                ORDER BY creation_date, order_id) END AS net_rank
      FROM lifecycle) o
JOIN monthly_counts g ON g.order_type = 'GROSS_ORDER' AND g.product_name = o.product_name AND g.creation_month = o.creation_month
LEFT JOIN monthly_counts n ON n.order_type = 'NET_ORDER' AND n.product_name = o.product_name AND n.creation_month = o.creation_month
JOIN (SELECT * FROM clean_rules WHERE proportional_provision_target_value IS NOT NULL) r
  ON r.product_name = o.product_name AND o.creation_month BETWEEN r.start_date AND r.end_date
 AND g.cnt_orders > r.proportional_provision_target_value"""

MART = """
SELECT l.order_id, l.product_name, h.product_type, h.product_group, l.is_placement, l.current_status,
       l.creation_date, l.forwarding_date, l.confirmation_date, l.cancellation_date,
       l.is_forwarded, l.is_confirmed, l.is_cancelled,
       f.gross_base_provision,
       coalesce(f.net_base_provision, 0) AS net_base_provision,
       coalesce(f.gross_placement_provision, 0) AS gross_placement_provision,
       coalesce(f.net_placement_provision, 0) AS net_placement_provision,
       coalesce(v.gross_proportional_provision, 0) AS gross_proportional_provision,
       coalesce(v.net_proportional_provision, 0) AS net_proportional_provision
FROM lifecycle l
LEFT JOIN product_hierarchy h ON l.product_name = h.product_name AND l.creation_date BETWEEN h.valid_from AND h.valid_to
LEFT JOIN flat f ON f.order_id = l.order_id
LEFT JOIN bonus v ON v.order_id = l.order_id"""

RULE_STEPS = [("staged_rules", STAGED_RULES), ("clean_rules", CLEAN_RULES)]
MART_STEPS = ORDER_STEPS + RULE_STEPS + [
    ("monthly_counts", MONTHLY_ORDER_COUNTS),
    ("flat", FLAT),
    ("bonus", BONUS),
    ("mart", MART),
]

STAGE_COMMISSION_RULES_SQL = STAGED_RULES
CLEAN_COMMISSION_RULES_SQL = chain("SELECT * FROM clean_rules", *RULE_STEPS)
BASE_COMMISSION_RULES_SQL = chain(
    "SELECT _check_sum, product_name, start_date, end_date, base_provision_value FROM clean_rules", *RULE_STEPS
)
PLACEMENT_COMMISSION_RULES_SQL = chain(
    "SELECT _check_sum, product_name, start_date, end_date, placement_provision_value FROM clean_rules "
    "WHERE placement_provision_value IS NOT NULL",
    *RULE_STEPS,
)
BONUS_COMMISSION_RULES_SQL = chain(
    "SELECT _check_sum, product_name, start_date, end_date, proportional_provision_target_value, "
    "proportional_provision_target_unit, proportional_provision_value FROM clean_rules "
    "WHERE proportional_provision_target_value IS NOT NULL",
    *RULE_STEPS,
)
FLAT_COMMISSIONS_SQL = chain("SELECT * FROM flat", *MART_STEPS[:-2])
VOLUME_BONUS_SQL = chain("SELECT * FROM bonus", *MART_STEPS[:-1])
ORDER_COMMISSION_MART_SQL = chain("SELECT * FROM mart", *MART_STEPS)
