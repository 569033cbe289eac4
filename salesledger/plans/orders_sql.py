"""Reference SQL (DuckDB) for the order jobs; see :mod:`salesledger.plans.sql`."""

from salesledger.plans.sql import chain

STAGED_ORDER_EVENTS = """
SELECT _id, _added_on,
       CAST(load_result->>'ORDER_ID' AS BIGINT) AS order_id,
       load_result->>'STATUS_NAME' AS status_name,
       load_result->>'PRODUCT_NAME' AS product_name,
       CAST(load_result->>'CREATION_DATE' AS DATE) AS creation_date,
       CAST(load_result->>'STATUS_CHANGE_DATE' AS DATE) AS status_change_date,
       CASE lower(load_result->>'IS_TEST_ORDER') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_test_order
FROM order_events"""

STAGED_PLACEMENTS = """
SELECT _id, _added_on, CAST(load_result->>'ORDER_ID' AS BIGINT) AS order_id FROM placements"""

CLEAN_ORDER_EVENTS = """
SELECT e._id, e.order_id, e.status_name, e.product_name, e.creation_date, e.status_change_date,
       coalesce(bool_or(e.is_test_order) OVER (PARTITION BY e.order_id), FALSE) AS is_invalid_order,
       EXISTS (SELECT 1 FROM staged_placements p WHERE p.order_id = e.order_id) AS is_placement
FROM staged_events e"""

TEST_ORDERS = """
SELECT order_id, max(status_change_date) AS status_date
FROM clean_events WHERE is_invalid_order GROUP BY order_id"""

ORDER_LIFECYCLE = """
SELECT order_id, product_name, is_placement,
       arg_max(status_name, (status_change_date, CASE status_name WHEN 'CANCELLED' THEN 4 WHEN 'CONFIRMED' THEN 3
                                  WHEN 'IN_PROGRESS' THEN 2 WHEN 'CREATED' THEN 1 ELSE 0 END, status_name)) AS current_status,
       max(creation_date) AS creation_date,
       coalesce(max(status_change_date) FILTER (WHERE status_name = 'IN_PROGRESS'),
                max(status_change_date) FILTER (WHERE status_name = 'CONFIRMED'),
                max(status_change_date) FILTER (WHERE status_name = 'CANCELLED')) AS forwarding_date,
       max(status_change_date) FILTER (WHERE status_name = 'CONFIRMED') AS confirmation_date,
       max(status_change_date) FILTER (WHERE status_name = 'CANCELLED') AS cancellation_date,
       forwarding_date IS NOT NULL AS is_forwarded,
       confirmation_date IS NOT NULL AS is_confirmed,
       cancellation_date IS NOT NULL AS is_cancelled
FROM clean_events WHERE NOT is_invalid_order
GROUP BY order_id, product_name, is_placement"""

MONTHLY_ORDER_COUNTS = """
SELECT order_type, creation_month, product_name, cnt_orders FROM (
  SELECT 'GROSS_ORDER' AS order_type, CAST(date_trunc('month', creation_date) AS DATE) AS creation_month, product_name,
         CAST(count(*) AS BIGINT) AS cnt_orders FROM lifecycle GROUP BY ALL
  UNION ALL
  SELECT 'NET_ORDER', CAST(date_trunc('month', creation_date) AS DATE), product_name,
         CAST(count(*) FILTER (WHERE is_confirmed) AS BIGINT) FROM lifecycle GROUP BY ALL
) WHERE cnt_orders > 0"""

ORDER_STEPS = [
    ("staged_events", STAGED_ORDER_EVENTS),
    ("staged_placements", STAGED_PLACEMENTS),
    ("clean_events", CLEAN_ORDER_EVENTS),
    ("lifecycle", ORDER_LIFECYCLE),
]

STAGE_ORDER_EVENTS_SQL = STAGED_ORDER_EVENTS
STAGE_PLACEMENTS_SQL = STAGED_PLACEMENTS
CLEAN_ORDER_EVENTS_SQL = chain("SELECT * FROM clean_events", *ORDER_STEPS[:3])
TEST_ORDERS_SQL = chain(TEST_ORDERS, *ORDER_STEPS[:3])
ORDER_LIFECYCLE_SQL = chain("SELECT * FROM lifecycle", *ORDER_STEPS)
MONTHLY_ORDER_COUNTS_SQL = chain(MONTHLY_ORDER_COUNTS, *ORDER_STEPS)
