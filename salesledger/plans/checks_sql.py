"""Reference SQL (DuckDB) for the checks, per-event analyses and single
incremental steps; see :mod:`salesledger.plans.sql`."""

from salesledger.plans.commissions_sql import RULE_STEPS
from salesledger.plans.orders_sql import ORDER_STEPS, STAGED_ORDER_EVENTS
from salesledger.plans.ratings_sql import RATING_STEPS
from salesledger.plans.sql import chain

_EV = [("staged_events", STAGED_ORDER_EVENTS)]

NULL_CHECK_STAGED_EVENTS_SQL = chain(
    """
SELECT _id, column_name FROM (
  SELECT _id, 'order_id' AS column_name FROM staged_events WHERE order_id IS NULL
  UNION ALL SELECT _id, 'status_name' FROM staged_events WHERE status_name IS NULL
  UNION ALL SELECT _id, 'product_name' FROM staged_events WHERE product_name IS NULL
  UNION ALL SELECT _id, 'creation_date' FROM staged_events WHERE creation_date IS NULL
  UNION ALL SELECT _id, 'status_change_date' FROM staged_events WHERE status_change_date IS NULL
  UNION ALL SELECT _id, 'is_test_order' FROM staged_events WHERE is_test_order IS NULL)""",
    *_EV,
)

BLANK_STRING_CHECK_SQL = chain(
    """
SELECT _id, 'status_name' AS column_name FROM staged_events WHERE trim(status_name, ' ') = ''
UNION ALL SELECT _id, 'product_name' FROM staged_events WHERE trim(product_name, ' ') = ''""",
    *_EV,
)

UNIQUE_ORDER_STATUS_CHECK_SQL = chain(
    "SELECT order_id, status_name, CAST(count(*) AS BIGINT) AS n FROM staged_events GROUP BY ALL HAVING count(*) > 1",
    *_EV,
)

UNIQUE_TRANSACTION_CHECK_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS n FROM ratings
WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

ACCEPTED_VALUES_CHECK_SQL = chain(
    """
SELECT 'status_accepted' AS check_name, status_name AS value, CAST(count(*) AS BIGINT) AS n FROM staged_events
WHERE status_name NOT IN ('CREATED', 'IN_PROGRESS', 'CONFIRMED', 'CANCELLED') GROUP BY ALL
UNION ALL
SELECT 'tool_accepted', rating_tool, CAST(count(*) AS BIGINT) FROM clean_ratings
WHERE rating_tool NOT IN ('FORMPULSE', 'ASKBIRD') GROUP BY ALL""",
    *_EV, *RATING_STEPS,
)

EMPTY_BONUS_CHECK_SQL = chain(
    """
SELECT _id, product_name FROM staged_rules
WHERE proportional_provision IS NOT NULL AND json_type(proportional_provision) = 'OBJECT'
  AND len(json_keys(proportional_provision)) = 0""",
    *RULE_STEPS[:1],
)

RANGE_CHECKS_SQL = chain(
    """
SELECT 'rating_range' AS check_name, _id FROM ratings WHERE rating < 0 OR rating > 10
UNION ALL SELECT 'creation_not_future', _id FROM staged_events WHERE creation_date > DATE '2025-01-06'
UNION ALL SELECT 'change_not_future', _id FROM staged_events WHERE status_change_date > DATE '2025-01-06'""",
    *_EV,
)

LIFECYCLE_EXPRESSION_CHECKS_SQL = chain(
    """
SELECT 'created_on_creation_date' AS check_name, _id AS row_id FROM staged_events
WHERE status_name = 'CREATED' AND status_change_date <> creation_date
UNION ALL SELECT 'change_before_creation', _id FROM staged_events WHERE status_change_date < creation_date
UNION ALL SELECT DISTINCT 'confirmed_and_cancelled', order_id FROM lifecycle WHERE is_confirmed AND is_cancelled
UNION ALL SELECT DISTINCT 'forwarding_before_creation', order_id FROM lifecycle WHERE forwarding_date < creation_date
UNION ALL SELECT DISTINCT 'completion_before_forwarding', order_id FROM lifecycle
WHERE confirmation_date < forwarding_date OR cancellation_date < forwarding_date""",
    *ORDER_STEPS,
)

RULE_RELATIONSHIP_CHECK_SQL = chain(
    """
SELECT _id, product_name FROM staged_rules r
WHERE product_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rule_product_map m WHERE m.provision_rules_product_name = r.product_name)""",
    *RULE_STEPS[:1],
)

VALID_RATING_SHARE_SQL = chain(
    """
SELECT * FROM (
  SELECT CAST(count(*) FILTER (WHERE is_valid_rating) AS BIGINT) AS matching, CAST(count(*) AS BIGINT) AS total,
         count(*) FILTER (WHERE is_valid_rating) / count(*) AS share
  FROM clean_ratings)
WHERE total > 0 AND NOT share > 0.99""",
    *RATING_STEPS,
)

_STATUS_RANK = """CASE status_name WHEN 'CANCELLED' THEN 4 WHEN 'CONFIRMED' THEN 3 WHEN 'IN_PROGRESS' THEN 2
                       WHEN 'CREATED' THEN 1 ELSE 0 END"""

LATEST_STATUS_PER_EVENT_SQL = chain(
    f"""
SELECT e._id, e.order_id, l.latest_status FROM staged_events e
LEFT JOIN (SELECT order_id, arg_max(status_name, (status_change_date, {_STATUS_RANK}, status_name)) AS latest_status
           FROM staged_events GROUP BY order_id) l ON e.order_id IS NOT DISTINCT FROM l.order_id""",
    *_EV,
)

EVENTS_PER_ORDER_SQL = chain(
    """
SELECT _id, order_id, count(*) OVER (PARTITION BY order_id) AS order_events, count(*) OVER () AS all_events
FROM staged_events""",
    *_EV,
)

DISTINCT_STATUSES_PER_ORDER_SQL = chain(
    """
SELECT e._id, e.order_id, coalesce(d.n, 0) AS distinct_statuses FROM staged_events e
LEFT JOIN (SELECT order_id, CAST(count(DISTINCT status_name) AS BIGINT) AS n FROM staged_events GROUP BY order_id) d
  ON e.order_id IS NOT DISTINCT FROM d.order_id""",
    *_EV,
)

ORDERS_WITHOUT_CREATION_SQL = chain(
    """
SELECT order_id, coalesce(array_to_string(list_sort(list(DISTINCT status_name) FILTER (WHERE status_name IS NOT NULL)), ','), '') AS statuses
FROM staged_events WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING NOT coalesce(bool_or(status_name = 'CREATED'), FALSE)""",
    *_EV,
)

ORPHAN_REFERENCES_SQL = chain(
    """
SELECT DISTINCT 'placement' AS source, order_id FROM staged_placements p
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged_events e WHERE e.order_id = p.order_id)
UNION
SELECT DISTINCT 'rating', order_id FROM clean_ratings r
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged_events e WHERE e.order_id = r.order_id)""",
    *ORDER_STEPS[:2], *RATING_STEPS,
)

LOOKBACK_WINDOW_SQL = chain(
    """
SELECT b.* FROM staged_events b
WHERE b._added_on = (SELECT max(_added_on) FROM staged_events)
  AND (SELECT max(creation_date) FROM staged_events WHERE _added_on < (SELECT max(_added_on) FROM staged_events)) IS NULL
   OR b._added_on = (SELECT max(_added_on) FROM staged_events)
  AND b.creation_date > (SELECT max(creation_date) - INTERVAL 60 DAY FROM staged_events
                         WHERE _added_on < (SELECT max(_added_on) FROM staged_events))""",
    *_EV,
)

UPSERT_STAGED_EVENTS_SQL = chain(
    """
SELECT t.* FROM staged_events t
WHERE t._added_on < (SELECT max(_added_on) FROM staged_events)
  AND NOT EXISTS (SELECT 1 FROM staged_events b WHERE b._added_on = (SELECT max(_added_on) FROM staged_events)
                  AND b.order_id = t.order_id AND b.status_name = t.status_name)
UNION ALL
SELECT * FROM staged_events WHERE _added_on = (SELECT max(_added_on) FROM staged_events)""",
    *_EV,
)

LATE_EVENT_REPORT_SQL = chain(
    """
SELECT e._id, e.order_id, e.status_name, e.creation_date, e._added_on,
       CAST(date_diff('day', e.creation_date, n.newest) AS INTEGER) AS days_behind
FROM staged_events e
JOIN (SELECT _added_on, max(m) OVER (ORDER BY _added_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM (SELECT _added_on, max(creation_date) AS m FROM staged_events GROUP BY 1)) n USING (_added_on)
WHERE e.creation_date <= n.newest - INTERVAL 60 DAY""",
    *_EV,
)

DENSE_AUDIT_IDS_SQL = """
SELECT _id, _added_on, row_number() OVER (ORDER BY _added_on, _id) AS audit_id FROM order_events"""

OVERLAPPING_RULES_SQL = chain(
    """
SELECT kind, a.product_name, a._check_sum AS check_sum_a, b._check_sum AS check_sum_b,
       CAST(date_diff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS BIGINT) AS overlap_days
FROM (SELECT 'base' AS kind, * FROM clean_rules
      UNION ALL SELECT 'placement', * FROM clean_rules WHERE placement_provision_value IS NOT NULL
      UNION ALL SELECT 'bonus', * FROM clean_rules WHERE proportional_provision_target_value IS NOT NULL) a
JOIN (SELECT 'base' AS kind, * FROM clean_rules
      UNION ALL SELECT 'placement', * FROM clean_rules WHERE placement_provision_value IS NOT NULL
      UNION ALL SELECT 'bonus', * FROM clean_rules WHERE proportional_provision_target_value IS NOT NULL) b
  USING (kind)
WHERE a.product_name = b.product_name AND a._check_sum < b._check_sum
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date""",
    *RULE_STEPS,
)

STAGE_PARTNERS_SQL = """
SELECT md5(concat_ws('-', coalesce(strftime(updated_on, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_'),
                          coalesce(product_name, '_dbt_utils_surrogate_key_null_'))) AS hash_key,
       updated_on, product_name, partner_name
FROM partners"""

PACK_ORDER_EVENTS_JSON_SQL = chain(
    """
SELECT _id, CAST(json_object('ORDER_ID', CAST(order_id AS VARCHAR), 'STATUS_NAME', status_name,
                   'PRODUCT_NAME', product_name, 'CREATION_DATE', strftime(creation_date, '%Y-%m-%d'),
                   'STATUS_CHANGE_DATE', strftime(status_change_date, '%Y-%m-%d'),
                   'IS_TEST_ORDER', CASE WHEN is_test_order THEN 'true' WHEN NOT is_test_order THEN 'false' END) AS VARCHAR)
       AS load_result
FROM staged_events""",
    *_EV,
)
