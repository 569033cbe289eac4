"""Reference SQL (DuckDB) for the rating jobs; see :mod:`salesledger.plans.sql`."""

from salesledger.plans.orders_sql import ORDER_STEPS, TEST_ORDERS
from salesledger.plans.sql import chain

STAGED_RATINGS = "SELECT transaction_id, rating_date, rating, tool FROM ratings"

CLEAN_RATINGS = """
SELECT CAST(split_part(r.transaction_id, '-', -1) AS BIGINT) AS order_id,
       a.product_name, r.rating_date, r.rating AS rating_value, upper(r.tool) AS rating_tool,
       coalesce(r.rating BETWEEN 0 AND 10
                AND NOT EXISTS (SELECT 1 FROM rating_exceptions x
                                WHERE x.order_id = CAST(split_part(r.transaction_id, '-', -1) AS BIGINT)), FALSE)
         AS is_valid_rating
FROM staged_ratings r
JOIN product_abbreviations a ON split_part(r.transaction_id, '-', 1) = a.product_abbreviation"""

ENRICHED = """
SELECT c.order_id, c.rating_value, c.rating_tool,
       c.rating_date AS survey_calendar_date,
       CAST(weekofyear(c.rating_date) AS INTEGER) AS survey_calendar_week,
       CAST(month(c.rating_date) AS INTEGER) AS survey_calendar_month,
       CAST(quarter(c.rating_date) AS INTEGER) AS survey_calendar_quarter,
       CAST(year(c.rating_date) AS INTEGER) AS survey_calendar_year,
       dayname(c.rating_date) AS survey_calendar_day_name,
       dayofweek(c.rating_date) IN (0, 6) AS survey_is_weekend,
       h.product_group, h.product_type, h.product_name
FROM clean_ratings c
JOIN product_hierarchy h ON c.product_name = h.product_name AND c.rating_date BETWEEN h.valid_from AND h.valid_to
WHERE c.is_valid_rating
  AND c.rating_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  AND NOT EXISTS (SELECT 1 FROM test_orders t WHERE t.order_id = c.order_id)"""

NPS = """
SELECT survey_calendar_year, survey_calendar_month, product_group, product_type, product_name,
       participants, detractors, indifferents, promotors,
       round(detractors / participants * 100, 2) AS detractors_share,
       round(indifferents / participants * 100, 2) AS indifferents_share,
       round(promotors / participants * 100, 2) AS promotors_share,
       round(round(promotors / participants * 100, 2) - round(detractors / participants * 100, 2), 2) AS net_promotor_score,
       aggregation_level
FROM (
  SELECT survey_calendar_year, survey_calendar_month,
         CASE WHEN grouping(product_group) = 1 THEN 'TOTAL' ELSE product_group END AS product_group,
         CASE WHEN grouping(product_type) = 1 THEN 'TOTAL' ELSE product_type END AS product_type,
         CASE WHEN grouping(product_name) = 1 THEN 'TOTAL' ELSE product_name END AS product_name,
         CAST(count(*) AS BIGINT) AS participants,
         CAST(count(*) FILTER (WHERE rating_value BETWEEN 0 AND 6) AS BIGINT) AS detractors,
         CAST(count(*) FILTER (WHERE rating_value BETWEEN 7 AND 8) AS BIGINT) AS indifferents,
         CAST(count(*) FILTER (WHERE rating_value BETWEEN 9 AND 10) AS BIGINT) AS promotors,
         CASE grouping(product_group) + grouping(product_type) + grouping(product_name)
              WHEN 3 THEN 'TOTAL' WHEN 2 THEN 'PRODUCT_GROUP' WHEN 1 THEN 'PRODUCT_TYPE' ELSE 'PRODUCT_NAME' END
           AS aggregation_level
  FROM enriched
  GROUP BY GROUPING SETS ((survey_calendar_year, survey_calendar_month),
                          (survey_calendar_year, survey_calendar_month, product_group),
                          (survey_calendar_year, survey_calendar_month, product_group, product_type),
                          (survey_calendar_year, survey_calendar_month, product_group, product_type, product_name))
)"""

RATING_STEPS = [("staged_ratings", STAGED_RATINGS), ("clean_ratings", CLEAN_RATINGS)]
NPS_STEPS = ORDER_STEPS[:3] + [("test_orders", TEST_ORDERS)] + RATING_STEPS + [("enriched", ENRICHED), ("nps", NPS)]

STAGE_RATINGS_SQL = STAGED_RATINGS
CLEAN_RATINGS_SQL = chain("SELECT * FROM clean_ratings", *RATING_STEPS)
ENRICHED_RATINGS_SQL = chain("SELECT * FROM enriched", *NPS_STEPS[:-1])
NPS_MART_SQL = chain("SELECT * FROM nps", *NPS_STEPS)
MALFORMED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS n FROM ratings
WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '[A-Za-z]+-[0-9]+')
GROUP BY transaction_id"""
