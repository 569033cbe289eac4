"""Reference SQL (DuckDB) for the reports; see :mod:`salesledger.plans.sql`."""

from salesledger.plans.commissions_sql import MART_STEPS
from salesledger.plans.ratings_sql import NPS_STEPS
from salesledger.plans.sql import chain

STAGED_RATES = """
SELECT _id, CAST(load_result->>'date' AS DATE) AS valid_from, CAST(load_result->>'date' AS DATE) AS valid_to,
       TRY_CAST(load_result->'rates'->>'USD' AS DOUBLE) AS exchange_rate
FROM exchange_rates"""

CURRENCY = """
SELECT creation_month, exchange_rate,
       round(gross, 0) AS gross_provision_in_eur, round(net, 0) AS net_provision_in_eur,
       round(gross * exchange_rate, 0) AS gross_provision_in_usd, round(net * exchange_rate, 0) AS net_provision_in_usd
FROM (
  SELECT m.*, (SELECT arg_min(exchange_rate, (valid_from, _id)) FROM rates r
                WHERE r.exchange_rate IS NOT NULL AND r.valid_from >= m.creation_month) AS exchange_rate
  FROM (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS creation_month,
               sum(gross_base_provision + gross_placement_provision + gross_proportional_provision) AS gross,
               sum(net_base_provision + net_placement_provision + net_proportional_provision) AS net
        FROM mart WHERE creation_date < DATE '2023-12-01' GROUP BY 1) m
)
WHERE exchange_rate IS NOT NULL
ORDER BY creation_month"""

USD = """
SELECT order_id, product_name, creation_date, rate_date, exchange_rate, net_provision_eur,
       net_provision_eur * exchange_rate AS net_provision_usd
FROM (
  SELECT m.order_id, m.product_name, m.creation_date,
         (SELECT arg_min(valid_from, (valid_from, _id)) FROM rates r
           WHERE r.exchange_rate IS NOT NULL AND r.valid_from >= m.creation_date) AS rate_date,
         (SELECT arg_min(exchange_rate, (valid_from, _id)) FROM rates r
           WHERE r.exchange_rate IS NOT NULL AND r.valid_from >= m.creation_date) AS exchange_rate,
         m.net_base_provision + m.net_placement_provision + m.net_proportional_provision AS net_provision_eur
  FROM mart m)
WHERE rate_date IS NOT NULL"""

ROLLUP = """
SELECT creation_month,
       CASE grouping(product_group) + grouping(product_type) + grouping(product_name)
            WHEN 3 THEN 'TOTAL' WHEN 2 THEN 'PRODUCT_GROUP' WHEN 1 THEN 'PRODUCT_TYPE' ELSE 'PRODUCT_NAME' END
         AS aggregation_level,
       CASE WHEN grouping(product_group) = 1 THEN 'TOTAL' ELSE product_group END AS product_group,
       CASE WHEN grouping(product_type) = 1 THEN 'TOTAL' ELSE product_type END AS product_type,
       CASE WHEN grouping(product_name) = 1 THEN 'TOTAL' ELSE product_name END AS product_name,
       CAST(count(*) AS BIGINT) AS orders,
       sum(gross_base_provision + gross_placement_provision + gross_proportional_provision) AS gross_total,
       sum(net_base_provision + net_placement_provision + net_proportional_provision) AS net_total
FROM (SELECT *, CAST(date_trunc('month', creation_date) AS DATE) AS creation_month FROM mart)
GROUP BY GROUPING SETS ((creation_month), (creation_month, product_group),
                        (creation_month, product_group, product_type),
                        (creation_month, product_group, product_type, product_name))"""

CORRELATION = """
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(n) > 0 AND stddev_samp(s) > 0 THEN corr(n, s) END AS _corr
FROM (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS m, CAST(count(*) AS DOUBLE) AS n
      FROM mart WHERE product_group = 'WEB_PRESENCE' GROUP BY 1) c
JOIN (SELECT make_date(survey_calendar_year, survey_calendar_month, 1) AS m, net_promotor_score AS s
      FROM nps WHERE aggregation_level = 'PRODUCT_GROUP' AND product_group = 'WEB_PRESENCE') x USING (m)
WHERE s IS NOT NULL"""

_REPORT_STEPS = MART_STEPS + [("rates", STAGED_RATES)]

STAGE_EXCHANGE_RATES_SQL = STAGED_RATES
COMMISSIONS_IN_CURRENCY_SQL = chain(CURRENCY, *_REPORT_STEPS)
ORDER_COMMISSION_USD_SQL = chain(USD, *_REPORT_STEPS)
COMMISSION_ROLLUP_SQL = chain(ROLLUP, *MART_STEPS)
VOLUME_NPS_CORRELATION_SQL = chain(
    CORRELATION, *MART_STEPS, *[s for s in NPS_STEPS if s[0] not in dict(MART_STEPS)]
)

MISSING_RATE_MONTHS_SQL = """
WITH r AS (
  SELECT CAST(load_result->>'date' AS DATE) AS d, TRY_CAST(load_result->'rates'->>'USD' AS DOUBLE) AS x FROM exchange_rates
), span AS (SELECT min(d) AS lo, max(d) AS hi FROM r),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM span, range(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
)
SELECT month_end FROM months
WHERE month_end NOT IN (SELECT last_day(d) FROM r WHERE x IS NOT NULL AND d IS NOT NULL)
ORDER BY month_end"""
