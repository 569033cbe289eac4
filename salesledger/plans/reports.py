"""Reports over the marts: currency totals, correlation, per-order USD,
hierarchy roll-up, partner statements and a daily pivot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import month_start
from salesledger.operators.aggregates import guarded_correlation, hierarchy_rollup
from salesledger.operators.joins import asof_join_forward, validity_join
from salesledger.plans.ratings import HIERARCHY_LEVELS, LEVEL_NAMES

#: Orders created before this day enter the currency report.
CURRENCY_CUTOFF = dt.date(2023, 12, 1)
#: Product group of the volume / score correlation.
CORRELATION_GROUP = "WEB_PRESENCE"


def gross_total() -> F.Column:
    """Gross base + placement + bonus; NULL (so ignored by sums) without a gross base."""
    return F.col("gross_base_provision") + F.col("gross_placement_provision") + F.col("gross_proportional_provision")


def net_total() -> F.Column:
    return F.col("net_base_provision") + F.col("net_placement_provision") + F.col("net_proportional_provision")


def commissions_in_currency(mart: DataFrame, rates: DataFrame, cutoff: dt.date = CURRENCY_CUTOFF) -> DataFrame:
    """Monthly gross and net totals in EUR and USD for orders created before
    ``cutoff``. Each month takes the first quote on or after its first day
    (normally that month's closing rate); months without one are dropped.
    Rounding to whole units happens after converting."""
    monthly = (
        mart.where(F.col("creation_date") < F.lit(cutoff))
        .groupBy(month_start("creation_date").alias("creation_month"))
        .agg(F.sum(gross_total()).alias("gross"), F.sum(net_total()).alias("net"))
    )
    r = rates.where(F.col("exchange_rate").isNotNull()).select("_id", "valid_from", "exchange_rate")
    j = asof_join_forward(monthly, r, "creation_month", "valid_from", ["exchange_rate"], tiebreak="_id")
    return j.select(
        "creation_month",
        "exchange_rate",
        F.round("gross", 0).alias("gross_provision_in_eur"),
        F.round("net", 0).alias("net_provision_in_eur"),
        F.round(F.col("gross") * F.col("exchange_rate"), 0).alias("gross_provision_in_usd"),
        F.round(F.col("net") * F.col("exchange_rate"), 0).alias("net_provision_in_usd"),
    ).orderBy("creation_month")


def volume_nps_correlation(mart: DataFrame, nps: DataFrame, group: str = CORRELATION_GROUP) -> DataFrame:
    """Pearson correlation of a product group's monthly order count with its
    monthly score, over months having both; NULL with fewer than two such
    months or zero variance."""
    counts = (
        mart.where(F.col("product_group") == group)
        .groupBy(month_start("creation_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("double").alias("orders"))
    )
    scores = nps.where((F.col("aggregation_level") == "PRODUCT_GROUP") & (F.col("product_group") == group)).select(
        F.make_date("survey_calendar_year", "survey_calendar_month", F.lit(1)).alias("month"),
        F.col("net_promotor_score").alias("score"),
    )
    pairs = counts.join(scores, "month", "inner").where(F.col("orders").isNotNull() & F.col("score").isNotNull())
    return pairs.agg(guarded_correlation("orders", "score", "_corr"))


def order_commission_usd(mart: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order's net commission in USD at the first quote on or after its creation date."""
    m = mart.select("order_id", "product_name", "creation_date", net_total().alias("net_provision_eur"))
    r = rates.where(F.col("exchange_rate").isNotNull()).select("_id", F.col("valid_from").alias("rate_date"), "exchange_rate")
    j = asof_join_forward(m, r, "creation_date", "rate_date", ["rate_date", "exchange_rate"], tiebreak="_id")
    return j.select(
        "order_id", "product_name", "creation_date", "rate_date", "exchange_rate", "net_provision_eur",
        (F.col("net_provision_eur") * F.col("exchange_rate")).alias("net_provision_usd"),
    )


def commission_rollup(mart: DataFrame) -> DataFrame:
    """Commission totals per creation month at total, group, type and product level."""
    m = mart.withColumn("creation_month", month_start("creation_date"))
    out = hierarchy_rollup(
        m,
        fixed=["creation_month"],
        levels=list(HIERARCHY_LEVELS),
        level_names=list(LEVEL_NAMES),
        aggs=[
            F.count(F.lit(1)).alias("orders"),
            F.sum(gross_total()).alias("gross_total"),
            F.sum(net_total()).alias("net_total"),
        ],
    )
    return out.select(
        "creation_month", "aggregation_level", "product_group", "product_type", "product_name",
        F.col("orders").cast("bigint"), F.col("gross_total").cast("double"), F.col("net_total").cast("double"),
    )


def partner_commissions(mart: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly statement per partner: each order goes to the partner handling
    its product on the creation date (half-open versions, so a changeover day
    goes to the new partner); orders without one are under NULL."""
    h = history.select("product_name", "valid_from", "valid_to", "partner_name")
    j = validity_join(mart, h, ["product_name"], "creation_date", "valid_from", "valid_to", "left", half_open=True)
    return j.groupBy("partner_name", month_start("creation_date").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(gross_total()).cast("double").alias("gross_total"),
        F.sum(net_total()).cast("double").alias("net_total"),
    )


def daily_orders_wide(mart: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A row per day from ``start`` to ``end`` and a column per product with
    its order count; days without orders of a product hold NULL."""
    spark = mart.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    counts = (
        mart.where(F.col("creation_date").between(F.lit(start), F.lit(end)) & F.col("product_name").isNotNull())
        .groupBy(F.col("creation_date").alias("calendar_date"), "product_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    wide = counts.groupBy("calendar_date").pivot("product_name").agg(F.first("n"))
    return days.join(wide, "calendar_date", "left").orderBy("calendar_date")
