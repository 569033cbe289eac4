"""Which partner handles each product, and since when (type-2 history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import surrogate_key
from salesledger.operators.incremental import scd2_apply

HISTORY_COLUMNS = ["version_id", "product_name", "partner_name", "updated_on", "valid_from", "valid_to"]


def stage_partners(raw: DataFrame) -> DataFrame:
    """Partner rows with a hash key of (update date, product)."""
    return raw.select(
        surrogate_key(F.date_format("updated_on", "yyyy-MM-dd"), F.col("product_name")).alias("hash_key"),
        "updated_on", "product_name", "partner_name",
    )


def latest_per_product(load: DataFrame) -> DataFrame:
    """Within one load, a product listed twice counts once: greatest
    ``updated_on``, then greatest partner name."""
    best = F.max(F.struct("updated_on", "partner_name"))
    return load.groupBy("product_name").agg(best.alias("b")).select(
        "product_name", F.col("b.partner_name").alias("partner_name"), F.col("b.updated_on").alias("updated_on")
    )


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "product_name string, partner_name string, updated_on date, valid_from date, valid_to date"
    )


def apply_partner_load(history: DataFrame, load: DataFrame) -> DataFrame:
    """History after one partner load (see :func:`scd2_apply`)."""
    return scd2_apply(history, latest_per_product(load), "product_name", "updated_on", ["partner_name"])


def with_version_id(history: DataFrame) -> DataFrame:
    """Add a text id unique per version (hash of product and start)."""
    return history.select(
        surrogate_key("product_name", "valid_from").alias("version_id"),
        "product_name", "partner_name", "updated_on", "valid_from", "valid_to",
    )


def partner_history_closed_form(staged_with_loads: DataFrame) -> DataFrame:
    """The history after replaying every load, in one pass.

    A row opens a version exactly when its ``updated_on`` is later than every
    ``updated_on`` of earlier loads for its product (the open version always
    carries the greatest date seen so far). Equal to replaying
    :func:`apply_partner_load` load by load. Nothing is later than a first
    version without a date, so that one stays.
    """
    per_load = staged_with_loads.groupBy("_added_on", "product_name").agg(
        F.max(F.struct("updated_on", "partner_name")).alias("b")
    ).select("_added_on", "product_name", F.col("b.updated_on").alias("updated_on"), F.col("b.partner_name").alias("partner_name"))
    loads = Window.partitionBy("product_name").orderBy("_added_on")
    opened = per_load.select(
        "*",
        F.row_number().over(loads).alias("nth"),
        F.first("updated_on").over(loads).alias("first_date"),
        F.max("updated_on").over(loads.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"),
    ).where((F.col("nth") == 1) | F.col("first_date").isNotNull() & (F.col("updated_on") > F.col("latest")))
    nxt = Window.partitionBy("product_name").orderBy("updated_on")
    hist = opened.select(
        "product_name", "partner_name", "updated_on",
        F.col("updated_on").alias("valid_from"),
        F.lead("updated_on").over(nxt).alias("valid_to"),
    )
    return with_version_id(hist)
