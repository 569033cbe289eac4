"""The raw tables of the warehouse, read with explicit schemas.

Raw document tables keep each record as one JSON text (``load_result``) next
to an audit id and load time; typed raw tables carry their fields directly.
Seeds are small curated mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_AUDIT = [T.StructField("_id", T.LongType()), T.StructField("_added_on", T.TimestampNTZType())]
_DOC = T.StructType(_AUDIT + [T.StructField("load_result", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "order_events": _DOC,
    "placements": _DOC,
    "commission_rules": _DOC,
    "exchange_rates": _DOC,
    "ratings": T.StructType(
        _AUDIT
        + [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("rating_date", T.DateType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("tool", T.StringType()),
        ]
    ),
    "rating_exceptions": T.StructType([T.StructField("order_id", T.LongType())]),
    "partners": T.StructType(
        _AUDIT
        + [
            T.StructField("product_name", T.StringType()),
            T.StructField("partner_name", T.StringType()),
            T.StructField("updated_on", T.DateType()),
        ]
    ),
    "product_hierarchy": T.StructType(
        [
            T.StructField("product_group", T.StringType()),
            T.StructField("product_type", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("valid_to", T.DateType()),
        ]
    ),
    "rule_product_map": T.StructType(
        [T.StructField("provision_rules_product_name", T.StringType()), T.StructField("product_name", T.StringType())]
    ),
    "product_abbreviations": T.StructType(
        [T.StructField("product_abbreviation", T.StringType()), T.StructField("product_name", T.StringType())]
    ),
}


SCHEMAS["phone_ratings"] = SCHEMAS["ratings"]

#: Raw tables whose rows carry per-row parsing work worth spreading over all cores.
WIDE_WORK_TABLES = ("order_events", "placements", "ratings")


def read_raw(spark: SparkSession, raw_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``raw_dir/name.parquet`` with its declared schema.

    A large raw table normally arrives in many splits. When one arrives in
    fewer splits than the session has cores (a few big row groups), it is
    hash-partitioned on its audit id so parsing runs on every core; the
    repartition is skipped whenever the scan is already wide enough.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    if spread and name in WIDE_WORK_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, "_id")
    return df


class Raw:
    """Lazy access to the raw tables under one folder: ``Raw(spark, dir).order_events``.

    ``spread=False`` reads tables as stored, for jobs that filter one load
    out of a raw table (the filter is pushed into the scan instead).
    """

    def __init__(self, spark: SparkSession, raw_dir: str, spread: bool = True):
        self.spark = spark
        self.dir = raw_dir
        self.spread = spread

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_raw(self.spark, self.dir, name, self.spread)
        raise AttributeError(name)
