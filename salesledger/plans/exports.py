"""Exports for downstream users: the order mart as CSV, rates as JSON
documents, and order events packed back into raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.plans.orders import EVENT_KEYS, STAGED_EVENT_COLUMNS
from salesledger.sources.text import as_text, export_csv, pack_json, read_csv_text


def pack_order_events(staged: DataFrame) -> DataFrame:
    """(_id, load_result): each staged event packed back into a raw document
    with upper-case keys and text values (NULL kept as JSON null)."""
    keys = dict(zip(EVENT_KEYS, STAGED_EVENT_COLUMNS[2:]))
    return pack_json(staged, keys, keep=["_id"])


def export_order_mart_csv(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Write the mart as CSV with a header (replacing an earlier export) and
    return the files read back as text."""
    export_csv(as_text(mart), path)
    return read_csv_text(spark, path, mart.columns)


def rate_documents(rates: DataFrame) -> DataFrame:
    """(_id, document): one JSON rate document per staged rate."""
    doc = F.struct(
        F.lit(1).alias("amount"),
        F.lit("EUR").alias("base"),
        F.date_format("valid_from", "yyyy-MM-dd").alias("date"),
        F.struct(F.col("exchange_rate").alias("USD")).alias("rates"),
    )
    return rates.select("_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def export_rates_json(spark: SparkSession, rates: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per staged rate as JSON lines, then read them
    back. Documents carry no id, so each read-back document is matched to a
    staged rate with the same content (identical documents pair up in order)."""
    docs = rate_documents(rates)
    docs.select(F.col("document").alias("value")).write.mode("overwrite").text(path)
    back = spark.read.text(path).select(F.col("value").alias("document"))
    fields = "amount int, base string, date string, rates struct<USD: double>"

    def keyed(df):
        p = F.from_json("document", fields)
        k = df.withColumn("__k", F.to_json(p))
        return k.withColumn("__n", F.row_number().over(Window.partitionBy("__k").orderBy(F.lit(1))))

    written = keyed(docs).select("_id", "__k", "__n")
    read = keyed(back).select("document", "__k", "__n")
    return written.join(read, ["__k", "__n"]).select("_id", "document")
