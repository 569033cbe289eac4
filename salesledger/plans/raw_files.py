"""The weekly load: landed files into the raw tables, only what these don't hold yet.

Each raw table is a :class:`~salesledger.sources.monthly.MonthlyTable` split by load
time. A load is applied as a whole or not at all, and once: its load time names it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions import json_fields
from salesledger.functions.dates import wall_time
from salesledger.operators.incremental import append_new_keys
from salesledger.plans.orders import EVENT_KEYS
from salesledger.session import new_run_dir
from salesledger.sources.monthly import MonthlyTable
from salesledger.sources.raw import SCHEMAS
from salesledger.sources.tables import add_audit_columns, write_table
from salesledger.sources.text import load_typed, pack_json, read_csv_text, read_json_documents

#: Place of a row in the files of its load; kept with the row, to trace it back.
SOURCE = T.StructField("source_id", T.LongType())
RATING_FIELDS = [f for f in SCHEMAS["ratings"].fields if f.name not in ("_id", "_added_on")]


def raw_table(spark: SparkSession, root: str, name: str) -> MonthlyTable:
    """The stored raw table ``name`` under ``root``."""
    return MonthlyTable(spark, f"{root}/{name}", T.StructType([*SCHEMAS[name].fields, SOURCE]), "_added_on")


def landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Rows of comma-separated event files: the keys of an event document and ``source_id``, as text."""
    return read_csv_text(spark, path, [*EVENT_KEYS, SOURCE.name])


def landed_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of JSON array files; a rating that doesn't convert fails the load."""
    fields = [*RATING_FIELDS, SOURCE]
    documents = read_json_documents(spark, path, "array").select(json_fields("document", [f.name for f in fields]).alias("d"))
    return load_typed(documents.select("d.*"), T.StructType(fields))


def _append(table: MonthlyTable, held: DataFrame, landed: DataFrame, keys: list[str], finish, loaded_at: dt.datetime) -> DataFrame:
    """Append the ``landed`` rows whose keys aren't ``held``, and return what this load appended."""
    batch = str(loaded_at)
    last_id = None if table.has_applied(batch) else table.read().agg(F.max("_id")).first()[0]
    if last_id is not None:
        # Stored first, so that numbering sees the same rows each time it reads them.
        new = append_new_keys(held, landed, keys).withColumn(SOURCE.name, F.col(SOURCE.name).cast("long"))
        new = write_table(new, f"{new_run_dir(table.spark, 'landed')}/new")
        table.append(finish(add_audit_columns(new, [SOURCE.name], last_id, loaded_at)), batch)
    return table.read().where(F.col("_added_on") == wall_time(loaded_at))


def load_event_files(table: MonthlyTable, path: str, loaded_at: dt.datetime) -> DataFrame:
    """Append landed events whose order and status don't occur together in a raw document.

    Text matches exactly and a NULL never does. Repeats within the files are all
    appended. Ids go on from the table's greatest, in the order of ``source_id``. A
    table without rows gets nothing: its first load is another job. A load that
    was applied before changes nothing. Returns the rows of this load.
    """
    keys = ["order_id", "status_name"]
    documents = table.read().select(json_fields("load_result", [k.upper() for k in keys]).alias("d"))
    held = documents.select(*[F.col(f"d.{k.upper()}").alias(k) for k in keys])

    def packed(rows: DataFrame) -> DataFrame:
        return pack_json(rows, {k: k.lower() for k in EVENT_KEYS}, keep=["_id", "_added_on", SOURCE.name])

    return _append(table, held, landed_events(table.spark, path), keys, packed, loaded_at)


def load_rating_files(table: MonthlyTable, path: str, loaded_at: dt.datetime) -> DataFrame:
    """Append landed ratings whose transaction id isn't in the table; otherwise as :func:`load_event_files`."""
    return _append(table, table.read(), landed_ratings(table.spark, path), ["transaction_id"], lambda rows: rows, loaded_at)


def update_raw_tables(
    spark: SparkSession, root: str, event_files: str, rating_files: str, loaded_at: dt.datetime
) -> DataFrame:
    """Load both kinds of files; one row per appended row: ``table_name, _id, _added_on, source_id``."""
    loads = {
        "order_events": load_event_files(raw_table(spark, root, "order_events"), event_files, loaded_at),
        "ratings": load_rating_files(raw_table(spark, root, "ratings"), rating_files, loaded_at),
    }
    events, ratings = (df.select(F.lit(name).alias("table_name"), "_id", "_added_on", SOURCE.name) for name, df in loads.items())
    return events.unionByName(ratings)
