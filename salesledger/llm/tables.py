"""Shared steps of the corpus operators: stored tables and whole-row payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.session import checkpoint_root

#: Bytes of a row group in stored tables. Tasks hold a column of a whole group when they write or read it.
ROW_GROUP = 8 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from the stored rows, also after an executor is
    lost, and values that depend on how rows were dealt out (row numbers)
    stay as written.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column called ``name``, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that added columns can't clash with them."""
    return F.struct(*[column(c) for c in docs.columns])


def unpacked(df: DataFrame, row: str) -> DataFrame:
    """The columns that :func:`packed_row` put into ``row``, alone."""
    return df.select(f"{row}.*")


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())
