"""Column statistics of a table, stored next to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def column_statistics(df: DataFrame) -> DataFrame:
    """One row per column: row_count, null_count, distinct_count (non-NULL),
    min_value and max_value as text (NULL when the column is all NULL).

    The table is read once and grouped by every column on its own; all
    statistics come from these groups. Minimum and maximum use the column's own
    ordering (text by code point, false before true) and are only then turned
    into text. Whole numbers are grouped by 64 neighbours, with one bit for each
    that occurs: ids mostly follow one another, and a group for every id would
    hold the whole column in memory.
    """
    whole = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    keys = [(F.shiftright(c, 6) if c in whole else F.col(c)).alias(f"{c}__key") for c in df.columns]
    sets = [[F.col(f"{c}__key")] for c in df.columns]
    per_group = [F.count(F.lit(1)).alias("__n"), F.grouping(f"{df.columns[0]}__key").alias("__other")]
    for c in whole:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(c, F.lit(64)).cast("int"))
        per_group += [F.bit_or(bit).alias(f"{c}__bits"), F.min(c).alias(f"{c}__low"), F.max(c).alias(f"{c}__high")]
    groups = df.select(*keys, *whole).groupingSets(sets, *[s[0] for s in sets]).agg(*per_group)

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    aggs = [total(F.col("__other") == 0, F.col("__n")).alias("__rows")]
    for f in df.schema.fields:
        key = F.col(f"{f.name}__key")
        low, high = (F.col(f"{f.name}__low"), F.col(f"{f.name}__high")) if f.name in whole else (key, key)
        aggs += [
            total(key.isNotNull(), F.col("__n")).alias(f"{f.name}__nn"),
            (total(key.isNotNull(), F.bit_count(f"{f.name}__bits")) if f.name in whole else F.count(key)).alias(f"{f.name}__nd"),
            _as_text(F.min(low), f.dataType).alias(f"{f.name}__min"),
            _as_text(F.max(high), f.dataType).alias(f"{f.name}__max"),
        ]
    one = groups.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__rows").alias("row_count"),
                (F.col("__rows") - F.col(f"{f.name}__nn")).alias("null_count"),
                F.col(f"{f.name}__nd").cast("bigint").alias("distinct_count"),
                F.col(f"{f.name}__min").alias("min_value"),
                F.col(f"{f.name}__max").alias("max_value"),
            )
            for f in df.schema.fields
        ]
    )
    return one.select(F.explode(rows).alias("s")).select("s.*")
