"""Writing tables and reading them back.

Jobs write each built table as Parquet into a run folder and continue from
the written copy, which cuts the lineage: a lost executor recomputes from
the stored table, not from the raw files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def is_complete(spark, path: str) -> bool:
    """True when ``path`` holds a table whose write finished (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions as field metadata (stored with Parquet)."""
    for name, text in comments.items():
        df = df.withMetadata(name, {"comment": text})
    return df


def empty_like(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)


def add_audit_columns(df: DataFrame, order_by: list[str], last_id: int, loaded_at) -> DataFrame:
    """Add ``_id`` numbering the rows ``last_id + 1, last_id + 2, ...`` in
    ``order_by`` order (continuing an earlier load's ids without gaps) and
    ``_added_on`` = ``loaded_at``. Numbering is range-partitioned, never a
    single-task global sort."""
    from pyspark.sql import functions as F

    from salesledger.functions.dates import wall_time
    from salesledger.operators.windows import number_rows

    numbered = number_rows(df, [], order_by, "__n")
    return numbered.select(
        (F.col("__n") + F.lit(last_id)).cast("bigint").alias("_id"),
        wall_time(loaded_at).alias("_added_on"),
        *[c for c in df.columns],
    )
