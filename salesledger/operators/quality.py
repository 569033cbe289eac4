"""Data-quality checks.

Every check returns the violating rows, so an empty result means the check
passes. A predicate that evaluates to NULL is not a violation. Checks that
look at many columns scan the table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.operators.joins import join_on_key


def _per_column(df: DataFrame, row_id: str, columns: Sequence[str], predicate) -> DataFrame:
    """(row_id, column_name) for every row and column where ``predicate(col)`` is true."""
    names = F.array(*[F.when(predicate(F.col(c)) == F.lit(True), F.lit(c)) for c in columns])
    return (
        df.select(F.col(row_id), F.explode(F.array_compact(names)).alias("column_name"))
    )


def check_not_null(df: DataFrame, row_id: str, columns: Sequence[str]) -> DataFrame:
    """Rows and columns holding NULL, as (row_id, column_name)."""
    return _per_column(df, row_id, columns, lambda c: c.isNull())


def check_not_empty(df: DataFrame, row_id: str, columns: Sequence[str]) -> DataFrame:
    """Rows and columns whose text is empty once surrounding spaces are removed."""
    return _per_column(df, row_id, columns, lambda c: F.trim(c) == "")


def check_unique(df: DataFrame, columns: Sequence[str], out: str = "n", skip_nulls: bool = False) -> DataFrame:
    """Key values held by more than one row, with their row count.

    NULLs group together as one value unless ``skip_nulls`` drops them.
    """
    src = df
    if skip_nulls:
        for c in columns:
            src = src.where(F.col(c).isNotNull())
    return src.groupBy(*columns).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is outside the list (exact match; NULL passes)."""
    return df.where(~F.col(col).isin(*values))


def check_rejected_values(df: DataFrame, col: Column, values: Sequence[str]) -> DataFrame:
    """Rows whose value is in the banned list."""
    return df.where(col.isin(*values))


def check_range(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """Rows outside the inclusive bounds; either bound may be omitted."""
    cond = F.lit(False)
    if low is not None:
        cond = cond | (F.col(col) < F.lit(low))
    if high is not None:
        cond = cond | (F.col(col) > F.lit(high))
    return df.where(cond)


def check_expression(df: DataFrame, predicate: Column, where: Column | None = None) -> DataFrame:
    """Rows (optionally of a subset) for which the invariant is false."""
    src = df.where(where) if where is not None else df
    return src.where(~predicate)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row holds."""
    p = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return join_on_key(child.where(F.col(col).isNotNull()), p, [col], "left_anti")


def check_equal_rowcount(a: DataFrame, b: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """One row with both counts when they differ, none when they are equal."""
    ca = a.agg(F.count(F.lit(1)).alias(a_name))
    cb = b.agg(F.count(F.lit(1)).alias(b_name))
    return ca.crossJoin(cb).where(F.col(a_name) != F.col(b_name))


def check_proportion(df: DataFrame, predicate: Column, threshold: float) -> DataFrame:
    """One row (matching, total, share) when the matching share is not
    strictly above ``threshold``; NULL counts as no match; empty input passes."""
    agg = df.agg(
        F.count_if(predicate == F.lit(True)).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double")))
    return agg.where((F.col("total") > 0) & ~(F.col("share") > F.lit(threshold)))
