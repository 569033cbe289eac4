"""Set comparisons of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; NULLs compare equal (``EXCEPT``)."""
    return a.subtract(b.select(*a.columns))


def symmetric_diff(a: DataFrame, b: DataFrame, names: tuple[str, str] = ("a", "b"), side: str = "side") -> DataFrame:
    """Rows present on one side only, compared as sets, tagged with ``side``.

    An empty result means both tables hold the same set of rows.
    """
    b = b.select(*a.columns)
    only_a = except_distinct(a, b).withColumn(side, F.lit(names[0]))
    only_b = except_distinct(b, a).withColumn(side, F.lit(names[1]))
    out = only_a.unionByName(only_b)
    return out.select(side, *a.columns)
