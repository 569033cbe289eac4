"""Aggregates: milestone dates, hierarchy roll-ups and a guarded correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def milestone_date(status: Column | str, date: Column | str, milestone: str) -> Column:
    """Latest ``date`` among rows whose status equals ``milestone`` exactly."""
    s = F.col(status) if isinstance(status, str) else status
    d = F.col(date) if isinstance(date, str) else date
    return F.max(F.when(s == milestone, d))


def hierarchy_rollup(
    df: DataFrame,
    fixed: Sequence[str],
    levels: Sequence[str],
    level_names: Sequence[str],
    aggs: Sequence[Column],
    label: str = "TOTAL",
    level_col: str = "aggregation_level",
    total_name: str = "TOTAL",
) -> DataFrame:
    """Aggregate at every prefix of a hierarchy in one pass.

    ``fixed`` columns (such as year and month) are always grouped. For each
    prefix of ``levels`` (none, first, first two, ...) the rolled-up columns
    hold ``label``, while a NULL in a grouped column stays NULL and forms its
    own group (the label comes from ``grouping()``, not from ``coalesce``).
    ``level_col`` names the level: ``total_name`` for the empty prefix, else
    ``level_names[i]`` for the prefix ending at ``levels[i]``.
    """
    sets = [[F.col(c) for c in list(fixed) + list(levels[:i])] for i in range(len(levels) + 1)]
    grouped = df.groupingSets(sets, *[F.col(c) for c in list(fixed) + list(levels)]).agg(
        *aggs, *[F.grouping(c).alias(f"__g_{c}") for c in levels]
    )
    depth = sum(1 - F.col(f"__g_{c}") for c in levels) if levels else F.lit(0)
    level = F.when(depth == 0, F.lit(total_name))
    for i, name in enumerate(level_names):
        level = level.when(depth == i + 1, F.lit(name))
    out = grouped.withColumn(level_col, level)
    for c in levels:
        out = out.withColumn(c, F.when(F.col(f"__g_{c}") == 1, F.lit(label)).otherwise(F.col(c)))
    return out.drop(*[f"__g_{c}" for c in levels])


def guarded_correlation(x: str, y: str, alias: str = "_corr") -> Column:
    """Pearson correlation of ``x`` and ``y``; NULL with fewer than two pairs
    or when either side has zero variance (instead of an error or NaN).
    Callers drop rows where either value is NULL first."""
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(den > 0, F.try_divide(F.covar_samp(x, y), den)).cast("double").alias(alias)
