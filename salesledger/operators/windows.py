"""Per-key operators that SQL writes as window functions.

Each is planned so that a key holding a large share of all rows does not
end up in a single task: per-key facts are computed with partial (map-side)
aggregation and joined back, and row numbering runs on range-partitioned
data, which splits a hot key across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.joins import BROADCAST_ROW_LIMIT, join_on_key, row_count_at_most


def propagate_flag(df: DataFrame, keys: Sequence[str], flag: str, out: str) -> DataFrame:
    """``out`` is true on every row of a key if ``flag`` is true on any of its
    rows, otherwise false (never NULL). NULL keys form one group."""
    per_key = df.groupBy(*keys).agg(F.bool_or(flag).alias(out))
    joined = join_on_key(df, per_key, keys, "left", null_safe=True)
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the least ``order_by`` (NULLs first).

    Planned as an aggregate (``min_by`` over a struct of the row) so partial
    aggregation keeps a repeated key cheap; there is no window sort.
    """
    cols = df.columns
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    picked = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row")
    )
    return picked.select(*[F.col("__row")[c].alias(c) for c in cols])


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    out: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY partition_by ORDER BY order_by)``
    without putting a partition into one task.

    Rows are range-partitioned on ``partition_by + order_by``, so a large
    group is spread over consecutive tasks (adaptive execution may merge
    small neighbouring ranges, which keeps the order). Each row gets its position in its
    task; a small table of per-task, per-group counts (at most tasks + groups
    rows) gives each task's offset within its group. The sorted input is
    checkpointed so both passes see the same split even if a task is
    recomputed on another executor. Ties in ``order_by`` are numbered in an
    arbitrary but fixed order. NULL group keys form one group.
    """
    spark = df.sparkSession
    from salesledger.session import checkpoint_root

    checkpoint_root(spark)
    keys = list(partition_by) + list(order_by)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    placed = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("__task", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    per_task = placed.groupBy("__task", *partition_by).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    joined = join_on_key(placed, per_task, ["__task", *partition_by], "inner", null_safe=True, broadcast_right=True)
    return joined.withColumn(out, F.col("__pos") - F.col("__first") + F.col("__offset") + 1).drop(
        "__task", "__pos", "__first", "__offset"
    )


def number_against_targets(
    df: DataFrame, keys: Sequence[str], day: str, order_by: Sequence[str], targets: DataFrame, out: str = "row_number",
    among: dict[str, Column] | None = None,
) -> DataFrame:
    """Row numbers by ``day`` and ``order_by`` within ``keys``, good for one question: is it above a ``target`` of the group?

    The number of rows per day answers that for all days but those in which a
    target is reached, so only their rows are sorted and numbered. All rows
    of another day get the day's first number. ``targets`` has the columns
    ``keys`` and ``target``. ``among`` names further numbers found in the same
    passes over ``df``: each counts only the rows that meet its condition, and is NULL for others.
    """
    from salesledger.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    numbers = {out: F.lit(True), **(among or {})}
    before = {name: f"__before_{name}" for name in numbers}
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*keys, day).agg(*[F.count_if(counts).alias(f"__n_{name}") for name, counts in numbers.items()])
    days = days.withColumns({before[name]: F.coalesce(F.sum(f"__n_{name}").over(earlier), F.lit(0)) for name in numbers})
    reached = F.lit(False)
    for name in numbers:
        first, n = F.col(before[name]), F.col(f"__n_{name}")
        reached = reached | ((first < F.col("target")) & (F.col("target") < first + n))
    days = join_on_key(days, targets.select(*keys, "target"), keys, "left", null_safe=True)
    days = days.groupBy(*keys, day, *before.values()).agg(F.coalesce(F.bool_or(reached), F.lit(False)).alias("__reached"))
    days = days.checkpoint(eager=True)
    is_small = row_count_at_most(days, BROADCAST_ROW_LIMIT)
    rows = join_on_key(df, days, [*keys, day], "inner", null_safe=True, broadcast_right=is_small)
    # Numbering reads its rows more than once; these few are kept, so that it doesn't read all of df each time.
    placed = rows.where("__reached").checkpoint(eager=True)
    for name, counts in numbers.items():
        others = placed.where(~F.coalesce(counts, F.lit(False))).withColumn(name, F.lit(None).cast("bigint"))
        placed = number_rows(placed.where(counts), [*keys, day], order_by, name).unionByName(others)
    firsts = {name: F.when(counts, F.lit(1).cast("bigint")) for name, counts in numbers.items()}
    placed = placed.unionByName(rows.where("not __reached").withColumns(firsts))
    return placed.withColumns({name: F.col(before[name]) + F.col(name) for name in numbers}).drop("__reached", *before.values())


def window_latest(
    df: DataFrame, keys: Sequence[str], value: str, order_by: Column, out: str
) -> DataFrame:
    """Put on every row the ``value`` of its key's row with the greatest ``order_by``."""
    per_key = df.groupBy(*keys).agg(F.max_by(F.col(value), order_by).alias(out))
    return join_on_key(df, per_key, keys, "left", null_safe=True)


def window_count(df: DataFrame, keys: Sequence[str], out: str, total_out: str | None = None) -> DataFrame:
    """Add the number of rows of each key (NULL keys form one group) and,
    optionally, of the whole table."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    res = join_on_key(df, per_key, keys, "left", null_safe=True)
    if total_out:
        total = df.agg(F.count(F.lit(1)).alias(total_out))
        res = res.crossJoin(F.broadcast(total))
    return res


def window_count_distinct(df: DataFrame, keys: Sequence[str], expr: str, out: str) -> DataFrame:
    """Add the number of distinct non-NULL ``expr`` values of each key.

    Computed as distinct (key, value) pairs, counted per key and joined back:
    both aggregates combine map-side, so a key with many rows stays cheap.
    """
    pairs = df.where(F.col(expr).isNotNull()).select(*keys, expr).distinct()
    per_key = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    res = join_on_key(df, per_key, keys, "left", null_safe=True)
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))
