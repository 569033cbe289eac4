"""Joins the warehouse needs beyond plain equi-joins.

Small sides are broadcast only after their size has been checked; above the
limit each operator switches to a plan that shuffles both sides instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows up to which a dimension is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def broadcast_checked(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when the row count is within ``limit``, else ``(df, False)``."""
    if row_count_at_most(df, limit):
        return F.broadcast(df), True
    return df, False


def _rename(df: DataFrame, names: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    new = [f"{prefix}{n}" for n in names]
    return df.withColumnsRenamed(dict(zip(names, new))), new


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    broadcast_right: bool = False,
) -> DataFrame:
    """Equi-join on same-named keys, keeping the left key columns.

    With ``null_safe`` NULL keys match each other (``<=>``), so NULL forms
    one group as it does in a window partition. ``broadcast_right`` is for
    right sides whose size the caller has bounded.
    """
    right_r, rkeys = _rename(right, keys, "__r_")
    if broadcast_right:
        right_r = F.broadcast(right_r)
    cond = None
    for k, rk in zip(keys, rkeys):
        c = left[k].eqNullSafe(right_r[rk]) if null_safe else (left[k] == right_r[rk])
        cond = c if cond is None else (cond & c)
    out = left.join(right_r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*rkeys)


def likely_matches(df: DataFrame, wanted: DataFrame, key: str, words: int = 1 << 18) -> DataFrame:
    """``df`` without most of the rows whose ``key`` isn't among ``wanted``, found before any shuffle.

    For use ahead of a join on ``key``, which has to follow: some other rows stay.
    The filter has one bit for several keys and a fixed size of ``words`` times
    64 bits, so it lets more rows through the more keys are wanted.
    """
    place = f"pmod(xxhash64({key}), {64 * words})"
    word, bit = F.expr(f"{place} div 64"), F.expr(f"shiftleft(1L, cast({place} % 64 as int))")
    held = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    return df.join(F.broadcast(held), (word == F.col("__word")) & (bit.bitwiseAND(F.col("__bits")) != 0), "left_semi")


def flag_exists(df: DataFrame, other: DataFrame, key: str, name: str, other_key: str | None = None) -> DataFrame:
    """Add boolean ``name``: does the row's key occur in ``other``? Repeats in
    ``other`` do not multiply rows; a NULL key is never found."""
    ok = other_key or key
    ids = other.where(F.col(ok).isNotNull()).select(F.col(ok).alias("__flag_key")).distinct().withColumn(name, F.lit(True))
    out = df.join(ids, df[key] == ids["__flag_key"], "left").drop("__flag_key")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _range_condition(at: Column, lo: Column, hi: Column, half_open: bool) -> Column:
    if half_open:
        return (lo <= at) & (hi.isNull() | (at < hi))
    return (lo <= at) & (at <= hi)


def validity_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    valid_to: str,
    how: str = "inner",
    half_open: bool = False,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each fact row to the dimension rows of the same key in force at ``at``.

    Ranges are closed at both ends, or half-open ``[from, to)`` with a NULL
    end meaning open. Keys match exactly (NULL never matches). Overlapping
    ranges multiply rows; ``how="left"`` keeps fact rows without a match.
    The dimension's key columns are dropped from the result; its other
    columns are appended.

    A dimension within ``row_limit`` rows is broadcast and the range becomes a
    residual of a broadcast hash join, so a hot key never lands in one task.
    A larger dimension is cut into calendar months (clamped to the facts'
    date span) and joined on key and month, which spreads each key over its
    months.
    """
    dim_r, rkeys = _rename(dim, keys, "__d_")
    small, is_small = broadcast_checked(dim_r, row_limit)
    cond = None
    for k, rk in zip(keys, rkeys):
        c = fact[k] == small[rk]
        cond = c if cond is None else cond & c
    if is_small:
        cond = cond & _range_condition(fact[at], small[valid_from], small[valid_to], half_open)
        return fact.join(small, cond, how).drop(*rkeys)

    bounds = fact.agg(F.min(at).alias("__fact_lo"), F.max(at).alias("__fact_hi"))
    end = F.col(valid_to) if not half_open else F.coalesce(F.col(valid_to), F.col("__fact_hi"))
    months = (
        dim_r.crossJoin(F.broadcast(bounds))
        .withColumn("__m_lo", F.trunc(F.greatest(F.col(valid_from), F.col("__fact_lo")), "month"))
        .withColumn("__m_hi", F.trunc(F.least(end, F.col("__fact_hi")), "month"))
        .where(F.col("__m_lo") <= F.col("__m_hi"))
        .withColumn("__month", F.explode(F.sequence("__m_lo", "__m_hi", F.expr("interval 1 month"))))
        .drop("__fact_lo", "__fact_hi", "__m_lo", "__m_hi")
    )
    f = fact.withColumn("__month", F.trunc(F.col(at), "month"))
    cond = f["__month"] == months["__month"]
    for k, rk in zip(keys, rkeys):
        cond = cond & (f[k] == months[rk])
    cond = cond & _range_condition(f[at], months[valid_from], months[valid_to], half_open)
    return f.join(months, cond, how).drop(f["__month"]).drop(months["__month"]).drop(*rkeys)


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    right_cols: Sequence[str],
    tiebreak: str | None = None,
) -> DataFrame:
    """Forward, inclusive, inner as-of join on dates.

    Each left row takes the right row with the earliest ``right_on`` on or
    after its ``left_on``; left rows with none are dropped. Among right rows
    sharing a date the one with the least ``tiebreak`` wins.

    Only distinct dates are matched, never rows: the right side is reduced to
    one row per date and the left side to its distinct dates, both bounded by
    the number of calendar days they span. The small date-to-date mapping is
    then broadcast back onto the left rows, so the left side is never
    shuffled or sorted.
    """
    order = F.struct(F.col(tiebreak)) if tiebreak else F.lit(0)
    per_date = (
        right.where(F.col(right_on).isNotNull())
        .groupBy(F.col(right_on).alias("__r_date"))
        .agg(F.min_by(F.struct(*[F.col(c) for c in right_cols]), order).alias("__r"))
    )
    w = Window.orderBy("__r_date")
    ranges = per_date.withColumn("__r_prev", F.lag("__r_date").over(w))
    left_dates = left.select(F.col(left_on).alias("__l_date")).where(F.col("__l_date").isNotNull()).distinct()
    mapping = left_dates.join(
        F.broadcast(ranges),
        (F.col("__l_date") <= F.col("__r_date"))
        & (F.col("__r_prev").isNull() | (F.col("__l_date") > F.col("__r_prev"))),
    ).select("__l_date", "__r_date", "__r")
    mapped, _ = broadcast_checked(mapping)
    out = left.join(mapped, left[left_on] == mapped["__l_date"], "inner")
    return out.select(
        *[left[c] for c in left.columns],
        *[F.col("__r")[c].alias(c) for c in right_cols],
    )


def densify(dates: DataFrame, members: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every combination of ``dates`` and ``members`` (both small, bounded
    dimensions), left-joined to ``facts`` on ``keys``; gaps stay NULL."""
    grid = dates.crossJoin(F.broadcast(members))
    return grid.join(facts, list(keys), "left")
