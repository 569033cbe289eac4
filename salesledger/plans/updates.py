"""Incremental upkeep: applying raw loads one at a time.

Raw tables are append-only and every row carries its load time
(``_added_on``). The update jobs replay loads in load order and keep their
state in :class:`~salesledger.sources.replay.ReplayState`, so a rerun after a
stop resumes at the first load not yet committed. The rows of all loads to
apply are read once and set apart by load, so a step reads only its own load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions.dates import wall_time
from salesledger.operators.incremental import (
    append_new_keys,
    first_rank_per_load,
    load_if_empty,
    lookback_filter,
    ordered_loads,
)
from salesledger.operators.joins import join_on_key, likely_matches
from salesledger.plans import commissions as C
from salesledger.plans import orders as O
from salesledger.plans import partners as P
from salesledger.plans import ratings as R
from salesledger.session import new_run_dir
from salesledger.sources.monthly import MonthlyTable
from salesledger.sources.raw import SCHEMAS, Raw
from salesledger.sources.replay import ReplayState

#: Days behind the newest creation date that an update still accepts.
LOOKBACK_DAYS = 60

_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.LongType()), T.StructField("_added_on", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()), T.StructField("status_name", T.StringType()),
        T.StructField("product_name", T.StringType()), T.StructField("creation_date", T.DateType()),
        T.StructField("status_change_date", T.DateType()), T.StructField("is_test_order", T.BooleanType()),
    ]
)
_PLACEMENT_SCHEMA = T.StructType(
    [T.StructField("_id", T.LongType()), T.StructField("_added_on", T.TimestampNTZType()), T.StructField("order_id", T.LongType())]
)
_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.LongType()), T.StructField("order_id", T.LongType()),
        T.StructField("status_name", T.StringType()), T.StructField("product_name", T.StringType()),
        T.StructField("creation_date", T.DateType()), T.StructField("status_change_date", T.DateType()),
        T.StructField("is_invalid_order", T.BooleanType()), T.StructField("is_placement", T.BooleanType()),
    ]
)
_LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("is_placement", T.BooleanType()), T.StructField("current_status", T.StringType()),
        T.StructField("creation_date", T.DateType()), T.StructField("forwarding_date", T.DateType()),
        T.StructField("confirmation_date", T.DateType()), T.StructField("cancellation_date", T.DateType()),
        T.StructField("is_forwarded", T.BooleanType()), T.StructField("is_confirmed", T.BooleanType()),
        T.StructField("is_cancelled", T.BooleanType()),
    ]
)
_RATING_SCHEMA = SCHEMAS["ratings"]
_CLEAN_RATING_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("rating_date", T.DateType()), T.StructField("rating_value", T.IntegerType()),
        T.StructField("rating_tool", T.StringType()), T.StructField("is_valid_rating", T.BooleanType()),
    ]
)
_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()), T.StructField("partner_name", T.StringType()),
        T.StructField("updated_on", T.DateType()), T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def _load(df: DataFrame, t) -> DataFrame:
    return df.where(F.col("_added_on") == wall_time(t))


def _by_load(rows: DataFrame, pending: list) -> Callable[[dt.datetime], DataFrame]:
    """Write the rows of the ``pending`` loads, each load to a folder of its own; returns what reads one load.

    Whatever it takes to make ``rows``, such as parsing documents, is done once and not once a load.
    """
    if not pending:
        return lambda t: _load(rows, t)
    spark, path = rows.sparkSession, f"{new_run_dir(rows.sparkSession, 'arrivals')}/rows"
    due = rows.where(F.col("_added_on").between(wall_time(pending[0]), wall_time(pending[-1])))
    due.withColumn("__load", F.col("_added_on").cast("string")).write.partitionBy("__load").parquet(path)
    schema = T.StructType([*rows.schema.fields, T.StructField("__load", T.StringType())])
    return lambda t: spark.read.schema(schema).parquet(path).where(F.col("__load") == wall_time(t).cast("string")).drop("__load")


def _append_unseen(state: ReplayState, table: str, i: int, schema: T.StructType, batch: DataFrame, key: str) -> None:
    """Write load ``i`` of an append-only table: the rows of ``batch`` whose key no earlier load has staged."""
    if i:
        # Of the stored keys, few but those of the batch are shuffled.
        earlier = likely_matches(state.read_parts(table, i, schema).select(key), batch, key)
        batch = append_new_keys(earlier, batch, [key])
    state.write_part(table, i, batch)


def _append_placements(state: ReplayState, rows: DataFrame, loads: list, done: int) -> DataFrame:
    """Write the placements of all loads from ``done`` on, each load as a part of its own; returns all parts with their ``load``.

    A load adds the orders that no load before it has staged. Nothing else decides
    that, so the loads need no turns: an order belongs to the first load that names it.
    """
    if done < len(loads):
        pending = rows.sparkSession.createDataFrame(list(enumerate(loads))[done:], "load int, _added_on timestamp_ntz")
        due = first_rank_per_load(join_on_key(rows, F.broadcast(pending), ["_added_on"], "inner"), "load", ["order_id"])
        if done:
            due = append_new_keys(state.read_parts("placements", done, _PLACEMENT_SCHEMA), due, ["order_id"])
        state.write_parts("placements", due)
    return state.read_parts("placements", len(loads), _PLACEMENT_SCHEMA, with_load=True)


def _date_or_none(text: str | None):
    return dt.date.fromisoformat(text) if text not in (None, "", "None") else None


# ---------------------------------------------------------------- orders


def incremental_order_update(
    spark: SparkSession, raw_dir: str, state_dir: str, days: int = LOOKBACK_DAYS, until: int | None = None,
    staging_only: bool = False,
) -> dict:
    """Apply order event and placement loads one at a time.

    Per load: placements append ids not yet staged; events created after the
    staged table's newest creation date minus ``days`` replace staged events
    with the same (order, status) (all events on the first load); staged
    events inside that window are cleaned again and replace cleaned rows;
    every order now a test order leaves the lifecycle; lifecycle rows of
    orders created on or after the lifecycle's newest creation date minus
    ``days`` are recomputed. Late events outside the window stay skipped.

    The three tables are changed in place, by the months that a load touches.
    The newest creation dates are carried in the progress table, so no step
    scans a whole table just to find its bound. ``until`` stops after that
    many loads (a later run resumes there). ``staging_only`` keeps just the
    staged events and placements (for audits of the staging layer). Returns
    the final state tables.
    """
    raw = Raw(spark, raw_dir, spread=False)
    state = ReplayState(spark, state_dir)
    events, clean, orders = (
        MonthlyTable(spark, f"{state_dir}/{name}", schema, "creation_date")
        for name, schema in (("staged_events", _EVENT_SCHEMA), ("clean_events", _CLEAN_SCHEMA), ("lifecycle", _LIFECYCLE_SCHEMA))
    )
    loads = ordered_loads(raw.order_events.select("_added_on").unionByName(raw.placements.select("_added_on")))
    if until is not None:
        loads = loads[:until]
    done = state.progress()
    marks = done[-1]["marks"] if done else {}
    staged_max, lifecycle_max, last_bound = (_date_or_none(marks.get(m)) for m in ("staged_max", "lifecycle_max", "bound"))
    documents = Raw(spark, raw_dir)
    events_of = _by_load(O.stage_order_events(documents.order_events), loads[len(done):])
    placed = _append_placements(state, O.stage_placements(documents.placements), loads, len(done))
    for i, t in enumerate(loads):
        if i < len(done):
            continue
        batch, placements = events_of(t), placed.where(F.col("load") <= i)
        bound = staged_max - dt.timedelta(days=days) if staged_max else None
        accepted = batch if bound is None else batch.where(F.col("creation_date") > F.lit(bound))
        before = None if events.has_applied(str(i)) else events.months()
        events.upsert(accepted, ["order_id", "status_name"], batch=str(i), keys_of=accepted)
        staged_max = events.newest()
        if staging_only:
            state.commit(i, t, {"staged_max": staged_max})
            continue
        window = events.read() if bound is None else events.read(since=bound).where(F.col("creation_date") > F.lit(bound))
        recomputed = O.clean_order_events(window, placements)
        # Unless the bound moved back, events inside the window were inside the last one too or are new.
        # So cleaned rows to replace are dated after the last bound, or where new events replaced staged ones.
        among = None
        if before is not None and last_bound and last_bound <= bound:
            now = events.months()
            among = {m for m in before if before[m] != now.get(m) or m >= last_bound.isoformat()[:7]}
        clean.upsert(recomputed, ["order_id", "status_name"], batch=str(i), among=among, keys_of=window)
        cleaned = clean.read()

        tests = cleaned.where(F.col("is_invalid_order")).select("order_id").distinct()
        lc_bound = lifecycle_max - dt.timedelta(days=days) if lifecycle_max else None
        if lc_bound is None:
            fresh = O.order_lifecycle(cleaned)
        else:
            recent = clean.read(since=lc_bound).where(F.col("creation_date") >= F.lit(lc_bound)).select("order_id").distinct()
            touched = join_on_key(likely_matches(cleaned, recent, "order_id"), recent, ["order_id"], "left_semi")
            newest = F.max("creation_date").over(Window.partitionBy("order_id"))
            fresh = O.order_lifecycle(touched).withColumn("__newest", newest)
            fresh = fresh.where(F.col("__newest") >= F.lit(lc_bound)).drop("__newest")
        orders.upsert(fresh, ["order_id"], batch=str(i), invalid=tests)
        lifecycle_max, last_bound = orders.newest(), bound
        state.commit(i, t, {"staged_max": staged_max, "lifecycle_max": lifecycle_max, "bound": bound})
    kept = {"staged_events": events.read(), "placements": state.read_parts("placements", len(loads), _PLACEMENT_SCHEMA)}
    return kept if staging_only else kept | {"clean_events": clean.read(), "lifecycle": orders.read()}


def rebuild_order_marts(spark: SparkSession, raw_dir: str, lifecycle: DataFrame, out_dir: str) -> DataFrame:
    """Commissions and the order mart from an updated lifecycle, written to ``out_dir``."""
    raw = Raw(spark, raw_dir)
    rules = C.clean_commission_rules(C.stage_commission_rules(raw.commission_rules), raw.rule_product_map)
    rules.write.mode("overwrite").parquet(f"{out_dir}/cln_commission_rules")
    rules = spark.read.parquet(f"{out_dir}/cln_commission_rules")
    counts = O.monthly_order_counts(lifecycle)
    flat = C.flat_commissions(lifecycle, C.base_rules(rules), C.placement_rules(rules))
    bonus = C.volume_bonus(lifecycle, counts, C.bonus_rules(rules))
    flat.write.mode("overwrite").parquet(f"{out_dir}/int_flat_commissions")
    bonus.write.mode("overwrite").parquet(f"{out_dir}/int_volume_bonus")
    mart = C.order_mart(
        lifecycle, raw.product_hierarchy,
        spark.read.parquet(f"{out_dir}/int_flat_commissions"), spark.read.parquet(f"{out_dir}/int_volume_bonus"),
    )
    mart.write.mode("overwrite").parquet(f"{out_dir}/mrt_orders")
    return spark.read.parquet(f"{out_dir}/mrt_orders")


# ---------------------------------------------------------------- ratings


def append_new_ratings(spark: SparkSession, raw_dir: str, state_dir: str) -> DataFrame:
    """Replay rating loads into a staged table that starts empty: a load
    appends its rows whose transaction id is not staged yet (NULL ids always)."""
    raw = Raw(spark, raw_dir, spread=False)
    state = ReplayState(spark, state_dir)
    loads = ordered_loads(raw.ratings)
    done = len(state.progress())
    for i, t in enumerate(loads):
        if i < done:
            continue
        _append_unseen(state, "staged_ratings", i, _RATING_SCHEMA, _load(raw.ratings, t), "transaction_id")
        state.commit(i, t)
    return state.read_parts("staged_ratings", len(loads), _RATING_SCHEMA)


def incremental_rating_update(spark: SparkSession, raw_dir: str, state_dir: str) -> DataFrame:
    """Replay rating loads: new transaction ids join the staged ratings, then
    staged rows of orders not yet among cleaned ratings are cleaned and
    appended. Cleaned rows are never updated; rows dropped by the product map
    are tried again on later loads."""
    raw = Raw(spark, raw_dir, spread=False)
    state = ReplayState(spark, state_dir)
    loads = ordered_loads(raw.ratings)
    done = len(state.progress())
    abbreviations, exceptions = raw.product_abbreviations, raw.rating_exceptions
    for i, t in enumerate(loads):
        if i < done:
            continue
        _append_unseen(state, "staged_ratings", i, _RATING_SCHEMA, _load(raw.ratings, t), "transaction_id")
        staged = state.read_parts("staged_ratings", i + 1, _RATING_SCHEMA)
        cleaned = state.read_parts("clean_ratings", i, _CLEAN_RATING_SCHEMA)
        candidates = R.ratings_order_ids(staged)
        seen = cleaned.select(F.col("order_id").alias("__order_id")).distinct()
        todo = join_on_key(candidates, seen, ["__order_id"], "left_anti").drop("__order_id")
        state.write_part("clean_ratings", i, R.clean_ratings(R.stage_ratings(todo), abbreviations, exceptions))
        state.commit(i, t)
    return state.read_parts("clean_ratings", len(loads), _CLEAN_RATING_SCHEMA)


# ---------------------------------------------------------------- partners


def partner_history(spark: SparkSession, raw_dir: str, state_dir: str) -> DataFrame:
    """Type-2 partner history, one partner load at a time, resuming from the
    stored history after a stop."""
    raw = Raw(spark, raw_dir, spread=False)
    state = ReplayState(spark, state_dir)
    partners = raw.partners
    loads = ordered_loads(partners)
    done = len(state.progress())
    for i, t in enumerate(loads):
        if i < done:
            continue
        history = state.read_version("history", i - 1, _HISTORY_SCHEMA)
        state.write_version("history", i, P.apply_partner_load(history, _load(partners, t)))
        state.commit(i, t)
    return P.with_version_id(state.read_version("history", len(loads) - 1, _HISTORY_SCHEMA))


# ---------------------------------------------------------------- single steps


def split_last_load(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of every load but the last, rows of the last load)."""
    last = df.agg(F.max("_added_on").alias("__last"))
    j = df.crossJoin(F.broadcast(last))
    return (
        j.where(F.col("_added_on") < F.col("__last")).drop("__last"),
        j.where(F.col("_added_on") == F.col("__last")).drop("__last"),
    )


def first_load_if_empty(spark: SparkSession, raw_dir: str, target_path: str) -> DataFrame:
    """Load the first raw order event load into the (empty) table at
    ``target_path``; nothing is written when the table already holds rows.

    Rows of a load that stopped half-way don't count: they are not in the table.
    """
    raw = Raw(spark, raw_dir).order_events
    first = raw.agg(F.min("_added_on").alias("__first"))
    batch = raw.crossJoin(F.broadcast(first)).where(F.col("_added_on") == F.col("__first")).drop("__first")
    target = MonthlyTable(spark, target_path, SCHEMAS["order_events"], "_added_on")
    new, taken = load_if_empty(target.read(), batch)
    if taken:
        target.append(new)
    return target.read()


def lookback_window(staged: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Events of the newest load created after the older loads' newest
    creation date minus ``days`` (all of them when there are no older loads)."""
    target, batch = split_last_load(staged)
    return lookback_filter(batch, target, "creation_date", days)


def upsert_staged_events(staged: DataFrame, table_path: str) -> DataFrame:
    """The table at ``table_path``, filled with older loads' staged events if it
    is new, after the newest load is merged into it by (order, status)."""
    older, batch = split_last_load(staged)
    table = MonthlyTable(staged.sparkSession, table_path, _EVENT_SCHEMA, "creation_date")
    table.append(older, batch="older loads")
    table.upsert(batch, ["order_id", "status_name"], batch="newest load")
    return table.read()


def retract_test_orders(spark: SparkSession, raw_dir: str, table_path: str) -> DataFrame:
    """The lifecycle table at ``table_path``, filled from all loads but the last if
    it is new, after orders that all loads show to be tests are deleted from it."""
    raw = Raw(spark, raw_dir)
    events = O.stage_order_events(raw.order_events)
    placements = O.stage_placements(raw.placements)
    last = events.agg(F.max("_added_on")).first()[0]
    older_events = events.where(F.col("_added_on") < wall_time(last))
    older_places = placements.where(F.col("_added_on") < wall_time(last))
    target = O.order_lifecycle(O.clean_order_events(older_events, older_places))
    table = MonthlyTable(spark, table_path, _LIFECYCLE_SCHEMA, "creation_date")
    table.append(target, batch="older loads")
    table.retract(O.test_orders(events), ["order_id"])
    return table.read()


def late_event_report(staged: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Events whose creation date is at least ``days`` behind the newest
    creation date of all earlier loads, so the update skips them."""
    per_load = staged.groupBy("_added_on").agg(F.max("creation_date").alias("__load_max"))
    w = Window.orderBy("_added_on").rowsBetween(Window.unboundedPreceding, -1)
    newest = per_load.withColumn("__newest", F.max("__load_max").over(w)).select("_added_on", "__newest")
    j = staged.join(F.broadcast(newest), "_added_on")
    late = j.where(F.col("creation_date") <= F.date_sub(F.col("__newest"), days))
    return late.select(
        "_id", "order_id", "status_name", "creation_date", "_added_on",
        F.datediff(F.col("__newest"), F.col("creation_date")).alias("days_behind"),
    )


def append_new_columns(spark: SparkSession, raw_dir: str, table_path: str, new_keys=("CHANNEL",)) -> DataFrame:
    """Stage order events into ``table_path`` in two steps: loads before the
    first document carrying one of ``new_keys`` without them, later loads with
    them as extra text columns appended to the stored schema. Older rows
    read back with NULL in the new columns."""
    raw = Raw(spark, raw_dir).order_events
    has_key = None
    for k in new_keys:
        c = F.array_contains(F.json_object_keys("load_result"), k)
        has_key = c if has_key is None else has_key | c
    first = raw.where(has_key).agg(F.min("_added_on")).first()[0]
    if first is None:
        O.stage_order_events(raw).write.mode("overwrite").parquet(table_path)
    else:
        O.stage_order_events(raw.where(F.col("_added_on") < wall_time(first))).write.mode("overwrite").parquet(table_path)
        later = O.stage_order_events(raw.where(F.col("_added_on") >= wall_time(first)), extra_keys=new_keys)
        later.write.mode("append").parquet(table_path)
    out = spark.read.option("mergeSchema", "true").parquet(table_path)
    cols = O.STAGED_EVENT_COLUMNS + [k.lower() for k in new_keys]
    return out.select(*[c if c in out.columns else F.lit(None).cast("string").alias(c) for c in cols])
