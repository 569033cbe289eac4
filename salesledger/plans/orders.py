"""Order events: staging, cleaning, test orders, lifecycle and monthly counts.

An order moves through the statuses CREATED, IN_PROGRESS and then CONFIRMED
or CANCELLED. Each delivered status event is one raw JSON document. Orders
flagged as tests on any of their events are excluded from everything that
pays commission.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions import json_fields, month_start, strict_bool, strict_cast, strict_date
from salesledger.operators.aggregates import milestone_date
from salesledger.operators.joins import join_on_key

#: Keys of an order event document, in document order.
EVENT_KEYS = ("ORDER_ID", "STATUS_NAME", "PRODUCT_NAME", "CREATION_DATE", "STATUS_CHANGE_DATE", "IS_TEST_ORDER")

#: Accepted order statuses.
STATUSES = ("CREATED", "IN_PROGRESS", "CONFIRMED", "CANCELLED")

STAGED_EVENT_COLUMNS = [
    "_id", "_added_on", "order_id", "status_name", "product_name",
    "creation_date", "status_change_date", "is_test_order",
]

LIFECYCLE_COLUMNS = [
    "order_id", "product_name", "is_placement", "current_status", "creation_date", "forwarding_date",
    "confirmation_date", "cancellation_date", "is_forwarded", "is_confirmed", "is_cancelled",
]


def status_rank(status: Column) -> Column:
    """Tie-break order of statuses on the same day: CANCELLED, CONFIRMED,
    IN_PROGRESS, CREATED, then any other text."""
    return (
        F.when(status == "CANCELLED", 4)
        .when(status == "CONFIRMED", 3)
        .when(status == "IN_PROGRESS", 2)
        .when(status == "CREATED", 1)
        .otherwise(0)
    )


def latest_status_key(status: str = "status_name", date: str = "status_change_date") -> Column:
    """Ordering key of an event for 'latest status': date, status rank, text."""
    s = F.col(status)
    return F.struct(F.col(date).alias("d"), status_rank(s).alias("r"), s.alias("s"))


def stage_order_events(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Typed status events, one per raw document, repeats included.

    Keys are read by exact name; text is kept as delivered (no trimming, case
    kept); dates are yyyy-MM-dd and the test flag is true/false in any case.
    A present value that does not convert fails the job. ``extra_keys`` are
    carried as text columns named in lower case.
    """
    keys = tuple(EVENT_KEYS) + tuple(extra_keys)
    d = raw.select("_id", "_added_on", json_fields("load_result", keys).alias("d"))
    return d.select(
        "_id",
        "_added_on",
        strict_cast(F.col("d.ORDER_ID"), "bigint", "ORDER_ID").alias("order_id"),
        F.col("d.STATUS_NAME").alias("status_name"),
        F.col("d.PRODUCT_NAME").alias("product_name"),
        strict_date(F.col("d.CREATION_DATE"), "CREATION_DATE").alias("creation_date"),
        strict_date(F.col("d.STATUS_CHANGE_DATE"), "STATUS_CHANGE_DATE").alias("status_change_date"),
        strict_bool(F.col("d.IS_TEST_ORDER"), "IS_TEST_ORDER").alias("is_test_order"),
        *[F.col(f"d.{k}").alias(k.lower()) for k in extra_keys],
    )


def stage_placements(raw: DataFrame) -> DataFrame:
    """Ids of orders placed with a partner, one row per raw document."""
    d = raw.select("_id", "_added_on", json_fields("load_result", ["ORDER_ID"]).alias("d"))
    return d.select("_id", "_added_on", strict_cast(F.col("d.ORDER_ID"), "bigint", "ORDER_ID").alias("order_id"))


def test_order_flags(events: DataFrame) -> DataFrame:
    """Per order id (NULL is one group): whether any event is a test, and the
    latest status change date."""
    return events.groupBy("order_id").agg(
        F.coalesce(F.bool_or("is_test_order"), F.lit(False)).alias("is_invalid_order"),
        F.max("status_change_date").alias("status_date"),
    )


def clean_order_events(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Every staged event with two order-level flags.

    ``is_invalid_order``: some event of the same order is a test, even one
    delivered later. ``is_placement``: the order id occurs among placements.
    Orders that have a flag are listed first, so events are shuffled once, and a
    heavily repeated order id is never gathered in one group.
    """
    tests = events.where("is_test_order").select("order_id", F.lit(True).alias("is_invalid_order"), F.lit(False).alias("is_placement"))
    placed = placements.where("order_id is not null").select("order_id", F.lit(False), F.lit(True))
    flagged = tests.union(placed).groupBy("order_id").agg(*[F.bool_or(c).alias(c) for c in ("is_invalid_order", "is_placement")])
    e = join_on_key(events, flagged, ["order_id"], "left", null_safe=True)
    return e.select(
        "_id", "order_id", "status_name", "product_name", "creation_date", "status_change_date",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("is_invalid_order", "is_placement")],
    )


def test_orders(events: DataFrame) -> DataFrame:
    """Orders found to be tests, with the date of their last status change
    (over all their events). Reads staged events directly: one aggregate."""
    return test_order_flags(events).where("is_invalid_order").select("order_id", "status_date")


def lifecycle_facts() -> list[Column]:
    """Aggregates over an order's events that its lifecycle row is made from.

    Each is a maximum, so the facts of several sets of events are merged by
    taking the maximum of each column.
    """
    return [
        F.max(latest_status_key()).alias("latest"),
        F.max("creation_date").alias("creation_date"),
        milestone_date("status_name", "status_change_date", "IN_PROGRESS").alias("in_progress_date"),
        milestone_date("status_name", "status_change_date", "CONFIRMED").alias("confirmation_date"),
        milestone_date("status_name", "status_change_date", "CANCELLED").alias("cancellation_date"),
    ]


def lifecycle_rows(facts: DataFrame) -> DataFrame:
    """Lifecycle rows from the :func:`lifecycle_facts` of each order, product and placement flag."""
    fwd = F.coalesce("in_progress_date", "confirmation_date", "cancellation_date")
    return facts.select(
        "order_id", "product_name", "is_placement", F.col("latest")["s"].alias("current_status"), "creation_date",
        fwd.alias("forwarding_date"), "confirmation_date", "cancellation_date",
        fwd.isNotNull().alias("is_forwarded"),
        F.col("confirmation_date").isNotNull().alias("is_confirmed"),
        F.col("cancellation_date").isNotNull().alias("is_cancelled"),
    )


def order_lifecycle(clean_events: DataFrame) -> DataFrame:
    """One row per valid (order, product, placement flag) with milestone dates,
    the current status and flags.

    Status text is matched exactly. Forwarding is the IN_PROGRESS date, else
    the confirmation date, else the cancellation date. The current status is
    that of the latest event, ties broken by :func:`status_rank`.
    """
    valid = clean_events.where(~F.col("is_invalid_order"))
    return lifecycle_rows(valid.groupBy("order_id", "product_name", "is_placement").agg(*lifecycle_facts()))


def monthly_order_counts(lifecycle: DataFrame) -> DataFrame:
    """Gross (all) and net (confirmed) lifecycle rows per creation month and
    product, as a long table. No NET_ORDER row when its count is 0."""
    per = lifecycle.groupBy(month_start("creation_date").alias("creation_month"), "product_name").agg(
        F.count(F.lit(1)).alias("gross"), F.count_if(F.col("is_confirmed")).alias("net")
    )
    long = per.select(
        "creation_month",
        "product_name",
        F.explode(
            F.array(
                F.struct(F.lit("GROSS_ORDER").alias("order_type"), F.col("gross").alias("cnt_orders")),
                F.struct(F.lit("NET_ORDER").alias("order_type"), F.col("net").alias("cnt_orders")),
            )
        ).alias("x"),
    )
    return long.where(F.col("x.cnt_orders") > 0).select(
        F.col("x.order_type").alias("order_type"), "creation_month", "product_name",
        F.col("x.cnt_orders").cast("bigint").alias("cnt_orders"),
    )


# ---------------------------------------------------------------- event analyses


def latest_status_per_event(events: DataFrame) -> DataFrame:
    """Each staged event with its order's latest status."""
    per = events.groupBy("order_id").agg(F.max(latest_status_key())["s"].alias("latest_status"))
    return join_on_key(events.select("_id", "order_id"), per, ["order_id"], "left", null_safe=True)


def events_per_order(events: DataFrame) -> DataFrame:
    """Each staged event with the event count of its order and of the table."""
    per = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_events"))
    total = events.agg(F.count(F.lit(1)).alias("all_events"))
    j = join_on_key(events.select("_id", "order_id"), per, ["order_id"], "left", null_safe=True)
    return j.crossJoin(F.broadcast(total)).select("_id", "order_id", "order_events", "all_events")


def distinct_statuses_per_order(events: DataFrame) -> DataFrame:
    """Each staged event with the number of distinct statuses (exact text)
    its order has reached. Distinct pairs are found map-side first."""
    pairs = events.where(F.col("status_name").isNotNull()).select("order_id", "status_name").distinct()
    per = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("distinct_statuses"))
    j = join_on_key(events.select("_id", "order_id"), per, ["order_id"], "left", null_safe=True)
    return j.select("_id", "order_id", F.coalesce("distinct_statuses", F.lit(0)).cast("bigint").alias("distinct_statuses"))


def orders_without_creation(events: DataFrame) -> DataFrame:
    """Orders none of whose events is CREATED (exact), with their distinct
    statuses sorted by code point and joined by commas."""
    pairs = events.where(F.col("order_id").isNotNull()).select("order_id", "status_name").distinct()
    per = pairs.groupBy("order_id").agg(
        F.bool_or(F.col("status_name") == "CREATED").alias("has_created"),
        F.array_join(F.array_sort(F.collect_list("status_name")), ",").alias("statuses"),
    )
    return per.where(~F.coalesce(F.col("has_created"), F.lit(False))).select("order_id", "statuses")


def orphan_references(events: DataFrame, placements: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct order ids named by placements or cleaned ratings that no order event carries."""
    known = events.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    refs = (
        placements.select(F.lit("placement").alias("source"), "order_id")
        .unionByName(ratings.select(F.lit("rating").alias("source"), "order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    return join_on_key(refs, known, ["order_id"], "left_anti").select("source", "order_id")
