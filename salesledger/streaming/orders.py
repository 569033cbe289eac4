"""Order event streams: repeated-delivery removal, lifecycle and monthly counts.

The input is a stream of raw documents tagged with the table they belong
to: columns ``source`` ('order_events' or 'placements'), ``_id``,
``_added_on`` and ``load_result``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesledger.functions import month_start
from salesledger.operators.joins import join_on_key, likely_matches
from salesledger.plans import orders as O
from salesledger.sources.replay import ReplayState

RAW_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("_id", T.LongType()),
        T.StructField("_added_on", T.TimestampNTZType()),
        T.StructField("load_result", T.StringType()),
    ]
)

#: Columns that identify one event; two deliveries with equal values
#: (NULLs equal) are the same event.
EVENT_IDENTITY = ["order_id", "status_name", "product_name", "creation_date", "status_change_date", "is_test_order"]

#: 64-bit words of the filter that tells which earlier rows belong to a micro-batch's orders; sparse while these are few.
FILTER = 1 << 20

_STAGED = T.StructType(
    [
        T.StructField("_id", T.LongType()), T.StructField("_added_on", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()), T.StructField("status_name", T.StringType()),
        T.StructField("product_name", T.StringType()), T.StructField("creation_date", T.DateType()),
        T.StructField("status_change_date", T.DateType()), T.StructField("is_test_order", T.BooleanType()),
    ]
)
#: What is known of an order's events under one product, and of its placements (under no product).
_FACTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("latest", T.StructType(
            [T.StructField("d", T.DateType()), T.StructField("r", T.IntegerType()), T.StructField("s", T.StringType())]
        )),
        T.StructField("creation_date", T.DateType()), T.StructField("in_progress_date", T.DateType()),
        T.StructField("confirmation_date", T.DateType()), T.StructField("cancellation_date", T.DateType()),
        T.StructField("has_events", T.BooleanType()), T.StructField("is_invalid_order", T.BooleanType()),
        T.StructField("is_placement", T.BooleanType()),
    ]
)
_LIFECYCLE = T.StructType(
    [
        T.StructField("order_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("is_placement", T.BooleanType()), T.StructField("current_status", T.StringType()),
        T.StructField("creation_date", T.DateType()), T.StructField("forwarding_date", T.DateType()),
        T.StructField("confirmation_date", T.DateType()), T.StructField("cancellation_date", T.DateType()),
        T.StructField("is_forwarded", T.BooleanType()), T.StructField("is_confirmed", T.BooleanType()),
        T.StructField("is_cancelled", T.BooleanType()),
    ]
)
_COUNTS = T.StructType(
    [
        T.StructField("creation_month", T.DateType()), T.StructField("product_name", T.StringType()),
        T.StructField("gross", T.LongType()), T.StructField("net", T.LongType()),
    ]
)


def raw_document_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landed raw documents (Parquet files, one load each) in arrival order."""
    return (
        spark.readStream.schema(RAW_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _staged(batch: DataFrame) -> DataFrame:
    return O.stage_order_events(batch.where(F.col("source") == "order_events").select("_id", "_added_on", "load_result"))


def _placed(batch: DataFrame) -> DataFrame:
    return O.stage_placements(batch.where(F.col("source") == "placements").select("_id", "_added_on", "load_result"))


# ---------------------------------------------------------------- dedup


def dedup_batch(state: ReplayState, batch: DataFrame, batch_id: int) -> None:
    """Keep each event's first delivery (least ``_id``) among events not seen
    in earlier micro-batches; append them as this batch's part."""
    staged = _staged(batch)
    first = staged.groupBy(*EVENT_IDENTITY).agg(F.min_by(F.struct(*_STAGED.fieldNames()), F.col("_id")).alias("r"))
    new = first.select("r.*")
    if batch_id:
        # Of all events seen so far, only those of the batch's orders are worth a comparison.
        seen = likely_matches(state.read_parts("events", batch_id, _STAGED).select(*EVENT_IDENTITY), staged, "order_id")
        new = join_on_key(new, seen, EVENT_IDENTITY, "left_anti", null_safe=True)
    state.write_part("events", batch_id, new)
    state.commit(batch_id, None)


def start_event_dedup(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start removing repeated deliveries; seen events are the state, kept
    as the output table itself (one part per micro-batch)."""
    state = ReplayState(stream.sparkSession, state_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: dedup_batch(state, df, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def deduplicated_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """The deduplicated events written so far."""
    state = ReplayState(spark, state_dir)
    done = state.progress()
    return state.read_parts("events", (done[-1]["load_index"] + 1) if done else 0, _STAGED)


# ---------------------------------------------------------------- lifecycle and counts


def _monthly(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.groupBy(month_start("creation_date").alias("creation_month"), "product_name").agg(
        F.count(F.lit(1)).alias("gross"), F.count_if(F.col("is_confirmed")).alias("net")
    )


def _facts(batch: DataFrame) -> DataFrame:
    """The facts that one micro-batch adds, merged per order and product."""
    events = _staged(batch).withColumns({"has_events": F.lit(True), "is_placement": F.lit(False)})
    placed = _placed(batch).where("order_id is not null").withColumns({"has_events": F.lit(False), "is_placement": F.lit(True)})
    flags = [F.coalesce(F.max(c), F.lit(False)) for c in ("has_events", "is_test_order", "is_placement")]
    both = events.unionByName(placed, allowMissingColumns=True).groupBy("order_id", "product_name")
    return both.agg(*O.lifecycle_facts(), *flags).toDF(*_FACTS.fieldNames())


def _changed_lifecycle(state: ReplayState, batch_id: int) -> DataFrame:
    """The lifecycle rows of all orders that a micro-batch names, from what it and the earlier ones tell of them."""
    facts = state.read_parts("facts", batch_id + 1, _FACTS, with_load=True)
    if batch_id:
        # A few other orders pass the filter, with all their rows; they go once each order's last load is known.
        facts = likely_matches(facts, facts.where(F.col("load") == batch_id), "order_id", FILTER)
        merged = [F.max(c).alias(c) for c in facts.columns[2:]]
        facts = facts.groupBy("order_id", "product_name").agg(*merged)
    # An order has one row for each of its products here, however many events it has.
    order = Window.partitionBy("order_id")
    facts = facts.withColumns({c: F.max(c).over(order) for c in ("load", "is_invalid_order", "is_placement")})
    return O.lifecycle_rows(facts.where((F.col("load") == batch_id) & F.col("has_events") & ~F.col("is_invalid_order")))


def _rows_of(df: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``df`` that belong to one of ``orders``; most others are dropped before any shuffle."""
    return join_on_key(likely_matches(df, orders, "order_id", FILTER), orders, ["order_id"], "left_semi", null_safe=True)


def _lifecycle_before(state: ReplayState, batch_id: int, orders: DataFrame | None = None) -> DataFrame:
    """The lifecycle before a micro-batch, of all orders or just ``orders``: each order as the last batch that named it left it."""
    rows = state.read_parts("lifecycle", batch_id, _LIFECYCLE, with_load=True)
    named = state.read_parts("facts", batch_id, _FACTS, with_load=True).select("order_id", "load")
    if orders is not None:
        rows, named = _rows_of(rows, orders), _rows_of(named, orders)
    last = named.groupBy("order_id").agg(F.max("load").alias("load"))
    return join_on_key(rows, last, ["order_id", "load"], "left_semi", null_safe=True).select(*_LIFECYCLE.fieldNames())


def lifecycle_batch(state: ReplayState, batch: DataFrame, batch_id: int, with_counts: bool = True) -> None:
    """Fold one micro-batch into the stored lifecycle and monthly counts.

    What the batch tells of each order is stored as a row of facts. Every order
    named by the batch (by an event or a placement) is then recomputed from its
    facts of all batches. Its new rows are added to the lifecycle table with the
    number of the batch and take the place of its older ones; a test order gets
    none. So a batch writes what it changes and not the whole table, and earlier
    events are not read again. The counts change by the recomputed rows minus the
    replaced rows, so earlier contributions are retracted rather than counted twice.
    """
    state.write_part("facts", batch_id, _facts(batch))
    state.write_part("lifecycle", batch_id, _changed_lifecycle(state, batch_id))
    if not with_counts:
        state.commit(batch_id, None)
        return

    is_new = F.col("load") == batch_id
    named = state.read_parts("facts", batch_id + 1, _FACTS, with_load=True).where(is_new).select("order_id").distinct()
    fresh = state.read_parts("lifecycle", batch_id + 1, _LIFECYCLE, with_load=True).where(is_new)
    delta = _monthly(fresh).unionByName(
        _monthly(_lifecycle_before(state, batch_id, named)).select("creation_month", "product_name", (-F.col("gross")).alias("gross"), (-F.col("net")).alias("net"))
    )
    counts = state.read_version("counts", batch_id - 1, _COUNTS).unionByName(delta)
    counts = counts.groupBy("creation_month", "product_name").agg(
        F.sum("gross").cast("bigint").alias("gross"), F.sum("net").cast("bigint").alias("net")
    ).where(F.col("gross") != 0)
    state.write_version("counts", batch_id, counts)
    state.commit(batch_id, None)


def start_lifecycle(stream: DataFrame, state_dir: str, checkpoint_dir: str, with_counts: bool = True) -> StreamingQuery:
    """Start maintaining the lifecycle (and, unless ``with_counts`` is off, the
    monthly counts) from the stream, with no lookback: late events are
    applied whatever their age."""
    state = ReplayState(stream.sparkSession, state_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: lifecycle_batch(state, df, bid, with_counts))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _last_batch(state: ReplayState) -> int:
    done = state.progress()
    return done[-1]["load_index"] if done else -1


def current_lifecycle(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lifecycle table after the last committed micro-batch."""
    state = ReplayState(spark, state_dir)
    return _lifecycle_before(state, _last_batch(state) + 1)


def current_monthly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly gross and confirmed counts after the last committed micro-batch,
    as the long table of :func:`salesledger.plans.orders.monthly_order_counts`."""
    state = ReplayState(spark, state_dir)
    c = state.read_version("counts", _last_batch(state), _COUNTS)
    long = c.select(
        "creation_month", "product_name",
        F.explode(F.array(
            F.struct(F.lit("GROSS_ORDER").alias("order_type"), F.col("gross").alias("cnt_orders")),
            F.struct(F.lit("NET_ORDER").alias("order_type"), F.col("net").alias("cnt_orders")),
        )).alias("x"),
    )
    return long.where(F.col("x.cnt_orders") > 0).select(
        F.col("x.order_type").alias("order_type"), "creation_month", "product_name",
        F.col("x.cnt_orders").alias("cnt_orders"),
    )
