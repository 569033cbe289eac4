"""How later loads changed each month's commission statement.

No statement is rebuilt. What a load changes in an order is kept as added and
subtracted counts per product and creation day, and running sums of these give
every statement. Rules and hierarchy ranges treat all orders of a product and day
alike, and so does the volume bonus: how many of a day's confirmed orders lie
beyond the target follows from the counts of the days before. Only an order that
was delivered under several products, whose mart rows multiply one another, is
counted by itself, at its own place within the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import month_start
from salesledger.operators.joins import asof_join_forward, broadcast_checked, join_on_key
from salesledger.operators.windows import dedupe
from salesledger.plans.commissions import map_rules
from salesledger.session import checkpoint_root

_CELL = ["product_name", "created", "place", "alone"]
_COUNTS = ["orders", "confirmed", "placed"]


def _in_load(df: DataFrame, loads: DataFrame) -> DataFrame:
    """``df`` with the number of the first statement that covers each row; rows after the last one go."""
    return asof_join_forward(df, loads, "_added_on", "stated_on", ["load"])


def _order_states(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Each valid order and product from load ``load`` to before load ``until`` (NULL: to the last), while nothing changes.

    Events are first summed up per order, product and load, so that a window holds few rows whatever the order's events.
    """
    confirmed = (F.col("status_name") == "CONFIRMED") & F.col("status_change_date").isNotNull()
    changes = events.groupBy("order_id", "product_name", "load").agg(
        F.max("creation_date").alias("created"),
        F.coalesce(F.bool_or(confirmed), F.lit(False)).alias("confirmed"),
        F.coalesce(F.bool_or("is_test_order"), F.lit(False)).alias("is_test"),
    )
    placed = placements.groupBy("order_id").agg(F.min("load").alias("placed_load"))
    changes = join_on_key(changes, placed, ["order_id"], "left")
    order, row = Window.partitionBy("order_id"), Window.partitionBy("order_id", "product_name").orderBy("load")
    product = F.struct("product_name")
    return changes.select(
        "order_id", "product_name", "load", "placed_load",
        F.max("created").over(row).alias("created"),
        F.max("confirmed").over(row).alias("confirmed"),
        F.least(F.lead("load").over(row), F.min(F.when(F.col("is_test"), F.col("load"))).over(order)).alias("until"),
        (F.col("order_id").isNull() | (F.min(product).over(order) != F.max(product).over(order))).alias("alone"),
    ).where("until is null or load < until")


def _placed_in_day(states: DataFrame) -> DataFrame:
    """``states`` with ``place``: the order itself if it is counted alone, else the last such order before it on its day."""
    own = states.where("alone and order_id is not null").select(
        F.col("product_name").alias("__product"), F.col("created").alias("__day"), F.col("order_id").alias("__from")
    )
    to = F.lead("__from").over(Window.partitionBy("__product", "__day").orderBy("__from"))
    ranges, _ = broadcast_checked(own.distinct().withColumn("__to", to))
    # The ranges of a day don't overlap, so no row is multiplied.
    inside = (F.col("__from") <= F.col("order_id")) & (F.col("__to").isNull() | (F.col("order_id") < F.col("__to")))
    same_day = F.col("product_name").eqNullSafe(F.col("__product")) & F.col("created").eqNullSafe(F.col("__day"))
    return states.join(ranges, same_day & inside, "left").withColumnRenamed("__from", "place")


def _counts_by_load(states: DataFrame, last: int) -> DataFrame:
    """Orders, confirmed orders and confirmed orders placed with a partner, per cell and load."""
    one, confirmed = F.lit(1), F.col("confirmed").cast("int")
    placed_from = F.greatest("load", "placed_load")
    is_placed = F.col("placed_load").isNotNull() & (F.col("until").isNull() | (placed_from < F.col("until")))
    placed = F.when(is_placed, confirmed).otherwise(0)

    def change(load: Column, *counts: Column) -> Column:
        return F.struct(load.alias("load"), *(c.alias(name) for c, name in zip(counts, _COUNTS)))

    changes = F.array(
        change(F.col("load"), one, confirmed, F.lit(0)),
        change(placed_from, F.lit(0), F.lit(0), placed),
        change(F.col("until"), -one, -confirmed, -placed),
    )
    cells = states.select(*_CELL, F.inline(changes)).where("load is not null")
    cells = cells.groupBy(*_CELL, "load").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    by_load = Window.partitionBy(*_CELL).orderBy("load")
    until = F.lead("load", 1, last + 1).over(by_load)
    so_far = cells.select(*_CELL, "load", until.alias("until"), *(F.sum(c).over(by_load).alias(c) for c in _COUNTS))
    return so_far.where("orders > 0").withColumn("load", F.explode(F.expr("sequence(load, until - 1)"))).drop("until")


def _rules_by_product(rules: DataFrame, rule_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Each product's rules with the loads during which they count.

    Of repeated deliveries of a rule the one with the least ``_id`` counts, from its arrival on.
    """
    firsts = dedupe(_in_load(rules, loads), ["_check_sum", "load"], ["_id"])
    by_load = Window.partitionBy("_check_sum").orderBy("load")
    least_before = F.min("_id").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.withColumn("before", least_before).where("before is null or _id < before")
    timed = map_rules(firsts.withColumn("until", F.lead("load").over(by_load)), rule_map, "load", "until")
    rule = F.struct(
        "load", "until", "start_date", "end_date",
        F.coalesce("base_provision_value", F.lit(0.0)).alias("base"),
        F.col("placement_provision_value").alias("placement"),
        F.col("proportional_provision_target_value").alias("target"),
        F.coalesce("proportional_provision_value", F.lit(0.0)).alias("bonus"),
    )
    return timed.groupBy("product_name").agg(F.collect_list(rule).alias("rules"))


def _sum(rules: Column, amount) -> Column:
    return F.aggregate(rules, F.lit(0.0), lambda total, r: total + amount(r))


def _priced(cells: DataFrame, rules: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Mart rows and net commission of each cell and load."""
    ranges = hierarchy.groupBy("product_name").agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("ranges"))
    for small in (rules, ranges):
        cells = join_on_key(cells, small, ["product_name"], "left", broadcast_right=broadcast_checked(small)[1])
    cells = cells.withColumn("creation_month", month_start("created"))
    month = Window.partitionBy("product_name", "creation_month", "load")
    earlier = month.orderBy("created", F.col("place").asc_nulls_first(), F.col("alone").desc())
    cells = cells.withColumns(
        {
            "month_orders": F.sum("orders").over(month),
            "before": F.coalesce(F.sum("confirmed").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        }
    )

    def in_force(day: str) -> Column:
        known = F.filter("rules", lambda r: (r["load"] <= F.col("load")) & (r["until"].isNull() | (F.col("load") < r["until"])))
        return F.filter(known, lambda r: F.col(day).between(r["start_date"], r["end_date"]))

    def number(found: Column) -> Column:
        return F.coalesce(F.when(found.isNotNull(), F.size(found)), F.lit(0))

    def beyond(r: Column) -> Column:
        """The cell's confirmed orders after the first ``target`` of the month."""
        over = F.col("before") + F.col("confirmed") - r["target"]
        return F.greatest(F.lit(0), F.least(F.col("confirmed"), over)) * r["bonus"]

    base = in_force("created")
    placement = F.filter(base, lambda r: r["placement"].isNotNull())
    bonus = F.filter(in_force("creation_month"), lambda r: F.col("month_orders") > r["target"])
    times = F.greatest(number(placement), F.lit(1))
    flat = F.col("confirmed") * times * _sum(base, lambda r: r["base"])
    flat += F.col("placed") * number(base) * _sum(placement, lambda r: r["placement"])
    hierarchy_rows = number(F.filter("ranges", lambda r: F.col("created").between(r["valid_from"], r["valid_to"])))
    totals = {
        "flat_rows": number(base) * times,
        "flat": F.coalesce(flat, F.lit(0.0)),
        "bonus_rows": number(bonus),
        "bonus": F.coalesce(_sum(bonus, beyond), F.lit(0.0)),
    }
    cells = cells.withColumns(totals | {"hierarchy_rows": F.greatest(hierarchy_rows, F.lit(1))})
    # Amounts find mart rows by order id: an order shares them among its products, and rows without an id get none.
    same_order = Window.partitionBy("place", "load")
    shared = cells.where("alone and place is not null").withColumns({c: F.sum(c).over(same_order) for c in totals})
    without_id = cells.where("alone and place is null").withColumns({c: F.lit(0) for c in totals})
    cells = cells.where("not alone").unionByName(shared).unionByName(without_id)
    flat_rows, bonus_rows = F.greatest("flat_rows", F.lit(1)), F.greatest("bonus_rows", F.lit(1))
    return cells.select(
        "load", "creation_month",
        (F.col("orders") * F.col("hierarchy_rows") * flat_rows * bonus_rows).alias("orders"),
        (F.col("hierarchy_rows") * (F.col("flat") * bonus_rows + F.col("bonus") * flat_rows)).alias("net"),
    )


def commission_restatements(
    events: DataFrame, placements: DataFrame, rules: DataFrame, rule_map: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """``stated_on, creation_month, orders, net_total, net_change``: every month's statement after every load of events.

    A statement is the order mart as it was then: from the staged ``events``,
    ``placements`` and ``rules`` (with their ``_added_on``) that had arrived, and
    from today's mappings. ``net_change`` compares with the load before and is
    NULL if the month had no orders then. Orders without a creation date share a
    month that is NULL.
    """
    checkpoint_root(events.sparkSession)
    times = events.select(F.col("_added_on").alias("stated_on")).where("stated_on is not null").distinct()
    # One row per load, so the numbering fits one task.
    loads = times.withColumn("load", F.row_number().over(Window.orderBy("stated_on"))).checkpoint()
    states = _order_states(_in_load(events, loads), _in_load(placements, loads)).checkpoint()
    cells = _counts_by_load(_placed_in_day(states), loads.count())
    priced = _priced(cells, _rules_by_product(rules, rule_map, loads), hierarchy)
    months = priced.groupBy("load", "creation_month").agg(F.sum("orders").alias("orders"), F.sum("net").alias("net_total"))
    by_load = Window.partitionBy("creation_month").orderBy("load")
    follows = F.lag("load").over(by_load) == F.col("load") - 1
    change = F.when(follows, F.round(F.col("net_total") - F.lag("net_total").over(by_load), 2))
    months = months.withColumn("net_change", change)
    return months.join(F.broadcast(loads), "load").select(
        "stated_on", "creation_month", F.col("orders").cast("long").alias("orders"), "net_total", "net_change"
    )
