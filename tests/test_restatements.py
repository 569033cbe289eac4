"""Statements after each load, against order marts built from only what had arrived by then."""

import pytest
from pyspark.sql import functions as F

from salesledger import jobs
from salesledger.functions import month_start
from salesledger.sources.raw import Raw
from tests.conftest import data_dir

TIMED = ["order_events", "placements", "commission_rules"]


def statement(spark, raw_dir):
    """Mart rows and net commission per creation month."""
    net = F.sum(F.col("net_base_provision") + F.col("net_placement_provision") + F.col("net_proportional_provision"))
    months = jobs.order_commission_mart(spark, raw_dir).groupBy(month_start("creation_date").alias("m"))
    return {r.m: (r.n, round(r.net, 2)) for r in months.agg(F.count("*").alias("n"), net.alias("net")).collect()}


def raw_tables(spark, source, folder, until=None, several_products=False):
    raw = Raw(spark, source, spread=False)
    for name in [*TIMED, "product_hierarchy", "rule_product_map"]:
        table = getattr(raw, name)
        if several_products and name == "order_events":
            # Made up for the test: one order in seven is delivered under a second product from some event on.
            order = F.get_json_object("load_result", "$.ORDER_ID").cast("long")
            other = F.regexp_replace("load_result", r'("PRODUCT_NAME": *")[^"]*', "$1" + several_products)
            table = table.withColumn("load_result", F.when((order % 7 == 0) & (F.col("_id") % 2 == 0), other).otherwise(F.col("load_result")))
        if until is not None and name in TIMED:
            table = table.where(F.col("_added_on") <= F.lit(until))
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("mixed", [False, True])
def test_statements_equal_marts_of_their_time(spark, tmp_path, mixed):
    source = data_dir("sf0.001")
    busiest = jobs.volume_bonus(spark, source).join(jobs.order_lifecycle(spark, source), "order_id").groupBy("product_name").count()
    product = busiest.orderBy(F.desc("count")).first().product_name if mixed else False
    raw = raw_tables(spark, source, tmp_path / "all", several_products=product)
    found = {}
    for r in jobs.commission_restatements(spark, raw).collect():
        assert (r.stated_on, r.creation_month) not in found
        found[r.stated_on, r.creation_month] = r
    times = sorted({t for t, _ in found})
    assert len(times) == 28
    for n in (0, 9, 20, 27):
        then = raw_tables(spark, raw, tmp_path / f"load-{n}", until=times[n])
        assert {m: (r.orders, round(r.net_total, 2)) for (t, m), r in found.items() if t == times[n]} == statement(spark, then)
    for (t, m), r in found.items():
        before = found.get((times[times.index(t) - 1], m)) if t != times[0] else None
        assert r.net_change == (None if before is None else pytest.approx(r.net_total - before.net_total, abs=0.0051))
