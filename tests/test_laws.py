"""Laws of the incremental jobs and reconciliations on the smallest raw tables."""

import uuid

from pyspark.sql import functions as F

from salesledger import jobs
from salesledger.plans import partners as P
from salesledger.plans import reconcile as RC
from salesledger.plans import updates as U
from salesledger.plans.warehouse import Warehouse
from salesledger.sources.raw import Raw
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_partner_history_replay_equals_closed_form(spark, tmp_path):
    raw = data_dir("sf0.001")
    replayed = rows_of_spark(U.partner_history(spark, raw, fresh(tmp_path, "partners")))
    closed = rows_of_spark(P.partner_history_closed_form(Raw(spark, raw).partners))
    assert_same_rows(replayed, closed)


def test_order_update_resumes_where_it_stopped(spark, tmp_path):
    raw = data_dir("sf0.001")
    whole = U.incremental_order_update(spark, raw, fresh(tmp_path, "whole"))["lifecycle"]
    state = fresh(tmp_path, "resumed")
    U.incremental_order_update(spark, raw, state, until=20)
    resumed = U.incremental_order_update(spark, raw, state)["lifecycle"]
    assert_same_rows(rows_of_spark(resumed), rows_of_spark(whole))
    batch = rows_of_spark(jobs.order_lifecycle(spark, raw))
    assert abs(len(batch) - len(rows_of_spark(whole))) <= len(batch) // 50


def test_reconcile_commissions_finds_a_changed_amount(spark):
    raw = data_dir("sf0.001")
    w = Warehouse(spark, raw)
    check = RC.check_commission_sums(w.staged_events, w.staged_placements, w.clean_rules, w.raw.product_hierarchy)
    assert RC.reconcile_commissions(w.order_mart, check).count() == 0
    victim = w.order_mart.where(F.col("gross_base_provision").isNotNull()).orderBy("order_id").first().order_id
    changed = w.order_mart.withColumn(
        "net_placement_provision",
        F.when(F.col("order_id") == victim, F.col("net_placement_provision") + 1).otherwise(F.col("net_placement_provision")),
    )
    sides = sorted(r.side for r in RC.reconcile_commissions(changed, check).collect())
    assert sides == ["check", "mart"]


def test_reconcile_nps_finds_a_moved_rating(spark):
    raw = data_dir("sf0.001")
    w = Warehouse(spark, raw)
    check = RC.check_nps_counts(w.raw.ratings, w.raw.product_abbreviations, w.raw.rating_exceptions,
                                w.staged_events, w.raw.product_hierarchy)
    assert RC.reconcile_nps(w.nps_mart, check).count() == 0
    e = w.enriched_ratings
    victim = e.where(F.col("rating_value") == 10).orderBy("order_id").first().order_id
    moved = e.withColumn("rating_value", F.when(F.col("order_id") == victim, F.lit(5)).otherwise(F.col("rating_value")))
    from salesledger.plans import ratings as R

    diff = RC.reconcile_nps(R.nps_mart(moved), check).where("side = 'mart'")
    assert sorted(r.aggregation_level for r in diff.collect()) == ["PRODUCT_GROUP", "PRODUCT_NAME", "PRODUCT_TYPE", "TOTAL"]


def test_resumed_build_reads_finished_tables(spark, tmp_path):
    raw = data_dir("sf0.001")
    out = fresh(tmp_path, "build")
    first = rows_of_spark(Warehouse(spark, raw, out).order_mart)
    again = Warehouse(spark, raw, out, resume=True)
    assert_same_rows(rows_of_spark(again.order_mart), first)
    assert_same_rows(rows_of_spark(again.lifecycle), rows_of_spark(jobs.order_lifecycle(spark, raw)))


def test_daily_orders_wide_matches_brute_force(spark):
    import datetime as dt
    from collections import Counter

    from salesledger.plans import reports as Q

    raw = data_dir("sf0.001")
    mart = Warehouse(spark, raw).order_mart
    lo, hi = dt.date(2022, 1, 1), dt.date(2023, 12, 31)
    wide = Q.daily_orders_wide(mart, lo, hi).collect()
    rows = mart.select("creation_date", "product_name").collect()
    counts = Counter((r.creation_date, r.product_name) for r in rows if lo <= r.creation_date <= hi and r.product_name is not None)
    products = {p for _, p in counts}
    assert len(wide) == (hi - lo).days + 1
    assert set(wide[0].asDict()) == {"calendar_date"} | products
    for row in wide:
        for p in products:
            assert row[p] == counts.get((row.calendar_date, p))
