"""Generic operators on small rows built here, including NULL keys, ties and repeats."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from salesledger.operators import windows
from salesledger.operators.aggregates import guarded_correlation, hierarchy_rollup
from salesledger.operators.joins import asof_join_forward, validity_join
from salesledger.operators.quality import check_not_null, check_proportion
from salesledger.operators.sets import symmetric_diff
from salesledger.operators.windows import dedupe, number_rows, propagate_flag, window_count_distinct

D = dt.date


def test_validity_join_closed_range_edges(spark):
    fact = spark.createDataFrame([(1, "p", D(2023, 1, 1)), (2, "p", D(2023, 1, 31)), (3, "p", D(2023, 2, 1)), (4, None, D(2023, 1, 5))],
                                 "id int, product string, at date")
    dim = spark.createDataFrame([("p", D(2023, 1, 1), D(2023, 1, 31), 7.0)], "product string, lo date, hi date, v double")
    got = {r.id: r.v for r in validity_join(fact, dim, ["product"], "at", "lo", "hi", "left").collect()}
    assert got == {1: 7.0, 2: 7.0, 3: None, 4: None}


def test_validity_join_large_dimension_path_matches_broadcast(spark):
    fact = spark.createDataFrame([(i, "p" if i % 3 else "q", D(2023, 1, 1) + dt.timedelta(days=i)) for i in range(60)],
                                 "id int, product string, at date")
    dim = spark.createDataFrame([("p", D(2023, 1, 10), D(2023, 2, 5), 1.0), ("p", D(2023, 2, 1), D(9999, 12, 31), 2.0),
                                 ("q", D(1970, 1, 1), D(2023, 1, 20), 3.0)], "product string, lo date, hi date, v double")
    small = validity_join(fact, dim, ["product"], "at", "lo", "hi", "left").collect()
    large = validity_join(fact, dim, ["product"], "at", "lo", "hi", "left", row_limit=1).collect()
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, large), key=str)


def test_validity_join_half_open(spark):
    fact = spark.createDataFrame([(1, "p", D(2023, 6, 1)), (2, "p", D(2023, 5, 31))], "id int, product string, at date")
    dim = spark.createDataFrame([("p", D(2023, 1, 1), D(2023, 6, 1), "A"), ("p", D(2023, 6, 1), None, "B")],
                                "product string, lo date, hi date, v string")
    got = {r.id: r.v for r in validity_join(fact, dim, ["product"], "at", "lo", "hi", "inner", half_open=True).collect()}
    assert got == {1: "B", 2: "A"}


def test_asof_forward_inclusive_inner(spark):
    left = spark.createDataFrame([(D(2023, 1, 1),), (D(2023, 2, 1),), (D(2023, 3, 1),), (D(2023, 4, 1),)], "d date")
    right = spark.createDataFrame([(1, D(2023, 1, 31), 1.1), (2, D(2023, 3, 1), 1.3)], "_id int, rd date, r double")
    got = {r.d: r.rd for r in asof_join_forward(left, right, "d", "rd", ["rd", "r"], tiebreak="_id").collect()}
    assert got == {D(2023, 1, 1): D(2023, 1, 31), D(2023, 2, 1): D(2023, 3, 1), D(2023, 3, 1): D(2023, 3, 1)}


def test_number_rows_equals_row_number_with_hot_and_null_groups(spark):
    rows = [("hot", i % 7, i) for i in range(300)] + [("cold", 1, 1), ("cold", 0, 2), (None, 5, 3), (None, 5, 4)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    got = {(r.g, r.a, r.b): r.rn for r in number_rows(df, ["g"], ["a", "b"], "rn", num_partitions=5).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted([r for r in rows if r[0] == g], key=lambda x: (x[1], x[2])), start=1):
            expect[r] = i
    assert got == expect


def test_number_rows_global_is_gapless(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = sorted(r.n for r in number_rows(df, [], ["k"], "n", num_partitions=7).collect())
    assert got == list(range(1, 1001))


def test_dedupe_keeps_least_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 1, "w")], "k string, o int, v string")
    got = {r.k: r.v for r in dedupe(df, ["k"], ["o"]).collect()}
    assert got == {"a": "y", None: "w"}


def test_propagate_flag_groups_null_keys_and_never_null(spark):
    df = spark.createDataFrame([(1, False), (1, True), (2, None), (None, True), (None, False)], "k int, f boolean")
    got = sorted(((r.k, r.any_f) for r in propagate_flag(df, ["k"], "f", "any_f").collect()), key=str)
    assert got == sorted([(1, True), (1, True), (2, False), (None, True), (None, True)], key=str)


def test_window_count_distinct_ignores_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None), (2, None)], "k int, v string")
    got = sorted((r.k, r.n) for r in window_count_distinct(df, ["k"], "v", "n").collect())
    assert got == [(1, 2), (1, 2), (1, 2), (1, 2), (2, 0)]


def test_hierarchy_rollup_labels_and_null_groups(spark):
    df = spark.createDataFrame([(1, "G", "T", 1), (1, "G", None, 2), (1, None, "T", 3)], "m int, g string, t string, x int")
    out = hierarchy_rollup(df, ["m"], ["g", "t"], ["GROUP", "TYPE"], [F.sum("x").alias("s")])
    got = [(r.aggregation_level, r.g, r.t, r.s) for r in out.collect()]
    assert ("TOTAL", "TOTAL", "TOTAL", 6) in got
    assert ("GROUP", None, "TOTAL", 3) in got
    assert ("TYPE", "G", None, 2) in got
    assert len(got) == 1 + 2 + 3


def test_guarded_correlation(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert const.agg(guarded_correlation("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(guarded_correlation("x", "y")).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert line.agg(guarded_correlation("x", "y")).first()[0] > 0.99


def test_symmetric_diff_nulls_equal(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "y")], "k int, v string")
    got = sorted((r.side, r.v) for r in symmetric_diff(a, b, ("a", "b")).collect())
    assert got == [("a", "x"), ("b", "y")]


def test_check_proportion_strictly_above(spark):
    df = spark.createDataFrame([Row(ok=i < 99) for i in range(100)])
    assert check_proportion(df, F.col("ok"), 0.99).count() == 1
    df2 = spark.createDataFrame([Row(ok=True)] * 100 + [Row(ok=None)])
    assert check_proportion(df2, F.col("ok"), 0.99).count() == 0
    assert check_proportion(df.where("false"), F.col("ok"), 0.99).count() == 0


def test_check_not_null_one_scan(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "a", None), (3, "b", "c")], "_id int, a string, b string")
    got = sorted((r._id, r.column_name) for r in check_not_null(df, "_id", ["a", "b"]).collect())
    assert got == [(1, "a"), (2, "b")]


def test_add_audit_columns_continue_ids(spark):
    from salesledger.sources.tables import add_audit_columns

    df = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    out = add_audit_columns(df, ["v"], 41, dt.datetime(2024, 7, 8, 3, 0)).collect()
    assert sorted((r._id, r.v) for r in out) == [(42, "a"), (43, "b"), (44, "c")]
    assert {r._added_on for r in out} == {dt.datetime(2024, 7, 8, 3, 0)}


def test_month_ends_and_calendar(spark):
    from salesledger.functions import calendar, month_ends

    year = [r.month_end for r in month_ends(spark, D(2023, 1, 1), D(2023, 12, 31)).collect()]
    assert year[0] == D(2023, 1, 31) and year[-1] == D(2023, 12, 31) and len(year) == 12
    assert [r.month_end for r in month_ends(spark, D(2023, 1, 1), D(2023, 1, 31)).collect()] == [D(2023, 1, 31)]
    assert [r.month_end for r in month_ends(spark, D(2023, 1, 15), D(2023, 2, 1)).collect()] == [D(2023, 1, 31), D(2023, 2, 28)]
    days = {r.calendar_date: r for r in calendar(spark, D(2022, 12, 31), D(2023, 1, 2)).collect()}
    sat = days[D(2022, 12, 31)]
    assert (sat.calendar_day_name, sat.is_weekend, sat.calendar_week, sat.calendar_year, sat.calendar_quarter) == ("Saturday", True, 52, 2022, 4)
    mon = days[D(2023, 1, 2)]
    assert (mon.calendar_day_name, mon.is_weekend, mon.calendar_week) == ("Monday", False, 1)


def test_some_rows_are_also_numbered_among_themselves(spark):
    rows = [("TEA", dt.date(2024, 5, 1 + n // 3), n, flag) for n, flag in enumerate([True, False, None, True, True, False, True, True, None])]
    df = spark.createDataFrame(rows, "product string, day date, id long, paid boolean")
    targets = spark.createDataFrame([("TEA", 2)], "product string, target long")
    got = windows.number_against_targets(df, ["product"], "day", ["id"], targets, "place", {"paid_place": F.col("paid")})
    above = {r.id: (r.place > 2, r.paid_place and r.paid_place > 2) for r in got.collect()}
    assert got.columns == [*df.columns, "place", "paid_place"]
    assert above == {0: (False, False), 1: (False, None), 2: (True, None), 3: (True, False), 4: (True, True),
                     5: (True, None), 6: (True, True), 7: (True, True), 8: (True, None)}


def test_only_days_that_reach_a_target_are_numbered(spark, monkeypatch):
    days = [dt.date(2024, 5, d) for d in (1, 1, 2, 2, 2, 3, 3)]
    rows = [(p, d, n) for p in ("TEA", None) for n, d in enumerate(days)]
    df = spark.createDataFrame(rows, "product string, day date, id long")
    targets = spark.createDataFrame([("TEA", 3), ("TEA", 2)], "product string, target long")
    sorted_rows, number = [], windows.number_rows
    monkeypatch.setattr(windows, "number_rows", lambda df, *a: sorted_rows.append(df.count()) or number(df, *a))
    got = windows.number_against_targets(df, ["product"], "day", ["id"], targets).collect()
    assert sorted_rows == [3]
    # The second day holds the third place; all rows of another day share that day's first number.
    numbers = {(r.product, r.id): r.row_number for r in got}
    assert numbers == dict(zip([(p, n) for p in ("TEA", None) for n in range(7)], [1, 1, 3, 4, 5, 6, 6, 1, 1, 3, 3, 3, 6, 6]))
