"""Domain jobs on small hand-worked inputs. All rows here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salesledger.plans import checks as K
from salesledger.plans import commissions as C
from salesledger.plans import orders as O
from salesledger.plans import rates as X
from salesledger.plans import ratings as R
from salesledger.plans.contracts import publish_sound
from salesledger.sources.published import PublishedTables
from salesledger.sources.tables import write_table

D = dt.date
T0 = dt.datetime(2024, 7, 1, 3, 0)


def raw_docs(spark, docs, added_on=T0):
    rows = [(i + 1, added_on, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "_id bigint, _added_on timestamp_ntz, load_result string")


def event(order, status, day, created=None, test="false", product="P"):
    return {"ORDER_ID": str(order), "STATUS_NAME": status, "PRODUCT_NAME": product,
            "CREATION_DATE": created or day, "STATUS_CHANGE_DATE": day, "IS_TEST_ORDER": test}


def no_placements(spark):
    return spark.createDataFrame([], "_id bigint, _added_on timestamp_ntz, order_id bigint")


def test_stage_events_reads_text_and_flags(spark):
    docs = [event(1, "CREATED", "2023-01-01", test="TRUE"),
            {"ORDER_ID": "2", "STATUS_NAME": " created", "CREATION_DATE": "2023-01-02",
             "STATUS_CHANGE_DATE": "2023-01-02", "IS_TEST_ORDER": "False", "EXTRA": "x"}]
    rows = O.stage_order_events(raw_docs(spark, docs)).orderBy("_id").collect()
    assert rows[0].is_test_order is True and rows[1].is_test_order is False
    assert rows[1].status_name == " created" and rows[1].product_name is None


@pytest.mark.parametrize("bad", [{"CREATION_DATE": "2023-13-01"}, {"ORDER_ID": "12a"}, {"IS_TEST_ORDER": "yes"}])
def test_stage_events_fails_on_values_that_do_not_convert(spark, bad):
    doc = event(1, "CREATED", "2023-01-01") | bad
    with pytest.raises(Exception):
        O.stage_order_events(raw_docs(spark, [doc])).collect()


def test_stage_events_fails_on_malformed_document(spark):
    with pytest.raises(Exception):
        O.stage_order_events(raw_docs(spark, ['{"ORDER_ID": "1",'])).collect()


def test_test_flag_spreads_over_all_events_of_an_order(spark):
    docs = [event(1, "CREATED", "2023-01-01"), event(1, "CONFIRMED", "2023-01-03"),
            event(2, "CREATED", "2023-01-01", test="true"),
            event(3, "CREATED", "2023-01-01"), event(3, "CANCELLED", "2023-01-02", test="true")]
    staged = O.stage_order_events(raw_docs(spark, docs))
    got = sorted((r.order_id, r.is_invalid_order) for r in O.clean_order_events(staged, no_placements(spark)).collect())
    assert got == [(1, False), (1, False), (2, True), (3, True), (3, True)]


def lifecycle_of(spark, docs, placed=()):
    staged = O.stage_order_events(raw_docs(spark, docs))
    places = spark.createDataFrame([(i, T0, p) for i, p in enumerate(placed)], "_id bigint, _added_on timestamp_ntz, order_id bigint")
    return O.order_lifecycle(O.clean_order_events(staged, places))


def test_lifecycle_milestones(spark):
    docs = [event(1, "CREATED", "2023-01-01"), event(1, "CONFIRMED", "2023-01-05", created="2023-01-01"),
            event(2, "CREATED", "2023-01-01"), event(2, "IN_PROGRESS", "2023-01-04", created="2023-01-01"),
            event(2, "CONFIRMED", "2023-01-04", created="2023-01-01"), event(2, "CONFIRMED", "2023-01-04", created="2023-01-01"),
            event(3, "CREATED", "2023-01-01"), event(3, "confirmed", "2023-01-02", created="2023-01-01")]
    rows = {r.order_id: r for r in lifecycle_of(spark, docs, placed=[2, 2]).collect()}
    assert rows[1].forwarding_date == D(2023, 1, 5) and rows[1].is_confirmed and rows[1].current_status == "CONFIRMED"
    assert rows[2].current_status == "CONFIRMED" and rows[2].is_placement and rows[2].forwarding_date == D(2023, 1, 4)
    assert rows[3].current_status == "confirmed" and not rows[3].is_confirmed and not rows[3].is_forwarded


def test_monthly_counts_have_no_zero_net_row(spark):
    docs = [event(1, "CREATED", "2023-01-01"), event(2, "CREATED", "2023-01-02")]
    got = [(r.order_type, r.cnt_orders) for r in O.monthly_order_counts(lifecycle_of(spark, docs)).collect()]
    assert got == [("GROSS_ORDER", 2)]


def rules_for(spark, target=2, value=5.0, start="2023-01-01"):
    docs = [{"productName": "ruleP", "start": start, "end": "2023-12-31",
             "provision": {"baseProvision": 10, "placementProvision": "3.5",
                           "proportionalProvision": {"target": target, "unit": "month", "value": value}}}]
    staged = C.stage_commission_rules(raw_docs(spark, docs))
    rmap = spark.createDataFrame([("ruleP", "P")], "provision_rules_product_name string, product_name string")
    return C.clean_commission_rules(staged, rmap)


def test_volume_bonus_gross_and_net_numbering(spark):
    docs = []
    for k in range(1, 6):
        docs.append(event(k, "CREATED", f"2023-01-0{k}"))
        if k in (1, 3, 5):
            docs.append(event(k, "CONFIRMED", "2023-01-20", created=f"2023-01-0{k}"))
    lc = lifecycle_of(spark, docs)
    bonus = C.volume_bonus(lc, O.monthly_order_counts(lc), C.bonus_rules(rules_for(spark)))
    got = sorted((r.order_id, r.gross_proportional_provision, r.net_proportional_provision) for r in bonus.collect())
    assert got == [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 5.0, 0.0), (4, 5.0, 0.0), (5, 5.0, 5.0)]


def test_volume_bonus_numbers_all_and_confirmed_orders_in_one_go(spark, tmp_path, monkeypatch):
    docs = [event(k, "CREATED", f"2023-01-0{k}") for k in range(1, 6)] + [event(1, "CONFIRMED", "2023-01-20", created="2023-01-01")]
    lc = write_table(lifecycle_of(spark, docs), str(tmp_path / "lifecycle"))
    numbered, number = [], C.number_against_targets
    monkeypatch.setattr(C, "number_against_targets", lambda *a, **k: numbered.append(1) or number(*a, **k))
    bonus = C.volume_bonus(lc, O.monthly_order_counts(lifecycle_of(spark, docs)), C.bonus_rules(rules_for(spark)))
    # Orders on days that reach a target are kept by now; the others come from one more read.
    assert len(numbered) == 1
    assert bonus._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_volume_bonus_needs_count_above_target_and_rule_on_first_day(spark):
    docs = [event(k, "CREATED", f"2023-01-0{k}") for k in range(1, 3)]
    lc = lifecycle_of(spark, docs)
    counts = O.monthly_order_counts(lc)
    assert C.volume_bonus(lc, counts, C.bonus_rules(rules_for(spark, target=2))).count() == 0
    assert C.volume_bonus(lc, counts, C.bonus_rules(rules_for(spark, target=1, start="2023-01-15"))).count() == 0


def test_order_outside_every_rule_keeps_its_mart_row(spark):
    docs = [event(1, "CREATED", "2022-06-01"), event(2, "CREATED", "2023-03-01"), event(2, "CONFIRMED", "2023-03-02", created="2023-03-01")]
    lc = lifecycle_of(spark, docs, placed=[2])
    rules = rules_for(spark)
    flat = C.flat_commissions(lc, C.base_rules(rules), C.placement_rules(rules))
    bonus = C.volume_bonus(lc, O.monthly_order_counts(lc), C.bonus_rules(rules))
    h = spark.createDataFrame([("G", "T", "P", D(1970, 1, 1), D(9999, 12, 31))],
                              "product_group string, product_type string, product_name string, valid_from date, valid_to date")
    rows = {r.order_id: r for r in C.order_mart(lc, h, flat, bonus).collect()}
    r1 = rows[1]
    assert r1.gross_base_provision is None
    assert [r1[c] for c in C.AMOUNT_COLUMNS[1:]] == [0.0] * 5
    r2 = rows[2]
    assert (r2.gross_base_provision, r2.net_base_provision, r2.gross_placement_provision, r2.net_placement_provision) == (10.0, 10.0, 3.5, 3.5)


def test_rule_checksum_ignores_layout_and_quoting(spark):
    a = '{"productName":"r","start":"2023-01-01","end":"2023-12-31","provision":{"baseProvision":75.5}}'
    b = '{\n  "end": "2023-12-31", "productName": "r",\n "provision": {"baseProvision": "75.5"}, "start": "2023-01-01"}'
    rows = C.stage_commission_rules(raw_docs(spark, [a, b])).drop("_id").collect()
    assert rows[0] == rows[1]


def test_bonus_target_must_be_whole(spark):
    docs = [{"productName": "ruleP", "start": "2023-01-01", "end": "2023-12-31",
             "provision": {"baseProvision": 1, "proportionalProvision": p}} for p in
            [{"target": "12.5", "unit": "month", "value": 3}, {}, {"target": "7", "unit": "quarter", "value": "2.5"}]]
    docs = [d | {"start": f"2023-0{i + 1}-01"} for i, d in enumerate(docs)]
    rmap = spark.createDataFrame([("ruleP", "P")], "provision_rules_product_name string, product_name string")
    got = sorted((r.proportional_provision_target_value, r.proportional_provision_value) for r in
                 C.clean_commission_rules(C.stage_commission_rules(raw_docs(spark, docs)), rmap).collect()
                 if r.proportional_provision_target_value is not None)
    assert got == [(7, 2.5)]


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, rating_date date, rating int, tool string")


def test_clean_ratings_validity_and_mapping(spark):
    rows = [("ab-1", D(2023, 1, 1), -1, "formpulse"), ("ab-2", D(2023, 1, 1), 0, " askbird"),
            ("ab-3", D(2023, 1, 1), 10, None), ("ab-4", D(2023, 1, 1), 11, "x"), ("ab-5", D(2023, 1, 1), 9, "x"),
            ("zz-6", D(2023, 1, 1), 9, "x"), ("AB-7", D(2023, 1, 1), 9, "x"), (None, D(2023, 1, 1), 9, "x"),
            ("ab--8", D(2023, 1, 1), None, "x")]
    ab = spark.createDataFrame([("ab", "P")], "product_abbreviation string, product_name string")
    exc = spark.createDataFrame([(5,)], "order_id bigint")
    got = {r.order_id: (r.is_valid_rating, r.rating_tool) for r in R.clean_ratings(ratings_df(spark, rows), ab, exc).collect()}
    assert got == {1: (False, "FORMPULSE"), 2: (True, " ASKBIRD"), 3: (True, None), 4: (False, "X"),
                   5: (False, "X"), 8: (False, "X")}


def test_nps_shares_round_each_share_first(spark):
    rows = [(r,) for r in (0, 9, 10)]
    df = spark.createDataFrame(rows, "rating_value int").select(
        F.lit(2023).alias("survey_calendar_year"), F.lit(1).alias("survey_calendar_month"),
        F.lit("G").alias("product_group"), F.lit("T").alias("product_type"), F.lit("P").alias("product_name"), "rating_value")
    out = {r.aggregation_level: r for r in R.nps_mart(df).collect()}
    assert set(out) == {"TOTAL", "PRODUCT_GROUP", "PRODUCT_TYPE", "PRODUCT_NAME"}
    t = out["TOTAL"]
    assert (t.detractors_share, t.indifferents_share, t.promotors_share, t.net_promotor_score) == (33.33, 0.0, 66.67, 33.34)
    assert (t.product_group, t.product_type, t.product_name) == ("TOTAL", "TOTAL", "TOTAL")


def test_rate_document_rules(spark):
    docs = ['{"amount": 1, "base": "EUR", "date": "2023-01-31", "rates": {"USD": 1.1}}',
            '{"amount": "1", "base": "eur", "date": "2023-02-30", "rates": {"USD": "1.1", "GBP": 1}, "x": 1}',
            '{"amount": -2, "date": 20230131, "rates": {}}']
    got = sorted((r._id, r.rule) for r in X.validate_rate_documents(raw_docs(spark, docs)).collect())
    assert got == sorted([
        (2, "type:amount"), (2, "enum:base"), (2, "format:date"), (2, "type:rates.USD"), (2, "extra_key:x"),
        (2, "extra_key:rates.GBP"),
        (3, "missing_key:base"), (3, "minimum:amount"), (3, "type:date"), (3, "missing_key:rates.USD"),
    ])


def test_event_row_checks_in_one_scan(spark):
    docs = [event(1, "CREATED", "2023-01-02", created="2023-01-01"), event(2, "created", "2026-01-01", product=" ")]
    v = K.event_row_violations(O.stage_order_events(raw_docs(spark, docs)))
    got = sorted((r.check_name, r._id) for r in v.collect())
    assert got == sorted([("created_on_creation_date", 1), ("creation_not_future", 2), ("change_not_future", 2),
                          ("not_blank", 2), ("status_accepted", 2)])


def test_mart_contract_blocks_the_write(spark, tmp_path):
    docs = [event(1, "CREATED", "2023-01-01"), event(1, "CREATED", "2023-01-01", product="Q")]
    lc = lifecycle_of(spark, docs)
    rules = rules_for(spark)
    flat = C.flat_commissions(lc, C.base_rules(rules), C.placement_rules(rules))
    bonus = C.volume_bonus(lc, O.monthly_order_counts(lc), C.bonus_rules(rules))
    h = spark.createDataFrame([], "product_group string, product_type string, product_name string, valid_from date, valid_to date")
    mart = C.order_mart(lc, h, flat, bonus)
    published = PublishedTables(spark, str(tmp_path / "published"))

    def publish(rows, folder):
        found = publish_sound({"order_commission_mart": (folder, write_table(rows, folder))}, published)
        return {r.constraint_name: r.n for r in found.collect()}

    assert publish(mart, str(tmp_path / "first")) == {"order_id_unique": 2}
    assert published.names() == []
    assert publish(mart.where("product_name = 'P'"), str(tmp_path / "second")) == {}
    assert publish(mart, str(tmp_path / "third")) == {"order_id_unique": 2}
    assert [r.product_name for r in published.read("order_commission_mart").collect()] == ["P"]


def test_check_summary_lists_passing_checks(spark):
    stored = spark.createDataFrame([("a", "x"), ("a", "y"), ("c", "z")], "check_name string, failure string")
    got = {r.check_name: (r.failures, r.result, r.failing_checks) for r in K.check_summary(stored, ["a", "b", "c"]).collect()}
    assert got == {"a": (2, "FAIL", None), "b": (0, "PASS", None), "c": (1, "FAIL", None), "*": (2, "FAIL", "a,c")}


def test_mart_csv_export_reads_back_to_the_mart(spark, tmp_path):
    from salesledger.plans.exports import export_order_mart_csv
    from salesledger.sources.text import load_typed

    docs = [event(1, "CREATED", "2023-03-01"), event(1, "CONFIRMED", "2023-03-02", created="2023-03-01"),
            event(2, "CREATED", "2022-06-01", product='P,"x"')]
    lc = lifecycle_of(spark, docs, placed=[1])
    rules = rules_for(spark)
    flat = C.flat_commissions(lc, C.base_rules(rules), C.placement_rules(rules))
    bonus = C.volume_bonus(lc, O.monthly_order_counts(lc), C.bonus_rules(rules))
    h = spark.createDataFrame([("G", "T", "P", D(1970, 1, 1), D(9999, 12, 31))],
                              "product_group string, product_type string, product_name string, valid_from date, valid_to date")
    mart = C.order_mart(lc, h, flat, bonus)
    text = export_order_mart_csv(spark, mart, str(tmp_path / "export"))
    assert text.columns == mart.columns
    back = load_typed(text, mart.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)


def test_json_documents_lines_skip_blank_lines_before_numbering(spark, tmp_path):
    from salesledger.sources.text import read_json_documents

    path = tmp_path / "docs"
    path.mkdir()
    (path / "part-0.json").write_text('{"a": 1}\n\n{"a": "2"}\n')
    got = [(r.position, r.document) for r in read_json_documents(spark, str(path), "lines").orderBy("position").collect()]
    assert got == [(1, '{"a": 1}'), (2, '{"a": "2"}')]
    (path / "part-0.json").write_text('{"a": 1}\n{"a": \n')
    with pytest.raises(Exception):
        read_json_documents(spark, str(path), "lines").collect()


def test_order_flags_need_one_shuffle_of_the_events(spark):
    events = spark.createDataFrame(
        [(1, 7, "true"), (2, 7, "false"), (3, 8, None), (4, None, "true"), (5, None, "false"), (6, 9, "false")],
        "_id long, order_id long, is_test_order string",
    ).selectExpr(
        "_id", "order_id", "'CREATED' status_name", "'TEA' product_name", "date'2024-03-01' creation_date",
        "date'2024-03-01' status_change_date", "cast(is_test_order as boolean) is_test_order",
    )
    placements = spark.createDataFrame([(8,), (8,), (None,)], "order_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = O.clean_order_events(events, placements)
        plan = clean._jdf.queryExecution().sparkPlan().toString(), clean._jdf.queryExecution().executedPlan().toString()
        got = {r["_id"]: (r["is_invalid_order"], r["is_placement"]) for r in clean.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan[0].count("Join") == 1 and plan[1].count("Exchange hashpartitioning") <= 3
    assert got == {1: (True, False), 2: (True, False), 3: (False, True), 4: (True, False), 5: (True, False), 6: (False, False)}
