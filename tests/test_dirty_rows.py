"""Rows with NULLs, malformed documents and files that don't agree, made up for the tests or from the odd tables."""

import datetime as dt

import pytest

from salesledger import jobs
from salesledger.plans import partners, rates
from salesledger.plans.commissions import volume_bonus
from salesledger.sources.text import read_csv_text
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

DAY = dt.date


def test_documents_without_keys_miss_all_of_them(spark):
    raw = spark.createDataFrame([(1, "[1,2]"), (2, '"x"'), (3, "not json"), (4, None)], "_id long, load_result string")
    found = rates.validate_rate_documents(raw).collect()
    missing = {(i, f"missing_key:{k}") for i in range(1, 5) for k in ("amount", "base", "date", "rates")}
    assert {(r["_id"], r["rule"]) for r in found} == missing


def test_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_partner_history_with_missing_dates_and_names(spark):
    loads = [
        [("a", "x", DAY(2024, 1, 1)), ("b", "x", None), (None, "x", DAY(2024, 1, 1))],
        [("a", "y", None), ("b", "y", DAY(2024, 2, 1)), (None, "y", DAY(2024, 2, 1))],
        [("a", "z", DAY(2024, 3, 1))],
    ]
    schema = "product_name string, partner_name string, updated_on date"
    history = partners.empty_history(spark)
    for load in [*loads, loads[-1]]:
        history = partners.apply_partner_load(history, spark.createDataFrame(load, schema))
    staged = [(n, *row) for n, load in enumerate(loads) for row in load]
    closed = partners.partner_history_closed_form(spark.createDataFrame(staged, f"_added_on int, {schema}"))
    want = [
        ("a", "x", DAY(2024, 1, 1), DAY(2024, 3, 1)), ("a", "z", DAY(2024, 3, 1), None), ("b", "x", None, None),
        (None, "x", DAY(2024, 1, 1), DAY(2024, 2, 1)), (None, "y", DAY(2024, 2, 1), None),
    ]
    columns = ["product_name", "partner_name", "valid_from", "valid_to"]
    assert_same_rows(rows_of_spark(history.select(*columns)), want)
    assert_same_rows(rows_of_spark(closed.select(*columns)), want)


def test_partner_history_of_odd_tables_has_one_open_version_per_product(spark):
    open_ = [r.product_name for r in jobs.partner_history(spark, data_dir("odd")).where("valid_to is null").collect()]
    assert ".TOOLS" in open_ and len(open_) == len(set(open_))


def test_confirmed_order_without_id_earns_its_net_bonus(spark):
    month = DAY(2024, 1, 1)
    orders = [(None, "p", DAY(2024, 1, 2), True), (1, "p", DAY(2024, 1, 1), True)]
    lifecycle = spark.createDataFrame(orders, "order_id long, product_name string, creation_date date, is_confirmed boolean")
    counts = spark.createDataFrame(
        [("p", month, "GROSS_ORDER", 2), ("p", month, "NET_ORDER", 2)],
        "product_name string, creation_month date, order_type string, cnt_orders long",
    )
    bonus = spark.createDataFrame(
        [("r", "p", DAY(2020, 1, 1), DAY(2030, 1, 1), 1, 5.0)],
        "_check_sum string, product_name string, start_date date, end_date date, "
        "proportional_provision_target_value long, proportional_provision_value double",
    )
    found = rows_of_spark(volume_bonus(lifecycle, counts, bonus))
    # Orders without an id come first within a day, later days after earlier ones.
    assert_same_rows(found, [(None, 5.0, 5.0), (1, 0.0, 0.0)])
