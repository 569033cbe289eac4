"""Contracts of stored tables and what a build publishes. All small rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from salesledger import jobs
from salesledger.plans.build import full_build
from salesledger.plans.checks import CheckFailed
from salesledger.plans.contracts import CONTRACTS, Contract, publish_sound
from salesledger.plans.warehouse import Warehouse
from salesledger.sources.published import PublishedTables
from salesledger.sources.tables import write_table
from tests.conftest import data_dir

RATES = Contract("id long, day date, rate double", ("id",), nullable=("day",), broken_by={"positive": "rate <= 0"})


def broken(contract, rows):
    return {r.constraint_name: r.n for r in contract.violations(rows).collect()}


def test_violations_count_offending_rows(spark):
    def rows(*values):
        return spark.createDataFrame(values, "id long, day date, rate double")

    assert broken(RATES, rows((1, None, 1.5), (2, None, 0.1))) == {}
    assert broken(RATES, rows()) == {}
    found = broken(RATES, rows((1, None, 1.0), (1, None, 0.0), (1, None, -1.0), (None, None, 1.0), (None, None, None)))
    assert found == {"primary_key": 3, "not_null:id": 2, "not_null:rate": 1, "positive": 2}


def test_other_names_or_types_break_the_schema(spark):
    assert broken(RATES, spark.createDataFrame([(1, None, 1)], "id long, day date, rate int")) == {"schema": 1}
    assert broken(RATES, spark.createDataFrame([(None, 1)], "day date, id long")) == {"schema": 1}


def test_refused_table_keeps_its_old_version_while_others_change(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path / "published"))

    def publish(build, orders, places):
        tables = {"test_orders": (orders, "order_id long, status_date date"), "other": (places, "place string")}
        written = {n: (f"{tmp_path}/{build}/{n}", write_table(spark.createDataFrame(*t), f"{tmp_path}/{build}/{n}")) for n, t in tables.items()}
        return [tuple(r) for r in publish_sound(written, published).collect()]

    day = dt.date(2024, 1, 1)
    assert publish("a", [(1, day)], [("x",)]) == []
    assert publish("b", [(2, day), (3, None)], [("y",)]) == [("test_orders", "not_null:status_date", 1)]
    assert [r.order_id for r in published.read("test_orders").collect()] == [1]
    assert [r.place for r in published.read("other").collect()] == ["y"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_contracts_against_plain_counts(spark, scale):
    found = {(r.table_name, r.constraint_name): r.n for r in jobs.enforce_table_contracts(spark, data_dir(scale)).collect()}
    w, want = Warehouse(spark, data_dir(scale)), {}
    for name, contract in CONTRACTS.items():
        rows = w.stored(name)[1].collect()
        keys = Counter(k for r in rows if None not in (k := tuple(r[c] for c in contract.key)))
        want[name, "primary_key"] = sum(n for n in keys.values() if n > 1)
        for column in set(w.stored(name)[1].columns) - {"hash_key"}:
            want[name, f"not_null:{column}"] = sum(r[column] is None for r in rows)
        if name == "stage_exchange_rates":
            want[name, "positive_rate"] = sum(r.exchange_rate is not None and r.exchange_rate <= 0 for r in rows)
    assert found == {k: n for k, n in want.items() if n}


def test_build_stops_before_the_marts_and_publishes_nothing(spark, tmp_path):
    out, published = tmp_path / "build", PublishedTables(spark, str(tmp_path / "published"))
    with pytest.raises(CheckFailed, match="unique_order_status_check"):
        full_build(spark, data_dir("sf0.001"), str(out), publish_dir=str(tmp_path / "published"))
    assert (out / "int_order_lifecycle").exists() and not (out / "mrt_orders").exists()
    assert published.names() == []


def test_build_publishes_tables_that_keep_their_contracts(spark, tmp_path):
    manifest = full_build(spark, data_dir("sf0.001"), stop_on_error=False, publish_dir=str(tmp_path)).collect()
    tables = {r.name: r for r in manifest if r.kind == "table"}
    refused = {r.name.split(".")[0] for r in manifest if r.kind == "contract"}
    assert len(tables) == 21 and refused == {n for n, r in tables.items() if r.status == "refused"}
    published = PublishedTables(spark, str(tmp_path))
    assert published.names() == sorted(set(tables) - refused)
    lifecycle = published.read("order_lifecycle")
    assert lifecycle.count() == tables["order_lifecycle"].rows and "creation_month" not in lifecycle.columns
