"""Order activity, late placements, mismatched ratings and the data dictionary, each against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from salesledger import jobs
from salesledger.plans import activity as A
from salesledger.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
JAN = dt.date(2024, 1, 1)


def within(share, days):
    """The smallest value that at least ``share`` percent of ``days`` don't exceed."""
    return sorted(days)[math.ceil(share * len(days) / 100) - 1] if days else None


def test_days_are_reached_exactly(spark):
    """Groups of 1 to 130 orders, many with equal days, and the group 1, 2, 3, 10."""
    groups = {f"p{n}": [(i * 7) % (n // 3 + 1) for i in range(n)] for n in range(1, 131)} | {"example": [1, 2, 3, 10], "none": []}
    rows = [(i, p, JAN, JAN + dt.timedelta(d), None, True, True, False) for p, days in groups.items() for i, d in enumerate(days)]
    rows.append((1, "none", JAN, None, None, False, False, False))
    names = "order_id long, product_name string, creation_date date, confirmation_date date, cancellation_date date"
    lifecycle = spark.createDataFrame(rows, f"{names}, is_forwarded boolean, is_confirmed boolean, is_cancelled boolean")
    found = {r.product_name: (r.median_days_to_confirm, r.p90_days_to_confirm) for r in A.order_processing_times(lifecycle).collect()}
    assert found == {p: (within(50, days), within(90, days)) for p, days in groups.items()}
    assert found["example"] == (2, 10)


@SCALES
def test_processing_times(spark, scale):
    groups = defaultdict(list)
    for r in jobs.order_lifecycle(spark, data_dir(scale)).collect():
        groups[r.product_name, r.creation_date and r.creation_date.replace(day=1)].append(r)
    want = []
    for key, rows in groups.items():
        confirm = [(r.confirmation_date - r.creation_date).days for r in rows if r.is_confirmed and r.creation_date]
        cancel = [(r.cancellation_date - r.creation_date).days for r in rows if r.is_cancelled and r.creation_date]
        reached = [sum(getattr(r, f"is_{s}") for r in rows) for s in ("forwarded", "confirmed", "cancelled")]
        still_open = sum(not r.is_confirmed and not r.is_cancelled for r in rows)
        want.append((*key, len(rows), *reached, still_open, within(50, confirm), within(90, confirm), within(50, cancel)))
    assert_same_rows(rows_of_spark(jobs.order_processing_times(spark, data_dir(scale))), want)


@SCALES
def test_daily_activity(spark, scale):
    raw, counts = data_dir(scale), Counter()
    for r in jobs.order_lifecycle(spark, raw).collect():
        counts.update([("created", r.creation_date), ("confirmed", r.confirmation_date), ("cancelled", r.cancellation_date)])
    counts.update(("rated", r.survey_calendar_date) for r in jobs.enriched_ratings(spark, raw).collect())
    want = []
    for n in range(4018):
        d = dt.date(2020, 1, 1) + dt.timedelta(n)
        fields = (d, d.isocalendar().week, d.month, (d.month + 2) // 3, d.year, d.strftime("%A"), d.weekday() > 4)
        want.append((*fields, *(counts[fact, d] for fact in ("created", "confirmed", "cancelled", "rated"))))
    assert_same_rows(rows_of_spark(jobs.daily_activity_calendar(spark, raw)), want)


@SCALES
def test_rating_order_mismatch(spark, scale):
    w = Warehouse(spark, data_dir(scale))
    names = {r.product_abbreviation: r.product_name for r in w.raw.product_abbreviations.collect()}
    ordered = defaultdict(set)
    for r in w.staged_events.collect():
        if r.product_name:
            ordered[r.order_id].add(r.product_name)
    want = []
    for source, rows in (("survey", w.raw.ratings), ("phone", w.raw.phone_ratings)):
        for r in rows.where("transaction_id is not null").collect():
            order = r.transaction_id.split("-")[-1]
            if re.fullmatch("[0-9]+", order) and int(order) in ordered:
                product, products = names.get(r.transaction_id.split("-")[0]), ordered[int(order)]
                if product not in products:
                    want.append((source, r._id, r.transaction_id, int(order), product, tuple(sorted(products))))
    found = [(*r[:5], tuple(r[5])) for r in jobs.rating_order_mismatch(spark, data_dir(scale)).collect()]
    assert want
    assert_same_rows(found, want)


@SCALES
def test_late_placements_equal_a_replay_of_all_loads(spark, scale):
    w = Warehouse(spark, data_dir(scale))
    events, placements = w.staged_events.collect(), w.staged_placements.collect()
    loads = sorted({e._added_on for e in events})

    newest = {}
    for load in {*loads, *(p._added_on for p in placements)}:
        earlier = [e.creation_date for e in events if e._added_on < load and e.creation_date]
        newest[load] = max(earlier) - dt.timedelta(60) if earlier and load > loads[0] else dt.date.min
    arrived = {}
    for p in placements:
        arrived[p.order_id] = min(p._added_on, arrived.get(p.order_id, p._added_on))
    rules, want = w.placement_rules.collect(), []
    for o in w.lifecycle.collect():
        at = arrived.get(o.order_id)
        if o.order_id is None or at is None or o.creation_date is None or at <= loads[0] or o.creation_date > newest[at]:
            continue
        last = max(load for load in loads if load < at and o.creation_date > newest[load])
        values = [r.placement_provision_value for r in rules
                  if r.product_name == o.product_name and r.start_date <= o.creation_date <= r.end_date]
        want.append((o.order_id, o.product_name, o.creation_date, at, last, float(sum(values)) if o.is_confirmed else 0.0))
    assert_same_rows(rows_of_spark(jobs.late_placement_report(spark, data_dir(scale))), want)


def test_descriptions_are_stored_with_the_marts(spark):
    found = jobs.table_descriptions(spark, data_dir("sf0.001")).collect()
    assert Counter(r.table_name for r in found) == {"order_commission_mart": 19, "nps_mart": 14}
    assert all((r.description or "").strip() and (r.table_description or "").strip() for r in found)
    first = next(r for r in found if r.column_name == "order_id")
    assert (first.position, first.column_type) == (1, "bigint")
