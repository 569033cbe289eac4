"""Load-by-load upkeep on a few orders and ratings made up for the tests: what a load reads and writes."""

import datetime as dt
import json

from salesledger.plans import orders as O
from salesledger.plans import updates as U
from salesledger.streaming import orders as S

LOADS = [dt.datetime(2024, 7, day, 3) for day in (1, 8, 15)]


def event(order, status, created, changed, test="false"):
    keys = O.EVENT_KEYS
    return json.dumps(dict(zip(keys, [order, status, "TEA", created, changed, test])))


EVENTS = [
    (1, LOADS[0], event("1", "CREATED", "2024-03-01", "2024-03-01")),
    (2, LOADS[0], event("2", "CREATED", "2024-06-01", "2024-06-01")),
    (3, LOADS[0], event(None, "CREATED", "2024-06-02", "2024-06-02")),
    (4, LOADS[1], event("2", "CONFIRMED", "2024-06-01", "2024-07-02")),
    (5, LOADS[1], event("2", "CREATED", "2024-06-01", "2024-06-01")),
    (6, LOADS[1], event(None, "CREATED", "2024-06-02", "2024-06-02")),
    (7, LOADS[2], event("1", "CANCELLED", "2024-03-01", "2024-07-09")),
    (8, LOADS[2], event("2", "CANCELLED", "2024-06-01", "2024-07-09", "true")),
    (9, LOADS[2], event("3", "CREATED", "2024-07-10", "2024-07-10")),
]
PLACEMENTS = [(1, LOADS[0], '{"ORDER_ID": "1"}'), (2, LOADS[1], '{"ORDER_ID": "3"}')]
RAW = "_id long, _added_on timestamp_ntz, load_result string"


def batches(spark):
    for n, t in enumerate(LOADS):
        rows = [("order_events", *r) for r in EVENTS if r[1] == t] + [("placements", *r) for r in PLACEMENTS if r[1] == t]
        yield n, spark.createDataFrame(rows, S.RAW_STREAM_SCHEMA)


def test_order_update_parses_documents_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame(EVENTS, RAW).write.parquet(f"{tmp_path}/order_events.parquet")
    spark.createDataFrame(PLACEMENTS, RAW).write.parquet(f"{tmp_path}/placements.parquet")
    parsed, stage = [], O.stage_order_events
    monkeypatch.setattr(O, "stage_order_events", lambda raw: parsed.append(1) or stage(raw))
    state = U.incremental_order_update(spark, str(tmp_path), f"{tmp_path}/state")
    assert len(parsed) == 1
    # Order 1 was created too long ago for its cancellation to count, and order 2 is a test.
    got = {(r.order_id, r.current_status, r.is_placement) for r in state["lifecycle"].collect()}
    assert got == {(None, "CREATED", False), (1, "CREATED", True), (3, "CREATED", True)}
