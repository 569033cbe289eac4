"""Tables changed in place, on a few rows made for the tests, and the update jobs against plain replays."""

import csv
import datetime as dt
import json

import pytest

from salesledger.plans import raw_files

JAN, FEB, MAR = (dt.date(2024, m, 5) for m in (1, 2, 3))


LOADED = dt.datetime(2025, 1, 13, 3)
EARLIER = dt.datetime(2025, 1, 6, 3)


def document(order, status):
    return json.dumps({"ORDER_ID": order, "STATUS_NAME": status})


def land_events(folder, *events):
    folder.mkdir()
    with open(folder / "events.csv", "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerow(["SOURCE_ID", *raw_files.EVENT_KEYS])
        writer.writerows([n, order, status, "Tea, black", "2025-01-07", "2025-01-08", "TRUE"] for n, order, status in events)


def test_event_files_append_only_unknown_pairs(spark, tmp_path):
    table = raw_files.raw_table(spark, str(tmp_path), "order_events")
    land_events(tmp_path / "landed", (11, "1", "CREATED"), (12, "1", "created"), (13, "2", "CREATED"), (14, "2", "CREATED"), (15, None, "CREATED"))
    assert raw_files.load_event_files(table, str(tmp_path / "landed"), LOADED).count() == 0  # nothing into an empty table
    held = [(6, EARLIER, document("1", "CREATED"), 1), (7, EARLIER, document(None, "CREATED"), 2)]
    table.append(spark.createDataFrame(held, "_id long, _added_on timestamp_ntz, load_result string, source_id long"))
    for _ in range(2):  # the same load again changes nothing
        found = raw_files.load_event_files(table, str(tmp_path / "landed"), LOADED).orderBy("_id").collect()
        assert [(r._id, r.source_id, r._added_on) for r in found] == [(8 + n, 12 + n, LOADED) for n in range(4)]
    want = dict(zip(raw_files.EVENT_KEYS, ["1", "created", "Tea, black", "2025-01-07", "2025-01-08", "TRUE"]))
    assert json.loads(found[0].load_result) == want
    later = raw_files.load_event_files(table, str(tmp_path / "landed"), LOADED + dt.timedelta(7)).collect()
    assert [(r._id, r.source_id) for r in later] == [(12, 15)]  # only the row without a key


def test_rating_files_fail_on_a_value_that_does_not_convert(spark, tmp_path):
    table = raw_files.raw_table(spark, str(tmp_path), "ratings")
    table.append(spark.createDataFrame([(1, EARLIER, "tea-1", JAN, 5, "x", 1)], table.schema))
    rating = {"source_id": 9, "transaction_id": "tea-2", "rating_date": "2025-01-07", "rating": "7", "tool": None}
    for name, value in (("good", "7"), ("bad", "seven")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "ratings.json").write_text(json.dumps([rating | {"rating": value}, rating | {"transaction_id": "tea-1"}]))
    with pytest.raises(Exception, match="rating"):
        raw_files.load_rating_files(table, str(tmp_path / "bad"), LOADED).collect()
    assert table.read().count() == 1
    found = raw_files.load_rating_files(table, str(tmp_path / "good"), LOADED).collect()
    assert [(r._id, r.transaction_id, r.rating, r.rating_date) for r in found] == [(2, "tea-2", 7, dt.date(2025, 1, 7))]
