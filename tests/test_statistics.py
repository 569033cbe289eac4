"""Column statistics of small tables made up for the tests."""

import datetime as dt

from salesledger.plans.statistics import column_statistics

SCHEMA = "id bigint, small int, at timestamp_ntz, name string, day date, flag boolean, empty string"
AT, DAY = dt.datetime(2024, 7, 1, 3), dt.date(2024, 7, 1)
ROWS = [
    (1, -1, AT, "b", DAY, None, None),
    (2, -64, AT, "B", None, True, None),
    (2, -65, None, "", DAY, False, None),
    (63, 0, AT, None, DAY, True, None),
    (64, None, AT, "b", DAY, True, None),
    (-(2**63), 5, AT, "é", DAY, True, None),
    (2**63 - 1, 5, AT, "b", DAY, True, None),
    (None, 5, AT, "b", DAY, True, None),
]


def statistics(df):
    return {r[0]: tuple(r)[1:] for r in column_statistics(df).collect()}


def test_statistics_of_each_column(spark):
    assert statistics(spark.createDataFrame(ROWS + [(None,) * 7] * 2, SCHEMA)) == {
        "id": (10, 3, 6, str(-(2**63)), str(2**63 - 1)),
        "small": (10, 3, 5, "-65", "5"),
        "at": (10, 3, 1, "2024-07-01 03:00:00", "2024-07-01 03:00:00"),
        "name": (10, 3, 4, "", "é"),
        "day": (10, 3, 1, "2024-07-01", "2024-07-01"),
        "flag": (10, 3, 2, "false", "true"),
        "empty": (10, 10, 0, None, None),
    }


def test_statistics_of_an_empty_table(spark):
    found = statistics(spark.createDataFrame([], SCHEMA))
    assert len(found) == 7 and set(found.values()) == {(0, 0, 0, None, None)}


def test_statistics_do_not_sort_the_table(spark):
    found = column_statistics(spark.createDataFrame(ROWS, SCHEMA))
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()
