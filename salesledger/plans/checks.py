"""Declared data-quality checks of the warehouse and the suite that runs them.

Each named check returns its violating rows (empty means pass). Row-level
checks of the staged order events are evaluated in one scan: every row
yields the list of checks it breaks, which is exploded once and shared by
all those checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.operators.joins import join_on_key
from salesledger.operators.quality import (
    check_equal_rowcount,
    check_proportion,
    check_relationship,
    check_unique,
)
from salesledger.plans.orders import STATUSES
from salesledger.plans.ratings import ACCEPTED_TOOLS

#: Day that stands for "today" in the date range checks.
RUN_DATE = dt.date(2025, 1, 6)

#: Declared not-null columns of the staged order events.
EVENT_NOT_NULL = ("order_id", "status_name", "product_name", "creation_date", "status_change_date", "is_test_order")
#: Text columns of the staged order events that must not be blank.
EVENT_NOT_BLANK = ("status_name", "product_name")
#: Share of valid ratings that must be exceeded.
VALID_RATING_SHARE = 0.99


def event_row_violations(events: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Every row-level violation of the staged order events, from one scan.

    Columns: check_name, _id, column_name (for per-column checks) and value
    (the offending status text for the accepted-values check).
    """
    def v(name, cond, column=None, value=None):
        return F.when(
            cond == F.lit(True),
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                (value if value is not None else F.lit(None)).cast("string").alias("value"),
            ),
        )

    checks = (
        [v("not_null", F.col(c).isNull(), c) for c in EVENT_NOT_NULL]
        + [v("not_blank", F.trim(F.col(c)) == "", c) for c in EVENT_NOT_BLANK]
        + [
            v("creation_not_future", F.col("creation_date") > F.lit(run_date)),
            v("change_not_future", F.col("status_change_date") > F.lit(run_date)),
            v("created_on_creation_date",
              (F.col("status_name") == "CREATED") & (F.col("status_change_date") != F.col("creation_date"))),
            v("change_before_creation", F.col("status_change_date") < F.col("creation_date")),
            v("status_accepted", ~F.col("status_name").isin(*STATUSES), value=F.col("status_name")),
        ]
    )
    return events.select("_id", F.explode(F.array_compact(F.array(*checks))).alias("x")).select(
        F.col("x.check_name").alias("check_name"), "_id", F.col("x.column_name").alias("column_name"),
        F.col("x.value").alias("value"),
    )


def null_check_staged_events(violations: DataFrame) -> DataFrame:
    """(_id, column_name) of NULLs in declared not-null columns."""
    return violations.where(F.col("check_name") == "not_null").select("_id", "column_name")


def blank_string_check(violations: DataFrame) -> DataFrame:
    """(_id, column_name) of text that is empty once trimmed."""
    return violations.where(F.col("check_name") == "not_blank").select("_id", "column_name")


def unique_order_status_check(events: DataFrame) -> DataFrame:
    """(order_id, status_name) pairs held by more than one staged event."""
    return check_unique(events, ["order_id", "status_name"])


def unique_transaction_check(staged_ratings: DataFrame) -> DataFrame:
    """Non-NULL transaction ids held by more than one staged rating."""
    return check_unique(staged_ratings, ["transaction_id"], skip_nulls=True)


def accepted_values_check(violations: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """(check_name, value, n): status names and survey tools outside their lists."""
    status = (
        violations.where(F.col("check_name") == "status_accepted")
        .groupBy(F.col("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("status_accepted").alias("check_name"), "value", "n")
    )
    tool = (
        clean_ratings.where(~F.col("rating_tool").isin(*ACCEPTED_TOOLS))
        .groupBy(F.col("rating_tool").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("tool_accepted").alias("check_name"), "value", "n")
    )
    return status.unionByName(tool)


def empty_bonus_check(staged_rules: DataFrame) -> DataFrame:
    """(_id, product_name) of staged rules whose bonus is an empty JSON object."""
    keys = F.json_object_keys("proportional_provision")
    return staged_rules.where(keys.isNotNull() & (F.size(keys) == 0)).select("_id", "product_name")


def range_checks(raw_ratings: DataFrame, violations: DataFrame) -> DataFrame:
    """(check_name, _id): ratings outside 0 to 10 and event dates after the run date."""
    ratings = raw_ratings.where((F.col("rating") < 0) | (F.col("rating") > 10)).select(
        F.lit("rating_range").alias("check_name"), "_id"
    )
    events = violations.where(F.col("check_name").isin("creation_not_future", "change_not_future")).select(
        "check_name", "_id"
    )
    return ratings.unionByName(events)


def lifecycle_expression_checks(violations: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """(check_name, row_id): row invariants of events (row id ``_id``) and
    lifecycle rows (row id ``order_id``, once per check and order)."""
    events = violations.where(
        F.col("check_name").isin("created_on_creation_date", "change_before_creation")
    ).select("check_name", F.col("_id").alias("row_id"))
    lc = lifecycle
    checks = [
        ("confirmed_and_cancelled", F.col("is_confirmed") & F.col("is_cancelled")),
        ("forwarding_before_creation", F.col("forwarding_date") < F.col("creation_date")),
        ("completion_before_forwarding",
         (F.col("confirmation_date") < F.col("forwarding_date")) | (F.col("cancellation_date") < F.col("forwarding_date"))),
    ]
    arr = F.array_compact(F.array(*[F.when(c == F.lit(True), F.lit(n)) for n, c in checks]))
    lrows = lc.select(F.explode(arr).alias("check_name"), F.col("order_id").alias("row_id")).distinct()
    return events.unionByName(lrows)


def rule_relationship_check(staged_rules: DataFrame, rule_map: DataFrame) -> DataFrame:
    """(_id, product_name) of staged rules whose name is not in the rule map."""
    return check_relationship(staged_rules, "product_name", rule_map, "provision_rules_product_name").select(
        "_id", "product_name"
    )


def lifecycle_mart_rowcount(lifecycle: DataFrame, mart: DataFrame) -> DataFrame:
    """One row with both counts when the mart and the lifecycle differ in size."""
    return check_equal_rowcount(lifecycle, mart, "lifecycle_rows", "mart_rows")


def valid_rating_share(clean_ratings: DataFrame, threshold: float = VALID_RATING_SHARE) -> DataFrame:
    """One row (matching, total, share) when valid ratings are not strictly above the threshold."""
    return check_proportion(clean_ratings, F.col("is_valid_rating"), threshold)


def rows_sharing_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (NULLs equal) is held by at least one other row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")
    return join_on_key(df, dup, keys, "left_semi", null_safe=True)


# ---------------------------------------------------------------- mart contract

MART_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ["order_id"]]
    + [T.StructField(n, T.StringType()) for n in ["product_name", "product_type", "product_group"]]
    + [T.StructField("is_placement", T.BooleanType()), T.StructField("current_status", T.StringType())]
    + [T.StructField(n, T.DateType()) for n in ["creation_date", "forwarding_date", "confirmation_date", "cancellation_date"]]
    + [T.StructField(n, T.BooleanType()) for n in ["is_forwarded", "is_confirmed", "is_cancelled"]]
    + [
        T.StructField(n, T.DoubleType())
        for n in [
            "gross_base_provision", "net_base_provision", "gross_placement_provision", "net_placement_provision",
            "gross_proportional_provision", "net_proportional_provision",
        ]
    ]
)


def mart_contract_violations(mart: DataFrame, schema: T.StructType = MART_SCHEMA) -> DataFrame:
    """(constraint_name, n) for each broken constraint of the order mart."""
    spark = mart.sparkSession
    got = [(f.name, f.dataType.simpleString()) for f in mart.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    schema_row = spark.createDataFrame([("schema", 1 if got != want else 0)], "constraint_name string, n bigint")
    cols = set(mart.columns)
    amounts = [f.name for f in schema.fields if f.dataType == T.DoubleType() and f.name in cols]
    any_negative = F.lit(False)
    for a in amounts:
        any_negative = any_negative | (F.col(a) < 0)

    def nulls(c):
        return F.count_if(F.col(c).isNull()) if c in cols else F.lit(0)

    counts = mart.agg(
        nulls("order_id").alias("order_id_not_null"),
        nulls("creation_date").alias("creation_date_not_null"),
        nulls("current_status").alias("current_status_not_null"),
        F.count_if(any_negative == F.lit(True)).alias("amounts_not_negative"),
    )
    per_row = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("constraint_name"), F.col(c).cast("bigint").alias("n")) for c in counts.columns])
        ).alias("x")
    ).select("x.*")
    if "order_id" in cols:
        dup = (
            mart.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") > 1)
            .agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n"))
            .select(F.lit("order_id_unique").alias("constraint_name"), "n")
        )
        per_row = per_row.unionByName(dup)
    return schema_row.unionByName(per_row).where(F.col("n") > 0)


# ---------------------------------------------------------------- suite

class CheckFailed(RuntimeError):
    """Raised when an error-level check fails and the build must stop."""


def run_suite(checks: list[tuple[str, str, Callable[[], DataFrame]]], store_path: str) -> tuple[DataFrame, DataFrame]:
    """Run ``(name, severity, build)`` checks, store their failing rows and
    report one row per check.

    Failing rows of all checks are written in one job to ``store_path``,
    partitioned by check name, each row kept whole as JSON text. Returns
    (summary, stored failures). The summary has check_name, severity,
    failures and status: 'pass' when 0, else 'fail' (error) or 'warn'.
    """
    parts = [
        build().select(
            F.lit(name).alias("check_name"), F.lit(sev).alias("severity"), F.to_json(F.struct("*")).alias("failure")
        )
        for name, sev, build in checks
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    allf.write.mode("overwrite").partitionBy("check_name").parquet(store_path)
    spark = allf.sparkSession
    stored = spark.read.schema("severity string, failure string, check_name string").parquet(store_path)
    listed = spark.createDataFrame([(n, s, i) for i, (n, s, _) in enumerate(checks)], "check_name string, severity string, pos int")
    counts = stored.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    summary = (
        listed.join(counts, "check_name", "left")
        .withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
        .withColumn(
            "status",
            F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "error", "fail").otherwise("warn"),
        )
        .orderBy("pos")
        .select("check_name", "severity", "failures", "status")
    )
    return summary, stored


def check_summary(stored: DataFrame, check_names: list[str]) -> DataFrame:
    """PASS or FAIL per listed check from stored failing rows (0 when none),
    plus a ``*`` row listing the failing checks sorted and comma-joined."""
    spark = stored.sparkSession
    listed = spark.createDataFrame([(n,) for n in check_names], "check_name string")
    counts = stored.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    per = listed.join(counts, "check_name", "left").select(
        "check_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("result", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))
    failing = per.where(F.col("failures") > 0)
    star = failing.agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.array_join(F.array_sort(F.collect_list("check_name")), ",").alias("failing_checks"),
    ).select(
        F.lit("*").alias("check_name"), "failures",
        F.when(F.col("failures") > 0, "FAIL").otherwise("PASS").alias("result"), "failing_checks",
    )
    return per.withColumn("failing_checks", F.lit(None).cast("string")).unionByName(star)
