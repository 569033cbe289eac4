"""Customer survey ratings and the Net Promoter Score mart.

A rating (0 to 10) belongs to a transaction id ``<product abbreviation>-<order id>``.
Ratings 0 to 6 are detractors, 7 and 8 indifferent, 9 and 10 promoters.
The score is the promoter share minus the detractor share, in percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import calendar_fields, strict_cast
from salesledger.functions.dates import CALENDAR_END, CALENDAR_START
from salesledger.operators.aggregates import hierarchy_rollup
from salesledger.operators.joins import broadcast_checked, flag_exists, join_on_key, likely_matches, validity_join

#: Survey tools whose ratings are accepted (after upper-casing).
ACCEPTED_TOOLS = ("FORMPULSE", "ASKBIRD")

#: Names of the levels of the product hierarchy, top down.
HIERARCHY_LEVELS = ("product_group", "product_type", "product_name")
LEVEL_NAMES = ("PRODUCT_GROUP", "PRODUCT_TYPE", "PRODUCT_NAME")

CLEAN_RATING_COLUMNS = ["order_id", "product_name", "rating_date", "rating_value", "rating_tool", "is_valid_rating"]


def stage_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings without the audit columns; repeats kept."""
    return raw.select("transaction_id", "rating_date", "rating", "tool")


def order_part(transaction_id: str = "transaction_id"):
    """Text after the last ``-`` of a transaction id."""
    return F.split_part(F.col(transaction_id), F.lit("-"), F.lit(-1))


def clean_ratings(staged: DataFrame, abbreviations: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Split transaction ids, map products, normalise tools, mark valid ratings.

    The abbreviation (text before the first ``-``) must match the map exactly;
    other rows, and rows without a transaction id, are dropped. The order id
    is the text after the last ``-`` and must be a 64-bit integer (checked
    only on mapped rows). A rating is valid when it is 0 to 10 and its order
    is not an exception.
    """
    r = staged.where(F.col("transaction_id").isNotNull()).withColumn(
        "__abbr", F.split_part(F.col("transaction_id"), F.lit("-"), F.lit(1))
    )
    m, _ = broadcast_checked(
        abbreviations.select(F.col("product_abbreviation").alias("__map_abbr"), F.col("product_name"))
    )
    j = r.join(m, r["__abbr"] == m["__map_abbr"], "inner")
    j = j.withColumn("order_id", strict_cast(order_part(), "bigint", "order id of transaction_id"))
    j = flag_exists(j, exceptions, "order_id", "__excepted")
    valid = F.col("rating").between(0, 10) & ~F.col("__excepted")
    return j.select(
        "order_id",
        "product_name",
        "rating_date",
        F.col("rating").alias("rating_value"),
        F.upper("tool").alias("rating_tool"),
        F.coalesce(valid, F.lit(False)).alias("is_valid_rating"),
    )


def enriched_ratings(clean: DataFrame, test_orders: DataFrame, hierarchy: DataFrame,
                     calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> DataFrame:
    """Valid ratings of non-test orders with calendar fields and the product
    hierarchy in force on the rating date.

    The calendar join is replaced by computing the calendar fields of the
    rating date and keeping dates inside the calendar's span, which is the
    same as an inner join with a gap-free calendar table and needs no shuffle.
    """
    v = clean.where(F.col("is_valid_rating"))
    v = join_on_key(v, test_orders.select("order_id"), ["order_id"], "left_anti")
    v = v.where(F.col("rating_date").between(F.lit(calendar_start), F.lit(calendar_end)))
    v = v.select("order_id", "rating_value", "rating_tool", "product_name", *calendar_fields("rating_date", "survey_"))
    h = hierarchy.select("product_name", "valid_from", "valid_to", "product_group", "product_type")
    j = validity_join(v, h, ["product_name"], "survey_calendar_date", "valid_from", "valid_to", "inner")
    return j.select(
        "order_id", "rating_value", "rating_tool",
        "survey_calendar_date", "survey_calendar_week", "survey_calendar_month", "survey_calendar_quarter",
        "survey_calendar_year", "survey_calendar_day_name", "survey_is_weekend",
        "product_group", "product_type", "product_name",
    )


def nps_counts(enriched: DataFrame, fixed=("survey_calendar_year", "survey_calendar_month")) -> DataFrame:
    """Participants and the three rating classes per month at four levels."""
    rating = F.col("rating_value")
    return hierarchy_rollup(
        enriched,
        fixed=list(fixed),
        levels=list(HIERARCHY_LEVELS),
        level_names=list(LEVEL_NAMES),
        aggs=[
            F.count(F.lit(1)).alias("participants"),
            F.count_if(rating.between(0, 6)).alias("detractors"),
            F.count_if(rating.between(7, 8)).alias("indifferents"),
            F.count_if(rating.between(9, 10)).alias("promotors"),
        ],
    )


def nps_mart(enriched: DataFrame) -> DataFrame:
    """Net Promoter Score per survey month at total, group, type and product level.

    Each share is ``round(count / participants * 100, 2)``; the score is the
    rounded difference of the already rounded promoter and detractor shares.
    """
    c = nps_counts(enriched)

    def share(col: str):
        return F.round(F.col(col) / F.col("participants") * F.lit(100.0), 2)

    out = c.select(
        F.col("survey_calendar_year").cast("int"), F.col("survey_calendar_month").cast("int"),
        "product_group", "product_type", "product_name",
        *[F.col(x).cast("bigint").alias(x) for x in ("participants", "detractors", "indifferents", "promotors")],
        share("detractors").alias("detractors_share"),
        share("indifferents").alias("indifferents_share"),
        share("promotors").alias("promotors_share"),
        "aggregation_level",
    )
    out = out.withColumn("net_promotor_score", F.round(F.col("promotors_share") - F.col("detractors_share"), 2))
    return out.select(
        "survey_calendar_year", "survey_calendar_month", "product_group", "product_type", "product_name",
        "participants", "detractors", "indifferents", "promotors",
        "detractors_share", "indifferents_share", "promotors_share", "net_promotor_score", "aggregation_level",
    )


def malformed_transaction_ids(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction ids that are not letters, one hyphen and
    digits over the whole text, with their row counts."""
    tid = F.col("transaction_id")
    bad = staged.where(tid.isNotNull() & ~tid.rlike(r"\A[A-Za-z]+-[0-9]+\z"))
    return bad.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_order_ids(staged: DataFrame) -> DataFrame:
    """Order id part of staged transaction ids where it is a number (else NULL)."""
    return staged.withColumn("__order_id", order_part().try_cast("bigint"))


def rating_order_mismatch(ratings: dict[str, DataFrame], abbreviations: DataFrame, events: DataFrame) -> DataFrame:
    """Ratings whose product is none of the products of the order that they rate.

    ``ratings`` holds raw ratings by their source. An abbreviation that isn't
    mapped exactly gives no product, which counts as a mismatch. Ratings without
    a usable order id, and orders without a product name, are left out.
    """
    given = None
    for source, rows in ratings.items():
        rows = rows.select(F.lit(source).alias("source"), "_id", "transaction_id")
        given = rows if given is None else given.union(rows)
    digits = F.when(order_part().rlike(r"\A[0-9]+\z"), order_part())
    given = given.withColumn("order_id", digits.try_cast("bigint")).where("order_id is not null")
    names = abbreviations.select(
        F.col("product_abbreviation").alias("__abbreviation"), F.col("product_name").alias("rating_product_name")
    )
    named, _ = broadcast_checked(names)
    given = given.join(named, F.split_part("transaction_id", F.lit("-"), F.lit(1)) == F.col("__abbreviation"), "left")
    # Few orders are rated, so most events needn't be shuffled.
    rated = likely_matches(events.where("product_name != ''"), given, "order_id")
    ordered = rated.groupBy("order_id").agg(F.array_sort(F.collect_set("product_name")).alias("order_product_names"))
    fits = F.coalesce(F.array_contains("order_product_names", F.col("rating_product_name")), F.lit(False))
    return join_on_key(given, ordered, ["order_id"], "inner").where(~fits).select(
        "source", "_id", "transaction_id", "order_id", "rating_product_name", "order_product_names"
    )
