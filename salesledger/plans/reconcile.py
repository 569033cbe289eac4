"""Independent recomputation of the marts from raw tables, and their differences.

Each check recomputes the mart's figures by another route than the build
(window flags on event rows instead of grouped lifecycle rows, per-order
algebra instead of joined commission tables, four separate aggregates
instead of grouping sets) and returns the rows present on one side only.
An empty result means the build and the check agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import calendar_fields, month_start
from salesledger.functions.dates import CALENDAR_END, CALENDAR_START
from salesledger.operators.joins import broadcast_checked, join_on_key, validity_join
from salesledger.operators.sets import symmetric_diff
from salesledger.operators.windows import number_against_targets
from salesledger.plans.commissions import AMOUNT_COLUMNS
from salesledger.session import new_run_dir
from salesledger.sources.tables import write_table

_EXACT = "decimal(20,4)"


def _exact_sum(c: str) -> F.Column:
    """Sum that does not depend on row order: through a fixed-point decimal."""
    return F.sum(F.col(c).cast(_EXACT)).cast("double").alias(c)


def mart_commission_sums(mart: DataFrame) -> DataFrame:
    """Per product and creation month, the sums of the six mart amounts."""
    return mart.groupBy("product_name", month_start("creation_date").alias("creation_month")).agg(
        *[_exact_sum(c) for c in AMOUNT_COLUMNS]
    )


def _orders_from_events(events: DataFrame, placements: DataFrame) -> DataFrame:
    """Valid (order, product) rows with creation date and flags, from event
    rows: order-level test flags and (order, product)-level dates are
    aggregated map-side (so a hot order id stays cheap) and joined."""
    tests = events.groupBy("order_id").agg(F.coalesce(F.bool_or("is_test_order"), F.lit(False)).alias("__test"))
    per = events.groupBy("order_id", "product_name").agg(
        F.max("creation_date").alias("creation_date"),
        F.coalesce(F.bool_or(F.col("status_name") == "CONFIRMED"), F.lit(False)).alias("confirmed"),
    )
    per = join_on_key(per, tests, ["order_id"], "left", null_safe=True).where(~F.coalesce("__test", F.lit(False)))
    placed = placements.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("placed", F.lit(True))
    per = join_on_key(per, placed, ["order_id"], "left")
    return per.select("order_id", "product_name", "creation_date", "confirmed", F.coalesce("placed", F.lit(False)).alias("placed"))


def check_commission_sums(events: DataFrame, placements: DataFrame, rules: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The six sums per product and month from staged events and cleaned rules.

    Mirrors the commission rules: base and placement rules in force on the
    creation date; volume bonus from the order's number in its product-month
    (and among confirmed orders) against the target of rules in force on the
    first of the month when the month's count exceeds it. Amounts of one
    order are combined with all rows of that order, and rows multiply with
    matching hierarchy ranges, as in the mart; here this is done with per-
    order counts and sums rather than joins of row sets.
    """
    o = _orders_from_events(events, placements)
    o = o.withColumn("creation_month", month_start("creation_date"))
    # Read by every step below, so the joins behind it are done once.
    o = write_table(o, f"{new_run_dir(events.sparkSession, 'reconcile')}/orders")

    base = rules.select("product_name", "start_date", "end_date", F.col("base_provision_value").alias("b"))
    with_base = validity_join(o, base, ["product_name"], "creation_date", "start_date", "end_date", "inner").drop("start_date", "end_date")
    place = rules.where(F.col("placement_provision_value").isNotNull()).select(
        "product_name", "start_date", "end_date", F.col("placement_provision_value").alias("p")
    )
    flat = validity_join(with_base, place, ["product_name"], "creation_date", "start_date", "end_date", "left")
    gp = F.coalesce(F.when(F.col("placed"), F.col("p")), F.lit(0.0))
    flat = flat.select(
        "order_id",
        F.col("b").alias("gb"),
        F.when(F.col("confirmed"), F.col("b")).otherwise(0.0).alias("nb"),
        gp.alias("gp"),
        F.when(F.col("confirmed"), gp).otherwise(0.0).alias("np"),
    )
    flat_per_order = flat.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nf"), F.sum("gb").alias("gb"), F.sum("nb").alias("nb"),
        F.sum("gp").alias("gp"), F.sum("np").alias("np"),
    )

    month_counts = o.groupBy("product_name", "creation_month").agg(
        F.count(F.lit(1)).alias("gross_n"), F.count_if("confirmed").alias("net_n")
    )
    bonus_rules = rules.where(F.col("proportional_provision_target_value").isNotNull()).select(
        F.col("product_name").alias("__rp"), "start_date", "end_date",
        F.col("proportional_provision_target_value").alias("target"), F.col("proportional_provision_value").alias("v"),
    )
    br, _ = broadcast_checked(bonus_rules)
    applicable = month_counts.join(
        br,
        (F.col("product_name") == F.col("__rp")) & (F.col("start_date") <= F.col("creation_month"))
        & (F.col("creation_month") <= F.col("end_date")) & (F.col("gross_n") > F.col("target")),
    ).select("product_name", "creation_month", "target", "v", "net_n")
    month = ["product_name", "creation_month"]
    in_bonus = join_on_key(o.select("order_id", *month, "creation_date", "confirmed"), applicable.select(*month).distinct(), month, "left_semi")
    ranked = number_against_targets(in_bonus, month, "creation_date", ["order_id"], applicable, "g_rank")
    net_ranked = number_against_targets(ranked.where("confirmed"), month, "creation_date", ["order_id"], applicable, "n_rank")
    ranked = net_ranked.unionByName(ranked.where("not confirmed").withColumn("n_rank", F.lit(None).cast("bigint")))
    bonus = join_on_key(ranked, applicable, ["product_name", "creation_month"], "inner").select(
        "order_id",
        F.when(F.col("g_rank") > F.col("target"), F.col("v")).otherwise(0.0).alias("gx"),
        F.when((F.col("net_n") > F.col("target")) & (F.col("n_rank") > F.col("target")), F.col("v")).otherwise(0.0).alias("nx"),
    )
    bonus_per_order = bonus.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nbx"), F.sum("gx").alias("gx"), F.sum("nx").alias("nx")
    )

    h = hierarchy.select("product_name", "valid_from", "valid_to", F.lit(1).alias("__h"))
    # The ranges in force depend on product and day only, of which there are few.
    days = o.select("product_name", "creation_date").distinct()
    hier_n = validity_join(days, h, ["product_name"], "creation_date", "valid_from", "valid_to", "left")
    hier_n = hier_n.groupBy("product_name", "creation_date").agg(F.greatest(F.count("__h"), F.lit(1)).alias("nh"))

    rows = join_on_key(o, broadcast_checked(hier_n)[0], ["product_name", "creation_date"], "left")
    rows = join_on_key(rows, flat_per_order, ["order_id"], "left")
    rows = join_on_key(rows, bonus_per_order, ["order_id"], "left")
    nf = F.coalesce(F.col("nf"), F.lit(0))
    nbx = F.coalesce(F.col("nbx"), F.lit(0))
    for_flat = F.col("nh") * F.greatest(nbx, F.lit(1))
    for_bonus = F.col("nh") * F.greatest(nf, F.lit(1))
    amounts = rows.select(
        "product_name", "creation_month",
        (for_flat * F.col("gb")).alias("gross_base_provision"),
        (for_flat * F.coalesce("nb", F.lit(0.0))).alias("net_base_provision"),
        (for_flat * F.coalesce("gp", F.lit(0.0))).alias("gross_placement_provision"),
        (for_flat * F.coalesce("np", F.lit(0.0))).alias("net_placement_provision"),
        (for_bonus * F.coalesce("gx", F.lit(0.0))).alias("gross_proportional_provision"),
        (for_bonus * F.coalesce("nx", F.lit(0.0))).alias("net_proportional_provision"),
    )
    return amounts.groupBy("product_name", "creation_month").agg(*[_exact_sum(c) for c in AMOUNT_COLUMNS])


def reconcile_commissions(mart: DataFrame, check: DataFrame) -> DataFrame:
    """Per product and month sums present on one side only ('mart' or 'check')."""
    return symmetric_diff(mart_commission_sums(mart), check, ("mart", "check"))


# ---------------------------------------------------------------- NPS

NPS_KEY = ["survey_calendar_year", "survey_calendar_month", "aggregation_level", "product_group", "product_type", "product_name"]
NPS_COUNTS = ["participants", "detractors", "indifferents", "promotors"]


def check_nps_counts(raw_ratings: DataFrame, abbreviations: DataFrame, exceptions: DataFrame,
                     events: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The NPS mart's keys and four counts from raw ratings, seeds, hierarchy
    and staged events, with four separate aggregates."""
    tid = F.col("transaction_id")
    r = raw_ratings.where(tid.isNotNull()).select(
        F.substring_index(tid, "-", 1).alias("abbr"),
        F.substring_index(tid, "-", -1).alias("order_text"),
        "rating_date", "rating",
    )
    m, _ = broadcast_checked(abbreviations.select(F.col("product_abbreviation").alias("abbr"), "product_name"))
    r = r.join(m, "abbr").withColumn("order_id", F.col("order_text").cast("bigint"))
    r = r.where(F.col("rating").between(0, 10))
    r = join_on_key(r, exceptions.select("order_id"), ["order_id"], "left_anti")
    tests = events.groupBy("order_id").agg(F.bool_or("is_test_order").alias("t")).where("t").select("order_id")
    r = join_on_key(r, tests, ["order_id"], "left_anti")
    r = r.where(F.col("rating_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
    h = hierarchy.select(F.col("product_name").alias("__hp"), "valid_from", "valid_to", "product_group", "product_type")
    hb, _ = broadcast_checked(h)
    r = r.join(hb, (F.col("product_name") == F.col("__hp")) & F.col("rating_date").between(F.col("valid_from"), F.col("valid_to")))
    cal = calendar_fields("rating_date", "survey_")
    r = r.select("rating", "product_group", "product_type", "product_name", cal[4], cal[2])
    counts = [
        F.count(F.lit(1)).alias("participants"),
        F.count_if(F.col("rating") <= 6).alias("detractors"),
        F.count_if(F.col("rating").between(7, 8)).alias("indifferents"),
        F.count_if(F.col("rating") >= 9).alias("promotors"),
    ]
    ym = ["survey_calendar_year", "survey_calendar_month"]
    total = F.lit("TOTAL")
    levels = [
        ("TOTAL", [], [total, total, total]),
        ("PRODUCT_GROUP", ["product_group"], [F.col("product_group"), total, total]),
        ("PRODUCT_TYPE", ["product_group", "product_type"], [F.col("product_group"), F.col("product_type"), total]),
        ("PRODUCT_NAME", ["product_group", "product_type", "product_name"],
         [F.col("product_group"), F.col("product_type"), F.col("product_name")]),
    ]
    out = None
    for name, keys, labels in levels:
        agg = r.groupBy(*ym, *keys).agg(*counts).select(
            *ym, F.lit(name).alias("aggregation_level"),
            labels[0].alias("product_group"), labels[1].alias("product_type"), labels[2].alias("product_name"),
            *[F.col(c).cast("bigint").alias(c) for c in NPS_COUNTS],
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def reconcile_nps(nps: DataFrame, check: DataFrame) -> DataFrame:
    """NPS mart keys and counts present on one side only ('mart' or 'check')."""
    side = nps.select(*NPS_KEY, *NPS_COUNTS)
    return symmetric_diff(side, check.select(*NPS_KEY, *NPS_COUNTS), ("mart", "check")).select(
        "side", "survey_calendar_year", "survey_calendar_month", "aggregation_level",
        "product_group", "product_type", "product_name", *NPS_COUNTS,
    )
