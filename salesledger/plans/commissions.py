"""Commission rules and the commission of each order.

A rule names a product (by its rule name), a validity range closed at both
ends, a base amount, an optional extra amount for orders placed with a
partner, and an optional monthly volume bonus: once a product's orders in a
calendar month exceed the target, each further order earns the bonus.
Amounts are gross; the net amount is paid only for confirmed orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions import integer_text, month_start, strict_date
from salesledger.operators.joins import broadcast_checked, join_on_key, row_count_at_most, validity_join, BROADCAST_ROW_LIMIT
from salesledger.operators.windows import dedupe, number_against_targets

_RULE_DOC = T.StructType(
    [
        T.StructField("productName", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField(
            "provision",
            T.StructType(
                [
                    T.StructField("baseProvision", T.StringType()),
                    T.StructField("placementProvision", T.StringType()),
                    T.StructField("proportionalProvision", T.StringType()),
                ]
            ),
        ),
    ]
)

_BONUS_DOC = T.StructType(
    [T.StructField("target", T.StringType()), T.StructField("unit", T.StringType()), T.StructField("value", T.StringType())]
)

RULE_KEY = ["_check_sum", "product_name", "start_date", "end_date"]

MART_COLUMNS = [
    "order_id", "product_name", "product_type", "product_group", "is_placement", "current_status",
    "creation_date", "forwarding_date", "confirmation_date", "cancellation_date", "is_forwarded",
    "is_confirmed", "is_cancelled", "gross_base_provision", "net_base_provision",
    "gross_placement_provision", "net_placement_provision", "gross_proportional_provision",
    "net_proportional_provision",
]

AMOUNT_COLUMNS = MART_COLUMNS[-6:]


def stage_commission_rules(raw: DataFrame) -> DataFrame:
    """One typed rule per raw document, repeats included.

    Dates must convert (the job fails otherwise); amounts are read leniently
    from a JSON number or numeric text (else NULL). The bonus object stays
    JSON text. ``_check_sum`` is the MD5 of rule name, start and end exactly
    as written, joined by ``-``, so layout and amount quoting do not change it.
    """
    d = raw.select("_id", F.from_json("load_result", _RULE_DOC, {"mode": "FAILFAST"}).alias("d"))
    name, start, end = F.col("d.productName"), F.col("d.start"), F.col("d.end")
    return d.select(
        "_id",
        F.md5(F.concat_ws("-", name, start, end)).alias("_check_sum"),
        name.alias("product_name"),
        strict_date(start, "start").alias("start_date"),
        strict_date(end, "end").alias("end_date"),
        F.col("d.provision.baseProvision").try_cast("double").alias("base_provision"),
        F.col("d.provision.placementProvision").try_cast("double").alias("placement_provision"),
        F.col("d.provision.proportionalProvision").alias("proportional_provision"),
    )


def clean_commission_rules(staged: DataFrame, rule_map: DataFrame) -> DataFrame:
    """One rule per checksum with its product name, the bonus unpacked.

    Rule names map to products exactly; unmapped rules are dropped. The bonus
    target counts only when it is a whole number; its value is read leniently.
    Of several staged rows with one checksum the one with the least ``_id`` is kept.
    """
    return map_rules(dedupe(staged, ["_check_sum"], ["_id"]), rule_map)


def map_rules(rules: DataFrame, rule_map: DataFrame, *kept: str) -> DataFrame:
    """Staged rules with their product name and the bonus unpacked, and with the columns ``kept`` as they are."""
    m, _ = broadcast_checked(
        rule_map.select(F.col("provision_rules_product_name").alias("__rule_name"), F.col("product_name").alias("__product"))
    )
    j = rules.join(m, rules["product_name"] == m["__rule_name"], "inner")
    bonus = F.from_json(F.col("proportional_provision"), _BONUS_DOC)
    return j.select(
        "_check_sum",
        F.col("__product").alias("product_name"),
        "start_date",
        "end_date",
        F.col("base_provision").alias("base_provision_value"),
        F.col("placement_provision").alias("placement_provision_value"),
        integer_text(bonus["target"]).alias("proportional_provision_target_value"),
        bonus["unit"].alias("proportional_provision_target_unit"),
        bonus["value"].try_cast("double").alias("proportional_provision_value"),
        *kept,
    )


def base_rules(rules: DataFrame) -> DataFrame:
    """Base amount of every cleaned rule."""
    return rules.select(*RULE_KEY, "base_provision_value")


def placement_rules(rules: DataFrame) -> DataFrame:
    """Rules paying an extra amount for placed orders."""
    return rules.where(F.col("placement_provision_value").isNotNull()).select(*RULE_KEY, "placement_provision_value")


def bonus_rules(rules: DataFrame) -> DataFrame:
    """Rules paying a monthly volume bonus above a target."""
    return rules.where(F.col("proportional_provision_target_value").isNotNull()).select(
        *RULE_KEY,
        "proportional_provision_target_value",
        "proportional_provision_target_unit",
        "proportional_provision_value",
    )


def flat_commissions(lifecycle: DataFrame, base: DataFrame, placement: DataFrame) -> DataFrame:
    """Base and placement commission per lifecycle row, from the rules in
    force on the creation date.

    Rows without a base rule are dropped; overlapping rules multiply rows.
    The placement amount is paid only for placed orders with a rule in force.
    Net equals gross for confirmed orders, else 0.
    """
    lc = lifecycle.select("order_id", "product_name", "creation_date", "is_placement", "is_confirmed")
    b = validity_join(
        lc, base.select("product_name", "start_date", "end_date", "base_provision_value"),
        ["product_name"], "creation_date", "start_date", "end_date", "inner",
    ).drop("start_date", "end_date")
    p = validity_join(
        b, placement.select("product_name", "start_date", "end_date", "placement_provision_value"),
        ["product_name"], "creation_date", "start_date", "end_date", "left",
    )
    gross_place = F.coalesce(F.when(F.col("is_placement"), F.col("placement_provision_value")), F.lit(0.0))
    confirmed = F.col("is_confirmed") == F.lit(True)
    return p.select(
        "order_id",
        F.col("base_provision_value").alias("gross_base_provision"),
        F.when(confirmed, F.col("base_provision_value")).otherwise(F.lit(0.0)).alias("net_base_provision"),
        gross_place.alias("gross_placement_provision"),
        F.when(confirmed, gross_place).otherwise(F.lit(0.0)).alias("net_placement_provision"),
    )


def applicable_bonus_rules(counts: DataFrame, bonus: DataFrame) -> DataFrame:
    """(product, month, rule) where the rule is in force on the month's first
    day and the month's gross count exceeds the target. Both inputs are small:
    products times months, and rules."""
    c = counts.groupBy("creation_month", "product_name").agg(
        F.max(F.when(F.col("order_type") == "GROSS_ORDER", F.col("cnt_orders"))).alias("gross"),
        F.coalesce(F.max(F.when(F.col("order_type") == "NET_ORDER", F.col("cnt_orders"))), F.lit(0)).alias("net"),
    )
    r = bonus.select(
        F.col("_check_sum").alias("rule_id"),
        F.col("product_name").alias("__rp"),
        "start_date", "end_date",
        F.col("proportional_provision_target_value").alias("target"),
        F.col("proportional_provision_value").alias("value"),
    )
    j = c.join(
        broadcast_checked(r)[0],
        (c["product_name"] == r["__rp"])
        & (r["start_date"] <= c["creation_month"]) & (c["creation_month"] <= r["end_date"])
        & (c["gross"] > r["target"]),
    )
    return j.select("creation_month", "product_name", "rule_id", "target", "value", "net")


def volume_bonus(lifecycle: DataFrame, counts: DataFrame, bonus: DataFrame) -> DataFrame:
    """Volume bonus per lifecycle row in product-months whose order count
    exceeds a rule's target.

    Rows of such a month are numbered by (creation date, order id); the
    gross bonus is paid from number target + 1 on. Confirmed rows are
    numbered separately and earn the net bonus the same way, when the
    month's confirmed count exceeds the target. Each applicable rule gives
    its own row. Only the days in which a target is reached are numbered row by
    row (:func:`number_against_targets`).
    """
    rules = applicable_bonus_rules(counts, bonus)
    months = rules.select("creation_month", "product_name").distinct()
    lc = lifecycle.select(
        "order_id", "product_name", "creation_date", "is_confirmed",
        month_start("creation_date").alias("creation_month"),
    )
    lc = join_on_key(
        lc, months, ["creation_month", "product_name"], "left_semi",
        broadcast_right=row_count_at_most(months, BROADCAST_ROW_LIMIT),
    )
    keys = ["product_name", "creation_month"]
    ranked = number_against_targets(
        lc, keys, "creation_date", ["order_id"], rules, "gross_rank", {"net_rank": F.col("is_confirmed")}
    )
    j = join_on_key(ranked, rules, keys, "inner", broadcast_right=row_count_at_most(rules, BROADCAST_ROW_LIMIT))
    gross = F.when(F.col("gross_rank") > F.col("target"), F.col("value")).otherwise(F.lit(0.0))
    net = F.when(
        (F.col("net") > F.col("target")) & F.col("net_rank").isNotNull() & (F.col("net_rank") > F.col("target")),
        F.col("value"),
    ).otherwise(F.lit(0.0))
    return j.select(
        "order_id",
        gross.cast("double").alias("gross_proportional_provision"),
        net.cast("double").alias("net_proportional_provision"),
    )


def order_mart(lifecycle: DataFrame, hierarchy: DataFrame, flat: DataFrame, bonus: DataFrame) -> DataFrame:
    """One row per lifecycle row (and hierarchy row in force on the creation
    date) with the six commission amounts.

    All joins are left. Amounts come from the flat and bonus rows of the same
    order id; the gross base stays NULL without a flat row, the other five
    default to 0.
    """
    h = hierarchy.select("product_name", "valid_from", "valid_to", "product_type", "product_group")
    lh = validity_join(lifecycle, h, ["product_name"], "creation_date", "valid_from", "valid_to", "left").drop(
        "valid_from", "valid_to"
    )
    j = join_on_key(lh, flat, ["order_id"], "left")
    j = join_on_key(j, bonus, ["order_id"], "left")
    zero = F.lit(0.0)
    return j.select(
        *[c for c in MART_COLUMNS[:13]],
        F.col("gross_base_provision").cast("double").alias("gross_base_provision"),
        F.coalesce("net_base_provision", zero).alias("net_base_provision"),
        F.coalesce("gross_placement_provision", zero).alias("gross_placement_provision"),
        F.coalesce("net_placement_provision", zero).alias("net_placement_provision"),
        F.coalesce("gross_proportional_provision", zero).alias("gross_proportional_provision"),
        F.coalesce("net_proportional_provision", zero).alias("net_proportional_provision"),
    )



def overlapping_rules(base: DataFrame, placement: DataFrame, bonus: DataFrame) -> DataFrame:
    """Unordered pairs of distinct rules of one product and kind whose closed
    ranges share at least one day, with the number of shared days. The
    self-join is on product within each kind, over the small rule tables."""
    kinds = [("base", base), ("placement", placement), ("bonus", bonus)]
    out = None
    for kind, df in kinds:
        r = df.select(F.lit(kind).alias("kind"), "_check_sum", "product_name", "start_date", "end_date")
        a, b = r.alias("a"), r.alias("b")
        pairs = a.join(
            b,
            (F.col("a.product_name") == F.col("b.product_name"))
            & (F.col("a._check_sum") < F.col("b._check_sum"))
            & (F.col("a.start_date") <= F.col("b.end_date"))
            & (F.col("b.start_date") <= F.col("a.end_date")),
        ).select(
            F.col("a.kind").alias("kind"), F.col("a.product_name").alias("product_name"),
            F.col("a._check_sum").alias("check_sum_a"), F.col("b._check_sum").alias("check_sum_b"),
            (F.datediff(F.least("a.end_date", "b.end_date"), F.greatest("a.start_date", "b.start_date")) + 1)
            .cast("bigint").alias("overlap_days"),
        )
        out = pairs if out is None else out.unionByName(pairs)
    return out
