"""EUR to USD exchange rates: staging and document validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import json_fields, strict_date

#: Keys a rate document must have, exactly.
RATE_DOCUMENT_KEYS = ("amount", "base", "date", "rates")
#: Keys the ``rates`` object must have, exactly.
RATES_KEYS = ("USD",)
#: The only accepted base currency.
BASE_CURRENCY = "EUR"


def stage_exchange_rates(raw: DataFrame) -> DataFrame:
    """One dated rate per document: valid from and to its date; ``rates.USD``
    as a double. Other keys are ignored; a date that does not convert fails."""
    d = raw.select("_id", json_fields("load_result", ["date", "rates"]).alias("d"))
    usd = json_fields(F.col("d.rates"), ["USD"], failfast=False)["USD"]
    day = strict_date(F.col("d.date"), "date")
    return d.select("_id", day.alias("valid_from"), day.alias("valid_to"), usd.try_cast("double").alias("exchange_rate"))


def _json_type(v) -> F.Column:
    """JSON type of a variant value: object, array, string, number, boolean, null."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def validate_rate_documents(raw: DataFrame) -> DataFrame:
    """(_id, rule) for every broken rule of a rate document.

    Rules: the document has exactly the keys amount, base, date and rates
    (``missing_key:K``, ``extra_key:K``); amount is a number (``type:amount``)
    of at least 0 (``minimum:amount``); base is a string (``type:base``) equal
    to EUR (``enum:base``); date is a string (``type:date``) holding a valid
    yyyy-MM-dd date (``format:date``); rates is an object (``type:rates``)
    with exactly the key USD (``rates.USD``), a number. A number given as
    text breaks its type rule. A document that is no JSON object has no keys.
    """
    v = raw.select("_id", F.try_parse_json("load_result").alias("v"), "load_result")
    no_keys = F.array().cast("array<string>")
    doc_keys = F.when(_json_type(F.col("v")) == "object", F.json_object_keys("load_result")).otherwise(no_keys)
    rates_v = F.variant_get("v", "$.rates", "variant")
    rates_keys = F.when(_json_type(rates_v) == "object", F.json_object_keys(F.to_json(rates_v)))

    def get(path):
        return F.try_variant_get("v", path, "variant")

    amount, base, date, usd = get("$.amount"), get("$.base"), get("$.date"), get("$.rates.USD")
    rules = []
    for k in RATE_DOCUMENT_KEYS:
        rules.append(F.when(~F.array_contains(doc_keys, k), F.lit(f"missing_key:{k}")))
    extra = F.transform(F.filter(doc_keys, lambda k: ~k.isin(*RATE_DOCUMENT_KEYS)), lambda k: F.concat(F.lit("extra_key:"), k))
    for k in RATES_KEYS:
        rules.append(F.when(rates_keys.isNotNull() & ~F.array_contains(rates_keys, k), F.lit(f"missing_key:rates.{k}")))
    extra_rates = F.transform(
        F.filter(F.coalesce(rates_keys, F.array().cast("array<string>")), lambda k: ~k.isin(*RATES_KEYS)),
        lambda k: F.concat(F.lit("extra_key:rates."), k),
    )

    def present(x):
        return _json_type(x) != "missing"

    rules += [
        F.when(present(amount) & (_json_type(amount) != "number"), F.lit("type:amount")),
        F.when((_json_type(amount) == "number") & (F.try_variant_get("v", "$.amount", "double") < 0), F.lit("minimum:amount")),
        F.when(present(base) & (_json_type(base) != "string"), F.lit("type:base")),
        F.when((_json_type(base) == "string") & (F.variant_get("v", "$.base", "string") != F.lit(BASE_CURRENCY)), F.lit("enum:base")),
        F.when(present(date) & (_json_type(date) != "string"), F.lit("type:date")),
        F.when(
            (_json_type(date) == "string")
            & (~F.variant_get("v", "$.date", "string").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
               | F.try_to_date(F.variant_get("v", "$.date", "string"), "yyyy-MM-dd").isNull()),
            F.lit("format:date"),
        ),
        F.when(present(rates_v) & (_json_type(rates_v) != "object"), F.lit("type:rates")),
        F.when(present(usd) & (_json_type(usd) != "number"), F.lit("type:rates.USD")),
    ]
    all_rules = F.concat(F.array_compact(F.array(*rules)), extra, extra_rates)
    return v.select("_id", F.explode(all_rules).alias("rule"))


def missing_rate_months(rates: DataFrame) -> DataFrame:
    """Month ends between the first and last staged quote without a quote in
    their month: the dates for which a rate still has to be fetched. The
    calendar span comes from the rates themselves (a few hundred months at most)."""
    from salesledger.functions.dates import month_ends_between

    quoted = rates.where(F.col("exchange_rate").isNotNull()).select(F.last_day("valid_from").alias("month_end")).distinct()
    span = rates.agg(F.min("valid_from").alias("lo"), F.max("valid_from").alias("hi"))
    wanted = month_ends_between(span, "lo", "hi")
    return wanted.join(quoted, "month_end", "left_anti").orderBy("month_end")
