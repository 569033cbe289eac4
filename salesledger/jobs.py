"""Named jobs of the warehouse, each a function of ``(spark, raw_dir)``
returning a DataFrame. ``raw_dir`` is the folder holding the raw tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.dates import calendar
from salesledger.plans import activity as A
from salesledger.plans import build as B
from salesledger.plans import checks as K
from salesledger.plans import commissions as C
from salesledger.plans import exports as E
from salesledger.plans import orders as O
from salesledger.plans import rates as X
from salesledger.plans import ratings as R
from salesledger.plans import reconcile as RC
from salesledger.plans import refresh as RF
from salesledger.plans import reports as Q
from salesledger.plans import restatements as RS
from salesledger.plans import statistics as S
from salesledger.plans import updates as U
from salesledger.plans.contracts import CONTRACTS, publish_sound
from salesledger.plans.descriptions import MARTS
from salesledger.plans.warehouse import Warehouse
from salesledger.operators.quality import check_equal_rowcount
from salesledger.operators.windows import number_rows
from salesledger.session import new_run_dir
from salesledger.sources.published import PublishedTables
from salesledger.sources.raw import Raw
from salesledger.sources.tables import write_table


# ------------------------------------------------------------------ staging
def stage_order_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order status events, one per raw document."""
    return Warehouse(spark, raw_dir).staged_events


def stage_placements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ids of orders placed with a partner."""
    return Warehouse(spark, raw_dir).staged_placements


def stage_commission_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed commission rules with a checksum over rule name and range."""
    return Warehouse(spark, raw_dir).staged_rules


# ------------------------------------------------------------------ orders
def clean_order_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged events with test-order and placement flags."""
    return Warehouse(spark, raw_dir).clean_events


def test_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders found to be tests, with their last status change date."""
    return Warehouse(spark, raw_dir).test_orders


def order_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One lifecycle row per valid order."""
    return Warehouse(spark, raw_dir).lifecycle


def monthly_order_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gross and confirmed orders per product and creation month."""
    return Warehouse(spark, raw_dir).monthly_counts


# ------------------------------------------------------------------ commissions
def clean_commission_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicated rules mapped to products, bonus unpacked."""
    return Warehouse(spark, raw_dir).clean_rules


def base_commission_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Base amount of every cleaned rule."""
    return Warehouse(spark, raw_dir).base_rules


def placement_commission_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rules paying extra for placed orders."""
    return Warehouse(spark, raw_dir).placement_rules


def bonus_commission_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rules paying a monthly volume bonus."""
    return Warehouse(spark, raw_dir).bonus_rules


def flat_commissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Base and placement commission per order."""
    return Warehouse(spark, raw_dir).flat_commissions


def volume_bonus(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Volume bonus per order in product-months above target."""
    return Warehouse(spark, raw_dir).volume_bonus


def order_commission_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order mart: one row per valid order with six commission amounts."""
    return Warehouse(spark, raw_dir).order_mart


# ------------------------------------------------------------------ ratings
def stage_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw ratings without audit columns."""
    return Warehouse(spark, raw_dir).staged_ratings


def clean_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ratings with product, order id, normalised tool and validity."""
    return Warehouse(spark, raw_dir).clean_ratings


def enriched_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid ratings of real orders with calendar and hierarchy fields."""
    return Warehouse(spark, raw_dir).enriched_ratings


def nps_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net Promoter Score per month at four hierarchy levels."""
    return Warehouse(spark, raw_dir).nps_mart


# ------------------------------------------------------------------ rates and partners
def stage_exchange_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dated EUR to USD rates."""
    return Warehouse(spark, raw_dir).staged_rates


def stage_partners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Partner assignments with a hash key."""
    return Warehouse(spark, raw_dir).staged_partners


# ------------------------------------------------------------------ reports
def commissions_in_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly commission totals in EUR and USD before the cutoff."""
    return Warehouse(spark, raw_dir).commissions_in_currency()


def volume_nps_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation of monthly order count and score of one product group."""
    return Warehouse(spark, raw_dir).volume_nps_correlation()


def order_commission_usd(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's net commission converted to USD."""
    return Warehouse(spark, raw_dir).order_commission_usd()


def commission_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Commission totals up the product hierarchy per month."""
    return Warehouse(spark, raw_dir).commission_rollup()


def partner_commissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly commission statement per partner."""
    return Warehouse(spark, raw_dir).partner_commissions()


# ------------------------------------------------------------------ checks
def null_check_staged_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULLs in declared not-null columns of staged events."""
    w = Warehouse(spark, raw_dir)
    return K.null_check_staged_events(w.event_violations)


def blank_string_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Blank status or product names of staged events."""
    return K.blank_string_check(Warehouse(spark, raw_dir).event_violations)


def unique_order_status_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated (order, status) pairs."""
    return K.unique_order_status_check(Warehouse(spark, raw_dir).staged_events)


def unique_transaction_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated survey transaction ids."""
    return K.unique_transaction_check(Warehouse(spark, raw_dir).staged_ratings)


def accepted_values_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status names and survey tools outside their lists."""
    w = Warehouse(spark, raw_dir)
    return K.accepted_values_check(w.event_violations, w.clean_ratings)


def empty_bonus_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged rules with an empty bonus object."""
    return K.empty_bonus_check(Warehouse(spark, raw_dir).staged_rules)


def range_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ratings outside 0 to 10 and event dates after the run date."""
    w = Warehouse(spark, raw_dir)
    return K.range_checks(w.raw.ratings, w.event_violations)


def lifecycle_expression_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row invariants of events and lifecycle rows."""
    w = Warehouse(spark, raw_dir)
    return K.lifecycle_expression_checks(w.event_violations, w.lifecycle)


def rule_relationship_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged rules whose name is not in the rule map."""
    w = Warehouse(spark, raw_dir)
    return K.rule_relationship_check(w.staged_rules, w.raw.rule_product_map)


def lifecycle_mart_rowcount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifecycle and mart row counts when they differ."""
    w = Warehouse(spark, raw_dir)
    return K.lifecycle_mart_rowcount(w.lifecycle, w.order_mart)


def valid_rating_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of valid ratings when it is not above 99 percent."""
    return K.valid_rating_share(Warehouse(spark, raw_dir).clean_ratings)


def malformed_transaction_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transaction ids that are not letters, a hyphen and digits."""
    return R.malformed_transaction_ids(Warehouse(spark, raw_dir).staged_ratings)


def validate_rate_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Broken rules of raw exchange rate documents."""
    return X.validate_rate_documents(Warehouse(spark, raw_dir).raw.exchange_rates)


def check_suite_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the declared suite, store failing rows, one status row per check."""
    return Warehouse(spark, raw_dir).suite[0]


def check_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PASS or FAIL per declared check from the stored failing rows."""
    w = Warehouse(spark, raw_dir)
    _, stored = w.suite
    return K.check_summary(stored, [n for n, _, _ in w.suite_checks()])


def enforce_mart_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Broken mart constraints; the mart is published only when there are none."""
    w = Warehouse(spark, raw_dir)
    published = PublishedTables(spark, f"{w.out_dir}/published")
    return publish_sound({"order_commission_mart": w.stored("order_commission_mart")}, published).drop("table_name")


def enforce_table_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Broken constraints of the staged, cleaned and intermediate tables; only the others are published."""
    w = Warehouse(spark, raw_dir)
    return publish_sound({name: w.stored(name) for name in CONTRACTS}, PublishedTables(spark, f"{w.out_dir}/published"))


def table_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column statistics of the staged events, stored next to the table."""
    w = Warehouse(spark, raw_dir)
    stats = S.column_statistics(w.staged_events)
    return write_table(stats, f"{w.out_dir}/stg_order_events__statistics")


# ------------------------------------------------------------------ event analyses
def latest_status_per_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each staged event with its order's latest status."""
    return O.latest_status_per_event(Warehouse(spark, raw_dir).staged_events)


def events_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each staged event with the event counts of its order and the table."""
    return O.events_per_order(Warehouse(spark, raw_dir).staged_events)


def distinct_statuses_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each staged event with its order's number of distinct statuses."""
    return O.distinct_statuses_per_order(Warehouse(spark, raw_dir).staged_events)


def orders_without_creation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders without a CREATED event, with their statuses."""
    return O.orders_without_creation(Warehouse(spark, raw_dir).staged_events)


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ids of placements or ratings that no order event carries."""
    w = Warehouse(spark, raw_dir)
    return O.orphan_references(w.staged_events, w.staged_placements, w.clean_ratings)


def overlapping_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of rules of one product and kind with overlapping ranges."""
    w = Warehouse(spark, raw_dir)
    return C.overlapping_rules(w.base_rules, w.placement_rules, w.bonus_rules)


# ------------------------------------------------------------------ incremental upkeep
def incremental_order_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay order loads with the 60-day lookback upsert and retraction;
    rebuild commissions and the mart after the last load; return the lifecycle."""
    run = new_run_dir(spark, "order-update")
    state = U.incremental_order_update(spark, raw_dir, f"{run}/state")
    U.rebuild_order_marts(spark, raw_dir, state["lifecycle"], f"{run}/marts")
    return state["lifecycle"]


def incremental_rating_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay rating loads; rebuild enriched ratings and the NPS mart after the
    last load; return the cleaned ratings."""
    run = new_run_dir(spark, "rating-update")
    cleaned = U.incremental_rating_update(spark, raw_dir, f"{run}/state")
    w = Warehouse(spark, raw_dir, f"{run}/marts")
    enriched = R.enriched_ratings(cleaned, w.test_orders, w.raw.product_hierarchy)
    enriched = write_table(enriched, f"{run}/marts/int_enriched_ratings")
    write_table(R.nps_mart(enriched), f"{run}/marts/mrt_net_promotor_scores")
    return cleaned


def append_new_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged ratings after replaying every load, keeping unseen transaction ids."""
    return U.append_new_ratings(spark, raw_dir, f"{new_run_dir(spark, 'append-ratings')}/state")


def partner_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history of the partner of each product."""
    return U.partner_history(spark, raw_dir, f"{new_run_dir(spark, 'partner-history')}/state")


def first_load_if_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of raw order events into an empty table."""
    return U.first_load_if_empty(spark, raw_dir, f"{new_run_dir(spark, 'first-load')}/order_events")


def lookback_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events of the newest load inside the 60-day lookback."""
    return U.lookback_window(Warehouse(spark, raw_dir).staged_events)


def upsert_staged_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A stored table of older loads' staged events after the newest load is merged into it."""
    w = Warehouse(spark, raw_dir)
    return U.upsert_staged_events(w.staged_events, f"{w.out_dir}/stg_order_events_kept")


def retract_test_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored lifecycle of older loads without orders later found to be tests."""
    return U.retract_test_orders(spark, raw_dir, f"{new_run_dir(spark, 'retract')}/lifecycle")


def late_event_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events skipped by the incremental update because they arrived too late."""
    return U.late_event_report(Warehouse(spark, raw_dir).staged_events)


def append_new_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged events with the CHANNEL column added when documents start to carry it."""
    return U.append_new_columns(spark, raw_dir, f"{new_run_dir(spark, 'new-columns')}/stg_order_events")


def staged_source_rowcount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incrementally kept staged tables whose row counts differ from their raw sources."""
    raw = Raw(spark, raw_dir)
    run = new_run_dir(spark, "rowcount")
    state = U.incremental_order_update(spark, raw_dir, f"{run}/orders", staging_only=True)
    ratings = U.append_new_ratings(spark, raw_dir, f"{run}/ratings")
    w = Warehouse(spark, raw_dir, f"{run}/build")
    pairs = [
        ("staged_events", state["staged_events"], raw.order_events),
        ("staged_placements", w.staged_placements, raw.placements),
        ("staged_ratings", ratings, raw.ratings),
    ]
    out = None
    for name, model, source in pairs:
        diff = check_equal_rowcount(model, source, "model_rows", "source_rows").select(
            F.lit(name).alias("model"), "model_rows", "source_rows"
        )
        out = diff if out is None else out.unionByName(diff)
    return out


def dense_audit_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gapless audit ids of raw order events in load order."""
    raw = Raw(spark, raw_dir).order_events.select("_id", "_added_on")
    return number_rows(raw, [], ["_added_on", "_id"], "audit_id")


# ------------------------------------------------------------------ exports
def pack_order_events_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged events packed back into raw JSON documents."""
    return E.pack_order_events(Warehouse(spark, raw_dir).staged_events)


def export_order_mart_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order mart exported as CSV and read back as text."""
    w = Warehouse(spark, raw_dir)
    return E.export_order_mart_csv(spark, w.order_mart, f"{w.out_dir}/export/order_mart_csv")


def export_rates_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged rates written as JSON documents and read back."""
    w = Warehouse(spark, raw_dir)
    return E.export_rates_json(spark, w.staged_rates, f"{w.out_dir}/export/rates_json")


# ------------------------------------------------------------------ reconciliations
def reconcile_commissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Commission sums per product and month where the mart and an independent recomputation differ."""
    w = Warehouse(spark, raw_dir)
    check = RC.check_commission_sums(w.staged_events, w.staged_placements, w.clean_rules, w.raw.product_hierarchy)
    return RC.reconcile_commissions(w.order_mart, check)


def reconcile_nps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NPS counts where the mart and an independent recomputation differ."""
    w = Warehouse(spark, raw_dir)
    check = RC.check_nps_counts(w.raw.ratings, w.raw.product_abbreviations, w.raw.rating_exceptions,
                                w.staged_events, w.raw.product_hierarchy)
    return RC.reconcile_nps(w.nps_mart, check)


# ------------------------------------------------------------------ builds
def full_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild every table from the raw tables with the declared checks;
    failing checks are reported in the manifest rather than stopping."""
    return B.full_build(spark, raw_dir, stop_on_error=False)


def daily_orders_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per day and product (one column per product), 2022 to 2023."""
    import datetime as dt

    return Q.daily_orders_wide(Warehouse(spark, raw_dir).order_mart, dt.date(2022, 1, 1), dt.date(2023, 12, 31))


def missing_rate_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month ends inside the quoted span that have no exchange rate."""
    return X.missing_rate_months(Warehouse(spark, raw_dir).staged_rates)


def order_processing_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far the orders of each product and month got, and how many days they took."""
    return A.order_processing_times(Warehouse(spark, raw_dir).lifecycle)


def daily_activity_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored calendar with each day's orders created, confirmed and cancelled and its ratings."""
    w = Warehouse(spark, raw_dir)
    days = write_table(calendar(spark), f"{w.out_dir}/calendar")
    return A.daily_activity(days, w.lifecycle, w.enriched_ratings)


def rating_order_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey and phone ratings whose product isn't that of the order they rate."""
    w = Warehouse(spark, raw_dir)
    ratings = {"survey": w.raw.ratings, "phone": w.raw.phone_ratings}
    return R.rating_order_mismatch(ratings, w.raw.product_abbreviations, w.staged_events)


def late_placement_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Placements that arrived after the update had last recomputed their order, with the commission missed."""
    w = Warehouse(spark, raw_dir)
    return RF.late_placements(w.lifecycle, w.staged_events, w.staged_placements, w.placement_rules)


def commission_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every month's commission statement as it stood after each load of order events."""
    w = Warehouse(spark, raw_dir)
    rules = w.staged_rules.join(w.raw.commission_rules.select("_id", "_added_on"), "_id")
    return RS.commission_restatements(
        w.staged_events, w.staged_placements, rules, w.raw.rule_product_map, w.raw.product_hierarchy
    )


def incremental_refresh_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products and months in which the order mart kept load by load differs from a full rebuild."""
    run = new_run_dir(spark, "refresh-gap")
    state = U.incremental_order_update(spark, raw_dir, f"{run}/state")
    kept = U.rebuild_order_marts(spark, raw_dir, state["lifecycle"], f"{run}/marts")
    return RF.refresh_gap(kept, Warehouse(spark, raw_dir, f"{run}/build").order_mart)


def table_descriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Data dictionary of both marts, read from the descriptions stored with them."""
    w = Warehouse(spark, raw_dir)
    published = PublishedTables(spark, f"{w.out_dir}/dictionary")
    published.publish({name: w.stored(name) for name in MARTS}, MARTS)
    return published.dictionary()
