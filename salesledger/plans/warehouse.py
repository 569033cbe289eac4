"""The warehouse build graph: every staged, cleaned, intermediate and mart
table, each built once, written to the run folder and read back.

Writing each table and reading it back cuts the lineage (a lost executor
recomputes from the stored table, not from the raw documents) and lets
several downstream tables share one computation, as the JSON documents are
parsed only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import month_start
from salesledger.plans import checks as K
from salesledger.plans import commissions as C
from salesledger.plans import orders as O
from salesledger.plans import partners as P
from salesledger.plans import rates as X
from salesledger.plans import ratings as R
from salesledger.plans import reports as Q
from salesledger.plans.descriptions import COLUMNS
from salesledger.session import new_run_dir
from salesledger.sources.raw import Raw
from salesledger.sources.tables import is_complete, with_comments, write_table

#: The tables of a full build by layer, in dependency order: the name each is
#: published under, and the attribute of :class:`Warehouse` that builds it.
TABLES = {
    "stage": {
        "stage_order_events": "staged_events",
        "stage_placements": "staged_placements",
        "stage_commission_rules": "staged_rules",
        "stage_ratings": "staged_ratings",
        "stage_exchange_rates": "staged_rates",
        "stage_partners": "staged_partners",
    },
    "clean": {
        "clean_order_events": "clean_events",
        "clean_commission_rules": "clean_rules",
        "base_commission_rules": "base_rules",
        "placement_commission_rules": "placement_rules",
        "bonus_commission_rules": "bonus_rules",
        "clean_ratings": "clean_ratings",
    },
    "intermediate": {
        "test_orders": "test_orders",
        "order_lifecycle": "lifecycle",
        "monthly_order_counts": "monthly_counts",
        "flat_commissions": "flat_commissions",
        "volume_bonus": "volume_bonus",
        "enriched_ratings": "enriched_ratings",
    },
    "mart": {"order_commission_mart": "order_mart", "nps_mart": "nps_mart", "partner_history": "partner_history"},
}


class Warehouse:
    """Lazily built tables of one build over the raw tables in ``raw_dir``.

    ``out_dir`` is where tables are written; by default a fresh folder under
    the session's checkpoint folder. With ``resume`` a table already written
    completely to ``out_dir`` (by an earlier run over the same raw tables) is
    read instead of rebuilt, so a stopped build continues where it stopped
    and reports can run on a finished build. With ``store=False`` nothing is
    written and tables stay lazy plans (useful for looking at a whole plan).
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, out_dir: str | None = None, store: bool = True, resume: bool = False
    ):
        self.spark = spark
        self.raw = Raw(spark, raw_dir)
        self.store = store
        self.resume = resume and out_dir is not None
        self._out = out_dir
        self._folders: dict[DataFrame, str] = {}

    @property
    def out_dir(self) -> str:
        if self._out is None:
            self._out = new_run_dir(self.spark, "build")
        return self._out

    def stored(self, name: str) -> tuple[str, DataFrame]:
        """Folder and rows of the table with this name in ``TABLES``, built if it isn't yet."""
        attribute = next(names[name] for names in TABLES.values() if name in names)
        table = getattr(self, attribute)
        return self._folders[table], table

    def _keep(self, name: str, make, partition_by: list[str] | None = None) -> DataFrame:
        table = self._built(name, make, partition_by)
        if self.store:
            self._folders[table] = f"{self.out_dir}/{name}"
        return table

    def _built(self, name: str, make, partition_by: list[str] | None) -> DataFrame:
        """The table ``name``: built by ``make()`` and written, or read back
        when resuming and an earlier run already wrote it completely."""
        path = f"{self.out_dir}/{name}" if self.store else None
        if self.store and self.resume and is_complete(self.spark, path):
            stored = self.spark.read.parquet(path)
            return stored.drop("creation_month") if partition_by else stored
        df = make()
        if not self.store:
            return df
        if partition_by:
            cols = df.columns
            parts = df.withColumn("creation_month", month_start("creation_date"))
            # Files of even size per month, without computing the rows a first time to find ranges.
            parts = parts.hint("rebalance", F.col("creation_month"))
            return write_table(parts, f"{self.out_dir}/{name}", ["creation_month"]).select(*cols)
        return write_table(df, f"{self.out_dir}/{name}")

    # ------------------------------------------------------------ orders
    @cached_property
    def staged_events(self) -> DataFrame:
        return self._keep("stg_order_events", lambda: O.stage_order_events(self.raw.order_events))

    @cached_property
    def staged_placements(self) -> DataFrame:
        return self._keep("stg_placements", lambda: O.stage_placements(self.raw.placements))

    @cached_property
    def clean_events(self) -> DataFrame:
        return self._keep("cln_order_events", lambda: O.clean_order_events(self.staged_events, self.staged_placements))

    @cached_property
    def test_orders(self) -> DataFrame:
        return self._keep("int_test_orders", lambda: O.test_orders(self.staged_events))

    @cached_property
    def lifecycle(self) -> DataFrame:
        return self._keep("int_order_lifecycle", lambda: O.order_lifecycle(self.clean_events), partition_by=["creation_month"])

    @cached_property
    def monthly_counts(self) -> DataFrame:
        return self._keep("int_monthly_order_counts", lambda: O.monthly_order_counts(self.lifecycle))

    # ------------------------------------------------------------ rules
    @cached_property
    def staged_rules(self) -> DataFrame:
        return self._keep("stg_commission_rules", lambda: C.stage_commission_rules(self.raw.commission_rules))

    @cached_property
    def clean_rules(self) -> DataFrame:
        return self._keep("cln_commission_rules", lambda: C.clean_commission_rules(self.staged_rules, self.raw.rule_product_map))

    @cached_property
    def base_rules(self) -> DataFrame:
        return self._keep("cln_base_rules", lambda: C.base_rules(self.clean_rules))

    @cached_property
    def placement_rules(self) -> DataFrame:
        return self._keep("cln_placement_rules", lambda: C.placement_rules(self.clean_rules))

    @cached_property
    def bonus_rules(self) -> DataFrame:
        return self._keep("cln_bonus_rules", lambda: C.bonus_rules(self.clean_rules))

    # ------------------------------------------------------------ commissions
    @cached_property
    def flat_commissions(self) -> DataFrame:
        return self._keep("int_flat_commissions", lambda: C.flat_commissions(self.lifecycle, self.base_rules, self.placement_rules)
        )

    @cached_property
    def volume_bonus(self) -> DataFrame:
        return self._keep("int_volume_bonus", lambda: C.volume_bonus(self.lifecycle, self.monthly_counts, self.bonus_rules))

    @cached_property
    def order_mart(self) -> DataFrame:
        return self._keep("mrt_orders", lambda: with_comments(
            C.order_mart(self.lifecycle, self.raw.product_hierarchy, self.flat_commissions, self.volume_bonus),
            COLUMNS["order_commission_mart"],
        )
        )

    # ------------------------------------------------------------ ratings
    @cached_property
    def staged_ratings(self) -> DataFrame:
        return self._keep("stg_ratings", lambda: R.stage_ratings(self.raw.ratings))

    @cached_property
    def clean_ratings(self) -> DataFrame:
        return self._keep("cln_ratings", lambda: R.clean_ratings(self.staged_ratings, self.raw.product_abbreviations, self.raw.rating_exceptions),
        )

    @cached_property
    def enriched_ratings(self) -> DataFrame:
        return self._keep("int_enriched_ratings", lambda: R.enriched_ratings(self.clean_ratings, self.test_orders, self.raw.product_hierarchy)
        )

    @cached_property
    def nps_mart(self) -> DataFrame:
        return self._keep("mrt_net_promotor_scores", lambda: with_comments(R.nps_mart(self.enriched_ratings), COLUMNS["nps_mart"]))

    # ------------------------------------------------------------ rates and partners
    @cached_property
    def staged_rates(self) -> DataFrame:
        return self._keep("stg_exchange_rates", lambda: X.stage_exchange_rates(self.raw.exchange_rates))

    @cached_property
    def staged_partners(self) -> DataFrame:
        return self._keep("stg_partners", lambda: P.stage_partners(self.raw.partners))

    @cached_property
    def partner_history(self) -> DataFrame:
        return self._keep("snp_partners", lambda: P.partner_history_closed_form(self.raw.partners))

    # ------------------------------------------------------------ reports
    def commissions_in_currency(self) -> DataFrame:
        return Q.commissions_in_currency(self.order_mart, self.staged_rates)

    def volume_nps_correlation(self) -> DataFrame:
        return Q.volume_nps_correlation(self.order_mart, self.nps_mart)

    def order_commission_usd(self) -> DataFrame:
        return Q.order_commission_usd(self.order_mart, self.staged_rates)

    def commission_rollup(self) -> DataFrame:
        return Q.commission_rollup(self.order_mart)

    def partner_commissions(self) -> DataFrame:
        return Q.partner_commissions(self.order_mart, self.partner_history)

    # ------------------------------------------------------------ checks
    @cached_property
    def event_violations(self) -> DataFrame:
        return self._keep("chk_event_row_violations", lambda: K.event_row_violations(self.staged_events))

    def suite_checks(self) -> list:
        """The declared suite: (check name, severity, builder)."""
        return [
            ("null_check_staged_events", "error", lambda: K.null_check_staged_events(self.event_violations)),
            ("unique_order_status_check", "error", lambda: K.unique_order_status_check(self.staged_events)),
            ("accepted_values_check", "error", lambda: K.accepted_values_check(self.event_violations, self.clean_ratings)),
            ("range_checks", "error", lambda: K.range_checks(self.raw.ratings, self.event_violations)),
            ("blank_string_check", "error", lambda: K.blank_string_check(self.event_violations)),
            ("rule_relationship_check", "error", lambda: K.rule_relationship_check(self.staged_rules, self.raw.rule_product_map)),
            ("lifecycle_expression_checks", "error", lambda: K.lifecycle_expression_checks(self.event_violations, self.lifecycle)),
            ("valid_rating_share", "warn", lambda: K.valid_rating_share(self.clean_ratings)),
            ("rule_key_unique", "warn",
             lambda: K.rows_sharing_key(self.staged_rules, ["product_name", "start_date", "end_date"])),
            ("partner_key_unique", "warn", lambda: K.rows_sharing_key(self.staged_partners, ["updated_on", "product_name"])),
        ]

    @cached_property
    def suite(self) -> tuple[DataFrame, DataFrame]:
        """(summary, stored failing rows) of the declared check suite."""
        checks = self.suite_checks()
        path = f"{self.out_dir}/chk_failures" if self.store else f"{new_run_dir(self.spark, 'checks')}/chk_failures"
        return K.run_suite(checks, path)
