"""Contracts of the stored tables, and publishing only the tables that keep theirs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.plans.checks import mart_contract_violations
from salesledger.plans.descriptions import MARTS
from salesledger.sources.published import PublishedTables


@dataclass(frozen=True)
class Contract:
    """What every published version of a table must hold.

    ``columns`` gives names and types in order. All but the ``nullable`` ones are
    free of NULLs. A ``key`` without NULLs occurs once. No row meets a condition
    (SQL) of ``broken_by``, which are named by the constraint that they break.
    """

    columns: str
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    broken_by: dict[str, str] = field(default_factory=dict)

    def violations(self, table: DataFrame) -> DataFrame:
        """(constraint_name, n) for each broken constraint with its number of offending rows.

        A table with other names or types breaks ``schema``, and nothing else is looked at.
        """
        declared = T.StructType.fromDDL(self.columns)
        if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in declared]:
            return table.sparkSession.createDataFrame([("schema", 1)], "constraint_name string, n long")
        broken = {f"not_null:{c}": F.col(c).isNull() for c in declared.names if c not in self.nullable}
        broken |= {name: F.expr(condition) for name, condition in self.broken_by.items()}
        counts = [F.struct(F.lit(name).alias("constraint_name"), F.count_if(c).alias("n")) for name, c in broken.items()]
        rows = table.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        # Rows are counted per key before they are shuffled, so a key that is repeated very often does no harm.
        copies = table.dropna(subset=list(self.key)).groupBy(*self.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        repeated = copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit("primary_key").alias("constraint_name"), "n")
        return rows.union(repeated).where("n > 0")


_RULE = "_check_sum string, product_name string, start_date date, end_date date"

#: The staged, cleaned and intermediate tables that have a contract.
CONTRACTS = {
    "stage_order_events": Contract(
        "_id long, _added_on timestamp_ntz, order_id long, status_name string, product_name string, "
        "creation_date date, status_change_date date, is_test_order boolean",
        ("order_id", "status_name"),
    ),
    "stage_placements": Contract("_id long, _added_on timestamp_ntz, order_id long", ("order_id",)),
    "stage_ratings": Contract("transaction_id string, rating_date date, rating int, tool string", ("transaction_id",)),
    "stage_exchange_rates": Contract(
        "_id long, valid_from date, valid_to date, exchange_rate double",
        ("_id",),
        broken_by={"positive_rate": "exchange_rate <= 0"},
    ),
    "stage_partners": Contract(
        "hash_key string, updated_on date, product_name string, partner_name string",
        ("updated_on", "product_name"),
        nullable=("hash_key",),
    ),
    "clean_ratings": Contract(
        "order_id long, product_name string, rating_date date, rating_value int, rating_tool string, is_valid_rating boolean",
        ("order_id",),
    ),
    "base_commission_rules": Contract(f"{_RULE}, base_provision_value double", ("_check_sum",)),
    "placement_commission_rules": Contract(f"{_RULE}, placement_provision_value double", ("_check_sum",)),
    "bonus_commission_rules": Contract(
        f"{_RULE}, proportional_provision_target_value long, proportional_provision_target_unit string, "
        "proportional_provision_value double",
        ("_check_sum",),
    ),
    "test_orders": Contract("order_id long, status_date date", ("order_id",)),
    "flat_commissions": Contract(
        "order_id long, gross_base_provision double, net_base_provision double, "
        "gross_placement_provision double, net_placement_provision double",
        ("order_id",),
    ),
    "volume_bonus": Contract(
        "order_id long, gross_proportional_provision double, net_proportional_provision double", ("order_id",)
    ),
    "enriched_ratings": Contract(
        "order_id long, rating_value int, rating_tool string, survey_calendar_date date, survey_calendar_week int, "
        "survey_calendar_month int, survey_calendar_quarter int, survey_calendar_year int, "
        "survey_calendar_day_name string, survey_is_weekend boolean, "
        "product_group string, product_type string, product_name string",
        ("order_id",),
    ),
}

#: How the constraints that a table breaks are found: (constraint_name, n) from its rows.
CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {name: contract.violations for name, contract in CONTRACTS.items()}
CHECKS["order_commission_mart"] = mart_contract_violations


def publish_sound(tables: dict[str, tuple[str, DataFrame]], target: PublishedTables) -> DataFrame:
    """Publish the written ``tables`` (folder and rows by name) that keep their contracts.

    Those that don't are refused: their earlier version stays. Tables without a
    contract are published as they are. All changes show in one step. Returns
    (table_name, constraint_name, n) for each broken constraint.
    """
    columns = "table_name string, constraint_name string, n long"
    found = [CHECKS[t](df).select(F.lit(t).alias("table_name"), "constraint_name", "n") for t, (_, df) in tables.items() if t in CHECKS]
    broken = reduce(DataFrame.union, found).collect() if found else []
    refused = {row["table_name"] for row in broken}
    target.publish({name: table for name, table in tables.items() if name not in refused}, MARTS)
    return target.spark.createDataFrame(broken, columns)
