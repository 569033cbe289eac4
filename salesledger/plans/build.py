"""Full build: every staged, cleaned, intermediate and mart table from the
raw tables, in dependency order, with the declared checks and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.plans.checks import CheckFailed
from salesledger.plans.contracts import publish_sound
from salesledger.plans.warehouse import TABLES, Warehouse
from salesledger.sources.published import PublishedTables


def full_build(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, stop_on_error: bool = True, publish_dir: str | None = None
) -> DataFrame:
    """Build every table, run the check suite after the intermediate layer, and publish.

    With ``stop_on_error`` a failing error-level check raises
    :class:`CheckFailed` before the marts are built (warnings only report), and
    nothing is published. Else the tables that keep their contracts become the
    published ones in ``publish_dir`` (by default a folder of this build), all at
    once; of the others the earlier version stays.

    Returns a manifest: one row per check (kind 'check', failures, status), per
    table (kind 'table', rows, 'published' or 'refused', folder) and per broken
    constraint (kind 'contract', offending rows, 'broken').
    """
    w = Warehouse(spark, raw_dir, out_dir)
    manifest, built = [], {}
    for layer, names in TABLES.items():
        if layer == "mart":
            checks = w.suite[0].collect()
            manifest += [("check", c["check_name"], c["failures"], c["status"], None) for c in checks]
            failed = [c["check_name"] for c in checks if c["status"] == "fail"]
            if failed and stop_on_error:
                raise CheckFailed(f"error-level checks failed: {', '.join(failed)}")
        built |= {name: w.stored(name) for name in names}
    broken = publish_sound(built, PublishedTables(spark, publish_dir or f"{w.out_dir}/published")).collect()
    refused = {b["table_name"] for b in broken}
    for name, (folder, df) in built.items():
        manifest.append(("table", name, df.count(), "refused" if name in refused else "published", folder))
    manifest += [("contract", f"{b['table_name']}.{b['constraint_name']}", b["n"], "broken", None) for b in broken]
    return spark.createDataFrame(manifest, "kind string, name string, rows bigint, status string, path string")
