"""Tables that readers see only once they are complete and checked.

A build writes each table to a folder of its own. Publishing names that folder in
the manifest, so nothing is copied, several tables change in the same step, and a
table that isn't published keeps its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.sources.manifests import Manifests


class PublishedTables:
    """The published tables of ``root``, by name. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self._manifests = spark, Manifests(spark, root)

    def _entries(self) -> dict[str, dict]:
        return self._manifests.latest()[1]

    def names(self) -> list[str]:
        return sorted(self._entries())

    def publish(self, tables: dict[str, tuple[str, DataFrame]], descriptions: dict[str, str] | None = None) -> None:
        """Let each name stand for the table that was written to the given folder.

        The DataFrame tells which of the stored columns belong to the table.
        """
        if not tables:
            return
        number, old = self._manifests.latest()
        new = {
            name: {"folder": folder, "columns": df.columns, "description": (descriptions or {}).get(name)}
            for name, (folder, df) in tables.items()
        }
        self._manifests.replace(number, old | new)

    def read(self, name: str) -> DataFrame:
        """The version of the table that was published last."""
        entry = self._entries()[name]
        return self.spark.read.parquet(entry["folder"]).select(*entry["columns"])

    def dictionary(self) -> DataFrame:
        """One row per column of each table, with the descriptions stored with the tables.

        Column descriptions come from the stored files, where they are part of the schema.
        """
        rows = [
            (name, field.name.lower(), place, field.dataType.simpleString(), field.metadata.get("comment"), entry["description"])
            for name, entry in sorted(self._entries().items())
            for place, field in enumerate(self.read(name).schema.fields, 1)
        ]
        columns = "table_name string, column_name string, position int, column_type string, description string, table_description string"
        return self.spark.createDataFrame(rows, columns)
