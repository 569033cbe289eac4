"""A text corpus made ready for training: documents in, token ids out.

Each stage reads the table that the stage before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesledger.llm import jobs
from salesledger.llm.tables import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("known_language", jobs.keep_known_languages),
    ("exact_copies", jobs.keep_one_of_equal_texts),
    ("near_copies", jobs.keep_one_of_similar_texts),
    ("benchmark_leaks", jobs.keep_texts_without_leaks),
    ("token_ids", jobs.tokens_of_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
