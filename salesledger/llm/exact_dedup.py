"""Exact duplicates, with the most frequent texts split off from the shuffle.

A web corpus repeats a few texts (error pages, licence notices) millions of
times. Grouping by digest would send each such text's rows to one task. Here a
Misra-Gries pass finds every digest that may hold more than ``support`` of the
rows, an exact count verifies them, and the verified groups, at most
``1 / support`` rows, are broadcast: their members are settled where they are
read. Only the other digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesledger.llm.tables import ascii_lower, column, packed_row, stored, unpacked

#: Share of the rows from which a text counts as frequent.
SUPPORT = 0.001


def group_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT, whole_rows: bool = False
) -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when they are identical after A to Z are lower-cased; a
    null text counts as empty. The row with the largest id stays; a null id
    counts as smaller than any other, and of rows with equal text and equal id
    exactly one stays. An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, and with
    ``whole_rows`` the input row as struct ``doc``.
    """
    payload = [packed_row(docs).alias("doc")] if whole_rows else []
    keyed = stored(
        docs.select(
            column(id_col).alias("doc_id"),
            F.sha2(ascii_lower(F.coalesce(column(text_col), F.lit(""))), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
            *payload,
        ),
        "text-digests",
    )
    frequent = keyed.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    best = F.max(F.struct("doc_id", "row"))
    winners = (
        keyed.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
    )
    # At most 1 / support rows, whatever the size of the corpus.
    winners = F.broadcast(stored(winners, "frequent-texts"))
    same_text = Window.partitionBy("text_sha256")
    settled = keyed.join(winners, "text_sha256")
    others = keyed.join(winners, "text_sha256", "left_anti").select(
        "*", best.over(same_text).alias("best"), F.count("*").over(same_text).alias("group_size")
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        *[F.col("doc") for _ in payload],
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each group of equal texts (see :func:`group_copies`)."""
    return unpacked(group_copies(docs, id_col, text_col, support, whole_rows=True).where("kept"), "doc")
