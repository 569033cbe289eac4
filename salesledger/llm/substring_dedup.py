"""Passages that documents repeat from earlier documents, found level by level.

A window of 50 words can only be repeated if its halves are. So the first level
looks for repeated windows of half the length, and only where it finds them does
the second look at windows of twice that length. The first level needn't look at
every place either: of each 50-word window it takes the 25 words with the
smallest hash, which are the same 25 words wherever the window is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.hashing import joined, window_hashes, word_hashes
from salesledger.llm.tables import column, stored

#: Consecutive words that count as a repeated passage.
WINDOW = 50


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than white space in ASCII."""
    return (text or "").encode("utf-8", "replace").split()


def _levels(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the text its hash, and the smallest hash among the half windows in it."""
    size = window // 2
    halves = window_hashes(word_hashes(words(text)), size)
    if len(halves) <= window - size:
        return halves[:0], halves[:0]
    smallest = np.lib.stride_tricks.sliding_window_view(halves, window - size + 1).min(axis=1)
    return joined(halves[:-size], halves[size:]), smallest


def _half_windows(docs: DataFrame, window: int) -> DataFrame:
    """The half windows that stand for the windows of each document, once a document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_levels(text, window)[1]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            yield pd.DataFrame({"half": np.concatenate(found).view(np.int64), "doc_id": ids})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(find, "half long, doc_id long")


def _whole_windows(docs: DataFrame, window: int) -> DataFrame:
    """Start and hash of the windows whose half window is in column ``halves``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, halves in zip(batch["text"], batch["halves"]):
                hashes, smallest = _levels(text, window)
                starts = np.flatnonzero(np.isin(smallest, np.asarray(halves).view(np.uint64)))
                rows.append((starts.astype(np.int32), hashes[starts].view(np.int64)))
            found = pd.DataFrame(rows, columns=["starts", "windows"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), found], axis=1)

    schema = "doc_id long, text_key long, starts array<int>, windows array<long>"
    return docs.mapInPandas(find, schema)


def _without_windows(docs: DataFrame, window: int) -> DataFrame:
    """Texts without the words of the windows that begin at ``starts``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                own = words(text)
                kept = own
                if starts is not None:
                    edges = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.asarray(starts) + window, -1)
                    kept = [w for w, covered in zip(own, np.cumsum(edges)) if not covered]
                rows.append((len(own), len(own) - len(kept), b" ".join(kept).decode()))
            found = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    # Ids go as text, since pandas would round large ones next to a null.
    docs = docs.select(F.col("doc_id").cast("string"), "text", "starts")
    cleaned = docs.mapInPandas(cut, "doc_id string, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.col("doc_id").cast("long"))


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word goes if it lies in ``window`` consecutive words that also occur, in
    this order, in a document with a smaller id. All windows are judged on the
    texts as they came. ``kept_text`` joins the other words by one space.

    A null text has no words. A row without an id is neither cut nor a source of
    repeats; rows with the same id aren't repeats of each other. An empty table
    gives an empty result. ``window`` is even.
    """
    docs = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).alias("text"),
        F.xxhash64(column(text_col)).alias("text_key"),  # tells rows with the same id apart
    )
    halves = stored(_half_windows(docs, window), "half-windows")
    repeated = halves.groupBy("half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    repeated = repeated.where("low < high").select("half")
    places = halves.join(repeated, "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))
    found = stored(_whole_windows(docs.join(places, "doc_id"), window), "repeated-windows")
    each = found.select(
        "doc_id", "text_key", F.explode(F.arrays_zip("starts", "windows")).alias("at")
    ).select("doc_id", "text_key", F.col("at.starts").alias("start"), F.col("at.windows").alias("window"))
    first = each.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    covered = (
        each.join(first.where("first_id < last_id"), "window")
        .where("first_id < doc_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("start").alias("starts"))
    )
    return _without_windows(docs.join(covered, ["doc_id", "text_key"], "left"), window)
