"""Benchmark passages in training documents, found with an FM-index per shard.

Each task indexes its documents shard by shard: a suffix array over the shard's
words gives the Burrows-Wheeler transform, a wavelet matrix answers how often a
word occurs before a position of it, and backward search finds all occurrences
of all benchmark windows at once. Occurrences are located by walking back to the
nearest sampled suffix. No document is shuffled.

Words that no benchmark item has can't be part of an occurrence: they separate
the runs of words that are indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import column

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Benchmark items that are searched in one pass over the documents.
BLOCK = 20_000
#: Words of a shard; a longer document is a shard of its own.
SHARD = 1 << 20
#: Every so many suffixes one has its position stored.
SAMPLED = 16

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: For UTF-8 bytes: A to Z in lower case, and all that isn't part of a word as a space.
_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The words of ``text``, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


class WaveletMatrix:
    """Counts a symbol's occurrences before any position of ``symbols``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first, position = (np.where(one, zeros + before[x], x - before[x]) for x in (first, position))
        return position - first


class FMIndex:
    """Index of runs of words. ``symbols`` holds word numbers from 1 and a 0 after each run."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        ends = np.flatnonzero(symbols == 0)
        order = symbols.astype(np.int64) + len(ends)
        order[ends] = np.arange(len(ends))  # each run ends in a symbol of its own
        length, suffixes = 1, np.argsort(order, kind="stable")
        while True:  # doubles the length by which suffixes are in order
            ranked = order[suffixes]
            order[suffixes] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
            if order[suffixes[-1]] == size - 1:
                break
            following = np.append(order[length:], np.zeros(min(length, size), dtype=np.int64))
            order = order * size + following
            suffixes, length = np.argsort(order, kind="stable"), 2 * length
        self.symbols = symbols[suffixes - 1]  # the symbol before each suffix
        self.below = np.cumsum(np.append(0, np.bincount(symbols)))
        self.ranks = WaveletMatrix(self.symbols, max(1, int(symbols.max()).bit_length()))
        # A walk back can't pass a run's start, so these are stored too.
        self.position = np.where((suffixes % SAMPLED == 0) | (self.symbols == 0), suffixes, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of word numbers, filled up with 0 on the left, the range of suffixes that begin with it."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.symbols))
        for word in phrases.T[::-1]:
            known = word < len(self.below) - 1
            symbol = np.where(known, word, 0)
            start = self.below[symbol]
            more = word > 0
            low = np.where(more, start + self.ranks.rank(symbol, low), low)
            high = np.where(more, np.where(known, start + self.ranks.rank(symbol, high), low), high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the indexed words of suffixes given by their place in the order."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.position[rows[open_]]
            found[open_] = np.where(at >= 0, at + steps, -1)
            open_ = open_[at < 0]
            symbol = self.symbols[rows[open_]]
            rows[open_] = self.below[symbol] + self.ranks.rank(symbol, rows[open_])
            steps += 1
        return found


class Phrases:
    """The distinct windows of some benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            own = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for start in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(tuple(own[start : start + window]), set()).update({item} - {None})
        self.owners = [sorted(o) for o in owners.values()]
        self.sizes = np.array([len(p) for p in owners], dtype=np.int64)
        self.rows = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in zip(self.rows, owners):
            row[window - len(phrase) :] = phrase

    def occurrences(self, shard: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first word and phrase of each occurrence in documents given as word numbers (0: no number)."""
        flat = np.concatenate([np.append(d, 0) for d in shard]).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], flat > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.sizes.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1  # with the 0 that follows
        if not len(starts):
            return (np.empty(0, dtype=np.int64),) * 3
        indexed = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        index = FMIndex(flat[indexed])
        low, high = index.search(self.rows)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        at = indexed[index.locate(rows)]
        firsts = np.cumsum([0] + [len(d) + 1 for d in shard])
        document = np.searchsorted(firsts, at, side="right") - 1
        return document, at - firsts[document], phrase


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans that touch or overlap, as one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


LEAKS = "leaked_words array<array<int>>, leaked_items array<string>"


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """``docs`` with the leaks of ``items`` added to those that it has."""
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases(items, window))
    fields = [f for f in docs.schema.names if f not in ("leaked_words", "leaked_items")]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
        """Each batch in pieces of at most ``SHARD`` words, or one document."""
        number = phrases.value.number
        for batch in batches:
            first, held, size = 0, [], 0
            for row, text in enumerate(batch["text"]):
                own = np.array([number.get(w, 0) for w in words(text)], dtype=np.int32)
                if held and size + len(own) > SHARD:
                    yield batch.iloc[first:row], held
                    first, held, size = row, [], 0
                held.append(own)
                size += len(own)
            if held:
                yield batch.iloc[first:], held

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = phrases.value
        for rows, held in shards(batches):
            spans = [[list(map(int, s)) for s in old] for old in rows["leaked_words"]]
            found = [set(old) for old in rows["leaked_items"]]
            if len(known.sizes):
                for document, start, phrase in zip(*(x.tolist() for x in known.occurrences(held))):
                    spans[document].append([start, start + int(known.sizes[phrase])])
                    found[document].update(known.owners[phrase])
            yield rows[fields].assign(leaked_words=[_merged(s) for s in spans], leaked_items=[sorted(f) for f in found])

    kept = docs.select(*fields).schema
    return docs.mapInPandas(search, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept)}, {LEAKS}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, text, leaked_words, leaked_items``.

    A leak is an occurrence of ``window`` consecutive words of an item, or of a
    whole item that has fewer. ``leaked_words`` holds the merged spans of
    leaked words (first, end exclusive), ``leaked_items`` the ids of the items.
    A null or empty text has no words, in either table; an item without an id
    marks words but isn't listed. Repeated rows are judged alike; without
    documents the result is empty, without items nothing leaks.

    Items are searched in blocks of ``BLOCK``, each in a further pass over the
    same rows, so a task never holds more of the benchmark than one block.
    """
    found = docs.select(
        column(id_col).cast("string").alias("doc_id"),  # pandas would round large numbers next to a null
        column(text_col).alias("text"),
        F.array().cast("array<array<int>>").alias("leaked_words"),
        F.array().cast("array<string>").alias("leaked_items"),
    )
    items = benchmark.select(column(item_col).cast("string"), column(item_text_col)).toLocalIterator()
    while block := [tuple(row) for row in islice(items, BLOCK)]:
        found = _search(found, block, window)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.select(column(id_col)).schema[0].dataType))


def removal_spans(text: str | None, leaked_words: list[list[int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of characters of ``text``."""
    places = [m.span() for m in WORD.finditer((text or "").translate({c: c + 32 for c in range(65, 91)}))]
    return [(places[first][0], places[end - 1][1]) for first, end in leaked_words]


def remove_leaks(found: DataFrame) -> DataFrame:
    """The rows of :func:`find_leaks` with column ``clean_text``: the text without its leaked passages."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, leaks: pd.Series) -> pd.Series:
        def one(text: str | None, leaked: list[list[int]]) -> str | None:
            for start, end in reversed(removal_spans(text, leaked) if len(leaked) else []):
                text = text[:start] + text[end:]
            return text

        return pd.Series([one(t, s) for t, s in zip(texts, leaks)], dtype=object)

    return found.withColumn("clean_text", cut("text", "leaked_words"))
