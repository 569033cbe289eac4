"""Near duplicates: all documents whose word n-gram sets have a high Jaccard similarity.

Two sets can only be that similar if they share one of their rarest n-grams, so
documents are joined on a short prefix of their n-grams, rarest first. Length,
positional and suffix filters then leave the pairs that are compared, each once.

Documents with equal sets stand in for one another. A group of many near copies
has too many pairs to list, so each document is first compared with a few hubs
of its group, with others each turn while these still link many; after that only
pairs that no chain of links joins yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from salesledger.llm.components import connected
from salesledger.llm.hashing import joined, word_hashes
from salesledger.llm.tables import column, stored

#: Words of a shingle, and the least similarity of linked documents in percent.
SIZE, PERCENT = 5, 80
#: Word counts are kept by this many groups of words; rare words are told from common ones by them.
COUNTERS = 1 << 16
#: 64-bit words of the finer sketch that the suffix filter uses where few documents are left.
SKETCH = 8
#: Hubs of an n-gram: all its holders are compared with these first.
HUBS = 8
#: Documents whose whole sets a task holds at once.
ROWS = 200
#: So few documents are compared with their whole groups at once.
FEW = 50
#: 64-bit words of the filter that keeps unneeded texts and sets out of shuffles, 2 MB in all.
FILTER = 1 << 18


def _words(text: str | None) -> np.ndarray:
    """Hashes of the text's words (split at ASCII white space), A to Z in lower case."""
    return word_hashes((text or "").encode("utf-8", "replace").lower().split())


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; of a shorter text the one of all its words."""
    size = min(size, len(words))
    found = words[: len(words) - size + 1] if size else words
    for n in range(1, size):
        found = joined(found, words[n : len(words) - size + n + 1])
    return found


def _sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bits that tell for each part into which hashes divide a set whether its size is odd.

    Each bit by which two sketches differ stands for an n-gram that only one of
    the sets has.
    """
    sizes = np.bincount((shingles % (64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((sizes & 1).astype(np.uint8)).view(np.int64)


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each counter occur in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount((_words(text) % COUNTERS).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"counter": np.arange(COUNTERS), "n": total})

    counted = docs.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = np.ones(COUNTERS)
    for row in counted.toLocalIterator():
        counts[row["counter"]] += row["n"]
    return counts


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document its set's size, digest, sketch and prefix.

    ``prefix`` holds the rarest n-grams, at least one of which any set that is
    similar enough also has in its prefix.
    """
    rarity = docs.sparkSession.sparkContext.broadcast((np.log2(_word_counts(docs)) * 1024).astype(np.int64))

    def describe(text: str | None) -> tuple[int, bytes | None, int, np.ndarray]:
        words = _words(text)
        if not len(words):
            return 0, None, 0, np.empty(0, dtype=np.int64)
        shingles = _shingles(words, size)
        common = rarity.value[(words % COUNTERS).astype(np.int64)]
        # The more common its words are, the more common is the n-gram.
        level = np.convolve(common, np.ones(min(size, len(words)), dtype=np.int64), "valid") * 4 // (1024 * size)
        shingles, first = np.unique(shingles, return_index=True)
        keys = (level[first].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
        n = len(keys)
        length = n - -(-percent * n // 100) + 1
        prefix = np.sort(np.partition(keys, length - 1)[:length])
        return n, xxh3_128_digest(shingles.tobytes()), int(_sketch(shingles, 1)[0]), prefix.view(np.int64)

    @F.pandas_udf("n long, digest binary, sketch long, prefix array<long>")
    def each(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(describe, texts), columns=["n", "digest", "sketch", "prefix"])

    return docs.select("doc_id", each("text").alias("set")).select("doc_id", "set.*")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch.iloc[start : start + ROWS] for batch in batches for start in range(0, len(batch), ROWS)):
            found = [np.unique(_shingles(_words(text), size)) for text in part["text"]]
            rows = {
                "doc_id": part["doc_id"].to_numpy(),
                "n": [len(s) for s in found],
                "finer": [_sketch(s, SKETCH) for s in found],
                # A bit for each one or two n-grams. Twice as many words can be folded into these.
                "finest": [_sketch(s, 1 << (len(s) // 128).bit_length()) for s in found],
                "shingles": [s.view(np.int64) for s in found],
            }
            yield pd.DataFrame(rows)

    return docs.mapInPandas(each, "doc_id long, n long, finer array<long>, finest array<long>, shingles array<long>")


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id isn't in ``wanted``.

    The filter has a fixed size and lets some others through, more of them the more ids
    are wanted, so a join on doc_id has to follow.
    """
    spot = f"pmod(xxhash64(doc_id), {64 * FILTER})"
    word, bit = F.expr(f"{spot} div 64"), F.expr(f"shiftleft(1L, cast({spot} % 64 as int))")
    held = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(held), (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0), "left_semi")


def _apart(a: str, b: str, sketch: tuple[str, ...]) -> Column:
    """At least so many n-grams are in only one of the sets."""
    return F.expr(" + ".join(f"bit_count({a}.{word} ^ {b}.{word})" for word in sketch))


def _can_link(a: str, b: str, percent: int, sketch: tuple[str, ...]) -> Column:
    """Whether two postings of the same n-gram leave room for the similarity."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    lengths = (100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a)
    # Similar sets share at least percent / (100 + percent) of the sum of their sizes.
    needed = percent * (n_a + n_b)
    after = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    positions = (100 + percent) * after >= needed
    suffixes = (100 + percent) * (n_a + n_b - _apart(a, b, sketch)) >= 2 * needed
    return lengths & positions & suffixes


def _met(percent: int, sketch: tuple[str, ...]) -> Column:
    """Whether postings p and q are of one n-gram in two documents and pass the filters."""
    same = (F.col("p.ngram") == F.col("q.ngram")) & (F.col("p.doc_id") != F.col("q.doc_id"))
    return same & _can_link("p", "q", percent, sketch)


def _closest(postings: DataFrame, hubs: DataFrame, percent: int, sketch: tuple[str, ...]) -> DataFrame:
    """Each document (a) with the hub (b) of its n-grams whose sketch differs least."""
    near = postings.alias("p").join(hubs.alias("q"), _met(percent, sketch))
    best = F.min(F.struct(_apart("p", "q", sketch), "q.doc_id")).alias("best")
    return near.groupBy(F.col("p.doc_id").alias("a")).agg(best).select("a", F.col("best.doc_id").alias("b"))


def _folded(sketch: str, other: str) -> str:
    """``sketch`` with its halves put together if ``other`` has fewer words."""
    half = f"size({sketch}) div 2"
    halves = f"slice({sketch}, 1, {half}), slice({sketch}, {half} + 1, {half})"
    return f"if(size({sketch}) > size({other}), zip_with({halves}, (x, y) -> x ^ y), {sketch})"


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that sketches as long as the sets need leave open, so that few whole sets are sent."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.struct("n", "finest").alias(f"of_{side}")), side)
    a, b = _folded("of_a.finest", "of_b.finest"), _folded("of_b.finest", "of_a.finest")
    apart = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
    sizes = F.col("of_a.n") + F.col("of_b.n")
    # Sketches that still differ in length have no result and rule nothing out.
    return pairs.where((100 + percent) * (sizes - F.coalesce(apart, F.lit(0))) >= 2 * percent * sizes).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough."""
    pairs = stored(_not_ruled_out(pairs, sets, percent), "possible-links")
    sets = _likely(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    shared, sizes = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return pairs.where((100 + percent) * shared >= percent * sizes).select("a", "b")


def _outside(postings: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All postings with their ``component`` by ``links``, and those outside the ``main`` one of their n-gram."""
    joined_by = connected(links).toDF("doc_id", "component")
    placed = postings.join(joined_by, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = stored(placed, "placed-ngrams")
    main = placed.groupBy("ngram").agg(F.min(F.struct("place", "n", "doc_id", "component")).alias("hub"))
    outside = placed.join(main.select("ngram", F.col("hub.component").alias("main")), "ngram").where("component != main")
    return placed, stored(outside, "outside-ngrams")


def _members(placed: DataFrame, outside: DataFrame, turn: int) -> DataFrame:
    """Other hubs each turn: of each n-gram that has postings outside some members of its main component."""
    main = outside.groupBy("ngram").agg(F.first("main").alias("component"))
    members = placed.join(main, ["ngram", "component"])
    order = F.xxhash64("ngram", "doc_id", F.lit(turn))
    hub = F.min(F.struct(order.alias("order"), "place", "n", "doc_id", "finer")).alias("hub")
    return members.groupBy("ngram", F.pmod(order, F.lit(HUBS))).agg(hub).select("ngram", "hub.*")


def group_similar(
    docs: DataFrame, size: int = SIZE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct runs of ``size`` words, or all its words
    as one if it has fewer. Documents link when the sets' Jaccard similarity is
    at least ``percent`` percent; ``component_id`` is the smallest id that links
    lead to. A null text, or one without words, has an empty set and links with
    nothing.

    Rows with the same id count as one document; a row without an id has no
    component (null). An empty table gives an empty result.
    """
    docs = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text"))
    described = stored(_sets(docs, size, percent), "ngram-prefixes")
    equal = described.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    nodes = described.join(equal.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    postings = nodes.select("doc_id", "n", "sketch", F.posexplode("prefix").alias("place", "ngram"))
    # Only postings with a possible partner go on; the pairs themselves aren't listed yet.
    postings = postings.alias("p").join(postings.alias("q"), _met(percent, ("sketch",)), "left_semi")
    postings = stored(postings, "shared-ngrams")
    met = postings.select("doc_id").distinct()
    sets = stored(_whole_sets(_likely(docs, met).join(met, "doc_id"), size), "ngram-sets")

    postings = stored(postings.drop("sketch").join(sets.select("doc_id", "finer"), "doc_id"), "sketched-ngrams")
    finer = tuple(f"finer[{n}]" for n in range(SKETCH))

    # Of an n-gram's holders those with the fewest rarer n-grams are closest to what all have in common.
    hub = F.min(F.struct("place", "n", "doc_id", "finer")).alias("hub")
    hubs = postings.groupBy("ngram", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))).agg(hub).select("ngram", "hub.*")
    near = stored(_closest(postings, hubs, percent, finer), "near-hubs")
    links = stored(_verified(near, sets, percent), "hub-links")
    tried, linked, turn = near.count(), links.count(), 0
    placed, outside = _outside(postings, links)
    # Of a large group most documents link to some of its members, so a few new ones each turn find nearly all.
    # Once few are tried, or less than a quarter of them link, all pairs that are left are compared.
    while tried > FEW and 4 * linked > tried:
        turn += 1
        near = stored(_closest(outside, _members(placed, outside, turn), percent, finer), "near-hubs")
        found = stored(_verified(near, sets, percent), "hub-links")
        tried, linked, links = near.count(), found.count(), links.union(found)
        placed, outside = _outside(postings, links)

    unlinked = F.col("p.component") != F.col("q.component")
    pairs = outside.alias("p").join(placed.alias("q"), _met(percent, finer) & unlinked)
    a, b = F.col("p.doc_id"), F.col("q.doc_id")
    pairs = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    groups = connected(links.union(_verified(pairs, sets, percent)))

    class_of = equal.join(groups.toDF("first_id", "component"), "first_id", "left")
    class_of = class_of.select("digest", F.coalesce("component", "first_id").alias("component"))
    return described.select("doc_id", "n", "digest").join(class_of, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
