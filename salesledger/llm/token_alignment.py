"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, the text falls into
groups, and the tokens of a group are linked. Most groups hold one token of each
side with the same bytes. Their links are known from the vocabularies, so they
are counted in a vector with one place per token. Only links of other groups are
counted by a shuffle.

Where no token of either side reaches over the space between two words, words
don't depend on each other, so those that documents share are aligned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesledger.llm.tables import column, stored

#: Pairs whose counts every task holds when documents are scored; the others are joined.
FREQUENT = 1 << 17
#: Characters of the documents that a task aligns at once; a longer document is aligned alone.
CHARACTERS = 1 << 20
#: Characters of different words that are encoded in one go.
LINE = 1 << 14
#: Groups with more links than this have their equal tokens counted before they are paired.
LARGE = 1 << 12
#: An id takes so many bits of a pair's number: A above, B below.
BITS = 20

#: A space between two words, and the end of a word with the space after it.
BETWEEN, OVER = re.compile(r" (?<=\S )(?=\S)"), re.compile(r"\S ")

SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "same_ids array<int>, same_links array<long>, other_pairs array<long>, other_links array<long>"
)


class Side:
    """One tokenizer: what its ids spell, and how they are written in a list of groups."""

    def __init__(self, spelled: dict[int, bytes]):
        self.spelled = spelled
        numbers = range(max(spelled) + 1)
        self.lengths = np.array([len(spelled.get(n, b"")) for n in numbers])
        self.letters = np.frombuffer(b"".join(spelled.get(n, b"") for n in numbers), dtype=np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.inner, self.last = (np.array([f"{n}{mark}" for n in numbers], dtype=object) for mark in (",", self.mark))

    def spell(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        return self.letters[np.repeat(self.starts[ids], lengths) + _within(lengths)].tobytes()


class SideA(Side):
    mark = "|"


class SideB(Side):
    mark = ";"


def _groups(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens end a group, and the number of each token's group."""
    ends_there = np.zeros(int(other_ends[-1]) + 1, dtype=bool)
    ends_there[other_ends] = True
    last = ends_there[ends]
    return last, np.cumsum(last) - last


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner:
    """Links the tokens of byte-level BPE (A) with those of a sentence-piece model with byte fallback (B)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, b_model: bytes):
        self.encode_a = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = SentencePieceProcessor(model_proto=b_model)
        self.encode_b = model.encode
        single = {f"<0x{n:02X}>": bytes([n]) for n in range(256)}
        pieces = dict(enumerate(map(model.id_to_piece, range(model.get_piece_size()))))
        self.a = SideA({n: spelled for spelled, n in ranks.items()})
        self.b = SideB({n: single.get(p) or p.replace("\u2581", " ").encode() for n, p in pieces.items()})
        # A byte's own entry gives way to a piece that spells the same.
        ids = {self.b.spelled[n]: n for n in sorted(pieces, key=lambda n: pieces[n] not in single)}
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([ids.get(self.a.spelled.get(n), -1) for n in range(len(self.a.lengths))])

        spelled = (text.decode("utf-8", "replace") for side in (self.a, self.b) for text in side.spelled.values())
        self.by_word = not any(map(OVER.search, spelled))

    def _lines(self, words: list[str]) -> Iterator[list[str]]:
        """``words`` in runs that can be encoded as one text: white space at a word's end ends the run."""
        line, size = [], 0
        for word in words:
            line.append(word)
            size += len(word)
            if size > LINE or word[-1].isspace() or not self.by_word:
                yield line
                line, size = [], 0
        if line:
            yield line

    def _encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
        """The ids of both sides and the bytes of each word; none for a word that a side spells with other bytes."""
        text = " ".join(words)
        whole = f" {text}".encode()
        ids = [np.array(i, dtype=np.int64) for i in (self.encode_a(f" {text}"), self.encode_b(text))]  # B adds the space itself
        if all(side.spell(i) == whole for side, i in zip((self.a, self.b), ids)):
            yield *ids, [len(word.encode()) + 1 for word in words]
        elif len(words) > 1:
            half = len(words) // 2
            yield from self._encode(words[:half])
            yield from self._encode(words[half:])
        else:
            yield ids[0][:0], ids[1][:0], [0]

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``SCHEMA`` from ``n_a`` on."""
        cut = [(BETWEEN.split(text) if self.by_word else [text]) if text else [] for text in texts]
        owner = np.repeat(np.arange(len(texts)), np.array([len(words) for words in cut], dtype=np.int64))
        numbers: dict[str, int] = {}
        place = np.array([numbers.setdefault(word, len(numbers)) for words in cut for word in words], dtype=np.int64)
        counts, listed, links = self._align(list(numbers))

        # A text has no tokens if one of its words has none.
        whole = np.bincount(owner, counts[0][place] == 0, len(texts))[owner] == 0
        owner, place = owner[whole], place[whole]
        sums = [np.bincount(owner, n[place], len(texts)).astype(np.int64) for n in counts]
        stops = np.searchsorted(owner, np.arange(len(texts)), "right")
        groups = ["".join(listed[place[start:stop]])[:-1] for start, stop in zip([0, *stops], stops)]

        keys, times = self._links_of_texts(owner, place, *links)
        same = self.same[keys >> BITS & (1 << BITS) - 1] == keys & (1 << BITS) - 1
        pairs = keys & (1 << 2 * BITS) - 1
        columns = []
        for chosen, values in ((same, (pairs >> BITS).astype(np.int32)), (~same, pairs)):
            bounds = np.searchsorted(keys[chosen], np.arange(len(texts) + 1) << 2 * BITS).astype(np.int32)
            columns += [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v[chosen])) for v in (values, times)]
        return [*map(pa.array, sums), pa.array(groups, pa.string()), *columns]

    def _align(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray, tuple[np.ndarray, ...]]:
        """For each word its numbers of tokens of A and B, groups and links, its list of groups, and all :meth:`_links`.

        The words are laid end to end and aligned at once.
        """
        encoded = [part for line in self._lines(words) for part in self._encode(line)]
        nothing = np.empty(0, dtype=np.int64)
        a, b = (np.concatenate([nothing, *(part[side] for part in encoded)]) for side in (0, 1))
        listed = np.full(len(words), "", dtype=object)
        if not len(a):
            return [np.zeros(len(words), dtype=np.int64)] * 4, listed, (nothing,) * 3
        ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        word_ends = np.cumsum([size for part in encoded for size in part[2]])
        stops = [np.searchsorted(e, word_ends, "right") for e in ends]
        sizes = [np.diff(s, prepend=0) for s in stops]
        (a_last, a_group), (b_last, b_group) = _groups(*ends), _groups(*ends[::-1])
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        owner = np.repeat(np.arange(len(words)), sizes[0])  # the word of each token of A
        owners = owner[a_last]  # and of each group

        ids = np.empty(len(a) + len(b), dtype=object)
        ids[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a_group]] = np.where(a_last, self.a.last[a], self.a.inner[a])
        ids[np.arange(len(b)) + np.cumsum(n_a)[b_group]] = np.where(b_last, self.b.last[b], self.b.inner[b])
        ids, stops = ids.tolist(), (stops[0] + stops[1]).tolist()
        listed[:] = ["".join(ids[start:stop]) for start, stop in zip([0, *stops], stops)]

        count = np.bincount(owners, minlength=len(words)), np.bincount(owners, n_a * n_b, len(words)).astype(np.int64)
        return [*sizes, *count], listed, self._links(a, b, a_group, n_a, n_b, owner)

    def _links(self, a, b, a_group, n_a, n_b, owner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs by word: the word, A and B in one number, and how often they are linked there."""
        large = n_a * n_b > LARGE
        a_ends, b_ends = np.cumsum(n_a), np.cumsum(n_b)
        times = np.where(large, 0, n_b)[a_group]
        others = b[np.repeat((b_ends - n_b)[a_group], times) + _within(times)]
        found = [(np.repeat(owner, times), np.repeat(a << BITS, times) | others, np.ones(len(others), dtype=np.int64))]
        for group in np.flatnonzero(large):
            own = a[a_ends[group] - n_a[group] : a_ends[group]], b[b_ends[group] - n_b[group] : b_ends[group]]
            (of_a, a_times), (of_b, b_times) = (np.unique(i, return_counts=True) for i in own)
            pairs = (of_a[:, None] << BITS | of_b).ravel()
            found.append((np.full(len(pairs), owner[a_ends[group] - 1]), pairs, (a_times[:, None] * b_times).ravel()))
        words, pairs, numbers = map(np.concatenate, zip(*found))
        order = np.argsort(words, kind="stable")
        return words[order], pairs[order], numbers[order]

    def _links_of_texts(self, owner, place, words, pairs, numbers) -> tuple[np.ndarray, np.ndarray]:
        """Every linked pair of each text once, as text, A and B in one number, and how often it is linked.

        ``place`` is the word at each place of the texts, ``owner`` the text there.
        """
        most = int(place.max(initial=0)) + 1
        met, times = np.unique(owner * most + place, return_counts=True)
        text, word = np.divmod(met, most)
        first, stop = (np.searchsorted(words, word, side) for side in ("left", "right"))
        at = np.repeat(first, stop - first) + _within(stop - first)
        keys, key = np.unique(np.repeat(text << 2 * BITS, stop - first) | pairs[at], return_inverse=True)
        return keys, np.bincount(key, numbers[at] * np.repeat(times, stop - first)).astype(np.int64)


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """First row and number of rows of portions with at most ``CHARACTERS``, or one row."""
    first = size = 0
    for n, text in enumerate(texts):
        length = len(text or "")
        if n > first and size + length > CHARACTERS:
            yield first, n - first
            first, size = n, 0
        size += length
    if texts:
        yield first, len(texts) - first


def align_tokens(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The groups of each document, stored, with the columns of ``SCHEMA``.

    A is byte-level BPE with the ids ``ranks``, which splits texts by ``pattern``. No
    match may reach from a word over the space after it, as with all common patterns. A
    encodes a space and the text, B the text, to which it adds the space; special
    tokens are plain text. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``n_links``
    counts the pairs of tokens, one of each side, that share a group. Links of
    tokens with equal bytes are in ``same_ids`` by their id of A, all others in
    ``other_pairs`` by ``a << BITS | b``, each once with its number.

    A null or empty text has no tokens, nor has one that a side spells with other
    bytes. ``row`` tells rows with the same id apart; null ids stay null. An empty
    table gives an empty result.
    """
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")
    )
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    tokenizers = docs.sparkSession.sparkContext.broadcast((ranks, pattern, b_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, number in _portions(texts):
                rows = batch.slice(first, number)
                yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], *aligner(texts[first : first + number])], names)

    return stored(docs.mapInArrow(align, SCHEMA), "token-groups")


def _same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """For each id of A in how many documents it is linked with the token of the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch["same_ids"].flatten().to_numpy(), minlength=size)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["id", "n"])

    counted = aligned.select("same_ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return _vector(counted, size)


def _vector(counted: DataFrame, size: int) -> np.ndarray:
    """``counted`` (id, n) as a vector: at most one row for each token of the vocabulary."""
    vector = np.zeros(size, dtype=np.int64)
    for row in counted.toLocalIterator():
        vector[row["id"]] = row["n"]
    return vector


def score_links(aligned: DataFrame, vocabulary: int, frequent: int = FREQUENT) -> DataFrame:
    """``row, n_best, count_sum`` for each row of :func:`align_tokens`.

    A pair of ids counts as many documents as hold it linked. ``n_best`` is the
    number of links whose pair has the highest count of its id of A, ties
    included; ``count_sum`` adds up the counts of all links. ``vocabulary`` is the
    number of ids of A.
    """
    same = _same_counts(aligned, vocabulary)
    pairs = aligned.select(F.explode("other_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    pairs = stored(pairs, "pair-counts")
    a_id = F.shiftright("pair", BITS).alias("id")
    best = np.maximum(same, _vector(pairs.groupBy(a_id).agg(F.max("n").alias("n")), vocabulary))
    # A pair beyond these is in few documents, compared with all, so that joining on it makes no hot key.
    top = pairs.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast((same, best, top["pair"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, top, top_counts = known.value

        def summed(name: str, ids: np.ndarray, counts: np.ndarray, batch: pa.RecordBatch, links: np.ndarray) -> np.ndarray:
            """For each row its links with the highest count, and the sum of all counts."""
            owner = np.repeat(np.arange(len(batch)), batch[name].value_lengths().to_numpy())
            values = links * (counts == best[ids]), links * counts
            sums = np.zeros((2, len(batch)), dtype=np.int64)
            for total, value in zip(sums, values):
                np.add.at(total, owner, value)
            return sums

        for batch in batches:
            ids = batch["same_ids"].flatten().to_numpy()
            sums = summed("same_ids", ids, same[ids], batch, batch["same_links"].flatten().to_numpy())
            others, links = (batch[c].flatten().to_numpy() for c in ("other_pairs", "other_links"))
            place = np.minimum(np.searchsorted(top, others), max(len(top) - 1, 0))
            held = top[place] == others if len(top) else np.zeros(len(others), dtype=bool)
            counts = np.zeros(len(others), dtype=np.int64)
            counts[held] = top_counts[place[held]]
            # Pairs that aren't held have no links here; they are joined later.
            sums += summed("other_pairs", others >> BITS, counts, batch, np.where(held, links, 0))
            ends = np.concatenate([[0], np.cumsum(batch["other_pairs"].value_lengths().to_numpy())])
            left = np.concatenate([[0], np.cumsum(~held)])[ends].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(left), pa.array(c[~held])) for c in (others, links)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *rest], ["row", "n_best", "count_sum", "pairs", "links"])

    @F.pandas_udf("boolean")
    def is_best(ids: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(known.value[1][ids] == counts)

    schema = "row long, n_best long, count_sum long, pairs array<long>, links array<long>"
    held = stored(aligned.select("row", "same_ids", "same_links", "other_pairs", "other_links").mapInArrow(score, schema), "held-counts")
    rest = held.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("at")).select("row", F.col("at.pairs").alias("pair"), "at.links")
    rest = rest.join(pairs.withColumn("is_best", is_best(a_id, "n")), "pair").select(
        "row", F.when(F.col("is_best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("links") * F.col("n")).alias("count_sum")
    )
    sums = held.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row")
    return sums.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
