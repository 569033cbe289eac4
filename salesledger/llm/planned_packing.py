"""Token sequences for training, planned from a histogram of lengths.

How well documents pack depends only on how many there are of each length. So
best fit runs over counts: a run of the plan puts all pieces of one length into a
row of equally filled sequences at once. The plan's size depends on the length of
a sequence, not on the corpus. Each piece then takes the planned slot that has its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesledger.llm.tables import column, stored
from salesledger.llm.word_ends import WordEndEncoder

#: Tokens of a sequence.
LENGTH = 4096
#: Documents whose pieces a task holds at once.
ROWS = 200


class Run(NamedTuple):
    """Slots for the pieces of one length from ``rank`` on.

    Each sequence from ``sequence`` on takes ``each`` of them, from ``offset`` on.
    """

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best fit of ``counts[length]`` pieces of each length, the longest first.

    A piece goes into the fullest sequence with room for it, which has even less
    room afterwards. So a sequence takes pieces of one length until it has no
    room for another, and sequences that are filled alike can be planned together.
    """
    frees: list[int] = []  # free lengths that occur, in order
    alike: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free length: first sequence, number
    runs, sequences = [], 0

    def leave(free: int, first: int, number: int) -> None:
        if free and number:
            if not alike[free]:
                insort(frees, free)
            alike[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            place = bisect_left(frees, length)
            if place < len(frees):
                free = frees[place]
                first, number = alike[free].pop()
                if not alike[free]:
                    del frees[place]
            else:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = free // length
            runs.append(Run(length, rank, each, first, capacity - free))
            full, rest = divmod(min(left, number * each), each)
            leave(free - each * length, first, full)
            if rest:
                leave(free - rest * length, first + full, 1)
            used = full + (rest > 0)
            leave(free, first + used, number - used)
            rank, left = rank + full * each + rest, left - full * each - rest
    return runs


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEndEncoder:
    """One for all tasks of a worker process."""
    return WordEndEncoder(tokenizer_json)


def _pieces(docs: DataFrame, tokenizer_json: str, end: int, length: int) -> DataFrame:
    """The pieces of all documents, numbered within their length and task."""
    schema = "doc_id long, piece int, start long, length int, ids binary, task int, place long"
    names = [f.split()[0] for f in schema.split(", ")][1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, met = _encoder(tokenizer_json), TaskContext.get().partitionId(), Counter()
        last = np.array([end], dtype="<u4").tobytes()
        for whole in batches:
            for first in range(0, len(whole), ROWS):
                batch = whole.slice(first, ROWS)
                owners, rows = [], []
                for owner, text in enumerate(batch["text"].to_pylist()):
                    ids = encode(text or "") + last
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start : start + 4 * length]
                        size = len(part) // 4
                        owners.append(owner)
                        rows.append((piece, start // 4, size, part, task, met[size]))
                        met[size] += 1
                types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owners)), *columns], ["doc_id", *names])

    return docs.mapInArrow(cut, schema)


def pack_by_plan(
    docs: DataFrame, tokenizer_json: str, end: int, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A document is its text's ids followed by ``end``; only if that is longer than
    ``length`` it is cut, into pieces of ``length`` and a shorter rest. Piece number
    ``piece`` starts at the document's token ``start`` and stands at ``offset`` in its
    sequence. Pieces fill a sequence without gaps. ``ids`` holds unsigned 32-bit
    integers, little-endian.

    A null or empty text gives only ``end``. Repeated rows are packed each, null
    ids stay null; an empty table gives an empty result.
    """
    docs = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text"))
    pieces = stored(_pieces(docs, tokenizer_json, end, length), "pieces")
    # The pieces of a length are ranked task by task. A task has at most one row here for each length.
    shares = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths-by-task")
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_runs(counts, length)), dtype=np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, each, sequences, offsets = plan.value.T
        # Ranks stay below 2 ** 48, so that length and rank make one key in the plan's order.
        run = np.searchsorted((lengths << 48) + ranks, (size.to_numpy(np.int64) << 48) + rank.to_numpy(), "right") - 1
        row, nth = np.divmod(rank.to_numpy() - ranks[run], each[run])
        return pd.DataFrame({"sequence_id": sequences[run] + row, "offset": offsets[run] + nth * size.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn("slot", slot("length", F.col("before") + F.col("place")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "slot.*")
