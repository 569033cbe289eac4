"""Token sequences of one length for training, packed best fit first.

Each task packs its own documents, so nothing is shuffled. Documents longer than
a sequence are cut into pieces without losing a token. Pieces go in order of
falling length into the fullest sequence that still has room; a segment tree
over the free lengths finds it in log(length) steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from salesledger.llm.tables import column

#: Tokens of a sequence.
LENGTH = 2048
#: Tokens that a task packs at once.
BLOCK = 1 << 22
SCHEMA = (
    "ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class FreeLengths:
    """Which free lengths from 0 to ``largest`` occur, as a segment tree."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.used = [False] * (2 * self.size)

    def put(self, free: int, used: bool) -> None:
        node = self.size + free
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def smallest_from(self, least: int) -> int | None:
        """The smallest free length that is at least ``least``."""
        node = self.size + least
        while not self.used[node]:
            while node & 1:  # the right one of two: go on above
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.size


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence; no piece is longer than ``capacity``."""
    free, open_ = FreeLengths(capacity), [[] for _ in range(capacity + 1)]
    sequences: list[list[int]] = []
    for piece in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        room = free.smallest_from(lengths[piece])
        if room is None:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = open_[room].pop()
            if not open_[room]:
                free.put(room, False)
        sequences[sequence].append(piece)
        if left := room - lengths[piece]:
            open_[left].append(sequence)
            free.put(left, True)
    return sequences


def pack_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str,
    end_of_text: int,
    length: int = LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per sequence of ``length`` ids; its rows in order are the id matrix.

    ``ids`` holds unsigned 32-bit integers, little-endian, filled up with
    ``end_of_text`` after ``n_tokens``. ``segment_ends`` are the cumulative
    lengths of its pieces, at ``position_resets`` positions start again from 0;
    ``doc_ids`` and ``doc_offsets`` tell of which document a piece is and from
    which of its tokens on. Every document's tokens end in ``end_of_text``.

    A null or empty text gives only that token. Repeated rows are packed each,
    null ids stay null; an empty table gives an empty result.
    """
    # As text, since pandas would round large ids next to a null one.
    rows = docs.select(column(id_col).cast("long").cast("string").alias("doc_id"), column(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(pieces: list[tuple[int | None, int, np.ndarray]]) -> pd.DataFrame:
        sequences = []
        for members in best_fit([len(ids) for _, _, ids in pieces], length):
            own = [pieces[n] for n in members]
            ends = np.cumsum([len(ids) for _, _, ids in own]).tolist()
            fill = np.full(length - ends[-1], end_of_text, dtype="<u4")
            ids = np.concatenate([*(ids for _, _, ids in own), fill]).tobytes()
            sequences.append((ids, ends[-1], ends, [0, *ends[:-1]], [d for d, _, _ in own], [o for _, o, _ in own]))
        return pd.DataFrame(sequences, columns=[f.split()[0] for f in SCHEMA.split(", ")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text or ""), end_of_text], dtype="<u4")
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                pieces += [(doc_id, start, ids[start : start + length]) for start in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    return rows.mapInPandas(pack, SCHEMA)
