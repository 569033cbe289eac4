"""Planned packing, the filter audit and token alignment against plain Python, on texts made up for the tests."""

import os
import random
from zlib import crc32

import pytest

from salesledger.llm import jobs, planned_packing, token_alignment
from tests.llm import plain

PICK = random.Random(11)
BIG = 2**53 + 1  # not a whole number as a float
KEYS = "doc_id long, text string"


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_plan_is_best_fit():
    for capacity in (1, 7, 64, 500):
        for n in (0, 1, 30, 400):
            lengths = [min(capacity, int(PICK.paretovariate(0.5))) for _ in range(n)]
            counts = {length: lengths.count(length) for length in set(lengths)}
            used = {}
            for run in planned_packing.plan_runs(counts, capacity):
                later = [r.rank for r in planned_packing.plan_runs(counts, capacity) if r.length == run.length and r.rank > run.rank]
                for rank in range(run.rank, min([*later, counts[run.length]])):
                    row, nth = divmod(rank - run.rank, run.each)
                    used.setdefault(run.sequence + row, []).append((run.offset + nth * run.length, run.length))
            assert sorted(length for pieces in used.values() for _, length in pieces) == sorted(lengths)
            for pieces in used.values():
                ends = [0]
                for offset, length in sorted(pieces):
                    assert offset == ends[-1]
                    ends.append(offset + length)
                assert ends[-1] <= capacity
            assert len(used) == plain.sequences_of_best_fit(lengths, capacity)


def test_plan_does_not_grow_with_the_corpus():
    counts = {length: 5000 // length + 1 for length in range(1, 513)}
    few, many = (planned_packing.plan_runs({k: n * v for k, v in counts.items()}, 512) for n in (1, 10**9))
    assert len(many) < 2 * len(few) < 8 * 512


def _aligner():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return token_alignment.Aligner(jobs.token_ranks(), jobs.RANKS_PATTERN, f.read())


def test_words_that_texts_share_are_encoded_once(monkeypatch):
    aligner, encoded = _aligner(), []
    encode = aligner.encode_b
    monkeypatch.setattr(aligner, "encode_b", lambda text: encoded.append(text) or encode(text))
    aligner([f"the same few words again and again {n}" for n in range(500)])
    assert sum(map(len, encoded)) < 3000


def test_words_aligned_alone_give_the_same_as_whole_texts(monkeypatch):
    # Made up for the test: odd white space, characters that B spells otherwise, and words that texts share.
    parts = ["the", "'s", " ", " ", "  ", "\n", "\u00a0", "\u3000", "\x1c", "\u2581", "\u4e2d", "9", "!", "<s>", "\0", "e\u0301"]
    choose = random.Random(5)
    texts = [None, "", *("".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(3000))]
    aligner = _aligner()
    assert aligner.by_word
    found = aligner(texts)
    monkeypatch.setattr(aligner, "by_word", False)
    assert aligner(texts) == found
