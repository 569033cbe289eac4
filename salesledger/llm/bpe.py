"""Byte-level BPE encoding and decoding by a tokenization automaton.

The automaton reads tokens: its state is the token read last, and it has an arc
for every token that BPE can put next. It starts as one state with an arc for
each byte, and each merge (left, right) adds one gadget, in merge order: every
state with an arc for ``left`` gets an arc for the merged token, which leads to
a copy of the state after ``right``, and the state after ``left`` loses its arc
for ``right``. The token sequences that it accepts are then exactly the results
of BPE, and each word has one.

Words are read by a table over bytes, made from these arcs: each beginning of a
word has one accepted path too, and a state holds the tokens at which paths
through the next bytes may go on, each with the bytes read since. Listing all
arcs would take tokens squared entries, so the gadgets' order is kept, and a
state's row is filled in when a word first needs it.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import column

#: How byte-level tokenizers split a text into words before merging.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Entries that a task keeps of words, arcs and states that it has met; beyond them it starts anew.
REMEMBERED = 200_000
#: Words with more characters are encoded each time.
LONG = 64
#: Documents whose ids a task holds at once.
ROWS = 200

#: Tokens (None: the word's start) after which a path may go on, each with the bytes read since.
State = tuple[tuple[int | None, bytes], ...]


def byte_letters() -> dict[str, int]:
    """The printable letter that tokenizer files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Remembered(dict):
    """Results of ``find`` by key, worked out when first asked for."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(key) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


def arc_labels(spec: dict) -> dict[int, bytes]:
    """The bytes that each token stands for."""
    letters = byte_letters()
    labels = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    return labels | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class MergeAutomaton:
    """The automaton of one tokenizer file; see the module's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level BPE with plain added tokens is supported")
        self.labels = arc_labels(spec)
        self.ids = {self.labels[i]: i for i in model["vocab"].values()}
        #: All bytes that a longer token begins with.
        self.begun = {label[:n] for label in self.ids for n in range(1, len(label))}
        #: The gadget that closed the arc from the first token to the second.
        self.closed: dict[tuple[int, int], int] = {}
        #: For merged tokens the gadget that made them and their two parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        for step, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, both = (model["vocab"][t] for t in (left, right, left + right))
            if both in self.made:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.closed[a, b] = step
            self.made[both] = (step, a, b)
        #: Whether BPE can put the second token after the first.
        self.arcs = Remembered(self._has_arc)
        self._restart()

    def _has_arc(self, pair: tuple[int, int]) -> bool:
        token, following = pair
        applied = len(self.made)  # gadgets that count
        while True:
            if self.closed.get((token, following), applied) < applied:
                return False
            step, _, right = self.made.get(token, (-1, 0, 0))
            since, left, _ = self.made.get(following, (-1, 0, 0))
            if step < 0 and since < 0:
                return True
            if step > since:  # the state was then a copy of the one after its right part
                token, applied = right, step
            else:  # the arc was then added where there was one for its left part
                following, applied = left, since + 1

    def _restart(self) -> None:
        """An empty table with the state before a word's first byte."""
        self.states: list[State] = []
        self.numbers: dict[tuple[State, int | None], int] = {}
        self.last: list[int | None] = []
        self.table: dict[int, int] = {}
        self._number(((None, b""),), None)

    def _number(self, state: State, last: int | None) -> int:
        number = self.numbers.setdefault((state, last), len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.last.append(last)
        return number

    def _compile(self, number: int, byte: int) -> int:
        """Enter the state that follows ``number`` on ``byte`` into the table."""
        last, ahead = None, []
        for before, since in self.states[number]:
            since += bytes([byte])
            token = self.ids.get(since)
            if token is not None and (before is None or self.arcs[before, token]):
                last = token
            if since in self.begun:
                ahead.append((before, since))
        if last is not None:
            ahead.append((last, b""))
        following = self.table[number << 8 | byte] = self._number(tuple(ahead), last)
        return following

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of the one accepted path that spells ``word``.

        Each byte is read once. The states passed tell the last token of every
        beginning of the word, so the path is read off from its end.
        """
        if len(self.states) > REMEMBERED:
            self._restart()
        table, state, passed = self.table, 0, []
        for byte in word:
            following = table.get(state << 8 | byte)
            state = self._compile(state, byte) if following is None else following
            passed.append(state)
        path, end = [], len(word)
        while end:
            token = self.last[passed[end - 1]]
            path.append(token)
            end -= len(self.labels[token])
        return path[::-1]


class Encoder:
    """Turns texts into little-endian 32-bit ids and remembers the words it has met."""

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.words = Remembered(self._encode_word)
        self.find = regex.compile(WORDS).findall
        self.special = {t: i.to_bytes(4, "little") for t, i in automaton.special.items()}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split = regex.compile(f"({names})").split if names else lambda text: [text]

    def _encode_word(self, word: str) -> bytes:
        return array("I", self.automaton.encode_word(word.encode())).tobytes()

    def __call__(self, text: str | None) -> bytes:
        word = self.words.__getitem__
        return b"".join(
            self.special[part] if n % 2 else b"".join(map(word, self.find(part)))
            for n, part in enumerate(self.split(text or ""))
        )


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One for all tasks of a worker process, with the words that they have met."""
    return Encoder(MergeAutomaton(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for each row of ``docs``.

    ``ids`` is binary: unsigned 32-bit integers, little-endian. ``decoded`` is
    the text that these ids alone give: the arcs' labels in order, as UTF-8.

    Whole texts are encoded and decoded again. A null or empty text has no
    tokens and decodes to an empty text; repeated and null ids give a row for
    each input row; an empty table gives an empty result.
    """
    # As text, since pandas would round large ids next to a null one.
    rows = docs.select(column(id_col).cast("long").cast("string").alias("doc_id"), column(text_col).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_json)
        label = encoder.automaton.labels.__getitem__
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                ids = [encoder(text) for text in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_tokens": [len(i) // 4 for i in ids],
                        "ids": ids,
                        "decoded": [b"".join(map(label, memoryview(i).cast("I"))).decode("utf-8", "replace") for i in ids],
                    }
                )

    encoded = rows.mapInPandas(encode, "doc_id string, n_tokens long, ids binary, decoded string")
    return encoded.withColumn("doc_id", F.col("doc_id").cast("long"))
