"""Encoding with BPE vocabularies that mark word ends, such as lower-casing ones.

In these a word's last letter is another symbol than the same letter elsewhere.
Here a zero byte after each word stands for the mark. A letter and its mark are
joined first, and the merges follow in the order of their ids, so that an encoder
for plain byte ranks gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
from array import array
from unicodedata import normalize

import regex
import tiktoken
from tokenizers import Tokenizer

from salesledger.llm.bpe import byte_letters

MARK = "\0"
#: What the tokenizer does to a text before it looks for words.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
#: What it takes as words, and a pattern that finds the same faster because most words begin with a letter.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS = r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"


def _ranks(model: dict, special: list[str]) -> dict[bytes, int] | None:
    """Ids by bytes and mark, if the ids also give the order of merges."""
    letters, ranks, suffix = byte_letters(), {}, model["end_of_word_suffix"]
    merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
    merged = [model["vocab"][m] for m in merges]
    first = max((i for t, i in model["vocab"].items() if len(t.removesuffix(suffix)) == 1), default=0)
    if merged != sorted(merged) or merged[0] < first:
        return None
    for token, number in model["vocab"].items():
        if token not in special:
            plain = token.removesuffix(suffix)
            ranks[bytes(letters[c] for c in plain) + MARK.encode() * (plain != token)] = number
    return ranks


class WordEndEncoder:
    """Little-endian 32-bit ids of texts, as ``tokenizer_json`` gives them without special tokens around them."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        special = [t["content"] for t in spec["added_tokens"]]
        # Texts with these go the slow way: one mark too many, a letter with two lower cases, tokens of their own.
        self.slow = [MARK, "\u03a3", *special]
        self.words, self.ranked = regex.compile(WORDS).findall, None
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        split = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0].get("pattern")
        if spec["model"].get("end_of_word_suffix") and normalizers == NORMALIZERS and split == {"Regex": SPLIT}:
            if ranks := _ranks(spec["model"], special):
                self.ranked = tiktoken.Encoding("own", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if self.ranked is None or any(s in text for s in self.slow):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            words = self.words(normalize("NFC", text).lower())
            ids = self.ranked.encode_ordinary(f"{MARK} ".join([*words, ""]))
        return array("I", ids).tobytes()
