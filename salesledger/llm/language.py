"""Language identification with hyperdimensional profiles.

Each letter gets a random vector of plus and minus ones. A trigram's vector
binds its letters: their vectors, rotated by their place, multiplied. Bundling
(adding up) the vectors of all trigrams gives a document's vector, and bundling
those of a language's documents gives its prototype. A document takes the
language whose prototype has the largest cosine with its vector.

Bundling is linear, so a language's trigram counts say the same as the sum of
its documents' vectors: training sums counts on the executors, one row for each
language and trigram, however large the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import column

#: Length of the vectors. Cosines of unrelated trigrams spread by 1 / sqrt(DIMENSIONS).
DIMENSIONS = 1024
#: Letter codes: 0 stands for everything between words, 1 to 26 for a to z; other letters share the rest.
LETTERS = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The code of every code point; both cases of a letter have the same."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.int32)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return codes


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the text's trigrams; gaps of any length count as one, also at both ends."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.concatenate([[0], _letter_codes()[points], [0]])
    codes = codes[(codes > 0) | (np.append(codes[1:], 1) > 0)]  # of each gap only its end
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)


class Trigrams:
    """The vectors of all trigrams, bound from the letters' vectors when first needed."""

    def __init__(self, dimensions: int = DIMENSIONS):
        letters = np.random.default_rng(0).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, dimensions))
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.rows = np.full(LETTERS**3, -1)
        self.vectors = np.empty((1024, dimensions), dtype=np.int8)
        self.used = 0

    def __getitem__(self, trigrams: np.ndarray) -> np.ndarray:
        new = trigrams[self.rows[trigrams] < 0]
        if len(new):
            while self.used + len(new) > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
            first, second, third = self.places
            bound = first[new // LETTERS**2] * second[new // LETTERS % LETTERS] * third[new % LETTERS]
            self.rows[new] = np.arange(self.used, self.used + len(new))
            self.vectors[self.used : self.used + len(new)] = bound
            self.used += len(new)
        return self.vectors[self.rows[trigrams]]

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts.astype(np.float32) @ self[trigrams].astype(np.float32)


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language, from the texts whose language is given.

    Every text counts alike, whatever its length. At most ``LETTERS`` cubed
    counts a language reach the driver. Rows without a text or language add
    nothing; without any the result is empty.
    """
    rows = labelled.select(column(lang_col).alias("lang"), column(text_col).alias("text")).dropna()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                trigrams, counts = trigram_counts(text)
                if len(trigrams):
                    sums.setdefault(lang, np.zeros(LETTERS**3))[trigrams] += counts / counts.sum()
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "trigram": found, "share": total[found]})

    counted = rows.mapInPandas(count, "lang string, trigram long, share double")
    totals = counted.groupBy("lang", "trigram").agg(F.sum("share").alias("share")).toPandas()
    vectors = Trigrams()
    return {
        lang: vectors.bundle(own["trigram"].to_numpy(), own["share"].to_numpy())
        for lang, own in totals.sort_values(["lang", "trigram"]).groupby("lang")
    }


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs``' rows as ``doc_id, lang_pred, score``: the closest language and its cosine, at least 0.

    A null text, a text without letters, and any text when there are no
    profiles, get ``und`` and 0. Ties go to the language first in the alphabet.
    """
    judged = docs.select(column(id_col).alias("doc_id"), language_of(column(text_col), profiles).alias("found"))
    return judged.select("doc_id", "found.lang_pred", "found.score")


def language_of(text, profiles: dict[str, np.ndarray]):
    """A struct column (lang_pred, score) for a text column; see :func:`identify`."""
    names = sorted(profiles)
    prototypes = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names])

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = Trigrams()

        def closest(text: str | None) -> tuple[str, float]:
            trigrams, counts = trigram_counts(text)
            if not len(trigrams) or not names:
                return UNKNOWN, 0.0
            own = vectors.bundle(trigrams, counts)
            cosines = prototypes @ own / max(float(np.linalg.norm(own)), 1e-9)
            best = int(cosines.argmax())
            return names[best], min(1.0, max(0.0, float(cosines[best])))

        for texts in batches:
            yield pd.DataFrame([closest(t) for t in texts], columns=["lang_pred", "score"])

    return judge(text)
