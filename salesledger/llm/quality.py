"""Document quality from the text and from where it was published.

A naive Bayes classifier gives each document's own evidence. Sites differ in
quality, but most have few documents, so what is known of a site is shrunk
towards what is known of the level above it: a path towards its host, a host
towards the whole corpus. All site counts come from one grouped aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.hashing import word_hashes
from salesledger.llm.tables import stored

#: Labelled documents that the classifier learns from, chosen by their ids' hashes.
MOST_LABELLED = 200_000
#: Counters that words and word shapes share.
FEATURES = 1 << 18
#: How much weights may be shrunk; see :func:`_weights`.
STRENGTHS = [4.0, 8.0, 16.0, 32.0, 64.0, 128.0, 256.0]
#: Bounds of how many documents of its own a site needs to count as much as the level above it.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 10_000.0
#: One labelled text in so many is held out to choose among them.
PARTS = 5

_SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0")]


def features(text: str | None) -> np.ndarray:
    """The counters of the text's distinct words, without case and marks, and of their shapes."""
    words = set((text or "").encode("utf-8", "replace").split())
    plain = {w.lower().strip(b".,;:!?\"'()") for w in words}
    shapes = set()
    for word in words:
        for pattern, letter in _SHAPES:
            word = pattern.sub(letter, word)
        shapes.add(b" " + word[:8])
    return np.unique(word_hashes([*plain, *shapes]) % FEATURES).astype(np.int64)


def _weights(seen: np.ndarray, strength: float) -> np.ndarray:
    """Log odds from the bad and good texts that have each feature.

    A weight is shrunk towards zero by how little its counts say: to one half
    where their likelihood ratio statistic against no leaning is ``strength``.
    """
    total = seen[:, FEATURES:] + 1
    share = seen / total + 1 / total.sum()
    weights = np.log(share[1] / share[0])
    expected = seen.sum(axis=0) * total / total.sum()
    told = 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(axis=0).clip(0)
    weights *= told**4 / (told**4 + strength**4)
    weights[FEATURES] = np.log(total[1, 0] / total[0, 0])
    return weights


def learn_weights(labelled: DataFrame) -> np.ndarray:
    """Log odds that each feature adds, from columns ``text`` and ``good`` (boolean); the last entry is the prior's.

    One text in ``PARTS`` is first held out, to choose how much weights are
    shrunk; the weights then come from all texts.
    """
    labelled = labelled.dropna(subset=["good"]).withColumn("held", F.crc32(F.coalesce("text", F.lit(""))) % PARTS == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 2, FEATURES + 1), dtype=np.int64)
        for batch in batches:
            for text, good, held in zip(batch["text"], batch["good"], batch["held"]):
                seen[int(held), int(good), features(text)] += 1
                seen[int(held), int(good), FEATURES] += 1
        for held in (0, 1):
            used = np.flatnonzero(seen[held].any(axis=0))
            yield pd.DataFrame({"held": held, "feature": used, "bad": seen[held, 0, used], "good": seen[held, 1, used]})

    counted = labelled.mapInPandas(count, "held long, feature long, bad long, good long")
    sums = counted.groupBy("held", "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    seen = np.zeros((2, 2, FEATURES + 1))
    for held, own in sums.groupby("held"):
        seen[held][:, own["feature"]] = own[["bad", "good"]].to_numpy().T
    shared = labelled.sparkSession.sparkContext.broadcast(np.array([_weights(seen[0], s) for s in STRENGTHS]))

    def misjudge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss = np.zeros(len(STRENGTHS))
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                odds = shared.value[:, features(text)].sum(axis=1) + shared.value[:, FEATURES]
                loss += np.logaddexp(0, -odds if good else odds)
        yield pd.DataFrame({"strength": STRENGTHS, "loss": loss})

    losses = labelled.where("held").mapInPandas(misjudge, "strength double, loss double").groupBy("strength").agg(F.sum("loss").alias("loss"))
    best = min(losses.collect(), key=lambda r: (r.loss, r.strength), default=None)
    return _weights(seen.sum(axis=0), best.strength if best else STRENGTHS[0])


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _explained(good: str, n: str) -> Column:
    """The sum of squares that is left when each document has its group's mean."""
    return F.sum(F.col(good) * F.col(good) / F.col(n))


def _strength(squares: float, groups: int, size: float, noise: float) -> float:
    """How many documents of its own a group needs to count as much as the level above.

    ``squares`` is what groups differ by, and ``noise`` the variance within
    them. Groups differ by chance alone too, by ``noise`` for each group beyond
    the first; only what exceeds this tells that sites really differ.
    """
    between = (squares - groups * noise) / size if size > 0 else 0.0
    return min(max(noise / between, LEAST_STRENGTH), MOST_STRENGTH) if between > 0 else MOST_STRENGTH


def judge(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, host, path, evidence, host_quality, path_quality, quality, keep`` for each row of ``docs``.

    ``docs`` has ``doc_id, text, host, path``. ``quality`` is the probability
    that a document is good, given its text and its path; ``keep`` is whether it
    is at least one half. What is known of host and path comes from their other
    documents. A null text has no evidence, and rows without a host or path share
    one. Repeated rows count as documents of their own. An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(shared.value[features(text)].sum())).astype(float)

    prior = float(weights[FEATURES])
    scored = docs.select(
        "doc_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        evidence("text").alias("evidence"),
    ).withColumn("alone", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("evidence") + prior)))))
    # Texts are read once: the corpus, host and path figures all start from the stored evidence.
    scored = stored(scored, "text-evidence")
    paths = scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("alone").alias("good"), F.sum(F.col("alone") * F.col("alone")).alias("squares")
    )
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good"), F.sum("squares").alias("squares"),
        F.count("*").alias("paths"), _explained("good", "n").alias("by_path"), F.sum(F.col("n") * F.col("n")).alias("path_sizes"),
    )
    corpus = hosts.agg(
        F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.sum("squares").alias("squares"),
        F.count("*").alias("hosts"), F.sum("paths").alias("paths"),
        F.sum("by_path").alias("by_path"), _explained("host_good", "host_n").alias("by_host"),
        F.sum(F.col("host_n") * F.col("host_n")).alias("host_sizes"), F.sum(F.col("path_sizes") / F.col("host_n")).alias("path_sizes"),
    ).first()
    n, good = corpus["n"] or 0, corpus["good"] or 0.0
    mean = (good + 1) / (n + 2)
    host_strength = path_strength = MOST_STRENGTH
    if n > (corpus["paths"] or 0):
        noise = (corpus["squares"] - corpus["by_path"]) / (n - corpus["paths"])
        host_strength = _strength(corpus["by_host"] - good**2 / n, corpus["hosts"] - 1, n - corpus["host_sizes"] / n, noise)
        path_strength = _strength(
            corpus["by_path"] - corpus["by_host"], corpus["paths"] - corpus["hosts"], n - corpus["path_sizes"], noise
        )

    sites = paths.drop("squares").join(hosts.select("host", "host_n", "host_good"), "host")
    # A document's own evidence counts once, so its site is judged by the other documents there.
    host_quality = (F.col("host_good") - F.col("alone") + host_strength * mean) / (F.col("host_n") - 1 + host_strength)
    path_quality = (F.col("good") - F.col("alone") + path_strength * F.col("host_quality")) / (F.col("n") - 1 + path_strength)
    judged = scored.join(sites, ["host", "path"]).withColumn("host_quality", host_quality).withColumn("path_quality", path_quality)
    odds = F.col("evidence") + _log_odds(F.col("path_quality"))
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.select(
        "doc_id", "host", "path", "evidence", "host_quality", "path_quality", "quality", (odds >= 0).alias("keep")
    )
