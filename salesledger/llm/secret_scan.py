"""Credentials in text, found through a trigram index.

Each rule is a regular expression. From its syntax tree follow literals that
every match must contain, and from these a Boolean trigram query: alternatives
of trigrams that must all occur. One pass over the corpus builds the postings of
the trigrams that the rules ask for; intersecting them leaves the documents
where a rule can match, and only these are matched against the expression. A
rule without a mandatory trigram (a bare run of hex digits) scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import column


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches leftmost and without overlap; a match whose ``group`` is shorter than ``least`` is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which spans with the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # The same matches as runs of any length of which those under 24 are dropped.
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published token formats of common services.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + SERVICE_RULES

#: A literal part with more alternatives than this is not used for the query.
MOST_ALTERNATIVES = 64


def _strings(items) -> set[str] | None:
    """All strings that ``items`` of a syntax tree match, or None if they are too many."""
    found = {""}
    for op, arg in items:
        if op is syntax.LITERAL:
            part = {chr(arg)}
        elif op is syntax.IN and all(o is syntax.LITERAL for o, _ in arg):
            part = {chr(c) for _, c in arg}
        elif op is syntax.SUBPATTERN:
            part = _strings(arg[-1])
        elif op is syntax.BRANCH:
            branches = [_strings(b) for b in arg[1]]
            part = None if None in branches else set().union(*branches)
        elif op is syntax.MAX_REPEAT and arg[1] == 1:
            part = _strings(arg[2])
            part = part and part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams that occur together in any text with a match.

    An empty list means that no trigram is mandatory.
    """
    items = list(regex.parse(pattern))
    best: list[frozenset[str]] = []
    for first in range(len(items)):
        for end in range(first + 1, len(items) + 1):
            if (texts := _strings(items[first:end])) is None:
                break
            sets = {frozenset(t.lower()[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            sets = {s for s in sets if not any(other < s for other in sets)}
            if min(map(len, sets)) > min(map(len, best), default=0):
                best = sorted(sets, key=sorted)
    return best


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of the rule's matches, in code points."""
    # Each match also takes the text since the match before it, whose length gives the position.
    whole = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, whole, F.lit(2)).alias("hit"),
        F.regexp_extract_all(text, whole, F.lit(2 + rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(found["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(parts, start, add, lambda found: found["spans"])


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose trigram query its text meets (rules that have one)."""
    clauses = [(r.kind, n, t) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for t in sorted(s)]
    trigrams = sorted({t for _, _, t in clauses})
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = lowered.select("doc_id", F.explode(present).alias("trigram"))
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string")
    size = wanted.groupBy("kind", "clause").agg(F.count("*").alias("size"))
    # As many rows as the rules have trigrams.
    wanted = F.broadcast(wanted.join(size, ["kind", "clause"]))
    met = (
        postings.join(wanted, "trigram")
        .groupBy("doc_id", "kind", "clause")
        .agg(F.count_distinct("trigram").alias("found"), F.first("size").alias("size"))
        .where("found = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per document: ``doc_id, text, spans`` with every match of ``rules``.

    ``spans`` is an array of (start, rank, end, kind), in code points with the
    end exclusive, by start and then by the order of ``rules``. A null text
    counts as empty; repeated and null ids give a row for each input row. An
    empty table gives an empty result.
    """
    docs = docs.select(column(id_col).alias("doc_id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    found = candidates(docs, rules).withColumnRenamed("doc_id", "found_id")
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    text, nothing = F.col("text"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [
        F.when(F.array_contains("kinds", r.kind), _spans(text, r, n)).otherwise(nothing)
        if trigram_query(r.pattern)
        else _spans(text, r, n)
        for n, r in enumerate(rules)
    ]
    return rows.select("doc_id", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def redact(docs: DataFrame, found: Column, text: Column) -> DataFrame:
    """``docs`` with column ``redacted``: ``text`` where each span of ``found`` is replaced by its kind in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], before, label).alias("text"))

    def end(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    return docs.withColumn("redacted", F.aggregate(found, start, add, end))
