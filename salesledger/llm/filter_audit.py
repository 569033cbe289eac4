"""How quality filters overlap, and what each removes at every place in every order.

A document matters to the audit only by the set of filters that it fails, its
mask. So documents are counted per part and mask first. A recursive query then
extends every order of filters letter by letter and tells for each mask what the
newest filter does to it; these rows depend on the number of filters alone and
are joined with the counts at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.tables import column, stored

#: When a text fails a filter; ``words`` are its words and ``text`` is never null.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that a text fails if a document with a smaller id has the same.
REPEATED = "E"

#: For every beginning of an order, ``steps``, and every mask: what its last filter does to documents with that mask.
STEPS_SQL = """
WITH RECURSIVE
filters AS (
    SELECT substr('{letters}', id + 1, 1) AS letter, shiftleft(1, id) AS bit
    FROM (SELECT cast(id AS int) AS id FROM range({number}))
),
extended (steps, applied, mask, letter, kept, removed, redundant, unique_fails) AS (
    SELECT '', 0, cast(id AS int), '', 1, 0, 0, 0 FROM range(shiftleft(1, {number}))
    UNION ALL
    SELECT concat(steps, f.letter), applied | f.bit, mask, f.letter,
        if(mask & (applied | f.bit) = 0, 1, 0),
        if(mask & applied = 0 AND mask & f.bit != 0, 1, 0),
        if(mask & applied != 0 AND mask & f.bit != 0, 1, 0),
        if(mask = f.bit, 1, 0)
    FROM extended JOIN filters f ON applied & f.bit = 0
)
SELECT * FROM extended WHERE steps != ''
"""


def _masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` of each document; bit n of the mask stands for the n-th filter."""
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    bits = [F.when(F.expr(fails), 1 << n).otherwise(0) for n, fails in enumerate(TEXT_FILTERS.values())]
    judged = texts.select("doc_id", "part", sum(bits, F.lit(0)).alias("mask"), F.sha2("text", 256).alias("digest"))
    judged = stored(judged, "failed-filters")
    # Joined on text and id: of a text that fills a third of the table only the first document finds a partner.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    first = first.withColumn("is_first", F.lit(True))
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    judged = judged.join(first, ["digest", "doc_id"], "left").join(labels, "doc_id", "left")
    mask = F.col("mask") + F.when(repeated, 1 << len(TEXT_FILTERS)).otherwise(0)
    return judged.select("part", mask.alias("mask"), "good", "toxic")


def _times(flag: str, number: str) -> Column:
    return F.sum(F.col(flag) * F.col(number))


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """One row per part, order of the filters and step: ``part, filter_order, step`` and counts of documents.

    ``kept`` are left after the step and ``removed`` go in it; ``redundant`` fail its
    filter but went before; ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are those removed whose label has quality 1 or toxic 1.
    ``shapley`` sums up what the step's filter removes over all orders.

    A null text counts as empty and a null part as an empty name. A document
    without an id has no earlier one and never counts as repeated; of rows that
    share the smallest id of their text none does. Several labels of one id count
    as one that has every mark of theirs. An empty table gives an empty result.
    """
    docs = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text"),
        F.coalesce(column(part_col).cast("string"), F.lit("")).alias("part"),
    )
    marks = [F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(*marks)
    cells = _masks(docs, labels).groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic")
    )

    letters = "".join(TEXT_FILTERS) + REPEATED
    steps = stored(docs.sparkSession.sql(STEPS_SQL.format(letters=letters, number=len(letters))), "filter-steps")
    counts = [_times(name, "n").alias(name) for name in ("kept", "removed", "redundant", "unique_fails")]
    lost = [_times("removed", "n_good").alias("good_lost"), _times("removed", "n_toxic").alias("toxic_lost")]
    taken = cells.join(F.broadcast(steps), "mask").groupBy("part", "steps", "letter").agg(*counts, *lost)
    taken = stored(taken, "filter-counts")

    orders = steps.where(F.length("steps") == len(letters)).select(F.col("steps").alias("filter_order")).distinct()
    step = F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    begun = orders.select("filter_order", step).withColumn("steps", F.expr("substr(filter_order, 1, step)"))
    placed = taken.join(F.broadcast(begun), "steps")
    everywhere = placed.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return placed.join(everywhere, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
