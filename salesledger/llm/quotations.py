"""Conversations from messages that quote one another.

Lines that begin with ``>`` quote an earlier message, ``> >`` one that it had
quoted. Texts are compared by digests of the whole, of paragraphs and of lines,
so a reply finds its original also when it quotes only parts of it. Where
several messages have the quoted words, what they had quoted themselves tells
them apart. Following the replies gives the conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.components import roots
from salesledger.llm.tables import column, stored

#: The marks before a quoted line.
MARKS = r"^((?:\x20?>)*)\x20?"


def _plain(text: Column) -> Column:
    """``text`` without its case and spacing."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _parts(lines: Column, level: Column) -> Column:
    """``is_line, key`` of the text at one quote level: of the whole, its paragraphs and its lines.

    Lines of other levels part paragraphs. A whole text never has the key of a part.
    """
    own = F.transform(lines, lambda x: F.when(x["level"] == level, x["plain"]).otherwise(""))
    paragraphs = F.transform(F.split(F.array_join(own, "\n"), "\n\n+"), lambda x: F.trim(F.translate(x, "\n", " ")))
    whole = F.concat(F.lit("\n"), F.array_join(F.filter(own, lambda x: x != ""), " "))

    def keys(texts: Column, is_line: bool) -> Column:
        worded = F.array_except(texts, F.array(F.lit(""), F.lit("\n")))
        return F.transform(worded, lambda x: F.struct(F.lit(is_line).alias("is_line"), F.unhex(F.md5(x)).alias("key")))

    return F.concat(keys(F.array_except(F.concat(F.array(whole), paragraphs), own), False), keys(own, True))


def _quoted(parts: DataFrame) -> DataFrame:
    """``message_id, key, n, first, context``: the passage by which each reply's original is known.

    It stands in ``n`` messages, of which ``first`` is the earliest. ``context``
    is that earliest message for the passage quoted at the next deeper level.
    """
    originals = parts.where("level = 0").groupBy("key").agg(F.count("*").alias("n"), F.min("message_id").alias("first"))
    quotes = parts.where("level > 0").join(originals, "key", "left")
    quotes = quotes.withColumn("known", F.coalesce(F.col("first") < F.col("message_id"), F.lit(False)))
    # The fewer messages have a passage, the more it says; of equally rare ones the latest counts.
    rarest = F.max(F.when(F.col("known"), F.struct((-F.col("n")).alias("rarity"), "first", "is_line", "key")))
    levels = quotes.groupBy("message_id", "level").agg(
        rarest.alias("best"), F.bool_or(F.col("is_line") & ~F.col("known")).alias("gaps")
    )
    # A line that several messages have, such as a greeting, says nothing when lines quoted with it are in none.
    levels = levels.where("best is not null and not (best.is_line and best.rarity < -1 and gaps)")
    found = levels.groupBy("message_id").agg(F.sort_array(F.collect_list(F.struct("level", "best"))).alias("found"))
    nearest, deeper = (F.get("found", F.lit(i))["best"] for i in (0, 1))
    return found.select(
        "message_id", nearest["key"].alias("key"), (-nearest["rarity"]).alias("n"),
        nearest["first"].alias("first"), deeper["first"].alias("context"),
    )


def _latest_before(points: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for the ``points`` without an ``original``: the latest earlier one that has their key.

    Originals with the same context come before all others. Rows are dealt out
    by ranges, so that a common key is spread over many tasks.
    """
    points = points.withColumn("context", F.explode(F.array_distinct(F.array(F.lit(None), "context"))))
    points = points.repartitionByRange("key", "context", "message_id").withColumn("range", F.spark_partition_id())
    points = stored(points, "shared-passages")
    earlier = (Window.unboundedPreceding, -1)
    ends = points.groupBy("key", "context", "range").agg(F.max("original").alias("last"))
    ranges = Window.partitionBy("key", "context").orderBy("range").rowsBetween(*earlier)
    # Each range starts with the latest original of the ranges before it.
    starts = ends.withColumn("original", F.max("last").over(ranges)).where("original is not null")
    starts = starts.withColumn("message_id", F.col("original")).select(points.columns)
    within = Window.partitionBy("key", "context", "range").orderBy("message_id", "original").rowsBetween(*earlier)
    found = points.union(starts).withColumn("parent_id", F.max("original").over(within))
    found = found.where("original is null and parent_id is not null")
    best = F.max(F.struct(F.col("context").isNotNull().alias("same"), "parent_id"))
    return found.groupBy("message_id").agg(best["parent_id"].alias("parent_id"))


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message: ``message_id, conversation_id, parent_id, depth, text``.

    ``text`` is the message without quotes, ``parent_id`` the message that it
    quotes, ``depth`` how many levels it quotes, and ``conversation_id`` the
    smallest id that replies lead to. Sorted by conversation, depth and id,
    messages stand in the order of replies.

    Ids grow with time: a reply has a larger id than its original. A quote is
    known by a whole text, paragraph or line that it keeps, and the rarest of
    them decides. The shallowest level with a known passage gives the parent. Of
    several messages with that passage the latest before the reply is taken,
    first among those that quote what the reply quotes one level deeper. A null
    text counts as empty, a message without an id links with nothing, and an
    empty table gives an empty result.
    """
    lines = F.transform(
        F.split(F.coalesce(column(text_col), F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), " ", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("text"),
        ),
    )
    lines = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), x["text"].alias("text"), _plain(x["text"]).alias("plain")))
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"])
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    parts = F.transform(levels, lambda x: F.struct(x.alias("level"), _parts(F.col("lines"), x).alias("parts")))
    parsed = messages.select(column(id_col).alias("message_id"), lines.alias("lines")).select(
        "message_id", F.array_max(levels).alias("depth"), F.trim(F.array_join(own, "\n")).alias("text"), parts.alias("levels")
    )
    parsed = stored(parsed, "parsed-messages")
    parts = parsed.where("message_id is not null").select("message_id", F.inline("levels"))
    parts = parts.select("message_id", "level", F.inline("parts"))
    quoted = stored(_quoted(parts), "quoted-passages")

    shared = quoted.where("n > 1")
    originals = parts.where("level = 0").join(shared.select("key").distinct(), "key", "left_semi")
    originals = originals.join(quoted.select("message_id", F.col("first").alias("context")), "message_id", "left")
    points = originals.select("key", "context", "message_id", F.col("message_id").alias("original"))
    points = points.union(shared.select("key", "context", "message_id", F.lit(None)))
    parents = quoted.where("n = 1").select("message_id", F.col("first").alias("parent_id")).union(_latest_before(points))
    parents = stored(parents, "replies")
    conversations = roots(parents).toDF("message_id", "conversation_id")
    return (
        parsed.drop("levels")
        .join(parents, "message_id", "left")
        .join(conversations, "message_id", "left")
        .select("message_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "parent_id", "depth", "text")
    )
