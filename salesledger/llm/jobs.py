"""The corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns one row per document or sequence."""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm import bpe, decontamination, exact_dedup, filter_audit, language, ngram_join, planned_packing, quality
from salesledger.llm import secret_scan, substring_dedup, token_alignment, token_packing
from salesledger.session import keep_text_batches_small, let_workers_import


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The contents of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: How the tokenizers of the rank files split a text into words.
RANKS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_ranks(name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The ids of a rank file by the bytes that they stand for."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, tokenizer_file(name).splitlines())}


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of one length."""
    docs, ranks = table(spark, tables_dir, "documents"), token_ranks()
    return token_packing.pack_documents(docs, ranks, RANKS_PATTERN, end_of_text=len(ranks))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is good: of good quality and not toxic. Its source is the host, its language the path."""
    docs = table(spark, tables_dir, "documents")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min(good).alias("good"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.MOST_LABELLED)
    weights = quality.learn_weights(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "good"))
    return quality.judge(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")), weights)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of equal texts and whether it stays."""
    return exact_dedup.group_copies(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, as counts and as spans ``kind:start:end``."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *map(number, base), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs, benchmark = (table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_leaks(docs, benchmark)

    @F.pandas_udf("long")
    def count(texts):
        return texts.map(lambda t: len(decontamination.words(t)))

    return found.select(
        "doc_id",
        count("text").alias("n_words"),
        F.aggregate("leaked_words", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaked_words") > 0).alias("contaminated"),
        "leaked_words",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document after passages from earlier documents are cut out."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids, and the text decoded from them, as digests."""
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def held_out() -> Column:
    """Whether a document's language label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    found = language.identify(docs, profiles)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the group of texts that share nine tenths of their three-word runs."""
    keep_text_batches_small(spark)
    return ngram_join.group_similar(table(spark, tables_dir, "documents"), size=3, percent=90)


def planned_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece of a document with its place in as few sequences of 4096 tokens as best fit finds."""
    docs = table(spark, tables_dir, "documents")
    packed = planned_packing.pack_by_plan(docs, tokenizer_file("word_bpe_49k.json"), end=1)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    return filter_audit.audit_filters(*(table(spark, tables_dir, t) for t in ("documents", "labels")))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary match in each document."""
    keep_text_batches_small(spark)
    docs, ranks = table(spark, tables_dir, "documents"), token_ranks()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        aligned = token_alignment.align_tokens(docs, ranks, RANKS_PATTERN, f.read())
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    described = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", groups)
    return described.join(token_alignment.score_links(aligned, len(ranks)), "row").drop("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters go.

    When no document has a language to learn from, all with letters stay.
    """
    let_workers_import(spark)
    keep_text_batches_small(spark)
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), profiles)
    return docs.where(found["lang_pred"] != language.UNKNOWN)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    let_workers_import(spark)
    keep_text_batches_small(spark)
    others = ngram_join.group_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def keep_texts_without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark"))
    leaked = found.where(F.size("leaked_words") > 0).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def tokens_of_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids."""
    let_workers_import(spark)
    return bpe.encode_documents(docs, tokenizer_file())
