"""The corpus operators applied to the shared text tables.

Every function takes a session and the folder that holds the tables, and
returns the operator's result over the whole table in a compact form: counts
and digests in place of texts and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.llm import (
    decontaminate, language_id, minhash, mixing, personal_data, quality, secret_scan, sharding, simhash, url_rules, whitening)
from segmentary.llm.text import words

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts, divergence from the language and the verdict for every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return quality.quality_verdicts(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "common_distance")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a mix of all sources and count the words in it that come from each document."""
    plan, mixed = mixing.mix(table(spark, source_dir, "documents").select("doc_id", "text", "source"))
    taken = mixed.groupBy("doc_id").agg(F.sum(F.size(words(F.col("text")))).alias("taken"))
    return plan.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards; sizes and checksums are taken of the texts that arrive."""
    shards = sharding.shuffle_into_shards(table(spark, source_dir, "documents").select("doc_id", "text"), 40)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items, the best similarity and its place."""
    found = decontaminate.contaminated(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set(F.col("item_id").cast("string"))), ",").alias("items"),
        F.max("similarity").alias("similarity"), F.max_by("first_word", "similarity").alias("first_word"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL by listed rules and by rules mined from the labels.

    A label belongs to the page with the document's number.
    """
    labels = table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, labels, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "confidence")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, in its text and in what the text encodes."""
    found = secret_scan.scan(table(spark, source_dir, "documents"))
    plain = F.filter("spans", lambda s: s["depth"] == 0)
    return found.select(
        "doc_id", *[_count_kind(plain, k).alias(f"n_{k}") for k in secret_scan.KINDS],
        F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a network that never saw the held-out quarter."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language_id.identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: strict matches and what the span classifier adds."""
    found = personal_data.personal_data(table(spark, source_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id", *[_count_kind(strict, k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(_joined(strict), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document among those that share 80 % of their shingles; the smallest doc_id is kept."""
    groups = minhash.near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's leading 16 uncorrelated coordinates of variance 1."""
    return whitening.component_table(table(spark, source_dir, "embeddings"))
