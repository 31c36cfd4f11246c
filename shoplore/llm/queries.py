"""Predefined queries over a directory containing the `documents`, `labels`, `benchmark` and `pages` tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from shoplore.llm import decontamination, quality
from shoplore.llm.examples import held_out
from shoplore.llm.frames import utf8
from shoplore.llm.languages import train_language_model
from shoplore.llm.mixing import mix_sources
from shoplore.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from shoplore.llm.repeats import remove_repeated_passages
from shoplore.llm.sharding import shuffle_into_shards
from shoplore.llm.toxicity import ToxicityModel, train_toxicity_model
from shoplore.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from shoplore.llm.web_archive import WebArchive
from shoplore.runtime import get_scratch_dir

SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Per-record overhead in a shard, excluding the text.
_RECORD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with balanced row counts and return each document's shard, slot, size and checksum."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (length(utf8("text")).cast("long") + _RECORD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture with the target source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte passages, and a digest of the remaining bytes."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its share of the text, excluding the held-out set from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_model(docs.filter(~held_out())).identify(
        docs.select("doc_id", "text")
    )
    language_count = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", language_count
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching URL rule."""
    evaluated = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(array_sort(col("items").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_positions") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the held-out set from training."""
    predictions = build_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new web archive in the shared scratch directory and read them back by URL."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(
        pages, f"{get_scratch_dir(spark)}/web_archives/{uuid4().hex}"
    )
    return archive.fetch(pages).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
