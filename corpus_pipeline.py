"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the directory containing `labels`, `benchmark` and
the labelled `documents`. All but the last return the columns `doc_id`, `text`, `lang`, `source` and `n_chars`; other
input columns are dropped. Empty input produces empty output, and texts are evaluated without truncation.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoplore.llm.decontamination import drop_contaminated
from shoplore.llm.frames import write_table
from shoplore.llm.mixing import mix_sources
from shoplore.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from shoplore.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    build_toxicity_model,
)
from shoplore.llm.sharding import shuffle_into_shards
from shoplore.runtime import get_scratch_dir
from shoplore.sources import files

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The classifier is word-based, so null and empty texts are kept."""
    return build_toxicity_model(spark, sf_dir).drop_toxic(docs.select(COLUMNS))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping each cluster's lowest ID. Rows with no words or ID are kept."""
    return drop_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including the null source, to their target weights.

    A document appears once per epoch of its source that samples words from it, and contains only those words.
    Documents without words are dropped.
    """
    sampled_df = mix_sources(docs, SOURCE_WEIGHTS).documents("lang", "source")
    return sampled_df.withColumn("n_chars", length("text").cast("long"))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a random `shard` and `slot`, regardless of content. Shard sizes differ by at most one row."""
    return shuffle_into_shards(docs.select(COLUMNS), SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    base_dir = f"{get_scratch_dir(spark)}/corpus_pipeline"
    *intermediate_stages, (last_name, last_stage) = STAGES
    with files.working_folder(spark, base_dir) as work_dir:
        for name, stage in intermediate_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        return write_table(
            last_stage(spark, docs, sf_dir), f"{base_dir}/{last_name}-{uuid4().hex}"
        )
