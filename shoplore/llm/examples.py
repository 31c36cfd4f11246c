"""Holdout split and sampling of labelled training data for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from shoplore.operators.sampling import exact_sample


def held_out() -> Column:
    """Flag the third of all ids held out from training for classifier evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and a boolean `label` for a hash-based sample of at most `max_examples` ids.

    Labels with a null id or value are ignored, and an id with multiple labels is positive if any of them is. The limit
    makes the labels safe to broadcast, which avoids shuffling the corpus.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col) != 0).alias("label")
    ).dropna()
    sampled_labels = exact_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        max_examples,
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
