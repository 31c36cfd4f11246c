"""Reproducible training for MLlib pipelines."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from shoplore.runtime import materialize, training_partitions


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Materialize `df` with deterministic partitioning and row order, based on its unique `keys`.

    MLlib samples by row position to choose tree split thresholds and initial values, so a seed alone does not make
    training reproducible.
    """
    return materialize(
        df.repartition(training_partitions(row_count), *keys).sortWithinPartitions(
            *keys
        )
    )


def fit(pipeline: Pipeline, df: DataFrame, keys: Sequence[str]) -> PipelineModel | None:
    """Fit `pipeline` to `df` deterministically. Return None if `df` is empty."""
    row_count = df.count()
    return (
        pipeline.fit(repartition_for_training(df, keys, row_count))
        if row_count
        else None
    )


def with_prediction(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str,
    *,
    floor: float | None = None
) -> DataFrame:
    """Add a regression prediction column, clipped below at `floor` if given. The column is null if `model` is None."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    prediction = (
        col("prediction") if floor is None else greatest("prediction", lit(floor))
    )
    return model.transform(df).select(*df.columns, prediction.alias(output_col))
