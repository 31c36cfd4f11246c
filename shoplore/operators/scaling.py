"""Z-score standardization of numeric columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_samp, struct


def standardize_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a z-score column for each named feature, using the sample standard deviation.

    Constant features are set to 0. They are detected by comparing min and max, because floating-point error can make
    their standard deviation slightly positive. `df` is evaluated twice.
    """
    stats = df.agg(
        *[
            struct(avg(value), stddev_samp(value), F.min(value) < F.max(value))
            for value in features.values()
        ]
    ).first()
    z_scores = {
        name: (value - mean) / stddev if has_variance else lit(0.0)
        for (name, value), (mean, stddev, has_variance) in zip(features.items(), stats)
    }
    return df.withColumns(z_scores)
