"""Key-based filtering and deduplication, including null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, max_by, struct

# Broadcasting this many ids uses about 25 MB per executor.
MAX_BROADCAST_KEYS = 250_000


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.selectExpr(*[f"{key} AS _other_{key}" for key in keys])
    return df.join(
        keys_df, expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is in `other_df`, using null-safe equality."""
    return _null_safe_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, using null-safe equality."""
    return _null_safe_join(df, other_df, keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    *,
    count: int | None = None,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop rows that cannot match in a later join with `other_df`, if this can be done without a shuffle.

    Applies a broadcast semi join if `other_df` has at most `max_keys` keys, and otherwise returns `df` unchanged.
    Pass a known `count` to avoid counting the keys.
    """
    keys_df = other_df.select(key)
    count = keys_df.count() if count is None else count
    return df.join(broadcast(keys_df), key, "left_semi") if count <= max_keys else df


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key. Unlike a window, this reduces hot keys before the shuffle."""
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(max_by(values, version_col).alias("_latest"))
        .select(*keys, "_latest.*")
    )
