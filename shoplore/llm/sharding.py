"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Entry (i, j) of the matrix is the number of rows that input partition i sends to target partition j. If the matrix
follows the distribution induced by a uniform permutation, and rows are permuted on both sides of the exchange, every
row order is equally likely (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003). This
needs one exchange and no global sort, and row values cannot cause partition skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from shoplore.llm.batches import lengths_to_offsets
from shoplore.llm.frames import unique_column_name
from shoplore.runtime import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Randomly assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one. The result is deterministic for a given seed and input partitioning. The
    input is checkpointed first, so a retried task assigns the same rows in the same way. Column values are never
    inspected, so nulls, long texts and duplicate rows need no special handling. Empty input produces empty output.
    Existing `shard` or `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_id_col = unique_column_name(df, "ticket")
    target_col = unique_column_name(df, "target")
    with_row_ids = materialize(df.withColumn(row_id_col, monotonically_increasing_id()))
    partition_sizes = dict(
        with_row_ids.groupBy(shiftright(row_id_col, _POSITION_BITS)).count().collect()
    )
    source_offsets = lengths_to_offsets(
        np.array(
            [
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )

    # A shard may be far too large for one task to sort, so divide it into splits no larger than an average partition.
    total_rows = int(source_offsets[-1])
    splits_per_shard = max(1, math.ceil(len(partition_sizes) / num_shards))
    target_sizes = np.concatenate(
        [
            _even_split_sizes(size, splits_per_shard)
            for size in _even_split_sizes(total_rows, num_shards)
        ]
    )
    broadcast_marginals = df.sparkSession.sparkContext.broadcast(
        (source_offsets, target_sizes)
    )

    @arrow_udf("int")
    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        target_cache = {}
        for row_ids in batches:
            partition_ids, positions = np.divmod(
                row_ids.to_numpy(), 1 << _POSITION_BITS
            )
            targets = np.empty(len(row_ids), np.int32)
            for partition_id in np.unique(partition_ids).tolist():
                if partition_id not in target_cache:
                    target_cache = {
                        partition_id: assign_local_targets(
                            *broadcast_marginals.value, partition_id, seed
                        )
                    }
                targets[partition_ids == partition_id] = target_cache[partition_id][
                    positions[partition_ids == partition_id]
                ]
            yield pa.array(targets)

    shuffled = with_row_ids.withColumn(
        target_col, assign_targets(row_id_col)
    ).repartitionById(num_shards * splits_per_shard, col(target_col))
    shard = expr(f"{target_col} div {splits_per_shard}")
    split_idx = col(target_col) % splits_per_shard
    shard_size = lit(total_rows // num_shards).cast("long") + (
        shard < total_rows % num_shards
    ).cast("int")
    position_in_split = (
        row_number().over(
            Window.partitionBy(target_col).orderBy(
                xxhash64(lit(seed), row_id_col), row_id_col
            )
        )
        - 1
    )
    shard_columns = {
        "shard": shard.cast("int"),
        "slot": _split_offset(shard_size, splits_per_shard, split_idx)
        + position_in_split,
    }
    return shuffled.withColumns(shard_columns).drop(row_id_col, target_col)


def sample_target_counts(
    source_offsets: np.ndarray, target_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample how many rows a partition sends to each target, given the source row offsets and the target sizes.

    The partition range is bisected repeatedly, and each step splits the targets' remaining capacity with a sample seeded
    by that range. Every task therefore computes its own row of the same matrix, which is never materialized in full.
    """
    low = 0
    high = len(source_offsets) - 1
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            capacity,
            source_offsets[middle] - source_offsets[low],
        )
        low, high, capacity = (
            (low, middle, left_counts)
            if partition_id < middle
            else (middle, high, capacity - left_counts)
        )
    return capacity


def assign_local_targets(
    source_offsets: np.ndarray, target_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Return a target for each row of a partition by expanding its per-target counts and permuting the result."""
    targets = np.repeat(
        np.arange(len(target_sizes), dtype=np.int32),
        sample_target_counts(source_offsets, target_sizes, partition_id, seed),
    )
    return np.random.default_rng([seed, partition_id, partition_id + 1]).permutation(
        targets
    )


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category (multivariate hypergeometric).

    NumPy's own sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of roughly the right
    size, and adding or removing a uniform subset to make up the difference keeps it uniform, so this is exact at any size.
    """
    if not sample_size:
        return np.zeros_like(category_sizes)
    sampled_counts = rng.binomial(category_sizes, sample_size / category_sizes.sum())
    excess = int(sampled_counts.sum() - sample_size)
    if excess >= 0:
        return sampled_counts - sample_hypergeometric(rng, sampled_counts, excess)
    return sampled_counts + sample_hypergeometric(
        rng, category_sizes - sampled_counts, -excess
    )


def _even_split_sizes(size: int, num_splits: int) -> np.ndarray:
    return size // num_splits + (np.arange(num_splits) < size % num_splits)


def _split_offset(size: Column, num_splits: int, split_idx: Column) -> Column:
    return split_idx * call_function("div", size, lit(num_splits)) + least(
        split_idx, size % num_splits
    )
