"""Test that shards have exact sizes and rows are shuffled uniformly at random."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplore.llm import queries
from shoplore.llm.batches import lengths_to_offsets
from shoplore.llm.sharding import (
    sample_hypergeometric,
    assign_local_targets,
    sample_target_counts,
    shuffle_into_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    row_multiset,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def assert_exact_shards(assignments, n_shards):
    sizes = [
        len(assignments) // n_shards + (shard < len(assignments) % n_shards)
        for shard in range(n_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_every_document_is_preserved_and_assigned_one_slot(spark, any_corpus):
    rows = queries.shuffled_shards(spark, any_corpus).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert_exact_shards([(row.shard, row.slot) for row in rows], 40)


def test_skewed_partitions_shuffle_deterministically_into_balanced_shards(spark):
    skewed_df = spark.range(0, 6000, numPartitions=20).filter(
        "id < 900 OR id > 3000 AND id % 7 = 0"
    )
    baseline, rerun, reseeded = (
        row_multiset(shuffle_into_shards(skewed_df, 3, seed=seed)) for seed in (1, 1, 2)
    )
    assert baseline == rerun != reseeded
    assert_exact_shards([row[1:] for row in baseline], 3)
    ids, shards, slots = np.array(list(baseline)).T
    assert max(abs(np.corrcoef(ids, column)[0, 1]) for column in (shards, slots)) < 0.1


def test_other_columns_pass_through(spark):
    row = (
        shuffle_into_shards(with_conflicting_columns(documents(spark, ["a"])), 2)
        .first()
        .asDict()
    )
    passthrough_columns = {
        name: "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in ("shard", "slot")
    }
    assert row == {
        "doc_id": 0,
        "text": "a",
        "shard": 0,
        "slot": 0,
        **passthrough_columns,
    }


@pytest.mark.parametrize("scale", [1, 10**10])
def test_per_partition_counts_sum_to_partition_and_target_sizes(scale):
    partition_sizes = np.array([5, 0, 17, 3, 9, 0, 6]) * scale
    target_sizes = np.array([14, 13, 13]) * scale
    matrix = np.array(
        [
            sample_target_counts(
                lengths_to_offsets(partition_sizes), target_sizes, partition, 4
            )
            for partition in range(len(partition_sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == partition_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_samples_follow_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 5000
    observed = Counter(
        sample_hypergeometric(rng, np.array([6, 9]), 5)[0] for _ in range(trials)
    )
    for k in range(6):
        probability = math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5)
        assert observed[k] == pytest.approx(
            trials * probability, abs=4 * math.sqrt(trials * probability)
        )


def test_all_assignments_of_rows_to_targets_are_equally_likely():
    partition_offsets = lengths_to_offsets(np.array([2, 1, 2]))
    target_sizes = np.array([3, 2])
    trials = 2000
    assignments = (
        np.concatenate(
            [
                assign_local_targets(partition_offsets, target_sizes, partition, seed)
                for partition in range(3)
            ]
        )
        for seed in range(trials)
    )
    observed = Counter(map(tuple, assignments))
    assert (
        len(observed) == 10
        and sum((count - 200) ** 2 / 200 for count in observed.values()) < 28
    )
