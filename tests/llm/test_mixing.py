"""Test that source mixing meets target word counts and fills each block from a single source."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoplore.llm import queries
from shoplore.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import (
    row_multiset,
    documents,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining_words, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: Fraction(remaining_words * weight, uncapped_weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_source_word_counts_match_targets(spark, any_corpus):
    input_rows = read_table_rows(any_corpus, "documents", "doc_id", "text", "source")
    docs = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    ]
    rows = queries.source_mix(spark, any_corpus).collect()
    sizes = Counter()
    sampled_counts = Counter()
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == Counter(docs)
    for row in rows:
        sizes.update({row.source: row.size})
        sampled_counts.update({row.source: row.taken})
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            0 <= row.taken <= 3 * row.size
            and abs(sampled_counts[row.source] - row.target) <= 0.5
        )


@pytest.fixture(scope="module")
def numbered(spark):
    """Return documents in which every word is unique and prefixed with its source."""
    sources = ["big"] * 40 + ["small"] * 5 + ["unwanted"] * 3
    texts = [
        "\n ".join(f"{source}-{i}-{pos}" for pos in range(i * 7 % 50 + 1))
        for i, source in enumerate(sources)
    ]
    return documents(spark, texts, source=sources)


def build_small_mix(docs, **options):
    return mix_sources(
        docs, {"big": 3, "small": 1}, block_words=16, blocks_per_shard=10, **options
    )


def test_blocks_are_full_and_repeat_only_after_a_complete_epoch(
    numbered, like_a_cluster
):
    mix = build_small_mix(with_conflicting_columns(numbered))
    blocks = sorted(mix.blocks().collect())
    words_by_source = defaultdict(list)
    assert [block[:2] for block in blocks] == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert (
        max(len(block.words) for block in blocks) == 16
        and sum(len(block.words) < 16 for block in blocks) <= 4
    )
    for block in blocks:
        assert {word.split("-")[0] for word in block.words} == {block.source}
        words_by_source[block.source] += block.words
    assert {
        source: set(Counter(words).values())
        for source, words in words_by_source.items()
    } == {"big": {1}, "small": {2, 3}}
    shard_ranges = (
        mix.spans.filter("number = 1")
        .groupBy("epoch")
        .agg(F.min("shard"), F.max("shard"))
        .sort("epoch")
        .collect()
    )
    assert all(
        earlier[2] <= later[1] for earlier, later in zip(shard_ranges, shard_ranges[1:])
    )

    word_counts = Counter(word for words in words_by_source.values() for word in words)
    assert (
        Counter(
            word for row in mix.documents().collect() for word in split_words(row.text)
        )
        == word_counts
    )
    counts_by_doc = Counter(int(word.split("-")[1]) for word in word_counts.elements())
    assert {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    } == counts_by_doc


def test_mix_depends_on_seed_but_not_partitioning(numbered):
    mixes = (
        build_small_mix(numbered),
        build_small_mix(numbered.repartition(7)),
        build_small_mix(numbered, seed=1),
    )
    baseline, repartitioned, reseeded = (row_multiset(mix.spans) for mix in mixes)
    assert baseline == repartitioned != reseeded


def test_exceeding_max_broadcast_gives_same_mix_without_broadcast(
    numbered, like_a_cluster, monkeypatch
):
    expected = row_multiset(build_small_mix(numbered).spans)
    monkeypatch.setattr(
        F, "broadcast", lambda df: pytest.fail(f"{df.columns} were broadcast")
    )
    assert row_multiset(build_small_mix(numbered, max_broadcast=2).spans) == expected


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_index_permutation_is_one_to_one(spark, size):
    permutation = [
        row[0]
        for row in spark.range(size)
        .select(permute_index(col("id"), lit(size), lit(5)))
        .collect()
    ]
    assert (
        sorted(permutation) == list(range(size))
        and sum(i == pos for i, pos in enumerate(permutation)) < 6
    )
