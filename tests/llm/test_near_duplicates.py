"""Test near-duplicate groups against an all-pairs comparison, and sketches against their theoretical properties."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoplore.llm import minhash, near_duplicates, queries
from shoplore.llm.batches import iter_text_chunks
from shoplore.llm.components import connected_components
from shoplore.llm.frames import scratch_tables
from shoplore.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    row_multiset,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def reference_component_roots(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def reference_groups(docs, shingle_words, threshold_pct):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(split_words(ascii_lower(text))))
        for doc_id, text in docs
    ]
    candidates = sorted(
        (entry for entry in shingle_sets if entry[0] is not None and entry[1]),
        key=lambda entry: len(entry[1]),
    )
    roots = reference_component_roots(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 100 * len(a) >= threshold_pct * len(b)
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    assignments = (
        (doc_id, len(shingles), roots.get(doc_id, doc_id) if shingles else doc_id)
        for doc_id, shingles in shingle_sets
    )
    return Counter(
        (doc_id, size, root, root == doc_id) for doc_id, size, root in assignments
    )


def apply_random_edits(text, n_edits, seed):
    words = split_words(text)
    rng = random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def test_groups_match_all_pairs_reference(spark, any_corpus):
    expected = reference_groups(
        read_table_rows(any_corpus, "documents", "doc_id", "text"), 3, 85
    )
    assert row_multiset(queries.near_duplicates(spark, any_corpus)) == expected


def test_tiled_buckets_find_edges_between_non_centre_documents(spark, like_a_cluster):
    variants = [
        apply_random_edits(generate_text("base", 300), 5, seed) for seed in range(60)
    ]
    texts = variants + [
        apply_random_edits(text, 3 + i % 6, 100 + i) for i, text in enumerate(variants)
    ]
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts += random.Random(0).sample(chain, len(chain)) + [variants[7]] * 80
    expected = reference_groups(enumerate(texts), 5, 80)
    assert 20 < sum(row[3] for row in expected) < 100
    assert (
        row_multiset(near_duplicate_groups(documents(spark, texts), tile_size=8))
        == expected
    )


def test_candidate_count_is_linear_in_group_size(spark, monkeypatch):
    base = generate_text("base", 300)
    footer = generate_text("footer", 200)
    counts = []
    texts = [apply_random_edits(base, 1 + seed % 14, seed) for seed in range(5, 605)]
    texts += [f"{generate_text(seed, 35)} {footer}" for seed in range(400)]

    def record_input_counts(func):
        return lambda df, *args, **kwargs: counts.append(df.count()) or func(
            df, *args, **kwargs
        )

    for func_name in ("_confirmed", "_spokes"):
        monkeypatch.setattr(
            near_duplicates,
            func_name,
            record_input_counts(getattr(near_duplicates, func_name)),
        )
    assert row_multiset(
        near_duplicate_groups(documents(spark, texts), tile_size=16)
    ) == reference_groups(enumerate(texts), 5, 80)
    *_, exhaustive_cell_rows, exhaustive_spoke_rows = counts
    assert (
        max(counts) < 32 * len(texts)
        and exhaustive_cell_rows < 10 * len(texts)
        and exhaustive_spoke_rows < len(texts)
    )


def test_exact_step_alone_finds_every_edge(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_text(seed % 3, 250), 2 + seed % 9, seed)
        for seed in range(120)
    ]
    verify_candidates = near_duplicates._confirmed
    row_limits = iter([0, 0, 10**6])
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda df, *args: verify_candidates(df.limit(next(row_limits)), *args),
    )
    assert row_multiset(
        near_duplicate_groups(documents(spark, texts), tile_size=4)
    ) == reference_groups(enumerate(texts), 5, 80)


def test_deduplication_uses_inclusive_threshold_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(100)]
    docs = with_conflicting_columns(
        documents(
            spark,
            [" ".join(subset) for subset in (words, words[:85], words[16:], [], [])],
        )
    )
    deduplicated_df = drop_near_duplicates(
        docs.union(docs), SimilarityConfig(shingle_words=1, threshold=0.85)
    )
    assert deduplicated_df.columns == docs.columns and row_multiset(
        deduplicated_df
    ) == row_multiset(docs.filter("doc_id != 1"))


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    texts = [
        " ".join(f"{pair}w{i}" for i in range(shift, shift + size))
        for pair in range(60)
        for shift in (0, size // 4)
    ]
    [(_, chunk)] = iter_text_chunks(pa.array(texts), 1 << 24)
    shingle_sets = minhash.shingle_sets(chunk, 1)
    signatures = minhash.compute_signatures(shingle_sets, minhash.probe_orders(256))
    parity_sketches = minhash.compute_parity_sketches(shingle_sets)
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(signatures, shingle_sets.each())
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)
    hamming_distances = np.bitwise_count(
        parity_sketches[::2] ^ parity_sketches[1::2]
    ).sum(axis=1)
    assert hamming_distances.max() <= size // 2 < 1.4 * hamming_distances.mean()


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((900, node) for node in range(500, 560))]
    edges += [(rng.randrange(200, 350), rng.randrange(200, 350)) for _ in range(80)]
    rng.shuffle(edges)
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store, links_per_task=60
        )
        assert row_multiset(components_df) == Counter(
            reference_component_roots(edges).items()
        )
