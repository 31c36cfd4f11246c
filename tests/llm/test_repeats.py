"""Test repeated passage removal against brute-force window counts, and suffix arrays against a naive sort."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from shoplore.llm import queries, repeats
from shoplore.llm.batches import lengths_to_offsets, iter_text_chunks
from shoplore.llm.suffix_columns import sort_suffixes
from tests.llm.corpus import (
    row_multiset,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_removal(texts, width):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    hashes = [
        np.array(
            [hash(text[pos : pos + width]) for pos in range(len(text) - width + 1)],
            np.int64,
        )
        for text in texts
    ]
    unique_hashes, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *hashes]), return_counts=True
    )
    for text, window_hashes in zip(texts, hashes):
        removed_mask = np.zeros(len(text), bool)
        for pos in np.flatnonzero(
            counts[np.searchsorted(unique_hashes, window_hashes)] > 1
        ):
            removed_mask[pos : pos + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_removal_matches_reference(docs, texts, width, **options):
    rows = sorted(
        repeats.remove_repeated_passages(docs, min_bytes=width, **options).collect()
    )
    assert [(list(map(tuple, row.removed)), row.kept) for row in rows] == list(
        reference_removal(texts, width)
    )


def test_repeated_passages_match_reference(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            docs, reference_removal([text for _, text in docs], 400)
        )
    )
    assert row_multiset(queries.repeated_passages(spark, any_corpus)) == expected


@pytest.mark.parametrize("width", [8, 21])
def test_removes_repeats_from_random_texts_with_small_alphabet(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("a\x00é", [6, 3, 1], k=rng.randrange(150)))
        for _ in range(120)
    ]
    assert_removal_matches_reference(
        with_conflicting_columns(documents(spark, texts)), texts, width, max_group=20
    )


def test_match_requires_full_window_within_one_document(spark):
    passage = generate_text("passage", 200)[:400]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[1:]})",
        passage[:250],
        passage[250:],
    ]
    rows = sorted(repeats.remove_repeated_passages(documents(spark, texts)).collect())
    assert [row.kept.decode() for row in rows] == ["<>", "[]", *texts[2:]]


def test_frequent_passage_is_split_into_bounded_groups(
    spark, like_a_cluster, monkeypatch
):
    footer = generate_text("footer", 70)
    max_group_sizes = []
    find_repeats = repeats._sorted_repeats
    texts = [
        f"{generate_text(i, 60)} {footer[: 300 + 2 * i]} {generate_text(-i, 60)}"
        for i in range(1, 150)
    ] + [footer] * 100

    def record_max_group_size(segments_df, width):
        max_group_sizes.append(
            max(
                (
                    row["count"]
                    for row in segments_df.groupBy("anchor").count().collect()
                ),
                default=0,
            )
        )
        return find_repeats(segments_df, width)

    monkeypatch.setattr(repeats, "_sorted_repeats", record_max_group_size)
    assert_removal_matches_reference(documents(spark, texts), texts, 400, max_group=8)
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 8


def test_segments_cover_every_window_once_across_blocks():
    texts = [
        generate_text(1, 9000),
        "short",
        generate_text(2, 50)[:400],
        generate_text(3, 5000),
    ]
    [(_, chunk)] = iter_text_chunks(pa.array(texts))
    _, starts, ends, anchor_positions, _ = repeats.split_anchor_segments(
        chunk, 400, 301
    )
    expected = [
        pos
        for offset, text in zip(chunk.bounds, texts)
        for pos in range(offset, offset + len(text.encode()) - 399)
    ]
    assert [
        pos for start, end in zip(starts, ends) for pos in range(start, end - 399)
    ] == expected
    assert (anchor_positions >= ends - 400).all() and (
        anchor_positions <= starts + 300
    ).all()


@pytest.mark.parametrize("block_rows", [3, 16, 10_000])
def test_columnwise_suffix_sort_matches_naive_sort(tmp_path, block_rows):
    rng = random.Random(1)
    alphabet = [b"aaaaaaaa", b"aaaaaaab", b"aaabaaaa", b"baaaaaaa"]
    strings = [rng.choices(alphabet, k=rng.randrange(9)) for _ in range(25)]
    offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
    symbols = np.frombuffer(b"".join(sum(strings, [])), ">u8").astype(np.uint64)
    suffix_array, preceding_symbols, lcp_array = sort_suffixes(
        symbols, offsets, LocalFileSystem(), str(tmp_path), block_rows
    )

    suffixes = sorted(
        (b"".join(string[pos:]), offset + pos, symbols[offset + pos - 1] if pos else 0)
        for offset, string in zip(offsets, strings)
        for pos in range(len(string))
    )
    assert list(zip(suffix_array, preceding_symbols)) == [
        suffix[1:] for suffix in suffixes
    ]
    assert list(lcp_array) == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]
    assert not list(tmp_path.iterdir())
