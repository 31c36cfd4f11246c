"""Test end to end that the pipeline removes injected bad records and retains the rest."""

from collections import Counter

import pytest

import corpus_pipeline
from shoplore.llm.queries import read_table
from shoplore.runtime import materialize
from tests.llm.corpus import (
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.llm.test_sharding import assert_exact_shards


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # "grub" is a placeholder for a toxic word.
    question, texts = generate_text("question", 20), {
        doc_id: generate_text(doc_id, 200) for doc_id in range(200)
    }
    texts |= {
        doc_id: f"Grub {generate_text(doc_id, 100)} grub, grubs"
        for doc_id in range(200, 240)
    }
    texts |= {
        300: texts[5],
        301: f"{texts[6]} and more",
        302: f"{generate_text('leak', 99)} {question}",
    }
    docs = [
        (doc_id, text, "north", "abc"[doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(100, 230)]
    corpus_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, question)]
    )

    df = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, with_conflicting_columns(df), corpus_dir))
        results[name] = df.collect()
        assert df.columns == corpus_pipeline.COLUMNS + (
            ["shard", "slot"] if name == "sharding" else []
        )
    for name, extra_ids in {
        "toxicity": [300, 301, 302],
        "near_duplicates": [302],
        "decontamination": [],
    }.items():
        assert sorted(results[name]) == [
            doc for doc in docs if doc[0] < 200 or doc[0] in extra_ids
        ]
    word_counts = Counter(
        row.source for row in results["mixing"] for _ in split_words(row.text)
    )
    assert word_counts == {"a": 6667, "b": 13333, "c": 20000}
    assert sorted(row[:5] for row in results["sharding"]) == sorted(results["mixing"])
    assert_exact_shards([(row.shard, row.slot) for row in results["sharding"]], 40)


def test_texts_without_words_are_retained_when_most_examples_are_toxic(spark, tmp_path):
    # "grub" is a placeholder for a toxic word.
    texts = [
        None,
        "",
        "12 34 !?",
        generate_text("calm", 50),
        *(f"grub {generate_text(i, 50)} grubs" for i in range(30)),
    ]
    docs = [(doc_id, text, "north", "web", 0) for doc_id, text in enumerate(texts)]
    corpus_dir = write_tables(
        tmp_path,
        documents=docs,
        labels=[(doc_id, 1, int(doc_id > 3)) for doc_id in range(3, len(texts))],
    )
    filtered_df = corpus_pipeline.without_toxic(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert {0, 1, 2} <= {row.doc_id for row in filtered_df.collect()} <= {0, 1, 2, 3}


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, request, corpus):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(corpus)).collect()
    assert bool(rows) == (corpus == "odd_corpus") and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert_exact_shards([(row.shard, row.slot) for row in rows], 40)
