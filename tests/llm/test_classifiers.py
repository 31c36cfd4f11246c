"""Test the language, quality and toxicity models on held-out data and against reference implementations."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from shoplore.llm import kneser_ney, quality, queries
from shoplore.llm.batches import iter_text_chunks
from shoplore.llm.decision_lists import DecisionList, learn_decision_list
from shoplore.llm.examples import held_out, sample_labelled_texts
from shoplore.llm.languages import train_language_model
from shoplore.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
    write_tables,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_every_document_gets_a_known_or_undetermined_language(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents", "doc_id", "text", "lang")
    rows = queries.document_languages(spark, any_corpus).collect()
    expected = Counter(
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    )
    assert (
        Counter((row.doc_id, row.held_out, row.lang_pred == "und") for row in rows)
        == expected
    )
    assert all(
        0 <= row.score <= 1
        and row.lang_pred in {"und", *(doc[2] for doc in docs)} - {None}
        for row in rows
    )


def test_language_accuracy_on_held_out_documents(spark, large_corpus):
    true_languages = dict(read_table_rows(large_corpus, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, large_corpus).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_languages[row.doc_id] for row in rows]) > 0.97


def test_identifies_language_proportions_in_multilingual_documents(spark):
    model = train_language_model(
        with_conflicting_columns(
            documents(
                spark,
                [generate_text(0, 2000, lang) for lang in SYLLABLES],
                lang=list(SYLLABLES),
            )
        )
    )
    mixtures = [
        {"north": 300},
        {"north": 210, "south": 90},
        {"east": 150, "north": 60, "south": 90},
        {"south": 2},
    ]
    texts = [
        " ".join(generate_text(1, n_words, lang) for lang, n_words in mixture.items())
        for mixture in mixtures
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    for mixture, row in zip(mixtures, sorted(model.identify(docs).collect())):
        proportions = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.result) == (max(mixture, key=mixture.get), "mine")
    assert {
        len(row.languages) for row in model.identify(docs, penalty=1e6).collect()
    } == {1}


def test_models_trained_on_empty_data_return_default_predictions(spark, empty_corpus):
    empty_docs, labels = (
        queries.read_table(spark, empty_corpus, name)
        for name in ("documents", "labels")
    )
    docs = with_conflicting_columns(documents(spark, [generate_text(0, 80), None]))
    assert row_multiset(
        train_language_model(empty_docs).identify(docs).select("lang_pred", "score")
    ) == {("und", 0.0): 2}
    assert row_multiset(
        train_toxicity_model(docs, labels)
        .score(docs)
        .select("score", "predicted", "label")
    ) == {(0.5, 0, "mine"): 2}
    verdicts_df = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, labels)
    )
    assert sorted(row_multiset(verdicts_df.select("n_words", "kept", "label"))) == [
        (0, False, "mine"),
        (80, True, "mine"),
    ]


@pytest.mark.parametrize("query", [queries.document_languages, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_corpus, tmp_path, query
):
    docs = [
        (*row[:2], "xx", "other", 0) if is_held_out(row[0]) else row
        for row in read_table_rows(sample_corpus, "documents")
    ]
    labels = [
        (doc_id, quality_label, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, quality_label, toxic in read_table_rows(sample_corpus, "labels")
    ]
    relabelled_corpus = write_tables(tmp_path, documents=docs[::-1], labels=labels)
    expected, actual = (
        sorted(query(spark, corpus_dir).collect())
        for corpus_dir in (sample_corpus, relabelled_corpus)
    )
    assert [pytest.approx(tuple(row)) for row in expected] == actual


def test_sampling_respects_limit_and_deduplicates_labels(spark):
    labels = spark.createDataFrame(
        [(i % 50, int(i == 7)) for i in range(100)], "doc_id long, toxic int"
    )
    docs = documents(spark, [str(i) for i in range(60)])
    assert sample_labelled_texts(docs, labels, "toxic", 10).count() == 10
    assert row_multiset(sample_labelled_texts(docs, labels, "toxic", 99)) == {
        (str(i), i == 7): 1 for i in range(50)
    }


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_statistics_match_reference(spark, any_corpus):
    rows = queries.quality_verdicts(spark, any_corpus).collect()
    docs = read_table_rows(any_corpus, "documents", "doc_id", "text")
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in docs
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_learned_rules_reject_low_quality_documents_that_pass_base_rules(
    spark, large_corpus
):
    docs, labels = (
        queries.read_table(spark, large_corpus, name)
        for name in ("documents", "labels")
    )
    verdicts_df = quality.apply_quality_rules(
        docs.filter(held_out()),
        quality.learn_quality_rules(docs, labels.filter(~held_out())),
    )
    pass_rates_df = (
        verdicts_df.join(labels, "doc_id")
        .groupBy("quality", "base_failed")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = {
        row.quality: row[2] for row in pass_rates_df.collect() if not row.base_failed
    }
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3


def test_decision_list_recovers_threshold_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abc"}
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.5)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.03)
    model = learn_decision_list(
        features,
        noisy_labels,
        np.arange(4000) % 3 == 0,
        min_precision=0.8,
        min_cover=10,
    )
    assert len(model.rules) == 2 and sum(map(len, model.rules)) <= 5
    features_df = spark.createDataFrame(pa.table(features))
    matches = features_df.select(
        model.first_match().isNotNull(), DecisionList([]).first_match()
    ).toArrow()
    assert (matches[0].to_numpy() == true_labels).mean() > 0.99 and matches[
        1
    ].null_count == 4000


def test_every_document_gets_a_toxicity_score(spark, any_corpus):
    rows = queries.toxicity_scores(spark, any_corpus).collect()
    expected = Counter(
        (doc_id, is_held_out(doc_id))
        for (doc_id,) in read_table_rows(any_corpus, "documents", "doc_id")
    )
    assert Counter(row[:2] for row in rows) == expected
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_corpus):
    scores_df = queries.toxicity_scores(spark, large_corpus).filter("held_out")
    confusion_matrix = row_multiset(
        scores_df.join(
            queries.read_table(spark, large_corpus, "labels"), "doc_id"
        ).select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 15 * confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("max_ngrams", [500_000, 400])
def test_toxicity_models_are_normalized_and_generalize_to_unseen_word_forms(
    spark, max_ngrams
):
    # "grub..." is a placeholder for toxic words that share a stem.
    texts = [
        generate_text(i, 100) + (f" grub{'aeiou'[i % 5]} Grubs!" if i < 20 else "")
        for i in range(150)
    ]
    docs = documents(spark, texts, toxic=[int(i < 20) for i in range(150)])
    model = train_toxicity_model(docs, docs, max_ngrams=max_ngrams)
    for context in (b" ", b" gru", b" sk", b"undskol", b" qq"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
        )
        shared_log_probs = model.shared.log_probabilities(ngrams)
        for log_probs in (
            shared_log_probs,
            model.toxic.over(ngrams, shared_log_probs),
            model.ordinary.over(ngrams, shared_log_probs),
        ):
            assert np.exp(log_probs).sum() == pytest.approx(1)
    unseen_docs = with_conflicting_columns(
        documents(
            spark,
            [
                generate_text("new", 100),
                f"{generate_text('new', 100)} GRUBBY grubling",
                None,
            ],
        )
    )
    assert row_multiset(model.drop_toxic(unseen_docs)) == row_multiset(
        unseen_docs.filter("doc_id != 1")
    )


def test_backoff_uses_continuation_counts():
    [(_, chunk)] = iter_text_chunks(pa.array(["ax " * 50 + "by cy dy"]))
    ngrams, occurrences, _ = kneser_ney.extract_ngrams(chunk)
    model = kneser_ney.fit_shared(ngrams, np.bincount(occurrences))
    single_context_log_prob, multi_context_log_prob = model.log_probabilities(
        np.array([int.from_bytes(b" qx"), int.from_bytes(b" qy")], np.uint64)
    )
    assert multi_context_log_prob > single_context_log_prob
