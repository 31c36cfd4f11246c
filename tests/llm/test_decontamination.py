"""Test phrase and proximity matching against a brute-force scan."""

import random

import pytest
from pyspark.sql.functions import col

from shoplore.llm import decontamination, queries
from shoplore.llm.decontamination import (
    DOCUMENT_KEY,
    PositionalIndex,
    document_key_columns,
    tokenize,
)
from shoplore.llm.definitions import BENCHMARK_OVERLAP_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    row_multiset,
    documents,
    with_conflicting_columns,
)


def test_benchmark_overlap_matches_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.benchmark_overlap(spark, any_corpus), BENCHMARK_OVERLAP_SQL, any_corpus
    )


def reference_matches(texts, phrases, slop):
    frequencies = {
        word: sum(text.count(word) for text in texts)
        for phrase in phrases
        for word in phrase
    }
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: frequencies[phrase[offset]]
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(text)
                if word == phrase[rarest_offset]
            ):
                word_positions = enumerate(phrase, start)
                if all(
                    word in text[max(pos - slop, 0) : max(pos + slop + 1, 0)]
                    for pos, word in word_positions
                ):
                    yield phrase_id, doc_id, start, start >= 0 and text[
                        start : start + len(phrase)
                    ] == phrase


@pytest.mark.parametrize(("slop", "max_broadcast"), [(0, 0), (2, 1000)])
def test_persisted_index_supports_phrase_and_proximity_queries(
    spark, like_a_cluster, tmp_path, slop, max_broadcast
):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(60))
        for _ in range(40)
    ]
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 5)) for _ in range(25)]
    docs = documents(spark, [" ".join(text) for text in texts])
    PositionalIndex.build(docs.union(docs), str(tmp_path / "index"))
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    phrases_df = documents(spark, [", ".join(phrase).upper() for phrase in phrases])
    phrases_df = phrases_df.select(
        col("doc_id").alias("phrase"), tokenize("text").alias("terms")
    )
    matches_df = index.matches(phrases_df, slop=slop, max_broadcast=max_broadcast)
    matches_df = matches_df.join(
        docs.select("doc_id", *document_key_columns()), DOCUMENT_KEY
    )
    expected = dict.fromkeys(reference_matches(texts, phrases, slop), 1)
    assert (
        len(expected) > 200
        and row_multiset(matches_df.select("phrase", "doc_id", "start", "exact"))
        == expected
    )


def test_hash_collision_does_not_merge_documents(spark):
    # This ID was chosen so that both rows have the same hash.
    colliding_id = -7966958579506416914
    docs = spark.createDataFrame(
        [(1, "one plus one"), (colliding_id, "harmless one")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame(
        [(7, "one plus one")], "item_id long, text string"
    )
    assert docs.select(document_key_columns()).select("doc").distinct().count() == 1
    overlap_df = decontamination.benchmark_overlap(docs, benchmark)
    assert sorted(overlap_df.collect()) == sorted(
        [(1, 3, [0, 1, 2], [7]), (colliding_id, 2, [], [])]
    )
    assert decontamination.drop_contaminated(docs, benchmark).collect() == [
        (colliding_id, "harmless one")
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["so: What is two plus two?", "what is two plus three", None])
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(
            [(1, "what is two plus two")], "item_id long, text string"
        )
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and row_multiset(clean_df) == row_multiset(
        docs.filter("doc_id > 0")
    )
    assert min(decontamination.benchmark_overlap(docs, benchmark).collect()) == (
        0,
        6,
        [1, 2, 3, 4, 5],
        [1],
    )
