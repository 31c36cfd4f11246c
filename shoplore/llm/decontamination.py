"""Finding benchmark passages in training data with a positional inverted index, in built-in functions only.

The index stores a posting (term, document, position) for every word of the corpus, without a shuffle, and serves any
number of benchmarks. A phrase is searched from its rarest term: those postings, moved back by the term's offset, are
the only places where it can start. They are intersected with the moved postings of its second rarest term, which leaves
few, and then with those of all other terms. Postings of common words thus never meet each other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from shoplore.llm.frames import (
    Store,
    ascii_lower,
    broadcast_if_small,
    checkpoint_result,
    scratch_tables,
    unique_column_name,
    write_table,
)

# This many words of phrases take about 50 MB when they are broadcast.
MAX_BROADCAST_TERMS = 1_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The filter of candidate documents has at most this many words of 64 bits, however many candidates there are.
_BLOOM_FILTER_WORDS = 1 << 19

DOCUMENT_KEY = ["doc", "id_hash"]

_CANDIDATE_KEY = ["phrase", *DOCUMENT_KEY, "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """Stored `postings`: the hash of a `term`, the `DOCUMENT` columns of `document_name`, and a `position`."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index `docs` (`doc_id`, `text`) in a new Parquet folder, whose rows are the `postings`."""
        return cls(write_table(_build_postings(docs), path))

    def matches(
        self,
        phrases: DataFrame,
        *,
        slop: int = 0,
        max_broadcast: int = MAX_BROADCAST_TERMS,
    ) -> DataFrame:
        """Every occurrence (`phrase`, `DOCUMENT`, `start`, `length`, `exact`) of one of `phrases` (`phrase`, `terms`).

        With `slop`, each term may stand that many words from where the phrase's rarest term puts it. The phrases'
        words are counted, and broadcast if there are at most `max_broadcast`.
        """
        with scratch_tables(phrases.sparkSession) as store:
            words = phrases.selectExpr(
                "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
            )
            words = store(words.distinct())
            search = _PhraseSearch(
                self.postings, store, slop, words.count(), max_broadcast
            )
            ranked = store(search.by_rarity(words))
            starts = store(search.starts(ranked.filter("rarity = 1")))
            seconded = store(search.intersected(starts, ranked.filter("rarity = 2")))
            return checkpoint_result(
                search.intersected(seconded, ranked.filter("rarity > 2"))
            )


@dataclass(frozen=True)
class _PhraseSearch:
    """The steps of one search. Its candidates are places, with the phrase's `length` and `exact` so far."""

    postings: DataFrame
    store: Store
    slop: int
    word_count: int
    max_broadcast: int

    def by_rarity(self, words: DataFrame) -> DataFrame:
        frequencies = self._postings_of(words).groupBy("term").count()
        rarest_first = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = words.join(self._small(frequencies), "term", "left")
        return ranked.select(
            *words.columns, row_number().over(rarest_first).alias("rarity")
        )

    def starts(self, words: DataFrame) -> DataFrame:
        found = self.postings.join(self._small(words), "term").withColumn(
            "start", expr("position - offset")
        )
        return found.selectExpr(*_CANDIDATE_KEY, "length", "true AS exact").distinct()

    def intersected(self, candidates: DataFrame, words: DataFrame) -> DataFrame:
        """The candidates around which all `words` of their phrase stand."""
        shifted = candidates.join(
            self._small(words.select("phrase", "offset", "term")), "phrase"
        ).select("*", explode(sequence(lit(-self.slop), lit(self.slop))).alias("shift"))
        postings = _apply_bloom_filter(self._postings_of(words), candidates)
        present = shifted.withColumn("position", expr("start + offset + shift")).join(
            postings, [*DOCUMENT_KEY, "position", "term"], "left_semi"
        )
        counted = present.groupBy(_CANDIDATE_KEY).agg(
            size(collect_set("offset")).alias("near"),
            count_if(col("shift") == 0).alias("in_place"),
        )
        needed = self._small(words.groupBy("phrase").agg(count("*").alias("needed")))
        judged = candidates.join(counted, _CANDIDATE_KEY, "left").join(
            needed, "phrase", "left"
        )
        complete = judged.fillna(0, ["near", "in_place", "needed"]).filter(
            "near = needed"
        )
        return complete.select(
            *_CANDIDATE_KEY, "length", expr("exact AND in_place = needed AS exact")
        )

    def _postings_of(self, words: DataFrame) -> DataFrame:
        return self.postings.join(
            self._small(self.store(words.select("term").distinct())),
            "term",
            "left_semi",
        )

    def _small(self, rows: DataFrame) -> DataFrame:
        return broadcast_if_small(rows, self.word_count, self.max_broadcast)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Per row of `docs` (`doc_id`, `text`): `doc_id`, `n_words`, its `hit_positions` and their `items`.

    A window is `window_words` consecutive words of an item of `benchmark` (`item_id`, `text`), or all of a shorter
    item. A word is hit if it lies in an occurrence of a window. Words are runs of letters, digits and characters beyond
    ASCII, with A-Z in lower case.

    Texts of any length count whole; null and empty ones have no words and match nothing. Repeated rows and rows without
    an id are each judged alone. A repeated item is listed once, and one without an id hits but is not listed. No
    documents give no rows, no items give no hits, and other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = PositionalIndex(store(_build_postings(docs), shuffled=False))
        lengths = index.postings.groupBy(DOCUMENT_KEY).agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )
        found = checkpoint_result(
            lengths.join(
                _find_hits(index, benchmark, window_words, store), DOCUMENT_KEY, "left"
            )
        )
    return (
        docs.select("doc_id", *document_key_columns())
        .join(found, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            zeroifnull("n_words").alias("n_words"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_positions", "items")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `benchmark_overlap` finds no hit."""
    name = unique_column_name(docs, "doc")
    with scratch_tables(docs.sparkSession) as store:
        hits = _find_hits(
            PositionalIndex(store(_build_postings(docs), shuffled=False)),
            benchmark,
            window_words,
            store,
        )
        contaminated = checkpoint_result(hits.select(struct(DOCUMENT_KEY).alias(name)))
    return (
        docs.withColumn(name, struct(document_key_columns()))
        .join(contaminated, name, "left_anti")
        .drop(name)
    )


def document_key_columns() -> list[Column]:
    """What the index calls a row of (`doc_id`, `text`): the `DOCUMENT` columns, which are never null.

    `doc` tells apart texts that share an id. Its 64 bits collide among billions of rows, so `id_hash` goes with it,
    which differs for any two integer ids.
    """
    return [
        xxhash64("doc_id", "text").alias("doc"),
        xxhash64("doc_id").alias("id_hash"),
    ]


def tokenize(text: Column | str) -> Column:
    """The terms of a text in their order, as phrases need them."""
    return transform(_split_words(text), _hash_term)


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of each item: `item_id`, `terms`, and a `phrase` name that equal windows share."""
    items = benchmark.select("item_id", tokenize("text").alias("whole")).filter(
        "size(whole) > 0"
    )
    firsts = explode(
        sequence(lit(1), greatest(size("whole") - window_words + 1, lit(1)))
    )
    cut = items.withColumn("first", firsts).select(
        "item_id", F.slice("whole", "first", window_words).alias("terms")
    )
    return cut.distinct().withColumn("phrase", xxhash64("terms"))


def _find_hits(
    index: PositionalIndex, benchmark: DataFrame, window_words: int, store: Store
) -> DataFrame:
    phrases = store(build_benchmark_windows(benchmark, window_words))
    found = index.matches(phrases).join(phrases.select("phrase", "item_id"), "phrase")
    covered = array_distinct(
        flatten(collect_set(expr("sequence(start, start + length - 1)")))
    )
    items = array_sort(collect_set("item_id"))
    return found.groupBy(DOCUMENT_KEY).agg(
        array_sort(covered).alias("hit_positions"), items.alias("items")
    )


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


def _build_postings(docs: DataFrame) -> DataFrame:
    named = docs.select(*document_key_columns(), "text")
    words = named.select(
        *DOCUMENT_KEY, posexplode(_split_words("text")).alias("position", "word")
    )
    return words.select(
        _hash_term(col("word")).alias("term"), *DOCUMENT_KEY, "position"
    )


def _apply_bloom_filter(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Spare the shuffle most postings of documents without a candidate, by a Bloom filter of bounded size."""
    word = pmod(shiftright("doc", 6), lit(_BLOOM_FILTER_WORDS))
    bit = expr("shiftleft(1L, int(doc & 63))")
    bitmap = candidates.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    is_set = (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    return postings.join(broadcast(bitmap), is_set, "left_semi")
