"""Quality filtering using a few fixed heuristics and a decision list learned from labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from shoplore.llm.batches import (
    GOLDEN_RATIO_64,
    Texts,
    flag_run_starts,
    count_per_segment,
    hash_spans,
    hash_windows,
    make_text_udf,
)
from shoplore.llm.decision_lists import DecisionList, learn_decision_list
from shoplore.llm.examples import sample_labelled_texts
from shoplore.llm.frames import with_struct_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Characters that are common in markup, tables and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b".!?"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
    "n_sentence_ends",
)

# Features available to the learned rules in addition to `n_words`, as (name, numerator, denominator).
_RATIOS = (
    ("mean_word_length", "word_chars", "n_words"),
    ("symbols_per_word", "n_symbols", "n_words"),
    ("dup_line_share", "n_dup_lines", "n_lines"),
    ("repeat_word_share", "n_repeat_words", "n_words"),
    ("words_per_line", "n_words", "n_lines"),
    ("digit_share", "n_digits", "word_chars"),
    ("capital_share", "n_capitals", "word_chars"),
    ("sentence_ends_per_word", "n_sentence_ends", "n_words"),
)
FEATURES = ("n_words", *(name for name, _, _ in _RATIOS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts and ratios computed over the full `text`, and whether the fixed rules reject it (`base_failed`).

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by a trigram that occurs more than once. A
    text fails if it has fewer than `MIN_WORDS` words or more than `MAX_REPEATED_PERCENT` percent of them are repeated.
    """
    with_counts = with_struct_fields(
        docs,
        make_text_udf(
            _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        )("text"),
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, numerator, denominator in _RATIOS
    }
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return with_counts.withColumns({**ratios, "base_failed": base_failed})


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    min_precision: float = 0.8,
    min_cover: int = 3,
) -> DecisionList:
    """Learn rules to reject documents that pass the fixed rules but are labelled 0 in `labels` (`doc_id`, `quality`).

    The rules are fitted to the statistics of at most `max_examples` labelled documents, with duplicates counted once.
    Returns an empty decision list if there are no low-quality examples.
    """
    examples = with_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    )
    unique_examples = (
        examples.select("label", "base_failed", *FEATURES)
        .distinct()
        .withColumn("draw", xxhash64("*"))
    )
    sample = unique_examples.orderBy("draw").limit(max_examples).toArrow()
    base_passed = ~sample["base_failed"].to_numpy()
    features = {
        name: sample[name].to_numpy()[base_passed].astype(float) for name in FEATURES
    }
    is_low_quality = ~sample["label"].to_numpy()[base_passed]
    pruning_mask = sample["draw"].to_numpy()[base_passed] % 3 == 0
    return learn_decision_list(
        features,
        is_low_quality,
        pruning_mask,
        min_precision=min_precision,
        min_cover=min_cover,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, the first matching learned rule (`rejected_by`) and a `kept` flag to `docs` (`text`).

    A document is kept if no fixed or learned rule rejects it. Null and empty texts have all-zero counts and fail. Rows
    are evaluated independently, with no length limit. Empty input produces empty output, and existing columns with the
    same names are overwritten.
    """
    evaluated = with_statistics(docs).withColumn("rejected_by", rules.first_match())
    return evaluated.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def _compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    data, bounds = texts
    starts, ends, word_bounds = texts.words()
    line_counts, duplicate_line_counts = _count_lines(texts, starts)

    def count_characters(characters: bytes) -> np.ndarray:
        return count_per_segment(
            np.logical_or.reduce([data == character for character in characters]),
            bounds,
        )

    word_bytes = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[word_bounds])
    return {
        "n_words": np.diff(word_bounds),
        "word_chars": word_bytes - count_per_segment(data & 0xC0 == 0x80, bounds),
        "n_symbols": count_characters(_SYMBOLS),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": _count_repeated_words(
            hash_spans(data, starts, ends), word_bounds
        ),
        "n_lines": line_counts,
        "n_digits": count_per_segment(data - np.uint8(48) < 10, bounds),
        "n_capitals": count_per_segment(data - np.uint8(65) < 26, bounds),
        "n_sentence_ends": count_characters(_SENTENCE_ENDS),
    }


def _count_lines(
    texts: Texts, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(word_starts, ends) > np.searchsorted(
        word_starts, starts
    )
    hashes = hash_spans(texts.data, starts[has_words], ends[has_words])
    text_idx = np.searchsorted(texts.bounds, starts[has_words], "right") - 1
    is_duplicate = ~flag_run_starts(text_idx, hashes[np.lexsort((hashes, text_idx))])
    return tuple(
        np.bincount(idx, minlength=len(texts.bounds) - 1)
        for idx in (text_idx, text_idx[is_duplicate])
    )


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text_ends = np.repeat(bounds[1:], np.diff(bounds))
    remaining_words = text_ends - np.arange(len(hashes))
    trigram_starts = np.flatnonzero(remaining_words >= 3)
    trigram_hashes = (
        hash_windows(hashes, remaining_words, 3)
        + text_ends.view(np.uint64) * GOLDEN_RATIO_64
    )[trigram_starts]
    order = np.argsort(trigram_hashes)
    duplicate_idx = np.flatnonzero(~flag_run_starts(trigram_hashes[order]))
    repeated_starts = trigram_starts[
        order[np.concatenate([duplicate_idx - 1, duplicate_idx])]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return count_per_segment(is_repeated, bounds)
