"""Language identification for monolingual and multilingual documents.

Each language is modelled as a distribution over byte n-grams. A document is a sequence of short phrases, each drawn from
one language according to per-document mixture weights. The weights are estimated by expectation-maximisation, and a
language is added to a document only if it improves the likelihood by more than a penalty (based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplore.llm.batches import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    lengths_to_offsets,
    expand_runs,
    sliding_uint64,
    iter_text_chunks,
    make_text_udf,
)
from shoplore.llm.frames import with_struct_fields
from shoplore.operators.kernels import to_list_array

UNDETERMINED = "und"

# A model stores one value per language and hash bucket, so this many languages take 134 MB.
MAX_LANGUAGES = 256

_HASH_BUCKET_BITS = 17
_GRAM_BYTES = 4
_PHRASE_WORDS = 4
_UNSEEN_SHARE = 0.02
_EM_STEPS = 8

# Overlapping n-grams count the same bytes several times, so down-weight each one accordingly.
_GRAM_WEIGHT = 1 / _GRAM_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the n-gram hash buckets for each of `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, *, penalty: float = 4.0) -> DataFrame:
        """Add the detected `languages`, the dominant language (`lang_pred`) and its share (`score`) to `docs` (`text`).

        `languages` lists (`lang`, `share`) sorted by language name, which also breaks ties. Each additional language
        must improve the log likelihood by more than `penalty` times log(1 + phrase count). Texts are never truncated.
        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Rows
        are scored independently, empty input yields no rows, and existing columns with these names are replaced.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict_batch(texts: Texts) -> dict:
            shares = np.zeros((len(texts.bounds) - 1, len(labels)))
            if len(broadcast_log_probs.value):
                log_likelihoods, phrase_counts = _phrase_likelihoods(
                    texts, broadcast_log_probs.value
                )
                shares[phrase_counts > 0, :-1] = infer_mixtures(
                    log_likelihoods, phrase_counts[phrase_counts > 0], penalty
                ).T
                shares[~_has_letter(texts)] = 0
            row_ids, lang_ids = np.nonzero(shares)
            lang_shares = pa.StructArray.from_arrays(
                [labels.take(lang_ids), shares[row_ids, lang_ids]], ["lang", "share"]
            )
            return {
                "lang_pred": labels.take(
                    np.where(shares.any(axis=1), shares.argmax(axis=1), len(labels) - 1)
                ),
                "score": shares.max(axis=1),
                "languages": to_list_array(
                    lang_shares, np.count_nonzero(shares, axis=1)
                ),
            }

        schema = "lang_pred string, score double, languages array<struct<lang string, share double>>"
        return with_struct_fields(docs, make_text_udf(predict_batch, schema)("text"))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of `docs` (`text`, `lang`), skipping rows where either is null. Duplicates are kept."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                counts = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
                for _, texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts += np.bincount(
                        _hash_ngrams(_pad_letters(texts).data), minlength=len(counts)
                    )
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(buckets)),
                        "cell": buckets,
                        "n": counts[buckets],
                    }
                )

    labelled = docs.select("lang", "text").dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    counts_df = (
        labelled.mapInArrow(count_ngrams, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
    )
    counts_table = counts_df.toArrow()
    counts = np.zeros((len(languages), 1 << _HASH_BUCKET_BITS), np.float32)
    lang_ids = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_ids, counts_table["cell"].to_numpy()] = counts_table["n"].to_numpy()

    # Runs of digits, punctuation and whitespace carry no language signal.
    counts[:, _hash_ngrams(np.full(_GRAM_BYTES, 32, np.uint8))[0]] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages,
        np.log((1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / counts.shape[1]),
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, phrase_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each document's language shares from per-language phrase log likelihoods and its phrase count.

    Uses greedy forward selection: start with the most likely language, then try the others in order of their share in
    the full mixture, stopping at the first whose log likelihood gain does not exceed the penalty.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -40), dtype=np.float64
    )
    doc_indices = np.arange(len(phrase_counts))
    full_mixture, _ = _fit_mixture_weights(
        likelihoods,
        phrase_counts,
        np.ones((len(likelihoods), len(phrase_counts)), bool),
    )
    shares = np.zeros_like(full_mixture)
    best_scores = np.full(len(phrase_counts), -np.inf)
    selected = np.zeros(full_mixture.shape, bool)
    active = np.ones(len(phrase_counts), bool)
    for candidates in np.argsort(-full_mixture, axis=0, kind="stable"):
        selected[candidates, doc_indices] = True
        fitted_shares, scores = _fit_mixture_weights(
            likelihoods[:, np.repeat(active, phrase_counts)],
            phrase_counts[active],
            selected[:, active],
        )
        improved = scores > best_scores[active] + penalty * np.log1p(
            phrase_counts[active]
        )
        active[active] = improved
        shares[:, active], best_scores[active] = (
            fitted_shares[:, improved],
            scores[improved],
        )
        if not active.any():
            break
    return shares


def _fit_mixture_weights(
    likelihoods: np.ndarray, phrase_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation over each document's `allowed` languages. Return the shares and log likelihoods."""
    starts = lengths_to_offsets(phrase_counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS if allowed.sum() > len(phrase_counts) else 0):
        posteriors = likelihoods * np.repeat(shares, phrase_counts, axis=1)
        posteriors /= posteriors.sum(axis=0)
        shares = np.add.reduceat(posteriors, starts, axis=1) / phrase_counts
    return shares, np.add.reduceat(
        np.log((likelihoods * np.repeat(shares, phrase_counts, axis=1)).sum(axis=0)),
        starts,
    )


def _pad_letters(texts: Texts) -> Texts:
    """Return each text's letters, padded with spaces so that no n-gram spans two texts."""
    padding = _GRAM_BYTES - 1
    data = np.insert(texts.letters().data, np.repeat(texts.bounds, padding), 32)
    return Texts(data, texts.bounds + padding * np.arange(len(texts.bounds)))


def _hash_ngrams(letters: np.ndarray) -> np.ndarray:
    ngrams = sliding_uint64(letters) & LOW_BYTE_MASKS[_GRAM_BYTES]
    ngrams *= GOLDEN_RATIO_64
    ngrams >>= 64 - _HASH_BUCKET_BITS
    return ngrams.view(np.int64)


def _phrase_likelihoods(
    texts: Texts, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood of each phrase under each language, and the phrase count of each text."""
    letters = _pad_letters(texts)
    starts, ends, bounds = letters.words()
    phrase_counts = -(-np.diff(bounds) // _PHRASE_WORDS)
    text_indices, phrase_indices = expand_runs(phrase_counts)
    first_words = bounds[text_indices] + phrase_indices * _PHRASE_WORDS
    last_words = np.minimum(first_words + _PHRASE_WORDS, bounds[text_indices + 1]) - 1
    phrase_bounds = np.column_stack([starts[first_words] - 1, ends[last_words]]).ravel()
    buckets = _hash_ngrams(letters.data)
    return (
        np.stack(
            [
                np.add.reduceat(row.take(buckets), phrase_bounds)[::2]
                for row in log_probs
            ]
        )
        * _GRAM_WEIGHT,
        phrase_counts,
    )


def _has_letter(texts: Texts) -> np.ndarray:
    buffers = [None, pa.py_buffer(texts.bounds), pa.py_buffer(texts.data)]
    strings = pa.Array.from_buffers(pa.large_string(), len(texts.bounds) - 1, buffers)
    return pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)
