"""Kneser-Ney language models over byte n-grams within words.

An n-gram is a byte plus up to seven preceding bytes, going back at most to the space before its word. It is packed into
one integer with the last byte least significant. No byte is zero, so longer n-grams are larger integers, and shifting
right by one byte gives the context.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoplore.llm.batches import LOW_BYTE_MASKS, Texts, lengths_to_offsets

ORDER = 8
DISCOUNT = 0.75

_LOG_UNIFORM = -np.log(256)


class Table(NamedTuple):
    """Lookup table from integer keys, sorted ascending, to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which `keys` are present, and their values (0 for missing keys)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, np.where(found, self.values[indices], 0.0)


class BackoffModel(NamedTuple):
    """Log probabilities of the `listed` n-grams, plus per-context log backoff `weights` for all other n-grams."""

    listed: Table
    weights: Table

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Score `ngrams` with a complete model, backing off by dropping the first byte of unlisted n-grams."""
        log_probs = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            found, values = self.listed.get(ngrams)
            log_probs[pending] += values
            pending, ngrams = pending[~found], ngrams[~found]
            log_probs[pending] += self.weights.get(ngrams >> 8)[1] + np.where(
                ngrams < 256, _LOG_UNIFORM, 0
            )
            pending = pending[ngrams >= 256]
            ngrams = _shorten_ngrams(ngrams[ngrams >= 256])
        return log_probs

    def over(self, ngrams: np.ndarray, shared_log_probs: np.ndarray) -> np.ndarray:
        """Score `ngrams` with a class model, backing off to `shared_log_probs` for unlisted n-grams."""
        found, values = self.listed.get(ngrams)
        return np.where(
            found, values, shared_log_probs + self.weights.get(ngrams >> 8)[1]
        )


def extract_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each byte, and the byte count of each text.

    Only word bytes and one trailing space per word are included. Case, digits and punctuation are ignored.
    """
    letters = texts.letters()
    starts, ends, word_bounds = letters.words()
    sizes = ends - starts + 1
    offsets = lengths_to_offsets(sizes)
    pos_in_word = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint8), letters.data])
    ngrams = np.ndarray(len(letters.data), ">u8", padded, strides=1).astype(np.uint64)[
        np.repeat(starts, sizes) + pos_in_word
    ]
    ngrams &= LOW_BYTE_MASKS.take(pos_in_word + 2, mode="clip")
    encoded = pa.array(ngrams).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        np.diff(offsets[word_bounds]),
    )


def fit_shared(ngrams: np.ndarray, counts: np.ndarray) -> BackoffModel:
    """Fit an interpolated Kneser-Ney model. Lower orders use continuation counts: one per distinct preceding byte."""
    levels, level_ngrams = [], ngrams[:0]
    for order in range(ORDER, 0, -1):
        order_mask = (ngrams > LOW_BYTE_MASKS[order - 1]) & (
            ngrams <= LOW_BYTE_MASKS[order]
        )
        level_ngrams, inverse = np.unique(
            np.concatenate([ngrams[order_mask], _shorten_ngrams(level_ngrams)]),
            return_inverse=True,
        )
        levels.append(
            (
                level_ngrams,
                np.bincount(
                    inverse,
                    np.concatenate(
                        [counts[order_mask], np.ones(len(inverse) - order_mask.sum())]
                    ),
                ),
            )
        )

    prob_tables, backoff_tables = [], []
    for keys, level_counts in reversed(levels):
        contexts, context_ids = np.unique(keys >> 8, return_inverse=True)
        totals = np.bincount(context_ids, level_counts)
        backoff = DISCOUNT * np.bincount(context_ids) / totals
        lower_probs = np.exp(
            prob_tables[-1].get(_shorten_ngrams(keys))[1]
            if prob_tables
            else _LOG_UNIFORM
        )
        prob_tables.append(
            Table(
                keys,
                np.log(
                    (level_counts - DISCOUNT) / totals[context_ids]
                    + backoff[context_ids] * lower_probs
                ),
            )
        )
        backoff_tables.append(Table(contexts, np.log(backoff)))
    return BackoffModel(_concat_tables(prob_tables), _concat_tables(backoff_tables))


def fit_class(
    ngrams: np.ndarray,
    counts: np.ndarray,
    class_mask: np.ndarray,
    shared_model: BackoffModel,
) -> BackoffModel:
    """Fit a class model from discounted `counts` for the n-grams in `class_mask`, backing off to `shared_model`.

    `ngrams` must be sorted ascending.
    """
    shares_context = np.isin(ngrams >> 8, ngrams[class_mask] >> 8)
    ngrams, counts, class_mask = (
        ngrams[shares_context],
        counts[shares_context],
        class_mask[shares_context],
    )
    contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
    totals = np.bincount(context_ids, counts)[context_ids]
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)
    shared_probs = np.exp(shared_model.log_probabilities(ngrams))
    class_probs = (
        discounted
        + (1 - np.bincount(context_ids, discounted))[context_ids] * shared_probs
    )
    backoff_mass, shared_backoff_mass = (
        np.maximum(1 - np.bincount(context_ids, probs * class_mask), 1e-12)
        for probs in (class_probs, shared_probs)
    )
    return BackoffModel(
        Table(ngrams[class_mask], np.log(class_probs[class_mask])),
        Table(contexts, np.log(backoff_mass / shared_backoff_mass)),
    )


def _shorten_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & LOW_BYTE_MASKS[np.searchsorted(LOW_BYTE_MASKS, ngrams) - 1]


def _concat_tables(tables: list[Table]) -> Table:
    return Table(*map(np.concatenate, zip(*tables)))
