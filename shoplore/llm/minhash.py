"""Word shingles, MinHash signatures and parity sketches for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shoplore.llm.batches import (
    GOLDEN_RATIO_64,
    Texts,
    lengths_to_offsets,
    flag_run_starts,
    count_per_segment,
    hash_spans,
    hash_windows,
    mix64,
)

PARITY_BITS = 4096


class ShingleSets(NamedTuple):
    """One set of 64-bit shingle hashes per text. Set i is `hashes[bounds[i]:bounds[i + 1]]`, sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]


def shingle_sets(texts: Texts, width: int) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles, with A-Z lowercased. Fewer than `width` words form one shingle."""
    starts, ends, bounds = texts.words()
    word_counts = np.diff(bounds)
    remaining_words = np.repeat(bounds[1:], word_counts) - np.arange(len(starts))
    is_shingle = remaining_words >= width
    is_shingle[bounds[:-1][word_counts > 0]] = True
    hashes = hash_windows(
        hash_spans(texts.lowered().data, starts, ends), remaining_words, width
    )
    shingles = ShingleSets(
        hashes[is_shingle],
        lengths_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0)),
    )
    for text_hashes in shingles.each():
        text_hashes.sort()
    is_distinct = flag_run_starts(shingles.hashes)
    is_distinct[shingles.bounds[:-1][word_counts > 0]] = True
    return ShingleSets(
        shingles.hashes[is_distinct],
        lengths_to_offsets(count_per_segment(is_distinct, shingles.bounds)),
    )


def probe_orders(num_bins: int) -> np.ndarray:
    """Return each bin's pseudorandom probe sequence over all bins, used for densification."""
    return np.argsort(
        mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(num_bins, num_bins),
        axis=1,
    )


def compute_signatures(shingles: ShingleSets, probes: np.ndarray) -> np.ndarray:
    """Compute one-permutation MinHash signatures: the minimum hash per bin of the hash range, or zeros for an empty set.

    An empty bin copies the first non-empty bin in its `probes` sequence, which keeps the probability that two sets
    agree in a bin equal to their Jaccard similarity (Shrivastava, "Optimal densification for fast and accurate minwise
    hashing", 2017).
    """
    num_bins, sizes = len(probes), shingles.sizes
    hash_bins = ((shingles.hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
    slots = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + hash_bins
    min_indices = np.flatnonzero(flag_run_starts(slots))
    signatures = np.zeros(len(sizes) * num_bins, np.uint64)
    is_filled = np.repeat(sizes == 0, num_bins)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        shingles.hashes[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled)
    probe_offset = 0
    while len(empty_slots):
        empty_bins = empty_slots % num_bins
        num_probes = min(probe_offset + 1, 16)
        probed_slots = (empty_slots - empty_bins)[:, None] + probes[
            empty_bins, probe_offset : probe_offset + num_probes
        ]
        source_slots = probed_slots[
            np.arange(len(empty_slots)), is_filled[probed_slots].argmax(axis=1)
        ]
        signatures[empty_slots] = signatures[source_slots]
        empty_slots = empty_slots[~is_filled[source_slots]]
        probe_offset = probe_offset + num_probes
    return signatures.reshape(len(sizes), num_bins)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute LSH buckets by hashing each signature band together with its band index."""
    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + values)
    return buckets.view(np.int64)


def compute_parity_sketches(shingles: ShingleSets) -> np.ndarray:
    """Compute a bitmap for each set, with one bit per hash bucket that is 1 if the bucket's count is odd.

    Shared hashes cancel out, so the Hamming distance between two sketches is a lower bound on the size of the sets'
    symmetric difference.
    """
    sizes = shingles.sizes
    buckets = (shingles.hashes % np.uint64(PARITY_BITS)).view(np.int64)
    bit_indices = np.repeat(np.arange(len(sizes)) * PARITY_BITS, sizes) + buckets
    sketches = np.zeros(len(sizes) * PARITY_BITS // 64, np.uint64)
    np.bitwise_xor.at(
        sketches, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).view(np.uint64)
    )
    return sketches.reshape(len(sizes), -1)
