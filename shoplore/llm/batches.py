"""Vectorized operations on Arrow batches: text buffers, tokenization, hashing and grouping of sorted rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for a text chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


class Texts(NamedTuple):
    """A UTF-8 buffer of newline-terminated texts. Text i is `data[bounds[i]:bounds[i + 1] - 1]`."""

    data: np.ndarray
    bounds: np.ndarray

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return self._replace(
            data=self.data + (self.data - np.uint8(65) < 26) * np.uint8(32)
        )

    def letters(self) -> "Texts":
        """Return the texts with ASCII letters lowercased and all other ASCII characters replaced by spaces."""
        return self._replace(
            data=np.frombuffer(self.data.tobytes().translate(_LETTERS_ONLY), np.uint8)
        )

    def blanks(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize on whitespace. Return word start and end offsets, and each text's offsets into those arrays."""
        boundaries = np.flatnonzero(np.diff(self.blanks(), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return starts, ends, np.searchsorted(starts, self.bounds)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a text column at row boundaries into chunks of about `chunk_bytes`. Nulls are treated as empty strings."""
    offsets = lengths_to_offsets(
        pc.fill_null(pc.binary_length(column), 0).to_numpy() + 1
    )
    for rows in iter_chunk_slices(offsets, chunk_bytes):
        chunk_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        terminated = pc.binary_join_element_wise(
            column[rows].cast(pa.binary()), b"", b"\n", null_handling="replace"
        )
        yield rows, Texts(
            np.frombuffer(terminated.buffers()[2], np.uint8, chunk_offsets[-1]),
            chunk_offsets,
        )


def make_text_udf(
    kernel: Callable[[Texts], Mapping[str, Any]], schema_ddl: str
) -> Callable[[str], Column]:
    """Build an Arrow UDF that maps texts to `schema_ddl` structs. `kernel` returns one value per text and field."""
    schema = StructType.fromDDL(schema_ddl)
    dtype = to_arrow_type(schema)

    def apply(column: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(kernel(texts), pa.schema(dtype)).to_struct_array()
            for _, texts in iter_text_chunks(column)
        ]
        return pa.chunked_array(results, dtype).combine_chunks()

    return arrow_udf(apply, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer `key` into tables of about `target_rows` rows without splitting a key."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_tables(
            [*([] if buffer is None else [buffer]), pa.table(batch)]
        )
        key_starts = np.flatnonzero(flag_run_starts(buffer[key].to_numpy()))
        offset = 0
        while (index := np.searchsorted(key_starts, offset + target_rows)) < len(
            key_starts
        ):
            yield buffer[offset : key_starts[index]].combine_chunks()
            offset = key_starts[index]
        buffer = buffer[offset:]
    if buffer is not None and buffer.num_rows:
        yield buffer.combine_chunks()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive runs into slices of about `chunk_size` elements. Longer runs are not split."""
    chunk_starts = np.flatnonzero(flag_run_starts(offsets[:-1] // chunk_size))
    return (
        slice(int(start), int(stop))
        for start, stop in pairwise([*chunk_starts, len(offsets) - 1])
    )


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        run_ids, positions = expand_runs(counts)
        span_ids = long_spans[run_ids]
        offsets = 8 * (positions + 1)
        partials = mix64(
            blocks[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(partials + offsets.view(np.uint64)), lengths_to_offsets(counts)[:-1]
        )
    return mix64(hashes)


def hash_windows(
    word_hashes: np.ndarray, remaining_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated to the `remaining_words` in its text."""
    ngram_hashes = word_hashes.copy()
    for offset in range(1, min(ngram_size, len(word_hashes))):
        extended_hashes = mix64(
            ngram_hashes[:-offset] * GOLDEN_RATIO_64 + word_hashes[offset:]
        )
        np.copyto(
            ngram_hashes[:-offset],
            extended_hashes,
            where=remaining_words[:-offset] > offset,
        )
    return ngram_hashes
