"""Column-wise suffix array construction for a collection of strings, using sequential file I/O.

Pass j inserts each string's length-j suffix into the collection's Burrows-Wheeler transform (BWT), suffix array and
longest common prefix (LCP) array (Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large
collections of strings", 2016). All three are stored in files that are only read and written sequentially.

Each symbol packs eight bytes, which cuts the number of passes and the file lengths by a factor of eight. Results are
still byte-exact: LCP lengths are measured in bytes, and the BWT stores the eight bytes preceding each suffix.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyarrow.fs import FileSystem

from shoplore.llm.batches import (
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    flag_run_starts,
    expand_runs,
)

SYMBOL_BYTES = 8
BLOCK_ROWS = 1 << 17

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


class _FileBackedArray:
    """A file-backed array that holds one block in memory at a time."""

    def __init__(
        self, fs: FileSystem, path_prefix: str, values: np.ndarray, block_rows: int
    ):
        self._system = fs
        self._paths = (f"{path_prefix}.{version}" for version in count())
        self._kind, self._block_rows, self._path = (
            values.dtype,
            block_rows,
            next(self._paths),
        )
        with fs.open_output_stream(self._path) as stream:
            stream.write(values)

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start row, block) for each block in the file."""
        with self._system.open_input_stream(self._path) as stream:
            block_start = 0
            while data := stream.read_buffer(self._block_rows * self._kind.itemsize):
                block = np.frombuffer(data, self._kind)
                yield block_start, block
                block_start += len(block)

    def insert(
        self,
        rows: np.ndarray,
        values: np.ndarray,
        next_values: np.ndarray | None = None,
    ) -> None:
        """Rewrite the file with `values` inserted at the ascending output positions `rows`.

        If given, `next_values` overwrites the existing row that follows each inserted row.
        """
        old_positions = rows - np.arange(len(rows))
        new_path = next(self._paths)
        with self._system.open_output_stream(new_path) as stream:
            num_inserted = 0
            for block_start, block in self.blocks():
                insert_slice = slice(
                    num_inserted,
                    np.searchsorted(old_positions, block_start + len(block)),
                )
                positions = rows[insert_slice] - block_start - num_inserted
                is_old = np.ones(len(block) + len(positions), bool)
                is_old[positions] = False
                merged = np.empty(len(is_old), self._kind)
                merged[is_old] = block
                if next_values is not None:
                    merged[positions + 1] = next_values[insert_slice]
                merged[positions] = values[insert_slice]
                stream.write(merged)
                num_inserted = insert_slice.stop
            stream.write(values[num_inserted:].astype(self._kind))
        self._system.delete_file(self._path)
        self._path = new_path

    def finish(self) -> np.ndarray:
        """Read the whole array into memory and delete its backing file."""
        values = np.concatenate([block for _, block in self.blocks()])
        self._system.delete_file(self._path)
        return values


def sort_suffixes(
    symbols: np.ndarray,
    offsets: np.ndarray,
    fs: FileSystem,
    temp_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the non-empty suffixes of the strings `symbols[offsets[i]:offsets[i + 1]]`, breaking ties by string index.

    Returns each suffix's start position, its preceding symbol (0 at the start of a string), and its LCP length in bytes
    with the previous suffix in sorted order. Intermediate files are written to `temp_dir`.
    """
    alphabet, codes = np.unique(symbols, return_inverse=True)
    num_strings = len(offsets) - 1
    sentinel = len(alphabet)
    alphabet = np.append(alphabet, np.uint64(0))
    starts, cursors, rows = offsets[:-1], offsets[1:], np.arange(num_strings)

    def get_preceding_codes() -> np.ndarray:
        return np.where(cursors > starts, codes[cursors - 1], sentinel)

    bwt = _FileBackedArray(
        fs, f"{temp_dir}/transform", get_preceding_codes().astype(np.int32), block_rows
    )
    suffix_array = _FileBackedArray(
        fs, f"{temp_dir}/starts", cursors.astype(np.int32), block_rows
    )
    lcp = _FileBackedArray(
        fs, f"{temp_dir}/common", np.zeros(num_strings, np.uint16), block_rows
    )

    while (is_active := cursors > starts).any():
        # Suffixes sort by first symbol, then by the row of the remaining suffix, which is that symbol's row in the BWT.
        keys = (get_preceding_codes() << _ROW_BITS | rows)[is_active]
        order = np.argsort(keys)
        keys, starts, cursors = (
            keys[order],
            starts[is_active][order],
            cursors[is_active][order] - 1,
        )
        ranks, prev_keys, next_keys = _find_neighbours(bwt, keys, sentinel << _ROW_BITS)
        new_lcp = _common_prefix_lengths(
            lcp,
            alphabet,
            np.concatenate([prev_keys, keys]),
            np.concatenate([keys, next_keys]),
        )
        rows = num_strings + ranks
        bwt.insert(rows, get_preceding_codes())
        suffix_array.insert(rows, cursors)
        lcp.insert(
            rows, np.where(prev_keys < 0, 0, new_lcp[: len(keys)]), new_lcp[len(keys) :]
        )
    return (
        suffix_array.finish()[num_strings:],
        alphabet[bwt.finish()[num_strings:]],
        lcp.finish()[num_strings:],
    )


def _find_neighbours(
    bwt: _FileBackedArray, keys: np.ndarray, sentinel_key: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's rank, predecessor and successor among the BWT's packed (symbol, row) entries."""
    ranks = np.zeros_like(keys)
    prev_keys = np.full_like(keys, -1)
    next_keys = np.full_like(keys, sentinel_key)
    for block_start, block in bwt.blocks():
        entries = np.empty(len(block) + 2, np.int64)
        np.left_shift(block, _ROW_BITS, out=entries[2:], dtype=np.int64)
        entries[2:] |= np.arange(block_start, block_start + len(block))
        entries[:2] = -1, sentinel_key
        entries.sort()
        positions = np.searchsorted(entries, keys)
        ranks += positions - 1
        np.maximum(prev_keys, entries[positions - 1], out=prev_keys)
        np.minimum(
            next_keys, entries[positions + (entries[positions] == keys)], out=next_keys
        )
    return ranks, prev_keys, next_keys


def _common_prefix_lengths(
    lcp: _FileBackedArray, alphabet: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths in bytes for pairs of new suffixes, each packed as (first symbol, row of remaining suffix)."""
    diff_bits = alphabet[left >> _ROW_BITS] ^ alphabet[right >> _ROW_BITS]
    lengths = SYMBOL_BYTES - np.searchsorted(LOW_BYTE_MASKS, diff_bits)
    match_idx = np.flatnonzero(left >> _ROW_BITS == right >> _ROW_BITS)
    lengths[match_idx] += _range_minima(
        lcp, (left[match_idx] & _ROW_MASK) + 1, (right[match_idx] & _ROW_MASK) + 1
    )
    return lengths


def _range_minima(
    lcp: _FileBackedArray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    minima = np.full(len(starts), np.iinfo(np.uint16).max, np.uint16)
    for block_start, block in lcp.blocks():
        low = np.maximum(starts - block_start, 0)
        high = np.minimum(ends - block_start, len(block))
        pending, width = np.flatnonzero(low < high), 1
        while len(pending):
            is_covered = high[pending] - low[pending] <= 2 * width
            ready = pending[is_covered]
            pending = pending[~is_covered]
            minima[ready] = np.minimum(
                minima[ready], np.minimum(block[low[ready]], block[high[ready] - width])
            )
            block = np.minimum(block[:-width], block[width:])
            width = 2 * width
    return minima


def find_repeated_windows(
    data: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
    width: int,
    fs: FileSystem,
    temp_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans (string index, start, end) covered by `width`-byte windows that occur more than once.

    `data` holds the concatenated strings. Symbols are aligned to each string's anchor, so matching windows must have
    the same offset from their anchors.
    """
    left_pad = -anchors % SYMBOL_BYTES
    offsets = lengths_to_offsets(-(-(left_pad + lengths) // SYMBOL_BYTES))
    text_starts = offsets[:-1] * SYMBOL_BYTES + left_pad
    right_pad = np.diff(offsets) * SYMBOL_BYTES - left_pad - lengths
    is_text = np.repeat(
        np.tile([False, True, False], len(lengths)),
        np.column_stack([left_pad, lengths, right_pad]).ravel(),
    )
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = data
    suffix_array, bwt, lcp = sort_suffixes(
        padded.view(">u8").astype(np.uint64), offsets, fs, temp_dir
    )

    is_candidate = lcp > width - SYMBOL_BYTES
    rows = np.flatnonzero(is_candidate | np.append(is_candidate[1:], False))
    bwt = bwt[rows]
    lcp = lcp[rows]
    source_ids = expand_runs(np.diff(offsets))[0][suffix_array[rows]]
    positions = suffix_array[rows] * SYMBOL_BYTES
    min_starts = text_starts[source_ids]
    max_starts = (text_starts + lengths - width)[source_ids]
    is_repeated = np.zeros(len(padded) + 1, bool)
    for shift in range(SYMBOL_BYTES):
        # Windows starting `shift` bytes before their suffixes match if both those leading bytes and the rest match.
        valid_idx = np.flatnonzero(
            (positions - shift >= min_starts) & (positions - shift <= max_starts)
        )
        group_ids = np.cumsum(lcp < width - shift)[valid_idx]
        prefixes = bwt[valid_idx] & LOW_BYTE_MASKS[shift]
        is_repeated[
            positions[valid_idx[_duplicate_indices(group_ids, prefixes)]] - shift
        ] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    string_ids = np.searchsorted(text_starts, edges[::2], "right") - 1
    return (
        string_ids,
        edges[::2] - text_starts[string_ids],
        edges[1::2] - 1 + width - text_starts[string_ids],
    )


def _duplicate_indices(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once within their group."""
    order = np.lexsort((values, group_ids))
    matches_prev = ~flag_run_starts(group_ids[order], values[order])
    return order[matches_prev | np.append(matches_prev[1:], False)[: len(matches_prev)]]
