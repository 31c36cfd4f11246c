"""Exact substring deduplication: remove every repeated passage from a corpus using suffix arrays.

A single task cannot sort the suffixes of an entire corpus, so the work is partitioned. Each window of `min_bytes` bytes
has an anchor (its minimizer): the shorter substring with the smallest hash. Identical windows have identical anchors,
so each text is split into segments whose windows share an anchor, and the segments are partitioned by anchor. Each task
sorts the suffixes of its segments column by column; see `suffix_columns`. Segments whose anchor occurs nowhere else are
filtered out before their bytes are shuffled.

Identical segments are counted and processed at most twice, so duplicates cause no skew. An anchor with too many
distinct segments, such as the end of a common footer, is split by recursively segmenting them with longer anchors. In
the base case an anchor is a full window with a single segment, so every group is bounded and the result stays exact.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from shoplore.llm.batches import (
    GOLDEN_RATIO_64,
    Texts,
    flag_run_starts,
    expand_runs,
    sliding_uint64,
    iter_text_chunks,
    mix64,
    rebatch_by_key,
)
from shoplore.llm.frames import (
    Store,
    checkpoint_result,
    row_key,
    scratch_tables,
    to_arrow_uri,
    utf8,
)
from shoplore.llm.suffix_columns import SYMBOL_BYTES, find_repeated_windows
from shoplore.runtime import get_scratch_dir, task_count

MAX_WINDOW_BYTES = 30_000

_SLAB_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_COLLECTION_BYTES = 1 << 21
_REFINEMENT = 18


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 400, max_group: int = 256
) -> DataFrame:
    """Remove every byte covered by a repeated substring of `min_bytes` bytes from `docs` (`doc_id`, `text`).

    A substring is repeated if it also starts at any other position, in the same text or another. Overlapping matches
    count, and all occurrences are removed. For each input row, returns `doc_id`, `n_bytes`, the maximal `removed` spans
    (`start`, `end`) and the `kept` bytes, which may split a multi-byte character. `max_group` limits the number of
    distinct segments per anchor in a task and does not affect the result.

    Texts are UTF-8 of any length, and nulls are treated as empty. Duplicate rows count as repeats of each other, and ids
    may be null or non-unique. Empty input produces empty output, and other columns are ignored.
    """
    if not SYMBOL_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be between {SYMBOL_BYTES} and {MAX_WINDOW_BYTES}"
        )
    texts = docs.select("doc_id", row_key().alias("key"), utf8("text").alias("data"))
    choices = min_bytes - max(SYMBOL_BYTES, min_bytes // 4) + 1
    with scratch_tables(docs.sparkSession) as store:
        texts_with_counts = texts.select("key", "data", lit(1).alias("copies"))
        spans_by_key = _find_repeated_spans(
            texts_with_counts, min_bytes, choices, max_group, store
        ).groupBy("key")
        removed_spans = checkpoint_result(
            spans_by_key.agg(
                array_sort(collect_list(struct("start", "end"))).alias("removed")
            )
        )
    joined = texts.join(removed_spans, "key", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return joined.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        _retained_bytes().alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, choices: int, max_group: int, store: Store
) -> DataFrame:
    """Return the maximal repeated spans (`key`, `start`, `end`) in `texts` (`key`, `data`, `copies`).

    `choices` is the number of candidate anchors per window, so a smaller value means longer anchors.
    """
    segment_index = store(_build_segment_index(texts, width, choices), shuffled=False)
    shared_anchors = store(
        segment_index.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    occurrences = store(segment_index.join(shared_anchors, "anchor", "left_semi"))

    capped_count = least(F.sum("copies"), lit(2)).cast("int")
    first_occurrence = F.min(struct("key", "start", "length", "phase"))
    unique_segments = store(
        occurrences.groupBy("anchor", "stretch").agg(
            capped_count.alias("copies"), first_occurrence.alias("example")
        )
    )
    skewed_anchors = store(
        unique_segments.groupBy("anchor")
        .count()
        .filter((col("count") > max_group) & (choices > 1))
    )
    segment_locations = unique_segments.join(skewed_anchors, "anchor", "left").select(
        "*", "example.*"
    )
    segments = store(
        segment_locations.join(
            texts.select("key", "data").dropDuplicates(["key"]), "key"
        ).selectExpr(
            "stretch AS key",
            "substring(data, start + 1, length) AS data",
            "copies",
            "anchor",
            "phase",
            "count IS NOT NULL AS crowded",
        )
    )

    segment_spans = store(_sorted_repeats(segments.filter("NOT crowded"), width))
    if not skewed_anchors.isEmpty():
        skewed_segments = segments.filter("crowded").select("key", "data", "copies")
        refined_spans = _find_repeated_spans(
            skewed_segments, width, max(1, choices // _REFINEMENT), max_group, store
        )
        segment_spans = segment_spans.unionByName(store(refined_spans))
    occurrence_spans = occurrences.join(
        segment_spans.toDF("stretch", "low", "high"), "stretch"
    )
    return _merge_spans(
        occurrence_spans.selectExpr(
            "key", "start + low AS start", "start + high AS end"
        )
    )


def _build_segment_index(texts: DataFrame, width: int, choices: int) -> DataFrame:
    """Return one metadata row per segment: its location, anchor hash, anchor offset (`phase`) and digest (`stretch`)."""

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["data"]):
                text_idx, starts, ends, anchor_positions, anchor_hashes = (
                    split_anchor_segments(chunk, width, choices)
                )
                view, spans = memoryview(chunk.data), zip(
                    starts.tolist(), ends.tolist()
                )
                digests = [
                    xxhash.xxh3_128_digest(view[start:end]) for start, end in spans
                ]
                position_columns = np.array(
                    [
                        starts - chunk.bounds[text_idx],
                        ends - starts,
                        anchor_positions - starts,
                    ],
                    np.int32,
                )
                source_rows = batch.select(["key", "copies"]).take(
                    row_slice.start + text_idx
                )
                columns = [
                    *source_rows.columns,
                    *position_columns,
                    anchor_hashes.view(np.int64),
                    pa.array(digests, pa.binary()),
                ]
                yield pa.record_batch(
                    columns,
                    ["key", "copies", "start", "length", "phase", "anchor", "stretch"],
                )

    schema = "key binary, copies int, start int, length int, phase int, anchor long, stretch binary"
    return texts.mapInArrow(index_segments, schema)


def split_anchor_segments(
    texts: Texts, width: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Split texts into maximal segments whose windows share one anchor.

    Returns the segments' text indices, starts, ends, anchor positions and anchor hashes. Ties go to the leftmost
    anchor, so a window's anchor depends only on its own bytes.
    """
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(texts.data) - width + 1, _SLAB_BYTES):
        hashes = _hash_strings(
            texts.data[offset : offset + _SLAB_BYTES + width - 1], width - choices + 1
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, choices):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = np.flatnonzero(flag_run_starts(minimizers))
        anchor_positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        runs.append(
            (offset + run_starts, offset + anchor_positions, hashes[anchor_positions])
        )
    run_starts, anchor_positions, anchor_hashes = map(np.concatenate, zip(*runs))
    run_starts, anchor_positions, anchor_hashes = (
        values[flag_run_starts(anchor_positions)]
        for values in (run_starts, anchor_positions, anchor_hashes)
    )

    # Runs can cross text boundaries, so clip the runs that overlap each text to that text's own windows.
    eligible_texts = np.flatnonzero(np.diff(texts.bounds) > width)
    first_window = texts.bounds[eligible_texts]
    last_window = texts.bounds[eligible_texts + 1] - 1 - width
    first_run = np.searchsorted(run_starts, first_window, "right") - 1
    text_idx, run_offsets = expand_runs(
        np.searchsorted(run_starts, last_window, "right") - first_run
    )
    run_idx = first_run[text_idx] + run_offsets
    last_starts = np.minimum(
        np.append(run_starts, len(texts.data))[run_idx + 1] - 1, last_window[text_idx]
    )
    return (
        eligible_texts[text_idx],
        np.maximum(run_starts[run_idx], first_window[text_idx]),
        last_starts + width,
        anchor_positions[run_idx],
        anchor_hashes[run_idx],
    )


def _hash_strings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(sliding_uint64(data)[: len(data) - SYMBOL_BYTES + 1].copy())
    for step in _doubling_steps(SYMBOL_BYTES, length):
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> 29
    return hashes


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from `length` to `target_length`, at most doubling it at each step."""
    while length < target_length:
        yield (step := min(length, target_length - length))
        length += step


def _sorted_repeats(stretches: DataFrame, width: int) -> DataFrame:
    """Sort the suffixes of a few thousand segments at a time and return the repeated spans in each segment."""
    spark = stretches.sparkSession
    scratch_uri = to_arrow_uri(spark, get_scratch_dir(spark))

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, temp_dir = FileSystem.from_uri(
            f"{scratch_uri}/suffixes-{uuid4().hex}"
        )
        filesystem.create_dir(temp_dir)
        try:
            for batch in rebatch_by_key(
                batches, "anchor", max(1, _COLLECTION_BYTES // width)
            ):
                row_idx = np.concatenate(
                    [
                        np.arange(len(batch)),
                        np.flatnonzero(batch["copies"].to_numpy() > 1),
                    ]
                )
                segments = batch.take(row_idx)
                data = np.frombuffer(b"".join(segments["data"].to_pylist()), np.uint8)
                lengths = pc.binary_length(segments["data"]).to_numpy()
                spans = find_repeated_windows(
                    data,
                    lengths,
                    segments["phase"].to_numpy(),
                    width,
                    filesystem,
                    temp_dir,
                )
                segment_idx, starts, ends = (
                    values[spans[0] < len(batch)].astype(np.int32) for values in spans
                )
                yield from pa.table(
                    {
                        "key": batch["key"].take(segment_idx),
                        "start": starts,
                        "end": ends,
                    }
                ).to_batches()
        finally:
            filesystem.delete_dir(temp_dir)

    partitioned = stretches.repartition(
        task_count(spark), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(find_repeats, "key binary, start int, end int")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each text."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.distinct().withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    runs = with_run_starts.withColumn("run", F.sum("opens").over(window)).groupBy(
        "key", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _retained_bytes() -> Column:
    gap_starts = concat(array(lit(0)), col("removed.end"))
    gap_ends = concat(col("removed.start"), array(F.length("data")))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: col("data").substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
