"""A two-level index over sorted text lines that supports prefix search using range reads.

Lines are sorted and stored in gzip blocks, one file per task. Each file ends with a sparse block index containing each
block's truncated first and last lines and its byte range. A manifest stores the same metadata for each file. A lookup
binary-searches the manifest, then the file's block index, and reads only the blocks that may contain the prefix.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from shoplore.llm.frames import to_arrow_uri, write_table
from shoplore.llm.warc import RangeReader, gzip_member

# The manifest has one row per index file and is broadcast. These limits keep it under 100 MB.
MAX_INDEX_FILES = 100_000
_MAX_KEY_CHARS = 100

_RANGE_SCHEMA = "first string, last string, filename string, offset long, length long"


def write_index(lines: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Write an index of the `line` column to a new directory. Values must not contain newlines."""
    uri = to_arrow_uri(lines.sparkSession, index_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(
            chain.from_iterable(batch["line"].to_pylist() for batch in batches),
            lines_per_block,
        )
        if (first_block := next(blocks, None)) is None:
            return
        (fs, path), filename, block_index = (
            FileSystem.from_uri(uri),
            f"{uuid4().hex}.cdx.gz",
            [],
        )
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:

            def write_member(text: str) -> tuple[int, int]:
                return file.tell(), file.write(gzip_member(f"{text}\n".encode()))

            for block in chain([first_block], blocks):
                block_index.append(
                    (
                        block[0][:_MAX_KEY_CHARS],
                        block[-1][:_MAX_KEY_CHARS],
                        *write_member("\n".join(block)),
                    )
                )
            entry = (
                block_index[0][0],
                block_index[-1][1],
                filename,
                *write_member(json.dumps(block_index)),
            )
        yield pa.record_batch(
            [[value] for value in entry],
            ["first", "last", "filename", "offset", "length"],
        )

    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    write_table(
        sorted_lines.mapInArrow(write_partition, _RANGE_SCHEMA).repartition(1),
        f"{index_dir}/manifest",
    )


def search_index(prefixes: DataFrame, index_dir: str) -> DataFrame:
    """Return (`prefix`, `line`) for each distinct value of the `prefix` column and each indexed line starting with it.

    Work is partitioned by block, so each block is read once and a prefix with many matches is spread across tasks.
    """
    spark = prefixes.sparkSession
    uri = to_arrow_uri(spark, index_dir)
    entries = (
        spark.read.schema(_RANGE_SCHEMA)
        .parquet(f"{index_dir}/manifest")
        .take(MAX_INDEX_FILES + 1)
    )
    if len(entries) > MAX_INDEX_FILES:
        raise ValueError(f"An index may have at most {MAX_INDEX_FILES} files")
    manifest = spark.sparkContext.broadcast(sorted(map(tuple, entries)))

    def locate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(uri)) as reader:
            read_block_index = lru_cache(4)(
                lambda *location: json.loads(reader.member(*location))
            )
            for batch in batches:
                matches = (
                    (prefix, filename, offset, length)
                    for prefix in batch["prefix"].to_pylist()
                    for _, _, filename, *location in find_overlapping_ranges(
                        manifest.value, prefix
                    )
                    for _, _, offset, length in find_overlapping_ranges(
                        read_block_index(filename, *location), prefix
                    )
                )
                yield from _to_record_batches(
                    matches, ["prefix", "filename", "offset", "length"]
                )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(uri)) as reader:
            read_block = lru_cache(1)(
                lambda *location: reader.member(*location).decode().split("\n")[:-1]
            )
            for batch in batches:
                matches = (
                    (prefix, line)
                    for prefix, *location in zip(
                        *(column.to_pylist() for column in batch.columns)
                    )
                    for line in _iter_prefix_matches(read_block(*location), prefix)
                )
                yield from _to_record_batches(matches, ["prefix", "line"])

    # Sort the prefixes so block indexes are accessed sequentially and lookups hit the cache.
    sorted_prefixes = (
        prefixes.select("prefix")
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks = sorted_prefixes.mapInArrow(
        locate_blocks, "prefix string, filename string, offset long, length long"
    )
    sorted_blocks = blocks.repartition("filename", "offset").sortWithinPartitions(
        "filename", "offset"
    )
    return sorted_blocks.mapInArrow(scan_blocks, "prefix string, line string")


def find_overlapping_ranges(
    ranges: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the entries of the sorted `ranges` (first key, last key, ...) that may contain lines with `prefix`."""
    prefix = prefix[:_MAX_KEY_CHARS]
    start = bisect_left(ranges, prefix, key=lambda entry: entry[1])
    return ranges[
        start : bisect_right(
            ranges, prefix, start, key=lambda entry: entry[0][: len(prefix)]
        )
    ]


def _iter_prefix_matches(lines: list[str], prefix: str) -> Iterator[str]:
    index = bisect_left(lines, prefix)
    while index < len(lines) and lines[index].startswith(prefix):
        yield lines[index]
        index += 1


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), column_names)
        for chunk in batched(rows, 10_000)
    )
