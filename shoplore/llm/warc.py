"""Write pages to WARC 1.1 archives and read individual records back.

Each record is a separate gzip member, so it can be read given only its offset and length. Tasks access files through
Arrow file systems, which support local mounts, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha1

from shoplore.llm.frames import Store, utf8

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit record that omits a payload stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 16

_RECORD_LOCATION_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_id": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "original_url": pa.string(),
        "original_record_id": pa.string(),
    }
)


class RangeReader:
    """Reads gzip members from files in a directory, with an LRU cache of open file handles."""

    def __init__(self, dir_uri: str):
        self._system, self._folder = FileSystem.from_uri(dir_uri)
        self._files: dict[str, pa.NativeFile] = {}

    def member(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range."""
        file = self._files.pop(filename, None) or self._system.open_input_file(
            f"{self._folder}/{filename}"
        )
        self._files[filename] = file
        if len(self._files) > _MAX_OPEN_FILES:
            self._files.pop(next(iter(self._files))).close()
        return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        for file in self._files.values():
            file.close()


def gzip_member(content: bytes) -> bytes:
    """Compress `content` into one gzip member at the fastest level; higher levels gain little on single records."""
    return zlib.compress(content, 1, _GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"%s%s\r\n\r\n" % (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
        block,
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP response body."""
    raw_headers, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(rest) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError(f"Not one whole WARC record: {record[:80]!r}")
    return headers, rest[:-4].partition(b"\r\n\r\n")[2]


def with_originals(pages: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return each page's `page_id`, `url`, `payload` and `digest`, plus the `original` that a revisit refers to.

    Duplicates are matched by digest with payloads dropped, then joined back by page. This avoids skew from sending
    every copy of a payload to one task.
    """
    pages = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    pages = pages.withColumn("digest", sha1("payload"))
    candidates = store(
        pages.filter(F.length("payload") >= min_bytes).drop("payload"), shuffled=False
    )
    originals = candidates.groupBy("digest").agg(
        expr("max(struct(page_id, url)) AS original"), expr("count(*) AS copies")
    )
    revisits = candidates.join(store(originals.filter("copies > 1")), "digest").filter(
        "NOT page_id <=> original.page_id"
    )
    revisits = store(
        revisits.selectExpr(
            "page_id AS copy_id", "digest AS copy_digest", "original"
        ).distinct()
    )
    joined = pages.join(
        revisits, expr("page_id <=> copy_id AND digest = copy_digest"), "left"
    )
    return joined.drop("copy_id", "copy_digest")


def write_records(pages: DataFrame, dir_uri: str, captured_at: datetime) -> DataFrame:
    """Write the output of `with_originals` to one WARC file per task and return each record's location.

    Every task attempt writes to a new filename. Materialize the result once: it identifies which files are valid.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 1024]
            for batch in batches
            for start in range(0, len(batch), 1024)
        )
        if (chunk := next(chunks, None)) is None:
            return
        (fs, directory), filename = (
            FileSystem.from_uri(dir_uri),
            f"{uuid4().hex}.warc.gz",
        )
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            archive.write(gzip_member(_warcinfo_record(filename, date)))
            while chunk is not None:
                location_rows = []
                for page_id, url, payload, digest, original in zip(
                    *(column.to_pylist() for column in chunk.columns)
                ):
                    headers = _build_headers(page_id, url, digest, original, date)
                    member = gzip_member(
                        format_record(
                            headers,
                            _http_response_header(payload)
                            + (b"" if original else payload),
                        )
                    )
                    location = (filename, archive.tell(), archive.write(member))
                    refers_to = (
                        (original["url"], headers["WARC-Refers-To"])
                        if original
                        else (None, None)
                    )
                    location_rows.append(
                        (url, headers["WARC-Record-ID"], *location, *refers_to)
                    )
                yield pa.record_batch(
                    list(zip(*location_rows)), _RECORD_LOCATION_SCHEMA
                )
                chunk = next(chunks, None)

    fields = "url string, record_id string, filename string, offset long, length long"
    projected = pages.select("page_id", "url", "payload", "digest", "original")
    return projected.mapInArrow(
        write_partition, f"{fields}, original_url string, original_record_id string"
    )


def read_records(locations: DataFrame, dir_uri: str) -> DataFrame:
    """Read the record at each `place` location, resolving revisit payloads from the `original` location.

    Both columns are structs of `filename`, `offset` and `length`. Reading fails if a payload does not match its digest.
    """
    schema = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    schema = pa.schema({**schema, "payload": pa.binary()})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(dir_uri)) as reader:
            rows, buffered_bytes = [], 0
            for batch in batches:
                for location, original_location in zip(
                    batch["place"].to_pylist(), batch["original"].to_pylist()
                ):
                    rows.append(_read_page(reader, location, original_location))
                    if (
                        buffered_bytes := buffered_bytes + len(rows[-1][-1]) + 256
                    ) > 1 << 22:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema)

    return locations.mapInArrow(
        read_partition,
        "page_id long, url string, record_type string, refers_to long, payload binary",
    )


def _read_page(
    reader: RangeReader, location: dict, original_location: dict | None
) -> tuple:
    headers, payload = parse_record(reader.member(**location))
    refers_to = None
    if headers["WARC-Type"] == REVISIT:
        original_headers, payload = parse_record(reader.member(**original_location))
        refers_to = _parse_page_id(original_headers)
    if _format_digest(hashlib.sha1(payload).digest()) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    url = headers["WARC-Target-URI"]
    return (
        _parse_page_id(headers),
        None if url == _NO_URL else url,
        headers["WARC-Type"],
        refers_to,
        payload,
    )


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None


def _build_headers(
    page_id: int | None, url: str | None, digest: str, original: dict | None, date: str
) -> dict:
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return headers


def _warcinfo_record(filename: str, date: str) -> bytes:
    base_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
    }
    headers = {
        **base_headers,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: shoplore\r\nformat: WARC File Format 1.1\r\n"
    )


def _http_response_header(payload: bytes) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else _NO_URL
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"
