"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class MissingSourceError(FileNotFoundError):
    """Raised when a job's input does not exist."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Check that all paths exist, raising a single `MissingSourceError` that lists every missing source."""
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise MissingSourceError(f"Missing sources: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a URI to a Hadoop path string, decoding percent-encoded characters."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in `folder` non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a possibly compressed text file, reading only its first block."""
    hadoop = spark._jvm.org.apache.hadoop
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    line = hadoop.io.Text()
    reader = hadoop.util.LineReader(
        stream if codec is None else codec.createInputStream(stream)
    )
    try:
        reader.readLine(line)
        return line.toString()
    finally:
        reader.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


@contextmanager
def working_folder(
    spark: SparkSession, parent: str, *, keep_on_failure: bool = False
) -> Iterator[str]:
    """Yield a unique temporary directory path under `parent`, and delete only that directory on exit.

    With `keep_on_failure`, the directory is retained if the block raises.
    """
    temp_dir = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    succeeded = False
    try:
        yield temp_dir
        succeeded = True
    finally:
        if succeeded or not keep_on_failure:
            fs.delete(hadoop_path, True)
