"""Test helpers for checking which data files and partitions a job reads or writes."""

from pathlib import Path

from shoplore.sources.lakehouse import Lakehouse


def list_data_files(lake: Lakehouse, table_name: str) -> set[Path]:
    """Return the data file paths of a lakehouse table."""
    return set(
        Path(lake.root.removeprefix("file:")).glob(f"*/{table_name}.[01]/**/part-*")
    )


def get_changed_partitions(
    files_before: set[Path], files_after: set[Path]
) -> set[Path]:
    return {path.parent for path in files_before ^ files_after}


def corrupt_files(paths: set[Path]) -> None:
    """Corrupt the given files so that any job that reads one fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"spoiled")
