"""Tests for table overwrites, merges and failure recovery."""

from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from shoplore.runtime import literal_rows
from shoplore.sources import files
from shoplore.sources.files import MissingSourceError
from shoplore.sources.schemas import SchemaMismatchError
from shoplore.sources.tables import Database, Table
from shoplore.sources.upserts import UpsertTable, append_new, merge
from tests.comparing import assert_rows_equal
from tests.stopping import Stopped, run_with_injected_failures, stopping_after

ROWS = [("a", 1, "new"), ("b", 2, "007"), ("c", 3, None), (None, 4, "a/b=c%20")]


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    return Database(spark, name, str(tmp_path / f"folder of {name}"))


@pytest.fixture
def frame(spark):
    def create_df(rows):
        records = [
            {"key": key, "amount": amount, "state": state}
            for key, amount, state in rows
        ]
        return literal_rows(spark, records, "key string, amount int, state string")

    return create_df


def list_data_files(directory):
    return {path for path in directory.rglob("part-*") if "_staging" not in path.parts}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_is_queryable_by_name_and_preserves_partition_values(
    spark, frame, file_format
):
    database = Database(spark, f"test_{uuid4().hex}", file_format=file_format)
    assert_rows_equal(database.table("things", ["state"]).overwrite(frame(ROWS)), ROWS)
    assert_rows_equal(spark.sql(f"SELECT * FROM {database.name}.things"), ROWS)


def test_overwrite_removes_stale_partitions(database, frame):
    table = database.table("things", ["state"])
    table.overwrite(frame(ROWS))
    assert_rows_equal(table.overwrite(frame(ROWS[:1])), ROWS[:1])


def test_failed_overwrite_preserves_existing_rows(spark, database):
    table = database.table("things")
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException, match="made-up fault"):
        table.overwrite(
            spark.range(9).filter("assert_true(id < 5, 'made-up fault') IS NULL")
        )
    table.recover()
    assert_rows_equal(table.read(), [(0,), (1,)])


@pytest.mark.parametrize("partition_by", [[], ["state"]])
def test_overwrite_writes_rows_once(database, frame, monkeypatch, partition_by):
    table = database.table("things", partition_by)
    writes = []
    table.overwrite(frame(ROWS))
    for method in ("save", "parquet", "insertInto"):
        write = getattr(DataFrameWriter, method)
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            lambda *args, write=write, **kwargs: writes.append(write(*args, **kwargs)),
        )
    for run_number in (1, 2, 3):
        assert_rows_equal(
            table.overwrite(table.read().filter(f"amount > {run_number}")),
            ROWS[run_number:],
        )
        assert len(writes) == run_number


@pytest.mark.parametrize(
    "owner, step, survivors",
    [
        (DataFrameWriter, "save", ROWS),
        (files, "write_note", ROWS),
        (Table, "_register", ROWS[:1]),
    ],
)
def test_overwrite_is_atomic_when_any_step_fails(
    database, frame, owner, step, survivors
):
    def inject_failure(*_, **__):
        raise Stopped

    table = database.table("things")
    table.overwrite(table.overwrite(frame(ROWS)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, inject_failure)
        table.overwrite(frame(ROWS[:1]))
    with pytest.raises(SchemaMismatchError):
        table.overwrite(frame(ROWS).drop("state"))
    assert_rows_equal(table.read(), survivors)


def test_path_unsafe_partition_values_round_trip_through_write_and_merge(
    database, frame
):
    # Synthetic values that simulate a faulty tracker.
    states = [
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "__other__",
        "",
        " new",
        "new\n",
        "é\x00",
        "new",
        None,
    ]
    rows = [(f"k{index}", index, state) for index, state in enumerate(states)]
    table = database.table("things", ["state"], raw_text=True)
    table.overwrite(frame(rows[:4]))
    append_new(table, frame(rows), "key")
    assert_rows_equal(database.read("things"), rows)
    updated_rows = [("k0", 0, "new"), ("k1", 1, "y" * 300)]
    merge(
        table,
        frame(updated_rows),
        frame(rows[:2] + updated_rows).select("key", "state"),
    )
    assert_rows_equal(database.read("things"), updated_rows + rows[2:])


def test_schema_mismatch_is_rejected_unless_replace_schema_is_set(database, frame):
    table = database.table("things")
    mismatched_df = frame(ROWS).drop("state")
    table.overwrite(frame(ROWS))
    for write in (table.overwrite, table.append, table.replace):
        with pytest.raises(SchemaMismatchError):
            write(mismatched_df)
    assert_rows_equal(table.read(), ROWS)
    assert table.overwrite(mismatched_df, replace_schema=True).columns == [
        "key",
        "amount",
    ]


def test_externally_created_table_is_readable_and_rejects_schema_mismatch(
    spark, database, frame
):
    database.create()
    spark.range(2).write.saveAsTable(f"{database.name}.things")
    with pytest.raises(SchemaMismatchError):
        database.table("things").overwrite(frame(ROWS))
    assert_rows_equal(database.read("things"), [(0,), (1,)])


def test_table_missing_from_catalog_is_recovered_from_storage(spark, database, frame):
    database.table("things", ["state"]).overwrite(frame(ROWS))
    spark.sql(f"DROP TABLE {database.name}.things")
    assert_rows_equal(Database(spark, database.name).read("things"), ROWS)
    with pytest.raises(MissingSourceError, match="others"):
        database.read("others")


def test_database_name_cannot_map_to_two_locations(spark, database, frame, tmp_path):
    database.table("things").overwrite(frame(ROWS))
    assert_rows_equal(
        Database(spark, database.name, f"{database.location}/").read("things"), ROWS
    )
    with pytest.raises(ValueError, match="another name"):
        Database(spark, database.name, str(tmp_path / "elsewhere")).read("things")


def test_recovery_discovers_unregistered_partitions(database, frame):
    table = database.table("things", ["state"])
    table.overwrite(frame(ROWS[:1]))
    frame(ROWS[1:3]).write.parquet(table.folder, mode="append", partitionBy="state")
    table.recover()
    append_new(table, frame(ROWS[:3]), "key")
    assert_rows_equal(table.read(), ROWS[:3])


def test_merge_rewrites_only_affected_partitions_and_clears_emptied_ones(
    database, frame
):
    table = database.table("things", ["state"])
    table.overwrite(frame(ROWS))
    unaffected_files = list_data_files(Path(database.location, "things.0", "state=007"))
    updated_rows = [("c", 30, "new"), (None, 40, "done")]
    merge(
        table,
        frame(updated_rows),
        frame(ROWS[2:] + updated_rows).select("key", "state"),
    )
    assert_rows_equal(table.read(), ROWS[:2] + updated_rows)
    assert unaffected_files and unaffected_files <= list_data_files(
        Path(database.location)
    )
    assert not list(Path(database.location, "_staging", "things.0").iterdir())


@pytest.mark.parametrize("partition_by", [[], ["state"]])
def test_interrupted_merge_is_recoverable(database, frame, partition_by):
    table = database.table("things", partition_by)
    table.overwrite(frame(ROWS))
    updated_rows = [("a", 10, "done")]
    with stopping_after(1, database.name), pytest.raises(Stopped):
        merge(
            table,
            frame(updated_rows),
            frame(ROWS[:1] + updated_rows).select("key", "state"),
        )
    table.recover()
    if not partition_by:
        # An unpartitioned table is swapped atomically, and the merge failed before the swap.
        assert_rows_equal(table.read(), ROWS)
        merge(
            table,
            frame(updated_rows),
            frame(ROWS[:1] + updated_rows).select("key", "state"),
        )
    assert_rows_equal(table.read(), ROWS[1:] + updated_rows)

    table.append(frame(ROWS[:1]))
    table.recover()
    assert_rows_equal(table.read(), ROWS + updated_rows)


@pytest.mark.parametrize("partition_by", [[], ["state"]])
def test_interrupted_merge_does_not_revert_later_overwrite(
    database, frame, partition_by
):
    table = database.table("things", partition_by)
    table.overwrite(frame(ROWS))
    with stopping_after(1, database.name), pytest.raises(Stopped):
        merge(table, frame(ROWS[1:]), frame(ROWS).select("key", "state"))
    table.overwrite(frame(ROWS[:1]))
    table.recover()
    assert_rows_equal(table.read(), ROWS[:1])


@pytest.mark.parametrize("partition_by", [[], ["state"]])
def test_append_new_deduplicates_by_key(database, frame, partition_by):
    table = database.table("things", partition_by)
    for rows in (ROWS[:2] * 2, [], ROWS[1:3] * 2):
        append_new(table, frame(rows), "key")
    assert_rows_equal(table.read(), ROWS[:3])


def test_upsert_table_returns_latest_rows_before_and_after_compaction(
    spark, database, frame
):
    table = UpsertTable(database, "things", ("key",), settle_every=2)
    latest_by_key = {}
    for batch_id, rows in enumerate(
        [ROWS, [("a", 10, None)], [(None, 40, "x"), ("d", 5, "x")], [("d", 50, "y")]]
    ):
        assert (
            run_with_injected_failures(
                partial(table.upsert, frame(rows), batch_id), database.name
            )
            > 0
        )
        latest_by_key |= {row[0]: row for row in rows}
        assert_rows_equal(
            spark.sql(f"SELECT * FROM {database.name}.things"), latest_by_key.values()
        )
    assert_rows_equal(table.settled.read(), latest_by_key.values())
    assert_rows_equal(
        UpsertTable(
            Database(spark, "later", database.location), "things", ("key",)
        ).read(),
        latest_by_key.values(),
    )


def test_small_upsert_does_not_rewrite_large_table(spark, database, frame):
    table = UpsertTable(database, "things", ("key",), settle_every=1)
    table.settled.overwrite(
        spark.range(5000).selectExpr(
            "md5(string(id)) AS key", "int(id) AS amount", "'' AS state"
        )
    )
    files_before = list_data_files(Path(database.location, "things_settled.0"))
    table.upsert(frame(ROWS), 0)
    assert table.settled.folder.endswith(".0")
    assert (
        files_before
        and list_data_files(Path(database.location, "things_settled.0")) == files_before
    )
    assert table.read().count() == 5000 + len(ROWS)
