"""File-backed catalog tables. Each table supports only one writer at a time."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json, when
from pyspark.sql.types import StructType

from shoplore.functions.parsing import quoted
from shoplore.sources import files
from shoplore.sources.schemas import SchemaMismatchError

# Metadata files stored with the data: the table layout, the manifest of a fully staged write, and its commit marker.
_LAYOUT_FILE = "_layout.json"
_STAGED_FILE = "_staged.json"
_CLOSED_MARKER = "_closed"

# A raw string is used as a partition value only if it is a safe directory name on every file system. Other values go
# to a shared fallback partition, with the original preserved in a separate column.
_SAFE_PARTITION_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"
_FALLBACK_PARTITION_VALUE = "__other__"
_ORIGINAL_VALUE_COLUMN = "_partition_text"

_attach_locks = defaultdict(Lock)


@dataclass(frozen=True)
class Database:
    """A catalog database. If `location` is omitted, tables are stored at the location assigned by the catalog."""

    spark: SparkSession
    name: str
    location: str | None = None
    file_format: str = "parquet"

    def create(self) -> None:
        """Create the database if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}"
        if self.location:
            self.spark.sql(f"{statement} LOCATION :folder", {"folder": self.folder})
        else:
            self.spark.sql(statement)

    @cached_property
    def folder(self) -> str:
        """The database directory. Raises `ValueError` if `location` conflicts with the location in the catalog."""
        requested_path = self.location and files.qualify_path(self.spark, self.location)
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            if requested_path:
                return requested_path
            self.create()
        catalog_path = files.uri_to_path(
            self.spark, self.spark.catalog.getDatabase(quoted(self.name)).locationUri
        )
        if requested_path and requested_path != catalog_path:
            raise ValueError(
                f"The database {self.name} lies at {catalog_path}; choose another name for {requested_path}"
            )
        return catalog_path

    def table(
        self, name: str, partition_by: Sequence[str] = (), *, raw_text: bool = False
    ) -> "Table":
        """Return a handle to a table, which may not exist yet. Only writers need `partition_by` and `raw_text`."""
        return Table(self, name, tuple(partition_by), raw_text and bool(partition_by))

    def read(self, name: str) -> DataFrame:
        """Read an existing table."""
        return self.table(name).read()

    def create_view(self, name: str, query: str, tables: Sequence["Table"]) -> None:
        """Create or replace a view over `tables`, refreshing their catalog entries first."""
        for table in tables:
            table.read()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table(name).identifier} AS {query}"
        )


@dataclass(frozen=True)
class Table:
    """A table, optionally partitioned by low-cardinality string columns.

    Full overwrites alternate between two directories, always writing to the inactive one. A layout file with the schema
    and an increasing generation number is written last and commits the overwrite atomically. A session with a stale
    catalog entry re-registers the table on first use.

    With `raw_text`, the first partition column may contain arbitrary strings. Values that are unsafe as directory names
    go to the `__other__` partition, with the original kept in `_partition_text` and restored by `read`.
    """

    database: Database
    name: str
    partition_by: tuple[str, ...] = ()
    raw_text: bool = False

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the table."""
        return self.database.spark

    @property
    def identifier(self) -> str:
        """The table's quoted, database-qualified SQL identifier."""
        return f"{quoted(self.database.name)}.{quoted(self.name)}"

    @property
    def folder(self) -> str:
        """The data directory of the current generation."""
        return self._folder_of(self._layout().get("generation", 0))

    def exists(self) -> bool:
        """Return whether the table exists in storage or in the catalog. An interrupted first write does not count."""
        return bool(self._layout()) or self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._restored(self._stored())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct JSON-encoded partition keys for the rows in `df`."""
        partitions_df = self._as_stored(df).select(*self.partition_by).distinct()
        return {key for (key,) in partitions_df.select(self._partition_key()).collect()}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others from the scan."""
        return self._restored(
            self._stored().filter(self._partition_key().isin(*partitions))
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files. Unlike `repartition`, this splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def overwrite(self, df: DataFrame, *, replace_schema: bool = False) -> DataFrame:
        """Create or overwrite the table with `df`, and return the stored rows.

        `df` may read from this table. It is written once, and the old data stays readable until the write commits. The
        schema must match that of an existing table unless `replace_schema` is set.
        """
        self._write_anew(
            self._conform(df)
            if self.exists() and not replace_schema
            else self._as_stored(df)
        )
        return self._restored(self.spark.table(self.identifier)).selectExpr(
            *map(quoted, df.columns)
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        if self.exists():
            self.clustered(self._conform(df)).write.insertInto(self.identifier)
        else:
            self._write_anew(self.clustered(self._as_stored(df)))

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the whole table or the given `partitions` with `df`, which may read from this table.

        Multiple partitions cannot be swapped atomically, so their rows are written to a staging directory first. A
        failure during staging leaves the table unchanged; after a later failure, `recover` completes the write.
        """
        if partitions is None:
            self._write_anew(self.clustered(self._conform(df)))
            return
        self._conform(df)
        manifest = {"columns": _as_ddl(df.schema), "partitions": list(partitions)}
        with files.working_folder(
            self.spark, self._staging_folder, keep_on_failure=True
        ) as stage:
            df.write.parquet(f"{stage}/rows")
            files.write_note(
                self.spark, f"{stage}/{_STAGED_FILE}", json.dumps(manifest)
            )
            self._publish(stage, **manifest)

    def recover(self) -> None:
        """Complete interrupted writes. Jobs should call this on startup, before reading a table they modify."""
        if self.partition_by and self.exists():
            # A write may have failed after writing its files but before registering their partitions in the catalog.
            self._attach()
            self.spark.catalog.recoverPartitions(self.identifier)
        for stage in self._open_stages():
            self._publish(
                stage,
                **json.loads(
                    files.read_text_file(self.spark, f"{stage}/{_STAGED_FILE}")
                ),
            )

    @property
    def _staging_folder(self) -> str:
        """The staging directory, scoped to the current generation so that recovery never undoes a later overwrite."""
        return f"{self.database.folder}/_staging/{self.name}.{self._layout().get('generation', 0)}"

    def _open_stages(self) -> list[str]:
        return [
            stage
            for stage in files.list_dir(self.spark, self._staging_folder)
            if files.exists(self.spark, f"{stage}/{_STAGED_FILE}")
            and not files.exists(self.spark, f"{stage}/{_CLOSED_MARKER}")
        ]

    def _publish(self, stage: str, columns: str, partitions: list[str]) -> None:
        staged_df = self.spark.read.schema(columns).parquet(f"{stage}/rows")
        self.clustered(self._conform(staged_df)).write.insertInto(
            self.identifier, overwrite=True
        )
        for empty_partition in set(partitions) - self.partitions_of(staged_df):
            self._clear(empty_partition)
        files.write_note(self.spark, f"{stage}/{_CLOSED_MARKER}", "")

    def _folder_of(self, generation: int) -> str:
        return f"{self.database.folder}/{self.name}.{generation % 2}"

    def _layout(self) -> dict:
        """Return the layout metadata of the current generation, or an empty dict if there is none."""
        paths = [
            f"{self._folder_of(generation)}/{_LAYOUT_FILE}" for generation in (0, 1)
        ]
        layouts = [
            json.loads(files.read_text_file(self.spark, path))
            for path in paths
            if files.exists(self.spark, path)
        ]
        return max(layouts, key=lambda layout: layout["generation"], default={})

    def _write_anew(self, df: DataFrame) -> None:
        self.database.create()
        generation = self._layout().get("generation", -1) + 1
        layout = {
            "generation": generation,
            "columns": _as_ddl(df.schema),
            "partition_by": list(self.partition_by),
        }
        target_dir = self._folder_of(generation)
        writer = df.write.format(self.database.file_format).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(target_dir, mode="overwrite", partitionBy=list(self.partition_by))
        files.write_note(self.spark, f"{target_dir}/{_LAYOUT_FILE}", json.dumps(layout))
        self._attach()

    def _stored(self) -> DataFrame:
        self._attach()
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if not self.raw_text:
            return df
        column = self.partition_by[0]
        is_unsafe = ~col(column).rlike(_SAFE_PARTITION_PATTERN)
        partition_value = when(is_unsafe, _FALLBACK_PARTITION_VALUE).otherwise(
            df[column]
        )
        return df.withColumns(
            {
                column: partition_value,
                _ORIGINAL_VALUE_COLUMN: when(is_unsafe, df[column]),
            }
        )

    def _restored(self, stored_df: DataFrame) -> DataFrame:
        """Restore the original values of rows in the fallback partition.

        Uses a union of two scans instead of a conditional column, so filters on the column still prune partitions.
        """
        if _ORIGINAL_VALUE_COLUMN not in stored_df.columns:
            return stored_df
        column = self._layout()["partition_by"][0]
        is_fallback = col(column).eqNullSafe(_FALLBACK_PARTITION_VALUE)
        fallback_df = stored_df.filter(is_fallback).withColumn(
            column, col(_ORIGINAL_VALUE_COLUMN)
        )
        return (
            stored_df.filter(~is_fallback)
            .union(fallback_df)
            .drop(_ORIGINAL_VALUE_COLUMN)
        )

    def _clear(self, partition: str) -> None:
        spec = ", ".join(f"{quoted(name)} = ?" for name in self.partition_by)
        null_literals = ", ".join(
            "NULL"
            for _ in self.spark.table(self.identifier).drop(*self.partition_by).columns
        )
        statement = f"INSERT OVERWRITE {self.identifier} PARTITION ({spec}) SELECT {null_literals} WHERE false"
        self.spark.sql(statement, json.loads(partition))

    def _partition_key(self) -> Column:
        return to_json(array(*self.partition_by))

    def _conform(self, df: DataFrame) -> DataFrame:
        self._attach()
        df = self._as_stored(df)
        expected = _column_types(self.spark.table(self.identifier).schema)
        actual = _column_types(df.schema)
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.identifier} has the columns {expected}, not {actual}"
            )
        return df.selectExpr(*map(quoted, expected))

    def _attach(self) -> None:
        """Point the catalog at the current generation. The lock is needed as jobs read a table from several threads."""
        with _attach_locks[self.identifier]:
            layout = self._layout()
            catalog = self.spark.catalog
            is_registered = catalog.tableExists(self.identifier)
            if not layout and not is_registered:
                raise files.MissingSourceError(
                    f"Missing table: {self.identifier} ({self.database.folder})"
                )
            registered_label = (
                is_registered and catalog.getTable(self.identifier).description
            )
            if layout and registered_label != _generation_label(layout["generation"]):
                self.database.create()
                self._register(**layout)

    def _register(
        self, generation: int, columns: str, partition_by: Sequence[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING {self.database.file_format} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :folder COMMENT :label",
            {
                "folder": self._folder_of(generation),
                "label": _generation_label(generation),
            },
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.identifier)


def _generation_label(generation: int) -> str:
    return f"generation {generation}"


def _as_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
