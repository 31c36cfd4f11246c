"""Key-based appends, merges and upserts. All operations are safe to retry after a failure."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shoplore.operators.keys import latest_per_key, prefilter_by_keys, anti_join
from shoplore.runtime import DataFrameSummary
from shoplore.sources import files
from shoplore.sources.tables import Database, Table

# Default number of hash partitions for tables that are looked up by key. A batch reads only the buckets containing its
# keys, so a large shop with small batches should use more.
NUM_BUCKETS = 16

COMPACT_EVERY = 10


def bucket_column_name(buckets: int) -> str:
    """Return the bucket column name. It includes the bucket count, so a different count fails schema validation."""
    return f"bucket_of_{buckets}"


def bucket_for_key(key: str, buckets: int) -> Column:
    """Return the hash bucket of `key` as a partition column."""
    return (
        pmod(xxhash64(key), lit(buckets))
        .cast("string")
        .alias(bucket_column_name(buckets))
    )


def append_versions(
    table: Table, rows: DataFrame, key: str, version_column: str, batch_id: int
) -> DataFrame:
    """Append new record versions and return all rows in the affected partitions.

    Every `COMPACT_EVERY` batches, these partitions are compacted to the latest version per key.
    """
    table.append(rows)
    partitions = table.partitions_of(rows)
    if partitions and (batch_id + 1) % COMPACT_EVERY == 0:
        table.replace(
            latest_per_key(table.read_partitions(partitions), [key], version_column),
            partitions,
        )
    return table.read_partitions(partitions)


def find_new_rows(
    table: Table, rows: DataFrame, key: str, summary: DataFrameSummary | None = None
) -> DataFrame:
    """Deduplicate `rows` by `key` and return those whose key is not in the table.

    Only the partitions of the incoming rows are scanned, so rows with the same key must map to the same partition, as
    exact duplicates do. Pass a `summary` over the partition columns to avoid rescanning `rows` to find those partitions
    and count the keys.
    """
    deduplicated_df = rows.dropDuplicates([key])
    if not table.exists():
        return deduplicated_df
    partitions_df, row_count = (
        (summary.values, summary.count) if summary else (rows, None)
    )
    existing_df = (
        table.read_partitions(table.partitions_of(partitions_df))
        if table.partition_by
        else table.read()
    )
    return deduplicated_df.join(
        prefilter_by_keys(existing_df, rows, key, count=row_count), key, "left_anti"
    )


def append_new(table: Table, rows: DataFrame, key: str) -> None:
    """Append one row for each key that is not already in the table. Keys must be non-null."""
    table.append(find_new_rows(table, rows, key))


def merge(table: Table, rows: DataFrame, affected_keys_df: DataFrame) -> None:
    """Delete existing rows that match `affected_keys_df` on all its columns (null-safe), and insert `rows`.

    For a partitioned table, `affected_keys_df` must include the partition columns and cover every partition in `rows`.
    Only the affected partitions are read and rewritten.
    """
    if not table.exists():
        table.append(rows)
    elif not table.partition_by:
        table.replace(
            anti_join(
                table.read(), affected_keys_df, affected_keys_df.columns
            ).unionByName(rows)
        )
    elif partitions := table.partitions_of(affected_keys_df):
        unchanged_df = anti_join(
            table.read_partitions(partitions),
            affected_keys_df,
            affected_keys_df.columns,
        )
        table.replace(unchanged_df.unionByName(rows), partitions)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for frequent upserts whose keys have no partition locality. Key columns must come first.

    Merging each batch would rewrite the whole table, so upserts are appended to a change table, and `name` is a view
    that applies them to the base table. Every `settle_every` batches, the changes are compacted into the base table if
    they have reached `settle_share` of its size. This keeps the bytes written proportional to the changes.
    """

    database: Database
    name: str
    keys: tuple[str, ...]
    settle_every: int = 10
    settle_share: float = 0.2

    @property
    def settled(self) -> Table:
        """The base table, containing the rows as of the last compaction."""
        return self.database.table(f"{self.name}_settled")

    def read(self) -> DataFrame:
        """Read the current rows, including changes that have not been compacted yet."""
        self._declare_view()
        return self.database.read(self.name)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert `rows` by key. Batch IDs must increase, although the latest batch may be replayed."""
        self._changes.append(rows.withColumn("batch_id", lit(batch_id).cast("bigint")))
        if (batch_id + 1) % self.settle_every == 0 and self._is_worth_settling():
            self.settle()
        self._declare_view()

    def settle(self) -> None:
        """Compact all changes into the base table, so that reads only need a scan."""
        if self._changes.exists():
            self.settled.overwrite(self.read())
            self._declare_view()
            self._changes.overwrite(self._changes.read().limit(0))

    @property
    def _changes(self) -> Table:
        return self.database.table(f"{self.name}_changes")

    def _is_worth_settling(self) -> bool:
        base_size, changes_size = (
            files.get_size_bytes(table.spark, table.folder)
            for table in (self.settled, self._changes)
        )
        return changes_size >= self.settle_share * base_size

    def _declare_view(self) -> None:
        keys = ", ".join(self.keys)
        changes_table = self._changes.identifier
        join_condition = " AND ".join(
            f"settled.{key} <=> changed.{key}" for key in self.keys
        )
        latest_sql = f"max_by(struct(* EXCEPT ({keys}, batch_id)), batch_id) AS latest"
        base_sql = f"SELECT * FROM {self.settled.identifier} AS settled"
        changes_sql = f"SELECT {keys}, latest.* FROM (SELECT {keys}, {latest_sql} FROM {changes_table} GROUP BY {keys})"
        if not self._changes.exists():
            self.database.create_view(self.name, base_sql, [self.settled])
        elif not self.settled.exists():
            self.database.create_view(self.name, changes_sql, [self._changes])
        else:
            merged_sql = f"{base_sql} ANTI JOIN {changes_table} AS changed ON {join_condition} UNION ALL {changes_sql}"
            self.database.create_view(
                self.name, merged_sql, [self.settled, self._changes]
            )
