"""The raw (bronze) zone, which stores each shop source as CSV with a header."""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoplore.runtime import run_concurrently
from shoplore.sources import files
from shoplore.sources.schemas import SOURCE_COLUMNS, SchemaMismatchError, string_schema

# Use RFC 4180 quoting and preserve whitespace, so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap the file size, since a multiline CSV file is not splittable and is read by a single task.
_ROWS_PER_FILE = 500_000

# Alternative header names accepted for declared columns.
_COLUMN_ALIASES = {"event_timestamp": "timestamp"}

# Declared columns that no job depends on. They are filled with nulls if missing from a source.
_OPTIONAL_COLUMNS = (
    "customer_zip_code_prefix",
    "product_weight_g",
    "product_description",
)


@dataclass(frozen=True)
class RawZone:
    """A reader and writer for the CSV sources under `base_path`.

    Each source is stored in `<base_path>/<source>`, unless `locations` maps it to another relative file or directory.
    Sources listed in `single_line` must have no multiline values, which lets Spark split their large files.
    """

    spark: SparkSession
    base_path: str
    locations: Mapping[str, str] = field(default_factory=dict)
    single_line: tuple[str, ...] = ()

    def path(self, source: str) -> str:
        """Return the path of a source."""
        return f"{self.base_path}/{self.locations.get(source, source)}"

    def sources(self, *sources: str) -> dict[str, DataFrame]:
        """Return raw DataFrames keyed by source name, failing fast if a source or required column is missing."""
        files.require_paths(
            self.spark, {source: self.path(source) for source in sources}
        )
        return dict(zip(sources, run_concurrently(self.spark, self.read, sources)))

    def land(self, source_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple sources concurrently."""
        run_concurrently(
            self.spark,
            lambda source: self.write(source, source_dfs[source]),
            source_dfs,
        )

    def write(self, source: str, rows: DataFrame) -> None:
        """Overwrite a source with `rows`."""
        writer = rows.write.options(
            **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.csv(self.path(source), mode="overwrite")

    def read(self, source: str, *, infer_types: bool = False) -> DataFrame:
        """Read a source's declared columns and any extra columns as strings.

        Column order and extra columns may vary between files; extra columns are null for files that lack them.
        `infer_types` enables schema inference, which takes an additional pass and is intended for exploration.
        """

        def read_group(paths: list[str]) -> DataFrame:
            reader = self.spark.read.options(**_CSV_OPTIONS, enforceSchema=False)
            schema = None if infer_types else string_schema(reader.csv(paths).columns)
            df = reader.csv(
                paths,
                schema=schema,
                inferSchema=infer_types,
                multiLine=source not in self.single_line,
            )
            return self._as_declared(source, df)

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_group, self._by_header(source)),
        )

    def _by_header(self, source: str) -> list[list[str]]:
        """Return glob patterns for the source's files, grouped by header line."""
        paths = sorted(
            files.uri_to_path(self.spark, uri)
            for uri in self.spark.read.text(self.path(source)).inputFiles()
        )
        paths_by_header = defaultdict(list)
        for path, header in zip(
            paths,
            run_concurrently(self.spark, partial(files.first_line, self.spark), paths),
        ):
            if header or files.get_size_bytes(self.spark, path):
                paths_by_header[header].append(
                    re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
                )
        return (
            list(paths_by_header.values())
            if len(paths_by_header) > 1
            else [[self.path(source)]]
        )

    def _as_declared(self, source: str, rows: DataFrame) -> DataFrame:
        missing = [name for name in SOURCE_COLUMNS[source] if name not in rows.columns]
        renames = {
            _COLUMN_ALIASES[name]: name
            for name in missing
            if _COLUMN_ALIASES.get(name) in rows.columns
        }
        null_columns = {
            name: lit(None).cast("string")
            for name in missing
            if name in _OPTIONAL_COLUMNS
        }
        if missing_required := [
            name for name in missing if name not in (*renames.values(), *null_columns)
        ]:
            raise SchemaMismatchError(
                f"The header of {self.path(source)} lacks {', '.join(missing_required)}"
            )
        return rows.withColumnsRenamed(renames).withColumns(null_columns)
