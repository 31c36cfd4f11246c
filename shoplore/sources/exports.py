"""Access to Parquet exports, each stored as a file or directory named `<export>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplore.sources import files
from shoplore.sources.schemas import EXPORT_SCHEMAS, SOURCE_EXPORTS


@dataclass(frozen=True)
class ExportReader:
    """A reader for the Parquet exports in a directory."""

    spark: SparkSession
    folder: str

    def path(self, export: str) -> str:
        """Return the path of an export."""
        return f"{self.folder}/{export}.parquet"

    def read(self, export: str) -> DataFrame:
        """Read an export with its declared schema, treating timestamps without a time zone as UTC."""
        files.require_paths(self.spark, {export: self.path(export)})
        return self.spark.read.schema(EXPORT_SCHEMAS[export]).parquet(self.path(export))

    def sources(self, *sources: str) -> dict[str, DataFrame]:
        """Check that all given sources exist and return their raw DataFrames, keyed by source name."""
        files.require_paths(
            self.spark,
            {source: self.path(SOURCE_EXPORTS[source]) for source in sources},
        )
        return {source: self.read(SOURCE_EXPORTS[source]) for source in sources}
