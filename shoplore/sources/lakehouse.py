"""The standard lakehouse layout for a shop's data under one root directory."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from shoplore.runtime import get_scratch_dir
from shoplore.sources import files
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.tables import Database


@dataclass(frozen=True)
class Lakehouse:
    """A raw zone, three databases named `<name>_<layer>`, model artifacts and streaming checkpoints."""

    spark: SparkSession
    root: str
    name: str = "shop"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Return a new, empty lakehouse in the shared scratch directory, isolated from other runs."""
        name = _generate_name()
        return cls(spark, f"{get_scratch_dir(spark)}/{name}", name)

    @classmethod
    def found_at(cls, spark: SparkSession, root: str) -> "Lakehouse | None":
        """Open the lakehouse at `root` under a unique name, or return None if it has no silver layer."""
        return (
            cls(spark, root, _generate_name())
            if files.exists(spark, f"{root}/silver")
            else None
        )

    @property
    def raw(self) -> RawZone:
        """The raw zone, which stores the sources as CSV."""
        return RawZone(self.spark, f"{self.root}/raw")

    @cached_property
    def silver(self) -> Database:
        """The database of typed and cleaned source tables."""
        return self._database("silver")

    @cached_property
    def gold(self) -> Database:
        """The database of features, predictions and reports."""
        return self._database("gold")

    @cached_property
    def operations(self) -> Database:
        """The database of operational metadata: training runs, registered models and completed stages."""
        return self._database("operations")

    @property
    def models_folder(self) -> str:
        """The root directory for the model artifacts of training runs."""
        return f"{self.root}/models"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _database(self, layer: str) -> Database:
        return Database(self.spark, f"{self.name}_{layer}", f"{self.root}/{layer}")


def _generate_name() -> str:
    return f"shop_{uuid4().hex[:12]}"
