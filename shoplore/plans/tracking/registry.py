"""Model registry that maps model names and versions to training runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when

from shoplore.plans.tracking.runs import RunLog, newest_first
from shoplore.runtime import literal_rows
from shoplore.sources import schemas
from shoplore.sources.files import MissingSourceError
from shoplore.sources.tables import Table

REGISTRY_TABLE = "model_registry"

_URI_SCHEME = "runs:/"


def register_latest(
    runs: DataFrame,
    registry: Table,
    *,
    experiment: str,
    model_name: str,
    artifact: str,
    once_since: datetime | None = None,
) -> int | None:
    """Register an experiment's latest run, regardless of status, as the next version of a model.

    Returns the version, or None if the experiment has no runs. Gaps in version numbers are not filled, and a run may be
    registered more than once. Pass `once_since` to make retries idempotent: if the run was already registered for this
    model at or after that time, the existing version is returned.
    """
    if not registry.exists():
        registry.overwrite(literal_rows(registry.spark, [], schemas.REGISTRY_SCHEMA))
    run_id = (
        runs.filter(col("experiment") == experiment)
        .agg(min_by("run_id", newest_first()))
        .first()[0]
    )
    if run_id is None:
        return None

    is_retry = (col("run_id") == run_id) & (col("registered_at") >= lit(once_since))
    versions = registry.read().filter(col("model_name") == model_name)
    latest, existing = versions.agg(
        F.max("model_version"), F.max(when(is_retry, col("model_version")))
    ).first()
    if existing is not None:
        return existing

    entry = {
        "model_name": model_name,
        "model_version": (latest or 0) + 1,
        "run_id": run_id,
        "model_uri": f"{_URI_SCHEME}{run_id}/{artifact}",
        "registered_at": datetime.now(UTC),
    }
    registry.append(literal_rows(registry.spark, [entry], schemas.REGISTRY_SCHEMA))
    return entry["model_version"]


def get_registered_model_path(
    registry: DataFrame, log: RunLog, model_name: str, version: int | None = None
) -> str:
    """Return the artifact path of a registered model version, defaulting to the latest version."""
    versions = registry.filter(col("model_name") == model_name)
    if version is not None:
        versions = versions.filter(col("model_version") == version)
    uri = versions.agg(max_by("model_uri", "model_version")).first()[0]
    if uri is None:
        version_label = "version" if version is None else f"version {version}"
        raise MissingSourceError(f"The registry has no {version_label} of {model_name}")
    return log.model_folder(*uri.removeprefix(_URI_SCHEME).split("/", 1))
