"""Tests for the run log and the model registry."""

from datetime import UTC, datetime

import pytest

from shoplore.plans.tracking.registry import (
    REGISTRY_TABLE,
    register_latest,
    get_registered_model_path,
)
from shoplore.plans.tracking.runs import Run, RunLog, explode_run_entries
from shoplore.sources.files import MissingSourceError
from tests.comparing import assert_rows_equal


def test_recording_duplicate_run_keeps_first_record(lake):
    run_log = RunLog.of(lake)
    for rmse in (1.5, 9.0):
        run_log.record(
            Run(
                "trial",
                "first",
                {"rank": 10},
                "run-1",
                {"rmse": rmse, "auc": None, "r2": float("nan")},
            )
        )
    assert_rows_equal(
        explode_run_entries(run_log.table.read()).select(
            "run_id", "entry_name", "param_value", "metric_value"
        ),
        [
            ("run-1", "rank", "10", None),
            ("run-1", "rmse", None, 1.5),
            ("run-1", "r2", None, None),
        ],
    )


def test_versions_increment_and_resolve_to_model_paths(lake):
    run_log = RunLog.of(lake)
    registry = lake.operations.table(REGISTRY_TABLE)

    def register(**options):
        return register_latest(
            run_log.table.read(),
            registry,
            experiment="trial",
            model_name="m",
            artifact="a",
            **options
        )

    run_log.record(Run("another trial", "", {}))
    assert register() is None
    run_log.record(Run("trial", "", {}, "earlier"))
    assert register() == 1
    run_log.record(Run("trial", "", {}, "later"))
    retry_started_at = datetime.now(UTC)
    assert [
        register(once_since=retry_started_at),
        register(once_since=retry_started_at),
        register(),
    ] == [2, 2, 3]

    assert get_registered_model_path(
        registry.read(), run_log, "m"
    ) == run_log.model_folder("later", "a")
    assert get_registered_model_path(
        registry.read(), run_log, "m", 1
    ) == run_log.model_folder("earlier", "a")
    with pytest.raises(MissingSourceError, match="no version 4 of m"):
        get_registered_model_path(registry.read(), run_log, "m", 4)


def test_metrics_are_rounded_in_log_message_but_stored_at_full_precision(lake, caplog):
    run_log = RunLog.of(lake)
    run = Run("churn_prediction", "trial", {})
    run.metrics.update(auc=2 / 3, rows=12, r2=None)
    with caplog.at_level("INFO", "shoplore"):
        run_log.record(run)
    assert caplog.messages[-1].endswith("auc 0.6667, rows 12, r2 None")
    assert dict(run_log.table.read().first().run_metrics)["auc"] == 2 / 3
