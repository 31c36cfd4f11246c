"""Tests for resolving and cleaning up a session's shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shoplore import runtime


def create_mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.fixture
def at_exit(monkeypatch):
    callbacks = []
    monkeypatch.setattr(runtime, "atexit", Mock(register=callbacks.append))
    return callbacks


def test_local_session_temp_dir_is_removed_at_exit(at_exit):
    scratch_dir = Path(runtime.get_scratch_dir(create_mock_session("local[2]", {})))
    (scratch_dir / "rows").write_text("")
    (cleanup,) = at_exit
    cleanup()
    assert not scratch_dir.exists()


def test_configured_scratch_dir_is_never_cleaned_up(at_exit):
    session = create_mock_session(
        "yarn", {runtime.CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}
    )
    assert runtime.get_scratch_dir(session) == "hdfs:///scratch" and not at_exit
