"""Tests for the resume and restart behaviour of multi-stage runs."""

import pytest

from noticemart.runs import Run
from noticemart.settings import DEFAULT_SETTINGS


@pytest.fixture
def executed(spark, output_dir):
    """Provide a function that runs stub stages and returns the names of those called."""

    def run_stages(stage_names: str, data_dir: str = "input", failing: str = "") -> str:
        called_stages = []

        def run_stub_stage(name: str):
            called_stages.append(name)
            if name == failing:
                raise ConnectionError("cluster lost")
            return spark.range(0)

        run = Run.start(spark, data_dir, output_dir, DEFAULT_SETTINGS)
        run.execute(
            "job",
            {name: lambda _, name=name: run_stub_stage(name) for name in stage_names},
        )
        return "".join(called_stages)

    return run_stages


def test_completed_run_is_not_resumed_regardless_of_stages(executed):
    assert [executed(stage_names) for stage_names in ("ab", "abc", "ab")] == [
        "ab",
        "abc",
        "ab",
    ]


def test_failed_run_resumes_only_with_same_input(executed):
    with pytest.raises(ConnectionError):
        executed("abc", failing="b")
    assert [executed("abc", "other input"), executed("abc"), executed("abc")] == [
        "abc",
        "bc",
        "abc",
    ]
