"""Resuming the stage runner after a failure, and the strategy table's guards.

Stage functions and segment rows below are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from cartlens.plans import stages


def test_run_all_stages_resumes_at_the_failed_stage(spark, monkeypatch):
    calls = {"first": 0, "second": 0, "third": 0}
    broken = {"second": True}

    def first(spark, folder):
        calls["first"] += 1

    def second(spark, folder):
        calls["second"] += 1
        if broken["second"]:
            raise RuntimeError("made-up failure for the test")

    def third(spark, folder):
        calls["third"] += 1

    monkeypatch.setattr(stages, "STAGES", (("first", first), ("second", second), ("third", third)))
    folder = tempfile.mkdtemp(prefix="stages-input-")
    with pytest.raises(stages.StageFailed, match="second"):
        stages.run_all_stages(spark, folder)
    broken["second"] = False
    run2 = [(r["stage"], r["status"]) for r in stages.run_all_stages(spark, folder).collect()]
    assert run2 == [("first", "skipped"), ("second", "done"), ("third", "done")]
    run3 = [r["status"] for r in stages.run_all_stages(spark, folder).collect()]
    assert run3 == ["skipped", "skipped", "skipped"]
    assert calls == {"first": 1, "second": 2, "third": 1}
    with open(f"{folder}/new_file", "w") as f:
        f.write("x")
    assert [r["status"] for r in stages.run_all_stages(spark, folder).collect()] == ["done"] * 3
