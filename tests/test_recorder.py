"""Tests for opening and closing runs while observations are being ingested."""

import pytest

from changewake.streaming.feeds import FileFeed
from changewake.streaming.recorder import RunRecorder
from changewake.streaming.runner import await_streams
from tests.builders import at, write_feed_file
from tests.compare import assert_same_rows


def test_rejects_invalid_runs(spark, tmp_path):
    recorder = RunRecorder(spark, str(tmp_path))
    run_id = recorder.open_run("drasi", "max")
    invalid_runs = {
        "unknown approach": ("Drasi", "max"),
        "unknown stage": ("drasi", "rest"),
        "exists already": ("debezium", "max", run_id),
    }
    for expected_error, run_args in invalid_runs.items():
        with pytest.raises(ValueError, match=expected_error):
            recorder.open_run(*run_args)
    with pytest.raises(ValueError, match="does not exist"):
        recorder.close_run("other")
    assert_same_rows(
        recorder.runs.read().select("run_id", "ended_at"), [(run_id, None)]
    )


def test_retroactively_closed_run_links_observations_by_event_time(spark, tmp_path):
    recorder = RunRecorder(spark, f"{tmp_path}/store")

    def ingest_observations(*seconds: int) -> None:
        rows = [
            {
                "id": second,
                "approach": "drasi",
                "observed_at": at(second),
                "latency_ms": second,
            }
            for second in seconds
        ]
        feed_dir = write_feed_file(tmp_path / "feed", "benchmark_events", rows)
        await_streams(recorder.start(FileFeed(spark, feed_dir, "benchmark_events")))

    recorder.open_run("drasi", "max", "r", at(0))
    ingest_observations(1, 5)
    recorder.close_run("r", at(5))
    ingest_observations(2)
    run_links_df = recorder.observations().select("id", "run_id")
    assert_same_rows(run_links_df, [(1, "r"), (2, "r"), (5, None)])
    assert_same_rows(recorder.read().select("events", "median_ms"), [(2, 1.5)])
