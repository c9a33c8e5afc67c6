"""Tests for streaming jobs with an idle feed and for relay-controlled runs."""

import threading
import time
from datetime import datetime, timedelta, timezone

import pytest

from tagtide import BoardSettings
from tagtide.cli import main
from tagtide.plans.relay_pages import table_page_state
from tagtide.sources.tables import stream_table
from tagtide.streaming.publishers import GlobalBoardPublisher, TrendingBoardsApp
from tagtide.streaming.relayed import RelayControlledRuns
from tests.tables import (
    at,
    to_multiset,
    write_stream_file,
    message,
    collect_records,
    rows,
)

SHORT_WINDOW_SETTINGS = BoardSettings(window_s=3, slide_s=1)


def follow_until(job, min_boards, stream_df=None):
    """Run the job until it has published at least `min_boards` boards, stops or times out."""
    stop_event = threading.Event()
    original_publish = job.publish

    def publish_and_count(*args):
        original_publish(*args)
        if job.messages.read().count() >= min_boards:
            stop_event.set()

    job.publish, job.silence_grace_s = publish_and_count, 0
    job.follow(stop_event, stream_df, duration_s=180)


def entries_by_window(job):
    window_ends, entry_counts, _ = zip(*sorted(rows(job.messages.read()).elements()))
    assert {
        later - earlier for earlier, later in zip(window_ends, window_ends[1:])
    } == {timedelta(seconds=1)}
    return entry_counts


def test_single_message_yields_twelve_boards_then_empty_boards(spark, tmp_path):
    write_stream_file(
        tmp_path,
        "messages",
        [message(1, 0, "#a", received_at=datetime.now(timezone.utc))],
    )
    job = GlobalBoardPublisher(
        spark, str(tmp_path), settings=BoardSettings(window_s=12, slide_s=1)
    )
    follow_until(job, 14)
    assert entries_by_window(job)[:14] == (1,) * 12 + (0, 0)
    assert max(rows(job.result()))[0] <= datetime.now(timezone.utc)


def test_backlog_is_not_late_and_job_recovers_from_crash_while_idle(spark, tmp_path):
    class CrashingPublisher(GlobalBoardPublisher):
        def publish(self, panes, windows, batch_id):
            super().publish(panes, windows, batch_id)
            if windows.last > at(20).timestamp():
                raise RuntimeError("crash on purpose")

    for second in (0, 10, 20):
        write_stream_file(tmp_path, "messages", [message(second, second, "#a")])
        time.sleep(0.01)
    job_args = spark, str(tmp_path), str(tmp_path / "out"), SHORT_WINDOW_SETTINGS
    with pytest.raises(RuntimeError, match="crash on purpose"):
        follow_until(
            CrashingPublisher(*job_args),
            99,
            stream_table(spark, str(tmp_path), "messages", files_per_batch=1),
        )

    write_stream_file(tmp_path, "messages", [message(4, 300, "#b")])
    job = GlobalBoardPublisher(*job_args)
    job.run()
    assert entries_by_window(job) == ((1,) * 3 + (0,) * 7) * 3 + (0,) * 270 + (1,) * 3
    assert not rows(job.late_counts.read())


def test_stop_when_idle_ends_run_on_inactive_feed(spark, tmp_path):
    write_stream_file(tmp_path, "messages", [message(1, 0, "#a")])
    options = f"--data {tmp_path} --output {tmp_path}/out --window-s 3 --slide-s 1 --duration 180 --stop-when-idle"
    start_time = time.monotonic()
    main(["stream", "trending_boards_app", *options.split()])
    assert time.monotonic() - start_time < 180
    assert min(
        rows(spark.read.parquet(f"{tmp_path}/out/relay/stops").select("received_at"))
    ) == (at(8),)


def test_persisted_stop_ends_only_current_run(spark, tmp_path):
    write_stream_file(tmp_path, "messages", [message(1, 0, "#a"), message(2, 6, None)])
    job_args = spark, str(tmp_path), str(tmp_path / "out"), SHORT_WINDOW_SETTINGS
    job = RelayControlledRuns(*job_args)
    follow_until(job, 99)
    assert job.has_ended() and entries_by_window(job) == (1, 1, 1, 0, 0, 0, 0, 0)

    write_stream_file(tmp_path, "messages", [message(3, 9, "#b")])
    result = sorted(
        rows(
            RelayControlledRuns(*job_args)
            .run()
            .select("window_end", "run_no", "action", "tag")
        )
    )
    expected_tags = [None, *["#b"] * 3, *[None] * 4]
    assert result[7] == (at(8), 1, "stop", None)
    assert result[8:] == [
        (at(end), 2, "stop" if end == 16 else "forward", tag)
        for end, tag in enumerate(expected_tags, 9)
    ]


def test_new_run_excludes_messages_from_previous_run(spark, data_folder):
    messages = [message(1, 0, None), message(2, 4, "#old"), message(3, 6, "#new")]
    result_df = RelayControlledRuns(
        spark, data_folder(messages=messages), settings=SHORT_WINDOW_SETTINGS
    ).run()
    assert sorted(
        rows(result_df.filter("tag IS NOT NULL OR action = 'stop'").drop("rank", "n"))
    ) == [
        (at(5), 1, "stop", "#old"),
        *[(at(end), 2, "forward", "#new") for end in (7, 8, 9)],
        (at(13), 2, "stop", None),
    ]


def test_app_messages_reach_page_through_relay(spark, data_folder):
    messages = [
        message(1, 0, '#"é #b #b'),
        message(2, 0, "#b", "ja"),
        message(3, 0, "#c", None),
        message(4, 1, None),
    ]
    app = TrendingBoardsApp(
        spark, data_folder(messages=messages), settings=SHORT_WINDOW_SETTINGS
    )
    app.on_idle = pytest.fail
    app.catch_up()
    languages = [{"code": "en", "status": "beta", "name": "English"}]
    page_df = table_page_state(
        spark,
        data_folder(
            relay_log=collect_records(app.relay.forwarded.read()), languages=languages
        ),
    )
    assert rows(
        page_df.dropna(subset="tag").select("name", "rank", "tag", "n")
    ) == to_multiset(
        (None, 1, "#b", 3),
        (None, 2, '#"é', 1),
        (None, 3, "#c", 1),
        ("English", 1, "#b", 2),
        ("English", 2, '#"é', 1),
    )
