"""Tests for the content and timing of job side outputs. The malformed input is synthetic."""

import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import BoardSettings
from tagtide.plans.backfill import board_history_backfill
from tagtide.plans.configured import configured_boards
from tagtide.plans.pages import console_board_lines
from tagtide.plans.relay_pages import chart_page_state, table_page_state
from tagtide.sources.heartbeat import with_heartbeat
from tagtide.sources.tables import read_table, stream_table
from tagtide.streaming.boards import DeduplicatedBoards, EventTimeBoards
from tagtide.streaming.counts import ArrivalClockCounts
from tagtide.streaming.feed import FeedIngest, FeedToBoards, MessageArchive
from tagtide.streaming.publishers import GlobalBoardPublisher, TrendingBoardsApp
from tagtide.streaming.relay import RelayForwarding
from tagtide.streaming.serving import LatestBoards
from tagtide.streaming.tag_events import RepostTagCredit
from tests.tables import (
    assert_matches_definition,
    at,
    to_multiset,
    write_stream_file,
    message,
    read_records,
    collect_records,
    rows,
    work_done,
)

SHORT_WINDOW_SETTINGS = BoardSettings(k=2, window_s=20, slide_s=10)


def make_raw_lines(*lines, start=0):
    return [
        {"line_id": line_id, "received_at": at(line_id), "line": line}
        for line_id, line in enumerate(lines, start)
    ]


def test_app_publishes_each_completed_slide(spark, tmp_path):
    app = TrendingBoardsApp(spark, str(tmp_path), settings=SHORT_WINDOW_SETTINGS)
    console_lines = []
    app.echo = console_lines.append
    write_stream_file(
        tmp_path,
        "messages",
        [
            message(1, 1, '#a #a #b #"'),
            message(2, 9, "#b #b", None),
            message(3, 10, "none"),
        ],
    )
    app.catch_up()
    global_payload = '[{"tag":"#b","count":3},{"tag":"#a","count":2}]'
    lang_payload = (
        '[{"topTags":[{"tag":"#b","count":2}]},'
        '{"lang":"en","topTags":[{"tag":"#a","count":2},{"tag":"#\\"","count":1}]}]'
    )
    assert rows(app.global_messages.read()) == to_multiset((at(10), 2, global_payload))
    assert rows(app.lang_messages.read()) == to_multiset((at(10), 2, lang_payload))
    assert console_lines == ["null :", " (#b,2)", "en :", ' (#a,2) (#",1)']

    app.finish()
    assert rows(app.global_messages.read()) == to_multiset(
        (at(10), 2, global_payload), (at(20), 2, global_payload), (at(30), 0, "[]")
    )
    assert rows(app.lang_messages.read()) == to_multiset(
        (at(10), 2, lang_payload), (at(20), 2, lang_payload), (at(30), 0, "[]")
    )


def test_job_rejects_changed_settings_and_input_after_finish(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_stream_file(data_dir, "messages", [message(1, 1, "#a")])
    first_result = rows(
        GlobalBoardPublisher(spark, data_dir, output_dir, SHORT_WINDOW_SETTINGS).run()
    )
    assert (
        rows(
            GlobalBoardPublisher(
                spark, data_dir, output_dir, SHORT_WINDOW_SETTINGS
            ).run()
        )
        == first_result
    )
    for changed_settings in (
        BoardSettings(),
        BoardSettings(window_s=20, slide_s=10, prefix="@"),
    ):
        with pytest.raises(ValueError, match="cannot continue"):
            GlobalBoardPublisher(spark, data_dir, output_dir, changed_settings)
    with pytest.raises(ValueError, match="cannot continue"):
        TrendingBoardsApp(spark, data_dir, output_dir, SHORT_WINDOW_SETTINGS)
    with pytest.raises(ValueError, match="cannot continue"):
        GlobalBoardPublisher(
            spark, data_dir, output_dir, SHORT_WINDOW_SETTINGS, lateness_s=30
        )

    write_stream_file(data_dir, "messages", [message(2, 2, "#b")])
    with pytest.raises(StreamingQueryException, match="was finished"):
        GlobalBoardPublisher(
            spark, data_dir, output_dir, SHORT_WINDOW_SETTINGS
        ).catch_up()


def test_heartbeat_keeps_job_publishing_while_feed_is_idle(spark, tmp_path):
    job = GlobalBoardPublisher(
        spark, str(tmp_path), settings=BoardSettings(window_s=2, slide_s=1)
    )
    write_stream_file(
        tmp_path,
        "messages",
        [message(1, 0, "#a", received_at=datetime.now(timezone.utc))],
    )
    query = job.start(
        with_heartbeat(stream_table(spark, str(tmp_path), "messages"), 0), every_s=1
    )
    try:
        deadline = time.monotonic() + 120
        while job.result().count() < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    window_ends, entry_counts, _ = zip(*sorted(rows(job.result()).elements()))
    assert entry_counts[:4] == (1, 1, 0, 0)
    assert {
        later - earlier for earlier, later in zip(window_ends, window_ends[1:])
    } == {timedelta(seconds=1)}


def test_allowed_lateness_includes_rows_from_next_batch(spark, tmp_path):
    job = GlobalBoardPublisher(
        spark, str(tmp_path), settings=SHORT_WINDOW_SETTINGS, lateness_s=5
    )
    for batch in (
        [message(1, 1, "#a"), message(2, 12, "#b")],
        [message(3, 8, "#a"), message(4, 21, None)],
    ):
        write_stream_file(tmp_path, "messages", batch)
        job.catch_up()
    assert rows(job.result()) == to_multiset((at(10), 1, '[{"tag":"#a","count":2}]'))


def test_processing_time_job_counts_each_row_once(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_stream_file(
        data_dir, "messages", [message(1, 9999, "#a #a #b"), message(2, 0, None)]
    )
    ArrivalClockCounts(spark, data_dir, output_dir).catch_up()
    write_stream_file(data_dir, "messages", [message(3, -9999, "#a")] * 2)
    result = rows(ArrivalClockCounts(spark, data_dir, output_dir).run())
    assert {tag: total for tag, total, *_ in result} == {"#a": 48, "#b": 12}
    assert all(
        12 <= windows <= total and total / windows <= peak <= total / 12
        for _, total, windows, peak in result
    )
    assert rows(ArrivalClockCounts(spark, data_dir, output_dir).run()) == result


def test_late_batch_does_not_overwrite_latest_board(spark, tmp_path):
    job = LatestBoards(spark, str(tmp_path), settings=SHORT_WINDOW_SETTINGS)
    for batch in (
        [message(1, 0, "#x", "ja"), message(2, 0, "#a #b"), message(3, 100, "#c")],
        [message(4, 5, "#old")],
    ):
        write_stream_file(tmp_path, "messages", batch)
        job.catch_up()
    job.finish()
    assert rows(job.result()) == to_multiset(
        ("en", 1, "#c", 1, at(110), 0), ("ja", 1, "#x", 1, at(20), 90)
    )
    assert rows(job.late_counts.read()) == to_multiset((at(0), "en", "#old", 1))


def test_invalid_event_times_are_recorded_with_rejection_reason(spark, data_folder):
    event_times = [at(20), at(10), at(9.999999), at(20.000001), None]
    messages = [
        message(message_id, 20, "#a", created_at=event_time)
        for message_id, event_time in enumerate(event_times)
    ]
    job = EventTimeBoards(spark, data_folder(messages=messages))
    job.catch_up()
    assert rows(job.rejected.read().select("message_id", "reason")) == to_multiset(
        (2, "late"), (3, "future"), (4, "undated")
    )


def test_ingest_routes_lines_to_tables(spark, data_folder, tmp_path):
    lines = make_raw_lines(
        '{"id":1,"text":"a"}',
        '{"id":2,"text":"b"}',
        '{"id":3,"te',
        "",
        '{"delete":{"id":1}}',
        start=-1,
    )
    job = FeedIngest(spark, data_folder(feed_lines=lines), str(tmp_path))
    job.catch_up()
    assert sorted(path.name for path in (tmp_path / "messages").iterdir()) == [
        "date=2025-02-28",
        "date=2025-03-01",
    ]
    assert rows(job.quarantine.read()) == to_multiset((1, at(1), '{"id":3,"te'))
    counts = rows(job.line_counts.read().drop("until"))
    assert counts == to_multiset(
        ("message", 2), ("invalid", 1), ("blank", 1), ("delete", 1)
    )


def test_feed_to_boards_quarantines_malformed_lines(spark, data_folder):
    lines = make_raw_lines('{"id":1,"text":"#a"}', '{"id":2,"text":"#b', "", "<html>")
    job = FeedToBoards(spark, data_folder(feed_lines=lines))
    assert rows(job.run().select("tag")) == {("#a",): 12}
    assert rows(job.quarantine.read()) == to_multiset(
        (1, at(1), '{"id":2,"text":"#b'), (3, at(3), "<html>")
    )


@pytest.mark.parametrize("job_class", [DeduplicatedBoards, RepostTagCredit])
def test_deduplication_state_holds_only_message_id_and_timestamps(
    spark, data_folder, job_class
):
    job = job_class(spark, data_folder(messages=[message(7, 0, "#a #b")]))
    job.catch_up()
    (state,) = spark.read.format("statestore").load(job.checkpoint.path).collect()
    assert state.key == (7,) and all(
        isinstance(value, datetime) for value in state.value
    )


def test_deleted_message_stays_deleted_with_out_of_order_batches(spark, tmp_path):
    job = MessageArchive(spark, str(tmp_path))
    newer_batch = make_raw_lines(
        '{"id":1,"text":"one"}',
        '{"delete":{"id":2}}',
        '{"id":3,"text":"new"}',
        start=10,
    )
    older_batch = make_raw_lines(
        '{"delete":{"id":1}}', '{"id":2,"text":"two"}', '{"id":3,"text":"old"}'
    )
    for batch in (newer_batch, older_batch):
        write_stream_file(tmp_path, "feed_lines", batch)
        job.catch_up()
    assert rows(job.result()) == to_multiset((3, None, "new", 2, at(2), at(12)))
    assert [
        row["last"] for row in collect_records(job.archive.read().filter("deleted"))
    ] == [None, None]


def test_relay_forwards_valid_messages_except_stop_trigger(spark, data_folder):
    payloads = ["[]", "[ ]", '[{"count": 1}]', "[]", "[{", "[]", "[7]", "[]"]
    log = [
        {
            "log_id": log_id,
            "relay_id": 1,
            "received_at": at(0),
            "event": "topTags",
            "payload": payload,
        }
        for log_id, payload in enumerate(payloads)
    ]
    job = RelayForwarding(spark, data_folder(relay_log=log))
    job.catch_up()
    assert (
        sorted(collect_records(job.forwarded.read()), key=lambda row: row["log_id"])
        == log[:4] + log[5:6] + log[7:]
    )
    assert rows(job.stops.read()) == to_multiset((6, 1, at(0)))
    assert collect_records(job.quarantine.read()) == [log[4]]


def make_global_board_event(log_id, relay_id, payload="[]"):
    return {
        "log_id": log_id,
        "relay_id": relay_id,
        "received_at": at(log_id),
        "event": "topTags",
        "payload": payload,
    }


def test_relay_does_not_reread_decisions_or_shuffle_payloads(spark, data_folder):
    log = [make_global_board_event(log_id, log_id % 3) for log_id in range(3000)]
    job = RelayForwarding(spark, data_folder(relay_log=log))
    with work_done(spark) as metrics:
        job.process(job.transform(read_table(spark, job.data_dir, "relay_log")), 0)
    assert job.stops.read().count() == 600
    assert len(log) <= metrics["rows_read"] < 2.5 * len(log)
    assert metrics["rows_shuffled"] < len(log) / 6


def test_relay_handles_nulls_duplicates_and_empty_input(spark, data_folder):
    log = [
        make_global_board_event(log_id, None) for log_id in (0, 1, 1, 2, 3, 3, 4)
    ] + [make_global_board_event(5, 1, None)]
    job = RelayForwarding(spark, data_folder(relay_log=log))
    assert rows(job.run().select("log_id", "blanks")) == to_multiset(
        (0, 1), (1, 2), (1, 3), (2, 4), (3, 0), (3, 1), (4, 2)
    )
    assert rows(job.stops.read()) == to_multiset((3, None, at(3)))
    assert rows(job.forwarded.read().select("log_id")) == to_multiset(
        (0,), (1,), (1,), (2,), (4,)
    )
    assert rows(job.counters.read().select("relay_id", "blanks")) == to_multiset(
        (None, 2)
    )
    assert collect_records(job.quarantine.read()) == log[-1:]
    assert not rows(RelayForwarding(spark, data_folder()).run())


def test_backfill_overwrites_only_affected_date_partitions(
    spark, data_folder, tmp_path
):
    initial_messages = [
        message(1, -500, "#kept"),
        message(2, 500, "#replaced"),
        message(3, 0, "#undated", created_at=None),
    ]
    board_history_backfill(spark, data_folder(messages=initial_messages), str(tmp_path))
    history_df = board_history_backfill(
        spark, data_folder(messages=[message(4, 900, "#new")]), str(tmp_path)
    )
    assert rows(history_df.select("tag")) == {("#kept",): 12, ("#new",): 12}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df.select("text", "reason")) == to_multiset(
        ("#undated", "undated")
    )


def test_daily_backfills_match_full_backfill(spark, data_folder, tmp_path):
    across_midnight = [
        message(1, -500, "#a"),
        message(2, -20, "#a #b"),
        message(3, -5, "#c"),
        message(4, 0, "#b"),
    ]
    late = [
        message(5, 900, "#late", created_at=at(-400)),
        message(6, 90_000, "#later", created_at=at(30)),
    ]
    redelivered = [
        message(7, -3000, "#undated", created_at=None),
        message(7, 50, "#again"),
        message(1, 60, "#again"),
    ]
    data_dir = data_folder(messages=across_midnight + late + redelivered)
    days = [at(-1).date(), at(0).date()]
    full_result = rows(board_history_backfill(spark, data_dir))
    first_day_result = rows(
        board_history_backfill(spark, data_dir, str(tmp_path), dates=(days[0], days[0]))
    )
    assert first_day_result == to_multiset(
        *[row for row in full_result if row[0] < at(0)]
    )
    assert (
        rows(
            board_history_backfill(
                spark, data_dir, str(tmp_path), dates=(days[1], days[1])
            )
        )
        == full_result
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("text")
    ) == to_multiset(("#undated",))

    late_only_dir = data_folder(messages=late[:1])
    assert (
        rows(
            board_history_backfill(
                spark, late_only_dir, str(tmp_path), dates=(days[1], days[1])
            )
        )
        == first_day_result
    )


@pytest.mark.parametrize("query", [table_page_state, chart_page_state])
def test_page_state_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, data_folder, tmp_path, query
):
    log = read_records(awkward_dir, "relay_log")
    lookup_tables = {
        table: read_records(awkward_dir, table)
        for table in ("languages", "blocked_langs")
    }
    for batch in (log[::2], log[1::2], log[::2]):
        page_df = query(
            spark, data_folder(relay_log=batch, **lookup_tables), str(tmp_path)
        )
    assert_matches_definition(page_df.toArrow(), query, awkward_dir)


def test_each_header_is_written_directly_before_its_line(spark, awkward_dir, tmp_path):
    result = rows(
        console_board_lines(spark, awkward_dir, str(tmp_path)).select("header", "line")
    )
    lines_per_file = [
        path.read_text(encoding="utf-8").split("\n")
        for path in tmp_path.glob("console/*/*.txt")
    ]
    assert (
        to_multiset(
            *[pair for lines in lines_per_file for pair in zip(lines[::2], lines[1::2])]
        )
        == result
    )


def test_invalid_specs_are_reported_with_violated_rule(spark, awkward_dir, tmp_path):
    configured_boards(spark, awkward_dir, str(tmp_path))
    rejected = sorted(
        rows(
            spark.read.parquet(str(tmp_path / "rejected_specs")).select(
                "spec_id", "reason"
            )
        )
    )
    assert [
        reason.split()[0] for _, reason in rejected
    ] == "prefix prefix k k slide_s slide_s window_s slide_s".split()
