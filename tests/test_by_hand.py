"""Test exact queries against hand-computed results on small tables."""

import pytest

from tagtide.plans.board_history import leader_changes, tag_board_spells
from tagtide.plans.feed_health import feed_outages
from tagtide.plans.relay_log import first_idle_stop, relay_run_sessions
from tagtide.plans.trends import (
    decayed_tag_scores,
    rising_tags,
    tag_bursts,
    tag_lifecycle,
)
from tests.tables import at, to_multiset, message, rows


@pytest.fixture(scope="module")
def contest_dir(data_folder):
    """Write messages where #a leads, #b overtakes it 30 seconds later, and #b then #a reappear after idle gaps."""
    texts = {0: "#a #a", 30: "#b #b #b", 600: "#b", 1200: "#a"}
    return data_folder(
        messages=[message(offset_s, offset_s, text) for offset_s, text in texts.items()]
    )


@pytest.fixture(scope="module")
def relay_dir(data_folder):
    """Write one synthetic event per second: v = visit, 0 = empty leaderboard, 1 = non-empty, x = malformed payload."""
    events = {
        "v": ("browser", None),
        "0": ("topTags", "[]"),
        "1": ("topTags", "[{}]"),
        "x": ("topTags", "["),
    }
    log = [
        {
            "log_id": offset_s,
            "relay_id": 1,
            "received_at": at(offset_s),
            "event": events[code][0],
            "payload": events[code][1],
        }
        for offset_s, code in enumerate("0v01v0x010v1")
    ]
    return data_folder(relay_log=log)


def test_rising_tags_must_exceed_previous_minute_count(spark, data_folder):
    data_dir = data_folder(
        messages=[message(1, 0, "#a #a #b"), message(2, 60, "#a #a #b #b #b")]
    )
    first_minute = [
        (at(end), *entry)
        for end in range(5, 65, 5)
        for entry in ((1, "#a", 2, 0, 2), (2, "#b", 1, 0, 1))
    ]
    second_minute = [(at(end), 1, "#b", 3, 1, 2) for end in range(65, 125, 5)]
    assert rows(rising_tags(spark, data_dir)) == to_multiset(
        *first_minute, *second_minute
    )


def test_leader_persists_across_empty_windows(spark, contest_dir):
    assert rows(leader_changes(spark, contest_dir)) == to_multiset(
        ("en", at(5), "#a", 2, None, 30),
        ("en", at(35), "#b", 3, "#a", 1170),
        ("en", at(1205), "#a", 1, "#b", None),
    )


def test_leaderboard_streak_ends_at_last_consecutive_window(spark, contest_dir):
    streaks = [("#a", 5, 2), ("#b", 35, 3), ("#b", 605, 1), ("#a", 1205, 1)]
    expected = [
        ("en", tag, at(start_s), at(start_s + 55), 12, 1, peak)
        for tag, start_s, peak in streaks
    ]
    assert rows(tag_board_spells(spark, contest_dir)) == to_multiset(*expected)


def test_tag_lifecycle_spans_first_to_last_occurrence(spark, contest_dir):
    assert rows(tag_lifecycle(spark, contest_dir)) == to_multiset(
        ("#a", 3, at(0), at(1200), 1, 2, at(5)),
        ("#b", 4, at(30), at(600), 1, 3, at(35)),
    )


def test_decayed_scores_have_ten_minute_half_life(spark, contest_dir):
    scores = {
        tag: score for _, tag, _, score in rows(decayed_tag_scores(spark, contest_dir))
    }
    assert scores == pytest.approx({"#a": 2 / 4 + 1, "#b": 3 * 0.5**1.95 + 1 / 2})


def test_burst_requires_history_three_occurrences_and_triple_the_mean(
    spark, data_folder
):
    deliveries = [
        message(1, 0, "#even " * 15 + "#over " * 14),
        message(2, 900, "#even #over #new " * 3 + "#two #two"),
    ]
    assert sorted(rows(tag_bursts(spark, data_folder(messages=deliveries)))) == [
        (at(900), "#new", 3, 0, 3.0),
        (at(900), "#over", 3, 14, pytest.approx((3 - 14 / 15) / (29 / 15) ** 0.5)),
    ]


def test_outage_exceeds_twenty_seconds_and_backlog_counts_messages_created_in_gap(
    spark, data_folder
):
    created_offsets = {3: 20, 4: 21, 5: 49, 6: 50}
    deliveries = [message(1, 0, None), message(2, 20, None)]
    deliveries += [
        message(message_id, 50, None, created_at=at(offset_s))
        for message_id, offset_s in created_offsets.items()
    ]
    deliveries += [
        message(4, 60, None, created_at=at(21)),
        message(7, 60, None, created_at=None),
    ]
    assert rows(feed_outages(spark, data_folder(messages=deliveries))) == to_multiset(
        (at(20), at(50), 30_000_000, 2)
    )


def test_session_starts_on_visit_and_ends_on_leaderboard_after_fourth_empty_one(
    spark, relay_dir
):
    assert rows(relay_run_sessions(spark, relay_dir)) == to_multiset(
        (1, 1, at(1), at(8), 2, 4), (1, 2, at(10), None, 1, 1)
    )
    assert rows(first_idle_stop(spark, relay_dir)) == to_multiset((1, 8, at(8), 5))
