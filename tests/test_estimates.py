"""Test that sketch and sampling estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tagtide.operators.sketches import CountMin
from tagtide.plans import estimates
from tagtide.sources.tables import stream_table
from tagtide.streaming.counts import ApproxLangBoards, approx_lang_boards
from tests.tables import (
    at,
    write_stream_file,
    get_first_deliveries,
    message,
    get_period_start,
    read_records,
    collect_records,
    rows,
    extract_tags,
    get_top_items,
    get_window_ends,
)


@pytest.fixture(scope="module")
def deliveries(awkward_dir):
    """Return the edge-case rows plus a burst with enough distinct tags and authors to saturate every sketch."""
    rng = random.Random(5)
    burst = [
        message(
            10_000 + i,
            i / 250,
            f"#h{int(rng.paretovariate(0.7))} #u{rng.randrange(20_000)}",
            author_id=rng.randrange(20_000),
            created_at=at(i / 250 - rng.expovariate(0.1)),
        )
        for i in range(30_000)
    ]
    return read_records(awkward_dir) + burst


@pytest.fixture(scope="module")
def data_dir(data_folder, deliveries):
    return data_folder(messages=deliveries)


def get_tag_occurrences(deliveries):
    return [(row, tag) for row in deliveries for tag in extract_tags(row["text"])]


def assert_counts_distinct(result, exact):
    assert Counter(row[:3] for row in result.elements()) == Counter(
        (*key, len(values)) for key, values in exact.items()
    )
    for *key, _, estimate in result:
        distinct_count = len(set(exact[tuple(key)]))
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_distinct_tag_estimates_within_error_bounds(spark, data_dir, deliveries):
    exact = defaultdict(list)
    for row in deliveries:
        tags = extract_tags(row["text"])
        for end in get_window_ends(row["received_at"]) if tags else []:
            exact[end, row["lang"]] += tags
    assert_counts_distinct(rows(estimates.approx_distinct_tags(spark, data_dir)), exact)


def test_tag_reach_is_idempotent(spark, data_dir, deliveries, tmp_path):
    exact = defaultdict(list)
    for row, tag in get_tag_occurrences(deliveries):
        if row["author_id"] is not None:
            exact[get_period_start(row["received_at"], 3600), tag].append(
                row["author_id"]
            )
    for _ in range(2):
        assert_counts_distinct(
            rows(estimates.approx_tag_reach(spark, data_dir, str(tmp_path))), exact
        )


def test_frequency_estimates_never_undercount_and_have_bounded_overcount(
    spark, data_dir, deliveries
):
    exact = Counter(tag for _, tag in get_tag_occurrences(deliveries))
    errors = sorted(
        estimate - exact[tag]
        for tag, estimate in rows(estimates.approx_tag_frequencies(spark, data_dir))
    )
    assert len(errors) == len(exact)
    assert 0 <= errors[0] and errors[-1] <= exact.total() / 100
    assert errors[int(0.99 * len(errors))] <= exact.total() / 10_000


def test_count_min_sketches_are_mergeable_and_bounded_in_size(spark):
    count_min = CountMin(depth=3, width=50)
    counts_df = spark.range(2000).selectExpr("string(id) AS tag", "id % 7 AS n")
    partial_sketches_df = count_min.build(counts_df.filter("n < 3")).union(
        count_min.build(counts_df.filter("n >= 3"))
    )
    full_sketch = rows(count_min.build(counts_df))
    assert rows(count_min.merge(partial_sketches_df)) == full_sketch
    assert len(full_sketch) == 150


def test_delay_percentiles_within_error_bounds(spark, data_dir, deliveries):
    exact = defaultdict(list)
    for row in deliveries:
        if row["created_at"] and row["created_at"] <= row["received_at"]:
            exact[row["lang"]].append(
                (row["received_at"] - row["created_at"]) // timedelta(microseconds=1)
            )
    result = rows(estimates.approx_arrival_delays(spark, data_dir))
    assert result.total() == len(exact)
    for lang, count, *quantiles, max_delay in result:
        delays = sorted(exact[lang])
        tolerance = 0.002 * count + 1
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert (
                bisect_left(delays, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(delays, value) + tolerance
            )


def test_sampled_leaderboards_within_error_bounds(spark, data_dir, deliveries):
    exact = Counter(
        (get_period_start(row["received_at"], 3600), tag)
        for row in get_first_deliveries(deliveries)
        for tag in set(extract_tags(row["text"]))
    )
    result = rows(estimates.sampled_hourly_boards(spark, data_dir))
    top_estimates = {(hour, tag): estimate for hour, _, tag, estimate in result}
    cutoff_by_hour = {
        hour: estimate for hour, rank, _, estimate in result if rank == 10
    }
    assert top_estimates.keys() <= exact.keys()
    for key, count in exact.items():
        error_bound = 15 * math.sqrt(count) + 60
        assert (
            abs(top_estimates[key] - count) <= error_bound
            if key in top_estimates
            else count - error_bound <= cutoff_by_hour.get(key[0], 0)
        )

    unsampled = rows(estimates.sampled_hourly_boards(spark, data_dir, one_in=1))
    assert all(estimate == exact[hour, tag] for hour, _, tag, estimate in unsampled)


def assert_bounded_boards(result_df, deliveries):
    exact = defaultdict(Counter)
    leaderboards = defaultdict(list)
    for row, tag in get_tag_occurrences(deliveries):
        exact[get_period_start(row["received_at"], 600), row["lang"]][tag] += 1
    for entry in sorted(collect_records(result_df), key=lambda entry: entry["rank"]):
        leaderboards[entry["period_start"], entry["lang"]].append(entry)
    assert leaderboards.keys() == exact.keys()
    for key, counts in exact.items():
        top_estimates, error_bound = {
            entry["tag"]: entry["n_estimate"] for entry in leaderboards[key]
        }, counts.total() / 200
        assert list(top_estimates.items()) == get_top_items(top_estimates) and len(
            top_estimates
        ) == min(10, len(counts))
        assert {entry["total_n"] for entry in leaderboards[key]} == {counts.total()}
        assert all(
            counts[tag] and abs(estimate - counts[tag]) <= error_bound
            for tag, estimate in top_estimates.items()
        )
        min_top_count = min(counts[tag] for tag in top_estimates)
        assert all(
            n <= min_top_count + 2 * error_bound
            for tag, n in counts.items()
            if tag not in top_estimates
        )


def test_approx_leaderboards_within_bounds_for_single_batch(
    spark, data_dir, deliveries
):
    assert_bounded_boards(approx_lang_boards(spark, data_dir), deliveries)


def test_approx_leaderboards_within_bounds_for_out_of_order_batches(
    spark, deliveries, tmp_path
):
    for batch_index in range(4):
        write_stream_file(tmp_path, "messages", deliveries[batch_index::4])
    job = ApproxLangBoards(spark, str(tmp_path))
    job.catch_up(stream_table(spark, str(tmp_path), "messages", files_per_batch=1))
    assert_bounded_boards(job.result(), deliveries)
    assert (
        max(rows(job.summaries.read().select("period_start", "lang")).values())
        <= job.counters + 1
    )
