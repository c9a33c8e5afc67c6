"""Test the window, ranking and timeline operators against simple reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    unix_seconds,
    window,
)

from tagtide import BoardSettings
from tagtide.functions.clock import to_interval_index
from tagtide.operators import timeline
from tagtide.operators.boards import merge_leaderboards, build_message_leaderboards
from tagtide.operators.idle import apply_idle_rule
from tagtide.operators.ranking import rank_tags
from tagtide.operators.timeline import (
    add_ordered_window_columns,
    explode_seconds,
    add_time_slices,
    add_rolling_sums,
)
from tagtide.operators.windows import (
    WindowRange,
    sliding_counts,
    sliding_distinct,
    sliding_sums,
)
from tests.tables import at, to_multiset, create_df, rows, get_top_items


@pytest.mark.parametrize(
    "settings",
    [
        {"k": 0},
        {"slide_s": 0},
        {"window_s": 7},
        {"window_s": 0},
        {"prefix": ""},
        {"prefix": "# "},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        BoardSettings(**settings)


@pytest.mark.parametrize("window_s, slide_s", [(60, 5), (10, 10), (35, 7), (300, 4)])
def test_sliding_aggregates_match_builtin_spark_windows(spark, window_s, slide_s):
    events_df = spark.range(-900, 900).selectExpr(
        "timestamp_millis(id * 500) AS received_at",
        "pmod(hash(id), 5) AS tag",
        "pmod(hash(id, 1), 30) AS author",
    )
    settings = BoardSettings(window_s=window_s, slide_s=slide_s)
    window_end = window("received_at", f"{window_s} seconds", f"{slide_s} seconds")[
        "end"
    ]
    expected_df = events_df.groupBy(window_end, "tag").agg(
        count_distinct("author").alias("authors"), count("*")
    )
    assert rows(sliding_counts(events_df, ["tag"], settings)) == rows(
        expected_df.drop("authors")
    )
    assert rows(
        sliding_distinct(events_df, ["tag"], "author", "authors", settings)
    ) == rows(expected_df)


@pytest.mark.parametrize(
    "k, window_s, slide_s", [(1, 60, 5), (3, 35, 7), (2, 300, 4), (3, 10, 10)]
)
def test_ranked_distinct_counts_are_exact_with_nulls_duplicates_and_across_midnight(
    spark, k, window_s, slide_s
):
    events_df = spark.range(-3000, 3000).selectExpr(
        "timestamp_millis(nullif(id, 7) * 100) AS received_at",
        "nullif(pmod(id, 2), 0) AS lang",
        "nullif(int(300 / (1 + pmod(hash(id), 300))), 2) AS tag",
        "nullif(pmod(hash(id, 1), 40), 0) AS author",
    )
    events_df = events_df.union(events_df.filter("author < 9"))
    keys = ["lang", "tag"]
    settings = BoardSettings(k, window_s, slide_s)
    window_end = window("received_at", f"{window_s} seconds", f"{slide_s} seconds")[
        "end"
    ].alias("window_end")
    expected_df = events_df.groupBy(window_end, *keys).agg(
        count_distinct(struct("author")).alias("authors"), count("*")
    )
    assert rows(
        sliding_distinct(events_df, keys, "author", "authors", settings, ranked="tag")
    ) == rows(expected_df)
    candidates_df = sliding_distinct(
        events_df,
        keys,
        "author",
        "authors",
        settings,
        ranked="tag",
        contenders_only=True,
    )
    leaderboards = [
        rows(rank_tags(counts_df, ["window_end", "lang"], k, by="authors"))
        for counts_df in (candidates_df, expected_df)
    ]
    assert leaderboards[0] == leaderboards[1]


@pytest.mark.parametrize("first, last", [(3, 3), (-2, 4), (-7, 30), (5, 4)])
def test_sums_over_window_range_match_filtered_full_result(spark, first, last):
    events_df = spark.range(-200, 200).selectExpr(
        "timestamp_seconds(id) AS received_at", "pmod(hash(id), 9) AS tag"
    )
    settings = BoardSettings()
    sums_df = sliding_sums(
        events_df,
        ["tag"],
        {"n": lit(1)},
        settings,
        "received_at",
        WindowRange(first, last, settings),
    )
    assert rows(sums_df) == rows(
        sliding_counts(events_df, ["tag"], settings).filter(
            to_interval_index("window_end", 5).between(first, last)
        )
    )


@pytest.mark.parametrize(
    "k, window_s, slide_s", [(1, 60, 5), (3, 35, 7), (2, 300, 4), (3, 10, 10)]
)
def test_tag_pruning_preserves_leaderboards_in_dense_traffic(
    spark, k, window_s, slide_s
):
    # Generate a few consistently frequent tags, a long tail, and one bursting tag per interval.
    tag_expr = "if(id % 9 = 0, concat('f', id div 700), string(int(300 / (1 + pmod(hash(id), 300)))))"
    messages_df = spark.range(-9000, 9000).selectExpr(
        "timestamp_millis(id * 25) received_at", f"concat('#', {tag_expr}) text"
    )
    window_end = window("received_at", f"{window_s} seconds", f"{slide_s} seconds")[
        "end"
    ].alias("window_end")
    counts_df = messages_df.groupBy(window_end, col("text").alias("tag")).agg(
        count("*").alias("n")
    )
    leaderboards_df = build_message_leaderboards(
        messages_df, [], BoardSettings(k, window_s, slide_s)
    )
    assert rows(leaderboards_df) == rows(rank_tags(counts_df, ["window_end"], k))


def test_ties_are_broken_by_utf8_order_without_exceeding_k(spark):
    counts_df = create_df(
        spark,
        "board int, tag string, n long",
        [(1, tag, 1) for tag in "\U0001f600～éaZ"],
    )
    assert rows(
        rank_tags(counts_df, ["board"], 4).select("rank", "tag")
    ) == to_multiset(*enumerate("Zaé～", 1))


def test_ranking_is_exact_above_window_group_limit_threshold(spark):
    counts = {f"#{i}": i % 97 for i in range(3000)}
    counts_df = create_df(
        spark,
        "board int, tag string, n long",
        [(1, *entry) for entry in counts.items()],
    )
    expected = [
        (1, rank, *entry) for rank, entry in enumerate(get_top_items(counts, 1500), 1)
    ]
    assert rows(rank_tags(counts_df, ["board"], 1500)) == to_multiset(*expected)


def test_merging_disjoint_shard_leaderboards_matches_global_ranking(spark):
    counts_df = spark.range(500).selectExpr(
        "id % 3 AS board", "id % 4 AS shard", "string(id) AS tag", "id % 17 AS n"
    )
    per_shard_df = rank_tags(counts_df, ["board", "shard"], 10)
    assert rows(
        merge_leaderboards(per_shard_df.union(per_shard_df), ["board"], 10)
    ) == rows(rank_tags(counts_df.drop("shard"), ["board"], 10))


def test_idle_rule_counts_empty_leaderboards_cumulatively(spark):
    leaderboards = [
        (i // 2, i, size == 0) for i, size in enumerate([0, 0, 5, 0, 0, 7, 0])
    ]
    result_df = apply_idle_rule(
        create_df(spark, "slice int, number int, empty boolean", leaderboards),
        [],
        ["number"],
    )
    stop_flags, empty_counts = zip(*[row[3:] for row in sorted(rows(result_df))])
    assert stop_flags == (False, False, False, False, False, True, False)
    assert empty_counts == (1, 2, 2, 3, 4, 0, 1)


@pytest.mark.parametrize("slice_s", [1, 7, 1000])
def test_idle_rule_is_independent_of_slice_size(spark, slice_s):
    rng = random.Random(slice_s)
    counters = {"a": 4, "b": 0}
    expected = []
    for second in range(900):
        key = rng.choice("aab")
        is_empty = rng.choice([True, True, False, None])
        should_stop = is_empty is not None and counters[key] > 3
        counters[key] = 0 if should_stop else counters[key] + bool(is_empty)
        expected.append(
            (
                key,
                at(second + second // 300 * 100_000),
                is_empty,
                should_stop,
                counters[key],
            )
        )
    events_df = create_df(
        spark,
        "key string, time timestamp, empty boolean",
        [row[:3] for row in expected],
    )
    initial_state_df = create_df(
        spark, "key string, blanks int", [("a", 4), ("gone", 2)]
    )
    result_df = apply_idle_rule(
        events_df.withColumn("slice", to_interval_index("time", slice_s)),
        ["key"],
        ["time"],
        initial_state_df,
    )
    assert rows(result_df.drop("slice")) == to_multiset(*expected)


def test_idle_rule_propagates_counter_across_slice_spans(spark):
    start = -2 * timeline.SPAN_SLICES
    end = 2 * timeline.SPAN_SLICES + 3
    leaderboards_df = spark.range(start, end).selectExpr(
        "id AS slice", "id AS number", "true AS empty"
    )
    stops_df = (
        apply_idle_rule(leaderboards_df, [], ["number"]).filter("stop").select("number")
    )
    assert rows(stops_df) == Counter((number,) for number in range(start + 4, end, 5))


def test_skewed_timestamp_is_split_into_bounded_slices(spark):
    skewed_df = spark.range(3 * timeline.SLICE_ROWS).selectExpr(
        "1 AS key", "timestamp_seconds(0) AS time", "-id AS id"
    )
    slices_df = (
        add_time_slices(skewed_df, ["key"], ["time", "id"])
        .groupBy("slice")
        .agg(F.min("id"), F.max("id"), count("*"))
    )
    _, min_ids, max_ids, sizes = zip(*sorted(rows(slices_df)))
    assert sum(sizes) == 3 * timeline.SLICE_ROWS and max(sizes) <= timeline.SLICE_ROWS
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_running_total_lag_and_lead_cross_slice_boundaries(spark):
    seconds = sorted(random.Random(1).sample(range(2000), 150))
    df = create_df(
        spark,
        "key string, time timestamp, value long",
        [(None, at(value), value) for value in seconds],
    )
    value = col("value")
    window_columns = {
        "totals": {"sum": value},
        "previous": {"before": value},
        "following": {"after": value},
    }
    result_df = add_ordered_window_columns(
        df, ["key"], ["time"], to_interval_index("time", 30), **window_columns
    )
    expected = zip(seconds, accumulate(seconds), [None, *seconds], [*seconds[1:], None])
    assert rows(result_df.select("value", "sum", "before", "after")) == to_multiset(
        *expected
    )


def test_rolling_sums_span_midnight_and_gaps(spark):
    values = defaultdict(
        int,
        {minute: minute + 50 for minute in random.Random(2).sample(range(-20, 20), 25)},
    )
    df = create_df(
        spark,
        "time timestamp, n long",
        [(at(60 * minute), n) for minute, n in values.items()],
    )
    expected = [
        (
            at(60 * minute),
            n,
            sum(values[minute - lag] for lag in (1, 2, 3)),
            values[minute + 1],
        )
        for minute, n in list(values.items())
    ]
    assert rows(
        add_rolling_sums(
            df, [], "time", 60, {"past": ("n", -3, -1), "next": ("n", 1, 1)}
        )
    ) == to_multiset(*expected)


def test_explode_seconds_expands_long_ranges_and_skips_reversed_ranges(spark):
    ranges_df = create_df(spark, "first long, last long", [(10, 8000), (5, 4)])
    seconds_df = explode_seconds(ranges_df, col("first"), col("last"), "t").select(
        unix_seconds("t")
    )
    assert rows(seconds_df) == Counter((second,) for second in range(10, 8001))
