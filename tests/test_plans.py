"""Tests for the physical plan properties that keep queries fast on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tagtide import catalog
from tagtide.operators.joins import null_safe_join, with_group_aggregates
from tagtide.plans import backfill
from tagtide.plans.boards import country_boards, distinct_author_boards, lang_boards
from tagtide.plans.configured import configured_boards
from tests.tables import message, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_lang_boards_use_single_scan_partial_aggregation_and_partial_top_k(
    spark, sample_dir, plan_of
):
    plan = plan_of(lang_boards(spark, sample_dir))
    operators = re.findall(
        r"FileScan|Exchange|partial_count|Partial$", plan, re.MULTILINE
    )[::-1]
    assert operators == [
        "FileScan",
        "partial_count",
        "Exchange",
        "Exchange",
        "Partial",
        "Exchange",
    ]


def test_author_boards_preaggregate_and_do_not_shuffle_partial_window_sums(
    spark, sample_dir, plan_of
):
    plan = plan_of(distinct_author_boards(spark, sample_dir))
    operators = re.findall(
        r"FileScan|Exchange|partial_count|(?<=\[)partial_sum|Partial$",
        plan,
        re.MULTILINE,
    )[::-1]
    assert operators[:3] == ["FileScan", "partial_count", "Exchange"]
    assert operators[operators.index("partial_sum") :] == [
        "partial_sum",
        "Partial",
        "Exchange",
    ]


def test_author_boards_handle_nulls_duplicates_and_empty_input(spark, data_folder):
    # These messages are synthetic.
    repeated_messages = [message(1, -1, "#a #a", None)] * 3 + [
        message(2, 1, "#a", None, author_id=1)
    ]
    incomplete_messages = [
        message(3, 1, "#b", author_id=None),
        message(4, 1, None),
        message(5, 1, ""),
    ]
    boards_df = distinct_author_boards(
        spark, data_folder(messages=repeated_messages + incomplete_messages)
    ).drop("window_end")
    assert rows(boards_df) == {
        (None, 1, "#a", 1, 6): 1,
        (None, 1, "#a", 1, 7): 11,
        (None, 1, "#a", 1, 1): 1,
    }
    assert not rows(distinct_author_boards(spark, data_folder()))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(country_boards(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<received_at:timestamp,text:string,place:struct<country:string>>"
        in plan
    )
    assert "IsNotNull(place.country)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "normalized_tag_boards",
        "configured_boards",
        "lang_board_overlap",
        "related_tags",
        "feed_outages",
        "table_page_state",
        "relay_payload_audit",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(catalog.queries()[name](spark, awkward_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_backfill_date_filter_is_pushed_down(spark, awkward_dir, plan_of, monkeypatch):
    plans, original_store = [], backfill.store
    monkeypatch.setattr(
        backfill,
        "store",
        lambda df: plans.append(plan_of(df, "formatted")) or original_store(df),
    )
    backfill.board_history_backfill(
        spark, awkward_dir, dates=(date(2025, 3, 1), date(2025, 3, 1))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at,.*LessThan\(created_at,",
        plans[0],
    )
    assert "ReadSchema: struct<message_id:bigint,received_at:timestamp>" in plans[0]


def test_equivalent_specs_are_counted_once_and_only_counts_are_shuffled(
    spark, data_folder, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    specs = [
        {"spec_id": n, "prefix": "#", "k": 1 + n % 2, "window_s": 5, "slide_s": 5}
        for n in range(1000)
    ]
    boards_df = configured_boards(
        session, data_folder(messages=[message(1, 0, "#a #a #b c")], board_specs=specs)
    )
    plan = plan_of(boards_df)
    downstream_operators = re.findall(
        r"Exchange|partial_count", plan[: plan.index("regexp_extract_all")]
    )
    assert downstream_operators[-1] == "partial_count"
    assert not re.search(r"(hashpartitioning|HashAggregate)\(.*(spec_id|substr)", plan)
    assert rows(boards_df.select("rank", "term", "n")) == {
        (1, "#a", 2): 1000,
        (2, "#b", 1): 500,
    }


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, col("id"))
    )
    row_counts = rows(
        with_group_aggregates(skewed_df, ["key"], ["id"], n=F.count("*")).select(
            "n", spark_partition_id()
        )
    )
    assert sum(count for (n, _), count in row_counts.items() if n == 6000) == 6000
    assert row_counts.total() == 9000 and max(row_counts.values()) < 2000


def test_aqe_splits_skewed_key_when_joined_to_its_own_aggregates(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)
