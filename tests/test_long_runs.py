"""Test a single run over many micro-batches, with relay volumes that force minutes to be split into smaller slices."""

import os

import pytest

from tagtide import catalog
from tagtide.operators import timeline
from tagtide.sinks.state import StateTable
from tagtide.sources.tables import stream_table
from tests.tables import assert_matches_definition, at, read_records, write_file

QUERIES = catalog.queries()
JOBS = catalog.get_stream_jobs()
# Cover micro-batches that close zero, one and many windows, plus an empty batch.
BATCH_STARTS_S = [-5000, -650, 0, 2, 5, 10, 10, 40, 600, 5000]


@pytest.fixture(scope="module")
def results(spark, awkward_dir, side_by_side, tmp_path_factory):
    root = tmp_path_factory.mktemp("long_runs")

    def run_query(name):
        if name not in JOBS:
            return QUERIES[name](spark, awkward_dir).toArrow()
        job = JOBS[name](spark, awkward_dir)
        records = read_records(awkward_dir, job.source)
        for batch_number, (start, end) in enumerate(
            zip(BATCH_STARTS_S, BATCH_STARTS_S[1:]), 1
        ):
            path = root / name / f"{job.source}.parquet" / f"{batch_number}.parquet"
            write_file(
                path,
                job.source,
                [row for row in records if at(start) <= row["received_at"] < at(end)],
            )
            os.utime(path, (batch_number, batch_number))
        job.catch_up(
            stream_table(spark, str(root / name), job.source, files_per_batch=1)
        )
        job.finish()
        return job.result().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StateTable, "compact_every", 2)
        patch.setattr(timeline, "SLICE_ROWS", 5)
        yield side_by_side(run_query)


@pytest.mark.parametrize(
    "case",
    [
        "relay_forwarding",
        "relay_controlled_runs",
        "board_entry_alerts_stream",
        "repost_tag_credit_stream",
        "first_idle_stop",
        "relay_run_sessions",
        "chart_transitions",
    ],
)
def test_small_batches_compaction_and_small_slices_preserve_results(
    case, results, awkward_dir
):
    assert_matches_definition(results[case].result(), QUERIES[case], awkward_dir)
