"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import catalog
from tagtide.definitions import get_sql_definition
from tagtide.sinks.state import StateTable
from tagtide.sources.tables import stream_table
from tests.tables import assert_matches_definition, at, write_stream_file, read_records

QUERIES = catalog.queries()
JOBS = {
    name: job
    for name, job in catalog.get_stream_jobs().items()
    if get_sql_definition(QUERIES[name])
}


def pieces(records):
    """Split records into batches in arrival order, with boundaries in an idle gap, a timestamp tie and a pane."""
    sorted_records = sorted(
        records,
        key=lambda row: (
            row["received_at"],
            row.get("log_id", -row.get("message_id", 0)),
        ),
    )
    boundaries = [
        sum(row["received_at"] < at(second) for row in sorted_records)
        for second in (-1000, 0, 31)
    ]
    boundaries[1] += 2
    return [
        sorted_records[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def make_crashing_job(job_class):
    """Return a job subclass that fails after writing a batch's output but before Spark commits the batch."""

    class CrashingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("crash on purpose")

    return CrashingJob


@pytest.fixture(scope="module")
def results(spark, awkward_dir, side_by_side, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name):
        job_class = JOBS[name]
        input_dir = str(root / name / "in")
        output_dir = str(root / name / "out")

        def resume(job_type):
            job_type(spark, awkward_dir, output_dir).catch_up(
                stream_table(spark, input_dir, job_type.source)
            )

        for batch_index, batch in enumerate(
            pieces(read_records(awkward_dir, job_class.source))
        ):
            write_stream_file(input_dir, job_class.source, batch)
            if batch_index == 2:
                with pytest.raises(StreamingQueryException, match="crash on purpose"):
                    resume(make_crashing_job(job_class))
                with pytest.raises(RuntimeError, match="catch up first"):
                    job_class(spark, awkward_dir, output_dir).finish()
            resume(job_class)
        job = job_class(spark, awkward_dir, output_dir)
        job.finish()
        return job.result().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StateTable, "compact_every", 2)
        yield side_by_side(run_with_restarts)


@pytest.mark.parametrize("case", JOBS)
def test_result_matches_sql_definition_after_restarts_and_crash(
    case, results, awkward_dir
):
    assert_matches_definition(results[case].result(), QUERIES[case], awkward_dir)
