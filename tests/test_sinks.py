"""Tests for output tables, state tables and scratch storage."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tagtide.folders import Folder
from tagtide.sinks import scratch
from tagtide.sinks.batches import BatchTable, DatedTable, write_all
from tagtide.sinks.journal import Journal
from tagtide.sinks.state import StateTable, make_retention_rule
from tests.tables import at, to_multiset, create_df, rows


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


def add_up(changes):
    return changes.groupBy("key").agg(F.sum("n").alias("n"))


def test_batch_write_is_idempotent(spark, folder):
    table = BatchTable(folder, "id long")
    assert not rows(table.read())
    assert table.write(spark.range(2), 0)
    assert not table.write(spark.range(9), 0)
    table.write(spark.range(5, 6), 1)
    assert rows(table.read()) == to_multiset((0,), (1,), (5,))


def test_failed_write_raises_and_leaves_no_partial_output(spark, folder):
    healthy_table = BatchTable(folder / "good", "id long")
    failing_table = BatchTable(folder / "bad", "id long")
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('fails on purpose'), id) AS id"
    )
    with pytest.raises(PySparkException, match="fails on purpose"):
        write_all({healthy_table: spark.range(1), failing_table: failing_df}, 0)
    assert not failing_table.folder.names()
    write_all({healthy_table: spark.range(1), failing_table: spark.range(1)}, 0)
    assert rows(healthy_table.read()) == rows(failing_table.read()) == to_multiset((0,))


def test_dated_table_writes_missing_partitions_on_replay(spark, folder, tmp_path):
    table = DatedTable(folder, "time timestamp", "time")
    timestamp_rows = [(at(-0.000001),), (at(0),)]
    table.write(create_df(spark, "time timestamp", timestamp_rows[:1]), 0)
    table.write(create_df(spark, "time timestamp", timestamp_rows), 0)
    assert rows(table.read().drop("date")) == to_multiset(*timestamp_rows)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "date=2025-02-28",
        "date=2025-03-01",
    ]


def test_state_table_is_consistent_across_replays_and_compactions(
    spark, folder, tmp_path
):
    table = StateTable(folder, "key long, n long", add_up)
    table.compact_every = 2
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 6]:
        table.upsert(spark.range(2).selectExpr("id AS key", "1L AS n"), batch_id)
        assert rows(table.read()) == to_multiset((0, batch_id + 1), (1, batch_id + 1))
    assert rows(table.read(before=6)) == to_multiset((0, 6), (1, 6))
    assert not list(tmp_path.glob("run=*/through-0-*"))


def test_state_table_expires_rows_but_retains_files_from_earlier_runs(
    spark, folder, tmp_path
):
    for batch_id in range(8):
        table = StateTable(
            folder, "time timestamp", expire=make_retention_rule(10, "time")
        )
        table.compact_every = 2
        table.upsert(
            create_df(spark, "time timestamp", [(at(10 * batch_id),)]), batch_id
        )
    assert rows(table.read()) == to_multiset((at(40),), (at(50),), (at(60),), (at(70),))
    assert list(tmp_path.glob("run=*/through-0-*"))


def test_state_table_part_count_grows_logarithmically_across_restarts(spark, folder):
    for batch_id in range(48):
        if batch_id % 5 == 0:
            table = StateTable(folder, "key long")
            table.compact_every = 2
        table.upsert(
            spark.range(0, 1000, 1, 1).select(
                xxhash64("id", lit(batch_id)).alias("key")
            ),
            batch_id,
        )
        assert len(
            {Path(file).parent for file in table.read().inputFiles()}
        ) <= 3 + math.log2(batch_id + 1)
    assert table.read().distinct().count() == table.read().count() == 48_000


def test_journal_finds_latest_entry_without_listing_runs(folder, tmp_path, monkeypatch):
    assert Journal(folder).read() is None
    for run in range(5000):
        (tmp_path / f"run={run}").mkdir()
    first_writer = Journal(folder)
    second_writer = Journal(folder)
    for number, writer in enumerate([first_writer] * 9 + [second_writer, first_writer]):
        writer.write({"number": number})
    Journal(folder).own_folder()

    checked_paths, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: checked_paths.append(self.path) or original_exists(self),
    )
    assert Journal(folder).read() == {"number": 10}
    assert len(checked_paths) < 30 and folder.path not in checked_paths
    assert len(list(tmp_path.glob("run=5000/journal/entry=*"))) == 3


def test_scratch_tables_are_deleted_when_replaced_or_out_of_scope(spark, tmp_path):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = scratch.store(input_df, replacing=[input_df])
    with scratch.released_afterwards():
        second_df = scratch.store(first_df, replacing=[first_df])
        assert [exists_on_disk(df) for df in (input_df, first_df, second_df)] == [
            True,
            False,
            True,
        ]
    assert not exists_on_disk(second_df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.store(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.job_folder(spark, None, "job")
