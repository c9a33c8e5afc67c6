"""Test helpers for building small input tables and collecting results."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.definitions import get_sql_definition
from tagtide.sources.tables import SCHEMAS

MIDNIGHT = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(seconds):
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def message(message_id, offset_s, text, lang="en", **overrides):
    timestamps = {"received_at": at(offset_s), "created_at": at(offset_s)}
    return {
        "message_id": message_id,
        "author_id": message_id,
        "lang": lang,
        "text": text,
        **timestamps,
        **overrides,
    }


def create_df(spark, schema, data):
    """Create a small DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
    )


def write_file(path, table, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def write_tables(data_dir, tables):
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_stream_file(data_dir, table, records):
    """Add one Parquet file to the streaming source directory for ``table``."""
    source_dir = Path(data_dir) / f"{table}.parquet"
    write_file(
        source_dir / f"{len(list(source_dir.glob('*'))):04}.parquet", table, records
    )


def read_records(data_dir, table="messages"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_records(df):
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(tuple(record.values()) for record in collect_records(df))


def to_multiset(*tuples):
    return Counter(tuples)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def extract_tags(text):
    return [word for word in split_words(text) if word.startswith("#")]


def get_first_deliveries(deliveries):
    """Deduplicate by ``message_id``, keeping the earliest delivery."""
    latest_first = sorted(
        deliveries, key=lambda delivery: delivery["received_at"], reverse=True
    )
    return list(
        {delivery["message_id"]: delivery for delivery in latest_first}.values()
    )


def get_period_start(timestamp, period_s):
    return timestamp - (timestamp - MIDNIGHT) % timedelta(seconds=period_s)


def get_window_ends(timestamp):
    return [
        get_period_start(timestamp, 5) + timedelta(seconds=offset_s)
        for offset_s in range(5, 65, 5)
    ]


def get_top_items(counts, k=10):
    """Return the top ``k`` ``(item, count)`` pairs. Ties sort by code point, which matches UTF-8 byte order."""
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def assert_matches_definition(result, query, data_dir):
    """Assert that an Arrow table has the same columns and rows as the query's SQL definition run in DuckDB."""
    with duckdb.connect(config={"temp_directory": ""}) as db:
        db.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        db.register("result", result)
        db.execute(f"CREATE TABLE expected AS {get_sql_definition(query)}")
        assert sorted(result.column_names) == sorted(db.table("expected").columns)

        columns = ", ".join(
            (
                f'round("{field.name}" + 1e-11, 8)'
                if pa.types.is_floating(field.type)
                else f'"{field.name}"'
            )
            for field in result.schema
        )
        for left, right in (("result", "expected"), ("expected", "result")):
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            mismatches = db.execute(
                f"SELECT extra::VARCHAR FROM ({diff_sql}) extra LIMIT 5"
            ).fetchall()
            assert not mismatches, f"only in {left}: {mismatches}"


@contextmanager
def work_done(spark):
    """Yield a counter of the block's job metrics, set on exit: ``rows_read``, ``rows_shuffled``, ``bytes_collected``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                rows_shuffled=metrics.shuffleWriteRecords(),
                bytes_collected=metrics.resultSize(),
            )
            totals.update(rows_read=metrics.inputRecords())
