"""Test the command-line interface."""

import json
import time

import pytest

from tagtide import catalog
from tagtide.cli import main
from tests.tables import at, to_multiset, write_stream_file, message, rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _, _ in lines] == list(catalog.queries())
    assert {name for name, kind, _ in lines if kind == "stream"} == set(
        catalog.get_stream_jobs()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_query --data in",
        "run global_boards --data in --window-s 7",
        "run feed_outages --data in --k 3",
        "run global_boards --data in --conf no-value",
        "stream global_boards --data in --output out",
        "stream feed_ingest --data in --output out --heartbeat 5",
        "stream feed_ingest --data in --output out --stop-when-idle",
        "stream trending_boards_app --data in",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_run_writes_result_and_prints_output_path(spark, data_folder, tmp_path, capsys):
    data_dir = data_folder(messages=[message(1, 0, "@a @b @b #c")])
    options = "--prefix @ --k 1 --window-s 30 --slide-s 30".split()
    main(
        [
            "run",
            "global_boards",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert rows(spark.read.parquet(capsys.readouterr().out.strip())) == to_multiset(
        (at(30), 1, "@b", 2)
    )


def test_stream_resumes_after_timed_run_and_prints_leaderboards(
    spark, tmp_path, capsys
):
    source_dir = tmp_path / "messages.json"
    source_dir.mkdir()
    common_args = [
        "stream",
        "trending_boards_app",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    common_args += "--format json --window-s 5".split()
    main([*common_args, "--duration", "1"])
    assert not spark.streams.active

    (source_dir / "0.json").write_text(json.dumps(message(1, 0, "#a #a"), default=str))
    main([*common_args, "--once", "--finish"])
    assert capsys.readouterr().out == "en :\n (#a,2)\n"


def test_stop_when_idle_exits_after_repeated_empty_leaderboards(spark, tmp_path):
    write_stream_file(
        tmp_path, "messages", [message(1, 0, "no tags"), message(2, 25, None)]
    )
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path / "out")]
    start_time = time.monotonic()
    main(
        [
            "stream",
            "trending_boards_app",
            *path_args,
            "--stop-when-idle",
            "--duration",
            "120",
        ]
    )
    assert time.monotonic() - start_time < 120
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "topTags")).select("payload")
    ) == {("[]",): 5}
