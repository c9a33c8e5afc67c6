"""Validate every query against its SQL definition and documentation, using sample, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from tagtide import catalog
from tagtide.definitions import get_sql_definition
from tests.tables import assert_matches_definition

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
GUIDE = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
    encoding="utf-8"
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, data_folder):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": data_folder()}


@pytest.fixture(scope="module")
def results(spark, folders, side_by_side):
    return side_by_side(
        lambda case: QUERIES[case[0]](spark, folders[case[1]]).toArrow()
    )


@pytest.mark.parametrize(
    "case",
    [
        (name, dataset)
        for dataset in ("awkward", "sample", "empty")
        for name in QUERIES_WITH_SQL
    ],
    ids="-".join,
)
def test_query_matches_sql_definition(case, results, folders):
    name, dataset = case
    result = results[case].result()
    assert result.num_rows or dataset == "empty"
    assert_matches_definition(result, QUERIES[name], folders[dataset])


@pytest.mark.parametrize(
    "case", [(name, "empty") for name in QUERIES_WITHOUT_SQL], ids="-".join
)
def test_empty_input_returns_no_rows(case, results):
    assert results[case].result().num_rows == 0


@pytest.mark.parametrize("case", [(name, "empty") for name in QUERIES], ids="-".join)
def test_documented_columns_match_output_schema(case, results):
    (documented_columns,) = re.findall(
        rf"^\| `{case[0]}` \|.*\| (.*) \|$", GUIDE, re.MULTILINE
    )
    assert documented_columns.split(", ") == results[case].result().column_names
