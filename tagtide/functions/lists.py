"""Column expressions for a leaderboard stored as an ``array<struct<tag, n>>`` in rank order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    to_json,
    transform,
)

LIST_TYPE = "array<struct<tag:string,n:bigint>>"
MIN_AXIS_LENGTH = 5


def explode_ranked(entries: Column) -> Column:
    """Explode ``entries`` into one ``rank, tag, n`` row per entry."""
    return inline(
        transform(entries, lambda entry, index: _build_ranked_struct(index + 1, entry))
    )


def explode_padded(entries: Column, k: int) -> Column:
    """Explode ``entries`` into exactly ``k`` rows of ``rank, tag, n``, padding unfilled ranks with nulls."""
    return inline(
        transform(
            sequence(lit(1), lit(k)),
            lambda rank: _build_ranked_struct(rank, get(entries, rank - 1)),
        )
    )


def total(counts: Column) -> Column:
    """Sum the non-null counts in an array, returning 0 for an empty or null array."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(counts, zero, lambda acc, n: acc + coalesce(n, zero)), zero
    )


def axis_max(entries: Column) -> Column:
    """Return a bar chart's axis limit: the largest count, but at least ``MIN_AXIS_LENGTH`` so low counts look small."""
    return greatest(array_max(entries["n"]), lit(MIN_AXIS_LENGTH).cast("bigint"))


def to_dashboard_entries(entries: Column) -> Column:
    """Rename the struct fields to match the schema that dashboards expect."""
    return entries.cast("array<struct<tag:string,count:bigint>>")


def to_json_array(elements: Column) -> Column:
    """Serialise an array as compact JSON, omitting null fields."""
    return to_json(elements, {"ignoreNullFields": "true"})


def format_console_header(lang: Column) -> Column:
    """Format a board's language as a log header, such as ``en :``."""
    return concat(coalesce(lang, lit("null")), lit(" :"))


def format_console_line(entries: Column) -> Column:
    """Format a board's entries as a log line, such as `` (#a,3) (#b,1)``."""
    formatted_entries = transform(
        entries,
        lambda entry: concat(
            lit(" ("), entry["tag"], lit(","), entry["n"].cast("string"), lit(")")
        ),
    )
    return array_join(formatted_entries, "")


def _build_ranked_struct(rank: Column, entry: Column) -> Column:
    return struct(rank.alias("rank"), entry["tag"].alias("tag"), entry["n"].alias("n"))
