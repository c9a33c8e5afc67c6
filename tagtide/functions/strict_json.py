"""Strict JSON parsing without type coercion.

``from_json`` coerces ``"text": 5`` to the string "5", discards an entire array if one element has the wrong type, and
ignores trailing content. This module parses a document as a variant and casts it to a schema with variant leaves;
each leaf is accepted only if it has the expected JSON type. Invalid values become null instead of raising an error.
For duplicate keys, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Configure the session to accept duplicate keys, which JSON allows but Spark rejects, and return ``df``.

    Spark has no per-expression option for this and reads the setting whenever it plans a query, so it stays enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse(document: Column | str, schema: str) -> Column:
    """Parse ``document`` as the SQL type ``schema``; return null unless it is exactly one JSON value of that type.

    Call ``allow_duplicate_keys`` on the DataFrame first.
    """
    # The parser stops after one value, so append a sentinel to detect trailing content. The sentinel is the
    # document's own hash, so the document cannot forge it.
    sentinel = xxhash64(document)
    wrapped = try_parse_json(
        concat(lit("["), document, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        )

    return transform(array(wrapped), unwrap)[0]


def as_string(leaf: Column) -> Column:
    """Return the leaf's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(leaf) == "STRING", leaf.try_cast("string"))


def as_integer(leaf: Column) -> Column:
    """Return the leaf's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(leaf) == "BIGINT", leaf.try_cast("bigint"))


def once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown, which would parse it again."""
    return explode(array(value))
