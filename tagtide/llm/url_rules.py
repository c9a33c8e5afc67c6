"""Allow and block lists for URLs, matched by hashed expressions as in Safe Browsing.

Each URL is expanded into the few host suffix and path prefix combinations that could match a rule. These are
equi-joined to the rules on a 4-byte hash prefix, and the full SHA-256 digest confirms each match. The cost per URL
depends on its structure but not on the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tagtide.sinks.scratch import store

# Rule tables of up to this many bytes are broadcast. Larger ones use a shuffle join, salted to avoid skew.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 96
_NUM_SALTS = 16
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of ``(verdict, host, path)`` rules."""
    rows = [struct(*map(lit, rule)) for rule in rules]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("verdict", "host", "path")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` (host plus path) and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased; the path from
    there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``verdict, host, path``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's. The longest rule takes precedence, then the longer host, then ``block`` over ``allow``. If nothing matches,
    ``rule`` is null and the verdict is ``default``. Rules without a host or verdict are ignored, and a null path
    matches any path. A rule never matches if its host contains a slash, or its non-empty path has no leading slash.

    All rows are preserved, including those with a null or duplicate id. Input columns pass through, unless one of the
    four added columns replaces them.
    """
    rules = store(_hash_rules(rules))
    estimated_bytes, max_labels, slash_lengths, other_lengths = rules.agg(
        F.sum(octet_length("rule") + _BYTES_PER_RULE),
        F.max("labels"),
        *[
            collect_set(when(col("ends_in_slash") == flag, col("path_length")))
            for flag in (True, False)
        ],
    ).first()

    url = coalesce(url_column, lit(""))
    host = _lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1))
    path = regexp_extract(url, _URL_PARTS_PATTERN, 2)
    join_keys = {"key_a": xxhash64(id_column), "key_b": xxhash64(url)}
    derived_columns = [
        column.alias(name)
        for name, column in (join_keys | {"host": host, "path": path}).items()
    ]
    parsed_pages = pages.select(struct("*").alias("row"), *derived_columns)

    expressions = (
        parsed_pages.withColumn(
            "suffix", explode(_host_suffixes(col("host"), max_labels or 1))
        )
        .withColumn(
            "prefix", explode(_path_prefixes(col("path"), slash_lengths, other_lengths))
        )
        .select(*join_keys, _digest(concat("suffix", "prefix")).alias("own_digest"))
    )
    join_condition = [_hash_prefix("own_digest") == _hash_prefix("digest")]
    if (estimated_bytes or 0) <= broadcast_bytes:
        candidates = expressions.join(broadcast(rules), join_condition)
    else:
        salted = rules.withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
        candidates = expressions.join(
            salted,
            [*join_condition, pmod(F.hash(*join_keys), lit(_NUM_SALTS)) == col("salt")],
        )

    precedence = struct(length("rule"), -col("path_length"), "rule", "verdict")
    best_matches = candidates.groupBy(*join_keys).agg(
        F.max(when(col("own_digest") == col("digest"), precedence)).alias("winner")
    )
    return parsed_pages.join(best_matches, list(join_keys), "left").select(
        *[
            col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in _ADDED_COLUMNS
        ],
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    # An expression concatenates host and path, which is unambiguous only if its first slash begins the path.
    is_well_formed = (
        "NOT contains(host, '/') AND left(coalesce(path, ''), 1) IN ('', '/')"
    )
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").filter(
        is_well_formed
    )
    group_keys = _lower_ascii(col("host")).alias("host"), coalesce(
        "path", lit("")
    ).alias("path")
    strictest_verdict = F.max(struct(col("verdict") == "block", "verdict"))[
        "verdict"
    ].alias("verdict")
    return (
        valid_rules.groupBy(*group_keys)
        .agg(strictest_verdict)
        .select(
            concat("host", "path").alias("rule"),
            _digest(concat("host", "path")).alias("digest"),
            "verdict",
            size(split("host", "[.]")).alias("labels"),
            length("path").alias("path_length"),
            col("path").endswith("/").alias("ends_in_slash"),
        )
    )


def _host_suffixes(host: Column, max_labels: int) -> Column:
    return array_distinct(
        array(
            *[
                substring_index(host, ".", -labels)
                for labels in range(1, max_labels + 1)
            ]
        )
    )


def _path_prefixes(
    path: Column, slash_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Return the prefixes with the length of some rule's path. Most rules end in a slash, so their prefix must too."""
    slash_ends = F.filter(
        lit(slash_lengths).cast("array<int>"),
        lambda end: substring(path, end, 1) == "/",
    )
    other_ends = F.filter(
        lit(other_lengths).cast("array<int>"), lambda end: end <= length(path)
    )
    return transform(array_union(slash_ends, other_ends), lambda end: left(path, end))


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(digest_column: str) -> Column:
    return substring(digest_column, 1, 4)
