"""Tokenisation and tag extraction for message text.

Only the space and U+0009 to U+000D delimit words (the JVM's whitespace class); no-break and wide spaces do not.
Case, punctuation and Unicode form are preserved, and null text returns null, unless a function documents otherwise.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_like,
    transform,
    when,
)

# Characters allowed after the prefix of a canonical tag: Unicode letters, marks, numbers and underscores.
_TAG_BODY = r"[\p{L}\p{M}\p{N}_]+"


def words(text: Column | str) -> Column:
    """Extract all words from ``text`` in order, including duplicates."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def tags(text: Column | str, prefix: str = "#") -> Column:
    """Extract the words in ``text`` that start with ``prefix``, in order, including duplicates."""
    return regexp_extract_all(text, lit(_word_start_pattern(prefix) + r"\S*"), 0)


def extract_plain_words(text: Column | str, prefix: str = "#") -> Column:
    """Extract the words in ``text`` that do not start with ``prefix``."""
    return regexp_extract_all(text, lit(rf"(?<!\S)(?!{re.escape(prefix)})\S+"), 0)


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return ~coalesce(regexp_like(text, lit(r"\S")), lit(False))


def normalize_nfkc(text: Column | str) -> Column:
    """Convert ``text`` to Unicode NFKC using the ICU library bundled with Spark. ASCII text skips the call."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return coalesce(when(octet_length(text) > length(text), normalized), text)


def canonical_tags(text: Column | str, prefix: str = "#") -> Column:
    """Extract the tags in ``text`` in canonical form: NFKC, lowercase and without trailing punctuation."""
    return transform(
        regexp_extract_all(
            normalize_nfkc(text), lit(_word_start_pattern(prefix) + _TAG_BODY), 0
        ),
        lower,
    )


def canonicalize_tag(tag: Column | str, prefix: str = "#") -> Column:
    """Return the canonical form of a raw tag, or null if only the prefix would remain."""
    return lower(
        get(
            regexp_extract_all(
                normalize_nfkc(tag), lit("^" + re.escape(prefix) + _TAG_BODY), 0
            ),
            0,
        )
    )


def _word_start_pattern(prefix: str) -> str:
    """Build a regex for ``prefix`` at the start of a word. The literal comes first so that non-matches fail fast."""
    escaped_prefix = re.escape(prefix)
    return rf"{escaped_prefix}(?<!\S{escaped_prefix})"
