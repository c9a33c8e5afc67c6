"""Tests for tokenization, tag extraction and tag normalization."""

import unicodedata
from collections import Counter, defaultdict
from itertools import takewhile

import pytest

from tagtide.functions.text import canonical_tags, extract_plain_words, tags
from tagtide.plans.boards import normalized_tag_boards
from tagtide.plans.trends import tag_spelling_variants
from tests.tables import (
    to_multiset,
    create_df,
    read_records,
    rows,
    extract_tags,
    get_top_items,
    get_window_ends,
)


def evaluate(spark, column_fn, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn("text")).collect())


def canonical(tag):
    unprefixed = unicodedata.normalize("NFKC", tag)[1:]
    body = "".join(
        takewhile(
            lambda char: char == "_" or unicodedata.category(char)[0] in "LMN",
            unprefixed,
        )
    )
    return f"#{body}".lower() if body else None


def test_tags_are_extracted_verbatim_as_whole_tokens(spark):
    expected = {
        "#a b #a": ["#a", "#a"],
        " #a ": ["#a"],
        "x#a \U0001f600#b ＃c": [],
        "# ##a #a,#b #A": ["#", "##a", "#a,#b", "#A"],
        "#a\n#b\t#c\x0b#d\x0c#e\r#f": ["#a", "#b", "#c", "#d", "#e", "#f"],
        "#a\xa0#b #c\u3000#d #e\x1c#f\x85#g": [
            "#a\xa0#b",
            "#c\u3000#d",
            "#e\x1c#f\x85#g",
        ],
        "": [],
        None: None,
    }
    assert evaluate(spark, tags, expected) == expected


@pytest.mark.parametrize("prefix", ["$", "a.", "\\", "\U0001f600"])
def test_prefix_is_matched_literally(spark, prefix):
    text = f"{prefix}one ab x{prefix}two {prefix}"
    assert evaluate(spark, lambda column: tags(column, prefix), [text])[text] == [
        f"{prefix}one",
        prefix,
    ]
    assert evaluate(spark, lambda column: extract_plain_words(column, prefix), [text])[
        text
    ] == ["ab", f"x{prefix}two"]


def test_canonical_tags_normalize_spelling_variants(spark):
    expected = {
        "#a, #A#b ＃Ａ": ["#a", "#a", "#a"],
        "#Café #cafe\u0301!": ["#café", "#café"],
        "#a\xa0#b\u3000#c": ["#a", "#b", "#c"],
        "# ##a #! x#a": [],
        None: None,
    }
    assert evaluate(spark, canonical_tags, expected) == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_normalized_boards_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = defaultdict(Counter)
    for row in read_records(data_dir):
        normalized_tags = [
            canonical(tag)
            for tag in extract_tags(unicodedata.normalize("NFKC", row["text"] or ""))
        ]
        for window_end in get_window_ends(row["received_at"]):
            counts[window_end, row["lang"]].update(filter(None, normalized_tags))
    expected = [
        (*key, rank, *entry)
        for key in counts
        for rank, entry in enumerate(get_top_items(counts[key]), 1)
    ]
    assert rows(normalized_tag_boards(spark, data_dir)) == to_multiset(*expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_spelling_variants_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    variant_counts = defaultdict(Counter)
    for row in read_records(data_dir):
        for tag in extract_tags(row["text"]):
            variant_counts[canonical(tag)][tag] += 1
    expected = [
        (canonical_tag, len(counts), counts.total(), *get_top_items(counts)[0])
        for canonical_tag, counts in variant_counts.items()
        if canonical_tag
    ]
    assert rows(tag_spelling_variants(spark, data_dir)) == to_multiset(
        *[row for row in expected if row[1] > 1]
    )
