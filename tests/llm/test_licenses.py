import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.license_templates import BASE_PHRASES
from tagtide.llm.licenses import TemplateAutomaton, scan_licenses
from tagtide.llm.queries import license_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

# The copyright holder is fictional.
MIT_HEADER = """
 * Copyright (c) 2031 Example Widgets
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
 * documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
 * rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
 * permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
 * notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""


def matches(spark, texts):
    scans = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", scan_licenses("text"))
        .collect()
    )
    return [scan.matches for _, scan in sorted(scans)]


def expected_base_columns(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [(label, phrase.encode().split()) for label, phrase in BASE_PHRASES]
    hits = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    automaton = TemplateAutomaton(
        "<<beginOptional>> d <<endOptional>> a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>>"
        '<<var;match="[cd]";words="1-2">> a <<var;words="0-1">>'
    )
    expected = []
    for start in range(len(letters)):
        ends = [
            end
            for end in range(len(letters) + 1)
            if re.fullmatch("d?a(bc?)?[cd]{1,2}a.?", letters[start:end])
        ]
        if ends and not (expected and expected[-1][1] == ends[-1]):
            expected.append((start, ends[-1]))
    words = [letter.encode() for letter in letters]
    assert [match[:2] for match in automaton.find(words, set(words))] == expected


@pytest.mark.parametrize(
    "template",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>", "a <<var;x>>"],
)
def test_rejects_malformed_template(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_allows_optional_and_variable_regions_but_requires_mandatory_words(spark):
    full_header, no_copyright, altered = matches(
        spark,
        [
            MIT_HEADER,
            MIT_HEADER[MIT_HEADER.index("Permission") :].upper(),
            MIT_HEADER.replace("sell", "lend"),
        ],
    )
    assert [(match.label, match.start, match.fields) for match in full_header] == [
        ("mit", 0, {"holder": "c 2031 example widgets"})
    ]
    assert [(match.label, match.fields) for match in no_copyright] == [("mit", {})]
    assert 0.9 < no_copyright[0].score < full_header[0].score < 1
    assert altered == []


def test_labels_short_license_notices(spark):
    notices = {
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by", "cc-by-nc", "cc-by-nc-sa"},
        "Distributed under the terms of the GNU Lesser General Public License v3": {
            "gpl",
            "gnu-lgpl",
        },
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        "She was released under the care of MIT.": set(),
    }
    assert [
        {match.label for match in doc_matches}
        for doc_matches in matches(spark, list(notices))
    ] == list(notices.values())


def test_detects_base_phrases_in_sample_and_edge_case_rows(
    spark, sample_texts, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "CC-BY cc_by cc by", "cc\xa0by écc by all rights"]
    texts.append(f"{generate_text(0, 200_000)} All\nrights, RESERVED")
    rows = [*sample_texts, *enumerate(texts), (None, "cc by"), (None, "cc by")]
    documents(spark, rows, "lang", "source", "n_chars", "scan", "labels").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = license_labels(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        expected_base_columns(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in results
    )


def test_empty_input(spark):
    assert matches(spark, []) == []
