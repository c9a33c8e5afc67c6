import re
from hashlib import sha256
from itertools import count, product

import pyarrow.parquet as pq
import pytest

from tagtide.llm.__main__ import main
from tagtide.llm.queries import URL_RULES
from tagtide.llm.url_rules import BROADCAST_BYTES, apply_url_rules
from tests.llm.corpus import to_multiset

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id bigint, url string"


def brute_force_verdict(url, rules, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == "block",
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matches, default=(None, default))[-2:]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    # All URLs are synthetic test data.
    rules = [
        *URL_RULES,
        ("block", "example.org", ""),
        ("allow", "example.org", "/e"),
        ("block", "org", "/en/long"),
    ]
    rules += [
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
        ("allow", "test", "/en"),
    ]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.b.www.example.com",
        "notexample.com",
        "example.com:80",
    ]
    hosts += [
        "x.net",
        "net.",
        ".net",
        "É.example.org",
        "b.test",
        "",
        "a." * 5000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/long/x?q=/fr/#z",
        "/es/é\n",
        "?/en/",
        "#/en/",
        "/fr/" + "x/" * 5000,
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    rows = [
        *enumerate([*urls, None, "", "example.com/en/", "://", "a://com/b://net/es/"]),
        (None, urls[13]),
    ]
    rows += [(0, urls[13]), (0, urls[13])]
    malformed_rules = [
        ("block", "EXAMPLE.org", None),
        ("block", None, "/"),
        (None, "com", "/en/"),
        ("block", "", "/"),
    ]

    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS rule", "2 AS key_a"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules + malformed_rules, RULE_SCHEMA),
        "review",
        broadcast_bytes=broadcast_bytes,
    )
    assert to_multiset(verdicts_df.collect()) == to_multiset(
        (*row, 2, *brute_force_verdict(row[1], rules, "review")) for row in rows
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_prefix = {}
    for host in (f"host{i}.test" for i in count()):
        if (
            colliding_host := host_by_prefix.setdefault(
                sha256(f"{host}/".encode()).digest()[:4], host
            )
        ) != host:
            break
    pages_df = spark.createDataFrame(
        [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")], PAGE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame([("block", host, "/")], RULE_SCHEMA)
    )
    assert to_multiset(
        verdicts_df.select("page_id", "verdict").collect()
    ) == to_multiset([(1, "block"), (2, "allow")])


def test_rule_does_not_match_across_host_path_boundary(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.test/"), (2, "http://b.test/c/d")], PAGE_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [("block", "a.te", "st/"), ("block", "b.test/c", "/")], RULE_SCHEMA
    )
    assert to_multiset(
        apply_url_rules(pages_df, rules_df).select("rule", "verdict").collect()
    ) == to_multiset([(None, "allow")] * 2)
    extended_rules_df = rules_df.union(
        spark.createDataFrame(
            [("allow", "test", "/"), ("allow", "b.test", "/c/")], RULE_SCHEMA
        )
    )
    verdicts_df = apply_url_rules(pages_df, extended_rules_df).select("rule", "verdict")
    assert to_multiset(verdicts_df.collect()) == to_multiset(
        [("test/", "allow"), ("b.test/c/", "allow")]
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = spark.createDataFrame([(1, "http://a.test/b")], PAGE_SCHEMA)
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert to_multiset(
        apply_url_rules(pages_df, empty_rules_df).drop("url").collect()
    ) == to_multiset([(1, "a.test", "/b", None, "allow")])
    assert (
        apply_url_rules(
            pages_df.limit(0), spark.createDataFrame(list(URL_RULES), RULE_SCHEMA)
        ).collect()
        == []
    )


def test_cli_writes_verdicts_for_sample_pages(spark, sample_dir, tmp_path):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], *brute_force_verdict(page["url"], URL_RULES, "allow"))
        for page in pages
    ]
    main(["url_verdicts", "--data", sample_dir, "--output", f"{tmp_path}/out"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out").collect()) == to_multiset(
        expected
    )
