"""Tests for longest-match URL rule selection and hash collision handling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from postlens.llm import url_filter
from postlens.llm.reports import URL_RULES
from postlens.llm.url_filter import DigestArray, build_rule_index, apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/es/" + "x" * 100_000

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://É.NET/fr/\n#http://a.com/", "É.net", "/fr/\n", "net/fr/", "block"),
    (f"ftp://net{LONG_PATH}", "net", LONG_PATH, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return pages_df.withColumns(
        {name: lit(0) for name in ("host", "path", "rule", "verdict")}
    )


def collect_url_verdicts(pages_df, index, **options):
    return [
        row[1:]
        for row in apply_url_rules(pages_df, index, **options)
        .orderBy("page_id")
        .collect()
    ]


def test_parses_urls_and_assigns_verdicts(spark):
    index = build_rule_index(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    pages_df = create_pages_df(spark, [case[0] for case in CASES])
    assert collect_url_verdicts(pages_df, index) == [case[1:] for case in CASES]
    null_ids_df = pages_df.union(pages_df).withColumn("page_id", lit(None))
    assert len(collect_url_verdicts(null_ids_df, index)) == 2 * len(CASES)
    assert collect_url_verdicts(pages_df.limit(0), index) == []


def test_multi_file_rule_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "ü"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(500)]
    rules_df = spark.createDataFrame(
        [(*rule, rules[rule]) for rule in rules], RULE_SCHEMA
    )
    index = build_rule_index(rules_df, file_bytes=2_000)
    assert len(index.files) > 2

    expected = []
    for host, path in urls:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages_df = create_pages_df(spark, [f"http://{host}{path}" for host, path in urls])
    assert collect_url_verdicts(pages_df, index, default="block") == expected


def test_handles_malformed_empty_and_oversized_rule_lists(spark):
    edge_cases = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("b", "", None),
    ]
    rules_df = spark.createDataFrame(
        [*edge_cases, ("a.org", "ok", "allow")], RULE_SCHEMA
    )
    pages_df = create_pages_df(spark, ["http://a.org", "http://a.org/ok", "http://b/"])
    actual = [
        row[2:] for row in collect_url_verdicts(pages_df, build_rule_index(rules_df))
    ]
    assert actual == [("a.org", "block"), ("a.org/ok", "allow"), (None, "allow")]
    assert {
        row[2:]
        for row in collect_url_verdicts(pages_df, build_rule_index(rules_df.limit(0)))
    } == {(None, "allow")}
    with pytest.raises(ValueError, match="more than"):
        build_rule_index(rules_df, max_bytes=10)


def test_lookup_resolves_hash_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(
        url_filter, "digests_of", lambda keys: np.uint64(list(map(len, keys)))
    )
    stored_keys = [b"aa", b"bb", b"c", b"dd"]
    lookup_keys = [b"dd", b"ee", b"c", b"aa", b"long"]
    with pa.OSFile(str(tmp_path / "rules"), "wb") as stream:
        DigestArray.write(stream, pa.array(stored_keys), np.zeros(4, bool))
    array = DigestArray(str(tmp_path / "rules"))
    indices = array.find(
        pa.array(lookup_keys, pa.large_binary()), url_filter.digests_of(lookup_keys)
    )
    actual = [array.keys[index].as_py() if index >= 0 else None for index in indices]
    assert actual == [b"dd", None, b"c", b"aa", None]
