"""Test trie-based URL matching against a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_df
from tests.llm.samples import conflicting_columns_preserved, with_conflicting_columns
from tradeloom.llm.queries import URL_RULES
from tradeloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_trie,
    classify_urls,
    longest_match,
)

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.just("") | st.text("xy/", max_size=3).map("/".__add__)

LONG_PATH = "/en" * 100_000
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.NET/en/1?q=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("https://example.net/en#/", "example.net", "/en", "net/", BLOCK),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    (
        "://example.com/de/x://org/fr/",
        "example.com",
        "/de/x://org/fr/",
        "example.com/de/",
        BLOCK,
    ),
    ("x://É\n.org/fr/\n", "É\n.org", "/fr/\n", "org/fr/", ALLOW),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.internet/", "example.internet", "/", None, ALLOW),
    ("http://example.net?/", "example.net", "", None, BLOCK),
    ("http://me@example.com.:8080/de/", "me@example.com.:8080", "/de/", None, BLOCK),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_selects_longest_matching_rule(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        default=None,
    )
    expected = best_rule and (best_rule.host + best_rule.path, best_rule.verdict)
    assert longest_match(build_trie(rules), host, path) == expected


def test_classifies_edge_case_urls(spark):
    pages = with_conflicting_columns(
        make_df(spark, [row[:1] for row in URL_VERDICT_CASES], "url string")
    )
    verdicts_df = classify_urls(pages.withColumn("HOST", F.lit(1)), URL_RULES)
    assert row_multiset(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(URL_VERDICT_CASES)
    assert conflicting_columns_preserved(verdicts_df.collect())


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(make_df(spark, [], "url string"), URL_RULES).collect() == []
    page = make_df(spark, [("http://example.org/",)], "url string")
    assert classify_urls(page, [], default=BLOCK).first().verdict == BLOCK


def test_validates_rules_before_broadcast():
    with pytest.raises(ValueError, match="exceed"):
        build_trie(URL_RULES, max_characters=20)
    with pytest.raises(ValueError, match="not a rule"):
        build_trie([Rule("maybe", "org")])
