"""Tests for URL filtering. All hostnames are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from blotter.cluster import TooLargeError, create_small_df
from blotter.llm.bloom import BloomCascade
from blotter.llm.queries import URL_RULES, url_verdicts
from blotter.llm.url_filter import apply_url_rules, create_rules_df, find_spam_hosts
from tests.llm.corpora import with_clashing_columns
from tests.tables import get_executed_plan, collect_sorted_tuples

RULES = [
    *URL_RULES,
    ("allow", "a.test", "/xy"),
    ("block", "b.a.test", "/"),
    ("allow", "Both.test", ""),
    ("block", "both.test", ""),
]
EXPECTED_BY_URL = {
    "http://WWW.Example.NET/en/a?x=/de/": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "x://example.com/de/#http://a.org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com?/de/": ("example.com", "", None, "allow"),
    "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
    "http://b.a.test/xyz": ("b.a.test", "/xyz", "b.a.test/", "block"),
    "http://both.test": ("both.test", "", "both.test", "block"),
    "http://m.bad.org/": ("m.bad.org", "/", None, "block"),
    "http://bad.org/fr/": ("bad.org", "/fr/", "org/fr/", "allow"),
    "http://notbad.org/": ("notbad.org", "/", None, "allow"),
    f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, urls):
    rows = [(None, url) for url in urls]
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )


def test_returns_expected_verdicts_without_join(spark):
    blocklist = create_small_df(spark, [("BAD.org",), ("",), (None,)], "host string")
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [*EXPECTED_BY_URL, *EXPECTED_BY_URL]),
        create_rules_df(spark, RULES),
        blocklist,
    )
    rows = verdicts_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_BY_URL
    assert len(rows) == 2 * len(EXPECTED_BY_URL) and rows[0].key == "mine"
    assert not re.search("Join|Python|Arrow|Pandas", get_executed_plan(verdicts_df))


def test_scans_pages_once_for_all_cascades_and_once_for_verdicts(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    urls = make_pages_df(spark, EXPECTED_BY_URL).select("url").coalesce(1)
    blocklist = create_small_df(spark, [("bad.org",)], "host string")
    apply_url_rules(
        urls.mapInArrow(count_rows, urls.schema),
        create_rules_df(spark, RULES),
        blocklist,
    ).collect()
    assert rows_read.value == 2 * len(EXPECTED_BY_URL)


def test_cascade_with_high_false_positive_rate_is_deep_but_exact(spark):
    universe_df = spark.range(4000)
    members_df = spark.range(-70, 4000, 7)
    cascade = BloomCascade.build(
        members_df.union(members_df), universe_df, error_rate=0.2
    )
    assert len(cascade.levels) >= 4
    assert sum(level.size for level in cascade.levels) < 16 * members_df.count()
    all_keys_df = universe_df.union(members_df).distinct()
    assert collect_sorted_tuples(
        all_keys_df.where(cascade.contains(F.col("id")))
    ) == collect_sorted_tuples(members_df)


def test_large_blocklist_is_not_inlined_in_query_plan(spark):
    host_expr = "concat('h', id, '.test')"
    page_exprs = "id AS page_id", f"'http://www.' || {host_expr} AS url", "'' AS html"
    inputs = {
        "pages": spark.range(200_000).selectExpr(*page_exprs),
        "blocklist": spark.range(0, 600_000, 3).selectExpr(f"{host_expr} AS host"),
    }
    verdicts_df = url_verdicts(spark, inputs)
    level_subqueries = set(
        re.findall(r"[sS]ubquery#\d+, \[id=#\d+\]", get_executed_plan(verdicts_df))
    )
    assert len(level_subqueries) >= 3 and len(get_executed_plan(verdicts_df)) < 100_000
    assert verdicts_df.where("(verdict = 'block') != (page_id % 3 = 0)").isEmpty()


def test_rejects_cascade_too_large_to_send_to_tasks(spark):
    with pytest.raises(TooLargeError):
        BloomCascade.build(spark.range(1000), spark.range(2000), max_bits=500)


def test_empty_rules_or_pages(spark):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, ["http://a.net/"]), create_rules_df(spark, [])
    )
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict") == [(None, "allow")]
    assert (
        apply_url_rules(make_pages_df(spark, []), create_rules_df(spark, RULES)).count()
        == 0
    )


def test_spam_keywords_match_whole_words_only(spark):
    pages = make_pages_df(
        spark, ["http://best-casino7.test/", "http://roads.test/casino", None]
    )
    assert collect_sorted_tuples(find_spam_hosts(pages)) == [("best-casino7.test",)]
