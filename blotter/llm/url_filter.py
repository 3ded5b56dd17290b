"""Match URLs against rules and a blocklist using Bloom filter cascades instead of a join.

Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import collect_bounded, materialize
from blotter.llm.bloom import BloomCascade

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, gambling, adult and pharmacy spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

MAX_RULE_SHAPES = 10_000

# Rule cascades are embedded in the query plan, which limits them to about 500,000 rules. The
# blocklist cascade is not embedded.
_MAX_RULE_BITS = 2**24

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    error_rate: float = 0.01,
) -> DataFrame:
    """Add or replace each page's `host`, `path`, matching `rule` and `verdict` columns.

    `rules` has `host`, `path` (empty or starting with a slash) and `verdict`. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longest host; if rules conflict, block wins. A URL with no matching rule is
    blocked if its host or a parent domain is a `host` in `blocklist`, and allowed otherwise.

    Each URL has only a few candidate keys, each a host suffix plus a path prefix. The candidate
    keys of all pages, computed in one pass, form the universe against which the rules and blocklist
    are encoded as cascades. Matching is then a projection, so pages are never shuffled, regardless
    of host skew.

    A URL that is null or lacks `://` gets an empty host and path and is allowed. Duplicate pages
    get the same verdict, rule and blocklist rows with nulls are ignored, and any input may be
    empty. Very long URLs do not produce additional candidate keys.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    keyed_rules = rules.select(F.concat("host", "path").alias("key"), "verdict")
    parsed_pages = with_host_and_path(pages)
    path_lengths = _collect_distinct_sizes(rules, F.length("path"))
    candidate_keys = _candidate_rule_keys(_collect_host_depths(rules), path_lengths)
    url_prefixes = _distinct_url_prefixes(parsed_pages, path_lengths)

    def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
        cascade = BloomCascade.build(
            members.select("key"), universe, error_rate, _MAX_RULE_BITS
        )
        return cascade.as_literal()

    rule_cascade = build_cascade(
        keyed_rules, url_prefixes.select(F.explode(candidate_keys))
    )
    block_cascade = build_cascade(
        keyed_rules.filter(F.col("verdict") == BLOCK), keyed_rules.select("key")
    )

    matches = F.transform(
        F.filter(candidate_keys, lambda key: rule_cascade.contains(key)),
        _precedence_sort_key,
    )
    with_rule = parsed_pages.withColumn("rule", F.array_max(matches)["key"])
    in_blocklist = (
        F.lit(False)
        if blocklist is None
        else _is_blocklisted(url_prefixes, blocklist, error_rate)
    )
    rule = F.col("rule")
    is_blocked = F.when(rule.isNull(), in_blocklist).otherwise(
        block_cascade.contains(rule)
    )
    return with_rule.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse `url` into lowercase `host` and `path` columns, preserving the case of the path.

    The host extends from the first `://` to the next `/`, `?` or `#`. The path continues from there
    to the next `?` or `#`.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def find_spam_hosts(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build a blocklist of the crawled hosts that contain any of `keywords` as a whole word."""
    hosts = with_host_and_path(pages).select("host").distinct()
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    )


def _distinct_url_prefixes(
    parsed_pages: DataFrame, path_lengths: list[int]
) -> DataFrame:
    """Return the distinct (host, path) pairs, with paths truncated to the longest rule path."""
    path_prefix = F.substring("path", 1, max(path_lengths, default=0))
    return materialize(
        parsed_pages.select("host", path_prefix.alias("path")).distinct()
    )


def _is_blocklisted(
    url_prefixes: DataFrame, blocklist: DataFrame, error_rate: float
) -> Column:
    hosts = blocklist.select(_ascii_lower(F.col("host")).alias("host")).filter(
        F.col("host") != ""
    )
    hosts = materialize(hosts)
    domains = [_domain_suffix(depth) for depth in _collect_host_depths(hosts)]
    cascade = BloomCascade.build(
        hosts, url_prefixes.select(F.explode(_string_array(domains))), error_rate
    )
    matches = (domain.isNotNull() & cascade.contains(domain) for domain in domains)
    return reduce(operator.or_, matches, F.lit(False))


def _candidate_rule_keys(depths: list[int], path_lengths: list[int]) -> Column:
    """Combine each domain suffix of a URL with each path prefix whose length matches a rule's."""
    rule_lengths = F.lit(path_lengths).cast("array<int>")
    prefix_lengths = F.filter(rule_lengths, lambda n: n <= F.length("path"))
    domains = F.array_compact(
        _string_array([_domain_suffix(depth) for depth in depths])
    )

    def append_path_prefixes(domain: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda n: F.concat(domain, F.left(F.col("path"), n))
        )

    return F.flatten(F.transform(domains, append_path_prefixes))


def _domain_suffix(depth: int) -> Column:
    """Return the last `depth` labels of a URL's host, or null if it has fewer."""
    suffix = F.substring_index("host", ".", -depth)
    has_enough_labels = F.substring_index("host", ".", 1 - depth) != F.col("host")
    return suffix if depth == 1 else F.when(has_enough_labels, suffix)


def _collect_host_depths(df: DataFrame) -> list[int]:
    return _collect_distinct_sizes(df, F.size(F.split("host", r"\.")))


def _collect_distinct_sizes(df: DataFrame, size: Column) -> list[int]:
    rows = collect_bounded(
        df.select(size).distinct(), MAX_RULE_SHAPES, "lengths of rules"
    )
    return sorted(n for (n,) in rows)


def _string_array(strings: list[Column]) -> Column:
    return F.array(*strings).cast("array<string>")


def _precedence_sort_key(key: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return F.struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
