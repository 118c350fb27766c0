"""Tests for URL classification by rule, with a template fallback for unmatched URLs. All hosts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql.functions import col

from netweir.llm.urls import SITE_RULES, TemplateTree, classify_urls, url_verdicts
from netweir.sources.datasets import create_local_table
from tests.compare import as_rows, to_multiset
from tests.llm.corpora import records, read_stored_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id LONG, url STRING, spam BOOLEAN"

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_RULE_CASES = [
    (
        "https://WWW.Example.ORG/es/A?b=/#c",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("x://org/", "org", "/", "org/", "allow"),
    ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com/de/\n/x", "É.com", "/de/\n/x", "com/de/", "block"),
    ("http://telecom/de/", "telecom", "/de/", None, "allow"),
    (
        "http://b.com/fr" + "/a" * 50_000,
        "b.com",
        "/fr" + "/a" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_and_preserves_edge_case_rows(spark):
    pages_df = with_conflicting_columns(
        create_local_table(
            spark, [(None, url, None) for url, *_ in URL_RULE_CASES * 2], PAGES_SCHEMA
        )
    )
    classified_df = classify_urls(
        pages_df, col("spam"), SITE_RULES, TemplateTree(depth=2)
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict", "route")
    ) == Counter((*row, "theirs") for row in URL_RULE_CASES * 2)


def test_templates_merge_similar_branches_and_block_unlabelled_urls(spark, as_at_scale):
    def make_slug(number: int) -> str:
        return "".join(chr(ord("g") + int(digit)) for digit in str(number))

    def make_section_rows(name: str, count: int, is_spam) -> list[tuple]:
        return [
            (
                n,
                f"http://site.net/{name}/{make_slug(n)}/p{n}",
                is_spam(n) if n % 2 else None,
            )
            for n in range(count)
        ]

    rows = [
        *make_section_rows("news", 2000, lambda n: n % 50 == 1),
        *make_section_rows("tag", 60, lambda n: True),
        *make_section_rows("goto", 60, lambda n: n != 1),
        *make_section_rows("blog", 40, lambda n: n == 1),
        (0, "http://other.net/tag/g/p1", None),
        (0, "http://lone.net/", True),
    ]
    classified_df = classify_urls(
        create_local_table(spark, rows, PAGES_SCHEMA), col("spam")
    )
    assert to_multiset(classified_df.select("host", "template", "verdict")) == {
        ("site.net", "/{blog,...}/*/p{n}", "allow"): 2000,
        ("site.net", "/{goto,...}/*/p{n}", "block"): 120,
        ("site.net", "/*/*/p{n}", "allow"): 40,
        ("other.net", "/*/*/*", "allow"): 1,
        ("lone.net", "", "allow"): 1,
    }


def test_detects_spam_branch_at_any_depth(spark):
    slugs = [first + second for first in "ghijklmnop" for second in "qrstuvwxyz"]
    path_prefixes = {"six.net": "/a/b/c/d/e", "deep.net": "/a" * 300}
    branches = [
        ("casino", 20, True),
        ("news/x/ads", 10, True),
        ("news/x/world", 100, False),
    ]
    rows = [
        (None, f"http://{host}{prefix}/{branch}/{slug}", is_spam)
        for host, prefix in path_prefixes.items()
        for branch, count, is_spam in branches
        for slug in slugs[:count]
    ]
    classified_df = classify_urls(
        create_local_table(spark, rows, PAGES_SCHEMA), col("spam")
    )
    assert to_multiset(classified_df.select("template", "verdict")) == {
        (f"{prefix}/{branch}/*", "block" if is_spam else "allow"): count
        for prefix in path_prefixes.values()
        for branch, count, is_spam in branches
    }


def test_classify_urls_handles_empty_input(spark):
    assert (
        as_rows(classify_urls(create_local_table(spark, [], PAGES_SCHEMA), col("spam")))
        == []
    )


def test_url_job_applies_rules_and_otherwise_blocks_only_spam_hosts(spark, large_dir):
    urls = dict(read_stored_rows(large_dir, "pages", ["page_id", "url"]))
    confusion_matrix = Counter()
    for row in records(url_verdicts(spark, large_dir)):
        host, path = re.search(
            "://([^/?#]*)([^?#]*)", urls.pop(row["page_id"])
        ).groups()
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        if rule:
            assert row["verdict"] == rule.verdict
        else:
            confusion_matrix[
                bool(re.search("ads-|adult|bets|casino|pills|spam", host)),
                row["verdict"],
            ] += 1
    assert not urls and confusion_matrix.keys() == {(True, "block"), (False, "allow")}
