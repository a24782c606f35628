"""Tests for URL allow and block rules. All URLs are synthetic."""

import re
from random import Random

import pytest

from tallyhouse.llm.queries import ALLOWED_URLS, BLOCKED_URLS, url_verdicts
from tallyhouse.llm.urls import apply_url_rules
from tests.llm.support import table, with_extra_columns
from tests.support import assert_rows, get_executed_plan, read_table_rows


def brute_force_url_verdict(url, allowlist, blocklist):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule), verdict, len(domain), rule)
        for verdict, rules in (("allow", allowlist), ("block", blocklist))
        for rule in rules
        if f".{host}".endswith(f".{(domain := rule.partition('/')[0])}")
        and path.startswith(rule[len(domain) :])
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def test_trie_lookup_matches_brute_force(spark):
    rng = Random(2)

    def make_segments(max_segments):
        return rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments))

    def make_host_path(max_segments):
        return (
            ".".join(make_segments(max_segments))
            + "/".join(["", *make_segments(max_segments)])[: rng.randint(0, 9)]
        )

    allowlist, blocklist = ([make_host_path(3) for _ in range(25)] for _ in range(2))
    urls = [f"http://{make_host_path(4)}" for _ in range(2000)]
    verdicts = apply_url_rules(
        table(spark, "url string", zip(urls)), allowlist, blocklist
    )
    assert_rows(
        verdicts,
        [(url, *brute_force_url_verdict(url, allowlist, blocklist)) for url in urls],
    )


def test_handles_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://M.Example.ORG/en/12?x#y",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://É.org?to=http://a.com/de/", "É.org", "", None, "allow"),
        ("http://me@a.com.:80/de/", "me@a.com.:80", "/de/", None, "block"),
        (f"x://{'a.' * 9000}com/de/", f"{'a.' * 9000}com", "/de/", "com/de/", "block"),
    ]
    pages = table(spark, "url string", [row[:1] for row in expected])
    pages_with_collisions = with_extra_columns(pages, "host path rule verdict")
    assert_rows(
        apply_url_rules(pages_with_collisions, ALLOWED_URLS, BLOCKED_URLS), expected
    )
    assert apply_url_rules(pages.limit(0), ALLOWED_URLS, BLOCKED_URLS).collect() == []
    assert_rows(
        apply_url_rules(pages, [], [], "block").select("verdict").distinct(),
        [("block",)],
    )
    with pytest.raises(ValueError, match="names no host"):
        apply_url_rules(pages, ["/a"], [])


def test_sample_pages_need_one_lookup_and_no_shuffle(spark, sample_warehouse):
    expected = [
        (
            row["page_id"],
            *brute_force_url_verdict(row["url"], ALLOWED_URLS, BLOCKED_URLS),
        )
        for row in read_table_rows(sample_warehouse, "pages")
    ]
    verdicts = url_verdicts(spark, sample_warehouse)
    assert_rows(verdicts, expected)
    plan = get_executed_plan(verdicts)
    assert (
        plan.count("best_rule(") == 1 and "Exchange" not in plan and "html" not in plan
    )
