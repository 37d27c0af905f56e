"""Tests for URL filtering against a brute-force check of every rule on every URL."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from coursemart.llm.queries import SITE_POLICY, url_verdicts
from coursemart.llm.urls import index_rules, apply_url_rules, pattern_rules, site_rules
from coursemart.operators.frames import literal_frame
from tests.llm.support import pages, collect_and_check_passthrough
from tests.support import rows


def make_site_rules(spark, policy):
    return site_rules(
        literal_frame(spark, policy, "host string, path string, verdict string")
    )


def make_pattern_rules(spark, *blocked, allowed=()):
    rules = [*product(blocked, ["block"]), *product(allowed, ["allow"])]
    return pattern_rules(literal_frame(spark, rules, "pattern string, verdict string"))


def reference_site_verdict(url, policy):
    schemeless_url = (url or "").partition("://")[2]
    raw_host = re.split("[/?#]", schemeless_url)[0]
    host, path = (
        raw_host.encode().lower().decode(),
        re.split("[?#]", schemeless_url[len(raw_host) :])[0],
    )
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in policy
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_site_rules_match_brute_force(spark, at_scale):
    policy = [
        *SITE_POLICY,
        ("a+b.org", "/(x)*", "block"),
        ("example.org", "/e", "block"),
    ]
    policy += [("tie.org", "", "allow"), ("tie.org", "", "block"), SITE_POLICY[0]]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "x.www.example.com",
        "notexample.com",
        "É.net",
    ]
    hosts += [
        "example.com:80",
        "u@example.com",
        "example.com.org",
        "a+b.org",
        "example.org",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/1?a#b",
        "?/en/",
        "#/fr/",
        "/x/.net/fr/",
        "/(x)*y",
    ]
    urls = [
        f"https://{host}{path}"
        for host, path in product([*hosts, "tie.org", "tie.orgs"], paths)
    ]
    urls += [
        None,
        "",
        "example.com/en/",
        "a?b://net/es/\n",
        "://com/" + "long-" * 100_000,
        urls[13],
    ]
    pages_df = pages(spark, [(n % 50 or None, url, None) for n, url in enumerate(urls)])
    actual = collect_and_check_passthrough(
        apply_url_rules(
            pages_df.withColumn("Host", F.lit(1)), make_site_rules(spark, policy)
        )
    )
    assert len(actual) == len(urls)
    for row in actual:
        assert row.items() >= reference_site_verdict(row["url"], policy).items()


def test_pattern_rules_apply_when_no_site_rule_matches(spark):
    expected = {
        "http://CASINO-win.org": ("^casino^", "block"),
        "http://a.org/?go=casino": ("^casino^", "block"),
        "http://occasinos.org/#casino": (None, "unknown"),
        "http://a.org/casino/history": ("/casino/history^", "allow"),
        "http://casino.edu/": ("edu/", "allow"),
        "http://x.ads.org/b/pixel.gif": ("||ads.*/pixel.", "block"),
        "http://roads.org/ads.x/pixel.gif": (None, "unknown"),
        "http://cdn.a.org/": ("|cdn.", "block"),
        "http://a.cdn.org/": (None, "unknown"),
        "http://a.org/run.exe": (".exe|", "block"),
        "http://a.org/run.exe.html": (None, "unknown"),
    }
    blocked = "^casino^", "||ads.*/pixel.", "|cdn.", ".exe|", None
    rules_df = make_pattern_rules(spark, *blocked, allowed=["/casino/history^"])
    rules_df = rules_df.unionByName(
        make_site_rules(spark, [("EDU", "/", "allow"), (None, "/", "block")])
    )
    result_df = apply_url_rules(
        pages(spark, [(1, url, "") for url in expected]), rules_df, default="unknown"
    )
    assert {
        url: tuple(rest) for url, *rest in rows(result_df, "url", "rule", "verdict")
    } == expected


def test_indexes_each_rule_by_rarest_whole_token(spark):
    tokens_df = literal_frame(
        spark, zip("com com com shop shop en".split()), "token string"
    )
    index_df = index_rules(
        make_pattern_rules(spark, "||shop.com/en/", "||shop.com/e", "||com/*.new^"),
        tokens_df,
    )
    assert dict(rows(index_df, "rule", "token")) == {
        "||shop.com/en/": "en",
        "||shop.com/e": "shop",
        "||com/*.new^": "new",
    }


def test_rejects_pattern_without_whole_token(spark):
    with pytest.raises(Exception, match="whole literal token: bet"):
        make_pattern_rules(spark, "bet").collect()


def test_handles_empty_pages_and_empty_rules(spark):
    assert not apply_url_rules(
        pages(spark, []), make_site_rules(spark, SITE_POLICY)
    ).collect()
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a.com/", "")]), make_site_rules(spark, [])
    )
    assert rows(result_df, "rule", "verdict") == [(None, "allow")]


def test_url_verdicts_match_crawl_policy(spark, medium):
    url_by_page_id = dict(
        rows(spark.read.parquet(f"{medium}/pages.parquet"), "page_id", "url")
    )
    actual = url_verdicts(spark, medium).toArrow().to_pylist()
    assert len(actual) == len(url_by_page_id) and any(row["pattern"] for row in actual)
    for row in actual:
        expected = reference_site_verdict(url_by_page_id[row["page_id"]], SITE_POLICY)
        assert (
            row.items()
            >= (expected | ({"verdict": "block"} if row["pattern"] else {})).items()
        )
