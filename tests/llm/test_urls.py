"""URL filtering tests. The sites are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import col, lit

from funnelyard.llm import queries
from funnelyard.llm.urls import TreeSettings, filter_urls, is_likely_spam
from funnelyard.workspace import configured
from tests.llm.texts import sample
from tests.support import NO_BROADCAST_CONF, sort_rows, collect_sorted_rows


def apply_rules(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    host_rules = (
        rule
        for rule in queries.URL_RULES
        if host == rule.host or host.endswith(f".{rule.host}")
    )
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule.host + longest_rule.path,
        longest_rule and longest_rule.verdict,
    )


def test_longest_rule_wins_and_unmatched_urls_are_allowed_without_labels(
    table, clashing
):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "x://É.Example.org/es/a?b#c",
        "x://example.org/en/19",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://example.org",
        "x://a.com:80/de/",
        "x://a.com/DE/",
        "x://a.com?/de/",
    ]
    urls += [
        "x://a.net/?to=y://a.com/de/",
        *["x://a.com/de/\n"] * 2,
        "x://a.com/fr" + "/x" * 20_000,
    ]
    pages_df = clashing(table([(url,) for url in urls], "url string"))
    verdicts_df = filter_urls(
        pages_df,
        lit(None).cast("boolean"),
        queries.URL_RULES,
        TreeSettings(max_depth=2),
    )
    expected = [
        (url, *apply_rules(url)[:3], apply_rules(url)[3] or "allow", "mine")
        for url in urls
    ]
    assert collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict", "shape"
    ) == sort_rows(expected)


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark, table):
    names = [first + second for first in "ghijk" for second in "mnopqrst"]
    sections = {"ads": True, "promo": True, "news": False, "help": False}
    rows = [
        (f"x://a.net/{section}/{name}", is_spam)
        for section, is_spam in sections.items()
        for name in names
    ]
    rows += [
        (f"x://b.net/{name}/{page_type}{n}", page_type == "tag")
        for n, name in enumerate(names)
        for page_type in ("tag", "post")
    ]
    rows += [("x://c.net/one/bad/page", True)]
    unlabelled = {
        "x://a.net/news/fresh": ("a.net/{help,...}/*", "allow"),
        "x://a.net/promo/fresh": ("a.net/{ads,...}/*", "block"),
        "x://b.net/newcomer/post7": ("b.net/*/post#", "allow"),
        "x://b.net/newcomer/tag7": ("b.net/*/tag#", "block"),
        "x://c.net/one/bad/page?again": ("c.net/*/*/*", "allow"),
        "x://d.net/ads/fresh": ("d.net/*/*", "allow"),
    }
    pages_df = table(
        rows + [(url, None) for url in unlabelled], "url string, bad boolean"
    )
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            filter_urls(pages_df, col("bad")).filter("bad IS NULL"),
            "url",
            "template",
            "verdict",
            "purity",
        )
    assert {
        url: (template, verdict) for url, template, verdict, _ in actual
    } == unlabelled
    assert actual[4][-1] == pytest.approx((1 + 5 * 122 / 243) / (1 + 5))


def test_spam_detection_uses_only_visible_text(table):
    pages = {None: None, "": False, "<script>casino</script>Essex&#33;": False}
    pages |= {"<p>Best CASINO</p>": True, "a$$$ b###": True}
    assert (
        dict(
            collect_sorted_rows(
                table(zip(pages), "html string").select(
                    "html", is_likely_spam(col("html"))
                )
            )
        )
        == pages
    )


def test_filter_urls_handles_empty_input(table):
    assert collect_sorted_rows(filter_urls(table([], "url string"), lit(True))) == []


def test_url_verdicts_match_rules_on_sample_data(spark, medium_dir):
    urls = dict(sample(medium_dir, "pages", "page_id", "url"))
    for page_id, host, path, rule, verdict, _, purity in collect_sorted_rows(
        queries.url_verdicts(spark, medium_dir)
    ):
        *parts, rule_verdict = apply_rules(urls.pop(page_id))
        assert [host, path, rule, verdict] == [
            *parts,
            rule_verdict or ("block" if purity >= 0.7 else "allow"),
        ]
    assert not urls
