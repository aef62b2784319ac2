"""Tests for URL filter rules and path templates. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from botsift.llm import queries
from botsift.llm.url_filter import classify_urls, looks_like_spam
from botsift.session import create_local_dataframe
from tests.llm.support import words
from tests.support import assert_same_rows

URL_CASES = [
    ("http://a.net/x?y/", "a.net", "/x", "net/", "block"),
    (
        "HTTP://M.Example.NET/en/1#top",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("://org/fr/\nmore", "org", "/fr/\nmore", "org/fr/", "allow"),
    ("http://a.net?next=http://b.net/", "a.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://É.net:80/", "É.net:80", "/", None, "allow"),
    ("http://a.net/" + "x/" * 50_000, "a.net", "/" + "x/" * 50_000, "net/", "block"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_handle_edge_case_and_duplicate_urls_without_labels(spark):
    pages = create_local_dataframe(
        spark, [row[:1] for row in URL_CASES * 2], "url string"
    )
    pages = pages.withColumns({"HOST": lit(1), "shape": lit(2)})
    classified_df = classify_urls(pages, lit(None), queries.URL_RULES)
    assert classified_df.columns == [
        "url",
        "shape",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
    ]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), URL_CASES * 2
    )
    assert classify_urls(pages.limit(0), lit(True)).collect() == []


def test_templates_generalize_paths_merge_and_block_spam(spark, any_plan):
    names = words(30, 1)
    pages = [
        (f"http://a.io/{segment}/{n}", True)
        for segment in ("tag", "search")
        for n in range(12)
    ]
    pages += [
        (f"http://a.io/{segment}/{n}", n == 0)
        for segment in ("news", "blog")
        for n in range(15)
    ]
    pages += [(f"http://a.io/about/{n}", None) for n in range(5)]
    pages += [(f"http://b.io/{name}/feed", True) for name in names[:20]]
    pages += [(f"http://b.io/{name}/essay", False) for name in names[:20]]
    pages += [(f"http://c.io/tag/{n}", False) for n in range(9)] + [
        ("http://c.io/once", True)
    ]
    expected = {
        "http://a.io/search/999": ("/{like tag}/{n}", "block"),
        "http://a.io/blog/999/": ("/{like news}/{n}", "allow"),
        "http://a.io/about/999": ("/about/{n}", "allow"),
        f"http://b.io/{names[25]}/feed": ("/*/feed", "block"),
        f"http://b.io/{names[26]}/essay": ("/*/essay", "allow"),
        "http://c.io/tag/999": ("/tag/{n}", "allow"),
        "http://c.io/once?again": ("/once", "allow"),
        "http://c.io/tag/0f8fad5b-d9cb-469f-a165-70867728950e": ("/tag/{id}", "allow"),
    }
    pages_df = create_local_dataframe(
        spark, pages + [(url, None) for url in expected], "url string, bad boolean"
    )
    rows_by_url = {
        row.url: row for row in classify_urls(pages_df, col("bad")).collect()
    }
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict) for url in expected
    } == expected

    host_spam_rate = (26 + 4 * 47 / 104) / (54 + 4)
    assert rows_by_url["http://a.io/search/999"].purity == pytest.approx(
        (24 + 4 * host_spam_rate) / (24 + 4)
    )


def test_weak_labels(spark):
    pages = [
        ("http://free-bets.io/", None),
        ("http://a.io/", "<p>$$$ buy ### now</p>"),
        ("http://alphabets.io/", "<script>{[(1+2)]}</script><p>Plain words.</p>"),
        (None, ""),
    ]
    labels_df = create_local_dataframe(spark, pages, "url string, html string").select(
        looks_like_spam("url", "html")
    )
    assert [label for (label,) in labels_df.collect()] == [True, True, False, None]


def test_sample_pages_are_classified_by_rules_and_templates(spark, data):
    rows = queries.url_verdicts(spark, data).collect()
    pages = queries.read(spark, data, "pages")
    assert len({row.page_id for row in rows}) == len(rows) == pages.count()
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert {(row.rule, row.verdict) for row in rows if row.rule} == {
        (rule.name, rule.verdict) for rule in queries.URL_RULES
    }
