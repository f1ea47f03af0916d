"""Tests for URL rules and the path-template tree. All URLs are synthetic."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, rows_of, settings
from tillhouse.llm import queries, urls


def create_pages_df(spark, page_urls):
    df = spark.createDataFrame(list(enumerate(page_urls)), "page_id long, url string")
    return with_conflicting_columns(df)


def fit(spark, rows):
    labelled_df = spark.createDataFrame(rows, "url string, bad boolean")
    return urls.fit(labelled_df, urls.TreeSettings(depth=3))


@pytest.mark.parametrize("conf", [{}, LARGE_DATA_CONF])
def test_templates_generalise_merge_and_block_urls(spark, conf):
    base_url = "https://shop.example"
    labelled_rows = [
        *((f"{base_url}/tag/{n}", n > 0) for n in range(40)),
        *((f"{base_url}/user/{'n' * n}/ads", True) for n in range(1, 21)),
        *((f"{base_url}/user/{'n' * n}/posts", False) for n in range(1, 21)),
        *(
            (f"{base_url}/docs/{name}/{n}", False)
            for name in ("api", "faq")
            for n in range(60)
        ),
        (f"{base_url}/docs/one/bad/page/deep/down", True),
        ("https://once.example/page", True),
        *[(None, True), (f"{base_url}/docs/api/1", None)] * 50,
    ]
    expected = {
        f"{base_url}/tag/999?x=1": ("shop.example/tag/*", "block"),
        f"{base_url}/user/new/ads": ("shop.example/user/*/ads", "block"),
        f"{base_url}/user/new/posts": ("shop.example/user/*/posts", "allow"),
        f"{base_url}/docs/faq/7/a/b": ("shop.example/docs/*/*", "allow"),
        f"{base_url}/about": ("shop.example/*", "allow"),
        "https://once.example/page": ("once.example/*", "allow"),
        "https://unknown.example/tag/1": ("unknown.example/*/*", "allow"),
    }
    with settings(spark, conf):
        verdicts_df = fit(spark, labelled_rows).judge(create_pages_df(spark, expected))
        actual = rows_of(verdicts_df, "page_id", "template", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    expected = {
        "http://A.NET/x?q=/y": ("a.net", "/x", "net/", "block"),
        "http://www.example.net/en/1#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://a.net?next=http://b.org/fr/": ("a.net", "", None, "allow"),
        "x://Ä.net:80/\n"
        + "a/" * 9000: ("Ä.net:80", "/\n" + "a/" * 9000, None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_pages_df(spark, expected)
    actual = rows_of(fit(spark, []).judge(pages_df.union(pages_df), queries.URL_RULES))
    assert actual[::2] == actual[1::2]
    assert [row[1:5] for row in actual[::2]] == list(expected.values())


def test_query_classifies_every_page_and_blocks_spam_without_matching_rule(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert verdicts_df.count() == queries.read(spark, data_dir, "pages").count()
    blocked_hosts = rows_of(
        verdicts_df.filter("rule IS NULL AND verdict = 'block'")
        .select("host")
        .distinct()
    )
    assert blocked_hosts and all(
        any(term in host for term in queries.SPAM_TERMS) for (host,) in blocked_hosts
    )
