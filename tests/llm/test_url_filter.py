import re
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from couchvote import cli
from couchvote.llm import jobs
from couchvote.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from couchvote.runtime import create_literal_df
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns


def make_urls_df(spark, urls):
    return create_literal_df(spark, zip(urls), "url string")


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTPS://guest@WWW.Example.org.:443/A/?utm_source=x&b=2&a=1#top": "example.org/A?a=1&b=2",
        "http://example.org?ref=x": "example.org",
        "http://wwww.example.org:8080/a#?b": "wwww.example.org:8080/a",
        "http://example.org/?reference=1": "example.org?reference=1",
        "example.org/a": None,
        "file:///a": None,
    }
    canonical_df = make_urls_df(spark, expected).select(
        "url", canonical_url(F.col("url"))
    )
    assert_same_rows(canonical_df, expected.items())


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "com", "/"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
        UrlRule(ALLOW, "ab.example.com", "/"),
    ]
    expected = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://ab.example.com/en/": (
            "ab.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=x://y/": ("example.com", "", None, BLOCK),
        "x://É.Org/\n": ("É.org", "/\n", None, BLOCK),
    }
    classified_df = classify_urls(
        make_urls_df(spark, expected), make_urls_df(spark, expected), rules
    ).drop("listed")
    assert_same_rows(
        classified_df, [(url, *outcome) for url, outcome in expected.items()]
    )


def test_sample_page_classification_matches_python_reference(spark, medium_dir):
    def normalize_url(url: str) -> tuple:
        parts = urlsplit(url)
        tracking_pattern = "(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)|$"
        query_params = sorted(
            param
            for param in parts.query.split("&")
            if not re.match(tracking_pattern, param)
        )
        return (
            parts.hostname.removeprefix("www."),
            parts.path.rstrip("/"),
            *query_params,
        )

    allow_rules = [
        UrlRule(ALLOW, "com", "/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
    ]
    blocked_sections = [("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]
    block_rules = [UrlRule(BLOCK, *section) for section in blocked_sections]
    rules = sorted(
        allow_rules + block_rules, key=lambda rule: -len(rule.host + rule.path)
    )
    pages = read_table(medium_dir, "pages")
    expected = []
    blocklist = {normalize_url(url) for page_id, url, _ in pages if page_id % 4 == 0}
    for page_id, url, _ in pages:
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        rule_matches = (
            (rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        blocklist_outcome = None, BLOCK if normalize_url(url) in blocklist else ALLOW
        expected.append((page_id, host, path, *next(rule_matches, blocklist_outcome)))
    assert {(None, BLOCK), (None, ALLOW), ("com/", ALLOW)} < {
        row[3:] for row in expected
    }
    pages_df = jobs.read_table(spark, medium_dir, "pages")
    classified_df = classify_urls(pages_df, pages_df.filter("page_id % 4 = 0"), rules)
    assert_same_rows(
        classified_df["page_id", "host", "path", "rule", "verdict"], expected
    )


def test_removes_false_positives_from_undersized_bloom_filter(spark, any_layout):
    urls = [f"http://example.org/{n}" for n in range(3000)] + [
        "http://example.org/0"
    ] * 1500
    blocklist_df = make_urls_df(
        spark, (f"https://www.example.org/{n}/#top" for n in range(0, 9000, 5))
    )
    classified_df = classify_urls(
        make_urls_df(spark, urls), blocklist_df, max_filter_bytes=512
    )
    expected = [(url, BLOCK if url[-1] in "05" else ALLOW) for url in urls]
    assert_same_rows(classified_df.select("url", "verdict"), expected)


def test_handles_edge_case_urls_conflicting_columns_and_empty_inputs(spark):
    invalid_urls = [None, "", "no scheme", "://", "://"]
    long_url = "http://example.org/" + "a/" * 200_000
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [*invalid_urls, long_url]), "listed", "Host", "verdict"
    )
    rows = classify_urls(pages_df, pages_df).collect()
    assert_columns_preserved(rows)
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    blocked_row = (long_url, "example.org", long_url[18:], None, BLOCK)
    assert_same_rows(
        actual, [*((url, "", "", None, ALLOW) for url in invalid_urls), blocked_row]
    )
    assert classify_urls(make_urls_df(spark, []), pages_df).collect() == []
    assert (
        classify_urls(pages_df, make_urls_df(spark, [])).filter("listed").collect()
        == []
    )


def test_cli_applies_blocklist(spark, small_dir, tmp_path):
    page_id, url, _ = read_table(small_dir, "pages")[3]
    (tmp_path / "list.txt").write_text(f"{url}#comments\n")
    options = ["--blocklist", f"{tmp_path}/list.txt", "--save", f"{tmp_path}/judged"]
    cli.main(["apply_blocklist", small_dir, *options], [jobs])
    blocked_df = spark.read.parquet(f"{tmp_path}/judged").filter(
        F.col("verdict") == BLOCK
    )
    assert_same_rows(blocked_df, [(page_id, url, BLOCK)])
