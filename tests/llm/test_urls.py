"""Tests for URL rules and path templates."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col

from catalogflow.llm.queries import URL_RULES, url_verdicts
from catalogflow.llm.urls import is_thin_content, classify_urls
from catalogflow.operators import joins
from tests.helpers import read_table_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

LABELLED_URL_SCHEMA = pa.schema({"url": pa.string(), "junk": pa.bool_()})


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "HTTP://M.Example.COM/en/A#b/c": (
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://É.net/fr/\nx?u=http://a.com/": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        f"http://a.org{deep_path}": ("a.org", deep_path, None, "allow"),
    }
    pages_df = with_clashing_columns(
        table(spark, LABELLED_URL_SCHEMA, [(url, None) for url in cases] * 2), "urls"
    )
    actual = classify_urls(pages_df, URL_RULES, col("junk")).collect()
    result_counts = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in actual
    )
    assert result_counts == dict.fromkeys(cases.items(), 2)
    assert {row.shape for row in actual} == {"extra"}


def test_templates_propagate_labels_to_unlabelled_urls_on_same_host(spark, monkeypatch):
    monkeypatch.setattr(joins, "LARGE_GROUP_ROWS", 20)
    slugs = generate_text(1, 60).split()
    rows = [
        (f"http://shop.org/{lang}/item/{i}", i == 0)
        for lang in ("en", "de")
        for i in range(50)
    ]
    rows += [
        (f"http://shop.org/{lang}/tag/{slug}", True)
        for lang in ("en", "de")
        for slug in slugs
    ]
    rows += [(f"http://blog.org/en/tag/{slug}", False) for slug in slugs]
    rows += [("http://tiny.org/a", True)] * 3 + [
        (f"http://farm.com/{i}", True) for i in range(30)
    ]
    expected = {
        "http://shop.org/fr/tag/unseen": ("/*/tag/*", "block"),
        "http://shop.org/fr/item/777": ("/*/item/{n}", "allow"),
        "http://shop.org/about": ("/*", "allow"),
        "http://blog.org/en/tag/unseen": ("/en/tag/*", "allow"),
        "http://tiny.org/b": ("/*", "allow"),
        "http://farm.com/99": ("/{n}", "allow"),
    }
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, rows + [(url, None) for url in expected]),
        URL_RULES,
        col("junk"),
    )
    unlabelled = {
        row.url: row for row in classified_df.filter("junk IS NULL").collect()
    }
    assert {
        url: (row.template, row.verdict) for url, row in unlabelled.items()
    } == expected
    assert (
        unlabelled["http://tiny.org/b"].purity,
        unlabelled["http://farm.com/99"].purity,
    ) == (3 / 5, 30 / 32)


def test_blocks_junk_template_at_any_path_depth(spark):
    rows = []
    expected = {f"http://bare.org{'/a' * 9}": ("/*" * 9, "allow")}
    for host, prefix in ("deep.org", "/a/b/c/d/e"), ("deeper.org", "/a" * 500):
        for page_type, verdict in ("tag", "block"), ("post", "allow"):
            rows += [
                (f"http://{host}{prefix}/{page_type}/{slug}", page_type == "tag")
                for slug in generate_text(1, 30).split()
            ]
            expected[f"http://{host}{prefix}/{page_type}/unseen"] = (
                f"{prefix}/{page_type}/*",
                verdict,
            )
    rows += [(f"http://chain.org{'/a' * depth}", False) for depth in range(1, 101)]
    expected[f"http://chain.org{'/a' * 99}"] = ("/a" * 96 + "/*" * 3, "allow")
    classified_df = classify_urls(
        table(spark, LABELLED_URL_SCHEMA, rows + [(url, None) for url in expected]),
        [],
        col("junk"),
    )
    assert {
        row.url: (row.template, row.verdict)
        for row in classified_df.filter("junk IS NULL").collect()
    } == expected


def test_thin_content_check_uses_visible_text(spark):
    text = generate_text(0, 60)
    cases = {
        None: None,
        "": True,
        f"<script>{text}</script><!-- {text} -->a": True,
        f"<p>{text}</p>": False,
    }
    cases["<script <!-- <" * 50_000] = True
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(pages_df.select("html", is_thin_content(col("html"))).collect()) == cases
    )


def test_every_sample_page_gets_one_verdict(spark, shop_dir):
    actual = url_verdicts(spark, shop_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        row["page_id"] for row in read_table_rows(shop_dir, "pages")
    )
    assert {row.verdict for row in actual if row.rule is None} == {"allow"}


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(table(spark, LABELLED_URL_SCHEMA, []), [], col("junk")).collect()
        == []
    )
