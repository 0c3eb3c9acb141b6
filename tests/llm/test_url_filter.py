from collections import Counter

import pytest

from quotemill.llm.queries import URL_RULES
from quotemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import to_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def pages(spark, labelled_urls):
    return table(
        spark,
        [(page_id, *row) for page_id, row in enumerate(labelled_urls)],
        PAGE_SCHEMA,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, ALLOW),
        "x://com/de/?to=http://org/": ("com", "/de/", "com/de/", BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in cases]), URL_RULES
    )
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert {row.url: row[1:] for row in actual} == cases


def test_merges_similar_branches_and_classifies_by_template_purity(spark):
    users = "ghijklmnopqrstuvwxyz"
    rows = [
        (f"http://a.net/{user}/posts/{i}", False) for i, user in enumerate(users * 2)
    ]
    rows += [
        (f"http://a.net/{user}/ads/{i}.html", True) for i, user in enumerate(users)
    ]
    rows += [("http://b.net/ads/1", True), ("http://a.net/new/ads/77.html", None)]
    rows += [("http://c.net/f/123e4567-e89b-12d3-a456-426614174000/", None)]
    classified_df = classify_urls(pages(spark, rows), [Rule(ALLOW, "a.net", "/z/")])
    assert to_multiset(classified_df, "host", "template", "verdict") == {
        ("a.net", "/*/posts/{n}", ALLOW): 40,
        ("a.net", "/*/ads/{n}.html", BLOCK): 20,
        ("a.net", "/*/ads/{n}.html", ALLOW): 1,
        ("b.net", "/ads/{n}", ALLOW): 1,
        ("c.net", "/f/{id}", ALLOW): 1,
    }
    assert classified_df.filter("host = 'b.net'").first().purity == pytest.approx(
        (1 + 4 * 21 / 61) / 5
    )


@pytest.mark.parametrize("depth", [5, 300])
def test_branches_split_and_merge_at_any_depth(spark, depth):
    prefix = "/k" * depth
    users = "ghijklmnopqrstuvwxyz"
    suffix_labels = {
        "ads/1": True,
        "posts/1": False,
        "mixed/on/spam/1": True,
        "mixed/on/news": False,
    }
    suffix_labels |= {
        "posts/2": False,
        "posts/3": False,
        "posts/4": False,
        "mixed/on/spam/2": True,
    }
    rows = [
        (f"http://a{prefix}/{user}/{suffix}", is_bad)
        for user in users
        for suffix, is_bad in suffix_labels.items()
    ]
    rows += [(f"http://a{prefix}/new/ads/7", None), ("http://a/k", None)]
    assert to_multiset(classify_urls(pages(spark, rows)), "template", "verdict") == {
        (prefix + "/*/ads/{n}", BLOCK): 21,
        (prefix + "/*/posts/{n}", ALLOW): 80,
        (prefix + "/*/mixed/on/spam/{n}", BLOCK): 40,
        (prefix + "/*/mixed/on/news", ALLOW): 20,
        ("/k", ALLOW): 1,
    }


def test_handles_edge_case_rows_conflicting_columns_and_tied_rules(spark):
    rows = [(None, "http://a" + "/x" * 5_000, None)] * 2 + [
        (1, "http://b/", True),
        (1, "", None),
    ]
    rules = [Rule(ALLOW, "a", "/x"), Rule(BLOCK, "a", "/x")]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), rules
    )
    assert to_multiset(classified_df, "page_id", "host", "verdict", "count") == Counter(
        [(None, "a", BLOCK, "mine")] * 2
        + [(1, "b", BLOCK, "mine"), (1, "", ALLOW, "mine")]
    )


def test_empty_table(spark):
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []
