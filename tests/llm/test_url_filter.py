"""URL rules against a plain reading, and the learned verdict. All addresses are made up."""

import pytest

from mixtape.llm.url_examples import labelled_urls
from mixtape.llm.url_filter import filter_urls, fit_url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]
EXPECTED = {
    "http://a.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "x://shop.com/fr/a://b": ("shop.com", "/fr/a://b", "com/fr/", "allow"),
}
UNRULED = {None: ("", ""), "": ("", ""), "no address": ("", ""), "http://example.org": ("example.org", ""), "http://b.com?x=/fr/": ("b.com", ""), "http://\u00c4B.net/\nP#": ("\u00c4b.net", "/\nP")}


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_filter(spark.createDataFrame(labelled_urls(), "url string, blocked int"))


def test_rules_parts_and_odd_urls(spark, model):
    schema = "page_id long, url string, rule string, host string, row string, _grams string"
    pages = spark.createDataFrame([(i, url, "", "", "kept", "kept") for i, url in enumerate([*EXPECTED, *UNRULED, "http://x.org/" + "a" * 50_000])], schema)
    found = filter_urls(pages, model, RULES)
    assert found.columns == ["page_id", "url", "row", "_grams", "host", "path", "rule", "verdict"]
    rows = {row.url: row for row in found.collect()}
    assert len(rows) == len(EXPECTED) + len(UNRULED) + 1
    for url, expected in EXPECTED.items():
        assert tuple(rows[url])[4:] == expected
    for url, parts in UNRULED.items():
        assert tuple(rows[url])[4:7] == (*parts, None) and rows[url].verdict in ("allow", "block")
    assert filter_urls(pages.limit(0), model, RULES).count() == 0


def test_learned_verdicts_carry_over(spark):
    """Four fifths of the labelled addresses teach the verdict of most others."""
    urls = labelled_urls()
    right = 0
    for part in range(5):
        model = fit_url_filter(spark.createDataFrame([u for i, u in enumerate(urls) if i % 5 != part], "url string, blocked int"))
        held = spark.createDataFrame([u for i, u in enumerate(urls) if i % 5 == part], "url string, blocked int")
        right += filter_urls(held, model, []).where("(verdict = 'block') = (blocked = 1)").count()
    assert right >= 0.75 * len(urls)
