"""Templates that are learned from known pages; all addresses and pages are made up for these tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repolens.llm import url_filter

SCHEMA = "page_id long, url string, bad boolean"


def judged(spark, rows):
    urls = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)
    return {r.page_id: r for r in url_filter.judge_urls(urls, url_filter.RULES, F.col("bad")).collect()}


def test_known_pages_block_their_template_only(spark):
    rows = [(f"http://a.org/{part}/{i}", bad) for part, bad in (("spam", True), ("news", False), ("new", None)) for i in range(40)]
    rows += [(f"http://a.org/spam/more/{i}", None) for i in range(5)]
    rows += [("http://b.org/spam/1", True), ("http://b.org/spam/2", None), (None, None), ("http://a.org", None), ("http://a.org/spam", None)]
    got = judged(spark, rows)
    assert len(got) == len(rows)
    assert {got[i].verdict for i in range(40)} == {"block"} and got[0].template == "/spam/*"
    assert {got[i].verdict for i in range(40, 120)} == {"allow"}
    assert {got[i].verdict for i in range(125, 130)} == {"allow"}  # one bad page does not block a host


@pytest.mark.parametrize("share", [0.001, 1.0])
def test_busy_branches_give_the_same_verdicts(spark, monkeypatch, share):
    """With 1.0 no branch counts as busy."""
    monkeypatch.setattr(url_filter, "HOT_SHARE", share)
    rows = [(f"http://h{i % 7 * (i % 3 == 0)}.org/{'xyz'[i % 3]}/{i % 5}/{i}", i % 3 == 1) for i in range(900)]
    got = judged(spark, [*rows, *rows])
    assert len(got) == 1800 and all((got[i].verdict == "block") == bad for i, (_, bad) in enumerate(rows))
    pages, bad = Counter(), Counter()
    for r in got.values():
        pages[r.host, r.template] += 1
        bad[r.host, r.template] += rows[r.page_id % 900][1]
    for r in got.values():
        key = r.host, r.template
        assert r.blocked_share == pytest.approx((bad[key] + 2) / (pages[key] + 10))


def test_without_rows(spark):
    assert judged(spark, []) == {}


@pytest.mark.parametrize(("html", "junk"), [
    ("<p>" + "word " * 50 + "</p>", False), ("<p>" + "word### " * 50, True), ("word&amp; " * 50, True), ("word&nbsp; " * 50, False),
    ("<script>" + "#$%" * 900 + "</script>" + "word " * 50, False), ("###", None), ("", None), (None, None),
    ("<!-- " + "# " * 900 + "-->" + "a b " * 50_000, False), ("<" * 100_000 + "word " * 50, False)])
def test_junk_pages(spark, html, junk):
    rows = spark.createDataFrame([(html,)], "html string")
    assert rows.select(url_filter.junk_page(F.col("html"))).first()[0] is junk
