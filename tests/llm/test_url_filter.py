"""URL parts, rules and the learned verdict; URLs are made up for the test."""

import os

from sidefx.llm.url_filter import judge_urls, labelled_urls, train, url_report

CASES = [
    ("https://A.Example.ORG/en/2?x#y", "a.example.org", "/en/2", "org/", "allow"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://x.example.org/es/", "x.example.org", "/es/", "example.org/es/", "block"),
    ("http://casino-win.com/fr/a", "casino-win.com", "/fr/a", "com/fr/", "allow"),
    ("http://b.com/de/a://c", "b.com", "/de/a://c", "com/de/", "block"),
    ("http://dotcom/de/1", "dotcom", "/de/1", None, None),
    ("http://b.org?q=/es/", "b.org", "", None, None),
    ("http://casino-win.example.com/en/7", "casino-win.example.com", "/en/7", None, "block"),
    ("http://library.example.com/en/7", "library.example.com", "/en/7", None, "allow"),
    ("no scheme/org", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_cases(spark):
    df = spark.createDataFrame([(c[0], i, "own") for i, c in enumerate(CASES)], "url string, page_id long, rule string")
    df = df.selectExpr("*", "1 as grams", "2 as vector", "3 as page", "4 as probability")
    found = judge_urls(df, train(labelled_urls(spark)))
    assert found.columns == ["url", "page_id", "grams", "vector", "page", "probability", "host", "path", "rule", "score", "verdict"]
    for r in found.collect():
        _, host, path, rule, verdict = CASES[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ([verdict] if verdict else ["allow", "block"])


def test_unseen_hosts(spark, data_dir):
    """Hosts that advertise are told apart from others that the labelled table lacks."""
    found = url_report(spark, os.path.join(data_dir, "sf0.01")).where("rule is null and host != ''").selectExpr("host like '%-%' as bad", "verdict = 'block' as blocked")
    counts = {(r.bad, r.blocked): r["count"] for r in found.groupBy("bad", "blocked").count().collect()}
    right = counts.get((True, True), 0) + counts.get((False, False), 0)
    assert right / sum(counts.values()) > 0.95
    assert counts.get((True, False), 0) <= counts.get((True, True), 0) / 9


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), train(labelled_urls(spark))).collect() == []
