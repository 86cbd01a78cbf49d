"""URL verdicts: rules by hand, trees by held-out accuracy. All URLs are made up."""

import random

from fleet_signals.llm import url_filter

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def test_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "x://net/": ("net", "/", "net/", "block"),
        "http://my-example.net/en/": ("my-example.net", "/en/", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"),
        "https://example.com/de/#/fr/": ("example.com", "/de/", "example.com/de/", "block"), "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://b.org?/fr/": ("b.org", "", None, "allow"), "b.org/fr/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "a\n://É.org/fr/://c.net/": ("É.org", "/fr/://c.net/", "org/fr/", "allow")}
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(cases)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame([], "url string, bad int"), RULES).collect()
    assert {r.page_id: tuple(r)[1:5] for r in rows} == dict(enumerate(cases.values()))


def test_trees_tell_unseen_urls_apart(spark):
    rng = random.Random(1)
    name = lambda n: "".join(rng.choices("abcdefgh", k=n))
    good = [f"https://{name(6)}.com/{name(5)}/{name(4)}" for _ in range(300)]
    bad = [f"http://{name(5)}-{name(5)}-{rng.randint(100, 999)}.com/{rng.randint(1, 10**9)}?a={rng.randint(1, 99)}&b=1" for _ in range(300)]
    labelled = spark.createDataFrame([(u, 0) for u in good[:200]] + [(u, 1) for u in bad[:200]] + [(None, 1)], "url string, bad int")
    pages = spark.createDataFrame(list(enumerate(good[200:] + bad[200:])), "page_id long, url string")
    rows = url_filter.judge_urls(pages, labelled, []).collect()
    assert sum((r.verdict == "block") == (r.page_id >= 100) for r in rows) > 190
