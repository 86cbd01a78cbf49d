"""Quality on made-up texts: held-out accuracy, and shrinkage of sites."""

import random

import numpy as np

from fleet_signals.llm import quality


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choices(["ta", "re", "mo", "li", "sen"], k=3)) for _ in range(rng.randint(1, 200))]
        good = k % 3 > 0
        rows.append((k, " ".join(words) if good else rng.choice([" | ", "*** ", "!! "]).join(words).upper(), f"site{k % 7}", None if k % 5 else "en", int(good)))
    return rows


def test_held_out_accuracy_and_extra_columns(spark):
    rows = corpus(900, 1)
    docs = spark.createDataFrame([(*r[:4], 0.5) for r in rows] + [(9000, None, None, None, 1.0), (9001, "", "new", "x", 1.0)], "doc_id long, text string, source string, lang string, quality double")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 4] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 902
    assert np.mean([got[r[0]].keep == bool(r[4]) for r in rows if r[0] % 4 == 0]) > 0.97
    assert all(0 <= r.quality <= 1 for r in got.values())


def test_bad_site_lowers_its_documents_and_small_sites_stay_near_the_mean(spark):
    rows = [(k, f"ta re mo {k}" if good else "TA!! RE!! MO!!", site) for k, (good, site) in enumerate(
        [(True, "good")] * 300 + [(False, "bad")] * 290 + [(True, "bad")] * 10 + [(False, "small")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' AS lang")
    got = {r.doc_id: r for r in quality.score_quality(docs, docs.selectExpr("doc_id", "int(text NOT LIKE '%!!%') AS quality")).collect()}
    assert got[595].quality < got[5].quality and got[595].site_quality < 0.1 < got[600].site_quality < got[5].site_quality


def test_no_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", "s", "l")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).first().keep
    assert quality.score_quality(docs.where("false"), labels).count() == 0
