"""Verdicts on URLs: rules for hosts and paths first, then boosted trees on the URL's own features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that training reads, at most.
TRAIN_URLS = 20_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("size", "host_size", "labels", "depth", "digits", "entropy", "hyphens", "parameters", "anchor", "secure", "suffix_bad", "suffix_seen")


def parts(url: Column) -> tuple[Column, Column]:
    """(host, path): after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; and from there
    up to ``?`` or ``#``. Both are empty without ``://``."""
    piece = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(piece(1), CAPITALS, SMALL), piece(2)


def rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` (``host/path``, verdict) that fits, or nulls.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, what in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found, verdict = F.when(fits, text).otherwise(found), F.when(fits, what).otherwise(verdict)
    return found, verdict


def with_features(pages: DataFrame, url: str) -> DataFrame:
    """``pages`` (host, path, ``url``) with its lexical features and ``suffix``, the host's last labels."""
    full, host = F.coalesce(F.col(url), F.lit("")), F.col("host")
    times = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    letters = F.filter(F.array_distinct(F.split(host, "")), lambda c: c != "")
    share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
    return pages.withColumns({
        "size": F.length(full).cast("double"), "host_size": F.length(host).cast("double"), "labels": times(host, "[.]"), "depth": times(F.col("path"), "/"),
        "digits": times(full, "[0-9]") / F.greatest(F.length(full), F.lit(1)), "hyphens": times(host, "-"),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c))),
        "parameters": times(full, "[?&][^=&#]+="), "anchor": full.contains("#").cast("double"), "secure": full.startswith("https").cast("double"),
        "suffix": F.substring_index(host, ".", -2)})


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad) for every row of ``pages`` (page_id, url, ...).

    ``labelled`` (url, bad) has 1 for URLs to block and 0 for others. ``bad`` is the trees' probability.
    The verdict is the rule's or else the trees': ``block`` if ``bad`` is over one half. A null URL has an
    empty host and path. Without labels of both classes the trees allow everything.
    """
    host, path = parts(F.col("url"))
    pages = with_features(pages.select("page_id", "url", host.alias("host"), path.alias("path")), "url")
    found, verdict = rule(F.col("host"), F.col("path"), rules)
    host, path = parts(F.col("url"))
    sample = labelled.where("bad in (0, 1) and url is not null").orderBy(F.xxhash64("url"), "url").limit(TRAIN_URLS)
    sample = with_features(sample.select("url", F.col("bad").cast("double").alias("label"), host.alias("host"), path.alias("path")), "url").coalesce(4).cache()
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        return pages.select("page_id", "host", "path", found.alias("rule"), F.coalesce(verdict, F.lit("allow")).alias("verdict"), F.lit(0.0).alias("bad"))
    overall = sample.agg(F.avg("label")).first()[0]
    suffixes = sample.groupBy("suffix").agg(((F.sum("label") + 20 * overall) / (F.count("*") + 20)).alias("suffix_bad"), F.log1p(F.count("*")).alias("suffix_seen"))
    suffixes = F.broadcast(suffixes)  # at most TRAIN_URLS rows
    filled = lambda rows: rows.join(suffixes, "suffix", "left").fillna({"suffix_bad": overall, "suffix_seen": 0.0})
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=1).fit(vector.transform(filled(sample)).select("features", "label"))
    sample.unpersist()
    scored = model.transform(vector.transform(filled(pages))).withColumn("bad", vector_to_array("probability")[1])
    own = F.when(F.col("bad") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", found.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad")
