"""Documents that contain items of a benchmark, word for word or nearly so.

An item is compared with windows of its own length. Both are multisets of five-word shingles; they
match when the common part is at least 80 percent of the union.

1. Shingles of all documents meet those of the items. A window that matches holds at least 80 percent
   of its item's shingles, so only stretches with that many hits go on.
2. The windows of these stretches and the items get 64-bit SimHash fingerprints. Fingerprints within
   ``RADIUS`` bits of each other differ by at most one bit in one of eight blocks. Items are indexed by
   each block and by its neighbours at one bit, so a lookup by block finds every such pair.
3. The pairs found are compared exactly.

Everything runs as built-in expressions; no stage needs more of a document in one place than its hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.session import materialize

WORDS, PERCENT = 5, 80
BLOCKS, RADIUS = 8, 15
#: Shingles of items that are sent to all executors; beyond, the join shuffles.
BROADCAST_SHINGLES = 5_000_000

FINGERPRINT = """aggregate(sequence(0, 63), 0L, (f, b) -> f | CASE WHEN
    aggregate(codes, 0, (s, x) -> s + 2 * CAST(shiftright(x, b) & 1L AS INT) - 1) > 0 THEN shiftleft(1L, b) ELSE 0L END)"""
COMMON = """aggregate(array_intersect(codes, item_codes), 0, (s, x) -> s + least(
    size(filter(codes, y -> y = x)), size(filter(item_codes, y -> y = x))))"""


def _shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """(keep..., total, pos, code) of each shingle of ``text``, lower-cased words apart by white space."""
    words = F.array_remove(F.split(F.lower("text"), "[ \\t-\\r]+"), "")
    rows = rows.select(*keep, words.alias("words")).withColumn("total", F.size("words") - WORDS + 1)
    rows = rows.withColumn("pos", F.explode_outer(F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1))))
    code = F.xxhash64(*[F.get("words", F.col("pos") + k) for k in range(WORDS)])
    return rows.where("pos is not null").select(*keep, "total", "pos", code.alias("code"))


def _blocks(fingerprint: str) -> list:
    return [F.expr(f"shiftright({fingerprint}, {8 * k}) & 255L") for k in range(BLOCKS)]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_ids, similarity) of each document that contains an item.

    ``docs`` has (doc_id, text, ...), ``items`` (item_id, text, ...). ``similarity`` is that of the
    closest item. Null, empty and shorter texts than five words have no shingles and never match.
    Repeated rows of an id give one row with the items of all.
    """
    items = _shingles(items.select("item_id", "text").dropDuplicates(), "item_id").groupBy("item_id", F.col("total").alias("n")).agg(
        F.collect_list("code").alias("codes"))
    items = materialize(items.withColumn("item_print", F.expr(FINGERPRINT)).withColumnRenamed("codes", "item_codes"), "items")
    known = items.select("n", F.explode("item_codes").alias("code")).groupBy("code").agg(F.collect_set("n").alias("lengths"))
    known = materialize(known, "item_shingles")
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    found = _shingles(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "row", "doc_id").join(known, "code")
    hits = materialize(found, "hits").select("row", "doc_id", "total", F.explode("lengths").alias("n"), F.struct("pos", "code").alias("hit"))

    need = f"CAST(ceil(n * {PERCENT} / 100) AS INT)"
    runs = hits.groupBy("row", "doc_id", "total", "n").agg(F.sort_array(F.collect_list("hit")).alias("hits"))
    heads = runs.where(f"size(hits) >= {need}").withColumn("at", F.explode(F.expr(
        f"filter(sequence(0, size(hits) - {need}), i -> hits[i + {need} - 1].pos < hits[i].pos + n)")))
    first = "greatest(hits[at].pos - n + " + need + ", IF(at = 0, 0, hits[greatest(at - 1, 0)].pos + 1))"
    windows = heads.withColumn("start", F.explode(F.expr(f"sequence({first}, hits[at].pos)")))
    windows = windows.select("row", "doc_id", "n", "start", F.expr("least(n, total - start)").alias("size"), F.expr(
        "transform(filter(slice(hits, at + 1, n), h -> h.pos < start + n), h -> h.code)").alias("codes"))
    windows = materialize(windows.where(f"size(codes) >= {need}").withColumn("print", F.expr(FINGERPRINT)), "windows")

    near = F.explode(F.expr("concat(array(0L), transform(sequence(0, 7), b -> shiftleft(1L, b)))"))
    index = items.select("item_id", "n", "item_codes", "item_print", F.posexplode(F.array(*_blocks("item_print"))).alias("block", "value"))
    index = index.withColumn("flip", near).withColumn("value", F.expr("value ^ flip")).drop("flip")
    asked = windows.select("*", F.posexplode(F.array(*_blocks("print"))).alias("block", "value"))
    pairs = asked.join(index, ["n", "block", "value"]).where(F.bit_count(F.expr("print ^ item_print")) <= RADIUS)
    pairs = pairs.dropDuplicates(["row", "start", "item_id", "n"]).withColumn("common", F.expr(COMMON))
    similarity = F.col("common") / (F.col("size") + F.col("n") - F.col("common"))
    return (pairs.withColumn("similarity", similarity).where(F.col("similarity") * 100 >= PERCENT)
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity")))
