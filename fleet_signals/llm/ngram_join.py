"""Self-join of documents on the Jaccard similarity of their word shingles, without loss.

Two documents link when ``100 * shared >= percent * union`` for their sets of shingles. The job
returns the components of these links, so copies are never expanded into pairs.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Documents of similar size cut the space of shingle codes into the same parts, more parts than
   two linked sets can differ in, so that linked documents have a part in common that is equal in
   full. Each document is assigned to the smallest one that shares such a part.
3. The assigned documents of a few of these smallest ones meet in one group of bounded size. First
   only their parity bits do, a small part of a set's size. They never show more differences than
   there are, so a document whose bits are too far from all others has no link in the group.
   Among the rest a T-occurrence search over inverted lists finds the links (DivideSkip: short
   lists are merged, long ones are only probed for the candidates that remain).
4. A document with more assigned ones than a group holds gets several groups. Whatever did not
   end up in its main component is then searched for in all of them, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.llm import text
from fleet_signals.llm.components import components
from fleet_signals.session import materialize

#: Documents that one search group holds, about.
GROUP = 1000
#: Cost of probing a long list against merging it, as the method's authors measured it.
PROBE = 0.0085
#: Fewest parity bits of a set.
LEAST_BITS = 256
#: One in so many documents tells which parts are frequent; a part is if it has this share of theirs, and at
#: least so many. There are at most ``1 / FREQUENT_SHARE`` of them.
SAMPLED, FREQUENT_SHARE, FREQUENT_LEAST = 32, 1e-5, 1000


def size_bands(percent: int) -> Iterator[tuple[int, int, int]]:
    """(largest size, parts, spare parts) of each band of set sizes.

    Linked sets lie in the same band or in neighbouring ones. Sets up to the largest size differ
    in fewer shingles than ``parts - spare``.
    """
    low = 1
    while True:
        high = low * 100 // percent
        differ = (100 - percent) * 2 * high // (100 + percent)
        spare = 3 + round(3 * (differ + 1) * math.exp(-low / (differ + 1)))
        yield high, (differ + 1 + spare if differ else 0), spare
        low = high + 1


def equal_parts(codes: np.ndarray, band: int, parts: int, spare: int) -> np.ndarray:
    """A code for the content of every part of a sorted set.

    At least ``spare + 1`` parts of linked sets are equal, so up to ``spare`` empty ones, which tell
    nothing, may be left out.
    """
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
    cuts = np.concatenate([[0], np.searchsorted(codes, edges), [len(codes)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.mix(codes))])
    part = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
    found = text.mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ text.mix(part))
    filled = cuts[1:] > cuts[:-1]
    return found[filled] if parts - filled.sum() <= spare else found


def parity_bits(codes: np.ndarray) -> bytes:
    """For each remainder of a set's codes whether an odd number of them has it, as bits.

    There are as many bits as the next power of two to the set's size. Two sets differ in at least as many
    codes as bits; halves of the longer one combine by exclusive or to the bits of a shorter length.
    """
    bits = max(LEAST_BITS, 1 << (len(codes) - 1).bit_length())
    odd = np.bincount((codes & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.steps(batches, text.SMALL_STEP):
            sizes, keys, bits = [], [], []
            for codes in text.shingles(batch["text"], words):
                sizes.append(len(codes))
                keys.append((text.mix(codes).sum(dtype=np.uint64), text.mix(~codes).sum(dtype=np.uint64)))
                bits.append(parity_bits(codes) if len(codes) else None)
            both = np.array(keys, np.uint64).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "key_a": both[:, 0].copy(), "key_b": both[:, 1].copy(), "bits": pa.array(bits, pa.binary())})
    return run


def _parts(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endless, bands = size_bands(percent), []
        for batch in text.steps(batches, text.SMALL_STEP):
            found = []
            for codes in text.shingles(batch["text"], words):
                while len(bands) < 2 or bands[-2][0] < len(codes):
                    bands.append(next(endless))
                own = next(k for k, b in enumerate(bands) if b[0] >= len(codes)) if len(codes) else 0
                found.append(np.concatenate([codes[:0]] + [equal_parts(codes, k, *bands[k][1:])
                                                           for k in (own, own + 1) if len(codes) and bands[k][1]]))
            yield pa.record_batch({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
                                   "part": np.concatenate(found).view(np.int64)})
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.steps(batches, text.SMALL_STEP):
            found = list(text.shingles(batch["text"], words))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"], "codes": pa.ListArray.from_arrays(
                ends, np.concatenate(found).view(np.int64))})
    return run


def search(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """A component number for each set, after every link of an asking set within the list.

    A set that asks looks for partners outside its component only: those inside change nothing.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    group = np.arange(n)
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    posting = np.sort(token * n + np.repeat(group, size))  # inverted lists one after another
    begin = np.searchsorted(posting, np.arange(len(tokens) + 1) * n)
    ends = np.cumsum(size)
    main = np.zeros(n, bool)
    for i in np.flatnonzero(asks & (size > 0)):
        # Once most sets are connected, a link to another set is found when that one asks.
        if main[i] and asks[~main].all():
            continue
        lists = token[ends[i] - size[i]:ends[i]]
        length = begin[lists + 1] - begin[lists]
        order = np.argsort(length, kind="stable")
        lists, length = lists[order], length[order]
        need = -(-percent * size[i] // 100)
        skip = min(need - 1, int(need / (PROBE * math.log2(length[-1] + 1) + 1)))
        short, long = lists[:size[i] - skip], lists[size[i] - skip:]
        length = length[:len(short)]
        at = np.arange(length.sum()) + np.repeat(begin[short] - np.cumsum(length) + length, length)
        found, hits = np.unique(posting[at] % n, return_counts=True)
        likely = (hits >= need - skip) & (group[found] != group[i]) & (100 * np.minimum(size[found], size[i]) >= percent * np.maximum(size[found], size[i]))
        for j, shared in zip(found[likely].tolist(), hits[likely].tolist(), strict=True):
            if group[j] != group[i]:
                probe = long * n + j
                place = np.minimum(np.searchsorted(posting, probe), len(posting) - 1)
                shared += int((posting[place] == probe).sum())
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    group[group == group[j]] = group[i]
        same = group == group[i]
        if 2 * same.sum() > n:
            main = same
    return group


def near(size: np.ndarray, bits: list[bytes], asks: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may have a link to another one, as far as sizes and ``parity_bits`` tell. One of the
    two has to ask."""
    order = np.argsort(size, kind="stable")
    size, asks, width = size[order], asks[order], np.array([len(b) for b in bits])[order]
    last = np.searchsorted(size, size * 100 // percent, "right")
    found = np.zeros(len(size), bool)
    for w in np.unique(width):
        low, high = np.searchsorted(width, [w, w + 1])
        rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[k], np.uint64).reshape(-1, w // 8), axis=0)
                         for k in order[low:last[high - 1]]])
        for i in range(low, high):
            others = slice(i + 1, last[i])
            differ = np.bitwise_count(rows[i + 1 - low:last[i] - low] ^ rows[i - low]).sum(axis=1, dtype=np.int64)
            close = ((100 + percent) * differ <= (100 - percent) * (size[others] + size[i])) & (asks[others] | asks[i])
            found[others] |= close
            found[i] |= close.any()
    back = np.empty_like(found)
    back[order] = found
    return back


def _near(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        found = near(rows["n_shingles"].to_numpy(), rows["bits"].to_pylist(), rows["asks"].to_numpy(), percent)
        return rows.select(["doc_id", "shelf", "chunk", "asks"]).filter(pa.array(found))
    return run


def _links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        ids, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        codes = rows["codes"].combine_chunks()
        sets = [codes[int(k)].values.to_numpy().view(np.uint64) for k in first]
        asking = np.unique(rows["doc_id"].to_numpy()[rows["asks"].to_numpy()])
        group = search(sets, np.isin(ids, asking), percent)
        _, head, member = np.unique(group, return_index=True, return_inverse=True)
        low = ids[head[member]]
        return pa.table({"a": ids[low < ids], "b": low[low < ids]})
    return run


def _found(members: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within each group of ``members`` (doc_id, shelf, chunk, asks). Whole sets travel only for
    documents with a near one in the group."""
    met = text.join_ids(signed.select("doc_id", "n_shingles", "bits"), materialize(members, "members"), "inner")
    close = materialize(met.groupBy("shelf", "chunk").applyInArrow(
        _near(percent), "doc_id long, shelf long, chunk long, asks boolean"), "searched")
    involved = materialize(close.select("doc_id").distinct(), "involved")
    sets = text.join_ids(docs, involved, "left_semi").mapInArrow(_sets(words), "doc_id long, codes array<long>")
    return text.join_ids(sets, close, "inner").groupBy("shelf", "chunk").applyInArrow(_links(percent), "a long, b long")


def _hubs(parts: DataFrame, sampled: DataFrame) -> DataFrame:
    """(doc_id, hub) of ``parts`` (doc_id, part): the smallest document with the same part, for each other one.

    Parts meet once, in a sort by part. Frequent ones, which ``sampled`` shows, are spread over 64 tasks; each
    finds a hub of its own, and the smallest of these is the part's.
    """
    counts = materialize(sampled.groupBy("part").count(), "part_counts")
    least = max(FREQUENT_LEAST, FREQUENT_SHARE * (counts.agg(F.sum("count")).first()[0] or 0))
    frequent = counts.where(F.col("count") >= least).select("part", F.lit(64).alias("spread"))
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("spread")), F.lit(0))
    spread = parts.join(F.broadcast(frequent), "part", "left").select("doc_id", "part", salt.alias("salt"), F.when(F.col("spread") > 0, F.col("part")).alias("shared"))
    first = F.first("doc_id").over(Window.partitionBy("part", "salt").orderBy("doc_id"))
    found = spread.select("doc_id", "shared", first.alias("hub")).where("shared IS NOT NULL OR doc_id <> hub")
    found = materialize(found.distinct(), "near")
    top = found.where("shared IS NOT NULL").groupBy("shared").agg(F.min("hub").alias("top"))
    found = found.join(F.broadcast(top), "shared", "left").select("doc_id", F.coalesce("top", "hub").alias("hub"))
    return found.where("doc_id <> hub").distinct()


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A null
    or blank text has no shingles and links with nothing. Repeated rows of one id stay separate
    rows of one component; a row without an id keeps its count and gets a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(docs.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, key_a long, key_b long, bits binary"), "signatures")
    key = ["key_a", "key_b", "n_shingles"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("head")), "classes")

    heads = classes.select(F.col("head").alias("doc_id"))
    copies = signed.select("doc_id", *key).join(classes, key).where("doc_id <> head").select("doc_id").distinct()
    copies = materialize(copies.join(heads, "doc_id", "left_anti"), "copies")
    first = text.join_ids(docs.where("doc_id IS NOT NULL"), copies, "left_anti")
    parts = lambda rows: rows.mapInArrow(_parts(words, percent), "doc_id long, part long")
    pairs = materialize(_hubs(parts(first), parts(first.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0))), "pairs")

    sizes = pairs.groupBy("hub").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum(F.when(F.col("n") <= GROUP, F.col("n") + 1))).first()[0] or 0
    # Most documents of a small family have several of its members as hubs, and then travel once.
    family = sizes.join(pairs.groupBy(F.col("doc_id").alias("hub")).agg(F.min("hub").alias("family")), "hub", "left")
    family = family.withColumn("family", F.coalesce("family", "hub"))
    small = family.groupBy("family").agg(F.sum(F.col("n") + 1).alias("all")).where(F.col("all") <= GROUP)
    sizes = family.join(small, "family", "left").withColumn("near", F.when(F.col("all") > 0, F.col("family")).otherwise(F.col("hub")))
    sizes = sizes.select(
        "hub", F.when(F.col("n") > GROUP, F.col("hub")).otherwise(-1 - F.pmod(F.xxhash64("near"), F.lit(total // GROUP + 1))).alias("shelf"),
        F.ceil(F.col("n") / GROUP).cast("long").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    members = pairs.join(sizes, "hub").select("doc_id", "hub", "shelf", chunk.alias("chunk"), "chunks")
    members = materialize(members.union(sizes.select(F.col("hub").alias("doc_id"), "hub", "shelf", every.alias("chunk"), "chunks")), "assigned")

    asks = F.lit(True).alias("asks")
    links = materialize(_found(members.select("doc_id", "shelf", "chunk", asks).distinct(), signed, docs, words, percent), "links")
    joined = components(links)
    split = members.where("chunks > 1").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    split = split.withColumn("component", F.coalesce("component", "doc_id"))
    main = split.groupBy("hub", "component").count().groupBy("hub").agg(F.max_by("component", "count").alias("main"))
    left = materialize(split.join(main, "hub").where("component <> main").select("doc_id", "hub", "shelf", "chunks").distinct(), "left")
    if not left.isEmpty():
        asking = left.select("doc_id", "shelf", every.alias("chunk"), asks)
        there = members.join(left.select("hub").distinct(), "hub", "left_semi").select("doc_id", "shelf", "chunk", F.lit(False).alias("asks"))
        joined = components(links.union(_found(asking.union(there), signed, docs, words, percent)))

    found = classes.join(joined.withColumnRenamed("node", "head"), "head", "left")
    found = found.select(*key, F.coalesce("component", "head").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(found, key, "left").select("doc_id", "n_shingles", own.alias("component_id"))
