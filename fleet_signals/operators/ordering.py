"""Ordered per-machine series that stay distributed when one machine is huge.

Row-counted window frames ("the last 8 readings", "the next 64 readings") need every machine's
rows in time order. Partitioning a window by machine alone puts a machine's whole history into
one task, which fails when one machine holds a large share of the data. Instead:

1. ``with_positions`` ranks rows within (machine, time bucket) and adds the bucket's offset,
   taken from a small table of bucket counts. This yields ``pos`` (1-based rank in the machine)
   and ``n`` (the machine's row count) with a shuffle on (machine, bucket) only.
2. ``chunked`` cuts each machine into chunks of ``chunk_rows`` positions and copies the few
   rows a frame needs from the neighbouring chunk ("halo" rows). Windows then partition by
   (machine, chunk); results of halo rows are discarded.
3. ``forward_fill`` carries the last non-NULL value within a chunk and, across chunks, through a
   small table holding each chunk's last non-NULL value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.functions.columns import truncate_day

#: Stored bytes of the largest table behind one shuffle partition; about half a million readings.
PARTITION_BYTES = 16 << 20

BUCKET = "_bucket"
CHUNK = "_chunk"
HALO = "_halo"
MULTI = "_multi"


def repartitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into the session's number of partitions, or into more when the
    tables behind it are large, so that a task's share does not grow with them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    files = [x for x in map(leaves.apply, range(leaves.size())) if x.getClass().getSimpleName() == "LogicalRelation"]
    wanted = max((x.stats().sizeInBytes() for x in files), default=0) // PARTITION_BYTES
    if wanted > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(wanted, *keys)
    return df.repartition(*keys)


def day_bucket(order: str) -> Column:
    return truncate_day(order)


def with_positions(df: DataFrame, key: str | list[str] = "machineID", order: str = "datetime",
                   bucket: Column | None = None, pos: str = "pos", n: str = "n") -> DataFrame:
    """Add ``pos`` (1-based rank of ``order`` within ``key``) and ``n`` (rows of the key).

    ``order`` must be unique within a key. If ``df`` already has a ``_bucket`` column (as the
    cleaning step leaves it, partitioned by key and bucket), it is reused with no new shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(order))
        df = repartitioned(df, *keys, BUCKET)
    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(order)))
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    by_key = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, BUCKET,
        F.coalesce(F.sum("_cnt").over(by_key.orderBy(BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(by_key).alias(n),
    )
    return (local.join(offsets, [*keys, BUCKET])
            .withColumn(pos, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_offset", "_local", BUCKET))


def chunked(df: DataFrame, before: int, after: int, chunk_rows: int,
            pos: str = "pos", n: str = "n", key: str = "machineID") -> DataFrame:
    """Assign ``_chunk``, duplicate halo rows and shuffle by (machine, chunk), so frames of ``before`` preceding and ``after``
    following rows can be evaluated per (key, chunk). Halo copies have ``_halo`` true.

    ``_multi`` marks machines cut into several chunks. It is constant per machine and part of
    the window partitioning, so filters on it reach below the windows: work that only matters
    across chunks (see ``forward_fill``) runs on those machines alone."""
    c = max(int(chunk_rows), before, after, 1)
    idx = F.col(pos) - 1
    chunk = F.floor(idx / c).cast("long")
    offset = F.pmod(idx, F.lit(c))
    copies = F.array(
        F.struct(chunk.alias(CHUNK), F.lit(False).alias(HALO)),
        F.when(offset >= c - before, F.struct((chunk + 1).alias(CHUNK), F.lit(True).alias(HALO))),
        F.when((offset < after) & (chunk > 0),
               F.struct((chunk - 1).alias(CHUNK), F.lit(True).alias(HALO))),
    )
    rows = (df.withColumn("_copy", F.explode(F.filter(copies, lambda x: x.isNotNull())))
            .select("*", F.col("_copy." + CHUNK).alias(CHUNK), F.col("_copy." + HALO).alias(HALO),
                    (F.col(n) > c).alias(MULTI))
            .drop("_copy"))
    return repartitioned(rows, key, CHUNK, MULTI)


def chunk_window(key: str = "machineID", pos: str = "pos"):
    """Window over one chunk of a machine in position order."""
    return Window.partitionBy(key, CHUNK, MULTI).orderBy(pos)


def forward_fill(df: DataFrame, cols: Sequence[str], key: str = "machineID",
                 pos: str = "pos", default: Column | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` with the key's latest earlier non-NULL value (by ``pos``).

    ``df`` must come from ``chunked``. Halo rows may be present: they are true neighbours, so the
    fill inside a chunk may use them, while the values carried across chunks come from
    non-halo rows only. Values before the first non-NULL become ``default`` (NULL if not
    given). Only a small per-chunk table crosses chunks.
    """
    cols = list(cols)
    w = chunk_window(key, pos).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.select(
        *[c for c in df.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols],
    )
    own = df.where(F.col(MULTI) & ~F.col(HALO))
    tails = own.groupBy(key, CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(pos))).alias(c) for c in cols])
    prev = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        key, CHUNK, *[F.last(c, ignorenulls=True).over(prev).alias("_carry_" + c) for c in cols])
    out = filled.join(carry, [key, CHUNK], "left")
    tail = [default] if default is not None else []
    return out.select(
        *[c for c in filled.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col("_carry_" + c), *tail).alias(c) for c in cols],
    ).select(*df.columns)


def running_max_before(df: DataFrame, value: str, key: str | list[str],
                       order: str | list[str], chunk: Column, out: str) -> DataFrame:
    """``out`` = greatest ``value`` among the key's rows strictly earlier in ``order``.

    ``chunk`` is any expression that grows with ``order`` (for example a sequence range or a
    month); the maximum inside a chunk comes from a window, across chunks from a small table of
    chunk maxima, so no key is ever processed by one task as a whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    df = df.withColumn(CHUNK, chunk)
    w = (Window.partitionBy(*keys, CHUNK).orderBy(*orders)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = df.withColumn("_inner", F.max(value).over(w))
    prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy(*keys, CHUNK).agg(F.max(value).alias("_m"))
             .select(*keys, CHUNK, F.max("_m").over(prev).alias("_carry")))
    return (inner.join(carry, [*keys, CHUNK], "left")
            .withColumn(out, F.greatest("_inner", "_carry"))
            .drop("_inner", "_carry", CHUNK))
