"""Batch-by-batch merge of deliveries into a stored clean table, with a commit log.

Each batch (a range of ``ingest_seq``) is reduced to its latest row per key and written as its
own partition; only after that write succeeds is the batch recorded in ``_commits``, with its
range. Only rows above the committed ranges are merged, in new batches, so later deliveries are
added, no row is applied twice, and a batch that was stopped is written again in place.
The stored table is the merge of the committed partitions: per (machine, time) the row with the
greatest ``ingest_seq`` — the same result whatever the batch boundaries or stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.operators.cleaning import latest_per_key, nan_free
from fleet_signals.session import path_status
from fleet_signals.sources.tables import TELEMETRY_SCHEMA


def seq_ranges(tel: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """``n_batches`` consecutive inclusive ranges covering the delivered sequence numbers."""
    row = tel.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    if row is None or row[0] is None:
        return []
    lo, hi = int(row[0]), int(row[1])
    width = max(1, -(-(hi - lo + 1) // n_batches))
    return [(s, min(s + width - 1, hi)) for s in range(lo, hi + 1, width)]


def progress(spark: SparkSession, store: str) -> tuple[int, int | None]:
    """(number of committed batches, greatest ``ingest_seq`` in them)."""
    if path_status(spark, f"{store}/_commits") is None:
        return 0, None
    last, high = spark.read.parquet(f"{store}/_commits").agg(F.max("batch"), F.max("seq_to")).first()
    return (0 if last is None else int(last) + 1), high


def upsert_batches(spark: SparkSession, tel: DataFrame, bounds: list[tuple[int, int]],
                   store: str) -> None:
    """Merge the ranges of ``bounds``, in rising order, as far as they are not committed yet."""
    batch_no, high = progress(spark, store)
    for lo, hi in bounds:
        lo = lo if high is None else max(lo, high + 1)
        if hi < lo:
            continue
        rows = tel.where(F.col("ingest_seq").between(lo, hi))
        (latest_per_key(nan_free(rows)).withColumn("batch", F.lit(batch_no))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{store}/rows"))
        (spark.createDataFrame([(batch_no, lo, hi)], "batch INT, seq_from LONG, seq_to LONG")
         .write.mode("append").parquet(f"{store}/_commits"))
        batch_no, high = batch_no + 1, hi


def stored_table(spark: SparkSession, store: str) -> DataFrame:
    """The merged table over committed batches."""
    done, _ = progress(spark, store)
    if not done:
        return spark.createDataFrame([], TELEMETRY_SCHEMA)
    rows = spark.read.parquet(f"{store}/rows").where(F.col("batch") < done)
    return latest_per_key(rows.select(*TELEMETRY_SCHEMA.fieldNames()))
