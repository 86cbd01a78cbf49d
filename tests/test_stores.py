"""Streaming upkeep and batch upserts survive stops and replays and equal the batch result."""

import os
import shutil

from pyspark.sql import functions as F

from fleet_signals.operators.cleaning import clean_telemetry
from fleet_signals.sources import upserts
from fleet_signals.sources.tables import Tables
from fleet_signals.streaming import latest


def _sorted(df):
    return sorted(tuple(r) for r in df.select(
        "machineID", "datetime", "ingest_seq", "vibration").collect())


def _deliver(spark, df, folder, name, staging):
    """Write ``df`` as one Parquet file and move it into the delivery folder."""
    df.coalesce(1).write.parquet(os.path.join(staging, name))
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(os.path.join(staging, name)):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, name, f), os.path.join(folder, name + ".parquet"))


def test_stream_restart_equals_clean_table(spark, sf001, tmp_path):
    tel = Tables(spark, sf001).telemetry
    src, staging = str(tmp_path / "deliveries"), str(tmp_path / "staging")
    store, hourly, ckpt = (str(tmp_path / n) for n in ("store", "hourly", "ckpt"))
    cuts = [0, 8000, 16000, 24000, 10**9]
    parts = [tel.where(F.col("ingest_seq").between(cuts[i] + 1, cuts[i + 1])) for i in range(4)]
    _deliver(spark, parts[0], src, "d0", staging)
    _deliver(spark, parts[1], src, "d1", staging)
    # the first run sees two deliveries, one micro-batch each, then stops
    latest.run_telemetry_latest(spark, src, store, ckpt, hourly, 1)
    first = latest.clean_telemetry_table(spark, store).count()
    latest.run_telemetry_latest(spark, src, store, ckpt, hourly, 1)
    assert latest.clean_telemetry_table(spark, store).count() == first
    # more deliveries arrive; the restarted query resumes from its checkpoint
    _deliver(spark, parts[2], src, "d2", staging)
    _deliver(spark, parts[3], src, "d3", staging)
    latest.run_telemetry_latest(spark, src, store, ckpt, hourly, 1)
    assert _sorted(latest.clean_telemetry_table(spark, store)) == _sorted(clean_telemetry(tel))
    got_hourly = latest.hourly_table(spark, hourly)
    want = (clean_telemetry(tel).groupBy("machineID", F.date_trunc("hour", "datetime")
                                         .cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("vibration").alias("v")))
    j = got_hourly.join(want, ["machineID", "hour"], "full_outer")
    assert j.where(F.col("n").isNull() | F.col("n_readings").isNull()
                   | (F.col("n") != F.col("n_readings"))).count() == 0
    assert j.where(F.abs(F.coalesce(F.col("v"), F.lit(0.0))
                         - F.coalesce(F.col("vibration"), F.lit(0.0))) > 1e-9).count() == 0


def test_upsert_batches_resume_and_replay(spark, sf001, tmp_path):
    tel = Tables(spark, sf001).telemetry
    bounds = upserts.seq_ranges(tel, 5)
    store = str(tmp_path / "upsert")
    upserts.upsert_batches(spark, tel, bounds[:2], store)   # stopped after two batches
    assert upserts.progress(spark, store) == (2, bounds[1][1])
    upserts.upsert_batches(spark, tel, bounds, store)       # restart applies the rest once
    upserts.upsert_batches(spark, tel, bounds, store)       # a rerun changes nothing
    assert upserts.progress(spark, store) == (5, bounds[-1][1])
    assert _sorted(upserts.stored_table(spark, store)) == _sorted(clean_telemetry(tel))
