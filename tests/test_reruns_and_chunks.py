"""Stores grow with later deliveries, and results don't depend on chunk sizes or on earlier runs."""

import datetime as dt

from pyspark.sql import functions as F

from fleet_signals.jobs import stores
from fleet_signals.operators import features as ft
from fleet_signals.operators import ordering, quality
from fleet_signals.operators import sequences as sq
from fleet_signals.operators.cleaning import clean_telemetry
from fleet_signals.sources.tables import TELEMETRY_SCHEMA, Tables


def _readings(spark, values, machine=1):
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(hours=k), machine, 1.0, 1.0, 1.0, v, k) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def test_null_run_across_chunks_is_one_run(spark):
    readings = _readings(spark, [1.0, 2.0] + [None] * 6 + [3.0, None, 4.0])
    for rows in (2, 5, 100):
        runs = quality.sensor_null_runs(readings, rows).orderBy("run_start").collect()
        assert [(r.sensor, r.n_readings) for r in runs] == [("vibration", 6), ("vibration", 1)]


def test_constant_series_has_no_anomaly(spark):
    readings = _readings(spark, [40.1] * 60 + [90.0])
    assert quality.vibration_anomalies(readings, 1000).count() == 0
    varied = _readings(spark, [40.0, 41.0] * 30 + [90.0])
    assert quality.vibration_anomalies(varied, 20).count() == 1


def _keys(df):
    return sorted(tuple(r) for r in df.select("machineID", "datetime", "ingest_seq").collect())


def test_later_deliveries_reach_an_existing_store(spark, sf001, tmp_path):
    tel, folder, store = Tables(spark, sf001).telemetry, str(tmp_path / "tables"), str(tmp_path / "store")
    tel.where("ingest_seq % 2 = 0 AND ingest_seq < 9000").write.parquet(folder + "/telemetry.parquet")
    stores.upsert_telemetry_batches(spark, folder, 3, store).count()
    tel.where("ingest_seq >= 9000").write.mode("append").parquet(folder + "/telemetry.parquet")
    got = stores.upsert_telemetry_batches(spark, folder, 3, store)
    assert _keys(got) == _keys(clean_telemetry(Tables(spark, folder).telemetry))


def test_streams_read_part_files_and_keep_hourly_means_on_restart(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    tel = Tables(spark, sf001).telemetry.where("machineID < 6")
    tel.repartition(3).write.parquet(folder + "/telemetry.parquet")
    places = [str(tmp_path / n) for n in ("store", "checkpoint")]
    first = stores.stream_hourly_resample(spark, folder, *places).count()
    assert first == tel.select("machineID", F.date_trunc("hour", "datetime")).distinct().count()
    assert stores.stream_hourly_resample(spark, folder, *places).count() == first


def test_large_tables_get_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    rows = spark.range(2000).selectExpr(
        "id % 50 AS machineID", "timestamp_ntz '2023-01-01' + make_dt_interval(0, cast(id AS int)) AS datetime", "rand(1) AS vibration")
    rows.write.parquet(str(tmp_path / "readings"))
    readings = spark.read.parquet(str(tmp_path / "readings"))
    assert sq.hourly_series(readings).rdd.getNumPartitions() <= 8
    monkeypatch.setattr(ordering, "PARTITION_BYTES", 1000)
    assert sq.hourly_series(readings).rdd.getNumPartitions() > 8


def test_ordered_readings_are_stored_compressed(spark, sf001):
    readings = ft.ordered_readings(ft.flagged_readings(Tables(spark, sf001).telemetry), 7, 0, 100, materialize=True)
    assert all(name.endswith(".parquet") for name in readings.inputFiles()) and readings.inputFiles()
