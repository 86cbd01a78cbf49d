"""Jobs that maintain stored clean tables: streaming upkeep and batch-by-batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.jobs._sql import CLEAN_READINGS_SQL, latest_events_sql
from fleet_signals.params import SENSORS
from fleet_signals.session import scratch_path
from fleet_signals.sources import upserts
from fleet_signals.sources.tables import EVENT_LOGS, Tables
from fleet_signals.streaming import latest


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def stream_telemetry_latest(spark: SparkSession, folder: str, store: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Clean telemetry kept up to date from the delivery stream."""
    store = store or scratch_path(spark, "stream_telemetry")
    checkpoint = checkpoint or scratch_path(spark, "stream_telemetry_ckpt")
    latest.run_telemetry_latest(spark, _path(folder, "telemetry"), store, checkpoint)
    return latest.clean_telemetry_table(spark, store)


def stream_event_logs_latest(spark: SparkSession, folder: str, store: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Clean service, error and failure logs kept up to date from their delivery streams."""
    store = store or scratch_path(spark, "stream_events")
    checkpoint = checkpoint or scratch_path(spark, "stream_events_ckpt")
    sources = {kind: _path(folder, table) for kind, table, _ in EVENT_LOGS}
    latest.run_event_logs_latest(spark, sources, store, checkpoint)
    return latest.clean_event_logs(spark, store)


def stream_hourly_resample(spark: SparkSession, folder: str, store: str | None = None,
                           checkpoint: str | None = None, hourly: str | None = None) -> DataFrame:
    """Hourly sensor means per machine kept up to date from the reading stream. ``hourly`` holds
    them, by default beside ``store``, so a restart with the same store goes on with the same table."""
    store = store or scratch_path(spark, "stream_hourly_readings")
    hourly = hourly or f"{store.rstrip('/')}-hourly"
    checkpoint = checkpoint or scratch_path(spark, "stream_hourly_ckpt")
    latest.run_telemetry_latest(spark, _path(folder, "telemetry"), store, checkpoint,
                                hourly_store=hourly)
    return latest.hourly_table(spark, hourly)


def upsert_telemetry_batches(spark: SparkSession, folder: str, n_batches: int = 8,
                             store: str | None = None) -> DataFrame:
    """Merge telemetry that is new to a stored clean table, in ``n_batches`` consecutive
    ingest_seq ranges; on a rerun only later deliveries are read."""
    store = store or scratch_path(spark, "upsert_telemetry")
    tel = Tables(spark, folder).telemetry
    _, high = upserts.progress(spark, store)
    if high is not None:
        tel = tel.where(F.col("ingest_seq") > high)
    bounds = upserts.seq_ranges(tel, n_batches)
    upserts.upsert_batches(spark, tel, bounds, store)
    return upserts.stored_table(spark, store)




# --- the same results in SQL --------------------------------------------------------------

STREAM_TELEMETRY_LATEST_SQL = CLEAN_READINGS_SQL
UPSERT_TELEMETRY_BATCHES_SQL = CLEAN_READINGS_SQL

STREAM_EVENT_LOGS_LATEST_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, datetime, machineID, {code} AS code, ingest_seq "
    f"FROM ({latest_events_sql(table)}) e"
    for kind, table, code in EVENT_LOGS)

STREAM_HOURLY_RESAMPLE_SQL = f"""
SELECT machineID, date_trunc('hour', datetime) AS hour, count(*) AS n_readings,
       {', '.join(f'avg({s}) AS {s}' for s in SENSORS)}
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2
"""
