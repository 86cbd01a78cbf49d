"""Clean tables: one row per machine and time, the latest delivery winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_signals.jobs._sql import CLEAN_READINGS_SQL, latest_events_sql
from fleet_signals.operators import cleaning
from fleet_signals.session import freed_shuffles, scratch_path
from fleet_signals.sources.tables import Tables


def write_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the stored table.

    Reading the written table back also cuts the lineage, so later stages restart from it. The
    shuffle files behind it are freed.
    """
    path = scratch_path(spark, name)
    with freed_shuffles(spark):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def clean_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Clean telemetry table: NaN as NULL, latest delivery per (machineID, datetime)."""
    return write_table(spark, cleaning.clean_telemetry(Tables(spark, folder).telemetry),
                       "clean_telemetry")


def clean_maint(spark: SparkSession, folder: str) -> DataFrame:
    """Clean service log: latest delivery per (machineID, datetime), codes as delivered."""
    return write_table(spark, cleaning.clean_events(Tables(spark, folder).maint), "clean_maint")


def clean_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Clean error log: latest delivery per (machineID, datetime), codes as delivered."""
    return write_table(spark, cleaning.clean_events(Tables(spark, folder).error_log),
                       "clean_errors")


def clean_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Clean failure log (the label source): latest delivery per (machineID, datetime)."""
    return write_table(spark, cleaning.clean_events(Tables(spark, folder).failures),
                       "clean_failures")


def select_machines(spark: SparkSession, folder: str, ids=(9,)) -> DataFrame:
    """Clean readings of the given machines (the single-machine run mode)."""
    tel = cleaning.clean_telemetry(Tables(spark, folder).telemetry)
    return cleaning.select_machines(tel, ids).drop("ingest_seq")


CLEAN_TELEMETRY_SQL = CLEAN_READINGS_SQL
CLEAN_MAINT_SQL = latest_events_sql("maint")
CLEAN_ERRORS_SQL = latest_events_sql("error_log")
CLEAN_FAILURES_SQL = latest_events_sql("failures")
SELECT_MACHINES_SQL = f"""
SELECT datetime, machineID, volt, rotate, pressure, vibration
FROM ({CLEAN_READINGS_SQL}) c WHERE machineID IN (9)
"""
