"""Forecaster data jobs: hourly series, splits, scalers, targets and sequence windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.jobs._sql import CLEAN_READINGS_SQL
from fleet_signals.jobs.cleaning import write_table
from fleet_signals.operators import features as ft
from fleet_signals.operators import sequences as sq
from fleet_signals.operators.ordering import with_positions
from fleet_signals.params import Params
from fleet_signals.sources.tables import Tables

P = Params()


def _split_rows(spark: SparkSession, folder: str, sensor: str = "vibration") -> DataFrame:
    series = sq.hourly_series(Tables(spark, folder).telemetry, sensor, keep_bucket=True)
    return sq.with_split(sq.positioned_series(series))


def hourly_resample(spark: SparkSession, folder: str, sensor: str = "vibration") -> DataFrame:
    """Hourly mean of a sensor per machine; hours without a value have no row."""
    return sq.hourly_series(Tables(spark, folder).telemetry, sensor)


def dedupe_repeated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Optional value de-duplication: a machine's first delivered row of each vibration value."""
    return sq.first_of_each_value(Tables(spark, folder).telemetry, "vibration")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's hourly vibration series cut 60/20/20 in time order."""
    return _split_rows(spark, folder).select(
        "machineID", "hour", F.col("value").alias("vibration"), "split")


def fit_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-machine vibration scaler fitted on the training hours only."""
    return sq.fit_scalers(_split_rows(spark, folder))


def standardize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vibration of every split scaled with its machine's training statistics."""
    rows = _split_rows(spark, folder)
    return sq.standardize(rows, sq.fit_scalers(rows)).select(
        "machineID", "hour", "split", F.col("value").alias("vibration"), "scaled")


def lead_target(spark: SparkSession, folder: str, h: int = P.horizon) -> DataFrame:
    """Hourly vibration with the value h rows later (the last value on the tail)."""
    tel = Tables(spark, folder).telemetry
    series = sq.positioned_series(sq.hourly_series(tel, keep_bucket=True))
    return sq.lead_target(series, h, P.chunk_rows).select("machineID", "hour", "value", "target")


def sequence_windows(spark: SparkSession, folder: str, l: int = P.input_len,
                     h: int = P.horizon) -> DataFrame:
    """Unscaled input/target windows over each machine's whole hourly series."""
    tel = Tables(spark, folder).telemetry
    series = sq.positioned_series(sq.hourly_series(tel, keep_bucket=True))
    return sq.sequence_windows(series, l, h, P.chunk_rows).select("machineID", "hour", "x", "y")


def training_sequences(spark: SparkSession, folder: str, l: int = P.input_len,
                       h: int = P.horizon) -> tuple[DataFrame, DataFrame]:
    """(samples, scalers): windows within each split, inputs scaled with training statistics."""
    rows = _split_rows(spark, folder)
    scalers = sq.fit_scalers(rows)
    samples = sq.split_windows(sq.standardize(rows, scalers), l, h, P.chunk_rows)
    return samples.select("machineID", "split", "hour", "x", "y"), scalers


def build_training_sequences(spark: SparkSession, folder: str, l: int = P.input_len,
                             h: int = P.horizon) -> DataFrame:
    """Forecaster samples of every machine, written by split with the machine's scaler."""
    samples, scalers = training_sequences(spark, folder, l, h)
    stored = samples.join(scalers, "machineID")
    return write_table(spark, stored, "training_sequences", ("split",)).select(
        "machineID", "split", "hour", "x", "y")


def scoring_windows(spark: SparkSession, folder: str, l: int = P.input_len,
                    h: int = P.horizon) -> DataFrame:
    """Windows over each machine's whole hourly series, scaled inputs and raw targets."""
    rows = _split_rows(spark, folder)
    scaled = sq.standardize(rows, sq.fit_scalers(rows))
    return sq.sequence_windows(scaled, l, h, P.chunk_rows, x_col="scaled", y_col="value")


def build_scoring_windows(spark: SparkSession, folder: str, l: int = P.input_len,
                          h: int = P.horizon) -> DataFrame:
    """Windows over each machine's whole hourly series, scaled with training statistics."""
    return scoring_windows(spark, folder, l, h).select("machineID", "hour", "x", "y")


def window_counts_by_split(spark: SparkSession, folder: str, l: int = P.input_len,
                           h: int = P.horizon) -> DataFrame:
    """Hourly rows and complete samples per machine and split."""
    return sq.window_counts(_split_rows(spark, folder), l, h)


def trim_edges(spark: SparkSession, folder: str, l: int = P.input_len, h: int = P.horizon
               ) -> DataFrame:
    """Clean readings without each machine's first l and last h, which no forecast covers."""
    readings = ft.flagged_readings(Tables(spark, folder).telemetry)
    pos = with_positions(readings)
    return pos.where((F.col("pos") > l) & (F.col("pos") <= F.col("n") - h)).select(
        "datetime", "machineID", "volt", "rotate", "pressure", "vibration")


# --- the same results in SQL --------------------------------------------------------------

HOURLY_SQL = """
SELECT machineID, hour, avg(value) AS value
FROM (SELECT DISTINCT machineID, datetime, date_trunc('hour', datetime) AS hour,
             CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS value
      FROM telemetry) t
WHERE value IS NOT NULL
GROUP BY machineID, hour
"""

HOURLY_RESAMPLE_SQL = HOURLY_SQL

_POSITIONED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY hour) AS pos,
       count(*) OVER (PARTITION BY machineID) AS n
FROM ({HOURLY_SQL}) h
"""

_SPLIT_SQL = f"""
SELECT machineID, hour, value, pos, n,
       CASE WHEN pos > n - (n + 4) // 5 THEN 'test'
            WHEN pos > (n - (n + 4) // 5) - ((n - (n + 4) // 5) + 3) // 4 THEN 'val'
            ELSE 'train' END AS split
FROM ({_POSITIONED_SQL}) p
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT machineID, hour, value AS vibration, split FROM ({_SPLIT_SQL}) s
"""

_SCALERS_SQL = f"""
SELECT machineID, count(*) AS n_train, avg(value) AS mean,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM ({_SPLIT_SQL}) s WHERE split = 'train' GROUP BY machineID
"""

FIT_SCALERS_SQL = _SCALERS_SQL

STANDARDIZE_READINGS_SQL = f"""
SELECT s.machineID, s.hour, s.split, s.value AS vibration, (s.value - c.mean) / c.scale AS scaled
FROM ({_SPLIT_SQL}) s JOIN ({_SCALERS_SQL}) c USING (machineID)
"""

LEAD_TARGET_SQL = f"""
SELECT machineID, hour, value,
       CASE WHEN n > 8 THEN coalesce(lead(value, 8) OVER (PARTITION BY machineID ORDER BY hour),
                                     last_value(value) OVER (PARTITION BY machineID ORDER BY hour
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
       END AS target
FROM ({_POSITIONED_SQL}) p
"""

WINDOW_COUNTS_BY_SPLIT_SQL = f"""
SELECT machineID, split, count(*) AS n_rows, greatest(count(*) - 24 - 8, 0) AS n_windows
FROM ({_SPLIT_SQL}) s GROUP BY machineID, split
"""

DEDUPE_REPEATED_VALUES_SQL = """
SELECT ingest_seq, machineID, datetime, vibration
FROM (SELECT ingest_seq, machineID, datetime,
             CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration,
             row_number() OVER (PARTITION BY machineID,
                                CASE WHEN isnan(vibration) THEN NULL ELSE vibration END
                                ORDER BY ingest_seq) AS rn
      FROM telemetry) t
WHERE rn = 1
"""

TRIM_EDGES_SQL = f"""
SELECT datetime, machineID, volt, rotate, pressure, vibration
FROM (SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY datetime) AS pos,
             count(*) OVER (PARTITION BY machineID) AS n
      FROM ({CLEAN_READINGS_SQL}) c) p
WHERE pos > 24 AND pos <= n - 8
"""
