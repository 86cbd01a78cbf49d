"""Replaying history: models as they would have been at the start of each quarter.

Forecasters for all quarters are fitted in one grouped run. Each group is a *snapshot*, a machine's
series as it was at one quarter's start; it goes by a number of its own in place of the machine's.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.operators import evaluation as ev
from fleet_signals.operators import sequences as sq
from fleet_signals.params import Params
from fleet_signals.plans import forecaster as fc
from fleet_signals.session import materialize


def quarter_starts(readings: DataFrame) -> list[datetime]:
    """Starts of the calendar quarters with readings, in order."""
    found = readings.select(F.year("datetime").alias("y"), F.quarter("datetime").alias("q")).distinct().collect()
    return sorted(datetime(r.y, 3 * r.q - 2, 1) for r in found)


def snapshots(series: DataFrame, until: Sequence[datetime]) -> DataFrame:
    """Each hourly row once for every snapshot whose end in ``until`` lies after it. ``machineID`` becomes
    ``machineID * len(until) + place in until``."""
    ends = F.array(*[F.when(F.col("hour") < F.lit(end).cast("timestamp_ntz"), F.lit(k)) for k, end in enumerate(until)])
    rows = series.withColumn("_snapshot", F.explode(F.filter(ends, lambda k: k.isNotNull())))
    return rows.withColumn("machineID", F.col("machineID") * len(until) + F.col("_snapshot")).drop("_snapshot")


def forecasts_as_of(tel: DataFrame, starts: Sequence[datetime], ends: Sequence[datetime], params: Params) -> DataFrame:
    """(machineID, snapshot, datetime, lstm_mean, lstm_std): forecast summaries for each hour before the
    snapshot's end that has enough earlier ones, by a forecaster fitted on the hours before its start."""
    series = materialize(sq.hourly_series(tel), "hourly_series")
    rows = sq.with_split(sq.positioned_series(snapshots(series, starts)))
    scalers = materialize(sq.fit_scalers(rows), "snapshot_scalers")
    samples = sq.split_windows(sq.standardize(rows, scalers), params.input_len, params.horizon, params.chunk_rows)
    samples = materialize(samples.select("machineID", "split", "hour", "x", "y"), "snapshot_samples")
    models = fc.model_table(fc.train_forecasters(samples, scalers, params))
    windows = sq.input_windows(sq.positioned_series(series), params.input_len, params.chunk_rows)
    found = ev.summarize_forecasts(fc.forecast(snapshots(windows, ends), models))
    number = F.pmod("machineID", F.lit(len(starts)))
    return found.select(F.expr(f"(machineID - pmod(machineID, {len(starts)})) div {len(starts)}").alias("machineID"),
                        number.cast("int").alias("snapshot"), F.col("hour").alias("datetime"), "lstm_mean", "lstm_std")


def rows_as_of(features: DataFrame, forecasts: DataFrame, ends: Sequence[datetime]) -> DataFrame:
    """Feature rows before each snapshot's end with the forecast features of that snapshot, 0 where it has
    no forecast."""
    known = F.array(*[F.when(F.col("datetime") < F.lit(end).cast("timestamp_ntz"), F.lit(k)) for k, end in enumerate(ends)])
    rows = features.drop("lstm_mean", "lstm_std").withColumn("snapshot", F.explode(F.filter(known, lambda k: k.isNotNull())))
    return rows.join(forecasts, ["machineID", "snapshot", "datetime"], "left").fillna(0.0, ["lstm_mean", "lstm_std"])
