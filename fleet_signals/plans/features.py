"""The fleet failure-feature table and its partial views.

``build_features`` computes, for every clean reading of every machine: time since service,
rolling sensor statistics, rolling error counts, machine age and model indicators, look-ahead
vibration and the failure label. The whole table costs two shuffles of the readings: one by
(machine, day) that de-duplicates and flags events, one by (machine, chunk) for the windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.operators import features as ft
from fleet_signals.operators.ordering import HALO
from fleet_signals.params import ERROR_WINDOWS, SENSOR_WINDOWS, SENSORS, Params

KEY_COLS = ["machineID", "datetime"]


def rolling_sensor_stats(tel: DataFrame, params: Params = Params()) -> DataFrame:
    """Trailing mean and sample deviation of each sensor over 8, 32 and 128 rows; a missing
    statistic takes the machine's latest earlier value, else 0."""
    df = ft.ordered_readings(ft.flagged_readings(tel), max(SENSOR_WINDOWS) - 1, 0,
                             params.chunk_rows, materialize=True)
    stats = ft.stat_columns()
    df = ft.fill_stats(ft.add_rolling_stats(df), stats)
    return df.select(*KEY_COLS, *stats)


def time_since_service(tel: DataFrame, maint: DataFrame, params: Params = Params()) -> DataFrame:
    df = ft.ordered_readings(ft.flagged_readings(tel, maint=maint, sensors=()), 0, 0,
                             params.chunk_rows, materialize=True)
    df = ft.add_last_service(df).where(~F.col(HALO))
    return df.select(*KEY_COLS, "last_service", "maint_delta")


def forward_fill_readings(tel: DataFrame, params: Params = Params()) -> DataFrame:
    df = ft.ordered_readings(ft.flagged_readings(tel), 0, 0, params.chunk_rows,
                             materialize=True)
    df = ft.add_filled_sensors(df).where(~F.col(HALO))
    return df.select(*KEY_COLS, *SENSORS)


def rolling_error_counts(tel: DataFrame, errors: DataFrame, params: Params = Params()) -> DataFrame:
    df = ft.ordered_readings(ft.flagged_readings(tel, errors=errors, sensors=()),
                             max(ERROR_WINDOWS) - 1, 0, params.chunk_rows)
    df = ft.add_error_counts(df).where(~F.col(HALO))
    return df.select(*KEY_COLS, *[f"error_sum_{k}hrs" for k in ERROR_WINDOWS])


def lookahead_vibration(tel: DataFrame, h: int | None = None,
                        params: Params = Params()) -> DataFrame:
    h = params.horizon if h is None else h
    df = ft.ordered_readings(ft.flagged_readings(tel, sensors=["vibration"]), 0, h,
                             params.chunk_rows, materialize=True)
    df = ft.add_filled_sensors(df, ["vibration"], suffix="_filled")
    df = ft.add_lookahead(df, "vibration_filled", h).where(~F.col(HALO))
    return df.select(*KEY_COLS, "lstm_mean", "lstm_std")


def failure_labels(tel: DataFrame, failures: DataFrame, horizon: int | None = None,
                   params: Params = Params()) -> DataFrame:
    horizon = params.label_horizon if horizon is None else horizon
    df = ft.ordered_readings(ft.flagged_readings(tel, failures=failures, sensors=()), 0,
                             horizon, params.chunk_rows)
    df = ft.add_failure_label(df, horizon).where(~F.col(HALO))
    return df.select(*KEY_COLS, "failure", "label_complete")


def corrected_labels(tel: DataFrame, failures: DataFrame, kept: DataFrame, params: Params = Params()) -> DataFrame:
    """``failure_labels`` from the ``kept`` failures, and ``changed`` where all ``failures`` give another one.
    Both come from one pass over the readings."""
    flagged = ft.flagged_readings(tel, errors=failures, failures=kept, sensors=())
    df = ft.ordered_readings(flagged, 0, params.label_horizon, params.chunk_rows)
    df = ft.add_failure_label(df, params.label_horizon, "is_error").withColumnRenamed("failure", "_before").drop("label_complete")
    df = ft.add_failure_label(df, params.label_horizon).where(~F.col(HALO))
    return df.select(*KEY_COLS, "failure", "label_complete", (F.col("failure") != F.col("_before")).alias("changed"))


def feature_columns(categories: Sequence[str], with_forecast: bool = True) -> list[str]:
    """Feature order of the classifier: service age, sensor statistics, error counts, age,
    model indicators and the two forecast features."""
    cols = ["maint_delta", *ft.stat_columns(), *[f"error_sum_{k}hrs" for k in ERROR_WINDOWS],
            "age", *categories]
    return cols + (["lstm_mean", "lstm_std"] if with_forecast else [])


def build_features(tel: DataFrame, maint: DataFrame, errors: DataFrame, failures: DataFrame,
                   machines: DataFrame, params: Params = Params(),
                   categories: Sequence[str] | None = None, with_label_end: bool = False) -> DataFrame:
    """The feature table: keys, features in classifier order, ``failure`` and
    ``label_complete``. One row per clean reading; a machine listed twice in the dimension
    takes its smallest model and largest age, an unlisted one age 0 and no model.
    ``with_label_end`` adds the time of the last reading that the label looks at."""
    if categories is None:
        categories = ft.model_categories(machines)
    before = max(max(SENSOR_WINDOWS), max(ERROR_WINDOWS)) - 1
    after = max(params.horizon, params.label_horizon)
    df = ft.ordered_readings(ft.flagged_readings(tel, maint, errors, failures), before, after,
                             params.chunk_rows, materialize=True)
    df = ft.add_filled_sensors(df, ["vibration"], suffix="_filled")
    df = ft.add_rolling_stats(df)
    df = ft.add_error_counts(df)
    df = ft.add_lookahead(df, "vibration_filled", params.horizon)
    df = ft.add_failure_label(df, params.label_horizon)
    extra = ["label_end"] if with_label_end else []
    df = df.select("*", *[ft.label_end(params.label_horizon).alias(c) for c in extra])
    df = ft.add_last_service(df)
    df = ft.fill_stats(df, ft.stat_columns())
    attrs = ft.resolve_machines(machines)
    df = df.join(attrs, "machineID", "left").withColumn(
        "age", F.coalesce(F.col("age"), F.lit(0)).cast("long"))
    df = ft.add_model_indicators(df, categories)
    return df.select(*KEY_COLS, *feature_columns(categories), "failure", "label_complete", *extra)
