"""Forecaster inputs: hourly series, time-ordered splits, scalers and sequence windows.

A machine's hourly series is ordered by position (``with_positions``) and cut into chunks with
halo rows, so window arrays are built after the shuffle and no machine lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.functions.columns import nan_to_null, truncate_day, truncate_hour
from fleet_signals.operators.ordering import BUCKET, HALO, chunk_window, chunked, repartitioned, with_positions

SPLITS = ("train", "val", "test")


def hourly_series(tel: DataFrame, sensor: str = "vibration", keep_bucket: bool = False
                  ) -> DataFrame:
    """(machineID, hour, value): mean of the sensor's non-NULL values per machine and hour.

    Rows repeating (machine, time, value) count once; corrections with other values all count.
    Rows are shuffled once by (machine, day), which serves both aggregations and, with
    ``keep_bucket``, the position ranking that usually follows (the ``_bucket`` column stays).
    """
    v = (tel.select("machineID", "datetime", nan_to_null(sensor).alias("value"))
         .where(F.col("value").isNotNull())
         .withColumn("hour", truncate_hour("datetime"))
         .withColumn(BUCKET, truncate_day("datetime")))
    distinct = repartitioned(v, "machineID", BUCKET).select("machineID", BUCKET, "hour", "datetime", "value").distinct()
    out = distinct.groupBy("machineID", BUCKET, "hour").agg(F.avg("value").alias("value"))
    cols = ["machineID", "hour", "value"] + ([BUCKET] if keep_bucket else [])
    return out.select(*cols)


def first_of_each_value(tel: DataFrame, sensor: str = "vibration") -> DataFrame:
    """Per machine, only the earliest delivered row of each distinct sensor value (all NULLs
    form one group), whatever its time."""
    t = tel.select("ingest_seq", "machineID", "datetime", nan_to_null(sensor).alias(sensor))
    g = t.groupBy("machineID", sensor).agg(F.min(F.struct("ingest_seq", "datetime")).alias("_r"))
    return g.select(F.col("_r.ingest_seq").alias("ingest_seq"), "machineID",
                    F.col("_r.datetime").alias("datetime"), sensor)


def positioned_series(series: DataFrame) -> DataFrame:
    """Hourly series with ``pos`` and ``n`` per machine (reusing its day partitioning when the
    series kept its ``_bucket``)."""
    return with_positions(series, order="hour")


def split_bounds() -> tuple:
    """Columns giving each row's split from ``pos`` and ``n``: the last ceil(n/5) rows are
    test, the last ceil(m/4) of the m rows before them validation, the rest training."""
    n = F.col("n")
    n_test = F.floor((n + 4) / 5)
    m = n - n_test
    n_val = F.floor((m + 3) / 4)
    split = (F.when(F.col("pos") > m, F.lit("test"))
             .when(F.col("pos") > m - n_val, F.lit("val"))
             .otherwise(F.lit("train")))
    start = (F.when(F.col("pos") > m, m + 1)
             .when(F.col("pos") > m - n_val, m - n_val + 1)
             .otherwise(F.lit(1)))
    end = (F.when(F.col("pos") > m, n)
           .when(F.col("pos") > m - n_val, m)
           .otherwise(m - n_val))
    return split, start, end


def with_split(positioned: DataFrame) -> DataFrame:
    split, start, end = split_bounds()
    return positioned.select("*", split.alias("split"), start.cast("long").alias("split_start"),
                             end.cast("long").alias("split_end"))


def fit_scalers(split_rows: DataFrame, value: str = "value") -> DataFrame:
    """Per machine with training rows: n_train, mean and population deviation (0 becomes 1)."""
    return (split_rows.where(F.col("split") == "train")
            .groupBy("machineID")
            .agg(F.count(F.lit(1)).alias("n_train"), F.avg(value).alias("mean"),
                 F.stddev_pop(value).alias("_sd"))
            .select("machineID", "n_train", "mean",
                    F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale")))


def standardize(split_rows: DataFrame, scalers: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``scaled = (value - mean) / scale``; machines without a scaler are dropped."""
    return (split_rows.join(scalers.select("machineID", "mean", "scale"), "machineID")
            .withColumn("scaled", (F.col(value) - F.col("mean")) / F.col("scale"))
            .drop("mean", "scale"))


def lead_target(positioned: DataFrame, h: int, chunk_rows: int,
                value: str = "value") -> DataFrame:
    """``target``: the value h rows later, the machine's last value on its last h rows, NULL
    for every row when the machine has no more than h rows."""
    df = chunked(positioned, 0, h, chunk_rows)
    ahead = F.last(value).over(chunk_window().rowsBetween(0, h))
    return (df.select("*", F.when(F.col("n") > h, ahead).alias("target"))
            .where(~F.col(HALO)))


def add_windows(positioned: DataFrame, l: int, h: int, chunk_rows: int, x_col: str,
                y_col: str) -> DataFrame:
    """``x``: the l values of ``x_col`` ending at each row; ``y``: the h values of ``y_col``
    after it. Only rows where both are complete are kept."""
    df = chunked(positioned, l - 1, h, chunk_rows)
    w = chunk_window()
    df = df.select("*", F.collect_list(x_col).over(w.rowsBetween(1 - l, 0)).alias("x"),
                   F.collect_list(y_col).over(w.rowsBetween(1, h)).alias("y"))
    return df.where(~F.col(HALO) & (F.size("x") == l) & (F.size("y") == h))


def sequence_windows(positioned: DataFrame, l: int, h: int, chunk_rows: int,
                     x_col: str = "value", y_col: str = "value") -> DataFrame:
    """Windows over the whole series: samples whose last input is at 1-based position p with
    l <= p <= n - h - 1 (the last complete sample is left out, as in the original loader)."""
    kept = add_windows(positioned, l, h, chunk_rows, x_col, y_col)
    return kept.where(F.col("pos") <= F.col("n") - h - 1)


def input_windows(positioned: DataFrame, l: int, chunk_rows: int, x_col: str = "value") -> DataFrame:
    """``x``: the l values ending at each row that has them, whatever comes after it."""
    df = chunked(positioned, l - 1, 0, chunk_rows)
    x = F.collect_list(x_col).over(chunk_window().rowsBetween(1 - l, 0))
    return df.select("*", x.alias("x")).where(~F.col(HALO) & (F.size("x") == l))


def split_windows(split_rows: DataFrame, l: int, h: int, chunk_rows: int,
                  x_col: str = "scaled", y_col: str = "value") -> DataFrame:
    """Windows within each split: no sample crosses a split boundary."""
    kept = add_windows(split_rows, l, h, chunk_rows, x_col, y_col)
    return kept.where((F.col("pos") >= F.col("split_start") + l - 1)
                      & (F.col("pos") <= F.col("split_end") - h - 1))


def window_counts(split_rows: DataFrame, l: int, h: int) -> DataFrame:
    """Rows and complete samples per machine and split."""
    return (split_rows.groupBy("machineID", "split").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_windows", F.greatest(F.col("n_rows") - l - h, F.lit(0)).cast("long")))


def last_values(arr: str, h: int):
    """The last h elements of an array column."""
    return F.slice(F.col(arr), -h, h)

