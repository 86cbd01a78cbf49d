"""Per-reading failure features: rolling statistics, service age, error counts, look-ahead
vibration and failure labels.

All frames count rows of a machine's clean readings in time order ("hours" in the column names
are rows). Every operator works on the output of ``ordered_readings``: readings with ``pos``,
``n``, ``_chunk`` and ``_halo``, partitioned by (machine, chunk), so a machine of any size is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals import session
from fleet_signals.functions.columns import micros_between, nan_to_null
from fleet_signals.operators.ordering import (
    BUCKET, HALO, chunk_window, chunked, day_bucket, forward_fill, repartitioned, with_positions)
from fleet_signals.params import ERROR_WINDOWS, SENSOR_WINDOWS, SENSORS

# Event flags a reading can carry, with the event table they come from.
FLAGS = ("is_service", "is_error", "is_failure")


def flagged_readings(tel: DataFrame, maint: DataFrame | None = None,
                     errors: DataFrame | None = None,
                     failures: DataFrame | None = None,
                     sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Clean readings (latest ingest_seq per machine and time, NaN as NULL) with 0/1 flags for
    service, error and failure events at exactly the reading's machine and time. Only the named
    ``sensors`` are read and shuffled.

    Readings and events are unioned and shuffled once by (machine, day); one aggregation per
    (machine, time) then both de-duplicates the readings and sets the flags, so events need no
    join against the large table. Events at times without a reading disappear with their group.
    """
    read = tel.select(
        "machineID", "datetime",
        F.struct(F.col("ingest_seq"), *[nan_to_null(s).alias(s) for s in sensors]).alias("_r"),
        *[F.lit(0).alias(f) for f in FLAGS])
    parts = [read]
    for flag, ev in zip(FLAGS, (maint, errors, failures)):
        if ev is not None:
            parts.append(ev.select(
                "machineID", "datetime", F.lit(None).cast(read.schema["_r"].dataType).alias("_r"),
                *[F.lit(1 if f == flag else 0).alias(f) for f in FLAGS]))
    u = reduce(DataFrame.unionByName, parts)
    u = repartitioned(u.withColumn(BUCKET, day_bucket("datetime")), "machineID", BUCKET)
    g = (u.groupBy("machineID", BUCKET, "datetime")
         .agg(F.max("_r").alias("_r"), *[F.max(f).alias(f) for f in FLAGS])
         .where(F.col("_r").isNotNull()))
    return g.select("datetime", "machineID", *[F.col("_r." + s).alias(s) for s in sensors],
                    F.col("_r.ingest_seq").alias("ingest_seq"), *FLAGS, BUCKET)


def ordered_readings(flagged: DataFrame, before: int, after: int, chunk_rows: int,
                     materialize: bool = False) -> DataFrame:
    """Add positions and chunks with halo rows for frames of ``before``/``after`` rows.

    With ``materialize`` the readings are written with their positions to the session's checkpoint
    folder, as Parquet, which takes a fraction of their size in memory. Pipelines that read them more
    than once (a forward fill does for its cross-chunk carry) then start from stored rows, and the
    shuffle behind them is freed. The cut into chunks is cheaper to repeat than to store.
    """
    df = with_positions(flagged)
    if materialize:
        df = session.materialize(df, "ordered_readings")
    return chunked(df, before, after, chunk_rows)


def stat_name(sensor: str, stat: str, k: int) -> str:
    return f"{sensor}_{stat}_{k}hrs"


def stat_columns(sensors: Sequence[str] = SENSORS,
                 sizes: Sequence[int] = SENSOR_WINDOWS) -> list[str]:
    return [stat_name(s, stat, k) for s in sensors for stat in ("mean", "std") for k in sizes]


def _merged(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> tuple[Column, Column, Column]:
    """Count, mean and sum of squared deviations of two sets of values together. NULL means no values.
    Two sets with the same constant value keep it exactly."""
    (n1, m1, q1), (n2, m2, q2) = a, b
    n2, m2, q2 = F.coalesce(n2, F.lit(0)), F.coalesce(m2, m1), F.coalesce(q2, F.lit(0.0))
    m1, q1 = F.coalesce(m1, m2), F.coalesce(q1, F.lit(0.0))
    n, step = n1 + n2, m2 - m1
    share = F.when(n > 0, n2 / n)
    return n, m1 + step * share, F.coalesce(q1 + q2 + step * step * n1 * share, F.lit(0.0))


def add_rolling_stats(df: DataFrame, sensors: Sequence[str] = SENSORS,
                      sizes: Sequence[int] = SENSOR_WINDOWS) -> DataFrame:
    """Trailing mean and sample deviation over the current and up to k-1 earlier rows; NULL
    values are skipped. Needs ``before >= max(sizes) - 1`` halo rows.

    Summaries of the smallest frame are doubled until they cover the largest: that of 2k rows is the
    row's own of k rows and the one k rows back. ``sizes`` must be the smallest times powers of two."""
    w, k = chunk_window(), min(sizes)
    frame = w.rowsBetween(1 - k, 0)
    keep = df.columns
    df = df.select("*", *[x for s in sensors for x in (
        F.count(s).over(frame).alias(f"_n{k}_{s}"), F.avg(s).over(frame).alias(f"_m{k}_{s}"),
        (F.var_pop(s).over(frame) * F.count(s).over(frame)).alias(f"_q{k}_{s}"))])
    while k < max(sizes):
        back = df.select("*", *[F.lag(f"_{x}{k}_{s}", k).over(w).alias(f"_{x}_{s}") for s in sensors for x in "nmq"])
        merged = {s: _merged(*[tuple(F.col(f"_{x}{at}_{s}") for x in "nmq") for at in (k, "")]) for s in sensors}
        done = [c for c in df.columns if c in keep or k in sizes or not c.endswith(tuple(f"{k}_{s}" for s in sensors))]
        df = back.select(*done, *[c.alias(f"_{x}{2 * k}_{s}") for s in sensors for x, c in zip("nmq", merged[s])])
        k *= 2
    part = lambda x, s, k: F.col(f"_{x}{k}_{s}")
    return df.select(*keep, *[c for s in sensors for k in sizes for c in (
        part("m", s, k).alias(stat_name(s, "mean", k)),
        F.when(part("n", s, k) >= 2, F.sqrt(part("q", s, k) / (part("n", s, k) - 1))).alias(stat_name(s, "std", k)))])


def fill_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop halo rows; a missing statistic takes the machine's latest earlier value, else 0."""
    return forward_fill(df.where(~F.col(HALO)), cols, default=F.lit(0.0))


def running_count(flag: str) -> Column:
    """Running total of a 0/1 flag within the chunk partition (halo rows included)."""
    return F.sum(flag).over(chunk_window().rowsBetween(Window.unboundedPreceding, 0))


def add_error_counts(df: DataFrame, sizes: Sequence[int] = ERROR_WINDOWS) -> DataFrame:
    """Readings flagged with an error among the current and up to k-1 earlier rows, as the
    difference of a running total and its value k rows back (one pass, any k)."""
    df = df.withColumn("_err_total", running_count("is_error"))
    w = chunk_window()
    return df.select("*", *[
        (F.col("_err_total") - F.coalesce(F.lag("_err_total", k).over(w), F.lit(0)))
        .cast("long").alias(f"error_sum_{k}hrs") for k in sizes]).drop("_err_total")


def add_last_service(df: DataFrame) -> DataFrame:
    """``last_service``: time of the latest serviced reading at or before each reading, the
    reading's own time before the first; ``maint_delta`` the difference in nanoseconds."""
    df = df.withColumn("last_service", F.when(F.col("is_service") == 1, F.col("datetime")))
    df = forward_fill(df, ["last_service"])
    df = df.withColumn("last_service", F.coalesce("last_service", "datetime"))
    return df.withColumn("maint_delta",
                         (micros_between("last_service", "datetime") * F.lit(1000)).cast("long"))


def add_filled_sensors(df: DataFrame, sensors: Sequence[str] = SENSORS,
                       suffix: str = "") -> DataFrame:
    """Sensors with NULLs replaced by the machine's latest earlier value, 0 before the first.

    With a ``suffix`` the filled values go to new columns and the raw ones stay."""
    if suffix:
        df = df.select("*", *[F.col(s).alias(s + suffix) for s in sensors])
    return forward_fill(df, [s + suffix for s in sensors], default=F.lit(0.0))


def add_lookahead(df: DataFrame, value: str, h: int) -> DataFrame:
    """``lstm_mean``/``lstm_std``: mean and sample deviation of ``value`` over the next h rows,
    0 on the machine's last h rows and the deviation 0 when h = 1. Needs ``after >= h``."""
    frame = chunk_window().rowsBetween(1, h)
    full = F.col("pos") <= F.col("n") - h
    return df.select(
        "*",
        F.when(full, F.avg(value).over(frame)).otherwise(F.lit(0.0)).alias("lstm_mean"),
        F.when(full, F.coalesce(F.stddev_samp(value).over(frame), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("lstm_std"),
    )


def failures_ahead(horizon: int) -> Column:
    """Failure readings among the next ``horizon`` rows, from the running total of failure
    flags (``_fail_total``) and its value ``horizon`` rows ahead."""
    return F.lead("_fail_total", horizon).over(chunk_window()) - F.col("_fail_total")


def add_failure_label(df: DataFrame, horizon: int, flag: str = "is_failure") -> DataFrame:
    """``failure`` 1 when a failure reading is among the next ``horizon`` rows (the current one
    excluded) and that horizon is complete; ``label_complete`` says whether it is. ``flag`` marks
    the failure readings."""
    complete = F.col("pos") <= F.col("n") - horizon
    df = df.withColumn("_fail_total", running_count(flag))
    return df.select(
        "*",
        F.when(complete & (failures_ahead(horizon) > 0), F.lit(1)).otherwise(F.lit(0))
        .alias("failure"),
        complete.alias("label_complete"),
    ).drop("_fail_total")


def label_end(horizon: int) -> Column:
    """Time of the row ``horizon`` rows ahead, the last that a reading's label looks at; NULL if the
    machine has no such row. Needs ``after >= horizon``."""
    return F.lead("datetime", horizon).over(chunk_window())


def resolve_machines(machines: DataFrame) -> DataFrame:
    """One attribute row per machine: the smallest non-NULL model and the largest non-NULL age
    among its listings (the dimension may list a machine twice)."""
    return machines.groupBy("machineID").agg(F.min("model").alias("model"),
                                             F.max("age").alias("age"))


def model_categories(machines: DataFrame) -> list[str]:
    """Sorted distinct non-NULL models of the dimension; a handful of values."""
    rows = machines.where(F.col("model").isNotNull()).select("model").distinct().collect()
    return sorted(r[0] for r in rows)


def add_model_indicators(df: DataFrame, categories: Sequence[str],
                         model_col: str = "model") -> DataFrame:
    """One 0/1 column per category; a NULL model gives all zeros."""
    return df.select("*", *[
        F.coalesce((F.col(model_col) == F.lit(c)).cast("int"), F.lit(0)).alias(c)
        for c in categories])


def attributes_at(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Each reading with ``valid_from``, ``model`` and ``age`` of the machine's listing that held at its time:
    the latest one from then or before, whenever it was delivered. NULL, NULL and 0 if there is none.

    A machine's listings, a few a year, travel as one array, so readings are never multiplied."""
    latest = listings.groupBy("machineID", "valid_from").agg(F.max(F.struct("ingest_seq", "model", "age")).alias("_l"))
    listed = latest.groupBy("machineID").agg(F.sort_array(F.collect_list(F.struct(
        "valid_from", F.col("_l.model").alias("model"), F.col("_l.age").alias("age")))).alias("_listed"))
    held = F.filter("_listed", lambda l: l["valid_from"] <= F.col("datetime"))
    out = readings.select("machineID", "datetime").join(listed, "machineID", "left").withColumn("_l", F.try_element_at(held, F.lit(-1)))
    return out.select("machineID", "datetime", "_l.valid_from", "_l.model", F.coalesce("_l.age", F.lit(0)).cast("long").alias("age"))


def machine_attributes(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Each reading with every listing of its machine (the dimension is not de-duplicated);
    an unlisted machine gives one row with model NULL. Age NULL or unmatched becomes 0."""
    return (readings.select("machineID", "datetime")
            .join(machines.select("machineID", "model", "age"), "machineID", "left")
            .select("machineID", "datetime", "model",
                    F.coalesce("age", F.lit(0)).cast("long").alias("age")))
