"""Data-quality views of the raw and clean telemetry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.functions.columns import hours_between, truncate_day, truncate_hour
from fleet_signals.operators.ordering import (
    BUCKET, HALO, chunk_window, chunked, forward_fill, repartitioned, running_max_before, with_positions)
from fleet_signals.params import SENSORS


def unpivot_sensors(df: DataFrame, ids: Sequence[str], sensors: Sequence[str] = SENSORS
                    ) -> DataFrame:
    """(ids..., sensor, value) rows, one per sensor."""
    return df.unpivot(list(ids), list(sensors), "sensor", "value")


def quality_report(tel: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine: raw rows, deliveries, redeliveries, conflicting keys, off-hour deliveries,
    missing sensor values and whether the dimension lists the machine."""
    missing = sum((F.col(s).isNull() | F.isnan(s)).cast("long") for s in SENSORS)
    rows = repartitioned(tel.select("machineID", "ingest_seq", "datetime", missing.alias("missing")), "machineID", "ingest_seq")
    deliveries = rows.groupBy("machineID", "ingest_seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("datetime").alias("datetime"),
        F.first("missing").alias("missing"))
    per_key = repartitioned(deliveries, "machineID", "datetime").groupBy("machineID", "datetime").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"),
        F.sum("missing").alias("missing"))
    per_key = per_key.withColumn(
        "off_hour",
        (F.col("datetime") != truncate_hour("datetime")).cast("long") * F.col("versions"))
    rep = per_key.groupBy("machineID").agg(
        F.sum("rows").alias("n_rows"), F.sum("versions").alias("n_deliveries"),
        F.sum((F.col("versions") >= 2).cast("long")).alias("n_conflicts"),
        F.sum("off_hour").alias("n_off_hour"), F.sum("missing").alias("n_missing"))
    listed = machines.select("machineID").distinct().withColumn("in_machines", F.lit(True))
    return (rep.join(listed, "machineID", "left")
            .select("machineID", "n_rows", "n_deliveries",
                    (F.col("n_rows") - F.col("n_deliveries")).alias("n_redelivered"),
                    "n_conflicts", "n_off_hour", "n_missing",
                    F.coalesce("in_machines", F.lit(False)).alias("in_machines")))


def telemetry_gaps(tel: DataFrame, chunk_rows: int) -> DataFrame:
    """Runs of missing hours between consecutive reading hours of each machine."""
    hours = (tel.select("machineID", truncate_hour("datetime").alias("hour"),
                        truncate_day("datetime").alias(BUCKET))
             .transform(repartitioned, "machineID", BUCKET).distinct())
    df = chunked(with_positions(hours, order="hour"), 1, 0, chunk_rows)
    df = df.withColumn("prev", F.lag("hour").over(chunk_window())).where(~F.col(HALO))
    gap = (hours_between("prev", "hour") - 1).cast("long")
    return (df.where(F.col("prev").isNotNull() & (gap >= 1))
            .select("machineID",
                    (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    gap.alias("missing_hours")))


def sensor_null_runs(readings: DataFrame, chunk_rows: int, min_len: int = 1) -> DataFrame:
    """Maximal runs of consecutive clean readings where a sensor is NULL."""
    df = chunked(with_positions(readings), 1, 0, chunk_rows)
    w = chunk_window()
    starts = []
    for s in SENSORS:
        is_null = F.col(s).isNull()
        prev_null = F.coalesce(F.lag(F.col(s).isNull()).over(w), F.lit(False))
        starts.append(F.when(is_null & ~prev_null & ~F.col(HALO), F.col("datetime")).alias("_start_" + s))
    df = df.select("*", *starts)
    df = forward_fill(df, ["_start_" + s for s in SENSORS]).where(~F.col(HALO))
    runs = df.select("machineID", "datetime", F.explode(F.array(*[
        F.when(F.col(s).isNull(), F.struct(F.lit(s).alias("sensor"),
                                           F.col("_start_" + s).alias("run_start")))
        for s in SENSORS])).alias("_r")).where(F.col("_r").isNotNull())
    g = runs.groupBy("machineID", F.col("_r.sensor").alias("sensor"),
                     F.col("_r.run_start").alias("run_start")).agg(
        F.max("datetime").alias("run_end"), F.count(F.lit(1)).alias("n_readings"))
    return g.where(F.col("n_readings") >= min_len).select(
        "machineID", "sensor", "run_start", "run_end", "n_readings")


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per machine, day and sensor: count, mean, min, max and sample deviation."""
    long = unpivot_sensors(readings.withColumn("day", F.to_date("datetime")),
                           ["machineID", "day"]).where(F.col("value").isNotNull())
    return long.groupBy("machineID", "day", "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.stddev_samp("value").alias("std"))


def vibration_anomalies(readings: DataFrame, chunk_rows: int, frame: int = 32,
                        min_values: int = 8, sigmas: float = 3.0) -> DataFrame:
    """Readings whose vibration is more than ``sigmas`` sample deviations from the mean of up
    to ``frame`` preceding readings (at least ``min_values`` of them non-NULL)."""
    df = chunked(with_positions(readings), frame, 0, chunk_rows)
    before = chunk_window().rowsBetween(-frame, -1)
    df = df.select("*", F.count("vibration").over(before).alias("_n"), F.avg("vibration").over(before).alias("ref_mean"),
                   F.stddev_samp("vibration").over(before).alias("ref_std"))
    return df.where(~F.col(HALO)).where(F.col("vibration").isNotNull() & (F.col("_n") >= min_values)
                    & (F.col("ref_std") > 0)
                    & (F.abs(F.col("vibration") - F.col("ref_mean")) > sigmas * F.col("ref_std"))
                    ).select("machineID", "datetime", "vibration", "ref_mean", "ref_std")


def latest_state(readings: DataFrame) -> DataFrame:
    """Per machine: latest reading time and each sensor's latest non-NULL value."""
    return readings.groupBy("machineID").agg(
        F.max("datetime").alias("last_datetime"),
        *[F.max_by(s, F.when(F.col(s).isNotNull(), F.col("datetime"))).alias(s) for s in SENSORS])


def late_arrivals(tel: DataFrame, seq_chunk: int = 1 << 20) -> DataFrame:
    """Per machine: deliveries, those arriving more than an hour behind an earlier-delivered
    later reading, and the largest such lateness in hours."""
    d = tel.select("machineID", "ingest_seq", "datetime").distinct()
    d = running_max_before(d, "datetime", "machineID", "ingest_seq",
                           F.floor(F.col("ingest_seq") / seq_chunk), "_ahead")
    late = F.greatest(F.coalesce(hours_between("datetime", "_ahead"), F.lit(0.0)), F.lit(0.0))
    return d.withColumn("_late", late).groupBy("machineID").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("_late") > 1.0, 1)).alias("n_late"),
        F.max("_late").alias("max_lateness_hours"))


def orphan_keys(tel: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines reporting readings without attributes, and listed machines never reporting."""
    reporting = tel.groupBy("machineID").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = machines.groupBy("machineID").agg(F.count(F.lit(1)).alias("n_rows"))
    a = reporting.join(listed, "machineID", "left_anti").withColumn("kind", F.lit("no_attributes"))
    b = listed.join(reporting, "machineID", "left_anti").withColumn("kind", F.lit("no_readings"))
    return a.unionByName(b).select("machineID", "kind", "n_rows")


def density_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width density histogram of ``col`` over [min, max] (widened by 0.5 each way when
    constant), the last bin closed; every bin is returned, empty ones with n = 0.

    The range and count are one small aggregate collected as metrics; binning and counting
    stay distributed.
    """
    v = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")
                  ).first()
    spark = values.sparkSession
    schema = "bin INT, lo DOUBLE, hi DOUBLE, n BIGINT, density DOUBLE"
    if stats is None or stats["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi, total = float(stats["lo"]), float(stats["hi"]), int(stats["n"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .withColumn("density", F.col("n") / F.lit(total * width)))

