"""Service, error and failure event analytics.

Event codes arrive in several spellings; ``normalized_events`` turns a log into distinct events
(machine, time, normalized code), so redeliveries count once. Time-range joins between events
(for example "errors in the 48 hours before a failure") are equi-joins on (machine, time bucket)
after exploding the short side into the few buckets its range covers, followed by an exact filter:
no machine-wide cross product is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.functions.columns import (
    MICROS_PER_HOUR, epoch_micros, hours_between, micros_between, normalize_code, truncate_hour)
from fleet_signals.operators.ordering import running_max_before


def normalized_events(log: DataFrame, code: str, keep_null: bool = False) -> DataFrame:
    """Distinct (machineID, datetime, component) with the code normalized; NULL codes dropped
    unless ``keep_null``."""
    ev = log.select("machineID", "datetime", normalize_code(code).alias("component"))
    if not keep_null:
        ev = ev.where(F.col("component").isNotNull())
    return ev.distinct()


def machine_models(machines: DataFrame) -> DataFrame:
    """The smallest non-NULL model of each listed machine (NULL when it has none)."""
    return machines.groupBy("machineID").agg(F.min("model").alias("model"))


def with_model(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Adds each row's machine model; machines absent from the dimension get NULL."""
    return df.join(machine_models(machines), "machineID", "left")


def event_history(events: DataFrame, prefix: str) -> DataFrame:
    """Per (machine, component): count, first and last time and the mean hours between
    consecutive events (NULL for a single event)."""
    n = F.count(F.lit(1))
    g = events.groupBy("machineID", "component").agg(
        n.alias(f"n_{prefix}s"), F.min("datetime").alias(f"first_{prefix}"),
        F.max("datetime").alias(f"last_{prefix}"))
    return g.withColumn(
        "mean_hours_between",
        F.when(F.col(f"n_{prefix}s") > 1,
               hours_between(f"first_{prefix}", f"last_{prefix}") / (F.col(f"n_{prefix}s") - 1)))


def events_in_range(anchors: DataFrame, events: DataFrame, before_hours: float,
                    after_hours: float, anchor_time: str = "datetime",
                    event_time: str = "datetime") -> DataFrame:
    """Pairs of anchor rows and events of the same machine with
    ``anchor - before <= event <= anchor + after`` (bounds are refined by the caller).

    Buckets are half as long as the range, so each anchor is exploded into three (four at most) and
    equi-joined with the events on (machineID, bucket); the events side is never multiplied. Both
    sides are shuffled: Spark judges the anchors by their size before the explode, and would
    collect all of them on the driver to broadcast them.
    """
    lo = F.col(anchor_time) - F.expr(f"INTERVAL {int(before_hours * 3600)} SECONDS")
    hi = F.col(anchor_time) + F.expr(f"INTERVAL {int(after_hours * 3600)} SECONDS")
    width = max(int((before_hours + after_hours) * MICROS_PER_HOUR / 2), MICROS_PER_HOUR)
    bucket = lambda time: F.floor(epoch_micros(time) / width)
    a = anchors.withColumn("_bucket", F.explode(F.sequence(bucket(lo), bucket(hi))))
    e = events.withColumn("_bucket", bucket(event_time))
    return a.hint("merge").join(e, ["machineID", "_bucket"]).drop("_bucket")


def errors_before_failures(failures: DataFrame, errors: DataFrame, window_hours: int = 48
                           ) -> DataFrame:
    """Per failure event: error events of the machine in [t - window, t) and their distinct
    non-NULL codes."""
    fe = normalized_events(failures, "failure")
    ee = (normalized_events(errors, "errorID", keep_null=True)
          .select("machineID", F.col("datetime").alias("etime"), F.col("component").alias("code")))
    pairs = events_in_range(fe, ee, window_hours, 0, event_time="etime").where(
        (F.col("etime") >= F.col("datetime") - F.expr(f"INTERVAL {window_hours} HOURS"))
        & (F.col("etime") < F.col("datetime")))
    counts = pairs.groupBy("machineID", "datetime", "component").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct("code").alias("n_codes"))
    return (fe.join(counts, ["machineID", "datetime", "component"], "left")
            .select("machineID", "datetime", "component",
                    F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
                    F.coalesce("n_codes", F.lit(0)).cast("long").alias("n_codes")))


def service_age_at_failure(failures: DataFrame, maint: DataFrame) -> DataFrame:
    """Per failure event: the latest service of the same machine and component strictly before
    it, as a backward as-of join. Failures sort before services at the same instant, so a
    replacement logged at the failure does not count. The latest earlier service is a running
    maximum of service times, taken per month with a small carry table across months."""
    fe = normalized_events(failures, "failure").select(
        "machineID", "datetime", "component", F.lit(0).alias("_kind"))
    se = normalized_events(maint, "comp").select(
        "machineID", "datetime", "component", F.lit(1).alias("_kind"))
    u = fe.unionByName(se).withColumn(
        "_svc", F.when(F.col("_kind") == 1, F.col("datetime")))
    out = running_max_before(u, "_svc", ["machineID", "component"], ["datetime", "_kind"],
                             F.trunc(F.to_date("datetime"), "month"), "last_service")
    return (out.where(F.col("_kind") == 0)
            .select("machineID", "datetime", "component", "last_service",
                    hours_between("last_service", "datetime").alias("hours_since_service")))


def service_effect(maint: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """Per service event at t: count and mean of non-NULL vibration in [t - 24h, t) and
    (t, t + 24h] of the same machine."""
    se = normalized_events(maint, "comp")
    r = (readings.where(F.col("vibration").isNotNull())
         .select("machineID", F.col("datetime").alias("rtime"), "vibration"))
    pairs = events_in_range(se, r, hours, hours, event_time="rtime")
    span = F.expr(f"INTERVAL {hours} HOURS")
    before = (F.col("rtime") >= F.col("datetime") - span) & (F.col("rtime") < F.col("datetime"))
    after = (F.col("rtime") > F.col("datetime")) & (F.col("rtime") <= F.col("datetime") + span)
    agg = pairs.groupBy("machineID", "datetime", "component").agg(
        F.count(F.when(before, 1)).alias("n_before"),
        F.avg(F.when(before, F.col("vibration"))).alias("mean_before"),
        F.count(F.when(after, 1)).alias("n_after"),
        F.avg(F.when(after, F.col("vibration"))).alias("mean_after"))
    return (se.join(agg, ["machineID", "datetime", "component"], "left")
            .select("machineID", "datetime", "component",
                    F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"), "mean_before",
                    F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"), "mean_after"))


def pre_failure_profile(failures: DataFrame, readings: DataFrame, hours: int = 48) -> DataFrame:
    """Mean sensor values k = 0..hours-1 hours before failure events, per failed component."""
    fe = normalized_events(failures, "failure")
    at = fe.select("machineID", "component",
                   F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hours_before"),
                   F.col("datetime").alias("ftime"))
    at = at.withColumn("datetime", F.col("ftime") - F.make_dt_interval(hours=F.col("hours_before")))
    j = at.hint("merge").join(readings, ["machineID", "datetime"])
    return j.groupBy("component", "hours_before").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(s).alias(s) for s in ("volt", "rotate", "pressure", "vibration")])


def service_intervals(events: DataFrame) -> DataFrame:
    """Per component: number, range, mean and exact quantiles (interpolated between neighbours) of the
    hours between consecutive events of the same machine and component.

    Quantiles come from counts of equal intervals, which combine before the shuffle."""
    own = Window.partitionBy("machineID", "component").orderBy("datetime")
    hours = hours_between(F.lag("datetime").over(own), F.col("datetime"))
    gaps = events.select("component", hours.alias("h")).where("h IS NOT NULL")
    quantiles = [F.percentile("h", q / 100).alias(f"p{q}_hours") for q in (10, 25, 50, 75, 90)]
    return gaps.groupBy("component").agg(F.count("*").alias("n_intervals"), F.min("h").alias("min_hours"),
                                         F.avg("h").alias("mean_hours"), F.max("h").alias("max_hours"), *quantiles)


def survival(maint: DataFrame, failures: DataFrame, readings: DataFrame) -> DataFrame:
    """Per component and age in hours at which a life failed: lives that reached this age, those
    that failed at it, and the share that survives it (Kaplan-Meier).

    A life runs from a service to the next service or failure of the machine's component. It failed
    if that is a failure, else it was only seen up to there, or up to the machine's last reading.
    """
    service, failure = (normalized_events(log, code).withColumns(
        {"service": F.lit(1 - failed), "failed": F.lit(failed)})
        for log, code, failed in ((maint, "comp", 0), (failures, "failure", 1)))
    times = service.unionByName(failure).groupBy("machineID", "component", "datetime").agg(
        F.max("service").alias("service"), F.max("failed").alias("failed"))
    own = Window.partitionBy("machineID", "component").orderBy("datetime")
    lives = times.select("machineID", "component", "datetime", "service", F.lead("datetime").over(own).alias("ended"),
                         F.coalesce(F.lead("failed").over(own), F.lit(0)).alias("failed")).where("service = 1")
    seen = readings.groupBy("machineID").agg(F.max("datetime").alias("seen"))
    lives = lives.join(seen, "machineID", "left").where("ended IS NOT NULL OR seen > datetime")
    age = F.floor(micros_between("datetime", F.coalesce("ended", "seen")) / MICROS_PER_HOUR)
    ages = lives.groupBy("component", age.alias("age_hours")).agg(
        F.count("*").alias("lives"), F.sum("failed").alias("n_failed"))
    at_least = Window.partitionBy("component").orderBy(F.desc("age_hours"))
    ages = ages.withColumn("n_at_risk", F.sum("lives").over(at_least)).where("n_failed > 0")
    up_to = Window.partitionBy("component").orderBy("age_hours")
    return ages.select("component", "age_hours", "n_at_risk", "n_failed",
                       F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(up_to).alias("survival"))


def precursor_errors(failures: DataFrame, errors: DataFrame, readings: DataFrame,
                     window_hours: int = 48) -> DataFrame:
    """Per component and error code: the share of failures with such an error in the hours before,
    where it exceeds the share of all machine-hours with one before them, and their ratio.

    Each error is put to the few hours that it precedes, so no machine's errors meet all its hours.
    """
    fe = normalized_events(failures, "failure")
    ee = normalized_events(errors, "errorID").select(
        "machineID", F.col("datetime").alias("etime"), F.col("component").alias("error_code"))
    span = F.expr(f"INTERVAL {window_hours} HOURS")
    before = (F.col("etime") >= F.col("datetime") - span) & (F.col("etime") < F.col("datetime"))
    preceded = (events_in_range(fe, ee, window_hours, 0, event_time="etime").where(before)
                .select("machineID", "datetime", "component", "error_code").distinct()
                .groupBy("component", "error_code").agg(F.count("*").alias("n_preceded")))

    hours = readings.select("machineID", truncate_hour("datetime").alias("hour")).distinct()
    first = truncate_hour("etime") + F.expr("INTERVAL 1 HOUR")
    after = ee.select("machineID", "error_code", F.explode(F.sequence(
        first, truncate_hour(F.col("etime") + span), F.expr("INTERVAL 1 HOUR"))).alias("hour")).distinct()
    usual = after.join(hours, ["machineID", "hour"], "left_semi").groupBy("error_code").agg(F.count("*").alias("n_hours"))
    share = F.col("n_preceded") / F.col("n_failures")
    usual_share = F.coalesce(F.col("n_hours") / hours.agg(F.count("*")).scalar(), F.lit(0.0))
    out = (preceded.join(fe.groupBy("component").agg(F.count("*").alias("n_failures")), "component")
           .join(usual, "error_code", "left")
           .select("component", "error_code", "n_failures", "n_preceded", share.alias("share"),
                   usual_share.alias("baseline_share")).where("share > baseline_share"))
    return out.withColumn("lift", F.expr("share / nullif(baseline_share, 0)"))
