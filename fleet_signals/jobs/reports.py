"""Fleet reports over the event logs and telemetry: failure statistics, service history,
data quality, label balance and training-log summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_signals.jobs._sql import CLEAN_READINGS_SQL, latest_events_sql, normalized_sql
from fleet_signals.operators import cleaning, events, quality
from fleet_signals.operators import features as ft
from fleet_signals.operators.ordering import HALO, repartitioned
from fleet_signals.params import SENSORS, Params
from fleet_signals.sources.tables import EVENT_LOGS, Tables

P = Params()


def failures_by_model_component(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct failure events and failing machines per machine model and component."""
    t = Tables(spark, folder)
    ev = events.with_model(events.normalized_events(t.failures, "failure"), t.machines)
    return ev.groupBy("model", "component").agg(
        F.count(F.lit(1)).alias("n_failures"), F.countDistinct("machineID").alias("n_machines"))


def mean_time_between_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and component: failures, first and last, mean hours between them."""
    ev = events.normalized_events(Tables(spark, folder).failures, "failure")
    return events.event_history(ev, "failure")


def component_service_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and component: services, first and last, mean hours between them."""
    ev = events.normalized_events(Tables(spark, folder).maint, "comp")
    return events.event_history(ev, "service")


def service_interval_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution over the fleet of the hours between services of the same component."""
    return events.service_intervals(events.normalized_events(Tables(spark, folder).maint, "comp"))


def errors_before_failures(spark: SparkSession, folder: str, window_hours: int = 48) -> DataFrame:
    """Per failure event: error events and distinct codes in the window before it."""
    t = Tables(spark, folder)
    return events.errors_before_failures(t.failures, t.error_log, window_hours)


def service_age_at_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Per failure event: hours since the same component was last serviced."""
    t = Tables(spark, folder)
    return events.service_age_at_failure(t.failures, t.maint)


def service_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per service event: vibration count and mean in the day before and the day after."""
    t = Tables(spark, folder)
    vibration = t.telemetry.select("machineID", "datetime", "vibration", "ingest_seq")
    return events.service_effect(t.maint, cleaning.clean_telemetry(vibration))


def component_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per component: the share still running so many hours after a service."""
    t = Tables(spark, folder)
    return events.survival(t.maint, t.failures, t.telemetry)


def failure_precursor_errors(spark: SparkSession, folder: str, window_hours: int = 48) -> DataFrame:
    """Error codes that precede a component's failures more often than they precede any hour."""
    t = Tables(spark, folder)
    return events.precursor_errors(t.failures, t.error_log, t.telemetry, window_hours)


def pre_failure_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sensors 0..47 hours before failure events, per failed component."""
    t = Tables(spark, folder)
    return events.pre_failure_profile(t.failures, cleaning.clean_telemetry(t.telemetry))


def error_code_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct error events and machines per calendar month and normalized code."""
    ev = events.normalized_events(Tables(spark, folder).error_log, "errorID", keep_null=True)
    return (ev.withColumn("month", F.trunc(F.to_date("datetime"), "month"))
            .groupBy("month", F.col("component").alias("code"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("machineID").alias("n_machines")))


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with no clean reading at exactly their machine and time."""
    t = Tables(spark, folder)
    keys = repartitioned(t.telemetry.select("machineID", "datetime"), "machineID", "datetime")
    logs = [cleaning.clean_events(getattr(t, table)).select(
        F.lit(kind).alias("kind"), "machineID", "datetime", F.col(code).alias("code"))
        for kind, table, code in EVENT_LOGS]
    return reduce(DataFrame.unionByName, logs).join(keys, ["machineID", "datetime"], "left_anti").select(
        "kind", "machineID", "datetime", "code")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Working versus failed readings on raw rows, as one small metrics table."""
    t = Tables(spark, folder)
    r = t.telemetry.agg(F.count(F.lit(1)).alias("r"))
    f = t.failures.agg(F.count(F.lit(1)).alias("f"))
    both = r.join(f)
    return both.select(F.explode(F.array(
        F.struct(F.lit("failed").alias("state"), F.col("f").alias("n")),
        F.struct(F.lit("working").alias("state"), (F.col("r") - F.col("f")).alias("n")))
    ).alias("s")).select("s.state", "s.n")


def annotate_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading with each failure code recorded at exactly its machine and time
    ('0' when none); repeated rows multiply."""
    t = Tables(spark, folder)
    f = t.failures.select("machineID", "datetime", F.col("failure").alias("_code"),
                          F.lit(True).alias("_hit"))
    return (t.telemetry.join(f, ["machineID", "datetime"], "left")
            .select("datetime", "machineID", *SENSORS, "ingest_seq",
                    F.when(F.col("_hit"), F.col("_code")).otherwise(F.lit("0")).alias("failure")))


def telemetry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: raw rows, deliveries, redeliveries, conflicts, off-hour and missing values."""
    t = Tables(spark, folder)
    return quality.quality_report(t.telemetry, t.machines)


def telemetry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing hours between consecutive reading hours of each machine."""
    return quality.telemetry_gaps(Tables(spark, folder).telemetry, P.chunk_rows)


def sensor_null_runs(spark: SparkSession, folder: str, min_len: int = 1) -> DataFrame:
    """Runs of consecutive clean readings with a sensor missing, at least ``min_len`` long."""
    readings = ft.flagged_readings(Tables(spark, folder).telemetry)
    return quality.sensor_null_runs(readings, P.chunk_rows, min_len)


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine, day and sensor: count, mean, min, max and sample deviation."""
    return quality.daily_summary(cleaning.clean_telemetry(Tables(spark, folder).telemetry))


def vibration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than three deviations from the mean of the 32 readings before them."""
    readings = ft.flagged_readings(Tables(spark, folder).telemetry)
    return quality.vibration_anomalies(readings, P.chunk_rows)


def latest_machine_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: latest reading time and last known value of each sensor."""
    return quality.latest_state(cleaning.clean_telemetry(Tables(spark, folder).telemetry))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: deliveries, late deliveries and the largest lateness in hours."""
    return quality.late_arrivals(Tables(spark, folder).telemetry)


def orphan_machine_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Machines reporting without attributes and listed machines never reporting."""
    t = Tables(spark, folder)
    return quality.orphan_keys(t.telemetry, t.machines)


def density_histogram(spark: SparkSession, folder: str, column: str = "vibration",
                      bins: int = 30) -> DataFrame:
    """Equal-width density histogram of a sensor over the clean readings."""
    readings = cleaning.clean_telemetry(Tables(spark, folder).telemetry)
    return quality.density_histogram(readings, column, bins)


def sensor_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000
                              ) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per model and sensor (rank error about
    1/accuracy of the group size), computed with mergeable sketches per partition."""
    t = Tables(spark, folder)
    readings = events.with_model(cleaning.clean_telemetry(t.telemetry), t.machines)
    long = quality.unpivot_sensors(readings, ["model"]).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return (long.groupBy("model", "sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("model", "sensor", "n", F.col("_q")[0].alias("p01"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")))


def label_horizon_sweep(spark: SparkSession, folder: str, horizons=(8, 24, 64, 72)
                        ) -> DataFrame:
    """Complete and positive labels for several horizons, from one ordered pass."""
    t = Tables(spark, folder)
    df = ft.ordered_readings(ft.flagged_readings(t.telemetry, failures=t.failures, sensors=()), 0,
                             max(horizons), P.chunk_rows)
    df = df.withColumn("_fail_total", ft.running_count("is_failure"))
    ahead = [(ft.failures_ahead(h) > 0).cast("int").alias(f"_a{h}") for h in horizons]
    df = df.select(HALO, "pos", "n", *ahead).where(~F.col(HALO))
    cols = []
    for h in horizons:
        complete = F.col("pos") <= F.col("n") - h
        cols.append(F.struct(F.lit(h).alias("horizon"), complete.alias("complete"),
                             (complete & (F.col(f"_a{h}") == 1)).alias("positive")))
    long = df.select(F.explode(F.array(*cols)).alias("_l"))
    g = long.groupBy(F.col("_l.horizon").alias("horizon")).agg(
        F.count(F.when(F.col("_l.complete"), 1)).alias("n_complete"),
        F.count(F.when(F.col("_l.positive"), 1)).alias("n_positive"))
    return g.withColumn("positive_share", F.when(F.col("n_complete") > 0,
                                                 F.col("n_positive") / F.col("n_complete")))


def label_balance_by_machine(spark: SparkSession, folder: str, horizon: int = 64) -> DataFrame:
    """Per machine: readings, complete labels, positive labels and failure readings."""
    t = Tables(spark, folder)
    df = ft.ordered_readings(ft.flagged_readings(t.telemetry, failures=t.failures, sensors=()), 0, horizon,
                             P.chunk_rows)
    df = ft.add_failure_label(df, horizon).where(~F.col(HALO))
    return df.groupBy("machineID").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("label_complete"), 1)).alias("n_complete"),
        F.count(F.when(F.col("failure") == 1, 1)).alias("n_positive"),
        F.sum("is_failure").cast("long").alias("n_failures"))


def training_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-log summary per run, split and epoch. Steps logged again after a resumed run count
    once: the latest logged row wins, the smallest loss breaking ties."""
    log = Tables(spark, folder).loss_log
    w = Window.partitionBy("run_id", "split", "step").orderBy(F.desc("logged_at"), F.asc("loss"))
    kept = log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    finite = F.when(~F.isnan("loss") & (F.abs("loss") != float("inf")), F.col("loss"))
    return kept.groupBy("run_id", "split", "epoch").agg(
        F.min("machineID").alias("machineID"), F.count(F.lit(1)).alias("n_points"),
        F.avg(finite).alias("mean_loss"), F.min(finite).alias("min_loss"),
        F.max("step").alias("last_step"))


def loss_curves_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and epoch: smallest, median and largest mean loss of the training runs, and how many runs
    were at their best in that epoch (the earliest on ties)."""
    runs = training_history_summary(spark, folder).where("mean_loss IS NOT NULL")
    best = F.min(F.struct("mean_loss", "epoch")).over(Window.partitionBy("run_id", "split"))
    return runs.withColumn("best", best["epoch"] == F.col("epoch")).groupBy("split", "epoch").agg(
        F.count("*").alias("n_runs"), F.min("mean_loss").alias("min_loss"), F.median("mean_loss").alias("median_loss"),
        F.max("mean_loss").alias("max_loss"), F.count_if("best").alias("n_best"))


# --- the same results in SQL --------------------------------------------------------------

def _norm_events(table: str, code: str, keep_null: bool = False) -> str:
    where = "" if keep_null else f" WHERE {normalized_sql(code)} IS NOT NULL"
    return (f"SELECT DISTINCT machineID, datetime, {normalized_sql(code)} AS component "
            f"FROM {table}{where}")


_MODELS = "SELECT machineID, min(model) AS model FROM machines GROUP BY machineID"

FAILURES_BY_MODEL_COMPONENT_SQL = f"""
SELECT m.model, e.component, count(*) AS n_failures, count(DISTINCT e.machineID) AS n_machines
FROM ({_norm_events('failures', 'failure')}) e LEFT JOIN ({_MODELS}) m USING (machineID)
GROUP BY m.model, e.component
"""


def _history_sql(table: str, code: str, p: str) -> str:
    return f"""
SELECT machineID, component, count(*) AS n_{p}s, min(datetime) AS first_{p},
       max(datetime) AS last_{p},
       CASE WHEN count(*) > 1 THEN (epoch_us(max(datetime)) - epoch_us(min(datetime)))
            / 3600000000.0 / (count(*) - 1) END AS mean_hours_between
FROM ({_norm_events(table, code)}) e GROUP BY machineID, component
"""


MEAN_TIME_BETWEEN_FAILURES_SQL = _history_sql("failures", "failure", "failure")
COMPONENT_SERVICE_HISTORY_SQL = _history_sql("maint", "comp", "service")

SERVICE_INTERVAL_BY_COMPONENT_SQL = f"""
SELECT component, count(*) AS n_intervals, min(h) AS min_hours, avg(h) AS mean_hours, max(h) AS max_hours,
       {', '.join(f'quantile_cont(h, {q / 100}) AS p{q}_hours' for q in (10, 25, 50, 75, 90))}
FROM (SELECT component, epoch(datetime - lag(datetime) OVER (PARTITION BY machineID, component ORDER BY datetime)) / 3600 AS h
      FROM ({_norm_events('maint', 'comp')}) e) i
WHERE h IS NOT NULL GROUP BY component
"""

ERRORS_BEFORE_FAILURES_SQL = f"""
SELECT f.machineID, f.datetime, f.component,
       count(e.machineID) AS n_errors, count(DISTINCT e.component) AS n_codes
FROM ({_norm_events('failures', 'failure')}) f
LEFT JOIN ({_norm_events('error_log', 'errorID', True)}) e
  ON e.machineID = f.machineID AND e.datetime >= f.datetime - INTERVAL 48 HOUR
 AND e.datetime < f.datetime
GROUP BY f.machineID, f.datetime, f.component
"""

SERVICE_AGE_AT_FAILURE_SQL = f"""
SELECT f.machineID, f.datetime, f.component, max(s.datetime) AS last_service,
       (epoch_us(f.datetime) - epoch_us(max(s.datetime))) / 3600000000.0 AS hours_since_service
FROM ({_norm_events('failures', 'failure')}) f
LEFT JOIN ({_norm_events('maint', 'comp')}) s
  ON s.machineID = f.machineID AND s.component = f.component AND s.datetime < f.datetime
GROUP BY f.machineID, f.datetime, f.component
"""

SERVICE_EFFECT_SQL = f"""
WITH s AS ({_norm_events('maint', 'comp')}),
c AS (SELECT machineID, datetime, vibration FROM ({CLEAN_READINGS_SQL}) r
      WHERE vibration IS NOT NULL)
SELECT s.machineID, s.datetime, s.component,
       count(CASE WHEN c.datetime < s.datetime THEN 1 END) AS n_before,
       avg(CASE WHEN c.datetime < s.datetime THEN c.vibration END) AS mean_before,
       count(CASE WHEN c.datetime > s.datetime THEN 1 END) AS n_after,
       avg(CASE WHEN c.datetime > s.datetime THEN c.vibration END) AS mean_after
FROM s LEFT JOIN c ON c.machineID = s.machineID
  AND c.datetime >= s.datetime - INTERVAL 24 HOUR AND c.datetime <= s.datetime + INTERVAL 24 HOUR
  AND c.datetime <> s.datetime
GROUP BY s.machineID, s.datetime, s.component
"""

PRE_FAILURE_SENSOR_PROFILE_SQL = f"""
WITH f AS ({_norm_events('failures', 'failure')}),
k AS (SELECT range AS hours_before FROM range(48)),
c AS ({CLEAN_READINGS_SQL})
SELECT f.component, CAST(k.hours_before AS INTEGER) AS hours_before, count(*) AS n,
       avg(c.volt) AS volt, avg(c.rotate) AS rotate, avg(c.pressure) AS pressure,
       avg(c.vibration) AS vibration
FROM f, k, c
WHERE c.machineID = f.machineID AND c.datetime = f.datetime - k.hours_before * INTERVAL 1 HOUR
GROUP BY f.component, k.hours_before
"""

ERROR_CODE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, component AS code,
       count(*) AS n_events, count(DISTINCT machineID) AS n_machines
FROM ({_norm_events('error_log', 'errorID', True)}) e
GROUP BY 1, 2
"""

UNMATCHED_EVENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, e.machineID, e.datetime, e.{code} AS code
FROM ({latest_events_sql(table)}) e
WHERE NOT EXISTS (SELECT 1 FROM telemetry t WHERE t.machineID = e.machineID
                  AND t.datetime = e.datetime)"""
    for kind, table, code in EVENT_LOGS)

CLASS_BALANCE_SQL = """
SELECT 'failed' AS state, (SELECT count(*) FROM failures) AS n
UNION ALL
SELECT 'working', (SELECT count(*) FROM telemetry) - (SELECT count(*) FROM failures)
"""

ANNOTATE_FAILURES_SQL = """
SELECT t.datetime, t.machineID, t.volt, t.rotate, t.pressure, t.vibration, t.ingest_seq,
       CASE WHEN f.machineID IS NULL THEN '0' ELSE f.failure END AS failure
FROM telemetry t LEFT JOIN failures f ON t.machineID = f.machineID AND t.datetime = f.datetime
"""

TELEMETRY_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT machineID, ingest_seq, count(*) AS copies, min(datetime) AS datetime,
                  max({' + '.join(f"CASE WHEN {s} IS NULL OR isnan({s}) THEN 1 ELSE 0 END"
                                  for s in SENSORS)}) AS missing
           FROM telemetry GROUP BY machineID, ingest_seq),
k AS (SELECT machineID, datetime, count(*) AS versions FROM d GROUP BY machineID, datetime)
SELECT d.machineID, sum(copies) AS n_rows, count(*) AS n_deliveries,
       sum(copies) - count(*) AS n_redelivered,
       (SELECT count(*) FROM k WHERE k.machineID = d.machineID AND versions >= 2) AS n_conflicts,
       sum(CASE WHEN datetime <> date_trunc('hour', datetime) THEN 1 ELSE 0 END) AS n_off_hour,
       sum(missing) AS n_missing,
       d.machineID IN (SELECT machineID FROM machines) AS in_machines
FROM d GROUP BY d.machineID
"""

TELEMETRY_GAPS_SQL = """
WITH h AS (SELECT DISTINCT machineID, date_trunc('hour', datetime) AS hour FROM telemetry),
p AS (SELECT machineID, hour, lag(hour) OVER (PARTITION BY machineID ORDER BY hour) AS prev
      FROM h)
SELECT machineID, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(hour) - epoch_us(prev)) / 3600000000 AS BIGINT) - 1 AS missing_hours
FROM p WHERE prev IS NOT NULL AND hour - prev > INTERVAL 1 HOUR
"""

SENSOR_NULL_RUNS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
u AS (UNPIVOT (SELECT machineID, datetime, {', '.join(
    f"CASE WHEN {s} IS NULL THEN 1 ELSE 0 END AS {s}" for s in SENSORS)} FROM c)
      ON {', '.join(SENSORS)} INTO NAME sensor VALUE is_null),
g AS (SELECT *, row_number() OVER (PARTITION BY machineID, sensor ORDER BY datetime)
              - row_number() OVER (PARTITION BY machineID, sensor, is_null ORDER BY datetime) AS grp
      FROM u)
SELECT machineID, sensor, min(datetime) AS run_start, max(datetime) AS run_end,
       count(*) AS n_readings
FROM g WHERE is_null = 1 GROUP BY machineID, sensor, grp
"""

DAILY_SENSOR_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
u AS (UNPIVOT (SELECT machineID, CAST(datetime AS DATE) AS day, {', '.join(SENSORS)} FROM c)
      ON {', '.join(SENSORS)} INTO NAME sensor VALUE value)
SELECT machineID, day, sensor, count(*) AS n, avg(value) AS mean, min(value) AS min,
       max(value) AS max, stddev_samp(value) AS std
FROM u WHERE value IS NOT NULL GROUP BY machineID, day, sensor
"""

VIBRATION_ANOMALIES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
r AS (SELECT machineID, datetime, vibration,
             count(vibration) OVER w AS n_, avg(vibration) OVER w AS ref_mean,
             stddev_samp(vibration) OVER w AS ref_std
      FROM c WINDOW w AS (PARTITION BY machineID ORDER BY datetime
                          ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING))
SELECT machineID, datetime, vibration, ref_mean, ref_std FROM r
WHERE vibration IS NOT NULL AND n_ >= 8 AND ref_std > 0
  AND abs(vibration - ref_mean) > 3 * ref_std
"""

LATEST_MACHINE_STATE_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL})
SELECT machineID, max(datetime) AS last_datetime,
       {', '.join(f"arg_max({s}, datetime) FILTER (WHERE {s} IS NOT NULL) AS {s}" for s in SENSORS)}
FROM c GROUP BY machineID
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT machineID, ingest_seq, datetime FROM telemetry),
l AS (SELECT machineID,
             greatest(coalesce((epoch_us(max(datetime) OVER (PARTITION BY machineID
                 ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                 - epoch_us(datetime)) / 3600000000.0, 0), 0) AS late
      FROM d)
SELECT machineID, count(*) AS n_deliveries, count(CASE WHEN late > 1 THEN 1 END) AS n_late,
       max(late) AS max_lateness_hours
FROM l GROUP BY machineID
"""

ORPHAN_MACHINE_KEYS_SQL = """
SELECT machineID, 'no_attributes' AS kind, count(*) AS n_rows FROM telemetry
WHERE machineID NOT IN (SELECT machineID FROM machines) GROUP BY machineID
UNION ALL
SELECT machineID, 'no_readings', count(*) FROM machines
WHERE machineID NOT IN (SELECT DISTINCT machineID FROM telemetry) GROUP BY machineID
"""

DENSITY_HISTOGRAM_SQL = f"""
WITH c AS (SELECT vibration AS v FROM ({CLEAN_READINGS_SQL}) r WHERE vibration IS NOT NULL),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             count(*) AS total FROM c),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin
      FROM c, s),
k AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
e AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT e.bin, s.lo + (e.bin - 1) * (s.hi - s.lo) / 30 AS lo, s.lo + e.bin * (s.hi - s.lo) / 30 AS hi,
       coalesce(k.n, 0) AS n, coalesce(k.n, 0) / (s.total * (s.hi - s.lo) / 30) AS density
FROM e CROSS JOIN s LEFT JOIN k USING (bin)
"""

_LABELS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
x AS (SELECT DISTINCT machineID, datetime FROM failures),
f AS (SELECT c.machineID, c.datetime, CASE WHEN x.machineID IS NULL THEN 0 ELSE 1 END AS flag
      FROM c LEFT JOIN x ON c.machineID = x.machineID AND c.datetime = x.datetime)
SELECT machineID, datetime, flag,
       count(*) OVER (PARTITION BY machineID ORDER BY datetime
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rest,
       {{ahead}}
FROM f
"""

LABEL_HORIZON_SWEEP_SQL = "WITH l AS (" + _LABELS_SQL.format(ahead=", ".join(
    f"max(flag) OVER (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN 1 FOLLOWING AND "
    f"{h} FOLLOWING) AS a{h}" for h in (8, 24, 64, 72))) + ") " + " UNION ALL ".join(
    f"""SELECT {h} AS horizon, count(CASE WHEN rest >= {h} THEN 1 END) AS n_complete,
       count(CASE WHEN rest >= {h} AND a{h} = 1 THEN 1 END) AS n_positive,
       count(CASE WHEN rest >= {h} AND a{h} = 1 THEN 1 END) /
         nullif(count(CASE WHEN rest >= {h} THEN 1 END), 0) AS positive_share FROM l"""
    for h in (8, 24, 64, 72))

LABEL_BALANCE_BY_MACHINE_SQL = "WITH l AS (" + _LABELS_SQL.format(
    ahead="max(flag) OVER (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN 1 FOLLOWING "
          "AND 64 FOLLOWING) AS a") + """)
SELECT machineID, count(*) AS n_readings, count(CASE WHEN rest >= 64 THEN 1 END) AS n_complete,
       count(CASE WHEN rest >= 64 AND a = 1 THEN 1 END) AS n_positive, sum(flag) AS n_failures
FROM l GROUP BY machineID
"""

TRAINING_HISTORY_SUMMARY_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, split, step
                                  ORDER BY logged_at DESC, loss ASC) AS rn FROM loss_log) t
           WHERE rn = 1)
SELECT run_id, split, epoch, min(machineID) AS machineID, count(*) AS n_points,
       avg(CASE WHEN isfinite(loss) THEN loss END) AS mean_loss,
       min(CASE WHEN isfinite(loss) THEN loss END) AS min_loss, max(step) AS last_step
FROM k GROUP BY run_id, split, epoch
"""

COMPONENT_SURVIVAL_SQL = f"""
WITH e AS (
  SELECT machineID, component, datetime, max(service) AS service, max(failed) AS failed
  FROM (SELECT machineID, datetime, {normalized_sql('comp')} AS component, 1 AS service, 0 AS failed FROM maint
        UNION ALL
        SELECT machineID, datetime, {normalized_sql('failure')}, 0, 1 FROM failures) u
  WHERE component IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(datetime) OVER w AS ended, lead(failed) OVER w AS broke
      FROM e WINDOW w AS (PARTITION BY machineID, component ORDER BY datetime)),
t AS (SELECT machineID, max(datetime) AS seen FROM telemetry GROUP BY machineID),
l AS (SELECT component, coalesce(broke, 0) AS broke,
             (epoch_us(coalesce(ended, seen)) - epoch_us(datetime)) // 3600000000 AS age_hours
      FROM n LEFT JOIN t USING (machineID)
      WHERE service = 1 AND (ended IS NOT NULL OR seen > datetime)),
a AS (SELECT component, age_hours, count(*) AS lives, sum(broke) AS n_failed FROM l GROUP BY ALL),
r AS (SELECT *, sum(lives) OVER (PARTITION BY component ORDER BY age_hours DESC) AS n_at_risk FROM a)
SELECT component, age_hours, n_at_risk, n_failed,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY component ORDER BY age_hours) AS survival
FROM r WHERE n_failed > 0
"""

FAILURE_PRECURSOR_ERRORS_SQL = f"""
WITH f AS (SELECT DISTINCT machineID, datetime, {normalized_sql('failure')} AS component
           FROM failures WHERE failure IS NOT NULL),
e AS (SELECT DISTINCT machineID, datetime, {normalized_sql('errorID')} AS error_code
      FROM error_log WHERE errorID IS NOT NULL),
h AS (SELECT DISTINCT machineID, date_trunc('hour', datetime) AS hour FROM telemetry),
p AS (SELECT component, error_code, count(*) AS n_preceded
      FROM (SELECT DISTINCT f.*, e.error_code FROM f JOIN e ON e.machineID = f.machineID
            AND e.datetime >= f.datetime - INTERVAL 48 HOURS AND e.datetime < f.datetime) x GROUP BY ALL),
b AS (SELECT error_code, count(*) / (SELECT count(*) FROM h) AS baseline_share
      FROM (SELECT DISTINCT h.*, e.error_code FROM h JOIN e ON e.machineID = h.machineID
            AND e.datetime >= h.hour - INTERVAL 48 HOURS AND e.datetime < h.hour) y GROUP BY ALL),
s AS (SELECT component, error_code, n_failures, n_preceded, n_preceded / n_failures AS share,
             coalesce(baseline_share, 0) AS baseline_share
      FROM p JOIN (SELECT component, count(*) AS n_failures FROM f GROUP BY ALL) c USING (component)
      LEFT JOIN b USING (error_code))
SELECT *, share / nullif(baseline_share, 0) AS lift FROM s WHERE share > baseline_share
"""

LOSS_CURVES_ACROSS_RUNS_SQL = f"""
WITH r AS (SELECT * FROM ({TRAINING_HISTORY_SUMMARY_SQL}) t WHERE mean_loss IS NOT NULL),
b AS (SELECT run_id, split, min(epoch) AS epoch
      FROM r JOIN (SELECT run_id, split, min(mean_loss) AS mean_loss FROM r GROUP BY ALL) m USING (run_id, split, mean_loss)
      GROUP BY ALL)
SELECT r.split, r.epoch, count(*) AS n_runs, min(mean_loss) AS min_loss, median(mean_loss) AS median_loss,
       max(mean_loss) AS max_loss, count(b.run_id) AS n_best
FROM r LEFT JOIN b ON r.run_id = b.run_id AND r.split = b.split AND r.epoch = b.epoch
GROUP BY ALL
"""
