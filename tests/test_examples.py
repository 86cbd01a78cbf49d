"""Worked examples with hand-computed results, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleet_signals.operators import evaluation as ev
from fleet_signals.operators import features as ft
from fleet_signals.operators import quality
from fleet_signals.operators.events import events_in_range
from fleet_signals.operators import sequences as sq
from fleet_signals.operators.ordering import HALO
from fleet_signals.sources.tables import (
    ERRORS_SCHEMA, FAILURES_SCHEMA, MAINT_SCHEMA, TELEMETRY_SCHEMA)

T0 = dt.datetime(2023, 3, 1)


def hour(h):
    return T0 + dt.timedelta(hours=h)


def telemetry(spark, rows):
    """rows: (machine, hour offset, vibration, ingest_seq); other sensors constant."""
    return spark.createDataFrame(
        [(hour(t), m, 1.0, 2.0, 3.0, v, s) for m, t, v, s in rows], TELEMETRY_SCHEMA)


def events(spark, schema, code, rows):
    return spark.createDataFrame([(hour(t), m, code, s) for m, t, s in rows], schema)


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_features_and_label(spark, chunk_rows):
    vib = [10, 12, None, 16, 12, 20, 22, 24]
    rows = [(1, t, None if v is None else float(v), 10 + t) for t, v in enumerate(vib)]
    rows.append((1, 1, 99.0, 1))  # an earlier delivery of t = 1 that must lose
    tel = telemetry(spark, rows)
    maint = events(spark, MAINT_SCHEMA, "comp1", [(1, -5, 1), (1, 2, 2), (1, 2, 3), (1, 5.5, 4)])
    errors = events(spark, ERRORS_SCHEMA, "error1", [(1, 1, 1), (1, 1, 2), (1, 2, 3), (1, 6, 4)])
    fails = events(spark, FAILURES_SCHEMA, "comp2", [(1, 3, 1), (1, 7, 2)])
    df = ft.ordered_readings(ft.flagged_readings(tel, maint, errors, fails), 2, 3, chunk_rows)
    df = ft.add_filled_sensors(df, ["vibration"], suffix="_filled")
    df = ft.add_rolling_stats(df, ["vibration"], [3])
    df = ft.add_error_counts(df, [3])
    df = ft.add_lookahead(df, "vibration_filled", 2)
    df = ft.add_failure_label(df, 3)
    df = ft.add_last_service(df)
    df = ft.fill_stats(df, ["vibration_mean_3hrs", "vibration_std_3hrs"])
    got = df.orderBy("datetime").collect()
    assert [round(r["vibration_mean_3hrs"], 6) for r in got] == [10, 11, 11, 14, 14, 16, 18, 22]
    assert [round(r["vibration_std_3hrs"], 6) for r in got] == [
        0, 1.414214, 1.414214, 2.828427, 2.828427, 4, 5.291503, 2]
    assert [r["maint_delta"] // 3_600_000_000_000 for r in got] == [0, 0, 0, 1, 2, 3, 4, 5]
    assert [r["error_sum_3hrs"] for r in got] == [0, 1, 2, 2, 1, 0, 1, 1]
    assert [round(r["lstm_mean"], 6) for r in got] == [12, 14, 14, 16, 21, 23, 0, 0]
    assert [round(r["lstm_std"], 6) for r in got] == [
        0, 2.828427, 2.828427, 5.656854, 1.414214, 1.414214, 0, 0]
    assert [r["failure"] for r in got] == [1, 1, 1, 0, 1, 0, 0, 0]


def test_chunked_results_equal_whole_machine_results(spark, sf001):
    """Cutting machines into small chunks with halo rows changes no feature value."""
    from fleet_signals.params import Params
    from fleet_signals.plans.features import build_features
    from fleet_signals.sources.tables import Tables
    t = Tables(spark, sf001)
    args = (t.telemetry, t.maint, t.error_log, t.failures, t.machines)
    small = build_features(*args, params=Params(chunk_rows=7)).toPandas()
    whole = build_features(*args, params=Params(chunk_rows=10**9)).toPandas()
    keys = ["machineID", "datetime"]
    small = small.sort_values(keys).reset_index(drop=True)
    whole = whole.sort_values(keys).reset_index(drop=True)
    assert len(small) == len(whole)
    num = [c for c in whole.columns if c not in keys and c != "label_complete"]
    diff = (small[num] - whole[num]).abs().max().max()
    assert diff < 1e-6
    assert (small["label_complete"] == whole["label_complete"]).all()


def _series(spark, values, machine=1):
    return telemetry(spark, [(machine, i, float(v), i + 1) for i, v in enumerate(values)])


def test_sequences_split_and_scaling(spark):
    series = sq.positioned_series(sq.hourly_series(_series(spark, range(1, 11))))
    w = sq.sequence_windows(series, 3, 2, 1000).orderBy("hour").collect()
    assert len(w) == 5
    assert (list(w[0]["x"]), list(w[0]["y"])) == ([1, 2, 3], [4, 5])
    assert (list(w[-1]["x"]), list(w[-1]["y"])) == ([5, 6, 7], [8, 9])
    lead = sq.lead_target(series, 2, 1000).orderBy("hour").collect()
    assert [r["target"] for r in lead] == [3, 4, 5, 6, 7, 8, 9, 10, 10, 10]
    rows = sq.with_split(series)
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert sizes == {"train": 6, "val": 2, "test": 2}
    sc = sq.fit_scalers(rows).first()
    assert round(sc["mean"], 6) == 3.5 and round(sc["scale"], 6) == 1.707825
    scaled = {r["value"]: round(r["scaled"], 6)
              for r in sq.standardize(rows, sq.fit_scalers(rows)).collect()}
    assert scaled[1.0] == -1.46385 and scaled[10.0] == 3.80601


@pytest.mark.parametrize("n,expected", [(11, (6, 2, 3)), (8760, (5256, 1752, 1752))])
def test_split_sizes(spark, n, expected):
    series = sq.positioned_series(sq.hourly_series(_series(spark, range(n))))
    sizes = {r["split"]: r["count"] for r in sq.with_split(series).groupBy("split").count()
             .collect()}
    assert (sizes["train"], sizes["val"], sizes["test"]) == expected


def test_windows_never_cross_splits_and_chunks_agree(spark):
    series = sq.positioned_series(sq.hourly_series(_series(spark, range(200))))
    rows = sq.standardize(sq.with_split(series), sq.fit_scalers(sq.with_split(series)))
    a = sq.split_windows(rows, 4, 2, 5).select("split", "hour", "y").toPandas()
    b = sq.split_windows(rows, 4, 2, 10**6).select("split", "hour", "y").toPandas()
    assert len(a) == len(b) == (120 - 6) + (40 - 6) + (40 - 6)
    a = a.sort_values("hour").reset_index(drop=True)
    b = b.sort_values("hour").reset_index(drop=True)
    assert (a["split"] == b["split"]).all()
    assert all(list(x) == list(y) for x, y in zip(a["y"], b["y"]))


def test_hourly_resample(spark):
    tel = spark.createDataFrame([
        (T0 + dt.timedelta(minutes=10), 1, 0.0, 0.0, 0.0, 1.0, 1),
        (T0 + dt.timedelta(minutes=40), 1, 0.0, 0.0, 0.0, 3.0, 2),
        (T0 + dt.timedelta(minutes=40), 1, 0.0, 0.0, 0.0, 3.0, 5),   # a redelivered copy
        (T0 + dt.timedelta(minutes=65), 1, 0.0, 0.0, 0.0, 1.0, 3),
        (T0 + dt.timedelta(hours=2), 1, 0.0, 0.0, 0.0, float("nan"), 6),
        (T0 + dt.timedelta(hours=3), 1, 0.0, 0.0, 0.0, 5.0, 4),
    ], TELEMETRY_SCHEMA)
    got = {r["hour"]: r["value"] for r in sq.hourly_series(tel).collect()}
    assert got == {T0: 2.0, hour(1): 1.0, hour(3): 5.0}
    firsts = sq.first_of_each_value(tel).collect()
    assert sorted(r["ingest_seq"] for r in firsts) == [1, 2, 4, 6]


def test_metrics(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0)], "score DOUBLE, label INT"
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    assert ev.accuracy(scored).first()["accuracy_pct"] == 80.0
    roc = sorted((r["fpr"], r["tpr"]) for r in ev.roc_curve(scored).collect())
    assert [(round(a, 6), round(b, 6)) for a, b in roc] == [
        (0, 0), (0, 0.5), (0.333333, 1), (0.666667, 1), (1, 1)]
    auc = ev.auc(scored).first()
    assert auc["n_pos"] == 2 and auc["n_neg"] == 3
    assert abs(auc["auc"] - (3 + 2.5) / 6) < 1e-12
    f = spark.createDataFrame([(1, T0, [1.0, 2.0, 3.0, 4.0], [1.0, 2.0], [2.0, 4.0])],
                              "machineID LONG, hour TIMESTAMP_NTZ, forecast ARRAY<DOUBLE>, "
                              "f2 ARRAY<DOUBLE>, y ARRAY<DOUBLE>")
    s = ev.summarize_forecasts(f).first()
    assert s["lstm_mean"] == 2.5 and round(s["lstm_std"], 6) == 1.290994
    assert ev.forecast_mse(f, forecast="f2").first()["mse"] == 2.5


def test_roc_and_auc_agree_with_brute_force(spark):
    """Range-cut running sums equal pairwise counting on many tied and distinct scores."""
    import random
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1), rnd.choice(["a", "b", None]))
            for _ in range(600)]
    df = spark.createDataFrame(rows, "score DOUBLE, label INT, g STRING")
    got = {r["g"]: r["auc"] for r in ev.auc(df, group=["g"]).collect()}
    for g in ("a", "b", None):
        pos = [s for s, y, gg in rows if gg == g and y == 1]
        neg = [s for s, y, gg in rows if gg == g and y == 0]
        num = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(got[g] - num / (len(pos) * len(neg))) < 1e-9
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in ev.roc_curve(df).collect()}
    P = sum(y for _, y, _ in rows)
    N = len(rows) - P
    for th, (fpr, tpr) in pts.items():
        if th is None:
            assert (fpr, tpr) == (0.0, 0.0)
            continue
        assert abs(fpr - sum(1 for s, y, _ in rows if y == 0 and s >= th) / N) < 1e-12
        assert abs(tpr - sum(1 for s, y, _ in rows if y == 1 and s >= th) / P) < 1e-12


def test_density_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v DOUBLE")
    got = quality.density_histogram(df, "v", 2).orderBy("bin").collect()
    assert [r["n"] for r in got] == [2, 3]
    assert [round(r["density"], 6) for r in got] == [0.2, 0.3]
    const = spark.createDataFrame([(4.0,), (4.0,)], "v DOUBLE")
    got = quality.density_histogram(const, "v", 3).orderBy("bin").collect()
    assert (got[0]["lo"], got[-1]["hi"], sum(r["n"] for r in got)) == (3.5, 4.5, 2)


def test_null_runs_and_gaps(spark):
    vib = [1.0, None, None, 2.0, None, 3.0]
    tel = telemetry(spark, [(1, t, v, t + 1) for t, v in enumerate(vib)]
                    + [(1, 10, 4.0, 20), (1, 11, None, 21)])
    for chunk in (1, 1000):
        runs = quality.sensor_null_runs(tel, chunk).where(F.col("sensor") == "vibration")
        got = sorted((r["run_start"], r["n_readings"]) for r in runs.collect())
        assert got == [(hour(1), 2), (hour(4), 1), (hour(11), 1)]
        gaps = quality.telemetry_gaps(tel, chunk).collect()
        assert [(g["gap_start"], g["gap_end"], g["missing_hours"]) for g in gaps] == [
            (hour(6), hour(9), 4)]


def test_halo_rows_never_leak(spark):
    tel = telemetry(spark, [(1, t, float(t), t + 1) for t in range(20)])
    df = ft.ordered_readings(ft.flagged_readings(tel), 3, 2, 4)
    assert df.where(~F.col(HALO)).count() == 20
    assert df.where(F.col(HALO)).count() > 0


def test_csv_files_skip_long_lines_and_pad_short_ones(spark, tmp_path):
    from fleet_signals.sources.csv_files import read_csv_table
    path = tmp_path / "machines.csv"
    path.write_text("machineID,model,age\n1,model1,3\n4,model2\n6,7,8,9\n10,x,12\n"
                    "13,NA,15\n16,NaN,18\n")
    df = read_csv_table(spark, str(path), "machines")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "model1", 3), (4, "model2", None), (10, "x", 12), (13, None, 15),
                    (16, None, 18)]
    assert df.select("machineID").count() == 5
    tel = tmp_path / "telemetry.csv"
    tel.write_text("datetime,machineID,volt,rotate,pressure,vibration\n"
                   "2023-01-01 00:00:00,1,1.5,2,3,NaN\n1/1/2023 1:00:00 PM,1,x,2,3,4\n")
    got = sorted(tuple(r)[:6] for r in read_csv_table(spark, str(tel), "telemetry").collect())
    assert got == [(dt.datetime(2023, 1, 1), 1, 1.5, 2.0, 3.0, None),
                   (dt.datetime(2023, 1, 1, 13), 1, None, 2.0, 3.0, 4.0)]


def test_time_range_joins_neither_broadcast_nor_multiply_anchors_by_hours(spark):
    anchors = spark.createDataFrame([(1, hour(100.5))], "machineID LONG, datetime TIMESTAMP_NTZ")
    seen = spark.createDataFrame([(1, hour(h / 2)) for h in range(400)], "machineID LONG, at TIMESTAMP_NTZ")
    pairs = events_in_range(anchors, seen, 24, 24, event_time="at")
    plan = pairs._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    found = [r["at"] for r in pairs.collect()]
    assert len(found) == len(set(found)) <= 4 * 48
    assert {hour(h / 2) for h in range(153, 250)} <= set(found)
