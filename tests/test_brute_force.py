"""Jobs whose result has no SQL statement, checked against direct pandas computations."""

import numpy as np
import pandas as pd

from fleet_signals.jobs import reports, sequences
from tests.compare import duck
from fleet_signals.jobs._sql import CLEAN_READINGS_SQL
from fleet_signals.jobs.sequences import HOURLY_SQL


def test_percentiles_are_within_rank_tolerance(spark, sf001):
    got = reports.sensor_percentiles_approx(spark, sf001).toPandas()
    clean = duck(sf001, CLEAN_READINGS_SQL)
    models = duck(sf001, "SELECT machineID, min(model) AS model FROM machines GROUP BY 1")
    data = clean.merge(models, on="machineID", how="left")
    for row in got.itertuples(index=False):
        part = data[(data["model"] == row.model) if row.model is not None
                    else data["model"].isna()][row.sensor].dropna().sort_values().values
        assert len(part) == row.n
        for q, v in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            lo, hi = np.searchsorted(part, v, "left"), np.searchsorted(part, v, "right")
            target = q * len(part)
            assert lo - 0.01 * len(part) - 1 <= target <= hi + 0.01 * len(part) + 1


def _windows(series: pd.DataFrame, col_x: str, l: int, h: int) -> dict:
    out = {}
    for m, g in series.sort_values(["machineID", "hour"]).groupby("machineID"):
        xs, ys, hours = g[col_x].values, g["value"].values, g["hour"].values
        for i in range(len(g) - l - h):
            out[(m, pd.Timestamp(hours[i + l - 1]))] = (xs[i:i + l], ys[i + l:i + l + h])
    return out


def test_sequence_and_scoring_windows(spark, sf001):
    hourly = duck(sf001, HOURLY_SQL)
    want = _windows(hourly, "value", 24, 8)
    got = sequences.sequence_windows(spark, sf001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        x, y = want[(r.machineID, pd.Timestamp(r.hour))]
        assert np.allclose(r.x, x) and np.allclose(r.y, y)
    scaled = sequences.standardize_readings(spark, sf001).toPandas().rename(
        columns={"vibration": "value"})
    want = _windows(scaled, "scaled", 24, 8)
    got = sequences.build_scoring_windows(spark, sf001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        x, y = want[(r.machineID, pd.Timestamp(r.hour))]
        assert np.allclose(r.x, x) and np.allclose(r.y, y)
