"""Model-quality metrics as distributed aggregations: accuracy, ROC curves, AUC, forecast
errors and forecast summaries.

ROC and AUC need, for every distinct score, the class counts at or above it. Instead of one
global window over all scores (a single task), scores are cut into ranges at approximate
quantiles; running sums are taken inside each range and the totals of higher ranges, a table
of a few rows per group, are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """n_rows, n_correct, accuracy and accuracy_pct (percent, rounded half up to 2 places)."""
    g = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(prediction) == F.col(label), 1)).alias("n_correct"))
    acc = F.col("n_correct") / F.col("n_rows")
    return g.select(*by, "n_rows", "n_correct", acc.alias("accuracy"),
                    F.round(acc * 100, 2).alias("accuracy_pct"))


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner"
                   ) -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match each other (a NULL group is a group)."""
    r = right.select(*[F.col(c).alias("_r_" + c) if c in cols else F.col(c)
                       for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in cols]
    return left.join(r, cond, how).drop(*["_r_" + c for c in cols])


def score_ranges(df: DataFrame, score: str, ranges: int) -> Column:
    """Index of each score's range among ``ranges`` approximate-quantile ranges. The cut
    points are one small metrics row."""
    qs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(score, qs, 1000).alias("q")).first()
    cuts = sorted(set(row["q"] or [])) if row is not None else []
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(score)))


def cumulative_from_top(counts: DataFrame, group: Sequence[str], score: str,
                        cols: Sequence[str], ranges: int = 64) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over rows of the same group with score >= this one.
    ``counts`` must hold one row per (group, score)."""
    group = list(group)
    counts = counts.withColumn("_rng", score_ranges(counts, score, ranges))
    w_in = (Window.partitionBy(*group, "_rng").orderBy(F.desc(score))
            .rowsBetween(Window.unboundedPreceding, 0))
    inner = counts.select("*", *[F.sum(c).over(w_in).alias("_in_" + c) for c in cols])
    totals = counts.groupBy(*group, "_rng").agg(*[F.sum(c).alias("_t_" + c) for c in cols])
    w_up = Window.partitionBy(*group).orderBy(F.desc("_rng")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_rng", *[
        F.coalesce(F.sum("_t_" + c).over(w_up), F.lit(0)).alias("_off_" + c) for c in cols])
    out = join_null_safe(inner, offsets, [*group, "_rng"])
    return out.select(*counts.columns, *[(F.col("_in_" + c) + F.col("_off_" + c)).alias("cum_" + c)
                                         for c in cols]).drop("_rng")


def class_counts(scored: DataFrame, score: str, label: str, group: Sequence[str] = ()
                 ) -> DataFrame:
    return scored.groupBy(*group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("neg"))


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _grouped(scored: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Grouping columns to use, with a constant one when there are none (no cross joins)."""
    if group:
        return scored, list(group), list(group)
    return scored.withColumn("_all", F.lit(0)), ["_all"], []


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
              group: Sequence[str] = ()) -> DataFrame:
    """(group..., threshold, fpr, tpr): one point per distinct score, rates of rows scoring at
    or above it, plus the origin with threshold NULL. Rates are NULL when a class is absent."""
    scored, group, keep = _grouped(scored, group)
    counts = class_counts(scored, score, label, group)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    cum = cumulative_from_top(counts, group, score, ["pos", "neg"])
    j = join_null_safe(cum, totals, group)
    points = j.select(*keep, F.col(score).cast("double").alias("threshold"),
                      _rate("cum_neg", "_N").alias("fpr"), _rate("cum_pos", "_P").alias("tpr"))
    origin = totals.select(*keep, F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def auc(scored: DataFrame, score: str = "score", label: str = "label",
        group: Sequence[str] = ()) -> DataFrame:
    """(group..., n_pos, n_neg, auc): probability that a random positive scores above a
    random negative, ties counting one half; NULL when a class is absent."""
    scored, group, keep = _grouped(scored, group)
    counts = class_counts(scored, score, label, group)
    cum = cumulative_from_top(counts, group, score, ["neg"])
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    j = join_null_safe(cum, totals, group)
    below = F.col("n_neg") - F.col("cum_neg")
    part = j.groupBy(*group).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_num"))
    out = join_null_safe(totals, part, group, "left")
    return out.select(*keep, "n_pos", "n_neg", F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def accuracy_with_total(scored: DataFrame, by: str, label: str) -> DataFrame:
    """n_rows, n_positive, n_correct, accuracy and auc for each ``by`` (never NULL in ``scored``) and,
    with ``by`` NULL, over all rows. ``scored`` has ``probability`` and ``prediction``."""
    counts = [F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(label) == 1, 1)).alias("n_positive"),
              F.count(F.when(F.col("prediction") == F.col(label), 1)).alias("n_correct")]
    everything = F.lit(None).cast(scored.schema[by].dataType).alias(by)
    rows = scored.groupBy(by).agg(*counts).union(scored.agg(*counts).select(everything, "*"))
    areas = auc(scored, "probability", label, [by]).select(by, "auc").union(
        auc(scored, "probability", label).select(everything, "auc"))
    return join_null_safe(rows, areas, [by], "left").select(
        by, "n_rows", "n_positive", "n_correct", _rate("n_correct", "n_rows").alias("accuracy"), "auc")


def squared_errors(forecast: str = "forecast", target: str = "y") -> Column:
    """Array of squared differences between forecast and target, step by step."""
    return F.zip_with(F.col(forecast), F.col(target), lambda a, b: (a - b) * (a - b))


def forecast_mse(windows: DataFrame, by: Sequence[str] = (), forecast: str = "forecast",
                 target: str = "y") -> DataFrame:
    """n_windows and mean squared error over all windows and steps, per group."""
    se = squared_errors(forecast, target)
    total = F.aggregate(se, F.lit(0.0), lambda acc, x: acc + x)
    return (windows.select(*by, total.alias("_s"), F.size(target).alias("_h"))
            .groupBy(*by).agg(F.count(F.lit(1)).alias("n_windows"),
                              (F.sum("_s") / F.sum("_h")).alias("mse")))


def forecast_mse_by_step(windows: DataFrame, forecast: str = "forecast", target: str = "y"
                         ) -> DataFrame:
    """Per step ahead (1-based): windows and mean squared error."""
    e = windows.select(F.posexplode(squared_errors(forecast, target)).alias("_i", "_e"))
    return e.groupBy((F.col("_i") + 1).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("_e").alias("mse"))


def array_mean(c: str) -> Column:
    return F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x) / F.size(c)


def array_std(c: str) -> Column:
    """Sample standard deviation of an array's values; 0 for a single value."""
    m = array_mean(c)
    ss = F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    return F.when(F.size(c) > 1, F.sqrt(ss / (F.size(c) - 1))).otherwise(F.lit(0.0))


def summarize_forecasts(forecasts: DataFrame, forecast: str = "forecast") -> DataFrame:
    """Each window's forecast reduced to ``lstm_mean`` and ``lstm_std``."""
    return forecasts.select("machineID", "hour", array_mean(forecast).alias("lstm_mean"),
                            array_std(forecast).alias("lstm_std"))


def attach_forecast(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace the rows' look-ahead features with the summaries of the window whose last input
    hour equals the row's time (inner join: rows without a window are dropped)."""
    s = summaries.select("machineID", F.col("hour").alias("datetime"), "lstm_mean", "lstm_std")
    return rows.drop("lstm_mean", "lstm_std").join(s, ["machineID", "datetime"])
