"""Model jobs: train, track, save and apply the failure classifier and the vibration
forecasters, score the fleet end to end and compare feature sets.

Models live under ``<checkpoint folder>/models/<tables key>``: the classifier as an MLlib
pipeline (its assembler keeps the feature order, which includes the model indicators), the
forecasters as a Parquet model table with weights, parameters and scaler.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_signals.jobs.cleaning import write_table
from fleet_signals.jobs.sequences import sequence_windows, training_sequences
from fleet_signals.operators import cleaning
from fleet_signals.operators import evaluation as ev
from fleet_signals.operators import features as ft
from fleet_signals.params import Params
from fleet_signals.plans import classifier as clf
from fleet_signals.plans import forecaster as fc
from fleet_signals.plans.features import build_features, feature_columns
from fleet_signals.plans.importance import shuffled_quality
from fleet_signals.session import checkpoint_dir, path_status
from fleet_signals.sources.tables import Tables

P = Params()
# Boosting rounds used by the jobs: the original 5,000 rounds at rate 0.01 are far beyond what
# these tables need; the round count is stored with the model.
ROUNDS = 20
#: Machines whose forecasters are trained and stored together.
MACHINES_AT_ONCE = 20_000


def model_home(spark: SparkSession, folder: str) -> str:
    """Folder of the models trained on the tables of ``folder``."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/models/{key}"


def say(line: str) -> None:
    """Tell the user of a job what its result table has no place for."""
    print(line, file=sys.stderr)


def _feature_rows(spark: SparkSession, folder: str, cats: Sequence[str]) -> DataFrame:
    t = Tables(spark, folder)
    return build_features(t.telemetry, t.maint, t.error_log, t.failures, t.machines, P, cats)


def _features(spark: SparkSession, folder: str, cats: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The written feature table, with indicators of the machine models ``cats``, by default those listed now."""
    cats = ft.model_categories(Tables(spark, folder).machines) if cats is None else list(cats)
    return write_table(spark, _feature_rows(spark, folder, cats), "features"), cats


def _split_features(spark: SparkSession, folder: str):
    feats, cats = _features(spark, folder)
    return feats.withColumn("split", clf.random_split(feats, P.seed, P.train_share)), cats


def _fit_best(train: DataFrame, valid: DataFrame, cols: list[str], rounds: int):
    model = clf.fit(train, cols, rounds, P.boosting_rate, P.tree_depth, P.seed)
    losses = clf.valid_log_loss_per_round(model, valid)
    best = min(range(len(losses)), key=lambda i: (losses[i], i)) + 1
    return model, losses, best


def fit_on_split(rows: DataFrame, cols: list[str], rounds: int = ROUNDS):
    """The classifier as ``train_failure_model`` fits it: on the larger part of a random split of ``rows``, with
    the round that does best on the rest. None if the rows to fit on lack a class."""
    rows = rows.withColumn("split", clf.random_split(rows, P.seed, P.train_share))
    train, valid = rows.where("split = 'train'"), rows.where("split = 'valid'")
    if train.select(clf.LABEL).distinct().count() < 2:
        return None
    if valid.isEmpty():
        return clf.fit(train, cols, rounds, P.boosting_rate, P.tree_depth, P.seed)
    model, _, best = _fit_best(train, valid, cols, rounds)
    return model if best == rounds else clf.fit(train, cols, best, P.boosting_rate, P.tree_depth, P.seed)


def train_failure_model(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit the classifier on the 90% part, keep the round with the best validation log loss,
    save it, and report rows, positives, AUC and accuracy of both parts."""
    rows, cats = _split_features(spark, folder)
    cols = feature_columns(cats)
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "valid")
    model, losses, best = _fit_best(train, valid, cols, rounds)
    if best < rounds:
        model = clf.fit(train, cols, best, P.boosting_rate, P.tree_depth, P.seed)
    meta = {"rounds": best, "rounds_tried": rounds, "features": cols, "categories": cats,
            "seed": P.seed, "rate": P.boosting_rate, "depth": P.tree_depth}
    clf.save(model, model_home(spark, folder) + "/classifier", meta)
    say(f"failure classifier saved with {best} of {rounds} rounds")
    return clf.quality(clf.score(model, rows))


def best_boosting_rounds(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Validation log loss after every round; the best round's model is saved."""
    rows, cats = _split_features(spark, folder)
    cols = feature_columns(cats)
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "valid")
    model, losses, best = _fit_best(train, valid, cols, rounds)
    truncated = model if best == rounds else clf.fit(train, cols, best, P.boosting_rate,
                                                      P.tree_depth, P.seed)
    clf.save(truncated, model_home(spark, folder) + "/classifier_best_round",
             {"rounds": best, "features": cols, "categories": cats})
    return spark.createDataFrame(
        [(r + 1, loss, r + 1 == best) for r, loss in enumerate(losses)],
        "round INT, valid_log_loss DOUBLE, is_best BOOLEAN")


def load_classifier(spark: SparkSession, folder: str):
    """The saved classifier and its metadata, trained first when none is saved yet."""
    path = model_home(spark, folder) + "/classifier"
    if path_status(spark, path + "/_meta") is None:
        train_failure_model(spark, folder)
    return clf.load(path)


def score_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability and predicted class of every feature row, from the saved model. Only the
    scores are written, a fraction of the feature table."""
    model, meta = load_classifier(spark, folder)
    scored = clf.score(model, _feature_rows(spark, folder, meta["categories"]))
    return write_table(spark, scored.select("machineID", "datetime", "failure", "probability", "prediction"), "scores")


def failure_risk_watchlist(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k machines with the highest failure probability at their latest scored reading."""
    scored = score_failures(spark, folder)
    latest = scored.groupBy("machineID").agg(
        F.max_by(F.struct("datetime", "probability"), "datetime").alias("r"))
    top = (latest.select("machineID", "r.datetime", "r.probability")
           .orderBy(F.desc("probability"), F.asc("machineID")).limit(k))
    w = Window.orderBy(F.desc("probability"), F.asc("machineID"))
    return top.select(F.row_number().over(w).alias("rank"), "machineID", "datetime",
                      "probability")


def _states(spark: SparkSession, store: str) -> DataFrame:
    """All stored forecaster states; none before the first epoch is stored."""
    schema = fc.MODEL_SCHEMA + ", data STRING, trained_at TIMESTAMP"
    if path_status(spark, store) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)


def _sample_prints(samples: DataFrame) -> DataFrame:
    """``data`` per machine: changes when its samples do (values are taken to three decimals, so
    the order of additions never matters)."""
    values = F.transform(F.concat("x", "y"), lambda v: F.round(v, 3))
    code = F.xxhash64("split", "hour", values).cast("decimal(38,0)")
    return samples.groupBy("machineID").agg(F.sum(code).cast("string").alias("data"))


def _train_forecasters(spark: SparkSession, folder: str) -> DataFrame:
    """Train every machine's forecaster epoch by epoch into a store partitioned by epoch and
    return the states after the last epoch. A stopped run resumes where it stopped: machines
    already stored for an epoch are skipped, the others continue from their stored state
    (weights and optimizer moments) of the epoch before. Within an epoch, groups of machines are
    stored one after another, so a stop repeats one group at most. A state counts only for the
    samples it was trained on, so a machine with new readings is trained again."""
    store = model_home(spark, folder) + "/forecaster_states"
    samples, scalers = training_sequences(spark, folder)
    samples = write_table(spark, samples, "forecaster_samples")
    scalers = write_table(spark, scalers, "forecaster_scalers")
    prints = write_table(spark, _sample_prints(samples), "forecaster_prints")

    def current(epoch: int) -> DataFrame:
        stored = _states(spark, store).where(F.col("epoch") == epoch)
        return stored.join(prints, ["machineID", "data"], "left_semi")

    groups = -(-prints.count() // MACHINES_AT_ONCE)
    group = F.pmod(F.xxhash64("machineID"), F.lit(max(groups, 1)))
    for epoch in range(P.epochs):
        todo = samples.join(current(epoch).select("machineID"), "machineID", "left_anti")
        previous = current(epoch - 1).drop("data", "trained_at") if epoch else None
        for g in range(groups):
            before = None if previous is None else previous.where(group == g)
            (fc.train_epoch(todo.where(group == g), scalers, before, epoch, P).join(prints, "machineID")
             .withColumn("trained_at", F.current_timestamp())
             .write.mode("append").partitionBy("epoch").parquet(store))
    return current(P.epochs - 1).drop("data")


def train_forecasters(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and split: windows, forecaster MSE and the constant-mean baseline MSE.
    Models and scalers are in the model table. The losses of machines trained since the last run are
    added to the history as a run of their own (``loss_history``)."""
    trained = _train_forecasters(spark, folder)
    past = loss_history(spark, folder)
    run, last = past.agg(F.max("run_id"), F.max("trained_at")).first()
    new = trained if last is None else trained.where(F.col("trained_at") > F.lit(last))
    if not new.isEmpty():
        losses = fc.history_table(new, (run or 0) + 1).join(new.select("machineID", "trained_at"), "machineID")
        losses.select(past.columns).write.mode("append").parquet(model_home(spark, folder) + "/loss_history")
    return fc.metrics_table(trained)


def loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Forecaster losses of all training runs on the tables of ``folder``, as they were logged."""
    path = model_home(spark, folder) + "/loss_history"
    schema = "run_id LONG, machineID LONG, split STRING, epoch INT, step DOUBLE, loss DOUBLE, trained_at TIMESTAMP"
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_forecasters(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's forecaster as last saved; all are trained first when none is saved yet."""
    stored = _states(spark, model_home(spark, folder) + "/forecaster_states")
    final = stored.where(F.col("epoch") == P.epochs - 1)
    if final.isEmpty():
        return fc.model_table(_train_forecasters(spark, folder).drop("trained_at"))
    newest = Window.partitionBy("machineID").orderBy(F.desc("trained_at"))
    final = final.withColumn("_age", F.row_number().over(newest)).where("_age = 1")
    return fc.model_table(final.drop("_age", "data", "trained_at"))


def forecast_vibration(spark: SparkSession, folder: str) -> DataFrame:
    """Next H hourly vibration values for every scoring window, from the saved models."""
    return fc.forecast(sequence_windows(spark, folder), load_forecasters(spark, folder))


def forecast_rows(spark: SparkSession, folder: str, cats: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Feature rows at the last input hour of a forecast, with its summary in place of the real
    future vibration; and the machine models (``cats`` if given)."""
    feats, cats = _features(spark, folder, cats)
    forecasts = write_table(spark, forecast_vibration(spark, folder), "forecasts")
    return ev.attach_forecast(feats, ev.summarize_forecasts(forecasts)), cats


def score_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Features with the look-ahead columns replaced by forecast summaries, scored by the
    saved classifier; the scored rows are written and the accuracy is told."""
    return score_machines(spark, folder, load_classifier(spark, folder))


def score_machines(spark: SparkSession, folder: str, classifier) -> DataFrame:
    """The same for the tables of ``folder`` with any saved ``classifier`` and its metadata."""
    model, meta = classifier
    rows, _ = forecast_rows(spark, folder, meta["categories"])
    scored = clf.score(model, rows).select("machineID", "datetime", "failure", "probability",
                                           "prediction")
    stored = write_table(spark, scored, "scored_machines")
    acc = ev.accuracy(stored, "failure", "prediction").first()
    if acc is not None and acc["n_rows"]:
        say(f"accuracy {acc['accuracy_pct']:.2f}%")
    return stored


def forecast_scoring_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, accuracy and AUC of ``score_fleet`` for each machine and, with machineID
    NULL, for the fleet."""
    return ev.accuracy_with_total(score_fleet(spark, folder), "machineID", "failure")


def train_on_forecasts(spark: SparkSession, folder: str, rounds: int = ROUNDS,
                       heldout: Column | None = None) -> DataFrame:
    """Fit the classifier on what is known when it is used, forecasts instead of the real future
    vibration, and report its quality on machines it never saw.

    ``heldout`` says which rows' machines are kept from training, by default those whose id is
    divisible by 5. The boosting round is chosen on a tenth of the training rows. The model is
    saved as ``classifier_on_forecasts``. If training rows lack a class, every probability is
    their share of failures.
    """
    rows, cats = forecast_rows(spark, folder)
    held = F.col("machineID") % 5 == 0 if heldout is None else heldout
    part = F.when(held, "heldout").otherwise("train").alias("part")
    home = model_home(spark, folder)
    rows.where("label_complete").select("*", part).write.mode("overwrite").parquet(home + "/forecast_rows")
    rows = spark.read.parquet(home + "/forecast_rows")
    train = rows.where("part = 'train'")
    share, classes = train.agg(F.avg("failure"), F.countDistinct("failure")).first()
    if classes == 2:
        cols = feature_columns(cats)
        split = train.withColumn("split", clf.random_split(train, P.seed, P.train_share))
        _, _, best = _fit_best(split.where("split = 'train'"), split.where("split = 'valid'"), cols, rounds)
        model = clf.fit(train, cols, best, P.boosting_rate, P.tree_depth, P.seed)
        clf.save(model, home + "/classifier_on_forecasts",
                 {"rounds": best, "rounds_tried": rounds, "features": cols, "categories": cats})
        say(f"classifier on forecasts saved with {best} of {rounds} rounds")
        scored = clf.score(model, rows)
    else:
        scored = rows.withColumn("probability", F.lit(float(share or 0.0))).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int"))
    machines = rows.groupBy("part").agg(F.countDistinct("machineID").alias("n_machines"))
    return machines.join(clf.quality(scored, "part"), "part")


def failure_feature_importance(spark: SparkSession, folder: str, seed: int = P.seed) -> DataFrame:
    """How much the classifier on forecasts loses on held-out machines when one feature's values change places
    among all their rows; the indicators of machine models move together."""
    home = model_home(spark, folder)
    if path_status(spark, home + "/forecast_rows/_SUCCESS") is None:
        train_on_forecasts(spark, folder)
    rows = spark.read.parquet(home + "/forecast_rows").where("part = 'heldout'")
    single = [c for c in feature_columns([]) if c != "age"]
    names = {c: [c] for c in [*single[:-2], "age", "model", *single[-2:]]}
    if path_status(spark, home + "/classifier_on_forecasts/_meta") is None:
        return spark.createDataFrame([(f, None, None, None) for f in names], "feature STRING, auc DOUBLE, shuffled_auc DOUBLE, importance DOUBLE")
    model, meta = clf.load(home + "/classifier_on_forecasts")
    names["model"] = meta["categories"]
    return shuffled_quality(model, rows, names, seed)


def forecast_feature_ablation(spark: SparkSession, folder: str, train_machines=None,
                              test_machines=None, rounds: int = ROUNDS) -> DataFrame:
    """ROC curves of classifiers with and without the forecast features, trained on one set
    of machines and scored on the same rows of another. By default machines are divided by a
    hash of their id, three quarters for training."""
    feats, cats = _features(spark, folder)
    rows = feats.where(F.col("label_complete"))
    if train_machines is None or test_machines is None:
        held = F.pmod(F.xxhash64("machineID", F.lit(P.seed)), F.lit(4)) == 0
        train_rows, test_rows = rows.where(~held), rows.where(held)
    else:
        train_rows = rows.where(F.col("machineID").isin(list(train_machines)))
        test_rows = rows.where(F.col("machineID").isin(list(test_machines)))
    curves = []
    for variant, with_forecast in (("full", True), ("no_forecast", False)):
        cols = feature_columns(cats, with_forecast)
        model = clf.fit(train_rows, cols, rounds, P.boosting_rate, P.tree_depth, P.seed)
        scored = clf.score(model, test_rows).withColumn("variant", F.lit(variant))
        curves.append(ev.roc_curve(scored, "probability", "failure", ["variant"]))
    return curves[0].unionByName(curves[1])


def random_split_rows(spark: SparkSession, folder: str, seed: int = P.seed,
                      train_share: float = P.train_share) -> DataFrame:
    """Each clean reading with its seeded 'train' or 'valid' part."""
    readings = cleaning.clean_telemetry(Tables(spark, folder).telemetry)
    return readings.select("machineID", "datetime").withColumn(
        "split", clf.random_split(readings, seed, train_share))
