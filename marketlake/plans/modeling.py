"""Model-table and direction-model jobs.

The model table is written once to the shared checkpoint folder before any
iterative fit, so optimiser passes and fold refits read stored rows instead of
recomputing the panel, and a lost executor recomputes only from that table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import datasets, metrics, models, strategy
from marketlake.operators.boosting import BoostedTrees
from marketlake.operators.features import MODEL_FEATURES
from marketlake.operators.network import NetworkClassifier
from marketlake.plans.research import feature_panel
from marketlake.sources import sinks

log = logging.getLogger(__name__)

Classifier = models.DirectionModel | BoostedTrees | NetworkClassifier
T = TypeVar("T")
# Models fitted at the same time.
FITS_AT_ONCE = 4

# Logistic regression settings compared side by side: label, C, l1_ratio.
COMPARED_SETTINGS = [
    ("lr_none", math.inf, 0.0),
    ("lr_l1_c0.1", 0.1, 1.0),
    ("lr_en_c1", 1.0, 0.5),
    ("lr_l1_c1", 1.0, 1.0),
    ("lr_en_c0.1", 0.1, 0.1),
]


def supervised_dataset(spark: SparkSession, root: str, horizon: int = 1, test_size: float = 0.2) -> DataFrame:
    """Ten features, forward return, direction label and time-ordered train/test split.

    The complete rows are stored once; the split then reads them twice (per-date
    counts, then the rows) instead of recomputing the feature panel.
    """
    rows = sinks.materialize(datasets.complete_model_rows(feature_panel(spark, root), horizon), "model_rows")
    return datasets.time_split(rows, test_size)


def _stored_dataset(spark: SparkSession, root: str) -> DataFrame:
    """:func:`supervised_dataset` for many passes: its rows are stored once, and the split is read off each row."""
    rows = datasets.complete_model_rows(feature_panel(spark, root)).drop("forward_return")
    return datasets.split_stored_rows(sinks.materialize(rows, "model_table"))


def walk_forward_splits(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward folds with row counts and date spans."""
    return datasets.walk_forward_splits(datasets.complete_model_rows(feature_panel(spark, root)))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Down and up labels overall and per split."""
    return datasets.class_balance(supervised_dataset(spark, root))


def random_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random train/test membership (warns about look-ahead)."""
    return datasets.random_split(supervised_dataset(spark, root), test_size, seed)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Model table with features scaled by training mean and population deviation."""
    return models.standardize(supervised_dataset(spark, root))


def signal_classification_metrics(spark: SparkSession, root: str, score: str = "mom_1_21", threshold: float = 0.0) -> DataFrame:
    """A feature used as a direction classifier, measured per split."""
    ds = _stored_dataset(spark, root)
    pred = (F.col(score) > threshold).cast("int")
    return metrics.classification_metrics(ds, ["split"], score, pred)


def _fit_and_score(spark: SparkSession, root: str, model: Classifier) -> tuple[Classifier, DataFrame]:
    ds = _stored_dataset(spark, root)
    model.fit(ds.filter(F.col("split") == "train"))
    return model, model.score(ds).select(*models.SCORE_COLUMNS)


def logistic_regression(spark: SparkSession, root: str, C: float = 1.0, l1_ratio: float = 0.0) -> DataFrame:
    """Penalised logistic regression on standardised features, scoring every row."""
    return _fit_and_score(spark, root, models.logistic_regression(C, l1_ratio))[1]


def coefficient_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by the size of their logistic regression coefficient."""
    model, _ = _fit_and_score(spark, root, models.logistic_regression())
    rows = sorted(model.coefficient_importance(), key=lambda r: -r[2])
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_coefficient double")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Bagged decision trees, scoring every row."""
    return _fit_and_score(spark, root, models.random_forest())[1]


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Boosted decision trees, scoring every row."""
    return _fit_and_score(spark, root, models.gradient_boosting())[1]


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-based feature importances of both tree ensembles."""
    ds = _stored_dataset(spark, root)
    train = ds.filter(F.col("split") == "train")
    rows = []
    for name, model in [("random_forest", models.random_forest()), ("gradient_boosting", models.gradient_boosting())]:
        model.fit(train)
        rows += [(name, f, v) for f, v in model.feature_importance()]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Small feed-forward network, scoring every row; the training loss per epoch is stored as a small table."""
    model, scored = _fit_and_score(spark, root, NetworkClassifier())
    history = spark.createDataFrame(list(enumerate(model.losses)), "epoch int, loss double")
    stored = sinks.materialize(history, "network_loss")
    log.info("network training loss: %s after %d epochs (history in %s)", model.losses[-1], len(model.losses), stored.inputFiles()[:1])
    return scored


def side_by_side(tasks: Iterable[Callable[[], T]], at_once: int = FITS_AT_ONCE) -> list[T]:
    """Results of independent ``tasks``, in order, with ``at_once`` of them submitting Spark jobs at a time.

    A single fit has many short jobs and leaves most of a cluster idle.
    """
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(in_session(task)) for task in tasks]]


def _compare(ds: DataFrame, candidates: Mapping[str, Classifier]) -> DataFrame:
    """Each candidate fitted on the train rows of a stored ``ds``: accuracy and AUC per split, and the overfitting gap."""
    train = ds.filter(F.col("split") == "train")
    fitted = side_by_side(partial(m.fit, train) for m in candidates.values())
    scored = [
        m.score(ds).select("split", "target", "probability", "prediction", F.lit(label).alias("model"))
        for label, m in zip(candidates, fitted)
    ]
    allscored = sinks.materialize(reduce(DataFrame.unionByName, scored), "model_scores")
    groups = ["model", "split"]
    acc = metrics.classification_counts(allscored, groups, F.col("prediction")).select(*groups, "accuracy")
    auc = metrics.roc_auc(allscored, groups, "probability")
    per = acc.join(auc, groups, "left")
    wide = per.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("test_accuracy"),
        F.max(F.when(F.col("split") == "train", F.col("roc_auc"))).alias("train_auc"),
        F.max(F.when(F.col("split") == "test", F.col("roc_auc"))).alias("test_auc"),
    )
    return wide.select("*", (F.col("train_accuracy") - F.col("test_accuracy")).alias("overfit_gap"))


def model_comparison(spark: SparkSession, root: str, settings=COMPARED_SETTINGS) -> DataFrame:
    """Train/test accuracy, AUC and overfitting gap of several logistic regression settings."""
    return _compare(_stored_dataset(spark, root), {label: models.logistic_regression(C, l1) for label, C, l1 in settings})


def model_families() -> dict[str, Classifier]:
    """Unfitted models of every family; names give depth and rows per leaf, rounds and learning rate, or hidden layers."""
    return {
        "lr": models.logistic_regression(),
        "rf_5_50": models.random_forest(max_depth=5, min_samples_leaf=50),
        "rf_10_20": models.random_forest(max_depth=10, min_samples_leaf=20),
        "rf_3_100": models.random_forest(max_depth=3, min_samples_leaf=100),
        "gb_100_0.1": models.gradient_boosting(n_estimators=100, learning_rate=0.1),
        "gb_200_0.05": models.gradient_boosting(n_estimators=200, learning_rate=0.05),
        "nn_16": NetworkClassifier((16,), epochs=50),
        "nn_32_16": NetworkClassifier(),
        "nn_64_32_16": NetworkClassifier((64, 32, 16)),
    }


def model_family_comparison(spark: SparkSession, root: str, candidates=None) -> DataFrame:
    """Logistic regression, random forests, boosted trees and networks compared on one time-ordered split."""
    return _compare(_stored_dataset(spark, root), candidates or model_families())


def model_signal_backtest(spark: SparkSession, root: str, cost: float = strategy.DEFAULT_COST) -> DataFrame:
    """Weekly long/short book ranked by the probability of an up move, on dates after the model's training rows.

    A day's signal is the probability given to the instrument's previous row,
    so no position rests on its own day's close.
    """
    columns = ["ticker", "date", "ret", *MODEL_FEATURES, "forward_return", "target"]
    panel = sinks.materialize(datasets.forward_target(feature_panel(spark, root)).select(*columns), "model_table")
    ds = datasets.split_stored_rows(datasets.complete_rows(panel, [*MODEL_FEATURES, "forward_return"]))
    model = models.logistic_regression().fit(ds.filter(F.col("split") == "train"))
    test = ds.filter(F.col("split") == "test")
    # No row before the first test date has a signal.
    first = test.agg(F.min("date")).first()[0]
    scores = model.score(test).select("ticker", "date", "probability")
    rows = panel.filter(F.col("date") >= F.lit(first)).select("ticker", "date", "ret").join(scores, ["ticker", "date"], "left")
    signal = sinks.materialize(strategy.lag_signal(rows, "probability", 1), "model_signal")
    weekly = strategy.weekly_strategy_rows(strategy.position_returns(signal, "probability", cost), cost)
    return strategy.performance_summary(weekly)


def walk_forward_eval(
    spark: SparkSession, root: str, make_model=models.logistic_regression, at_once: int = FITS_AT_ONCE
) -> DataFrame:
    """Refit on each walk-forward fold's training rows and measure its test rows.

    Each fold's scaler and model see only that fold's training rows. Fold
    boundaries are a few rows, so the driver submits the refits side by side; every
    fold reads its part of the one stored table.
    """
    ds = sinks.materialize(datasets.complete_model_rows(feature_panel(spark, root)), "model_rows")
    folds = datasets.fold_layout(ds).collect()
    edges = datasets.rows_at(ds, datasets.fold_boundaries(folds))

    def before(position: int) -> Column:
        return datasets.comes_before(ds, edges.get(position))

    def scored_fold(f) -> DataFrame:
        model = make_model().fit(ds.filter(~before(f["train_lo"]) & before(f["test_lo"])))
        test = ds.filter(~before(f["test_lo"]) & before(f["test_lo"] + f["n_test"]))
        return model.score(test).select("target", "probability", "prediction", F.lit(f["fold"]).alias("fold"))

    scored = side_by_side((partial(scored_fold, f) for f in folds), at_once)
    if not scored:
        return spark.createDataFrame([], "fold int, n_test bigint, accuracy double, roc_auc double")
    allscored = reduce(DataFrame.unionByName, scored)
    allscored = sinks.materialize(allscored, "fold_scores")
    counts = metrics.classification_counts(allscored, ["fold"], F.col("prediction"))
    auc = metrics.roc_auc(allscored, ["fold"], "probability")
    out = counts.join(auc, "fold", "left").select(
        F.col("fold").cast("int").alias("fold"), F.col("n_samples").alias("n_test"), "accuracy", "roc_auc"
    )
    summary = out.agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("sd_accuracy"),
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.stddev_samp("roc_auc").alias("sd_roc_auc"),
    )
    summary = sinks.materialize(summary, "walk_forward_summary")
    log.info("walk-forward: %s (stored in %s)", summary.first().asDict(), summary.inputFiles()[0])
    return out


def walk_forward_forest(spark: SparkSession, root: str) -> DataFrame:
    """A conservative random forest refitted on each walk-forward fold and measured on the fold's test rows.

    One fold at a time: a forest keeps a number for each tree with every training row while it grows.
    """
    return walk_forward_eval(spark, root, partial(models.random_forest, max_depth=3, min_samples_leaf=100), at_once=1)
