"""Model backtests, fold refits and tree importances on the small tables and on rows made here."""

import os

from pyspark.sql import functions as F

from marketlake.operators import macro
from marketlake.operators.features import MODEL_FEATURES
from marketlake.plans import modeling
from marketlake.sources import sinks


def test_model_signal_trades_only_after_the_first_test_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = {r["scheme"]: r for r in modeling.model_signal_backtest(spark, root).collect()}
    test = modeling.supervised_dataset(spark, root).filter("split = 'test'")
    first, last = test.agg(F.min("date"), F.max("date")).first()
    assert set(rows) == {"equal", "zscore"}
    assert 0 < rows["equal"]["n_periods"] == rows["zscore"]["n_periods"] <= (last - first).days // 7 + 2


def test_model_signal_stores_the_features_once(spark, data_dir, monkeypatch):
    stored, write = [], sinks.write_parquet
    monkeypatch.setattr(sinks, "write_parquet", lambda df, *args: stored.append(set(df.columns)) or write(df, *args))
    modeling.model_signal_backtest(spark, os.path.join(data_dir, "sf0.001"))
    assert sum(columns >= set(MODEL_FEATURES) for columns in stored) == 1


def test_forest_folds_are_those_of_the_layout(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = {r["fold"]: r for r in modeling.walk_forward_forest(spark, root).collect()}
    folds = {r["fold"]: r["n_test"] for r in modeling.walk_forward_splits(spark, root).collect()}
    assert {fold: r["n_test"] for fold, r in found.items()} == folds
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["roc_auc"] <= 1 for r in found.values())


def test_model_families_are_compared_on_both_splits(spark, data_dir):
    families = {k: m for k, m in modeling.model_families().items() if k in ("lr", "rf_3_100", "nn_16")}
    rows = modeling.model_family_comparison(spark, os.path.join(data_dir, "sf0.001"), families).collect()
    assert {r["model"] for r in rows} == set(families)
    for r in rows:
        assert 0 <= r["train_auc"] <= 1 and 0 <= r["test_auc"] <= 1
        assert abs(r["overfit_gap"] - (r["train_accuracy"] - r["test_accuracy"])) < 1e-12


def test_macro_betas_by_hand(spark):
    series = spark.createDataFrame(
        [("m", "2024-01-01", 1.0), ("m", "2024-01-03", 2.0), ("m", "2024-01-04", None), ("m", "2024-01-05", 5.0)],
        "series_id string, date string, value double",
    ).withColumn("date", F.to_date("date"))
    returns = spark.createDataFrame(
        [("a", "2024-01-01", 9.0), ("a", "2024-01-02", 0.1), ("a", "2024-01-03", 0.1), ("a", "2024-01-05", 0.5), ("b", "2024-01-02", None)],
        "ticker string, date string, ret double",
    ).withColumn("date", F.to_date("date"))
    (row,) = macro.macro_betas(returns, macro.span_days(series)).collect()
    # Two spans: returns 0.21 and 0.5 with changes 1 and 3.
    assert (row["ticker"], row["n_obs"]) == ("a", 2)
    assert abs(row["beta"] - 0.145) < 1e-12 and abs(row["correlation"] - 1) < 1e-12


def test_macro_betas_keeps_one_row_for_each_return(spark):
    series = spark.createDataFrame([(s, d, float(d)) for s in "xyz" for d in range(4)], "series_id string, day int, value double")
    series = series.select("series_id", F.date_from_unix_date("day").alias("date"), "value")
    returns = spark.range(4).select(F.lit(None).cast("string").alias("ticker"), F.date_from_unix_date(F.col("id").cast("int")).alias("date"), F.lit(0.5).alias("ret"))
    found = macro.macro_betas(returns, macro.span_days(series))
    assert sorted((r["ticker"], r["series_id"], r["n_obs"], r["beta"]) for r in found.collect()) == [(None, s, 3, None) for s in "xyz"]
    # Returns aren't joined with the days of the series, which would repeat them for every series.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
