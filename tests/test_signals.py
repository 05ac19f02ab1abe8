"""Several signals backtested in one pass against one signal at a time."""

import os

from pyspark.sql import functions as F

from marketlake.operators import strategy
from marketlake.operators.features import MODEL_FEATURES
from marketlake.plans import research
from marketlake.sources import sinks


def test_periods_of_several_signals(spark, data_dir):
    """Weeks whose Tuesday lacks a signal lengthen that signal's period before, and no other's."""
    feats = research.feature_panel(spark, os.path.join(data_dir, "odd")).select("ticker", "date", "ret", "mom_5d", "volume_ratio")
    gaps = F.when(F.hash("ticker", "date") % 5 > 0, F.col("volume_ratio"))
    feats = feats.withColumn("volume_ratio", gaps)
    together = strategy.signal_periods(feats, ["mom_5d", "volume_ratio"])
    for signal in ("mom_5d", "volume_ratio"):
        found = {(r.ticker, r.date): r.period_ret for r in together.filter(F.col("signal") == signal).collect()}
        alone = {(r.ticker, r.period_start): r.period_ret for r in strategy.weekly_ticker_returns(feats, signal).collect()}
        assert found.keys() == alone.keys() and alone
        assert all(abs(found[k] - alone[k]) < 1e-9 * (1 + abs(alone[k])) for k in alone)


def test_signal_backtests_equal_single_ones(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = {(r.signal, r.long_leg, r.scheme): r for r in research.signal_backtests(spark, root).collect()}
    assert len(found) == 40
    for signal in ("volume_ratio", "mom_21_252"):
        for r in research.long_short_backtest(spark, root, signal, signal_lag=1).collect():
            same = found[signal, 5, r.scheme]
            assert same.n_periods == r.n_periods == found[signal, 1, r.scheme].n_periods
            assert abs(same.total_return - r.total_return) < 1e-9 and abs(same.ann_vol - r.ann_vol) < 1e-9


def test_only_tuesdays_are_ranked(spark, data_dir):
    feats = research.feature_panel(spark, os.path.join(data_dir, "sf0.001"))
    periods = strategy.signal_periods(feats, ["mom_5d"])
    assert periods.filter(F.weekday("date") != 1).isEmpty()
    assert periods.count() < feats.count() / 4


def test_signal_backtests_store_no_features_and_rank_once(spark, data_dir, monkeypatch):
    stored, write = [], sinks.write_parquet
    monkeypatch.setattr(sinks, "write_parquet", lambda df, *args: stored.append(set(df.columns)) or write(df, *args))
    found = research.signal_backtests(spark, os.path.join(data_dir, "sf0.001"))
    assert stored and not any(columns >= set(MODEL_FEATURES) for columns in stored)
    # Both weightings come from the same positions.
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()
