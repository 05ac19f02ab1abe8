"""Every query with reference SQL agrees with DuckDB on the small tables and the odd tables."""

import os

import pytest

from marketlake.plans import checks, ingest, jobs, modeling, research, streams, studies
from marketlake.plans.reference_sql import QUERIES
from oracle import compare

JOBS = {
    "normalize_broker_bars": research.normalize_broker_bars,
    "instrument_ids": research.instrument_ids,
    "conflicting_bars": research.conflicting_bars,
    "process_prices": research.process_prices,
    "feature_panel": research.feature_panel,
    "portfolio_holdings": research.portfolio_holdings,
    "rank_weight_portfolio": research.rank_weight_portfolio,
    "weekly_ticker_returns": research.weekly_ticker_returns,
    "long_short_backtest": research.long_short_backtest,
    "equity_curve": research.equity_curve,
    "portfolio_turnover": research.portfolio_turnover,
    "exposure_check": research.exposure_check,
    "equity_universe": checks.equity_universe,
    "validate_backfill": checks.validate_backfill,
    "validate_daily": checks.validate_daily,
    "validate_strict": checks.validate_strict,
    "validate_time_range": checks.validate_time_range,
    "panel_summary": checks.panel_summary,
    "observation_stats": checks.observation_stats,
    "coverage_buckets": checks.coverage_buckets,
    "low_coverage_tickers": checks.low_coverage_tickers,
    "crsp_ingest": ingest.crsp_ingest,
    "non_numeric_codes": ingest.non_numeric_codes,
    "null_rates": ingest.null_rates,
    "crsp_summary": ingest.crsp_summary,
    "vendor_ingest": ingest.vendor_ingest,
    "macro_ingest": ingest.macro_ingest,
    "macro_group_ingest": ingest.macro_group_ingest,
    "constituents_export": ingest.constituents_export,
    "dotted_symbols": ingest.dotted_symbols,
    "sector_counts": ingest.sector_counts,
    "supervised_dataset": modeling.supervised_dataset,
    "class_balance": modeling.class_balance,
    "walk_forward_splits": modeling.walk_forward_splits,
    "standardize": modeling.standardize,
    "signal_classification_metrics": modeling.signal_classification_metrics,
    "feature_correlation": checks.feature_correlation,
    "backfill": jobs.backfill_query,
    "bars_upsert_stream": streams.bars_upsert_stream,
    "daily_validation_stream": streams.daily_validation_stream,
    "intraday_bars": research.intraday_bars,
    "crsp_momentum_backtest": studies.crsp_momentum_backtest,
    "macro_betas": studies.macro_betas,
    "sector_attribution": studies.sector_attribution,
    "rebalance_orders": studies.rebalance_orders,
    "trend_following_backtest": studies.trend_following_backtest,
    "portfolio_risk": studies.portfolio_risk,
    "volatility_forecast": studies.volatility_forecast,
    "regime_performance": studies.regime_performance,
    "crsp_market_index": studies.crsp_market_index,
    "ticker_history": studies.ticker_history,
    "refetch_list": studies.refetch_list,
}

# Queries checked on the odd tables too (nulls, repeated rows, repeated keys).
ODD = [
    "normalize_broker_bars",
    "instrument_ids",
    "conflicting_bars",
    "process_prices",
    "feature_panel",
    "portfolio_holdings",
    "long_short_backtest",
    "validate_backfill",
    "validate_strict",
    "observation_stats",
    "crsp_ingest",
    "non_numeric_codes",
    "macro_group_ingest",
    "constituents_export",
    "supervised_dataset",
    "signal_classification_metrics",
    "daily_validation_stream",
    "backfill",
    "validate_daily",
    "rank_weight_portfolio",
    "weekly_ticker_returns",
    "bars_upsert_stream",
    "intraday_bars",
    "crsp_momentum_backtest",
    "macro_betas",
    "sector_attribution",
    "rebalance_orders",
    "trend_following_backtest",
    "portfolio_risk",
    "volatility_forecast",
    "regime_performance",
    "crsp_market_index",
    "ticker_history",
    "refetch_list",
]


def test_every_reference_query_has_a_job():
    assert set(QUERIES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_small(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    problems = compare(JOBS[name](spark, root), root, QUERIES[name])
    assert not problems, problems


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_odd(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    problems = compare(JOBS[name](spark, root), root, QUERIES[name])
    assert not problems, problems
