"""Studies that join the price panel with other sources or go back to the full security-file history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import TUESDAY, weekday_is
from marketlake.operators import cross_section, macro, quality, risk, strategy, trading
from marketlake.plans.ingest import macro_ingest
from marketlake.plans.research import cleaned_panel, equity_curve, normalize_broker_bars, stored_feature_panel
from marketlake.sources import reference as ref
from marketlake.sources import sinks
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Momentum over a year without its last month, in rows before the current one.
MOMENTUM_ROWS = (-251, -21)


def crsp_momentum_backtest(spark: SparkSession, root: str, cost: float = strategy.DEFAULT_COST) -> DataFrame:
    """Weekly long/short momentum on all common shares of the security file, year by year and per weighting.

    Returns include delisting returns and make up the signal too, so neither
    price adjustments nor ticker changes matter.
    """
    returns = ref.common_share_returns(read_table(spark, root, "crsp_daily")).withColumnRenamed("permno", "ticker")
    by_share = Window.partitionBy("ticker").orderBy("date")
    grown = F.product(F.lit(1.0) + F.col("ret")).over(by_share.rowsBetween(*MOMENTUM_ROWS))
    signal = F.when(F.row_number().over(by_share) > 252, grown - F.lit(1.0))
    rows = sinks.materialize(returns.withColumn("momentum", signal), "share_momentum")
    weekly = strategy.weekly_strategy_rows(strategy.position_returns(rows, "momentum", cost), cost)
    return strategy.performance_summary(weekly.withColumn("year", F.year("date")), "year").select(
        "scheme", "year", "n_periods", "total_return", "ann_vol"
    )


def macro_betas(spark: SparkSession, root: str) -> DataFrame:
    """How every instrument's returns move with the changes of every macro series."""
    days = sinks.materialize(macro.span_days(macro_ingest(spark, root)), "macro_days")
    return macro.macro_betas(cleaned_panel(spark, root), days)


def sector_attribution(spark: SparkSession, root: str, signal: str = "mom_21_252") -> DataFrame:
    """Weekly exposure and net return of the long/short book by sector and weighting."""
    positions = strategy.position_returns(stored_feature_panel(spark, root, signal), signal)
    return strategy.sector_attribution(positions, ref.ticker_sectors(read_table(spark, root, "constituents")))


def _tuesday_book(feats: DataFrame, signal: str = "mom_21_252") -> DataFrame:
    return cross_section.portfolio_holdings(feats.filter(weekday_is("date", TUESDAY)), signal)


def rebalance_orders(spark: SparkSession, root: str, capital: float = 1_000_000) -> DataFrame:
    """Share orders that keep an account in the weekly momentum portfolio."""
    feats = stored_feature_panel(spark, root, "mom_21_252", "close")
    priced = feats.select(F.col("ticker").alias("_ticker"), F.col("date").alias("_date"), "close")
    book = _tuesday_book(feats)
    same = (F.col("ticker") == F.col("_ticker")) & (F.col("date") == F.col("_date"))
    book = sinks.materialize(book.join(priced, same, "left").select("ticker", "date", "w_eq", "close"), "priced_book")
    return trading.rebalance_orders(book, capital)


def trend_following_backtest(spark: SparkSession, root: str, cost: float = strategy.DEFAULT_COST) -> DataFrame:
    """Weekly results of following every instrument's own trend with equal risk."""
    return trading.trend_following(stored_feature_panel(spark, root, "mom_21_252", "vol_63d"), cost)


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, value at risk and worst day of each weekly portfolio over the year before it."""
    feats = stored_feature_panel(spark, root, "mom_21_252")
    book = sinks.materialize(_tuesday_book(feats).select("ticker", "date", "w_eq", "w_stdz"), "weekly_book")
    return risk.portfolio_risk(book, feats.select("ticker", "date", "ret"))


def volatility_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's volatility of every instrument, forecast and realised.

    A table of the test rows' mean absolute error, and of that of the recent
    volatility taken as forecast, is stored beside the result.
    """
    rows = risk.volatility_rows(stored_feature_panel(spark, root, "vol_21d", "vol_63d"))
    forecasts = risk.volatility_forecast(rows)
    errors = forecasts.filter("split = 'test'").agg(
        F.avg(F.abs(F.col("forecast") - F.col("later_vol"))).alias("forecast_error"),
        F.avg(F.abs(F.col("vol_21d") - F.col("later_vol"))).alias("recent_volatility_error"),
    )
    stored = sinks.materialize(errors, "volatility_errors")
    log.info("volatility forecast: %s (stored in %s)", stored.first().asDict(), stored.inputFiles()[0])
    return forecasts.drop("vol_21d")


def regime_performance(spark: SparkSession, root: str) -> DataFrame:
    """Results of the weekly momentum strategy while each macro series rose or fell over a year."""
    weekly = sinks.materialize(equity_curve(spark, root).select("scheme", "date", "net_ret"), "weekly_returns")
    last = weekly.agg(F.max("date")).first()[0]
    return macro.regime_performance(weekly, macro.regime_days(macro_ingest(spark, root), last))


def crsp_market_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily market return of the common shares in the security file."""
    return ref.market_index(read_table(spark, root, "crsp_daily"))


def ticker_history(spark: SparkSession, root: str) -> DataFrame:
    """Which security each ticker meant, and when."""
    return ref.ticker_history(read_table(spark, root, "crsp_daily"))


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges that each equity misses, to request from the broker again."""
    panel = normalize_broker_bars(spark, root).filter("sec_type = 'STK' and ticker is not null")
    return quality.refetch_ranges(sinks.materialize(panel.select("ticker", "date", "close"), "equity_closes"))
