"""Research jobs over the landed broker bars: panel, features and portfolios.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import BAR_COLUMNS, ratio_minus_one
from marketlake.operators import cleaning, cross_section, features, strategy
from marketlake.session import fresh_folder
from marketlake.sources import broker
from marketlake.sources import sinks
from marketlake.sources.reference import vendor_panel
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)


def bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "broker_bars")


def normalize_broker_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily price panel: one bar per instrument and trading day, the latest landing winning."""
    return broker.normalize_broker_bars(bars(spark, root))


def instrument_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every landed contract with its panel ticker and bar span."""
    return broker.instrument_ids(bars(spark, root))


def conflicting_bars(spark: SparkSession, root: str) -> DataFrame:
    """Instrument days whose landings disagree on the bar values."""
    return broker.conflicting_bars(bars(spark, root))


def cleaned_panel(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned panel of all instruments, as a lazy plan."""
    return cleaning.process_prices(broker.normalize_broker_bars(bars(spark, root), by_ticker=True))


def process_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned panel of all instruments, stored once; a table of cleaning counts lies beside it."""
    folder = fresh_folder(spark, "process_prices")
    steps = sinks.write_and_read(cleaning.cleaning_steps(normalize_broker_bars(spark, root)), f"{folder}/rows")
    counts = sinks.write_and_read(cleaning.cleaning_report(steps), f"{folder}/cleaning_counts")
    log.info("cleaning: %s (stored in %s)", counts.first().asDict(), folder)
    return steps.filter("has_price").select(*cleaning.CLEAN_COLUMNS)


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned intraday bars with the fifteen rolling features, each bar size a panel of its own.

    Windows count bars and run on across days. The rows are stored once; a table
    of cleaning counts per bar size lies beside them.
    """
    landed = broker.normalize_intraday_bars(read_table(spark, root, "broker_intraday"))
    series = landed.select(F.struct("ticker", "bar_size").alias("series"), F.col("bar_time").alias("date"), *BAR_COLUMNS)
    folder = fresh_folder(spark, "intraday_bars")
    steps = features.feature_panel(cleaning.cleaning_steps(series, "series"), "series")
    steps = sinks.write_and_read(steps, f"{folder}/rows")
    report = cleaning.cleaning_report(steps, F.col("series.bar_size").alias("bar_size"), key="series")
    counts = sinks.write_and_read(report, f"{folder}/cleaning_counts")
    log.info("intraday cleaning: %s (stored in %s)", [r.asDict() for r in counts.collect()], folder)
    return steps.filter("has_price").select(
        "series.ticker",
        "series.bar_size",
        F.col("date").alias("bar_time"),
        *BAR_COLUMNS,
        "ret",
        "outliers",
        *features.FEATURE_COLUMNS,
    )


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned panel with the fifteen rolling features."""
    return features.feature_panel(cleaned_panel(spark, root))


def stored_feature_panel(spark: SparkSession, root: str, *signals: str) -> DataFrame:
    """Ticker, date, return and the given features of the panel, written once under the shared root and read back.

    Range-split cross-sections branch into several aggregates over the same
    rows; reading them from a stored table keeps each branch a scan instead
    of a recomputation of the panel from the landings.
    """
    needed = feature_panel(spark, root).select("ticker", "date", "ret", *signals)
    return sinks.write_and_read(needed, fresh_folder(spark, "feature_panel"))


def portfolio_holdings(spark: SparkSession, root: str, signal: str = "mom_21_252") -> DataFrame:
    """Daily quintile long/short book with equal and z-score weights."""
    feats = stored_feature_panel(spark, root, signal)
    return cross_section.portfolio_holdings(feats, signal)


def rank_weight_portfolio(spark: SparkSession, root: str, signal: str = "mom_21_252") -> DataFrame:
    """Tuesday book from percentile-rank buckets with equal and rank-proportional weights."""
    feats = stored_feature_panel(spark, root, signal)
    return cross_section.rank_weight_portfolio(feats, signal)


def weekly_ticker_returns(spark: SparkSession, root: str, signal: str = "mom_21_252") -> DataFrame:
    """Per-instrument returns compounded over Tuesday-to-Tuesday holding periods."""
    return strategy.weekly_ticker_returns(feature_panel(spark, root), signal)


def long_short_backtest(
    spark: SparkSession,
    root: str,
    signal: str = "mom_21_252",
    cost: float = strategy.DEFAULT_COST,
    signal_lag: int = 0,
) -> DataFrame:
    """Return, volatility and Sharpe of the weekly quintile strategy per weighting."""
    feats = stored_feature_panel(spark, root, signal)
    return strategy.long_short_backtest(feats, signal, cost, signal_lag)


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    feats = stored_feature_panel(spark, root, "mom_21_252")
    positions = strategy.position_returns(feats)
    return strategy.weekly_strategy_rows(positions)


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Weekly net return and running growth of one unit per weighting."""
    return strategy.equity_curve(_weekly(spark, root))


def portfolio_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Weekly turnover, cost drag and open positions per weighting."""
    return _weekly(spark, root).select("scheme", "date", "turnover", "cost", "n_positions")


def exposure_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily net, long and short exposure of each weighting."""
    return strategy.exposure_check(portfolio_holdings(spark, root))


BACKTESTED_SIGNALS = [
    "mom_5d",
    "mom_21d",
    "mom_63d",
    "vol_21d",
    "vol_63d",
    "volume_ratio",
    "dist_from_ma_21d",
    "dist_from_ma_50d",
    "mom_21_252",
    "mom_1_21",
]


def signal_backtests(spark: SparkSession, root: str, cost: float = strategy.DEFAULT_COST) -> DataFrame:
    """Every model feature, one row late, as a signal with its top (5) or bottom (1) quintile held long."""
    # Only the holding periods are stored: they follow from the panel where its windows ran.
    positions = strategy.signal_positions(feature_panel(spark, root), BACKTESTED_SIGNALS, cost, signal_lag=1)
    weekly = strategy.weekly_strategy_rows(positions, cost, "signal")
    # The other leg holds the same positions with opposite signs, at the same cost.
    other = -F.col("net_ret") - F.lit(2.0) * F.col("cost")
    legs = [F.struct(F.lit(leg).alias("long_leg"), ret.alias("net_ret")) for leg, ret in ((5, F.col("net_ret")), (1, other))]
    weeks = weekly.select("signal", "scheme", "date", F.inline(F.array(*legs)))
    summary = strategy.performance_summary(weeks, "signal", "long_leg")
    return summary.select("signal", "long_leg", *[c for c in summary.columns if c not in ("signal", "long_leg")])


def vendor_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and broker closes per instrument and day, with what differs or is missing on either side."""
    vendor = vendor_panel(read_table(spark, root, "vendor_daily"), start=None, end=None).select(
        "ticker", "date", F.col("close").alias("vendor_close")
    )
    spans = vendor.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    broker_rows = (
        normalize_broker_bars(spark, root)
        .where("sec_type = 'STK'")
        .join(spans, "ticker")
        .where(F.col("date").between(F.col("first"), F.col("last")))
        .select("ticker", "date", F.col("close").alias("broker_close"))
    )
    v, b = F.col("vendor_close"), F.col("broker_close")
    status = (
        F.when(v.isNull() & b.isNull(), "no_price")
        .when(v.isNull(), "no_vendor")
        .when(b.isNull(), "no_broker")
        .when(v == b, "equal")
        .otherwise("differs")
    )
    return vendor.join(broker_rows, ["ticker", "date"], "full").select(
        "ticker", "date", "vendor_close", "broker_close", ratio_minus_one(v, b).alias("rel_diff"), status.alias("status")
    )
