"""Weekly long/short strategy returns after costs.

The backtest is whole-column arithmetic: holding periods and their compounded
returns are per-ticker windows and aggregates, weights come from the
cross-sectional book, and weekly strategy returns are sums per date. Both
weightings travel as columns of one row until the final per-date aggregate, so
they share every exchange, and are stacked into ``scheme`` rows only at the
end, where the data is one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import TUESDAY, WEEKS_PER_YEAR, by_ticker, nan_to_null, running, weekday_is
from marketlake.operators.cross_section import ranked_book
from marketlake.sources.sinks import materialize

# Weight column of each weighting scheme in the quintile book.
SCHEMES = {"equal": "w_eq", "zscore": "w_stdz"}
DEFAULT_COST = 0.001


def lag_signal(features: DataFrame, signal: str, signal_lag: int, key: str = "ticker") -> DataFrame:
    """Replace ``signal`` by its value ``signal_lag`` rows earlier of the same ticker."""
    if signal_lag < 0:
        raise ValueError("signal_lag must be >= 0")
    if signal_lag == 0:
        return features
    return features.withColumn(signal, F.lag(signal, signal_lag).over(by_ticker(key)))


def weekly_ticker_returns(features: DataFrame, signal: str = "mom_21_252", key: str = "ticker") -> DataFrame:
    """Compound each ticker's daily returns into periods starting on Tuesdays.

    A row belongs to the period of the ticker's latest Tuesday row at or before
    it; rows before the first Tuesday are dropped and a missing Tuesday
    lengthens the previous period. ``period_ret`` is the product of
    ``1 + ret`` minus 1, missing returns skipped, the Tuesday's own included.
    """
    rows = features.filter(F.col(signal).isNotNull())
    start = F.last(F.when(weekday_is("date", TUESDAY), F.col("date")), ignorenulls=True).over(running(key))
    tagged = rows.select(key, "ret", start.alias("period_start")).filter(F.col("period_start").isNotNull())
    return tagged.groupBy(key, "period_start").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.product(F.lit(1.0) + F.coalesce(F.col("ret"), F.lit(0.0))) - F.lit(1.0)).alias("period_ret"),
    )


def signal_periods(features: DataFrame, signals: list[str], key: str = "ticker") -> DataFrame:
    """Every ticker's holding periods for each of several signals, in one pass over the features.

    The periods are those of :func:`weekly_ticker_returns`. Rows are first
    combined per ticker and week; a week whose Tuesday lacks a signal then adds
    to that signal's period before. Columns: signal, ticker, date (the
    Tuesday), signal_value and period_ret.
    """
    grown = F.lit(1.0) + F.coalesce(F.col("ret"), F.lit(0.0))
    tuesday = F.last(F.when(weekday_is("date", TUESDAY), F.col("date")), ignorenulls=True).over(running(key))
    weeks = (
        features.select(key, "date", "ret", *signals, tuesday.alias("week"))
        .filter(F.col("week").isNotNull())
        .groupBy(key, "week")
        .agg(
            *[F.max(F.when(F.col("date") == F.col("week"), F.col(s))).alias(f"value_{s}") for s in signals],
            *[F.coalesce(F.product(F.when(F.col(s).isNotNull(), grown)), F.lit(1.0)).alias(f"growth_{s}") for s in signals],
        )
    )
    each = [
        F.struct(F.lit(s).alias("signal"), F.col(f"value_{s}").alias("signal_value"), F.col(f"growth_{s}").alias("growth"))
        for s in signals
    ]
    start = F.last(F.when(F.col("signal_value").isNotNull(), F.col("week")), ignorenulls=True)
    by_signal = Window.partitionBy(key, "signal").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    periods = weeks.select(key, "week", F.inline(F.array(*each))).withColumn("date", start.over(by_signal))
    return (
        periods.filter(F.col("date").isNotNull())
        .groupBy("signal", key, "date")
        .agg(F.max("signal_value").alias("signal_value"), (F.product("growth") - F.lit(1.0)).alias("period_ret"))
    )


def position_returns(
    features: DataFrame,
    signal: str = "mom_21_252",
    cost: float = DEFAULT_COST,
    signal_lag: int = 0,
    long_leg: int = 5,
) -> DataFrame:
    """Tuesday holdings rows with each scheme's weight, turnover and net return.

    Turnover is ``abs(w - w on the ticker's previous Tuesday holdings row)``,
    0 standing in for an absent previous row; net is ``w * period_ret - cost *
    turnover``. Columns: ticker, date, period_ret and, per scheme ``s``,
    ``w_s``, ``turnover_s``, ``net_s``.
    """
    return signal_positions(features, [signal], cost, signal_lag, long_leg).drop("signal")


def signal_positions(
    features: DataFrame, signals: list[str], cost: float = DEFAULT_COST, signal_lag: int = 0, long_leg: int = 5
) -> DataFrame:
    """:func:`position_returns` of several signals together, told apart by a column ``signal``.

    Only Tuesday rows are ranked, those of all signals in one pass. The missing ticker of
    unnamed instruments takes part in the ranking but has no return.
    """
    for signal in signals:
        features = lag_signal(features, signal, signal_lag)
    periods = materialize(signal_periods(features, signals), "signal_periods")
    book = ranked_book(periods, ["signal", "date"], long_leg)
    prev = Window.partitionBy("ticker", "signal").orderBy("date")
    weights, nets = [], []
    for scheme, wcol in SCHEMES.items():
        w, turnover = F.col(f"w_{scheme}"), F.col(f"turnover_{scheme}")
        change = F.abs(F.col(wcol) - F.coalesce(F.lag(wcol).over(prev), F.lit(0.0)))
        weights += [F.col(wcol).alias(f"w_{scheme}"), change.alias(f"turnover_{scheme}")]
        nets.append((w * F.col("period_ret") - F.lit(cost) * turnover).alias(f"net_{scheme}"))
    period_ret = F.when(F.col("ticker").isNotNull(), F.col("period_ret")).alias("period_ret")
    return book.select("signal", "ticker", "date", period_ret, *weights).select("*", *nets)


def _stack(df: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """One row per scheme from per-scheme columns named ``<field>_<scheme>``; ``df`` is computed once for all schemes."""
    parts = [F.struct(F.lit(s).alias("scheme"), *[F.col(f"{f}_{s}").alias(f) for f in fields]) for s in SCHEMES]
    return df.select(*keep, F.inline(F.array(*parts)))


def weekly_strategy_rows(positions: DataFrame, cost: float = DEFAULT_COST, *by: str) -> DataFrame:
    """Per (scheme, Tuesday) and ``by``: summed net return and turnover, cost and open positions."""
    aggs = []
    for s in SCHEMES:
        aggs += [
            F.sum(f"net_{s}").alias(f"net_ret_{s}"),
            F.sum(f"turnover_{s}").alias(f"turnover_{s}"),
            F.count_if(F.col(f"w_{s}").isNotNull() & (F.col(f"w_{s}") != 0)).alias(f"n_positions_{s}"),
        ]
    per_date = positions.groupBy("date", *by).agg(*aggs)
    stacked = _stack(per_date, ["date", *by], ["net_ret", "turnover", "n_positions"])
    return stacked.withColumn("cost", F.lit(cost) * F.col("turnover"))


def performance_summary(weekly: DataFrame, *by: str) -> DataFrame:
    """Per scheme (and ``by``): periods, total and annualised return, annualised volatility, Sharpe (no risk-free rate).

    Undefined values are NULL: the volatility of one week, a root of a negative product.
    """
    g = weekly.groupBy("scheme", *by).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.product(F.lit(1.0) + F.col("net_ret")).alias("_growth"),
        F.stddev_samp("net_ret").alias("_std"),
    )
    ann_vol = F.col("_std") * F.sqrt(F.lit(float(WEEKS_PER_YEAR)))
    yearly = F.lit(float(WEEKS_PER_YEAR)) / F.col("n_periods")
    ann_ret = nan_to_null(F.pow(F.col("_growth"), yearly)) - F.lit(1.0)
    return g.select(
        "scheme",
        *by,
        "n_periods",
        (F.col("_growth") - F.lit(1.0)).alias("total_return"),
        ann_ret.alias("ann_return"),
        ann_vol.alias("ann_vol"),
        F.try_divide(ann_ret, ann_vol).alias("sharpe"),
    )


def equity_curve(weekly: DataFrame) -> DataFrame:
    """Per scheme and date: the week's net return and the running growth of one unit."""
    w = Window.partitionBy("scheme").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "scheme", "date", "net_ret", F.product(F.lit(1.0) + F.col("net_ret")).over(w).alias("equity")
    )


def long_short_backtest(
    features: DataFrame,
    signal: str = "mom_21_252",
    cost: float = DEFAULT_COST,
    signal_lag: int = 0,
    long_leg: int = 5,
) -> DataFrame:
    """Weekly quintile long/short backtest of any signal, summarised per weighting scheme."""
    weekly = weekly_strategy_rows(position_returns(features, signal, cost, signal_lag, long_leg), cost)
    return performance_summary(weekly)


def sector_attribution(positions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per scheme, Tuesday and sector: open positions, long and short weight and net return.

    ``sectors`` has one row per ticker; positions without one count as 'unknown'.
    """
    aggs = []
    for s in SCHEMES:
        w = F.col(f"w_{s}")
        aggs += [
            F.count_if(w != 0).alias(f"n_positions_{s}"),
            F.coalesce(F.sum(F.when(w > 0, w)), F.lit(0.0)).alias(f"long_weight_{s}"),
            F.coalesce(F.sum(F.when(w < 0, w)), F.lit(0.0)).alias(f"short_weight_{s}"),
            F.coalesce(F.sum(f"net_{s}"), F.lit(0.0)).alias(f"net_ret_{s}"),
        ]
    placed = positions.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("unknown")))
    per_sector = placed.groupBy("date", "sector").agg(*aggs)
    fields = ["n_positions", "long_weight", "short_weight", "net_ret"]
    return _stack(per_sector, ["date", "sector"], fields).select("scheme", "date", "sector", *fields)


def exposure_check(holdings: DataFrame) -> DataFrame:
    """Per scheme and date: net, long and short exposure; expected 0, +0.5 and -0.5."""
    aggs = []
    for s, wcol in SCHEMES.items():
        w = F.col(wcol)
        aggs += [
            F.coalesce(F.sum(w), F.lit(0.0)).alias(f"net_{s}"),
            F.coalesce(F.sum(F.when(F.col("position") == 1, w)), F.lit(0.0)).alias(f"long_{s}"),
            F.coalesce(F.sum(F.when(F.col("position") == -1, w)), F.lit(0.0)).alias(f"short_{s}"),
        ]
    per_date = holdings.groupBy("date").agg(*aggs)
    return _stack(per_date, ["date"], ["net", "long", "short"]).select("scheme", "date", "net", "long", "short")
