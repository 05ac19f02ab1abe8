"""How instruments move with macro series, each series at its own frequency."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import WEEKS_PER_YEAR
from marketlake.session import find_package

# Covariance of an instrument's returns with a series' changes, what it is scaled by, and whether either varies.
MOVES_SCHEMA = (
    "ticker string, series_id string, n_obs bigint, _cov double, _var double, _scale double, "
    "_series_varies boolean, _return_varies boolean"
)
MOVES = pa.schema(
    [("ticker", pa.string()), ("series_id", pa.string()), ("n_obs", pa.int64())]
    + [(name, pa.float64()) for name in ("_cov", "_var", "_scale")]
    + [(name, pa.bool_()) for name in ("_series_varies", "_return_varies")]
)


def span_days(series: DataFrame) -> DataFrame:
    """Every calendar day of ``series`` (series_id, date, value) with the span it falls in.

    A span runs from one observation (exclusive) to the next (inclusive) and
    ``change`` is what the value changed by. Missing values are no
    observations. The result grows with the calendar and the number of series
    alone. Columns: series_id, date, span_end, change.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    spans = series.filter(F.col("value").isNotNull()).select(
        "series_id",
        F.lag("date").over(w).alias("since"),
        F.col("date").alias("span_end"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
    )
    days = F.explode(F.sequence(F.date_add("since", 1), "span_end"))
    return spans.filter(F.col("since").isNotNull()).select("series_id", days.alias("date"), "span_end", "change")


class SpanMoves:
    """Statistics of one instrument's returns over the spans of all series (see :func:`span_days`).

    Spans are numbered series by series, in time order. A table tells the span of every calendar day for each series.
    """

    def __init__(self, days: pa.Table):
        days = days.filter(pc.is_valid(days["series_id"])).sort_by([("series_id", "ascending"), ("date", "ascending")])
        series = days["series_id"].combine_chunks().dictionary_encode()
        self.names, of_row = series.dictionary, series.indices.to_numpy()
        day, end = (days[c].cast(pa.int32()).to_numpy() for c in ("date", "span_end"))
        starts = np.ones(len(day), bool)
        starts[1:] = (of_row[1:] != of_row[:-1]) | (end[1:] != end[:-1])
        self.series, self.changes = of_row[starts], days["change"].to_numpy()[starts]
        self.first = int(day.min()) if len(day) else 0
        self.spans = np.full((len(self.names), int(day.max()) - self.first + 1 if len(day) else 0), -1, np.int32)
        self.spans[of_row, day - self.first] = np.cumsum(starts) - 1

    def of_instrument(self, returns: pa.Table) -> pa.Table:
        """One row for each series that has a span with a return."""
        day = returns["date"].cast(pa.int32()).to_numpy() - self.first
        known = (day >= 0) & (day < self.spans.shape[1])
        order = np.argsort(day[known], kind="stable")
        spans = self.spans[:, day[known][order]]
        held = spans >= 0
        growth = np.broadcast_to(1.0 + returns["ret"].to_numpy()[known][order], spans.shape)[held]
        spans = spans[held]
        if not len(spans):
            return pa.Table.from_pylist([], MOVES)
        starts = np.flatnonzero(np.diff(spans, prepend=-1))
        spans = spans[starts]
        ret, change, series = np.multiply.reduceat(growth, starts) - 1.0, self.changes[spans], self.series[spans]
        starts = np.flatnonzero(np.diff(series, prepend=-1))
        n = np.diff(starts, append=len(series))
        x, y = (v - np.repeat(np.add.reduceat(v, starts) / n, n) for v in (ret, change))
        with np.errstate(divide="ignore", invalid="ignore"):
            cov, var_ret, var = (np.add.reduceat(v, starts) / (n - 1) for v in (x * y, x * x, y * y))
        varies = [np.minimum.reduceat(v, starts) < np.maximum.reduceat(v, starts) for v in (change, ret)]
        tickers = pa.repeat(returns["ticker"][0], len(n))
        columns = [tickers, self.names.take(pa.array(series[starts])), n, cov, var, np.sqrt(var_ret) * np.sqrt(var), *varies]
        return pa.Table.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=MOVES.names).cast(MOVES)


def macro_betas(returns: DataFrame, days: DataFrame) -> DataFrame:
    """Per (ticker, series_id): spans with a return, and beta and correlation of returns with the series' changes.

    ``returns`` (ticker, date, ret), one a day, are compounded over each span of ``days``
    (see :func:`span_days`), missing ones skipped. All series are dealt with where an
    instrument's returns lie, so rows don't multiply by the number of series, and
    returns partitioned by ticker aren't shuffled. ``days`` goes to every task.
    """
    find_package(returns.sparkSession)
    spans = SpanMoves(days.toArrow())

    def moves_of(returns: pa.Table) -> pa.Table:
        return spans.of_instrument(returns)

    known = returns.filter(F.col("ret").isNotNull()).select("ticker", "date", "ret")
    moves = known.groupBy("ticker").applyInArrow(moves_of, MOVES_SCHEMA)
    varies = F.col("_series_varies")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("_cov", "_scale")))
    return moves.select(
        "ticker",
        "series_id",
        "n_obs",
        F.when(varies, F.try_divide("_cov", "_var")).alias("beta"),
        F.when(varies & F.col("_return_varies"), bounded).alias("correlation"),
    )


def regime_days(series: DataFrame, until) -> DataFrame:
    """Every calendar day up to ``until`` with the regime of each series (series_id, date, value) on that day.

    The latest observation before the day is compared with the latest one at
    least a year older. Days without either have no row.
    """
    known = series.filter(F.col("value").isNotNull()).withColumn("day", F.unix_date("date"))
    w = Window.partitionBy("series_id").orderBy("day")
    year_ago = F.last("value").over(w.rangeBetween(Window.unboundedPreceding, -365))
    move = F.col("value") - F.col("old")
    regime = F.when(move > 0, "rising").when(move < 0, "falling").when(move == 0, "flat")
    spans = known.select("series_id", "date", "value", year_ago.alias("old"), F.lead("date").over(w).alias("next"))
    last = F.least(F.coalesce("next", F.lit(until)), F.lit(until))
    spans = spans.select("series_id", "date", last.alias("last"), regime.alias("regime")).filter("regime is not null and last > date")
    return spans.select("series_id", F.explode(F.sequence(F.date_add("date", 1), "last")).alias("date"), "regime")


def regime_performance(weekly: DataFrame, days: DataFrame) -> DataFrame:
    """Weekly net returns (scheme, date, net_ret) summed up per series, regime and scheme."""
    return (
        weekly.join(days, "date")
        .groupBy("series_id", "regime", "scheme")
        .agg(
            F.count(F.lit(1)).alias("n_weeks"),
            F.avg("net_ret").alias("mean_ret"),
            (F.product(F.lit(1.0) + F.col("net_ret")) - F.lit(1.0)).alias("total_return"),
            (F.stddev_samp("net_ret") * F.sqrt(F.lit(float(WEEKS_PER_YEAR)))).alias("ann_vol"),
        )
    )
