"""Cleaning a daily price panel.

The steps run per ticker in date order over one window specification, so the
whole chain costs a single exchange on ``ticker`` plus one sort; duplicate
removal reuses the partitioning of the panel that feeds it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import BAR_COLUMNS, PRICE_COLUMNS, by_ticker, ratio_minus_one, running

CLEAN_COLUMNS = ["ticker", "date", *BAR_COLUMNS, "ret", "outliers"]
OUTLIER_THRESHOLD = 0.5


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def date_range(df: DataFrame, start, end, time: str = "date") -> DataFrame:
    """Rows with ``start <= time <= end``; either bound may be ``None``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= as_date(start))
    if end is not None:
        cond = cond & (F.col(time) <= as_date(end))
    return df.filter(cond)


def retention_cutoff(as_of, months: int = 24) -> Column:
    """``as_of`` minus ``months``; a missing day of month is clamped (Feb 29 -> Feb 28)."""
    return F.add_months(as_date(as_of), -months)


def retention(df: DataFrame, as_of, months: int = 24, time: str = "date") -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``months`` (two years by default)."""
    return df.filter(F.col(time) >= retention_cutoff(as_of, months))


def drop_repeats(df: DataFrame, ignore_date: bool = False, key: str = "ticker") -> DataFrame:
    """Remove rows equal in date and all five bar values, keeping one.

    ``ignore_date=True`` treats equal values on different dates as repeats,
    which is what a frame-wide duplicate check without the date does.
    """
    cols = [key, *([] if ignore_date else ["date"]), *BAR_COLUMNS]
    if not ignore_date:
        return df.dropDuplicates(cols)
    first = Window.partitionBy(*cols).orderBy("date")
    return df.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn")


def cleaning_steps(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """The rows of :func:`process_prices` before empty tickers are dropped, and what cleaning did to each.

    ``repeats`` counts the equal rows removed, ``filled`` the prices filled
    forward, and ``has_price`` tells whether the ticker has any price. Store
    these rows once to take both the cleaned panel and its report from them.
    """
    df = panel.groupBy(key, "date", *BAR_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("repeats"))
    last = {c: F.last(c, ignorenulls=True).over(running(key)) for c in PRICE_COLUMNS}
    n_filled = sum((F.col(c).isNull() & last[c].isNotNull()).cast("int") for c in PRICE_COLUMNS)
    df = df.select(
        key, "date", *[last[c].alias(c) for c in PRICE_COLUMNS], "volume", "repeats", n_filled.alias("filled")
    )
    any_price = F.coalesce(*[F.col(c) for c in PRICE_COLUMNS]).isNotNull()
    df = df.select(
        "*",
        ratio_minus_one("close", F.lag("close").over(by_ticker(key))).alias("ret"),
        F.max(any_price).over(Window.partitionBy(key)).alias("has_price"),
    )
    return df.withColumn("outliers", F.coalesce(F.abs("ret") > OUTLIER_THRESHOLD, F.lit(False)))


def cleaning_report(steps: DataFrame, *by: Column, key: str = "ticker") -> DataFrame:
    """Removed repeats, filled prices, dropped tickers and flagged rows of :func:`cleaning_steps`, in all or ``by`` group."""
    return steps.groupBy(*by).agg(
        F.coalesce(F.sum("repeats"), F.lit(0)).alias("removed_repeats"),
        F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_values"),
        F.count_distinct(F.when(~F.col("has_price"), F.col(key))).alias("dropped_tickers"),
        F.count_if(F.col("has_price") & F.col("outliers")).alias("flagged_rows"),
    )


def process_prices(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Clean a panel: drop repeats, fill price gaps, drop empty tickers, add returns and outlier flags.

    * repeats: rows equal in date and all five values are kept once;
    * open, high, low and close are forward-filled from the latest earlier
      value of the same ticker; leading gaps stay and volume is not filled;
    * tickers whose four prices are missing on every row are dropped;
    * ``ret`` is ``close / previous close - 1`` on filled closes (NULL on the
      first row, on a missing close or a zero previous close);
    * ``outliers`` is ``abs(ret) > 0.5``, false when ``ret`` is missing.
    """
    return cleaning_steps(panel, key).filter("has_price").select(key, "date", *BAR_COLUMNS, "ret", "outliers")


def new_rows(stored: DataFrame, landed: DataFrame, as_of=None, time: str = "date") -> DataFrame:
    """Landed rows dated after the stored maximum date (one mark for all tickers)."""
    mark = stored.agg(F.max(time)).scalar()
    cond = F.col(time) > mark
    if as_of is not None:
        cond = cond & (F.col(time) <= as_date(as_of))
    return landed.filter(cond)
