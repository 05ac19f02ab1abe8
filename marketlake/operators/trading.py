"""From portfolio weights to trades: share orders of an account, and trend following sized by volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import TUESDAY, by_ticker, running, weekday_is
from marketlake.operators.strategy import DEFAULT_COST

# Yearly volatility that each trend position aims at, and the least one that a position can be sized by.
TARGET_VOL = 0.1
LEAST_VOL = 0.0001


def rebalance_orders(book: DataFrame, capital: float = 1_000_000) -> DataFrame:
    """Share orders that turn the positions of one rebalance date of ``book`` (ticker, date, w_eq, close) into the next's.

    A ticker without a price keeps its shares; one that left the book sells
    them on the first date without it. Columns: date, ticker, quantity, target, price; rows without a trade are left out.
    """
    dates = book.select("date").distinct()
    # One row per rebalance date, a size bounded by the calendar.
    dates = dates.withColumn("next_date", F.lead("date").over(Window.orderBy("date")))
    shares = F.when(F.col("close") > 0, (F.col("w_eq") * F.lit(float(capital)) / F.col("close")).cast("bigint"))
    held = (
        book.filter(F.col("ticker").isNotNull())
        .join(F.broadcast(dates), "date")
        .select("ticker", "date", "next_date", shares.alias("wanted"), F.col("close").alias("price"))
        .withColumn("held_next", F.lead("date").over(by_ticker()))
    )
    left = held.filter(F.col("next_date").isNotNull() & ~F.col("held_next").eqNullSafe(F.col("next_date")))
    closed = left.select("ticker", F.col("next_date").alias("date"), F.lit(0).cast("bigint").alias("wanted"), F.lit(None).cast("double").alias("price"))
    targets = held.select(*closed.columns).unionByName(closed).withColumn(
        "target", F.coalesce(F.last("wanted", ignorenulls=True).over(running()), F.lit(0))
    )
    quantity = F.col("target") - F.lag("target", 1, 0).over(by_ticker())
    return targets.withColumn("quantity", quantity).filter(F.col("quantity") != 0).select("date", "ticker", "quantity", "target", "price")


def trend_following(features: DataFrame, cost: float = DEFAULT_COST) -> DataFrame:
    """Weekly results of holding each ticker in the direction of its own trend, with equal risk.

    Trend and volatility are those of the row before a Tuesday's, so no weight depends on that day's close.
    """
    tuesday = F.last(F.when(weekday_is("date", TUESDAY), F.col("date")), ignorenulls=True).over(running())
    rows = features.select(
        "ticker",
        "date",
        "ret",
        F.lag("mom_21_252").over(by_ticker()).alias("trend"),
        F.lag("vol_63d").over(by_ticker()).alias("vol"),
        tuesday.alias("week"),
    )
    on_start = F.col("date") == F.col("week")
    weeks = (
        rows.filter(F.col("week").isNotNull())
        .groupBy("ticker", F.col("week"))
        .agg(
            F.max(F.when(on_start, F.col("trend"))).alias("trend"),
            F.max(F.when(on_start, F.col("vol"))).alias("vol"),
            (F.product(F.lit(1.0) + F.coalesce("ret", F.lit(0.0))) - 1).alias("period_ret"),
        )
        .withColumnRenamed("week", "date")
        .filter(F.col("trend").isNotNull() & (F.col("vol") > LEAST_VOL))
    )
    tradable = weeks.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    weight = F.signum("trend") * F.lit(TARGET_VOL) / F.col("vol") / F.col("n")
    positions = weeks.join(F.broadcast(tradable), "date").withColumn("weight", weight)
    change = F.abs(F.col("weight") - F.lag("weight", 1, 0.0).over(by_ticker()))
    net = F.col("weight") * F.col("period_ret") - F.lit(cost) * F.col("change")
    per_date = positions.withColumn("change", change).groupBy("date").agg(
        F.count_if(F.col("weight") > 0).alias("n_long"),
        F.count_if(F.col("weight") < 0).alias("n_short"),
        F.sum(F.abs("weight")).alias("gross"),
        F.sum(net).alias("net_ret"),
    )
    growth = F.product(F.lit(1.0) + F.col("net_ret")).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return per_date.withColumn("equity", growth)
