"""Risk ahead of a trade: portfolios replayed over past returns, and volatility forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import TRADING_DAYS, by_ticker
from marketlake.operators.datasets import time_split
from marketlake.operators.strategy import SCHEMES
from marketlake.sources.sinks import materialize

# Days are joined with the portfolios that replay them in blocks of this length.
BLOCK_DAYS = 63
# Rows ahead that volatility is forecast, and the least volatility that counts.
HORIZON = 21
LEAST_VOL = 0.0001


def portfolio_risk(book: DataFrame, returns: DataFrame, days: int = TRADING_DAYS) -> DataFrame:
    """Per scheme and date of ``book`` (ticker, date, w_eq, w_stdz): what its positions would have done over the ``days`` before.

    ``returns`` (ticker, date, ret) has each ticker and date once; missing returns count as zero.
    Columns: scheme, date, n_days, ann_vol, var_95, worst_ret.
    """
    # Trading days and portfolio dates are numbered together; both tables are bounded by the calendar.
    calendar = returns.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    calendar = materialize(calendar, "trading_days")
    dates = book.select("date").distinct().join(calendar, "date", "left")
    numbered = returns.join(F.broadcast(calendar), "date").select("ticker", "day", "ret", F.floor(F.col("day") / BLOCK_DAYS).alias("block"))
    first = F.greatest(F.lit(1), F.col("end") - days)
    blocks = F.explode(F.sequence(F.floor(first / BLOCK_DAYS), F.floor((F.col("end") - 1) / BLOCK_DAYS)))
    held = (
        book.join(F.broadcast(dates.withColumnRenamed("day", "end")), "date")
        .filter((F.col("end") > 1) & ((F.col("w_eq") != 0) | (F.col("w_stdz") != 0)))
        .select(F.col("ticker").alias("held"), "date", "end", *SCHEMES.values(), blocks.alias("held_block"))
    )
    same = F.col("ticker").eqNullSafe(F.col("held")) & (F.col("block") == F.col("held_block"))
    replayed = (
        held.join(numbered.filter(F.col("ret").isNotNull()), same & F.col("day").between(F.col("end") - days, F.col("end") - 1))
        .groupBy("date", "day")
        .agg(*[F.sum(F.col(w) * F.col("ret")).alias(s) for s, w in SCHEMES.items()])
    )
    end = F.col("end")
    spans = dates.withColumnRenamed("day", "end").select(
        "date", F.explode_outer(F.when(end > 1, F.sequence(F.greatest(F.lit(1), end - days), end - 1))).alias("day")
    )
    schemes = [F.struct(F.lit(s).alias("scheme"), F.when(F.col("day").isNotNull(), F.coalesce(s, F.lit(0.0))).alias("ret")) for s in SCHEMES]
    per_day = spans.join(replayed, ["date", "day"], "left").select("date", F.inline(F.array(*schemes)))
    return per_day.groupBy("scheme", "date").agg(
        F.count("ret").alias("n_days"),
        (F.stddev_samp("ret") * F.sqrt(F.lit(float(TRADING_DAYS)))).alias("ann_vol"),
        (-F.percentile("ret", F.lit(0.05))).alias("var_95"),
        F.min("ret").alias("worst_ret"),
    )


def volatility_rows(features: DataFrame) -> DataFrame:
    """Rows with a ticker, their recent volatilities and the one that followed, split in time."""
    w = by_ticker()
    vols = ["vol_21d", "vol_63d", "later_vol"]
    rows = features.filter(F.col("ticker").isNotNull()).select(
        "ticker", "date", "vol_21d", "vol_63d", F.lead("vol_21d", HORIZON).over(w).alias("later_vol"), F.lead("date", HORIZON).over(w).alias("later_date")
    )
    for c in vols:
        rows = rows.filter(F.col(c) > LEAST_VOL)
    return time_split(materialize(rows, "volatility_rows"))


def volatility_forecast(rows: DataFrame) -> DataFrame:
    """Forecasts by least squares on logarithms, from the train rows of :func:`volatility_rows` known before the first test date.

    Only sums over rows reach the driver. Without such rows there is no forecast.
    """
    first_test = rows.filter("split = 'test'").agg(F.min("date")).first()[0]
    known = rows.filter((F.col("split") == "train") & (F.lit(first_test).isNull() | (F.col("later_date") < F.lit(first_test))))
    logs = known.select(*[F.log(c).alias(c) for c in ("vol_21d", "vol_63d", "later_vol")])
    x, y = ["vol_21d", "vol_63d"], "later_vol"
    sums = logs.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in (*x, y)],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a in x for b in (*x, y)],
    ).first()
    if sums[f"mean_{y}"] is None:
        return rows.select("ticker", "date", "split", "later_vol", F.lit(None).cast("double").alias("forecast"))
    slopes, *_ = np.linalg.lstsq(np.array([[sums[f"{a}_{b}"] for b in x] for a in x]), np.array([sums[f"{a}_{y}"] for a in x]), rcond=None)
    offset = sums[f"mean_{y}"] - sum(s * sums[f"mean_{c}"] for s, c in zip(slopes, x))
    fitted = F.lit(float(offset)) + sum(F.lit(float(s)) * F.log(c) for s, c in zip(slopes, x))
    return rows.select("ticker", "date", "split", "later_vol", F.exp(fitted).alias("forecast"), "vol_21d")
