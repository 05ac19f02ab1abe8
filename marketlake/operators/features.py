"""Per-ticker rolling features on a cleaned panel.

All fifteen features are window expressions over one specification,
``partitionBy(ticker).orderBy(date)``; Spark evaluates them after a single
exchange and sort, and a panel already partitioned by ticker (the cleaned
panel) needs no exchange at all. Windows count rows, not calendar days, and a
rolling value exists only when all of its inputs exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import TRADING_DAYS, by_ticker, full_window, ratio_minus_one, safe_div

FEATURE_COLUMNS = [
    "mom_5d",
    "mom_21d",
    "mom_63d",
    "mom_252d",
    "mom_21_252",
    "mom_1_21",
    "volume_ma_21d",
    "volume_ratio",
    "vol_21d",
    "vol_63d",
    "range_hl",
    "ma_21d",
    "ma_50d",
    "dist_from_ma_21d",
    "dist_from_ma_50d",
]

# The ten features the direction models use, in model order.
MODEL_FEATURES = [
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


def momentum(n: int, key: str = "ticker") -> Column:
    """``close / close n rows earlier - 1``."""
    return ratio_minus_one("close", F.lag("close", n).over(by_ticker(key)))


def skip_momentum(k: int, p: int, key: str = "ticker") -> Column:
    """``(close k rows earlier - close p rows earlier) / close p rows earlier``, for ``k < p``."""
    if k >= p:
        raise ValueError(f"skip momentum needs k < p, got k={k}, p={p}")
    w = by_ticker(key)
    return safe_div(F.lag("close", k).over(w) - F.lag("close", p).over(w), F.lag("close", p).over(w))


def rolling_volatility(n: int, key: str = "ticker") -> Column:
    """Sample standard deviation of ``ret`` over the trailing ``n`` rows, annualised."""
    return full_window(F.stddev_samp("ret"), "ret", n, key) * F.sqrt(F.lit(float(TRADING_DAYS)))


def rolling_mean(c: str, n: int, key: str = "ticker") -> Column:
    return full_window(F.avg(c), c, n, key)


def feature_panel(clean: DataFrame, key: str = "ticker") -> DataFrame:
    """Add the fifteen momentum, volatility, volume and mean-reversion features.

    One output row per input row; input columns are kept.
    """
    first = clean.select(
        "*",
        momentum(5, key).alias("mom_5d"),
        momentum(21, key).alias("mom_21d"),
        momentum(63, key).alias("mom_63d"),
        momentum(252, key).alias("mom_252d"),
        skip_momentum(21, 252, key).alias("mom_21_252"),
        skip_momentum(1, 21, key).alias("mom_1_21"),
        rolling_mean("volume", 21, key).alias("volume_ma_21d"),
        rolling_volatility(21, key).alias("vol_21d"),
        rolling_volatility(63, key).alias("vol_63d"),
        safe_div(F.col("high") - F.col("low"), "close").alias("range_hl"),
        rolling_mean("close", 21, key).alias("ma_21d"),
        rolling_mean("close", 50, key).alias("ma_50d"),
    )
    out = first.select(
        "*",
        safe_div("volume", "volume_ma_21d").alias("volume_ratio"),
        safe_div(F.col("close") - F.col("ma_21d"), "ma_21d").alias("dist_from_ma_21d"),
        safe_div(F.col("close") - F.col("ma_50d"), "ma_50d").alias("dist_from_ma_50d"),
    )
    base = [c for c in clean.columns]
    return out.select(*base, *FEATURE_COLUMNS)
