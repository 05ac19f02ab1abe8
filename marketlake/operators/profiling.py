"""Profiling aggregates over panels and reference tables.

Per-instrument counts are one ``groupBy`` (map-side combined); summaries over
those counts work on a table with one row per instrument. Exact quartiles use
``percentile`` (linear interpolation between order statistics); the ``approx``
variants use ``percentile_approx`` and ``approx_count_distinct``, whose memory
stays fixed however large the input grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import TRADING_DAYS, safe_div

QUARTILES = [0.25, 0.5, 0.75]
STAT_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def panel_summary(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Rows, distinct instruments, date span and years of history per instrument."""
    g = panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.select(
        "n_rows",
        "n_tickers",
        "first_date",
        "last_date",
        safe_div(F.col("n_rows"), F.lit(float(TRADING_DAYS)) * F.col("n_tickers")).alias("years"),
    )


def _stats(c: str, approx: bool = False, accuracy: int = 10000) -> list[Column]:
    """count, mean, sample std, min, quartiles and max of ``c`` as aggregate columns."""
    if approx:
        qs = F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy)
    else:
        qs = F.percentile(F.col(c), QUARTILES)
    return [
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        qs.alias("_q"),
        F.max(c).cast("double").alias("max"),
    ]


def _unpack(df: DataFrame, before: list[str], after: list[str]) -> DataFrame:
    return df.select(
        *before,
        "count",
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
        "max",
        *after,
    )


def close_counts(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Per instrument: rows with a close (``present``) and without (``missing``)."""
    return panel.groupBy(key).agg(
        F.count("close").alias("present"),
        F.count_if(F.col("close").isNull()).alias("missing"),
    )


def observation_stats(panel: DataFrame, approx: bool = False, key: str = "ticker") -> DataFrame:
    """Distribution over instruments of present and missing closes.

    One row per measure with count, mean, sample std, min, quartiles and max;
    ``n_all_missing`` counts instruments with no close at all. With
    ``approx=True`` the quartiles come from ``percentile_approx`` (rank error
    far below 1% of the instrument count); every other column stays exact.
    """
    counts = close_counts(panel, key)
    stacked = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("present").alias("measure"), F.col("present").alias("v"), F.col("present").alias("p")),
                F.struct(F.lit("missing").alias("measure"), F.col("missing").alias("v"), F.col("present").alias("p")),
            )
        ).alias("s")
    ).select("s.measure", "s.v", "s.p")
    g = stacked.groupBy("measure").agg(*_stats("v", approx), F.count_if(F.col("p") == 0).alias("n_all_missing"))
    return _unpack(g, ["measure"], ["n_all_missing"])


def coverage_table(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Per instrument: non-null closes and their share of the best-covered instrument, in percent."""
    counts = panel.groupBy(key).agg(F.count("close").alias("n_closes"))
    best = counts.agg(F.max("n_closes")).scalar()
    return counts.select(key, "n_closes", safe_div(F.lit(100.0) * F.col("n_closes"), best).alias("coverage_pct"))


def coverage_buckets(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Summary of close coverage relative to the best-covered instrument, with full and poor counts."""
    cov = coverage_table(panel, key)
    g = cov.agg(
        F.count(F.lit(1)).alias("n_tickers"),
        *_stats("coverage_pct")[1:],
        F.count_if(F.col("coverage_pct") == 100).alias("n_full"),
        F.count_if(F.col("coverage_pct") >= 95).alias("n_95"),
        F.count_if(F.col("coverage_pct") < 50).alias("n_below_50"),
    )
    return g.select(
        "n_tickers",
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
        "max",
        "n_full",
        "n_95",
        "n_below_50",
    )


def low_coverage_tickers(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Instruments with fewer than half the closes of the best-covered one."""
    cov = coverage_table(panel, key)
    best = cov.agg(F.max("n_closes")).scalar()
    return cov.filter(F.col("n_closes") < F.lit(0.5) * best)


def approx_daily_breadth(rows: DataFrame, rsd: float = 0.01, key: str = "ticker") -> DataFrame:
    """Estimated distinct instruments with a bar on each date (HyperLogLog++)."""
    return rows.groupBy("date").agg(F.approx_count_distinct(key, rsd).alias("n_tickers_est"))


def feature_correlation(features: DataFrame, feature_names: list[str], horizon: int = 5, key: str = "ticker") -> DataFrame:
    """Pearson correlation of each feature with the forward return over ``horizon`` rows.

    Pooled over instruments, on rows where both values exist; NULL when either
    side is constant or fewer than two pairs exist.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy("date")
    fwd = safe_div(F.lead("close", horizon).over(w), F.col("close")) - F.lit(1.0)
    df = features.select(*feature_names, fwd.alias("fwd"))
    aggs = []
    for f in feature_names:
        both = F.col(f).isNotNull() & F.col("fwd").isNotNull()
        x = F.when(both, F.col(f))
        y = F.when(both, F.col("fwd"))
        aggs += [
            F.covar_samp(x, y).alias(f"{f}__cov"),
            F.stddev_samp(x).alias(f"{f}__sx"),
            F.stddev_samp(y).alias(f"{f}__sy"),
            F.count_if(both).alias(f"{f}__n"),
        ]
    g = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.when(
                    (F.col(f"{f}__n") >= 2) & (F.col(f"{f}__sx") > 0) & (F.col(f"{f}__sy") > 0),
                    safe_div(F.col(f"{f}__cov"), F.col(f"{f}__sx") * F.col(f"{f}__sy")),
                ).alias("correlation"),
                F.col(f"{f}__n").alias("n_pairs"),
            )
            for f in feature_names
        ]
    )
    return g.select(F.explode(rows).alias("s")).select("s.feature", "s.correlation", "s.n_pairs")
