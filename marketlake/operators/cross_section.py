"""Cross-sectional ranking and long/short portfolio weights.

Ranks come from :mod:`marketlake.operators.ranking`, which cuts a date's values
into ranges and never sorts a whole date in one task. Per-date totals are
aggregates with one row per date, broadcast back: a size bounded by the calendar.

Buckets use closed forms over ranks and counts, never ``percent_rank`` or
``ntile``, whose tie and bucket rules differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import TUESDAY, safe_div, weekday_is
from marketlake.operators.ranking import average_ranks
from marketlake.sources.sinks import materialize

HOLDINGS_COLUMNS = ["ticker", "date", "signal_value", "rank", "quintile", "position", "w_eq", "z", "w_stdz"]
RANK_WEIGHT_COLUMNS = ["ticker", "date", "signal_value", "pct_rank", "bucket", "w_eq", "w_rank"]


def quintile_of(min_rank: Column, n: Column, n_buckets: int = 5) -> Column:
    """Quintile 1..5 from interpolated quantile edges: ``max(1, ceil(5 (m - 1) / (n - 1)))``; none for n = 1."""
    raw = F.ceil(F.lit(float(n_buckets)) * (min_rank - 1) / (n - 1))
    return F.when(n > 1, F.greatest(F.lit(1), raw).cast("int"))


def position_of(quintile: Column, long_leg: int = 5) -> Column:
    """+1 in the quintile held long, -1 in the opposite one, else 0."""
    return F.when(quintile == long_leg, 1).when(quintile == 6 - long_leg, -1).otherwise(0)


def leg_weights(
    is_long: Column, is_short: Column, value: Column, n_long: Column, n_short: Column, long_sum: Column, short_sum: Column
) -> tuple[Column, Column]:
    """Equal leg weights (+-0.5 / leg count) and value-proportional ones (+-0.5 value / leg sum)."""
    equal = F.when(is_long, F.lit(0.5) / n_long).when(is_short, F.lit(-0.5) / n_short).otherwise(F.lit(0.0))
    proportional = (
        F.when(is_long, safe_div(F.lit(0.5) * value, long_sum))
        .when(is_short, safe_div(F.lit(-0.5) * value, short_sum))
        .otherwise(F.lit(0.0))
    )
    return equal, proportional


def _signal_rows(features: DataFrame, signal: str, time: str, tuesdays_only: bool = False) -> DataFrame:
    cond = F.col(signal).isNotNull()
    if tuesdays_only:
        cond = cond & weekday_is(time, TUESDAY)
    return features.filter(cond).select("ticker", time, F.col(signal).alias("signal_value"))


def portfolio_holdings(
    features: DataFrame, signal: str = "mom_21_252", time: str = "date", long_leg: int = 5
) -> DataFrame:
    """Quintile long/short book per date with equal and z-score weights.

    Rows with a missing signal are left out; see :func:`ranked_book`.
    """
    return ranked_book(_signal_rows(features, signal, time), [time], long_leg).select("ticker", time, *HOLDINGS_COLUMNS[2:])


def ranked_book(rows: DataFrame, groups: list[str], long_leg: int = 5) -> DataFrame:
    """``rows`` with the quintile book of every group: rank, quintile, position, z and both weights.

    ``rank`` is the average rank of ``signal_value``, which no row lacks,
    ``position`` is +1 in quintile ``long_leg`` (5 for momentum, 1 for reversal)
    and -1 in the opposite one, ``z`` standardises
    the rank within the group (sample deviation) and both weightings put +0.5
    on the long leg and -0.5 on the short leg. Groups are dates, or dates of several
    signals that are ranked in one pass.
    """
    # Stored, as the group's totals, its legs and the result all read the ranks.
    ranked = materialize(average_ranks(rows, groups, "signal_value"), "ranks")
    per_group = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("rank").alias("_mean"), F.stddev_samp("rank").alias("_sd")
    )
    positioned = ranked.join(F.broadcast(per_group), groups).select(
        *rows.columns,
        "rank",
        quintile_of(F.col("min_rank"), F.col("_n")).alias("quintile"),
        safe_div(F.col("rank") - F.col("_mean"), F.col("_sd")).alias("z"),
    )
    positioned = positioned.withColumn("position", position_of(F.col("quintile"), long_leg))
    is_long = F.col("position") == 1
    is_short = F.col("position") == -1
    legs = positioned.groupBy(*groups).agg(
        F.count_if(is_long).alias("_n_long"),
        F.count_if(is_short).alias("_n_short"),
        F.sum(F.when(is_long, F.col("z"))).alias("_z_long"),
        F.sum(F.when(is_short, F.col("z"))).alias("_z_short"),
    )
    positioned = positioned.join(F.broadcast(legs), groups)
    n_long, n_short, z_long, z_short = (F.col(c) for c in ["_n_long", "_n_short", "_z_long", "_z_short"])
    w_eq, w_stdz = leg_weights(is_long, is_short, F.col("z"), n_long, n_short, z_long, z_short)
    return positioned.select("*", w_eq.alias("w_eq"), w_stdz.alias("w_stdz")).drop(*[c for c in legs.columns if c[0] == "_"])


def rank_weight_portfolio(features: DataFrame, signal: str = "mom_21_252", time: str = "date") -> DataFrame:
    """Tuesday book from percentile ranks in five equal-width buckets.

    ``pct_rank`` is the average rank over the date's row count. Bucket edges
    span the smallest and largest percentile rank over all Tuesdays; bucket
    4 is long and bucket 0 short. ``w_eq`` splits each leg equally and
    ``w_rank`` in proportion to the percentile rank.
    """
    df = _signal_rows(features, signal, time, tuesdays_only=True)
    ranked = average_ranks(df, [time], "signal_value")
    per_date = ranked.groupBy(time).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(F.broadcast(per_date), time).select(
        "ticker", time, "signal_value", (F.col("rank") / F.col("_n")).alias("pct_rank")
    )
    lo = ranked.agg(F.min("pct_rank")).scalar()
    hi = ranked.agg(F.max("pct_rank")).scalar()
    raw = F.ceil(safe_div(F.lit(5.0) * (F.col("pct_rank") - lo), hi - lo)) - 1
    bucket = F.when(hi > lo, F.least(F.lit(4), F.greatest(F.lit(0), raw)).cast("int"))
    bucketed = ranked.select("*", bucket.alias("bucket"))
    is_long = F.col("bucket") == 4
    is_short = F.col("bucket") == 0
    legs = bucketed.groupBy(time).agg(
        F.count_if(is_long).alias("_n_long"),
        F.count_if(is_short).alias("_n_short"),
        F.sum(F.when(is_long, F.col("pct_rank"))).alias("_p_long"),
        F.sum(F.when(is_short, F.col("pct_rank"))).alias("_p_short"),
    )
    bucketed = bucketed.join(F.broadcast(legs), time)
    n_long, n_short, p_long, p_short = (F.col(c) for c in ["_n_long", "_n_short", "_p_long", "_p_short"])
    w_eq, w_rank = leg_weights(is_long, is_short, F.col("pct_rank"), n_long, n_short, p_long, p_short)
    return bucketed.select("*", w_eq.alias("w_eq"), w_rank.alias("w_rank")).select(*RANK_WEIGHT_COLUMNS)
