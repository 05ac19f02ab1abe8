"""Exact ranks within large groups without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to
one task; when one date (or one split) holds a large share of all rows, that
task holds it too. Here a group's rows are cut into ``n_ranges`` value
ranges at approximate quantiles and combined per distinct value (map-side), and ranks are running counts: counts of earlier ranges
come from a small table with one row per (group, range), and counts within a
range from a window partitioned by (group, range), so one group's values sort
in ``n_ranges`` tasks. The result is exact; only the balance of the ranges is
approximate. Groups are meant to be few (dates, splits, folds): the per-group
tables broadcast here have one row per group and range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 16
# Range edges are off by a hundredth of a group at most. Finer ones would send most values along to find them.
EDGE_ACCURACY = 100


def value_counts_below(
    df: DataFrame,
    groups: list[str],
    value: str,
    n_ranges: int = DEFAULT_RANGES,
    weights: dict | None = None,
) -> DataFrame:
    """Per (groups, value): ``cnt`` rows with that value and ``below`` rows with a smaller value.

    NULL values are left out. ``weights`` maps output names to boolean
    columns: for each, ``<name>_cnt`` and ``<name>_below`` count only the rows
    where the condition holds (used for class counts).
    """
    weights = weights or {}
    keep_groups = list(groups)
    if not groups:
        df = df.withColumn("_all", F.lit(0))
        groups = ["_all"]
    present = df.filter(F.col(value).isNotNull())
    sums = [F.count(F.lit(1)).alias("cnt"), *[F.count_if(cond).alias(f"{name}_cnt") for name, cond in weights.items()]]
    count_cols = ["cnt", *[f"{name}_cnt" for name in weights]]
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = present.groupBy(*groups).agg(F.percentile_approx(value, probs, EDGE_ACCURACY).alias("_cuts"))
    range_id = reduce(
        lambda acc, i: acc + (F.col(value) > F.col("_cuts")[i]).cast("int"),
        range(1, n_ranges - 1),
        (F.col(value) > F.col("_cuts")[0]).cast("int"),
    )
    # Edges and counts of ranges come from the rows themselves: only the counts per value are shuffled.
    in_ranges = present.join(F.broadcast(cuts), groups, "left").withColumn("_range", F.coalesce(range_id, F.lit(0)))
    ranged = in_ranges.groupBy(*groups, "_range", value).agg(*sums)

    per_range = in_ranges.groupBy(*groups, "_range").agg(*sums).withColumnsRenamed({c: f"_r_{c}" for c in count_cols})
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_r_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in count_cols],
    )
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select(
        *groups,
        value,
        "_range",
        *count_cols,
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in count_cols],
    )
    out = inside.join(F.broadcast(per_range), [*groups, "_range"])

    def below_name(c: str) -> str:
        return "below" if c == "cnt" else c.replace("_cnt", "_below")

    return out.select(
        *keep_groups,
        value,
        *count_cols,
        *[(F.col(f"_before_{c}") + F.col(f"_in_{c}")).alias(below_name(c)) for c in count_cols],
    )


def average_ranks(
    df: DataFrame, groups: list[str], value: str, n_ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Rows of ``df`` (non-null ``value``) with ``rank`` (ties share the average) and ``min_rank``.

    The per-value ranks are joined back on (groups, value); a value repeated
    on many rows is one key, which adaptive skew handling splits.
    """
    ranks = value_counts_below(df, groups, value, n_ranges).select(
        *groups,
        value,
        (F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)).alias("rank"),
        (F.col("below") + 1).alias("min_rank"),
    )
    return df.filter(F.col(value).isNotNull()).join(ranks, [*groups, value])
