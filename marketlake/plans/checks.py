"""Validation and profiling jobs over the broker panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import cleaning, profiling, quality
from marketlake.operators.features import MODEL_FEATURES
from marketlake.plans.research import bars, cleaned_panel, feature_panel, normalize_broker_bars
from marketlake.sources import broker, sinks
from marketlake.sources import reference as ref
from marketlake.sources.tables import read_table


def universe(spark: SparkSession, root: str, name: str) -> DataFrame:
    return ref.universe_members(read_table(spark, root, "universe_members"), name)


def equity_universe(spark: SparkSession, root: str, name: str = "core") -> DataFrame:
    """Panel rows of the instruments in a named universe."""
    return ref.equity_universe(normalize_broker_bars(spark, root), universe(spark, root, name))


def backfill_input(spark: SparkSession, root: str, name: str = "broad", start="2020-01-02", end="2025-12-31") -> tuple[DataFrame, DataFrame]:
    """Panel rows of a universe within the backfill range, and the expected tickers."""
    members = universe(spark, root, name)
    rows = cleaning.date_range(normalize_broker_bars(spark, root), start, end)
    return ref.equity_universe(rows, members), members


def validate_backfill(spark: SparkSession, root: str, name: str = "broad", start="2020-01-02", end="2025-12-31") -> DataFrame:
    """Findings on a universe's stitched history before cleaning, and on landings without a readable day.

    The stitched rows are stored once: the checks are several passes over them.
    """
    rows, members = backfill_input(spark, root, name, start, end)
    findings = quality.validate_backfill(sinks.materialize(rows, "stitched_history"), members)
    landed = ref.equity_universe(broker.landings(bars(spark, root)), members)
    return findings.unionByName(quality.unreadable_date_findings(landed))


def validate_daily(
    spark: SparkSession, root: str, name: str = "broad", since="2024-06-28", as_of="2024-07-31"
) -> DataFrame:
    """Findings on the bars of a daily run dated after ``since`` up to ``as_of``.

    The new rows are few and read by several checks, so they are stored once.
    """
    members = universe(spark, root, name)
    panel = normalize_broker_bars(spark, root)
    rows = panel.filter((F.col("date") > cleaning.as_date(since)) & (F.col("date") <= cleaning.as_date(as_of)))
    new = sinks.materialize(ref.equity_universe(rows, members), "daily_new_rows")
    return quality.validate_daily(new, members, as_of)


def validate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail per instrument on strict price rules."""
    return quality.validate_strict(normalize_broker_bars(spark, root))


def validate_time_range(
    spark: SparkSession, root: str, expected_start="2020-01-02", expected_end="2025-12-31", min_coverage: float = 0.9
) -> DataFrame:
    """Whether each instrument has enough bars for the expected range."""
    return quality.validate_time_range(normalize_broker_bars(spark, root), expected_start, expected_end, min_coverage)


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, instruments, date span and years of history of the cleaned panel."""
    return profiling.panel_summary(cleaned_panel(spark, root))


def observation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of present and missing closes per instrument."""
    return profiling.observation_stats(normalize_broker_bars(spark, root))


def approx_observation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Same as observation_stats with approximate quartiles."""
    return profiling.observation_stats(normalize_broker_bars(spark, root), approx=True)


def coverage_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Close coverage relative to the best-covered instrument."""
    return profiling.coverage_buckets(normalize_broker_bars(spark, root))


def low_coverage_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Instruments under half the closes of the best-covered one."""
    return profiling.low_coverage_tickers(normalize_broker_bars(spark, root))


def approx_daily_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct instruments per trading date.

    Every landing stands for a bar of its (ticker, date), so the estimate is
    taken straight from the landings: no shuffle of the panel is needed.
    """
    return profiling.approx_daily_breadth(broker.dated_landings(bars(spark, root)))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the model features with the five-day forward return."""
    return profiling.feature_correlation(feature_panel(spark, root), MODEL_FEATURES, horizon=5)

