"""Batch jobs that build and maintain the stored price sets.

* ``backfill``: a universe's full history from landed bars, validated, cleaned
  and written as a research set and a two-year production set.
* ``daily_update``: new bars appended to the production set, revalidated,
  trimmed to two years, cleaned and given features, published as a new
  version so the set being read is never overwritten.

The gates are small actions on findings; everything else is one lazy plan per
write. Research sets are partitioned by year so retention filters prune files.
Production sets lie in buckets by ticker, so that a daily update shuffles its
new rows only, not two years of history.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import BAR_COLUMNS
from marketlake.operators import cleaning, features, quality
from marketlake.operators.cleaning import CLEAN_COLUMNS, as_date, cleaning_report
from marketlake.operators.features import FEATURE_COLUMNS
from marketlake.session import fresh_folder
from marketlake.sources import broker, buckets, sinks
from marketlake.sources import reference as ref
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)

STORED_COLUMNS = ["ticker", "date", *BAR_COLUMNS]
PRODUCTION_COLUMNS = [*CLEAN_COLUMNS, *FEATURE_COLUMNS]
# The stored set that a daily update continues by default, and the day it is brought up to.
DEFAULT_MARK, DEFAULT_AS_OF = "2024-04-30", "2025-04-30"


@dataclass
class JobResult:
    """What a job did: its output (possibly empty), findings and counters."""

    output: DataFrame
    findings: DataFrame | None = None
    stopped: bool = False
    counts: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)


def _empty(spark: SparkSession, columns: list[str], like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.select(*columns).schema)


def write_set(df: DataFrame, path: str) -> DataFrame:
    """Write a price set partitioned by year and return it read back, without the year column.

    Rows are sorted by ticker and date within each task before writing, so
    Parquet row groups carry tight ticker ranges and later reads of a few
    instruments skip most of each file.
    """
    ordered = df.withColumn("year", F.year("date")).sortWithinPartitions("year", "ticker", "date")
    sinks.write_parquet(ordered, path, partition_by=["year"])
    return read_set(df.sparkSession, path, df.columns)


def read_set(spark: SparkSession, path: str, columns: list[str] = STORED_COLUMNS) -> DataFrame:
    """Load a stored price set, keeping ``columns``; a missing set raises ``FileNotFoundError``."""
    if not sinks.is_committed(spark, path):
        raise FileNotFoundError(f"no stored set at {path}")
    return buckets.read_buckets(spark, path).select(*columns)


def universe_rows(
    spark: SparkSession, root: str, universe: str, start=None, end=None, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Panel rows of a universe's members, and these; with ``partitions``, the rows lie in so many by ticker."""
    members = ref.universe_members(read_table(spark, root, "universe_members"), universe)
    landed = broker.landed_between(read_table(spark, root, "broker_bars"), start, end)
    return cleaning.date_range(broker.normalize_broker_bars(landed, members, partitions or False), start, end), members


def backfill(
    spark: SparkSession,
    root: str,
    universe: str = "broad",
    start="2020-01-02",
    end="2025-12-31",
    as_of=None,
    out_root: str | None = None,
) -> JobResult:
    """Validate, clean and store a universe's history; stop before writing on a critical finding.

    The research and production sets are published as the next versions under
    ``out_root``, so readers of earlier ones aren't disturbed and the fresh
    production set is the one that the next daily update continues.
    """
    count = buckets.enough_buckets(spark, read_table(spark, root, "broker_bars").count())
    rows, members = universe_rows(spark, root, universe, start, end, count)
    return backfill_rows(rows, members, as_of if as_of is not None else end, out_root, count)


def backfill_rows(rows: DataFrame, members: DataFrame, as_of, out_root: str | None = None, count: int | None = None) -> JobResult:
    """:func:`backfill` of panel rows of a universe's members, kept in ``count`` buckets."""
    spark = rows.sparkSession
    count = count or buckets.enough_buckets(spark, rows.count())
    with sinks.temporary_copies(spark):
        return _backfill_rows(rows, members, as_of, out_root or fresh_folder(spark, "backfill"), count)


def _backfill_rows(rows: DataFrame, members: DataFrame, as_of, out_root: str, count: int) -> JobResult:
    spark = rows.sparkSession
    # In buckets by ticker, the checks and the cleaning find each ticker's rows together and shuffle none.
    rows = buckets.write_buckets(rows.select(*STORED_COLUMNS), sinks.copy_folder(spark, "stitched"), count)
    findings = quality.validate_backfill(rows, members)
    findings_path = sinks.next_version(spark, os.path.join(out_root, "findings"))
    findings = sinks.write_and_read(findings, findings_path)
    if quality.has_critical(findings):
        log.error("backfill stopped: critical findings, nothing written")
        return JobResult(_empty(spark, CLEAN_COLUMNS, cleaning.process_prices(rows)), findings, stopped=True)
    clean = cleaning.process_prices(rows)
    research_path = sinks.next_version(spark, os.path.join(out_root, "research"))
    research = write_set(clean, research_path)
    production_path = sinks.next_version(spark, os.path.join(out_root, "production"))
    buckets.write_buckets(cleaning.retention(clean, as_of), production_path, count)
    counts = cleaning_report(cleaning.cleaning_steps(rows)).first().asDict()
    log.info("backfill cleaned %s", counts)
    sinks.write_report(spark, counts, sinks.next_version(spark, os.path.join(out_root, "cleaning_counts")))
    return JobResult(
        research.select(*CLEAN_COLUMNS),
        findings,
        counts=counts,
        paths={"research": research_path, "production": production_path, "findings": findings_path},
    )


def production_rows(stored: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """The production set after a daily update: stored and new rows, trimmed, cleaned and given features.

    Every ticker's rows follow from its own rows alone.
    """
    stacked = stored.select(*STORED_COLUMNS).unionByName(new.select(*STORED_COLUMNS))
    trimmed = cleaning.retention(stacked, as_of)
    return features.feature_panel(cleaning.process_prices(trimmed)).select(*PRODUCTION_COLUMNS)


def publish_update(stored: DataFrame, new: DataFrame, as_of, path: str, stored_buckets: int | None = None) -> DataFrame:
    """Write :func:`production_rows` and return the stored set.

    It keeps the number of buckets of the set before, so that only ``new`` rows
    have to move; a set without buckets gets them.
    """
    count = stored_buckets or buckets.enough_buckets(stored.sparkSession, stored.count())
    return buckets.write_buckets(production_rows(stored, new.repartition(count, "ticker"), as_of), path, count)


def daily_update(
    spark: SparkSession,
    root: str,
    universe: str = "broad",
    mark=DEFAULT_MARK,
    as_of=DEFAULT_AS_OF,
    out_root: str | None = None,
    stored_path: str | None = None,
) -> JobResult:
    """Append bars landed after the stored set's last date, revalidate, trim, clean and recompute features.

    The stored set is read from ``stored_path``, else it is the latest
    production version under ``out_root``; where there is none, a backfill that
    ends at ``mark`` builds it. The result becomes the next version, so the job
    can run every day in one folder. Nothing happens when ``as_of`` is already stored; bars
    dated on or before the stored mark are not caught up, and their count is
    reported.
    """
    out_root = out_root or fresh_folder(spark, "daily_update")
    production_root = os.path.join(out_root, "production")
    stored_path = stored_path or sinks.latest_version(spark, production_root)
    if stored_path is None:
        seed = backfill(spark, root, universe, end=mark, as_of=mark, out_root=out_root)
        if seed.stopped:
            return JobResult(seed.output.limit(0), seed.findings, stopped=True)
        stored_path = seed.paths["production"]
    stored = read_set(spark, stored_path)
    if not stored.filter(F.col("date") == as_date(as_of)).isEmpty():
        log.info("daily update: %s already stored, nothing to do", as_of)
        return JobResult(_empty(spark, PRODUCTION_COLUMNS, empty_production(stored)), None)
    last = stored.agg(F.max("date")).first()[0]
    count = buckets.bucket_count(spark, stored_path) or buckets.enough_buckets(spark, stored.count())
    rows, members = universe_rows(spark, root, universe, last, as_of, count)
    landed = broker.dated_landings(broker.landed_between(read_table(spark, root, "broker_bars"), end=last))
    late = landed.join(members, "ticker", "left_semi").filter(F.col("date") <= last).select("ticker", "date").distinct().count()
    log.info("daily update: %d landed bars dated on or before %s are not caught up", late, last)
    new = rows.filter(F.col("date") > F.lit(last))
    with sinks.temporary_copies(spark):
        new = buckets.write_buckets(new.select(*STORED_COLUMNS), sinks.copy_folder(spark, "daily_new_rows"), count)
        findings_path = sinks.next_version(spark, os.path.join(out_root, "daily_findings"))
        findings = sinks.write_and_read(quality.validate_daily(new, members, as_of), findings_path)
        if quality.has_critical(findings):
            log.error("daily update stopped: critical findings, nothing written")
            return JobResult(_empty(spark, PRODUCTION_COLUMNS, empty_production(stored)), findings, stopped=True)
        version = sinks.next_version(spark, production_root)
        published = publish_update(stored, new, as_of, version, count)
    sinks.write_report(spark, {"late_bars": late}, sinks.next_version(spark, os.path.join(out_root, "late_bars")))
    return JobResult(
        published.select(*PRODUCTION_COLUMNS),
        findings,
        counts={"late_bars": late},
        paths={"production": version, "stored": stored_path, "findings": findings_path},
    )


def empty_production(stored: DataFrame) -> DataFrame:
    """A production plan over no rows, for jobs that stop or have nothing to do."""
    return features.feature_panel(cleaning.process_prices(stored.limit(0)))


def backfill_query(spark: SparkSession, root: str) -> DataFrame:
    """Research set of the default backfill (broad universe, 2020-01-02 to 2025-12-31)."""
    return backfill(spark, root).output


def daily_update_query(spark: SparkSession, root: str) -> DataFrame:
    """Production set after the default daily update: a year of new bars on the set of DEFAULT_MARK."""
    return daily_update(spark, root).output
