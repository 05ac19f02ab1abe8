"""Streaming forms of the daily jobs.

Both run on the keyed bar table that :mod:`marketlake.streaming.landings`
maintains, reacting to the keys each micro-batch changed:

* ``daily_validation_stream`` re-validates only the trading days whose bars
  changed and stores their findings per batch; the current findings of a day
  are those of the latest batch that touched it, so late landings revise the
  day they belong to.
* ``daily_update_stream`` applies each trigger's new bars as one daily update
  step to the tickers they belong to and publishes the result as a new
  production version, only when the new rows pass validation.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import PRICE_COLUMNS
from marketlake.operators import cleaning, quality
from marketlake.operators.cleaning import as_date
from marketlake.plans import jobs
from marketlake.sources import reference as ref
from marketlake.sources import buckets, paths, sinks
from marketlake.sources.tables import read_table
from marketlake.streaming.landings import as_panel, bucket_count, read_keyed, run_upserts, winning_landings

log = logging.getLogger(__name__)

# First day of the history that the production set is built from.
HISTORY_START = "2020-01-02"
FINDINGS_BY_DAY = ["date", "check", "severity", "ticker", "column_name", "n"]


def daily_validation_stream(spark: SparkSession, root: str, work: str, universe: str = "broad") -> DataFrame:
    """Per-day findings kept current as landings arrive; returns the findings after all landings."""
    members = ref.universe_members(read_table(spark, root, "universe_members"), universe)
    table = os.path.join(work, "bars")
    findings_table = os.path.join(work, "findings")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        # The days a batch touches are bounded by the calendar; filtering on them
        # lets the keyed table be read only for those days.
        touched = [r[0] for r in ref.equity_universe(changed, members).select("date").distinct().collect()]
        if not touched:
            return
        rows = ref.equity_universe(as_panel(read_keyed(spark, table, F.col("date").isin(touched))), members)
        with sinks.temporary_copies(spark):
            rows = sinks.materialize(rows, "revalidated_days")
            found = quality.per_day_findings(rows, members).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            found.write.mode("overwrite").parquet(os.path.join(findings_table, f"batch={batch_id:012d}"))

    run_upserts(spark, root, work, on_batch)
    return current_findings(spark, findings_table)


def current_findings(spark: SparkSession, findings_table: str) -> DataFrame:
    """For each day, the findings of the latest batch that re-validated it."""
    if not any(n.startswith("batch=") for n in paths.list_names(spark, findings_table)):
        return spark.createDataFrame([], "date date, check string, severity string, ticker string, column_name string, n bigint")
    found = spark.read.parquet(findings_table).drop("batch")
    latest = F.max("batch_id").over(Window.partitionBy("date"))
    return found.withColumn("_latest", latest).filter(F.col("batch_id") == F.col("_latest")).select(*FINDINGS_BY_DAY)


def daily_update_stream(
    spark: SparkSession,
    root: str,
    work: str,
    universe: str = "broad",
    mark=jobs.DEFAULT_MARK,
    as_of=jobs.DEFAULT_AS_OF,
) -> DataFrame:
    """Daily update driven by arriving landings; returns the last published production version.

    Every batch that changes a member's bar up to ``as_of`` publishes a version:
    the production set as of ``mark``, built from the bars known by now, with
    the newer bars applied. Late corrections of older bars thus reach it, and a
    restart at any point ends with what the batch job gives. Batches without a
    changed bar publish nothing.

    Only tickers with a changed bar are cleaned and given features again; the
    other rows are those of the version before. All tickers are, when the last
    stored day itself changes, as it decides which bars are new.
    """
    members = ref.universe_members(read_table(spark, root, "universe_members"), universe)
    update = _IncrementalUpdate(spark, work, members, as_date(mark), as_date(as_of))
    run_upserts(spark, root, work, update.on_batch)
    latest = sinks.latest_version(spark, update.production)
    if latest is None:
        no_rows = as_panel(read_keyed(spark, update.bars)).select(*jobs.STORED_COLUMNS)
        return jobs.empty_production(no_rows).select(*jobs.PRODUCTION_COLUMNS)
    return jobs.read_set(spark, latest, jobs.PRODUCTION_COLUMNS)


class _IncrementalUpdate:
    """Batches applied to the production set, ticker by ticker.

    Folders under ``work``: ``production`` (published versions), ``marks`` (the last
    stored day of every ticker, a version for each batch that changed one) and
    ``changed`` (tickers by batch). Versions are numbered by batch, so a repeated batch writes its own again.
    """

    def __init__(self, spark: SparkSession, work: str, members: DataFrame, mark: Column, as_of: Column):
        self.spark, self.members, self.mark, self.as_of = spark, members, mark, as_of
        self.bars, self.production = os.path.join(work, "bars"), os.path.join(work, "production")
        self.marks, self.changed = os.path.join(work, "marks"), os.path.join(work, "changed")
        self.in_time = (F.col("date") >= as_date(HISTORY_START)) & (F.col("date") <= as_of)

    def member_bars(self, tickers: DataFrame, where: Column) -> DataFrame:
        return as_panel(read_keyed(self.spark, self.bars, self.in_time & where, tickers=tickers))

    def on_batch(self, landed: DataFrame, batch_id: int) -> None:
        with sinks.temporary_copies(self.spark):
            self.publish(landed, batch_id)

    def publish(self, landed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        landed = landed.filter(self.in_time).join(self.members, "ticker", "left_semi")
        known = read_keyed(self.spark, self.bars, self.in_time, batch_id, landed.select("ticker").distinct())
        # A landing older than the known one of its day changes nothing.
        changed = landed
        if not known.isEmpty():
            now = winning_landings(known.unionByName(landed.select(*known.columns)))
            changed = as_panel(now).exceptAll(as_panel(known))
        changed = changed.select("ticker").distinct()
        changed = sinks.write_and_read(changed, sinks.version_path(self.changed, version))
        if changed.isEmpty():
            return
        last = self.last_stored_day(changed, version)
        if last is None:
            log.warning("batch %d skipped: no bars up to the mark", batch_id)
            return
        new = self.member_bars(self.members, F.col("date") > last).select(*jobs.STORED_COLUMNS)
        count = bucket_count(self.spark, self.bars)
        new = buckets.write_buckets(new, sinks.copy_folder(self.spark, "new_rows"), count)
        if quality.has_critical(quality.validate_daily(new, self.members, self.as_of)):
            log.warning("batch %d skipped: critical findings on its new rows", batch_id)
            return
        before = sinks.latest_version(self.spark, self.production, below=version)
        tickers, rest = self.members, None
        if before is not None and self.day_of(sinks.version_number(before)) == last:
            # Batches that were skipped since then left their changes to this one.
            skipped = range(sinks.version_number(before) + 1, version + 1)
            paths = [p for p in sinks.versions(self.spark, self.changed) if sinks.version_number(p) in skipped]
            tickers = self.spark.read.parquet(*paths).distinct()
            rest = jobs.read_set(self.spark, before, jobs.PRODUCTION_COLUMNS).join(tickers, "ticker", "left_anti")
        history = self.member_bars(tickers, F.col("date") <= self.mark).select(*jobs.STORED_COLUMNS)
        stored = cleaning.retention(cleaning.process_prices(history), self.mark).select(*jobs.STORED_COLUMNS)
        # In the same buckets, stored and new rows of a ticker meet without a shuffle.
        stored = buckets.write_buckets(stored, sinks.copy_folder(self.spark, "stored_rows"), count)
        updated = jobs.production_rows(stored, new.join(tickers, "ticker", "left_semi"), self.as_of)
        jobs.write_set(updated if rest is None else rest.unionByName(updated), sinks.version_path(self.production, version))

    def last_stored_day(self, changed: DataFrame, version: int) -> dt.date | None:
        """The last day that the set as of the mark has; brings the tickers' own last days up to date.

        A ticker without any price up to the mark isn't in that set.
        """
        priced = F.max(F.coalesce(*PRICE_COLUMNS).isNotNull()).alias("priced")
        days = self.member_bars(changed, F.col("date") <= self.mark).groupBy("ticker").agg(F.max("date").alias("last"), priced)
        days = cleaning.retention(days.filter("priced"), self.mark, time="last").select("ticker", "last")
        before = sinks.latest_version(self.spark, self.marks, below=version)
        if before is not None:
            days = days.unionByName(self.spark.read.parquet(before).join(changed, "ticker", "left_anti"))
        sinks.write_parquet(days, sinks.version_path(self.marks, version))
        return self.day_of(version)

    def day_of(self, version: int) -> dt.date | None:
        return self.spark.read.parquet(sinks.version_path(self.marks, version)).agg(F.max("last")).first()[0]
