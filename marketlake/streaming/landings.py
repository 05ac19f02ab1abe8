"""Keeping bar tables current from a stream of landings.

Landed broker bar files are read with the Structured Streaming file source.
Each micro-batch gives, for the keys ``(ticker, date)`` that received a landing,
the one with the greatest ``(fetched_at, request_id)``. Those rows are written into a delta folder
named by the batch id, so a replayed batch rewrites the same folder and a
restart from the checkpoint neither loses nor repeats a landing. The keyed
table is the latest row per key over the deltas. It is all the state there is:
the stream itself keeps none beside the list of files it has read.

The cost of a micro-batch is proportional to the landings it carries, not to
the size of the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import BAR_COLUMNS, nan_to_null
from marketlake.sources import buckets, paths, sinks
from marketlake.sources.broker import dated_landings, landing_order
from marketlake.sources.tables import read_table, table_path

STAMPED_COLUMNS = ["ticker", "date", "sec_type", *BAR_COLUMNS, "fetched_at", "request_id"]
PANEL_COLUMNS = ["ticker", "date", "sec_type", *BAR_COLUMNS]


def landing_stream(spark: SparkSession, root: str, name: str = "broker_bars", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed rows of one table (a folder of files, or one file inside ``root``)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if paths.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def winning_landings(landed: DataFrame) -> DataFrame:
    """Per (ticker, date) the latest of some landings, with its stamp; NaN prices as NULL."""
    # The order of landings holds all values, so they travel once.
    latest = F.max(landing_order([*BAR_COLUMNS, "sec_type"])).alias("w")
    return landed.groupBy("ticker", "date").agg(latest).select("ticker", "date", *[f"w.{c}" for c in STAMPED_COLUMNS[2:]])


def delta_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id:012d}")


def write_delta(landed: DataFrame, table: str, batch_id: int, count: int | None = None) -> None:
    """Write the latest landing of each key of a micro-batch; a replay of the batch overwrites the same folder.

    With ``count``, the rows lie in so many buckets by ticker.
    """
    path = delta_path(table, batch_id)
    if count is None:
        winning_landings(landed).write.mode("overwrite").parquet(path)
    else:
        buckets.write_buckets(winning_landings(landed.repartition(count, "ticker")), path, count)


def _empty_keyed(spark: SparkSession) -> DataFrame:
    schema = (
        "ticker string, date date, sec_type string, open double, high double, low double, close double, "
        "volume double, fetched_at timestamp, request_id bigint"
    )
    return spark.createDataFrame([], schema)


def bucket_count(spark: SparkSession, table: str) -> int:
    """Number of buckets of the keyed table's first batch."""
    return buckets.bucket_count(spark, delta_path(table, 0)) or buckets.enough_buckets(spark, 0)


def base_folder(table: str) -> str:
    """Where compacted snapshots of the keyed table live, one committed version per compaction."""
    return table + "_base"


def read_keyed(
    spark: SparkSession,
    table: str,
    where: Column | None = None,
    before_batch: int | None = None,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """The keyed table: per (ticker, date) the row with the latest stamp.

    Rows come from the latest compacted snapshot, if any, and the deltas of
    later batches (older deltas are pruned by their ``batch`` folder).
    ``where`` (a condition on ``date`` or ``ticker``) is applied before the
    rows are combined, so it reaches the Parquet reader and only matching
    keys are aggregated; so are only the keys of ``tickers`` (column ``ticker``),
    if given. ``before_batch`` gives the table as it was before that batch.
    """
    parts, tables = [], []
    until = before_batch if before_batch is not None else 2**62
    bases = [v for v in sinks.versions(spark, base_folder(table)) if int(os.path.basename(v)[1:]) < until]
    base = bases[-1] if bases else None
    after = -1
    if base is not None:
        after = int(os.path.basename(base)[1:])
        parts.append(spark.read.parquet(base).select(*STAMPED_COLUMNS))
        tables.append(base)
    batches = [int(n.removeprefix("batch=")) for n in paths.list_names(spark, table) if n.startswith("batch=")]
    if batches:
        deltas = spark.read.parquet(table)
        parts.append(deltas.filter((F.col("batch") > after) & (F.col("batch") < until)).select(*STAMPED_COLUMNS))
        tables += [delta_path(table, b) for b in batches if after < b < until]
    if not parts:
        return _empty_keyed(spark)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if len(tables) == 1:
        rows = buckets.read_buckets(spark, tables[0]).select(*STAMPED_COLUMNS)
    if where is not None:
        rows = rows.filter(where)
    if tickers is not None:
        rows = rows.join(tickers, "ticker", "left_semi")
    # A single snapshot or delta already has one row per key.
    return winning_landings(rows) if len(tables) > 1 else rows


def compact(spark: SparkSession, table: str, batch_id: int) -> str:
    """Write the keyed table as of ``batch_id`` as a snapshot, so reads skip the deltas it covers.

    Rerunning a compaction for the same batch rewrites the same version.
    """
    path = sinks.version_path(base_folder(table), batch_id)
    read_keyed(spark, table).select(*STAMPED_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def as_panel(keyed: DataFrame) -> DataFrame:
    """Keyed rows in panel form: NaN prices as NULL, stamp dropped."""
    return keyed.select("ticker", "date", "sec_type", *[nan_to_null(c).alias(c) for c in BAR_COLUMNS])


def run_upserts(
    spark: SparkSession,
    root: str,
    work: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> str:
    """Consume all available landings into the keyed table under ``work``; returns the table folder.

    ``on_batch(changed, batch_id)`` runs after each batch's delta is written,
    with the latest landing of each key in the batch, for jobs that react to new bars. Every
    ``compact_every`` batches the table is compacted into a snapshot, which
    bounds the deltas a read has to combine. The first batch may hold years of landings: it is
    stored in buckets by ticker, so that reading a ticker's history needs no shuffle.
    """
    table = os.path.join(work, "bars")
    checkpoint = os.path.join(work, "checkpoint")

    def each_batch(landed: DataFrame, batch_id: int) -> None:
        count = buckets.enough_buckets(spark, read_table(spark, root, "broker_bars").count()) if batch_id == 0 else None
        write_delta(landed, table, batch_id, count)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table, batch_id)
        if on_batch is not None:
            on_batch(spark.read.parquet(delta_path(table, batch_id)), batch_id)

    stream = dated_landings(landing_stream(spark, root, max_files_per_trigger=max_files_per_trigger))
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def bars_upsert_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Run the upsert stream to the end of the available landings and return the keyed bar table."""
    table = run_upserts(spark, root, work)
    return as_panel(read_keyed(spark, table))

