"""Ingest jobs for vendor files, security-file extracts, macro series and constituent lists.

Jobs that persist a dataset write it to a fresh folder under the shared root
and return the dataset read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import fresh_folder
from marketlake.sources import reference as ref
from marketlake.sources import sinks
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)


def vendor_ingest(
    spark: SparkSession,
    root: str,
    tickers=None,
    start="2023-01-01",
    end="2026-01-01",
    out_root: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Stack the vendor's per-symbol files for a date range and save them as a raw dataset stamped with the run date."""
    panel = ref.vendor_panel(read_table(spark, root, "vendor_daily"), tickers, start, end)
    out_root = out_root or fresh_folder(spark, "vendor_ingest")
    path = sinks.raw_dataset_path(out_root, "vendor_daily", run_date)
    return sinks.write_and_read(panel, path)


def crsp_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned security file (main exchanges), as a lazy plan."""
    return ref.crsp_clean(read_table(spark, root, "crsp_daily"))


def crsp_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Clean the security-file extracts, write the research table and check it by reading it back."""
    return _stored_security_file(crsp_clean(spark, root), out_path)


def security_files_ingest(spark: SparkSession, paths: list[str], out_path: str | None = None) -> DataFrame:
    """:func:`crsp_ingest` from the delivered text extracts; nothing is written when a file lacks a column."""
    return _stored_security_file(ref.crsp_clean(ref.read_security_csv(spark, paths)), out_path)


def _stored_security_file(clean: DataFrame, out_path: str | None) -> DataFrame:
    spark = clean.sparkSession
    expected = clean.count()
    out_path = out_path or os.path.join(fresh_folder(spark, "crsp_ingest"), "crsp_daily")
    sinks.write_parquet(clean, out_path, partition_by=None)
    back = spark.read.parquet(out_path)
    n_back = back.count()
    if n_back != expected:
        raise RuntimeError(f"security file read back {n_back} rows, expected {expected}")
    log.info("security file: %d rows written to %s", n_back, out_path)
    return back


def non_numeric_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes in the numeric text columns of the security-file extracts, with row counts."""
    return ref.non_numeric_codes(read_table(spark, root, "crsp_daily"))


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values in the key numeric columns of the cleaned security file."""
    return ref.null_rates(crsp_clean(spark, root))


def crsp_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, tickers, securities and date span of the cleaned security file."""
    return ref.crsp_summary(crsp_clean(spark, root))


def macro_ingest(spark: SparkSession, root: str, series_ids=None, start=None, end=None) -> DataFrame:
    """Latest-vintage observations of the chosen macro series; skipped ids are logged."""
    out, skipped = ref.macro_series(read_table(spark, root, "macro_obs"), series_ids, start, end)
    if series_ids is not None:
        missing = [r[0] for r in skipped.collect()]
        if missing:
            log.warning("macro series without observations, skipped: %s", missing)
    return out


def macro_group_ingest(spark: SparkSession, root: str, group_names=None, start=None, end=None) -> DataFrame:
    """Observations of every series in the named macro groups (all groups by default)."""
    out, skipped = ref.macro_universe(
        read_table(spark, root, "macro_obs"), read_table(spark, root, "macro_groups"), group_names, start, end
    )
    missing = [tuple(r) for r in skipped.collect()]
    if missing:
        log.warning("listed macro series without observations, skipped: %s", missing)
    return out


def constituents_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Export the constituent list as one CSV file with a header; returns the file read back."""
    cons = read_table(spark, root, "constituents").select("symbol", "company", "sector", "date_added")
    out_path = out_path or os.path.join(fresh_folder(spark, "constituents_export"), "constituents_csv")
    sinks.write_csv_file(cons, out_path)
    schema = "symbol string, company string, sector string, date_added date"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_path)
    )


def dotted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Constituent symbols with a dot and their broker spelling."""
    return ref.dotted_symbols(read_table(spark, root, "constituents"))


def sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Constituents per sector and the number of sectors."""
    return ref.sector_counts(read_table(spark, root, "constituents"))

