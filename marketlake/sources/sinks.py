"""Writing datasets.

Outputs go to fresh folders, never over the data a plan reads: a job writes
a new version and readers switch to it, so a failed or replayed job leaves the
previous version whole. Reading a written dataset back also cuts the lineage
of long plans, which keeps recovery after a lost executor cheap.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import fresh_folder
from marketlake.sources import paths

COMMITTED = "_SUCCESS"
# Folders of the copies that the running job made.
_job_copies: ContextVar[list[str] | None] = ContextVar("job_copies", default=None)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written dataset."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Removes the copies that :func:`materialize` makes within the block when the block ends, also by an error.

    For jobs that store what they return: nothing that outlives the block may
    still read a copy. Published versions are no copies and stay. Copies that
    other threads make within the block stay too.
    """
    copies: list[str] = []
    outer = _job_copies.set(copies)
    try:
        yield
    finally:
        _job_copies.reset(outer)
        for path in copies:
            paths.remove(spark, path)


def copy_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root; within :func:`temporary_copies`, it goes when the job ends."""
    path = fresh_folder(spark, purpose)
    if (copies := _job_copies.get()) is not None:
        copies.append(path)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and return the stored copy.

    Used where a plan branches into several passes over the same rows: each
    pass then scans the stored table instead of recomputing it, and lineage
    for recovery starts at that table. Within :func:`temporary_copies`, the copy
    goes when the job ends.
    """
    return write_and_read(df, copy_folder(df.sparkSession, purpose))


def raw_dataset_path(root: str, name: str, run_date: dt.date | None = None) -> str:
    """Folder of a raw dataset stamped with its run date: ``<root>/raw/<name>_<YYYYMMDD>``."""
    run_date = run_date or dt.date.today()
    return os.path.join(root, "raw", f"{name}_{run_date:%Y%m%d}")


def write_csv_file(df: DataFrame, path: str) -> str:
    """Write one delimited text file with a header line.

    A single file is written by one task, so this is meant for lists whose size
    is bounded (index constituents), not for panels.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder was written completely (its commit marker exists)."""
    return paths.exists(spark, os.path.join(path, COMMITTED))


def versions(spark: SparkSession, base: str) -> list[str]:
    """Committed version folders under ``base``, oldest first (names sort by version)."""
    names = [n for n in paths.list_names(spark, base) if n.startswith("v")]
    return [os.path.join(base, n) for n in names if is_committed(spark, os.path.join(base, n))]


def version_path(base: str, number: int) -> str:
    return os.path.join(base, f"v{number:010d}")


def version_number(path: str) -> int:
    return int(os.path.basename(path)[1:])


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """The latest committed version, or the latest with a number ``below`` the given one."""
    v = [path for path in versions(spark, base) if below is None or version_number(path) < below]
    return v[-1] if v else None


def next_version(spark: SparkSession, base: str) -> str:
    """Folder for the version after the latest committed one: nothing that readers may use is overwritten."""
    latest = latest_version(spark, base)
    return version_path(base, 0 if latest is None else version_number(latest) + 1)


def write_report(spark: SparkSession, counts: dict[str, int], path: str) -> DataFrame:
    """Store a job's counts as a small table (name, value)."""
    return write_and_read(spark.createDataFrame(list(counts.items()), "name string, value bigint"), path)
