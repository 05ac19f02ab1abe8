"""Stored sets in buckets by ticker, which later jobs read without shuffling them.

A ticker's rows all lie in one bucket, so windows and groups by ticker run where
the rows are read. Spark knows buckets from its catalog only: a set is entered
there while it is written or opened and taken out again at once. The files stay
ordinary Parquet that any reader can open by path; a marker file beside them
names the number of buckets.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import paths

#: A new set gets a bucket for each core of the cluster, and more where buckets would have more rows than this.
ROWS_PER_BUCKET = 2_000_000
MARKER = "_buckets_"


def enough_buckets(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_BUCKET))


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of a stored set; None for a set without."""
    marked = [name for name in paths.list_names(spark, path) if name.startswith(MARKER)]
    return int(marked[0].removeprefix(MARKER)) if marked else None


@contextmanager
def _catalog_entry(spark: SparkSession) -> Iterator[str]:
    """A new table name; the table is dropped at the end, which leaves files at a path of their own alone."""
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write ``df`` in ``buckets`` buckets by ticker, each sorted by ticker and date, and return the stored set.

    Rows that already are in so many partitions by ticker aren't shuffled again. A set without rows has no buckets.
    """
    spark = df.sparkSession
    by_ticker = df.repartition(buckets, "ticker").write.bucketBy(buckets, "ticker").sortBy("ticker", "date")
    with _catalog_entry(spark) as name:
        by_ticker.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    if not any(name.startswith("part-") for name in paths.list_names(spark, path)):
        # Buckets without rows have no files, and so no columns.
        df.limit(0).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    paths.touch(spark, f"{path}/{MARKER}{buckets}")
    return read_buckets(spark, path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """A stored set, partitioned by ticker if it has buckets."""
    plain, buckets = spark.read.parquet(path), bucket_count(spark, path)
    if buckets is None:
        return plain
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in plain.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _catalog_entry(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY (ticker) SORTED BY (ticker, date) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)
