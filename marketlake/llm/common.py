"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import find_package, fresh_folder, shared_root

#: Words are separated by ASCII white space only: tab to carriage return, and space.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, for results that several steps read.

    Spark's cleaner removes the files when the result is no longer referenced
    and ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def listed(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """The rows written to a new folder and read back: Spark knows the size of such a list before it plans a join with it."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def text_key() -> Column:
    """SHA-256 of the text in 32 bytes, which tells apart rows that share a doc_id, or have none."""
    return F.unhex(F.sha2("text", 256))


def without(docs: DataFrame, dropped: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` that agree with none of the ``dropped`` ones (doc_id, text_key) in both doc_id and ``key``.

    Documents that share a doc_id, or have none, are thus dropped one by one. A
    doc_id that occurs once needs no key, which keeps the usual list so short
    that the documents often needn't be shuffled.
    """
    gone = listed(
        dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("text_key").alias("_dropped_key")).distinct(), "dropped"
    )
    ids = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_dropped_id")).count()
    repeated = stored(ids.where("count > 1").select("_dropped_id"))
    only_without_id = F.when(F.col("_dropped_id").isNull(), F.col("_dropped_key")).alias("_dropped_key")
    lists = [
        (gone.join(repeated, "_dropped_id", "left_anti").select("_dropped_id", only_without_id), F.when(docs["doc_id"].isNull(), key)),
        (gone.join(repeated, "_dropped_id", "left_semi"), key),
    ]
    kept = docs
    for rows, own_key in lists:
        rows = listed(rows, "dropped")
        same = docs["doc_id"].eqNullSafe(rows["_dropped_id"]) & own_key.eqNullSafe(rows["_dropped_key"])
        kept = kept.join(rows, same, "left_anti")
    return kept


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    find_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words, found by shrinking each word and the space around it to one character."""
    shrunk = F.regexp_replace(text, f"[{SPACE}]*+[^{SPACE}]++[{SPACE}]*+", "x")
    return F.when(text.rlike(f"[^{SPACE}]"), F.char_length(shrunk)).otherwise(0).cast("long")
