"""Files that tasks write to and read from shared storage, named by URI (``file:``, ``hdfs:``, ``s3:`` and others)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches

#: Bytes of documents that a task hands to Spark at a time.
BATCH_BYTES = 2**24


def create(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def write_files(
    rows: DataFrame,
    folder: str,
    suffix: str,
    write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], int],
) -> DataFrame:
    """One file for each partition of ``rows`` that has any; returns their list: path, part and what ``write`` counted.

    Every attempt of a task writes a file of its own name, and only files of
    attempts that succeeded enter the list, which is stored beside them. Files
    of lost attempts are left over but never read.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        if (first := next(filled, None)) is None:
            return
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from filled

        with create(path) as file:
            counted = write(file, all_batches())
        yield pa.record_batch([[path], [task.partitionId()], [counted]], ["path", "part", "counted"])

    listed = map_batches(rows, written, "path string, part long, counted long")
    listed.write.parquet(f"{folder}/files")
    return rows.sparkSession.read.parquet(f"{folder}/files")


def read_files(
    listed: DataFrame, read: Callable[[str, int], Iterator[tuple]], schema: pa.Schema, spark_schema: str
) -> DataFrame:
    """Rows of ``read(path, counted in earlier files)`` for every listed file, one task for each file.

    The last column of ``schema`` holds the bytes that decide how many rows go
    into a batch.
    """
    earlier = F.coalesce(F.sum("counted").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = listed.withColumn("earlier", earlier).select("path", "earlier").repartition(max(1, listed.count()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            held, size = [], 0
            for row in read(file["path"], file["earlier"]):
                held.append(row)
                size += len(row[-1] or b"") + 100
                if size > BATCH_BYTES:
                    yield _batch(held, schema)
                    held, size = [], 0
            if held:
                yield _batch(held, schema)

    return map_batches(files, rows, spark_schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
