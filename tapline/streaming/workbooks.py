"""Streaming ingest of sales workbooks as they land in a folder.

The folder is read with the ``binaryFile`` stream source, so each file is
picked up once and its progress is kept in the checkpoint.  Every micro-batch
decodes its workbooks (one per task) and writes the decoded rows plus one
marker row per file into a partition named after the batch id: a batch
replayed after a stop rewrites its own partition, so no file is lost or
staged twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources import workbook
from tapline.sources.store import TableStore
from tapline.streaming.sales import _run

WORKBOOK_STREAM_BATCHES = "stg.workbook_stream_batches"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1, path_prefix: tuple[str, str] | None = None
) -> DataFrame:
    """Files landing in ``folder`` as a stream of (path, modification_time, length, content).

    ``path_prefix`` optionally rewrites the storage prefix of each path to
    the name the landing folder is known by, e.g. ``("file:/mnt/in", "/in")``.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    path = F.col("path")
    if path_prefix is not None:
        path = F.regexp_replace(path, "^" + re.escape(path_prefix[0]), path_prefix[1])
    return files.select(
        path.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def stream_workbooks(stream: DataFrame, store: TableStore, checkpoint: str):
    """Decode arriving workbooks into the staging batches table."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        decoded = workbook.decode_workbooks(batch).withColumn("epoch", F.lit(epoch))
        store.overwrite_partitions(decoded, WORKBOOK_STREAM_BATCHES, ["epoch"])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer)


def streamed_workbook_rows(store: TableStore) -> DataFrame:
    """Staged rows of every workbook decoded by the stream."""
    return workbook.staged_rows(store.read(WORKBOOK_STREAM_BATCHES).drop("epoch"))


def streamed_quarantine(store: TableStore) -> DataFrame:
    """Workbooks the stream could not read, with the reason."""
    return workbook.unreadable_files(store.read(WORKBOOK_STREAM_BATCHES).drop("epoch"))
