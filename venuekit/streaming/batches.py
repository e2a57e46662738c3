"""Building blocks for exactly-once micro-batch jobs.

Structured Streaming replays a micro-batch after a failure with the same batch id and the same
input (the source offsets are in the checkpoint). Outputs written here are keyed by that batch
id: a replay overwrites the batch's own folder instead of adding to it, and state read by a batch
only includes earlier batches, so a replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources import fs
from ..sources.tables import table_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of part files, read as a file stream.

    Files that are added to the folder become new batches. The schema is taken from the table as
    stored, never inferred per batch.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    # A stream's plain path must be a folder; a pattern may also name one file.
    return folder_stream(spark, table_path(folder, "{%s}" % name), schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream (one file or more per batch)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class BatchLog:
    """An append-only Parquet table whose rows are grouped by the batch that wrote them."""

    def __init__(self, root: str):
        self.root = root

    def _path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or on replay, rewrite) the rows of one batch."""
        df.write.mode("overwrite").parquet(self._path(batch_id))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        return spark.read.parquet(self._path(batch_id))

    def batches(self, spark: SparkSession) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, self.root) if d.startswith("batch_id="))

    def read(self, spark: SparkSession, schema: StructType, before: int | None = None) -> DataFrame:
        """Rows of all batches (or of those before ``before``); the partition column is dropped.

        Earlier batches are selected by partition pruning on ``batch_id``.
        """
        if not self.batches(spark):
            return spark.createDataFrame([], schema)
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        df = spark.read.schema(full).parquet(self.root)
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df.drop("batch_id")


def first_sightings(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key of a batch its first row so far, by ``order``, and whether the key is new; NULL equals NULL.

    The keys seen so far are kept in Spark's state store, split by key, so a batch costs as much after many others as
    at the start. It is an aggregation: each task sends one row for a key, however often that occurs. Give the
    stream to ``run_available`` with output mode 'update' and its batches to ``new_rows``.
    """
    timed = stream.select(F.struct(*order, F.struct(*stream.columns).alias("row")).alias("seen"), F.current_timestamp().alias("at"))
    grouped = timed.groupBy(*[F.col(f"seen.row.{key}").alias(f"key_{n}") for n, key in enumerate(keys)])
    # All rows of a batch carry its time, which a replay repeats.
    return grouped.agg(F.min("seen").alias("first"), (F.min("at") == F.max("at")).alias("new"))


def new_rows(batch: DataFrame) -> DataFrame:
    """From a batch of ``first_sightings`` the rows whose key no earlier batch had."""
    return batch.filter("new").select("first.row.*")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches through ``handler(df, batch_id)``, then stop.

    The checkpoint records progress, so a later run continues after the last committed batch. State is kept on
    the executors' disks and only its changes are saved with each batch.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = writer.outputMode(output_mode).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
