"""Continuous comment ingest from a landing folder into the comment store.

Each micro-batch is conformed, rows without a key are rejected, repeats
inside the batch are reduced to one row per key, and only keys the store lacks
are appended (the stored row wins).  There is no watermark: a row that arrives
months late is still stored.  Progress lives in the checkpoint folder; a
replayed micro-batch finds its keys already stored and appends nothing, so a
restart neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerlake.functions.columns import utc_date_of_epoch
from tickerlake.operators.clean import store_comments
from tickerlake.operators.threads import thread_comments
from tickerlake.schemas import RAW_COMMENT_SCHEMA, THREAD_RECORD_SCHEMA
from tickerlake.session import cut_lineage
from tickerlake.sources.store import append_new_keys

COMMENT_KEYS = ("created_utc", "id")


def landed_json(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing)


def conformed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed comment files as a stream of store rows with their UTC day."""
    raw = landed_json(spark, landing, RAW_COMMENT_SCHEMA, max_files_per_trigger)
    return store_comments(raw).withColumn("date", utc_date_of_epoch("created_utc"))


def store_batch(spark: SparkSession, batch: DataFrame, store_path: str, reject_path: str | None = None, batch_id: int = 0) -> None:
    """Insert one micro-batch, a written table: reject NULL keys, one row per key, append new keys only.

    Rejects go to a folder of their own per batch id, overwritten when a
    batch is replayed, so a restart does not repeat them.
    """
    keyed = F.col("created_utc").isNotNull() & F.col("id").isNotNull()
    if reject_path:
        batch.where(~keyed).write.mode("overwrite").json(f"{reject_path}/batch_id={batch_id}")
    append_new_keys(spark, store_path, batch.where(keyed), COMMENT_KEYS, "date", prefer=["retrieved_on"])


def start_live_ingest(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    reject_path: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the landed files are consumed."""
    stream = conformed_stream(spark, landing, max_files_per_trigger)

    def _each(batch: DataFrame, batch_id: int) -> None:
        landed = cut_lineage(batch, "landed", compression="zstd")  # parsed once
        store_batch(spark, landed, store_path, reject_path, batch_id)

    return start_batches(stream, _each, checkpoint, available_now)


def start_thread_ingest(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    reject_path: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Like ``start_live_ingest``, for thread records whose comments are nested in containers."""

    def _each(batch: DataFrame, batch_id: int) -> None:
        comments = thread_comments(batch).withColumn("date", utc_date_of_epoch("created_utc"))
        store_batch(spark, comments, store_path, reject_path, batch_id)

    return start_batches(landed_json(spark, landing, THREAD_RECORD_SCHEMA, max_files_per_trigger), _each, checkpoint, available_now)


def start_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
