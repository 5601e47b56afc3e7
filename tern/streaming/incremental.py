"""Streaming aggregations and file ingestion with checkpointed progress."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tern import schemas
from tern.plans import clickstream, weblogs
from tern.plans.staging import align_schema
from tern.session import path_exists

BATCH_ID = "batch_id"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _keep_results(aggregate: DataFrame, result_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run a streaming aggregation of few groups, writing its whole result after every micro-batch.

    The running counts live in the state store under ``checkpoint``.  Each
    batch adds one small file in a folder of its own, so a result is seen
    whole or not at all, and nothing is ever removed.  A batch replayed after
    a failure adds the same rows to its folder again, which ``read_latest``
    absorbs.  Counting would start anew without the checkpoint, so results that
    have lost theirs raise ``ValueError``.
    """
    spark = aggregate.sparkSession
    if path_exists(spark, result_path) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{result_path} holds results of a stream whose progress is not in {checkpoint}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).withColumn(BATCH_ID, F.lit(batch_id)).write.mode("append").partitionBy(BATCH_ID).parquet(result_path)

    return _start(aggregate.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def read_latest(spark: SparkSession, result_path: str) -> DataFrame:
    """The result after the latest micro-batch; only that batch's folder is read."""
    results = spark.read.parquet(result_path)
    latest = max(int(re.search(rf"/{BATCH_ID}=(\d+)/", file)[1]) for file in results.inputFiles())
    return results.where(F.col(BATCH_ID) == latest).drop(BATCH_ID).distinct()


def plays_per_hour_stream(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Song plays per UTC hour of day over event-log Parquet files landing in ``landing``.

    No watermark is set: a late event still counts in its hour.  The state is
    one counter per hour of day, so it stays small however long the stream runs.
    """
    log = spark.readStream.schema(schemas.LISTEN_LOG).parquet(landing)
    return _keep_results(clickstream.hourly_plays(log), result_path, checkpoint, available_now)


def access_status_counts_stream(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Request counts per response status over log text files landing in ``landing``."""
    lines = spark.readStream.option("lineSep", "\n").text(landing)
    counts = weblogs.access_status_counts(weblogs.parse_access_log(lines))
    return _keep_results(counts, result_path, checkpoint, available_now)


def ingest_arrival_files_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                available_now: bool = True, bytes_per_batch: int = 8 << 30) -> StreamingQuery:
    """Stage monthly arrival Parquet files as they land, each exactly once, into the Parquet folder ``sink``.

    Files are read with the declared schema (surplus columns such as June's
    extras are never read).  The file sink's commit log makes every file's
    rows visible exactly once, also across restarts.  A micro-batch takes all
    files that have landed, up to ``bytes_per_batch``, so the whole cluster works on it
    and a restart repeats no more than that.
    """
    arrivals = (
        spark.readStream.schema(schemas.STAGED_ARRIVALS_WITH_SOURCE)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )
    staged = align_schema(arrivals, schemas.STAGED_ARRIVALS_WITH_SOURCE)
    writer = staged.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_ingested_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested arrivals; only files committed by the stream's log are read."""
    return spark.read.schema(schemas.STAGED_ARRIVALS_WITH_SOURCE).parquet(sink)
