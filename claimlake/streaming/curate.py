"""Streamed curation and quality reporting over a message stream.

Each micro-batch runs the batch pipeline of :func:`claimlake.plans.jobs.process_batch`:
validate, deduplicate against every claim_id accepted by an earlier batch (for
all time, no watermark), curate, quarantine, and count for the report. Each
batch writes only its own ``batch_id`` folders, so a batch replayed after a
failure overwrites itself, and the checkpoint lets a restarted query continue
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans import jobs
from claimlake.streaming.messages import as_lines, message_stream


def run_curation(spark: SparkSession, topic: str, root: str, checkpoint: str) -> None:
    """Process every message published so far, then stop (``availableNow``)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.process_batch(as_lines(batch), root, int(batch_id))

    query = (
        message_stream(spark, topic)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def curated_rows(spark: SparkSession, root: str) -> DataFrame:
    """All curated rows appended so far."""
    return jobs.read_backfill(spark, root)


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report over every batch processed so far."""
    return jobs.report_from_batches(spark, root)
