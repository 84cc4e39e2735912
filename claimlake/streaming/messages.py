"""Claim lines as keyed messages, and ingesting them back as a stream.

A message carries ``key`` (the record's claim_id, null when corrupt or
absent), ``value`` (the line text unchanged) and ``timestamp`` (arrival time),
plus ``feed_file`` and ``line_number`` as headers. Messages can go to any
sink Spark writes; :func:`publish_messages` writes them as JSON files, a topic
a file stream source can read. With a Kafka connector on the classpath the
same columns go to ``df.write.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.sources import feed

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
    ]
)


def claim_messages(lines: DataFrame) -> DataFrame:
    """One message per non-blank landed line, keyed by its claim_id."""
    records = feed.parsed_lines(lines, ("claim_id",))
    return records.select(
        F.when(~F.col("is_corrupt"), feed.field_text(F.col("_texts"), "claim_id")).alias("key"),
        F.col("line").alias("value"),
        F.col("received_at").alias("timestamp"),
        "feed_file",
        "line_number",
    )


# Timestamps keep their microseconds, which decide the order of arrival.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def publish_messages(messages: DataFrame, topic: str) -> None:
    """Append messages to a file topic (JSON lines)."""
    messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).json(topic)


def message_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a file topic, in the order files were published."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(topic)


def as_lines(messages: DataFrame) -> DataFrame:
    """Messages back in the landed-lines shape the batch jobs read."""
    return messages.select(
        "feed_file",
        "line_number",
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )


def ingest_messages(messages: DataFrame) -> DataFrame:
    """Parse each message value as the tolerant scan does; works on streams and batches."""
    records = feed.raw_records(as_lines(messages))
    return records.select(
        "feed_file",
        "line_number",
        F.when(~F.col("is_corrupt"), F.col("claim_id")).alias("key"),
        F.col("line").alias("value"),
        F.col("received_at").alias("timestamp"),
        "is_corrupt",
    )


def run_ingest(spark: SparkSession, topic: str, sink: str, checkpoint: str) -> None:
    """Ingest every message published so far into a Parquet sink, then stop.

    The checkpoint records which topic files were read, so a later run picks
    up only new messages and a restart after a stop neither loses nor repeats
    any (the file sink commits each batch exactly once).
    """
    query = (
        ingest_messages(message_stream(spark, topic))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
