"""The validate, curate, daily and backfill jobs.

Every job takes a DataFrame of landed lines (``feed_file``, ``line_number``,
``received_at``, ``line``) and output paths, writes its outputs and returns the
rows it produced. Jobs leave the caller's session running.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.operators import curate as CU
from claimlake.operators import dedup, quality, rules
from claimlake.session import checkpoint
from claimlake.sources import feed, landing, sinks
from claimlake.sources.id_table import IdTable
from claimlake.sources.landing import feed_date

VALIDATED_COLUMNS = (
    "feed_file",
    "source_line",
    *C.TEXT_FIELDS[:7],
    "claim_amount",
    "paid_amount",
    *C.TEXT_FIELDS[7:],
    "extra_json",
)


def landed_lines(spark: SparkSession, landing_root: str, arrivals: DataFrame | None = None) -> DataFrame:
    """Landed JSON-lines files read back in the landed-lines shape the jobs take.

    ``line_number`` is each line's physical position in its file, however the
    files are split. ``received_at`` comes from ``arrivals`` (``feed_file``,
    ``line_number``, ``received_at``) when the landing system records it;
    otherwise it is midnight UTC of the arrival date in the file name, so
    arrival order falls back to file date, file and line.
    """
    lines = landing.read_landed_lines(spark, landing_root).withColumnRenamed("source_line", "line_number")
    if arrivals is None:
        return lines.withColumn("received_at", F.to_utc_timestamp(feed_date(F.col("feed_file")).cast("timestamp"), "UTC"))
    times = arrivals.select("feed_file", "line_number", "received_at")
    return lines.join(times, ["feed_file", "line_number"], "left").select("feed_file", "line_number", "received_at", "line")


def contract_dispositions(
    lines: DataFrame,
    scope: tuple[str, ...] = (),
    accepted_before: DataFrame | None = None,
    skew_safe: bool = False,
) -> DataFrame:
    """Tolerant records with contract ``reasons``, ``valid`` and ``disposition``.

    ``skew_safe`` trades a second evaluation of the parsed records for
    splitting a claim_id that holds a large share of all rows.
    """
    records = rules.with_validation(feed.raw_records(lines))
    return dedup.with_disposition(records, scope, accepted_before, skew_safe)


def accepted_rounded(dispositions: DataFrame, others: bool = False) -> DataFrame:
    """Accepted records with amounts rounded to cents; with ``others`` the rest stays in too, amounts alike."""
    return CU.with_rounded_amounts(dispositions if others else dispositions.filter(F.col("disposition") == C.ACCEPTED))


def validated_json(accepted: DataFrame, with_source_file: bool = False) -> DataFrame:
    """The validated record as one JSON text: original keys and types, rounded amounts."""
    replacements = {
        "claim_amount": F.col("claim_amount"),
        "paid_amount": F.col("paid_amount"),
        "source_line": F.col("line_number"),
    }
    if with_source_file:
        replacements["source_file"] = F.col("feed_file")
    return accepted.select(sinks.sorted_object_json(F.col("_record"), replacements).alias("value"))


def validated_rows(accepted: DataFrame) -> DataFrame:
    return accepted.withColumnRenamed("line_number", "source_line").select(*VALIDATED_COLUMNS)


def validate_job(lines: DataFrame, output_path: str, report_path: str) -> DataFrame:
    """Landed lines to validated JSON lines and a quality report.

    Every non-blank line is validated against the contract and deduplicated in
    arrival order; corrupt and duplicate records count as invalid. The
    dispositions are checkpointed once so both outputs and the returned rows
    read the same materialised result.
    """
    dispositions = checkpoint(contract_dispositions(lines).drop("line", "_texts", "received_at"))
    accepted = accepted_rounded(dispositions)
    sinks.write_jsonl(validated_json(accepted), output_path)
    sinks.write_report(quality.quality_report(dispositions), report_path)
    return validated_rows(accepted)


def curate_typed(typed: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Typed claims to curated Parquet and a JSON quarantine; returns the curated rows."""
    checked = rules.with_triage(rules.with_event_times(typed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passing = checked.filter(F.col("quality_reason").isNull())
        curated = rules.with_event_year_month(dedup.survivor_per_claim(passing)).select(*CU.CURATED_COLUMNS)
        sinks.write_partitioned_parquet(curated, output_path)
        quarantine = checked.filter(F.col("quality_reason").isNotNull()).select(*CU.QUARANTINE_COLUMNS)
        sinks.write_json(quarantine, quarantine_path)
    finally:
        checked.unpersist()
    return read_curated(typed.sparkSession, output_path)


def curate_job(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Landed claim JSON, read with the fixed typed schema, to curated Parquet and a quarantine."""
    return curate_typed(feed.scan_json_typed(lines), output_path, quarantine_path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_curated_schema()).parquet(path).select(*CU.CURATED_COLUMNS)


def with_feed_date(lines: DataFrame) -> DataFrame:
    """Landed lines with their arrival date: that of a feed stored by date, else the one in the file name."""
    return lines if "feed_date" in lines.columns else lines.withColumn("feed_date", feed_date(F.col("feed_file")))


def lines_of_date(lines: DataFrame, run_date: dt.date) -> DataFrame:
    """The lines that landed on a date; of a feed stored by date, only that date's files are read."""
    return with_feed_date(lines).filter(F.col("feed_date") == F.lit(run_date)).drop("feed_date")


def daily_run(lines: DataFrame, run_date: dt.date, root: str) -> DataFrame:
    """One run date: validate that day's files, then curate the validated claims.

    Outputs: ``validated/claims_D``, ``quality/report_D``, ``curated/claims``
    (replaced each run) and ``quarantine/claims_D``. The curation stage reads
    the validated files, so it starts only after validation has written them.
    """
    tag = run_date.strftime("%Y%m%d")
    day = lines_of_date(lines, run_date)
    validated_path = f"{root}/validated/claims_{tag}"
    validate_job(day, validated_path, f"{root}/quality/report_{tag}")
    spark = lines.sparkSession
    validated = sinks.read_lines(spark, validated_path)
    typed = validated.select(
        F.lit(None).cast("string").alias("feed_file"),
        F.get_json_object("line", "$.source_line").cast("long").alias("line_number"),
        F.lit(None).cast("timestamp").alias("received_at"),
        feed.typed_fields(F.col("line")).alias("_typed"),
    ).select("feed_file", "line_number", "received_at", *[F.col("_typed")[n].alias(n) for n in C.CLAIM_FIELDS])
    return curate_typed(typed, f"{root}/curated/claims", f"{root}/quarantine/claims_{tag}")


# ----------------------------------------------------------------- backfill


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet; any other failure to read is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


_FINISHED = "feed_date date, batch_id string, replaces array<string>"


def _finished(spark: SparkSession, root: str) -> DataFrame | None:
    """The days a backfill has finished and the batch that holds each; None where no backfill was begun.

    ``replaces`` names the batches whose quarantine a later batch has taken over.
    """
    return read_written(spark, f"{root}/finished", _FINISHED)


def finish_batch(spark: SparkSession, root: str, dates: list, batch: str, replaces: tuple = ()) -> None:
    """Make a batch count, with one small file as its last write."""
    rows = spark.createDataFrame([(d, batch, list(replaces)) for d in dates], _FINISHED)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/finished")


def finished_batches(spark: SparkSession, root: str, quarantine: bool = False) -> list[str] | None:
    """The finished batches of a backfill, or those whose quarantine is current; None for a stream, where all count."""
    finished = _finished(spark, root)
    if finished is None:
        return None
    rows = finished.select("batch_id", "replaces").distinct().collect()
    replaced = {batch for row in rows for batch in row.replaces or []} if quarantine else set()
    return sorted({row.batch_id for row in rows} - replaced)


def backfill_daily_runs(lines: DataFrame, root: str, days_per_batch: int | None = 1) -> DataFrame:
    """Replay every landed day oldest first, appending, so history survives.

    Each attempt at a batch of ``days_per_batch`` days (all that are open if None) writes folders of its own below ``curated`` and ``quarantine``, and
    one last small file under ``finished`` makes it count. What an attempt that was broken off left behind is never read:
    neither its rows nor the claims it had accepted, even if an older day lands before the restart. A claim_id accepted
    by a finished batch makes every later record of it a duplicate. A restart skips finished days. Returns all curated
    rows.
    """
    spark = lines.sparkSession
    dated = with_feed_date(lines)
    all_dates = sorted(r.feed_date for r in dated.select("feed_date").distinct().collect() if r.feed_date)
    finished = _finished(spark, root)
    if finished is None:
        finish_batch(spark, root, [], "")
        done = set()
    else:
        done = {r.feed_date for r in finished.select("feed_date").collect()}
    pending = [d for d in all_dates if d not in done]
    days_per_batch = days_per_batch or max(1, len(pending))
    for start in range(0, len(pending), days_per_batch):
        dates = pending[start : start + days_per_batch]
        batch = f"{dates[0]:%Y%m%d}-{uuid.uuid4().hex[:12]}"
        process_batch(dated.filter(F.col("feed_date").isin(dates)).drop("feed_date"), root, batch)
        finish_batch(spark, root, dates, batch)
    return read_backfill(spark, root)


# A quarantined record is kept as its whole landed line.
QUARANTINE_KEY = ("feed_file", "line_number", "received_at", "line")


def _counts(batches: list[str] | None) -> Column:
    return F.lit(True) if batches is None else F.col("batch_id").isin(batches)


def process_batch(lines: DataFrame, root: str, batch: int | str) -> None:
    """Validate, deduplicate against earlier batches, curate and quarantine one batch of lines.

    Outputs go to ``batch_id=<batch>`` folders below ``curated`` (partitioned
    by event year and month), ``quarantine`` and ``report``; each is
    overwritten, so replaying a batch is harmless. The ids it accepts are added
    to the table of ids under ``accepted_ids``.
    The quarantine keeps each record's whole line, so it can be repaired and sent again.
    A claim accepted by any other batch is a duplicate here, also when an older
    day lands after a newer one.
    """
    spark = lines.sparkSession
    known = IdTable(spark, f"{root}/accepted_ids")
    earlier = known.ids((F.col("batch_id") != F.lit(str(batch))) & _counts(finished_batches(spark, root)))
    decided = contract_dispositions(lines, accepted_before=earlier).drop("_texts", "_record", "extra_json")
    # Typed and triaged before they are stored, so that no output below does it again.
    curated = CU.curate_accepted(accepted_rounded(decided, others=True))
    is_accepted = F.col("disposition") == C.ACCEPTED
    triaged = curated.withColumn("quality_reason", F.when(is_accepted, F.col("quality_reason")))
    is_quarantined = ~is_accepted | F.col("quality_reason").isNotNull()
    # Whole lines make up most of a batch, and only the quarantine keeps them.
    kept = triaged.withColumn("line", F.when(is_quarantined, F.col("line")))
    dispositions = checkpoint(kept.select(*dict.fromkeys((*QUARANTINE_KEY, *CU.CURATED_COLUMNS, "reasons", "disposition"))))
    known.add(dispositions.filter(is_accepted), str(batch))
    (
        dispositions.filter(~is_quarantined)
        .select(*CU.CURATED_COLUMNS)
        .write.mode("overwrite")
        .partitionBy("event_year", "event_month")
        .parquet(f"{root}/curated/batch_id={batch}")
    )
    quarantined = dispositions.filter(is_quarantined).select(*QUARANTINE_KEY, "claim_id", "reasons", "quality_reason")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch}")
    counts = dispositions.groupBy(
        (F.col("disposition") == C.ACCEPTED).alias("accepted"),
        F.when(F.col("disposition") != C.ACCEPTED, F.col("reasons")).alias("reasons"),
    ).agg(F.count(F.lit(1)).alias("records"))
    counts.write.mode("overwrite").parquet(f"{root}/report/batch_id={batch}")


def report_from_batches(spark: SparkSession, root: str) -> DataFrame:
    """The quality report over every processed batch, from the per-batch counts."""
    from claimlake.sources.sinks import REPORT_SCHEMA

    counts = _counted_rows(spark, f"{root}/report", root)
    if counts is None:
        return spark.createDataFrame([(0, 0, 0, 0.0, {})], REPORT_SCHEMA)
    totals = counts.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("records"))), F.lit(0)).cast("long").alias("valid_records"),
    )
    summary = quality.finish_summary(totals).select(*quality.REPORT_COLUMNS)
    per_reason = (
        counts.filter(~F.col("accepted"))
        .select(F.explode("reasons").alias("reason"), "records")
        .groupBy("reason")
        .agg(F.sum("records").cast("long").alias("error_count"))
    )
    one = F.lit(1).alias("_one")
    return summary.select("*", one).join(quality.errors_map(per_reason).select("*", one), "_one").drop("_one")


def _counted_rows(spark: SparkSession, path: str, root: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, partitioned by batch_id, without batches that were broken off."""
    rows = read_written(spark, path, schema)
    return rows if rows is None else rows.filter(_counts(finished_batches(spark, root)))


def read_backfill(spark: SparkSession, root: str) -> DataFrame:
    curated = _counted_rows(spark, f"{root}/curated", root, _curated_schema() + ", batch_id string")
    return curated.select(*CU.CURATED_COLUMNS) if curated is not None else spark.createDataFrame([], _curated_schema())


def _curated_schema() -> str:
    return (
        "claim_id string, policy_id string, vehicle_id string, event_time string, accident_date string, "
        "claim_type string, status string, claim_amount double, paid_amount double, city string, "
        "source_system string, event_timestamp timestamp, accident_dt date, event_date date, "
        "quality_reason string, event_year int, event_month int"
    )


def backfill_rows(lines: DataFrame) -> DataFrame:
    """The rows a full backfill ends with, computed in one pass.

    Equal to replaying every day in order: first-valid deduplication over all
    lines in arrival order, accepted records rounded, typed and triaged, rows
    without a curation reason kept. Warehouse builds start from these rows.
    """
    curated = CU.curate_accepted(accepted_rounded(contract_dispositions(lines)))
    return curated.filter(F.col("quality_reason").isNull()).select(*CU.CURATED_COLUMNS)
