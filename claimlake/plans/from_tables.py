"""Every claim job and report run over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` (``claim_feed`` and the ``dw_*`` warehouse copy), runs one
job or report over the whole tables and returns its result rows. Jobs that
write outputs put them in a fresh folder below the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.operators import analytics as A
from claimlake.operators import curate as CU
from claimlake.operators import dedup, quality, rules
from claimlake.operators import graph as G
from claimlake.operators import history as H
from claimlake.operators import warehouse as W
from claimlake.plans import jobs, reload, repair, star
from claimlake.session import computed_once, fresh_dir, read_table, shared_root, spread, use_utc
from claimlake.sources import feed, landing, sinks


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables, "claim_feed"))


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return feed.raw_records(_feed(spark, tables))


def _typed(spark: SparkSession, tables: str) -> DataFrame:
    return feed.scan_json_typed(_feed(spark, tables))


def _dispositions(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.contract_dispositions(_feed(spark, tables))


# ------------------------------------------------------------ scans and lineage


def scan_jsonl_tolerant(spark: SparkSession, tables: str) -> DataFrame:
    return feed.scan_jsonl_tolerant(_feed(spark, tables))


def scan_json_typed(spark: SparkSession, tables: str) -> DataFrame:
    return _typed(spark, tables).select(*feed.KEY, *C.CLAIM_FIELDS)


def source_line_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Land the feed as JSON-lines files, then read them back with physical line numbers."""
    root = fresh_dir(spark, "landing")
    landing.land_feed(_feed(spark, tables), root)
    return landing.read_landed_lines(spark, root).select("feed_file", "source_line", "line")


# ------------------------------------------------------------ contract rules


def check_required(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_required(_records(spark, tables))


def check_domains(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_domains(_records(spark, tables))


def check_amount_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_amount_numeric(_records(spark, tables))


def check_amount_negative(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_amount_negative(_records(spark, tables))


def check_paid_within_claim(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_paid_within_claim(_records(spark, tables))


def check_dates_parse(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_dates_parse(_records(spark, tables))


def check_date_order(spark: SparkSession, tables: str) -> DataFrame:
    return rules.check_date_order(_records(spark, tables))


def validate_claims(spark: SparkSession, tables: str) -> DataFrame:
    return rules.validate_claims(_records(spark, tables))


def dedup_first_valid(spark: SparkSession, tables: str) -> DataFrame:
    return _dispositions(spark, tables).select("feed_file", "line_number", "claim_id", "disposition", "reasons")


def normalize_amounts(spark: SparkSession, tables: str) -> DataFrame:
    return CU.normalize_amounts(rules.with_validation(_records(spark, tables)))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_summary(_dispositions(spark, tables))


def quality_error_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_error_counts(_dispositions(spark, tables))


def quality_by_source_system(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_by_source_system(_dispositions(spark, tables))


def daily_feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The daily run's quality report for every landed day, deduplicating within each day."""
    lines = _feed(spark, tables).withColumn("feed_date", landing.feed_date(F.col("feed_file")))
    dispositions = jobs.contract_dispositions(lines, scope=("feed_date",))
    grouped = dispositions.groupBy("feed_date").agg(*quality.summary_columns())
    return quality.finish_summary(grouped).select("feed_date", *quality.REPORT_COLUMNS)


def duplicate_claim_activity(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_claim_activity(_records(spark, tables))


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    accepted = _dispositions(spark, tables).filter(F.col("disposition") == C.ACCEPTED)
    timed = rules.with_event_year_month(rules.with_event_times(accepted))
    return quality.late_arrival_report(timed)


def claim_status_history(spark: SparkSession, tables: str) -> DataFrame:
    return H.claim_status_history(H.claim_reports(_records(spark, tables)))


def claim_development(spark: SparkSession, tables: str) -> DataFrame:
    last_arrival = read_table(spark, tables, "claim_feed").agg(F.max("received_at").alias("received_at"))
    return H.claim_development(H.claim_reports(_records(spark, tables)), last_arrival)


def rule_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Lines where the contract and the curation rules disagree about passing.

    Both rule sets run on the same rows in one pass (no join). Lines the typed
    reader cannot check (arrays, single quotes, trailing text, a byte-order
    mark) and lines whose event time the curation typing cannot read are left
    out.
    """
    lines = _feed(spark, tables)
    contract_side = rules.with_validation(feed.raw_records(lines))
    # A corrupt line is either rejected by both rule sets or not checked by one of them.
    contract_side = contract_side.filter(~F.col("is_corrupt"))
    typed = computed_once(contract_side, _typed=feed.typed_fields(F.col("line")))
    typed = typed.select(
        *feed.KEY, "line", "valid", "reasons", *[F.col("_typed")[n].alias(n) for n in C.CLAIM_FIELDS]
    )
    triaged = rules.with_triage(rules.with_event_times(typed))
    uncheckable = F.col("line").rlike(r"^\s*[\[']") | ~F.col("line").rlike(r"^\s*\{") | ~F.col("line").rlike(r"\}\s*$")
    # Dates in another layout (2026/05/04, 20260504, digits only) may type either way.
    def other_layout(c):
        return F.coalesce(F.col(c).rlike(r"\d") & ~F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}"), F.lit(False))

    checked = triaged.filter(~uncheckable & ~other_layout("event_time") & ~other_layout("accident_date"))
    return checked.filter(F.col("valid") != F.col("quality_reason").isNull()).select(
        *feed.KEY,
        F.col("valid").alias("contract_valid"),
        F.col("reasons").alias("contract_reasons"),
        "quality_reason",
    )


# ------------------------------------------------------------ curation


def type_event_times(spark: SparkSession, tables: str) -> DataFrame:
    return rules.type_event_times(_typed(spark, tables))


def event_year_month(spark: SparkSession, tables: str) -> DataFrame:
    return rules.event_year_month(_typed(spark, tables))


def triage_claims(spark: SparkSession, tables: str) -> DataFrame:
    return rules.triage_claims(_typed(spark, tables))


def split_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return rules.split_quarantine(rules.with_triage(rules.with_event_times(_typed(spark, tables))))


def quarantine_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quarantine_reason_counts(rules.with_triage(rules.with_event_times(_typed(spark, tables))))


def dedup_by_key(spark: SparkSession, tables: str) -> DataFrame:
    triaged = rules.with_triage(rules.with_event_times(_typed(spark, tables)))
    return dedup.dedup_by_key(triaged.filter(F.col("quality_reason").isNull()))


# ------------------------------------------------------------ jobs and sinks


def validate_job(spark: SparkSession, tables: str) -> DataFrame:
    root = fresh_dir(spark, "validate")
    return jobs.validate_job(_feed(spark, tables), f"{root}/validated", f"{root}/quality_report")


def curate_job(spark: SparkSession, tables: str) -> DataFrame:
    root = fresh_dir(spark, "curate")
    return jobs.curate_job(_feed(spark, tables), f"{root}/curated", f"{root}/quarantine")


def sink_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Validated claims written as sorted-key JSON lines twice, then read back."""
    lines = _feed(spark, tables)
    path = fresh_dir(spark, "validated-jsonl")
    accepted = jobs.accepted_rounded(jobs.contract_dispositions(lines))
    text = jobs.validated_json(accepted, with_source_file=True)
    sinks.write_jsonl(text, path)
    sinks.write_jsonl(text, path)
    return sinks.read_lines(spark, path)


def sink_partitioned_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Curated Parquet written, then counted per partition as read back."""
    root = fresh_dir(spark, "curated-parquet")
    jobs.curate_job(_feed(spark, tables), f"{root}/curated", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/curated").groupBy("event_year", "event_month").agg(F.count(F.lit(1)).alias("rows"))


def sink_quarantine_json(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine written as JSON, then counted per reason as read back."""
    root = fresh_dir(spark, "quarantine-json")
    jobs.curate_job(_feed(spark, tables), f"{root}/curated", f"{root}/quarantine")
    back = spark.read.schema("quality_reason string").json(f"{root}/quarantine")
    return back.groupBy("quality_reason").agg(F.count(F.lit(1)).alias("rows"))


def sink_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The quality report stored as one JSON document and read back."""
    path = fresh_dir(spark, "quality-report")
    sinks.write_report(quality.quality_report(_dispositions(spark, tables)), path)
    return sinks.read_report(spark, path)


def _feed_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """The feed as daily jobs find it: stored in one folder per arrival date."""
    use_utc(spark)
    return landing.store_by_date(read_table(spark, tables, "claim_feed"), fresh_dir(spark, "feed-by-date"))


def daily_run(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    """The daily job for ``run_date``; by default the latest landed day."""
    lines = _feed_by_date(spark, tables)
    if run_date is None:
        run_date = lines.agg(F.max("feed_date")).first()[0]
    return jobs.daily_run(lines, run_date, fresh_dir(spark, "daily"))


def backfill_daily_runs(spark: SparkSession, tables: str, days_per_batch: int = 31) -> DataFrame:
    return jobs.backfill_daily_runs(_feed_by_date(spark, tables), fresh_dir(spark, "backfill"), days_per_batch)


def reload_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Load the whole feed, then repair and reload what it left in quarantine."""
    root = fresh_dir(spark, "reload")
    jobs.backfill_daily_runs(_feed(spark, tables), root, days_per_batch=None)
    return reload.reload_quarantine(spark, root)


# ------------------------------------------------------------ warehouse tables

_DW = ("dim_date", "dim_policy", "dim_vehicle", "dim_location", "fact_claim")


def _dw(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_table(spark, tables, "dw_" + name) for name in _DW}


def _as_of(lines: DataFrame):
    """Default load time: the last arrival in the feed, so reruns stamp the same value."""
    return lines.agg(F.max("received_at")).first()[0]


def _fact_ready(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.backfill_rows(_feed(spark, tables))


def join_fact_event_date(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.join_fact_event_date(t["fact_claim"], t["dim_date"]).select(
        "claim_key", "year_number", "quarter_number", "month_number", "month_name", "day_number"
    )


def join_fact_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.join_fact_vehicle(t["fact_claim"], t["dim_vehicle"]).select("claim_key", "vehicle_id")


def join_role_playing_dates(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.join_role_playing_dates(t["fact_claim"], t["dim_date"]).select(
        "claim_key", "accident_full_date", "event_full_date", "delay_days"
    )


def monthly_loss_ratio(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.monthly_loss_ratio(t["fact_claim"], t["dim_date"])


def loss_ratio_by_city_month(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.loss_ratio_by_city_month(t["fact_claim"], t["dim_date"], t["dim_location"])


def monthly_claims_by_type_status(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.monthly_claims_by_type_status(t["fact_claim"], t["dim_date"])


def monthly_trend_changes(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.monthly_trend_changes(A.monthly_loss_ratio(t["fact_claim"], t["dim_date"]))


def repeat_claim_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.repeat_claim_vehicles(t["fact_claim"], t["dim_vehicle"])


def reporting_delay_by_type(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.reporting_delay_by_type(t["fact_claim"], t["dim_date"])


def reporting_delay_histogram(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.reporting_delay_histogram(t["fact_claim"], t["dim_date"])


def claim_frequency_by_policy(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.claim_frequency_by_policy(t["fact_claim"], t["dim_policy"])


def top_policies_by_claimed(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    t = _dw(spark, tables)
    return A.top_policies_by_claimed(t["fact_claim"], t["dim_policy"], k)


def approx_distinct_vehicles_by_month(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.approx_distinct_vehicles_by_month(t["fact_claim"], t["dim_date"])


def claim_amount_quantiles_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return A.claim_amount_quantiles_by_type(_dw(spark, tables)["fact_claim"])


def shared_vehicles_across_policies(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.shared_vehicles_across_policies(t["fact_claim"], t["dim_vehicle"], t["dim_policy"])


def rolling_30day_claims_by_city(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return A.rolling_30day_claims_by_city(t["fact_claim"], t["dim_location"])


def linked_claim_clusters(spark: SparkSession, tables: str) -> DataFrame:
    shared_root(spark)
    return G.linked_claim_clusters(_dw(spark, tables)["fact_claim"])


def check_row_constraints(spark: SparkSession, tables: str) -> DataFrame:
    return W.check_row_constraints(_dw(spark, tables))


def check_unique_keys(spark: SparkSession, tables: str) -> DataFrame:
    return W.check_unique_keys(_dw(spark, tables))


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return W.check_foreign_keys(t["fact_claim"], t)


def warehouse_integrity_report(spark: SparkSession, tables: str) -> DataFrame:
    t = _dw(spark, tables)
    return W.integrity_report(
        W.check_row_constraints(t), W.check_unique_keys(t), W.check_foreign_keys(t["fact_claim"], t)
    )


# ------------------------------------------------------------ building the star from the feed


def repair_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """What became of each fact row when the warehouse copy was repaired into a fresh folder."""
    return repair.repair_warehouse(spark, _dw(spark, tables), fresh_dir(spark, "repaired-warehouse"))


def build_dim_date(spark: SparkSession, tables: str) -> DataFrame:
    return W.build_dim_date(_fact_ready(spark, tables))


def build_dim_policy(spark: SparkSession, tables: str) -> DataFrame:
    lines = _feed(spark, tables)
    return W.build_dim_policy(jobs.backfill_rows(lines), _as_of(lines))


def build_dim_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    lines = _feed(spark, tables)
    return W.build_dim_vehicle(jobs.backfill_rows(lines), _as_of(lines))


def build_dim_location(spark: SparkSession, tables: str) -> DataFrame:
    return W.build_dim_location(_fact_ready(spark, tables))


def surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys for the policy ids of contract-valid records against the existing policy dimension."""
    valid = rules.valid_only(rules.with_validation(_records(spark, tables)))
    return W.surrogate_keys(valid, _dw(spark, tables)["dim_policy"], "policy_id", "policy_key")


def build_fact_claim(spark: SparkSession, tables: str) -> DataFrame:
    lines = _feed(spark, tables)
    t = _dw(spark, tables)
    return W.build_fact_claim(jobs.backfill_rows(lines), t["dim_policy"], t["dim_vehicle"], t["dim_location"], _as_of(lines))


def load_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Build the star schema from the whole feed into a fresh, empty warehouse."""
    lines = _feed(spark, tables)
    return star.load_star_schema(spark, jobs.backfill_rows(lines), fresh_dir(spark, "warehouse"), _as_of(lines))


def _loaded_star(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    lines = _feed(spark, tables)
    root = fresh_dir(spark, "warehouse")
    star.load_star_schema(spark, jobs.backfill_rows(lines), root, _as_of(lines))
    return star.read_warehouse(spark, root)


def feed_monthly_loss_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Feed to star schema, written, then the monthly loss ratio from the written tables."""
    t = _loaded_star(spark, tables)
    return A.monthly_loss_ratio(t["fact_claim"], t["dim_date"])


def feed_repeat_claim_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    t = _loaded_star(spark, tables)
    return A.repeat_claim_vehicles(t["fact_claim"], t["dim_vehicle"])


def feed_reporting_delay_by_type(spark: SparkSession, tables: str) -> DataFrame:
    t = _loaded_star(spark, tables)
    return A.reporting_delay_by_type(t["fact_claim"], t["dim_date"])
