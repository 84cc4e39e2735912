"""The two rule sets: the data contract (all reasons) and curation triage (first reason).

Contract rules read the tolerant records of
:func:`claimlake.sources.feed.scan_jsonl_tolerant`, where every field is text.
Triage reads the typed records of :func:`claimlake.sources.feed.scan_json_typed`.
Each rule is a plain ``Column`` expression, so one projection evaluates them
all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.functions import dates as D
from claimlake.functions.numbers import numeric_value
from claimlake.session import computed_once, present_texts

KEY = ("feed_file", "line_number")


# ----------------------------------------------------------------- contract rules


def required_reason(fields=C.CLAIM_FIELDS) -> Column:
    """``missing_required:`` plus the absent, null or empty fields, sorted, comma-joined."""
    names = sorted(fields)
    missing = F.concat_ws(",", *[F.when(F.col(n).isNull() | (F.col(n) == ""), F.lit(n)) for n in names])
    return F.when(missing != "", F.concat(F.lit(C.MISSING_REQUIRED), missing))


def type_reason(allowed=C.CLAIM_TYPES) -> Column:
    return F.when(~F.coalesce(F.col("claim_type").isin(*allowed), F.lit(False)), F.lit(C.INVALID_CLAIM_TYPE))


def status_reason(allowed=C.STATUSES) -> Column:
    return F.when(~F.coalesce(F.col("status").isin(*allowed), F.lit(False)), F.lit(C.INVALID_STATUS))


def with_rule_inputs(records: DataFrame) -> DataFrame:
    """Parse the amounts and dates once per record; the rules read the results."""
    if "_claim_value" in records.columns:
        return records
    return records.select(
        "*",
        numeric_value(F.col("claim_amount")).alias("_claim_value"),
        numeric_value(F.col("paid_amount")).alias("_paid_value"),
        D.strict_date(F.col("accident_date")).alias("_accident_dt"),
        D.strict_datetime_parts(F.col("event_time"))[1].alias("_event_local_date"),
    )


def claim_value() -> Column:
    return F.col("_claim_value")


def paid_value() -> Column:
    return F.col("_paid_value")


def _both_numeric() -> Column:
    return claim_value().isNotNull() & paid_value().isNotNull()


def amount_numeric_reason() -> Column:
    return F.when(~_both_numeric(), F.lit(C.INVALID_AMOUNT))


def amount_negative_reason() -> Column:
    return F.when(_both_numeric() & ((claim_value() < 0) | (paid_value() < 0)), F.lit(C.NEGATIVE_AMOUNT))


def paid_within_claim_reason() -> Column:
    return F.when(_both_numeric() & (paid_value() > claim_value()), F.lit(C.PAID_EXCEEDS_CLAIM))


def accident_date_value() -> Column:
    return F.col("_accident_dt")


def event_local_date_value() -> Column:
    return F.col("_event_local_date")


def _dates_valid() -> Column:
    return accident_date_value().isNotNull() & event_local_date_value().isNotNull()


def dates_parse_reason() -> Column:
    return F.when(~_dates_valid(), F.lit(C.INVALID_DATE))


def date_order_reason() -> Column:
    return F.when(_dates_valid() & (accident_date_value() > event_local_date_value()), F.lit(C.ACCIDENT_AFTER_EVENT))


def contract_reasons() -> Column:
    """Every failed rule, in contract order; ``[invalid_json]`` for a corrupt line."""
    rules = present_texts(
        required_reason(),
        type_reason(),
        status_reason(),
        amount_numeric_reason(),
        amount_negative_reason(),
        paid_within_claim_reason(),
        dates_parse_reason(),
        date_order_reason(),
    )
    return F.when(F.col("is_corrupt"), F.array(F.lit(C.INVALID_JSON))).otherwise(rules)


def _clean(records: DataFrame) -> DataFrame:
    return with_rule_inputs(records.filter(~F.col("is_corrupt")))


def check_required(records: DataFrame) -> DataFrame:
    return _clean(records).select(*KEY, required_reason().alias("reason"))


def check_domains(records: DataFrame) -> DataFrame:
    return _clean(records).select(*KEY, type_reason().alias("type_reason"), status_reason().alias("status_reason"))


def check_amount_numeric(records: DataFrame) -> DataFrame:
    both = _both_numeric()
    return _clean(records).select(
        *KEY,
        amount_numeric_reason().alias("reason"),
        F.when(both, claim_value()).alias("claim_value"),
        F.when(both, paid_value()).alias("paid_value"),
    )


def check_amount_negative(records: DataFrame) -> DataFrame:
    return _clean(records).select(*KEY, amount_negative_reason().alias("reason"))


def check_paid_within_claim(records: DataFrame) -> DataFrame:
    return _clean(records).select(*KEY, paid_within_claim_reason().alias("reason"))


def check_dates_parse(records: DataFrame) -> DataFrame:
    return _clean(records).select(
        *KEY,
        dates_parse_reason().alias("reason"),
        accident_date_value().alias("accident_dt"),
        event_local_date_value().alias("event_local_date"),
    )


def check_date_order(records: DataFrame) -> DataFrame:
    return _clean(records).select(*KEY, date_order_reason().alias("reason"))


def with_validation(records: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` to tolerant records, keeping every column."""
    checked = computed_once(with_rule_inputs(records), reasons=contract_reasons())
    return checked.drop("_claim_value", "_paid_value", "_accident_dt", "_event_local_date").withColumn(
        "valid", F.size("reasons") == 0
    )


def valid_only(validated: DataFrame) -> DataFrame:
    """Keep records the contract accepts, without copying the rules into the filter.

    A plain filter on ``valid`` would be pushed below the projection that
    computes the reasons, duplicating the whole rule set into one stage; the
    flag is read through a one-row generator instead, so the rules run once.
    """
    return computed_once(validated, _keep=F.col("valid")).filter(F.col("_keep")).drop("_keep")


def validate_claims(records: DataFrame) -> DataFrame:
    """Apply the whole contract: one row per record with its ordered reasons."""
    return with_validation(records).select(*KEY, "claim_id", "valid", "reasons")


# ----------------------------------------------------------------- curation triage


def with_event_times(typed: DataFrame) -> DataFrame:
    """Add the UTC ``event_timestamp``, ``accident_dt`` and UTC ``event_date``.

    Values in the contract's ISO form are typed exactly and independently of
    the session time zone; anything else becomes null rather than failing.
    Each text is read once per row, also when a later filter asks for the result.
    """
    instant = D.strict_datetime_parts(F.col("event_time"))[2]
    timed = computed_once(typed, event_timestamp=instant, accident_dt=D.strict_date(F.col("accident_date")))
    return timed.withColumn("event_date", D.utc_date(F.col("event_timestamp")))


def triage_reason() -> Column:
    """The first failing curation check; a comparison with null never fires."""
    return (
        F.when(F.col("claim_id").isNull(), F.lit(C.MISSING_CLAIM_ID))
        .when(F.col("claim_amount") < 0, F.lit(C.NEGATIVE_CLAIM_AMOUNT))
        .when(F.col("paid_amount") < 0, F.lit(C.NEGATIVE_PAID_AMOUNT))
        .when(F.col("paid_amount") > F.col("claim_amount"), F.lit(C.PAID_EXCEEDS_CLAIM))
        .when(F.col("accident_dt") > F.col("event_date"), F.lit(C.ACCIDENT_AFTER_EVENT))
    )


def with_triage(typed_timed: DataFrame) -> DataFrame:
    return typed_timed.withColumn("quality_reason", triage_reason())


def triage_claims(typed: DataFrame) -> DataFrame:
    return with_triage(with_event_times(typed)).select(*KEY, "claim_id", "quality_reason")


def with_event_year_month(timed: DataFrame) -> DataFrame:
    """Partition columns: UTC year and month of the event, null with the event."""
    return timed.withColumn("event_year", F.year("event_date")).withColumn("event_month", F.month("event_date"))


def event_year_month(typed: DataFrame) -> DataFrame:
    return with_event_year_month(with_event_times(typed)).select(*KEY, "event_year", "event_month")


def type_event_times(typed: DataFrame) -> DataFrame:
    return with_event_times(typed).select(*KEY, "event_timestamp", "accident_dt", "event_date")


def split_quarantine(triaged: DataFrame) -> DataFrame:
    """Route every triaged row once: ``quarantine`` with its reason, else ``accepted``."""
    route = F.when(F.col("quality_reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("accepted"))
    return triaged.select(*KEY, route.alias("route"), "quality_reason")
