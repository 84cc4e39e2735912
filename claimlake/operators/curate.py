"""From contract-accepted records to curated rows: rounding, typing and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.functions.numbers import numeric_value, round_half_even_binary
from claimlake.operators import rules
from claimlake.session import computed_once

CURATED_COLUMNS = (
    *C.CLAIM_FIELDS,
    "event_timestamp",
    "accident_dt",
    "event_date",
    "quality_reason",
    "event_year",
    "event_month",
)
QUARANTINE_COLUMNS = CURATED_COLUMNS[:-2]


def with_rounded_amounts(valid_records: DataFrame) -> DataFrame:
    """Replace the text amounts of valid records by doubles rounded to cents.

    Rounding follows the exact binary value, ties to even, and happens only
    after validation, so it never changes a record's validity. It happens once
    per row, also when a later filter asks for the amounts.
    """
    names = ("claim_amount", "paid_amount")
    texts = valid_records.withColumnsRenamed({name: f"_{name}_text" for name in names})
    rounded = {name: round_half_even_binary(numeric_value(F.col(f"_{name}_text")), 2) for name in names}
    return computed_once(texts, **rounded).select(*valid_records.columns)


def normalize_amounts(dispositions: DataFrame) -> DataFrame:
    valid = rules.valid_only(dispositions)
    return with_rounded_amounts(valid).select("feed_file", "line_number", "claim_amount", "paid_amount")


def curate_accepted(accepted_rounded: DataFrame) -> DataFrame:
    """Type, triage and partition-tag contract-accepted records.

    The text fields are the records' own text and the amounts the rounded
    doubles, exactly what the typed reader sees in the validated files.
    """
    timed = rules.with_event_times(accepted_rounded)
    return rules.with_event_year_month(rules.with_triage(timed))
