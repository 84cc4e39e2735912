"""Scans of landed claim lines: the tolerant contract scan and the typed scan.

Both take a DataFrame of landed lines with ``feed_file``, ``line_number``,
``received_at`` and ``line`` (the ``claim_feed`` table, or files read back by
:mod:`claimlake.sources.landing`). Parsing is Spark's JSON reader, so the work
stays in the JVM and is split across tasks like any projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.contract import CLAIM_FIELDS
from claimlake.functions import json_fields as J
from claimlake.session import computed_once

# White space a blank line may hold: Java's \s plus the other characters
# Python's str.strip() removes (information separators, NEL, no-break and
# Unicode spaces).
_BLANK = r"^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z"

# The typed schema the curation job reads with: nine strings and two doubles.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in ("claim_amount", "paid_amount") else T.StringType())
        for name in CLAIM_FIELDS
    ]
)

KEY = ("feed_file", "line_number")


def _text_schema(names) -> T.ArrayType:
    """Fields read as text; non-string values keep their JSON text."""
    return T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in names]))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed-lines table (``claim_feed``) from Parquet."""
    return spark.read.parquet(path)


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(_BLANK)


def non_blank(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line")))


def parsed_lines(lines: DataFrame, names=CLAIM_FIELDS) -> DataFrame:
    """Non-blank lines with ``is_corrupt`` and ``_texts`` (the named fields as text, by default all eleven).

    One JSON parse per line, evaluated once however many later steps use it.
    ``_texts`` is null on corrupt lines.
    """
    line, end_field = F.col("line"), names[0]
    body = J.numbers_as_text(line, names)
    staged = computed_once(non_blank(lines), _wrapped=J.parse_object(line, _text_schema(names), end_field, body))
    ok = J.is_single_object(line, F.col("_wrapped"), end_field)
    return staged.select(
        *lines.columns, (~ok).alias("is_corrupt"), F.when(ok, F.col("_wrapped").getItem(0)).alias("_texts")
    )


# Spark's string reading quotes bare non-finite number tokens; these are the tokens.
_QUOTED_SPECIALS = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}


def field_text(texts: Column, name: str) -> Column:
    """A contract field's value as text: strings unchanged, numbers as written.

    Objects and arrays give their JSON text.
    """
    plain = J.unmarked(texts[name])
    fixed = F.when(plain == F.lit(next(iter(_QUOTED_SPECIALS))), F.lit("NaN"))
    for quoted, token in list(_QUOTED_SPECIALS.items())[1:]:
        fixed = fixed.when(plain == F.lit(quoted), F.lit(token))
    return fixed.otherwise(plain)


def extra_keys(record: Column) -> Column:
    """The record's keys that are not contract fields."""
    known = F.array(*[F.lit(k) for k in CLAIM_FIELDS])
    return F.map_filter(record, lambda k, v: ~F.array_contains(known, k))


def with_record(parsed: DataFrame) -> DataFrame:
    """Add ``_record``: every key of the object mapped to its last value, as variants.

    Variants keep each value's JSON type, so the record can be written back
    as JSON. Only steps that need the extra keys or the whole record select
    it; column pruning drops the parse everywhere else.
    """
    # Objects inside the record may repeat a key too; their last value counts as well.
    parsed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = parsed.withColumn(
        "_record_raw", F.when(~F.col("is_corrupt"), F.from_json(F.col("line"), "map<string,variant>"))
    )
    obj = F.col("_record_raw")
    keys = F.map_keys(obj)
    # Repeated keys are rare; only then does the (slower) last-value rebuild run.
    record = F.when(F.size(F.array_distinct(keys)) == F.size(keys), obj).otherwise(
        F.map_from_entries(J.last_entries(F.map_entries(obj)))
    )
    return raw.withColumn("_record", record).drop("_record_raw")


def with_fields(parsed: DataFrame) -> DataFrame:
    """Add the eleven contract fields as text, ``_record`` and ``extra_json``."""
    texts = F.col("_texts")
    fields = [field_text(texts, name).alias(name) for name in CLAIM_FIELDS]
    staged = with_record(parsed.select("*", *fields))
    extra = extra_keys(F.col("_record"))
    names = F.array_sort(F.map_keys(extra))
    ordered = F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(extra, name)))
    return staged.withColumn("extra_json", F.when(F.size(extra) > 0, F.to_json(ordered)))


TOLERANT_COLUMNS = ("feed_file", "line_number", "received_at", "is_corrupt", *CLAIM_FIELDS, "extra_json")


def raw_records(lines: DataFrame) -> DataFrame:
    """Tolerant records plus the parsed ``_entries``, for jobs that write JSON back."""
    return with_fields(parsed_lines(lines))


def scan_jsonl_tolerant(lines: DataFrame) -> DataFrame:
    """One record per non-blank line; every field as text; extra keys kept as JSON.

    ``is_corrupt`` is true unless the whole line is one JSON object. Corrupt
    rows have null fields and no ``extra_json``.
    """
    return raw_records(lines).select(*TOLERANT_COLUMNS)


def typed_fields(line: Column) -> Column:
    """The line parsed under :data:`TYPED_SCHEMA`, as the curation reader does."""
    return F.from_json(line, TYPED_SCHEMA)


def scan_json_typed(lines: DataFrame) -> DataFrame:
    """One row per non-blank line under the fixed typed schema; extra keys dropped.

    Text fields take a JSON string unchanged or the JSON text of a number or
    boolean. Amounts take a JSON number; any other value nulls only that field.
    A line that is not a JSON object gives a row of nulls.
    """
    parsed = computed_once(non_blank(lines), _typed=typed_fields(F.col("line")))
    return parsed.select(*lines.columns, *[F.col("_typed")[name].alias(name) for name in CLAIM_FIELDS])
