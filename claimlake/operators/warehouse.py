"""The star schema: dimensions, the claim fact, and integrity checks.

Dimensions and facts are plain DataFrames with the warehouse column names and
types. Integrity checks return one row per violation so they can be counted,
stored or joined back; none of them collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.functions.dates import date_key
from claimlake.functions.numbers import decimal_money
from claimlake.operators.keys import dense_keys
from claimlake.session import checkpoint, present_texts

DIM_DATE_COLUMNS = (
    "date_key", "full_date", "year_number", "quarter_number", "month_number", "month_name", "day_number",
)
FACT_COLUMNS = (
    "claim_key", "claim_id", "policy_key", "vehicle_key", "accident_date_key", "event_date_key", "location_key",
    "event_timestamp", "claim_type", "claim_status", "claim_amount", "paid_amount", "source_system", "loaded_at",
)

# Declared text limits of the warehouse DDL, in characters.
MAX_LENGTHS = {
    "claim_id": 64,
    "policy_id": 64,
    "vehicle_id": 64,
    "claim_type": 30,
    "claim_status": 30,
    "source_system": 30,
    "city": 100,
    "month_name": 12,
}

TABLE_COLUMNS = {
    "dim_date": DIM_DATE_COLUMNS,
    "dim_policy": ("policy_key", "policy_id", "effective_from"),
    "dim_vehicle": ("vehicle_key", "vehicle_id", "effective_from"),
    "dim_location": ("location_key", "city", "country_code"),
    "fact_claim": FACT_COLUMNS,
}

# Natural and surrogate key columns checked for repeats, per table.
UNIQUE_COLUMNS = {
    "dim_date": ("date_key", "full_date"),
    "dim_policy": ("policy_key", "policy_id"),
    "dim_vehicle": ("vehicle_key", "vehicle_id"),
    "dim_location": ("location_key", "city"),
    "fact_claim": ("claim_key", "claim_id"),
}

# Fact foreign keys: column, dimension table, dimension key.
FOREIGN_KEYS = (
    ("policy_key", "dim_policy", "policy_key"),
    ("vehicle_key", "dim_vehicle", "vehicle_key"),
    ("location_key", "dim_location", "location_key"),
    ("accident_date_key", "dim_date", "date_key"),
    ("event_date_key", "dim_date", "date_key"),
)

# Rows of a few short columns that may be sent to every task.
BROADCAST_ROWS = 500_000


# ------------------------------------------------------------ dimensions


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes for a DataFrame with one ``full_date`` column."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year_number"),
        F.quarter(d).cast("smallint").alias("quarter_number"),
        F.month(d).cast("smallint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_number"),
    )


def build_dim_date(rows: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest accident or event date, gaps filled."""
    bounds = rows.agg(
        F.least(F.min("accident_dt"), F.min("event_date")).alias("lo"),
        F.greatest(F.max("accident_dt"), F.max("event_date")).alias("hi"),
    ).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    return calendar_rows(days)


def build_named_dimension(rows: DataFrame, id_col: str, key_col: str, start=0) -> DataFrame:
    """Distinct exact-text ids with dense, repeatable surrogate keys."""
    return dense_keys(rows.select(id_col), id_col, key_col, start)


def build_dim_policy(rows: DataFrame, as_of) -> DataFrame:
    keyed = build_named_dimension(rows, "policy_id", "policy_key")
    return keyed.select("policy_id", "policy_key", F.lit(as_of).cast("timestamp").alias("effective_from"))


def build_dim_vehicle(rows: DataFrame, as_of) -> DataFrame:
    keyed = build_named_dimension(rows, "vehicle_id", "vehicle_key")
    return keyed.select("vehicle_id", "vehicle_key", F.lit(as_of).cast("timestamp").alias("effective_from"))


def build_dim_location(rows: DataFrame, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    keyed = build_named_dimension(rows, "city", "location_key")
    return keyed.select("city", "location_key", F.lit(country).alias("country_code"))


def smallest_key(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """One row per natural id with its smallest surrogate key (ids entered twice keep the first)."""
    return dim.groupBy(id_col).agg(F.min(key_col).alias(key_col))


def surrogate_keys(incoming: DataFrame, existing: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Keep existing keys for known ids; give new ids keys above the current maximum."""
    ids = incoming.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    known = smallest_key(existing, id_col, key_col).withColumn("_known", F.lit(True))
    # Materialised, since the known ids and every pass over the new ones read it.
    found = checkpoint(ids.join(known, id_col, "left"))
    old = found.filter("_known").select(id_col, key_col, F.lit(False).alias("is_new"))
    fresh_ids = found.filter("_known is null").select(id_col)
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).first()[0]
    new = dense_keys(fresh_ids, id_col, key_col, top).withColumn("is_new", F.lit(True))
    return old.unionByName(new)


def fact_row_columns(as_of) -> list[Column]:
    """Fact columns that need no dimension: date keys, status, money and stamps."""
    return [
        F.col("claim_id"),
        F.col("policy_id"),
        F.col("vehicle_id"),
        F.col("city"),
        date_key(F.col("accident_dt")).alias("accident_date_key"),
        date_key(F.col("event_date")).alias("event_date_key"),
        F.col("event_timestamp"),
        F.col("claim_type"),
        F.col("status").alias("claim_status"),
        decimal_money(F.col("claim_amount")).alias("claim_amount"),
        decimal_money(F.col("paid_amount")).alias("paid_amount"),
        F.col("source_system"),
        F.lit(as_of).cast("timestamp").alias("loaded_at"),
    ]


def fact_rows(rows: DataFrame, as_of) -> DataFrame:
    return rows.select(*fact_row_columns(as_of))


def resolve_keys(facts: DataFrame, dim_policy: DataFrame, dim_vehicle: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Attach the smallest matching key of each dimension; misses stay null.

    These are shuffle joins on the natural id: adaptive execution broadcasts a
    dimension that turns out small and splits a hot id (a fleet policy) on the
    fact side.
    """
    out = facts.join(smallest_key(dim_policy, "policy_id", "policy_key"), "policy_id", "left")
    out = out.join(smallest_key(dim_vehicle, "vehicle_id", "vehicle_key"), "vehicle_id", "left")
    return out.join(smallest_key(dim_location, "city", "location_key"), "city", "left")


def build_fact_claim(rows: DataFrame, dim_policy: DataFrame, dim_vehicle: DataFrame, dim_location: DataFrame, as_of) -> DataFrame:
    """Fact rows (one per claim_id) resolved against existing dimensions, with dense claim keys."""
    facts = resolve_keys(fact_rows(rows, as_of), dim_policy, dim_vehicle, dim_location)
    return dense_keys(facts, "claim_id", "claim_key", carry=True).select(*FACT_COLUMNS)


# ------------------------------------------------------------ integrity checks


def _violations(table: str, df: DataFrame, row_key: str, named: list[tuple[str, Column]]) -> DataFrame:
    hits = present_texts(*[F.when(cond, F.lit(name)) for name, cond in named])
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(row_key).cast("long").alias("row_key"),
        F.explode(hits).alias("constraint_name"),
    )


def row_constraints(table: str, columns) -> list[tuple[str, Column]]:
    """The declared constraints of one table as (name, violated) pairs."""
    named = [(f"not_null:{c}", F.col(c).isNull()) for c in columns]
    named += [(f"max_length:{c}", F.char_length(c) > n) for c, n in MAX_LENGTHS.items() if c in columns]
    if "country_code" in columns:
        named.append(("length:country_code", F.char_length("country_code") != 2))
    if table == "fact_claim":
        named.append(("claim_amount_non_negative", F.col("claim_amount") < 0))
        named.append(("paid_amount_range", (F.col("paid_amount") < 0) | (F.col("paid_amount") > F.col("claim_amount"))))
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in named]


def check_row_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, violated constraint); row_key is the first column."""
    parts = [
        _violations(name, df, TABLE_COLUMNS[name][0], row_constraints(name, TABLE_COLUMNS[name]))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with how many."""
    parts = []
    for name, df in tables.items():
        types = dict(df.dtypes)
        for col in UNIQUE_COLUMNS[name]:
            counted = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            parts.append(
                counted.filter(F.col("occurrences") > 1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    _as_text(F.col(col), types[col]).alias("key_value"),
                    "occurrences",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def fact_dimension_keys(fact: DataFrame) -> DataFrame:
    """(column_name, key_value) of every non-null dimension key in the fact, each once, from a single scan."""
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("key_value")) for c, _, _ in FOREIGN_KEYS])
    return fact.select(F.inline(keys)).filter(F.col("key_value").isNotNull()).distinct()


def with_key_facts(fact: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """``fact`` left joined with the ``facts`` (column_name, key_value, ...) on the values of one of its key columns.

    ``facts`` must be stored: it is counted, and only broadcast if it is small.
    """
    own = facts.filter(F.col("column_name") == column).drop("column_name")
    small = own.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = fact.join(F.broadcast(own) if small else own, F.col(column).cast("long") == F.col("key_value"), "left")
    return joined.drop("key_value")


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null dimension key matches no dimension row, one row per key.

    One scan of the fact finds the orphan keys of all columns. The fact is read again only if there are any.
    """
    known = reduce(
        DataFrame.unionByName,
        [
            dims[name].select(F.lit(column).alias("column_name"), F.col(key).cast("long").alias("key_value"))
            for column, name, key in FOREIGN_KEYS
        ],
    )
    orphans = checkpoint(fact_dimension_keys(fact).join(known, ["column_name", "key_value"], "left_anti"))
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("key_value")) for c, _, _ in FOREIGN_KEYS])
    found = orphans.limit(BROADCAST_ROWS + 1).count()
    rows = (fact if found else fact.limit(0)).select("claim_key", F.inline(keys))
    listed = F.broadcast(orphans) if found <= BROADCAST_ROWS else orphans
    return rows.join(listed, ["column_name", "key_value"], "left_semi").select("claim_key", "column_name", "key_value")


def integrity_report(constraints: DataFrame, unique: DataFrame, orphans: DataFrame) -> DataFrame:
    """Violation counts per (table, check); clean checks are absent."""
    c = constraints.groupBy("table_name", F.col("constraint_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    u = unique.groupBy("table_name", F.concat(F.lit("duplicate:"), "column_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    o = orphans.groupBy(F.lit("fact_claim").alias("table_name"), F.concat(F.lit("orphan:"), "column_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    return c.unionByName(u).unionByName(o)
