"""Portfolio analytics over the star schema.

Each report is a join of the claim fact to its dimensions followed by a
grouped aggregation; partial aggregation runs before every shuffle. Money is
summed exactly as ``decimal(26,2)``, and ratios are rounded half away from
zero with integer arithmetic, so no intermediate rounding can move a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MONEY_SUM = "decimal(26,2)"


def _calendar(dim_date: DataFrame, prefix: str = "") -> DataFrame:
    cols = ["date_key", "full_date", "year_number", "quarter_number", "month_number", "month_name", "day_number"]
    return dim_date.select(*[F.col(c).alias(prefix + c) for c in cols])


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(38,0)")


def _exact_div(m: Column, d: Column) -> Column:
    """Integer quotient of non-negative decimal integers, without any rounding step."""
    return ((m - m % d) / d).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero to ``places``, as a double.

    Works on exact decimals: with n and d scaled to integers, the rounded value
    in units of 10^-places is (2 * 10^places * |n| + |d|) div (2 * |d|), signed.
    Null when the denominator is 0 or null.
    """
    scale = 10**places
    n, d = _cents(numerator), _cents(denominator)
    magnitude = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    q = _exact_div(magnitude, (F.abs(d) * 2).cast("decimal(38,0)"))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * q).cast("double") / F.lit(float(scale)))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """total / count (integers) rounded half away from zero to ``places``, as a double."""
    scale = 10**places
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    q = _exact_div((F.abs(t) * F.lit(2 * scale) + c).cast("decimal(38,0)"), (c * 2).cast("decimal(38,0)"))
    sign = F.when(t < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.when(c > 0, (sign * q).cast("double") / F.lit(float(scale)))


# ------------------------------------------------------------ joins


def join_fact_event_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with the calendar attributes of their event date (inner join)."""
    cal = _calendar(dim_date).withColumnRenamed("date_key", "event_date_key")
    return fact.join(cal, "event_date_key")


def join_fact_vehicle(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Fact rows with their vehicle_id; a shuffle join, as vehicles grow with claims."""
    return fact.join(dim_vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key")


def join_role_playing_dates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with accident and event calendar dates and the delay between them."""
    acc = dim_date.select(F.col("date_key").alias("accident_date_key"), F.col("full_date").alias("accident_full_date"))
    evt = dim_date.select(F.col("date_key").alias("event_date_key"), F.col("full_date").alias("event_full_date"))
    joined = fact.join(acc, "accident_date_key").join(evt, "event_date_key")
    return joined.withColumn("delay_days", F.datediff("event_full_date", "accident_full_date"))


# ------------------------------------------------------------ reports


def _money_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").cast(MONEY_SUM).alias("claimed_amount"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
    ]


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("paid_claim_ratio", rounded_ratio(F.col("paid_amount"), F.col("claimed_amount"), 4))


def monthly_loss_ratio(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Claims, claimed and paid totals and paid/claimed ratio per event month."""
    grouped = join_fact_event_date(fact, dim_date).groupBy("year_number", "month_number").agg(*_money_totals())
    return _with_ratio(grouped).orderBy("year_number", "month_number")


def loss_ratio_by_city_month(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    located = join_fact_event_date(fact, dim_date).join(dim_location.select("location_key", "city"), "location_key")
    grouped = located.groupBy("city", "year_number", "month_number").agg(*_money_totals())
    return _with_ratio(grouped)


def monthly_claims_by_type_status(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return join_fact_event_date(fact, dim_date).groupBy("year_number", "month_number", "claim_type", "claim_status").agg(
        *_money_totals()
    )


def monthly_trend_changes(monthly: DataFrame) -> DataFrame:
    """Month-over-month change, joining each month to the calendar month before it.

    A self-join on the previous month keeps a gap month's neighbours apart and
    needs no single-partition window.
    """
    prev = monthly.select(
        F.when(F.col("month_number") == 12, F.col("year_number") + 1).otherwise(F.col("year_number")).cast("smallint").alias("year_number"),
        F.when(F.col("month_number") == 12, F.lit(1)).otherwise(F.col("month_number") + 1).cast("smallint").alias("month_number"),
        F.col("claim_count").alias("prev_claim_count"),
        F.col("paid_amount").alias("prev_paid_amount"),
    )
    joined = monthly.select("year_number", "month_number", "claim_count", "paid_amount").join(
        prev, ["year_number", "month_number"], "left"
    )
    return joined.select(
        "year_number",
        "month_number",
        "claim_count",
        "paid_amount",
        "prev_claim_count",
        "prev_paid_amount",
        (F.col("claim_count") - F.col("prev_claim_count")).alias("claim_count_change"),
        (F.col("paid_amount") - F.col("prev_paid_amount")).alias("paid_change"),
    ).orderBy("year_number", "month_number")


def repeat_claim_vehicles(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Vehicle ids with more than one fact row, biggest first."""
    # Grouped by key before the join, so a vehicle with very many claims is one row there.
    per_key = fact.groupBy("vehicle_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("claim_amount").alias("_claimed"))
    grouped = join_fact_vehicle(per_key, dim_vehicle).groupBy("vehicle_id").agg(
        F.sum("_n").alias("claim_count"), F.sum("_claimed").cast(MONEY_SUM).alias("total_claimed")
    )
    return grouped.filter(F.col("claim_count") > 1).orderBy(
        F.desc("claim_count"), F.desc("total_claimed"), F.asc("vehicle_id")
    )


def reporting_delay_by_type(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean accident-to-event delay in days per claim type, rounded to 2 places."""
    grouped = join_role_playing_dates(fact, dim_date).groupBy("claim_type").agg(
        F.sum(F.col("delay_days").cast("long")).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    out = grouped.select("claim_type", rounded_mean(F.col("_total"), F.col("_n"), 2).alias("avg_reporting_delay_days"))
    return out.orderBy(F.desc("avg_reporting_delay_days"), F.asc("claim_type"))


def reporting_delay_histogram(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return join_role_playing_dates(fact, dim_date).groupBy("claim_type", "delay_days").agg(
        F.count(F.lit(1)).alias("claims")
    )


def claim_frequency_by_policy(fact: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """How many policies have one claim, two claims, and so on."""
    per_key = fact.groupBy("policy_key").agg(F.count(F.lit(1)).alias("_n"))
    per_policy = per_key.join(dim_policy.select("policy_key", "policy_id"), "policy_key").groupBy("policy_id").agg(
        F.sum("_n").alias("claims_per_policy")
    )
    return per_policy.groupBy("claims_per_policy").agg(F.count(F.lit(1)).alias("policies"))


def top_policies_by_claimed(fact: DataFrame, dim_policy: DataFrame, k: int = 20) -> DataFrame:
    """The k policies with the largest total claimed; ranks have no ties.

    ``orderBy(...).limit(k)`` plans a per-task top-k merged once, so only k
    rows per task cross the network.
    """
    per_pair = fact.groupBy("policy_key", "vehicle_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("claim_amount").alias("_claimed")
    )
    per_policy = per_pair.join(dim_policy.select("policy_key", "policy_id"), "policy_key").groupBy("policy_id").agg(
        F.sum("_claimed").cast(MONEY_SUM).alias("total_claimed"),
        F.sum("_n").alias("claim_count"),
        F.count_distinct("vehicle_key").alias("vehicle_count"),
    )
    top = per_policy.orderBy(F.desc("total_claimed"), F.asc("policy_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_claimed"), F.asc("policy_id")))
    return top.select(rank.cast("int").alias("policy_rank"), "policy_id", "total_claimed", "claim_count", "vehicle_count")


def approx_distinct_vehicles_by_month(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per event month (1% relative error)."""
    return join_fact_event_date(fact, dim_date).groupBy("year_number", "month_number").agg(
        F.approx_count_distinct("vehicle_key", rsd).cast("double").alias("approx_vehicles")
    )


def claim_amount_quantiles_by_type(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of claimed amount per claim type."""
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("claim_type").agg(q.alias("_q")).select(
        "claim_type",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def rolling_30day_claims_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trailing 30-day claims and claimed amount per city, for each day with a claim.

    Rows are first reduced to one per (city, day); the window then spans only
    one city's days.
    """
    from claimlake.functions.dates import date_of_key

    located = fact.join(dim_location.select("location_key", "city"), "location_key")
    daily = (
        located.select("city", date_of_key(F.col("event_date_key")).alias("event_day"), "claim_amount")
        .filter(F.col("event_day").isNotNull())
        .groupBy("city", "event_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("claim_amount").alias("_amount"))
    )
    w = Window.partitionBy("city").orderBy(F.unix_date("event_day")).rangeBetween(-29, 0)
    return daily.select(
        "city",
        "event_day",
        F.sum("_n").over(w).alias("claims_30d"),
        F.sum("_amount").over(w).cast(MONEY_SUM).alias("claimed_30d"),
    )


def shared_vehicles_across_policies(fact: DataFrame, dim_vehicle: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Vehicle ids whose claims name two or more policy ids: an investigation input.

    Grouping is by exact id text (an id held under two surrogate keys is one
    vehicle or policy). Distinct policies per vehicle come from a first
    aggregation to (vehicle, policy) pairs, so a fleet vehicle with many
    claims costs one pre-aggregated row per pair.
    """
    named = fact.join(dim_vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key").join(
        dim_policy.select("policy_key", "policy_id"), "policy_key"
    )
    pairs = named.groupBy("vehicle_id", "policy_id").agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount").alias("_claimed")
    )
    per_vehicle = pairs.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("_claims").alias("claim_count"),
        F.sum("_claimed").cast(MONEY_SUM).alias("total_claimed"),
    )
    return per_vehicle.filter(F.col("policy_count") > 1).orderBy(
        F.desc("policy_count"), F.desc("claim_count"), F.asc("vehicle_id")
    )
