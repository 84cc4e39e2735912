"""What all valid reports of a claim say over time: status periods and loss development.

A claim is reported again when its status or payment changes. Deduplication keeps the first report only; these operators
read every valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.functions.dates import utc_date
from claimlake.operators import rules
from claimlake.operators.curate import with_rounded_amounts

REPORT_COLUMNS = ("claim_id", "status", "event_timestamp", "accident_dt", "event_date", "claim_amount", "paid_amount")


def claim_reports(records: DataFrame) -> DataFrame:
    """The valid reports among tolerant records: typed times, rounded amounts, arrival columns and ``line_digest``."""
    valid = rules.valid_only(rules.with_validation(records))
    digest = F.md5(F.col("line").cast("binary")).alias("line_digest")
    return rules.with_event_times(with_rounded_amounts(valid)).select(*REPORT_COLUMNS, *C.ARRIVAL_ORDER, digest)


def event_position() -> Column:
    """The order of a claim's reports: event time, then arrival."""
    return F.struct("event_timestamp", *C.ARRIVAL_ORDER)


def claim_status_history(reports: DataFrame) -> DataFrame:
    """One row per period in which a claim kept its status, in event order.

    A line sent again unchanged counts at its first arrival. A report that arrives late takes the place of its event time
    and may split a period; a status that returns begins a new one. ``valid_to`` is the next period's start, null for the
    last, and ``paid_amount`` that of the period's last report. Identical lines are merged before the shuffle by claim.
    """
    said = F.struct(*C.ARRIVAL_ORDER, "event_timestamp", "status", "paid_amount")
    once = reports.groupBy("claim_id", "line_digest").agg(F.min(said).alias("said")).select("claim_id", "said.*")
    in_order = Window.partitionBy("claim_id").orderBy("event_timestamp", *C.ARRIVAL_ORDER)
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    marked = once.withColumn("_begins", changed.cast("int"))
    numbered = marked.withColumn("period_number", F.sum("_begins").over(in_order).cast("int"))
    periods = numbered.groupBy("claim_id", "period_number").agg(
        F.first("status").alias("status"),
        F.min("event_timestamp").alias("valid_from"),
        F.max_by("paid_amount", event_position()).alias("paid_amount"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("claim_id").orderBy("period_number"))
    return periods.select("claim_id", "period_number", "status", "valid_from", next_start.alias("valid_to"), "paid_amount")


# ------------------------------------------------------------ loss development


def month_number(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def _standing_changes(reports: DataFrame) -> DataFrame:
    """(accident, known, claims, claimed, paid): what each month's reports add to or take from an accident month.

    A claim stands where its latest report by event time puts it. When a month's reports change that, the former standing
    is taken back and the new one added. Amounts are whole cents, so that sums cancel exactly.
    """
    cents = lambda c: F.round(F.col(c) * 100)
    standing = F.struct(
        event_position().alias("position"), month_number(F.col("accident_dt")).alias("accident"),
        cents("claim_amount").alias("claimed"), cents("paid_amount").alias("paid"),
    )
    known = month_number(utc_date(F.col("received_at"))).alias("known")
    monthly = reports.groupBy("claim_id", known).agg(
        F.max(standing).alias("latest"), F.collect_set(month_number(F.col("accident_dt"))).alias("accidents")
    )
    so_far = Window.partitionBy("claim_id").orderBy("known")
    now = F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    stood = monthly.select("known", "accidents", now.alias("now"), before.alias("before"))
    change = lambda accident, claims, claimed, paid: F.struct(
        accident.alias("accident"), claims.alias("claims"), claimed.alias("claimed"), paid.alias("paid")
    )
    zero = F.lit(0.0)
    new, old = F.col("now"), F.col("before")
    moved = F.when(
        ~new.eqNullSafe(old),
        F.array_compact(
            F.array(
                change(new["accident"], F.lit(1), new["claimed"], new["paid"]),
                F.when(old.isNotNull(), change(old["accident"], F.lit(-1), -old["claimed"], -old["paid"])),
            )
        ),
    )
    # Months named only by reports that never counted still get their rows of the triangle.
    named = F.transform("accidents", lambda month: change(month, F.lit(0), zero, zero))
    return stood.select("known", F.explode(F.concat(named, F.coalesce(moved, F.array()))).alias("change")).select(
        "known", "change.*"
    )


def claim_development(reports: DataFrame, last_arrival: DataFrame) -> DataFrame:
    """The loss triangle: each accident month's claims and amounts as known at the end of each later month.

    ``last_arrival`` has one row with ``received_at``, up to whose month the triangle goes. Each claim adds a row per
    change, never one per month; the months' changes are then summed up over time.
    """
    changes = _standing_changes(reports).groupBy("accident", "known").agg(
        *[F.sum(c).alias(c) for c in ("claims", "claimed", "paid")]
    )
    # What was known before the accident month itself belongs to its first row.
    changes = changes.withColumn("known", F.greatest("known", "accident"))
    last = last_arrival.select(month_number(utc_date(F.col("received_at"))).alias("last"))
    months = changes.select("accident").distinct().join(F.broadcast(last), F.col("accident") <= F.col("last"))
    grid = months.select("accident", F.explode(F.sequence("accident", "last")).alias("known"))
    filled = grid.unionByName(changes, allowMissingColumns=True).groupBy("accident", "known").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("claims", "claimed", "paid")]
    )
    so_far = Window.partitionBy("accident").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    return filled.join(F.broadcast(last), F.col("known") <= F.col("last")).select(
        F.floor(F.col("accident") / 12).cast("int").alias("accident_year"),
        (F.col("accident") % 12 + 1).cast("int").alias("accident_month"),
        (F.col("known") - F.col("accident")).cast("int").alias("development_month"),
        total("claims").cast("long").alias("claims"),
        (total("claimed") / 100).alias("claimed_amount"),
        (total("paid") / 100).alias("paid_amount"),
    )
