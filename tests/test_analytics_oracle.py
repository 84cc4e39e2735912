"""Portfolio reports against their SQL statements, run by DuckDB over the same tables."""

import pytest

from claimlake.operators import analytics_sql as S
from claimlake.plans import from_tables as T
from tests.helpers import diff, duck_rows, spark_rows

CASES = {
    "join_fact_event_date": (T.join_fact_event_date, S.JOIN_FACT_EVENT_DATE_SQL),
    "join_fact_vehicle": (T.join_fact_vehicle, S.JOIN_FACT_VEHICLE_SQL),
    "join_role_playing_dates": (T.join_role_playing_dates, S.JOIN_ROLE_PLAYING_DATES_SQL),
    "monthly_loss_ratio": (T.monthly_loss_ratio, S.MONTHLY_LOSS_RATIO_SQL),
    "loss_ratio_by_city_month": (T.loss_ratio_by_city_month, S.LOSS_RATIO_BY_CITY_MONTH_SQL),
    "monthly_claims_by_type_status": (T.monthly_claims_by_type_status, S.MONTHLY_CLAIMS_BY_TYPE_STATUS_SQL),
    "monthly_trend_changes": (T.monthly_trend_changes, S.MONTHLY_TREND_CHANGES_SQL),
    "repeat_claim_vehicles": (T.repeat_claim_vehicles, S.REPEAT_CLAIM_VEHICLES_SQL),
    "reporting_delay_by_type": (T.reporting_delay_by_type, S.REPORTING_DELAY_BY_TYPE_SQL),
    "reporting_delay_histogram": (T.reporting_delay_histogram, S.REPORTING_DELAY_HISTOGRAM_SQL),
    "claim_frequency_by_policy": (T.claim_frequency_by_policy, S.CLAIM_FREQUENCY_BY_POLICY_SQL),
    "top_policies_by_claimed": (T.top_policies_by_claimed, S.TOP_POLICIES_BY_CLAIMED_SQL),
    "rolling_30day_claims_by_city": (T.rolling_30day_claims_by_city, S.ROLLING_30DAY_CLAIMS_BY_CITY_SQL),
    "check_foreign_keys": (T.check_foreign_keys, S.CHECK_FOREIGN_KEYS_SQL),
    "check_unique_keys": (T.check_unique_keys, S.CHECK_UNIQUE_KEYS_SQL),
    "shared_vehicles_across_policies": (T.shared_vehicles_across_policies, S.SHARED_VEHICLES_ACROSS_POLICIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, sf001))
    want = duck_rows(sql, sf001)
    assert got == want, diff(got, want)


def test_monthly_loss_ratio_is_ordered(spark, sf001):
    rows = T.monthly_loss_ratio(spark, sf001).collect()
    keys = [(r.year_number, r.month_number) for r in rows]
    assert keys == sorted(keys)
