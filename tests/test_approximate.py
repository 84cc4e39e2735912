"""Approximate reports stay within their stated error of the exact answers."""

import duckdb

from claimlake.plans import from_tables as T


def test_distinct_vehicles_within_five_percent(spark, sf001):
    exact = dict(
        ((y, m), n)
        for y, m, n in duckdb.sql(
            f"""SELECT d.year_number, d.month_number, COUNT(DISTINCT f.vehicle_key)
            FROM '{sf001}/dw_fact_claim.parquet' f JOIN '{sf001}/dw_dim_date.parquet' d ON d.date_key = f.event_date_key
            GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.year_number, r.month_number): r.approx_vehicles for r in T.approx_distinct_vehicles_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, sf001):
    amounts = {}
    for t, a in duckdb.sql(f"SELECT claim_type, CAST(claim_amount AS DOUBLE) FROM '{sf001}/dw_fact_claim.parquet'").fetchall():
        amounts.setdefault(t, []).append(a)
    got = {r.claim_type: (r.p50, r.p90, r.p99) for r in T.claim_amount_quantiles_by_type(spark, sf001).collect()}
    assert set(got) == set(amounts)

    def exact(values, q):
        values = sorted(values)
        for v in values:
            if sum(1 for x in values if x <= v) >= q * len(values):
                return v
        return values[-1]

    for t, values in amounts.items():
        for q, value in zip((0.5, 0.9, 0.99), got[t]):
            assert value in values
            lo, hi = exact(values, max(q - 0.01, 0)), exact(values, min(q + 0.01, 1))
            assert lo <= value <= hi
