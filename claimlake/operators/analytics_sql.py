"""The portfolio reports as plain SQL over the warehouse tables (``dw_*`` views).

Each statement states what the matching DataFrame report in
:mod:`claimlake.operators.analytics` returns, so a second engine can check it.
Ratios and means are rounded half away from zero with integer arithmetic on
cents, as the DataFrame reports do.
"""

JOIN_FACT_EVENT_DATE_SQL = """
SELECT f.claim_key, d.year_number, d.quarter_number, d.month_number, d.month_name, d.day_number
FROM dw_fact_claim f JOIN dw_dim_date d ON d.date_key = f.event_date_key
"""

JOIN_FACT_VEHICLE_SQL = """
SELECT f.claim_key, v.vehicle_id
FROM dw_fact_claim f JOIN dw_dim_vehicle v ON v.vehicle_key = f.vehicle_key
"""

JOIN_ROLE_PLAYING_DATES_SQL = """
SELECT f.claim_key, a.full_date AS accident_full_date, e.full_date AS event_full_date,
       CAST(e.full_date - a.full_date AS INTEGER) AS delay_days
FROM dw_fact_claim f
JOIN dw_dim_date a ON a.date_key = f.accident_date_key
JOIN dw_dim_date e ON e.date_key = f.event_date_key
"""

_RATIO = """
CASE WHEN c_cents = 0 THEN NULL ELSE
  (CASE WHEN (p_cents < 0) <> (c_cents < 0) THEN -1 ELSE 1 END)
  * ((20000 * abs(p_cents) + abs(c_cents)) // (2 * abs(c_cents))) / 10000.0
END
"""

MONTHLY_LOSS_RATIO_SQL = f"""
WITH m AS (
  SELECT d.year_number, d.month_number, COUNT(*) AS claim_count,
         SUM(f.claim_amount) AS claimed_amount, SUM(f.paid_amount) AS paid_amount
  FROM dw_fact_claim f JOIN dw_dim_date d ON d.date_key = f.event_date_key
  GROUP BY d.year_number, d.month_number
), c AS (
  SELECT *, CAST(claimed_amount * 100 AS HUGEINT) AS c_cents, CAST(paid_amount * 100 AS HUGEINT) AS p_cents FROM m
)
SELECT CAST(year_number AS SMALLINT) AS year_number, CAST(month_number AS SMALLINT) AS month_number,
       CAST(claim_count AS BIGINT) AS claim_count,
       CAST(claimed_amount AS DECIMAL(26,2)) AS claimed_amount, CAST(paid_amount AS DECIMAL(26,2)) AS paid_amount,
       CAST({_RATIO} AS DOUBLE) AS paid_claim_ratio
FROM c ORDER BY year_number, month_number
"""

LOSS_RATIO_BY_CITY_MONTH_SQL = f"""
WITH m AS (
  SELECT l.city, d.year_number, d.month_number, COUNT(*) AS claim_count,
         SUM(f.claim_amount) AS claimed_amount, SUM(f.paid_amount) AS paid_amount
  FROM dw_fact_claim f
  JOIN dw_dim_date d ON d.date_key = f.event_date_key
  JOIN dw_dim_location l ON l.location_key = f.location_key
  GROUP BY l.city, d.year_number, d.month_number
), c AS (
  SELECT *, CAST(claimed_amount * 100 AS HUGEINT) AS c_cents, CAST(paid_amount * 100 AS HUGEINT) AS p_cents FROM m
)
SELECT city, CAST(year_number AS SMALLINT) AS year_number, CAST(month_number AS SMALLINT) AS month_number,
       CAST(claim_count AS BIGINT) AS claim_count,
       CAST(claimed_amount AS DECIMAL(26,2)) AS claimed_amount, CAST(paid_amount AS DECIMAL(26,2)) AS paid_amount,
       CAST({_RATIO} AS DOUBLE) AS paid_claim_ratio
FROM c
"""

MONTHLY_CLAIMS_BY_TYPE_STATUS_SQL = """
SELECT CAST(d.year_number AS SMALLINT) AS year_number, CAST(d.month_number AS SMALLINT) AS month_number,
       f.claim_type, f.claim_status, CAST(COUNT(*) AS BIGINT) AS claim_count,
       CAST(SUM(f.claim_amount) AS DECIMAL(26,2)) AS claimed_amount,
       CAST(SUM(f.paid_amount) AS DECIMAL(26,2)) AS paid_amount
FROM dw_fact_claim f JOIN dw_dim_date d ON d.date_key = f.event_date_key
GROUP BY d.year_number, d.month_number, f.claim_type, f.claim_status
"""

MONTHLY_TREND_CHANGES_SQL = """
WITH m AS (
  SELECT d.year_number, d.month_number, COUNT(*) AS claim_count, SUM(f.paid_amount) AS paid_amount
  FROM dw_fact_claim f JOIN dw_dim_date d ON d.date_key = f.event_date_key
  GROUP BY d.year_number, d.month_number
)
SELECT CAST(m.year_number AS SMALLINT) AS year_number, CAST(m.month_number AS SMALLINT) AS month_number,
       CAST(m.claim_count AS BIGINT) AS claim_count, CAST(m.paid_amount AS DECIMAL(26,2)) AS paid_amount,
       CAST(p.claim_count AS BIGINT) AS prev_claim_count, CAST(p.paid_amount AS DECIMAL(26,2)) AS prev_paid_amount,
       CAST(m.claim_count - p.claim_count AS BIGINT) AS claim_count_change,
       CAST(m.paid_amount - p.paid_amount AS DECIMAL(27,2)) AS paid_change
FROM m LEFT JOIN m p
  ON p.year_number * 12 + p.month_number + 1 = m.year_number * 12 + m.month_number
ORDER BY year_number, month_number
"""

REPEAT_CLAIM_VEHICLES_SQL = """
SELECT v.vehicle_id, CAST(COUNT(*) AS BIGINT) AS claim_count, CAST(SUM(f.claim_amount) AS DECIMAL(26,2)) AS total_claimed
FROM dw_fact_claim f JOIN dw_dim_vehicle v ON v.vehicle_key = f.vehicle_key
GROUP BY v.vehicle_id
HAVING COUNT(*) > 1
ORDER BY claim_count DESC, total_claimed DESC, vehicle_id
"""

REPORTING_DELAY_BY_TYPE_SQL = """
WITH s AS (
  SELECT f.claim_type, CAST(SUM(e.full_date - a.full_date) AS HUGEINT) AS total, CAST(COUNT(*) AS HUGEINT) AS n
  FROM dw_fact_claim f
  JOIN dw_dim_date e ON e.date_key = f.event_date_key
  JOIN dw_dim_date a ON a.date_key = f.accident_date_key
  GROUP BY f.claim_type
)
SELECT claim_type,
       CAST((CASE WHEN total < 0 THEN -1 ELSE 1 END) * ((200 * abs(total) + n) // (2 * n)) / 100.0 AS DOUBLE)
         AS avg_reporting_delay_days
FROM s ORDER BY avg_reporting_delay_days DESC, claim_type
"""

REPORTING_DELAY_HISTOGRAM_SQL = """
SELECT f.claim_type, CAST(e.full_date - a.full_date AS INTEGER) AS delay_days, CAST(COUNT(*) AS BIGINT) AS claims
FROM dw_fact_claim f
JOIN dw_dim_date e ON e.date_key = f.event_date_key
JOIN dw_dim_date a ON a.date_key = f.accident_date_key
GROUP BY 1, 2
"""

CLAIM_FREQUENCY_BY_POLICY_SQL = """
WITH p AS (
  SELECT d.policy_id, COUNT(*) AS n
  FROM dw_fact_claim f JOIN dw_dim_policy d ON d.policy_key = f.policy_key
  GROUP BY d.policy_id
)
SELECT CAST(n AS BIGINT) AS claims_per_policy, CAST(COUNT(*) AS BIGINT) AS policies FROM p GROUP BY n
"""

TOP_POLICIES_BY_CLAIMED_SQL = """
WITH p AS (
  SELECT d.policy_id, SUM(f.claim_amount) AS total_claimed, COUNT(*) AS claim_count,
         COUNT(DISTINCT f.vehicle_key) AS vehicle_count
  FROM dw_fact_claim f JOIN dw_dim_policy d ON d.policy_key = f.policy_key
  GROUP BY d.policy_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_claimed DESC, policy_id) AS INTEGER) AS policy_rank, policy_id,
       CAST(total_claimed AS DECIMAL(26,2)) AS total_claimed, CAST(claim_count AS BIGINT) AS claim_count,
       CAST(vehicle_count AS BIGINT) AS vehicle_count
FROM p ORDER BY total_claimed DESC, policy_id LIMIT 20
"""

ROLLING_30DAY_CLAIMS_BY_CITY_SQL = """
WITH daily AS (
  SELECT l.city,
         make_date(CAST(f.event_date_key // 10000 AS INTEGER), CAST(f.event_date_key // 100 % 100 AS INTEGER),
                   CAST(f.event_date_key % 100 AS INTEGER)) AS event_day,
         COUNT(*) AS n, SUM(f.claim_amount) AS amount
  FROM dw_fact_claim f JOIN dw_dim_location l ON l.location_key = f.location_key
  GROUP BY 1, 2
)
SELECT city, event_day,
       CAST(SUM(n) OVER w AS BIGINT) AS claims_30d,
       CAST(SUM(amount) OVER w AS DECIMAL(26,2)) AS claimed_30d
FROM daily
WINDOW w AS (PARTITION BY city ORDER BY event_day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT claim_key, 'policy_key' AS column_name, CAST(policy_key AS BIGINT) AS key_value FROM dw_fact_claim
  WHERE policy_key IS NOT NULL AND policy_key NOT IN (SELECT policy_key FROM dw_dim_policy WHERE policy_key IS NOT NULL)
UNION ALL
SELECT claim_key, 'vehicle_key', CAST(vehicle_key AS BIGINT) FROM dw_fact_claim
  WHERE vehicle_key IS NOT NULL AND vehicle_key NOT IN (SELECT vehicle_key FROM dw_dim_vehicle WHERE vehicle_key IS NOT NULL)
UNION ALL
SELECT claim_key, 'location_key', CAST(location_key AS BIGINT) FROM dw_fact_claim
  WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dw_dim_location WHERE location_key IS NOT NULL)
UNION ALL
SELECT claim_key, 'accident_date_key', CAST(accident_date_key AS BIGINT) FROM dw_fact_claim
  WHERE accident_date_key IS NOT NULL AND accident_date_key NOT IN (SELECT date_key FROM dw_dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT claim_key, 'event_date_key', CAST(event_date_key AS BIGINT) FROM dw_fact_claim
  WHERE event_date_key IS NOT NULL AND event_date_key NOT IN (SELECT date_key FROM dw_dim_date WHERE date_key IS NOT NULL)
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
  FROM dw_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_date', 'full_date', strftime(full_date, '%Y-%m-%d'), COUNT(*)
  FROM dw_dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_policy', 'policy_key', CAST(policy_key AS VARCHAR), COUNT(*)
  FROM dw_dim_policy WHERE policy_key IS NOT NULL GROUP BY policy_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_policy', 'policy_id', policy_id, COUNT(*)
  FROM dw_dim_policy WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_vehicle', 'vehicle_key', CAST(vehicle_key AS VARCHAR), COUNT(*)
  FROM dw_dim_vehicle WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_vehicle', 'vehicle_id', vehicle_id, COUNT(*)
  FROM dw_dim_vehicle WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_location', 'location_key', CAST(location_key AS VARCHAR), COUNT(*)
  FROM dw_dim_location WHERE location_key IS NOT NULL GROUP BY location_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_location', 'city', city, COUNT(*)
  FROM dw_dim_location WHERE city IS NOT NULL GROUP BY city HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_claim', 'claim_key', CAST(claim_key AS VARCHAR), COUNT(*)
  FROM dw_fact_claim WHERE claim_key IS NOT NULL GROUP BY claim_key HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_claim', 'claim_id', claim_id, COUNT(*)
  FROM dw_fact_claim WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) > 1
"""

SHARED_VEHICLES_ACROSS_POLICIES_SQL = """
SELECT v.vehicle_id, CAST(COUNT(DISTINCT p.policy_id) AS BIGINT) AS policy_count,
       CAST(COUNT(*) AS BIGINT) AS claim_count, CAST(SUM(f.claim_amount) AS DECIMAL(26,2)) AS total_claimed
FROM dw_fact_claim f
JOIN dw_dim_vehicle v ON v.vehicle_key = f.vehicle_key
JOIN dw_dim_policy p ON p.policy_key = f.policy_key
GROUP BY v.vehicle_id
HAVING COUNT(DISTINCT p.policy_id) > 1
ORDER BY policy_count DESC, claim_count DESC, vehicle_id
"""
