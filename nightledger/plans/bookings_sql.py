"""DuckDB SQL for booking and tenant analytics on the latest version of each booking."""

from nightledger.plans.staging_sql import CURRENT_TENANCIES_SQL, STAGED_CTES, half_up_sql

# Latest bookings with the property names of their rooms (UNKNOWN when none).
_NAMED = "WITH " + STAGED_CTES + f""",
cur AS ({CURRENT_TENANCIES_SQL}),
names AS (
  SELECT DISTINCT r.id AS room_id, p.property_name
  FROM stg_rooms r JOIN stg_properties p ON r.property_id = p.id
),
named AS (
  SELECT c.*, coalesce(n.property_name, 'UNKNOWN') AS property_name
  FROM cur c LEFT JOIN names n ON n.room_id = c.room_id
),
live AS (SELECT * FROM named WHERE status <> 'CANCELLED' AND check_in_date < check_out_date)
"""

_CURRENT = f"WITH cur AS ({CURRENT_TENANCIES_SQL}), live AS (SELECT * FROM cur WHERE status <> 'CANCELLED' AND check_in_date < check_out_date)"

MONTHLY_CANCELLATION_RATE_SQL = _NAMED + f"""
SELECT property_name, date_trunc('month', check_in_date)::DATE AS month, count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled,
       {half_up_sql("count(*) FILTER (WHERE status = 'CANCELLED')", "count(*)")} AS cancellation_rate
FROM named WHERE check_in_date IS NOT NULL GROUP BY 1, 2
"""

LENGTH_OF_STAY_STATS_SQL = _NAMED + """
SELECT property_name, month, count(*)::BIGINT AS bookings, sum(nights)::BIGINT AS total_nights,
       sum(nights)::DOUBLE / count(*) AS avg_nights,
       list_sort(list(nights))[CAST(ceil(count(*) / 2) AS BIGINT)]::BIGINT AS median_nights,
       max(nights)::BIGINT AS max_nights
FROM (SELECT property_name, date_trunc('month', check_in_date)::DATE AS month,
             date_diff('day', check_in_date, check_out_date) AS nights FROM live)
GROUP BY 1, 2
"""

ARRIVALS_DEPARTURES_DAILY_SQL = _NAMED + """
SELECT property_name, date, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures FROM (
  SELECT property_name, check_in_date AS date, 1 AS a, 0 AS d FROM live
  UNION ALL SELECT property_name, check_out_date, 0, 1 FROM live
) GROUP BY 1, 2
"""

ROOM_TURNOVER_MONTHLY_SQL = _CURRENT + """,
ev AS (
  SELECT room_id, check_in_date AS day, 1 AS i, 0 AS o FROM live WHERE room_id IS NOT NULL
  UNION ALL SELECT room_id, check_out_date, 0, 1 FROM live WHERE room_id IS NOT NULL
),
per_day AS (SELECT room_id, day, sum(i) AS ins, sum(o) AS outs FROM ev GROUP BY 1, 2)
SELECT room_id, date_trunc('month', day)::DATE AS month, sum(ins)::BIGINT AS check_ins, sum(outs)::BIGINT AS check_outs,
       count(*) FILTER (WHERE ins > 0 AND outs > 0)::BIGINT AS changeovers
FROM per_day GROUP BY 1, 2
"""

TENANT_STAY_SUMMARY_SQL = _CURRENT + """
SELECT tenant_id, count(*)::BIGINT AS stays, sum(date_diff('day', check_in_date, check_out_date))::BIGINT AS nights,
       count(DISTINCT room_id)::BIGINT AS rooms, min(check_in_date) AS first_check_in, max(check_out_date) AS last_check_out
FROM live WHERE tenant_id IS NOT NULL GROUP BY 1
"""

TENANT_RETURN_COHORTS_SQL = _CURRENT + """,
visits AS (SELECT DISTINCT tenant_id, date_trunc('month', check_in_date)::DATE AS month FROM live WHERE tenant_id IS NOT NULL),
firsts AS (SELECT tenant_id, min(month) AS cohort_month FROM visits GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS tenants FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, any_value(tenants)::BIGINT AS cohort_tenants,
       count(*)::BIGINT AS returned_tenants, count(*)::DOUBLE / any_value(tenants) AS return_share
FROM visits JOIN firsts USING (tenant_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

HEAVY_HITTER_TENANTS_SQL = _CURRENT + """,
n AS (SELECT tenant_id, sum(date_diff('day', check_in_date, check_out_date)) AS nights FROM live
      WHERE tenant_id IS NOT NULL GROUP BY 1)
SELECT tenant_id, nights::BIGINT AS nights_estimate FROM n WHERE nights * 1000 > (SELECT sum(nights) FROM n)
"""

CONTINUOUS_RESIDENCE_SPELLS_SQL = _CURRENT + """,
b AS (SELECT tenant_id, room_id, check_in_date AS s, check_out_date AS e FROM live WHERE tenant_id IS NOT NULL),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY tenant_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM b
),
flagged AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY tenant_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM ordered
)
SELECT tenant_id, min(s) AS spell_start, max(e) AS spell_end, date_diff('day', min(s), max(e))::BIGINT AS nights,
       count(*)::BIGINT AS stays, count(DISTINCT room_id)::BIGINT AS rooms
FROM flagged GROUP BY tenant_id, spell
"""

# Exact counts the approximate reports are checked against.
EXACT_DISTINCT_TENANTS_MONTHLY_SQL = _NAMED + """
SELECT property_name, m::DATE AS month, count(DISTINCT tenant_id)::DOUBLE AS tenants_exact
FROM live, generate_series(date_trunc('month', check_in_date), date_trunc('month', check_out_date - INTERVAL 1 DAY), INTERVAL 1 MONTH) g(m)
WHERE tenant_id IS NOT NULL GROUP BY 1, 2
"""

STAY_LENGTHS_BY_NAME_SQL = _NAMED + """
SELECT property_name, list_sort(list(date_diff('day', check_in_date, check_out_date))) AS nights FROM live GROUP BY 1
"""
