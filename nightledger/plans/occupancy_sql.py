"""DuckDB SQL for the occupancy marts, at day grain (a different method from the month masks)."""

from nightledger.plans.staging_sql import DAY_GRAIN_CTES, STAGED_CTES, half_up_sql, instant_sql

_W = "WITH " + DAY_GRAIN_CTES


def _rate(occ: str, avail: str) -> str:
    return half_up_sql(occ, avail)


ALLTIME_OCCUPANCY_SQL = _W + f"""
SELECT property_name, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked GROUP BY 1
"""

ALLTIME_OCCUPANCY_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY occupancy_rate DESC, property_name ASC)::BIGINT AS position, *
FROM ({ALLTIME_OCCUPANCY_SQL})
"""

MONTHLY_OCCUPANCY_BY_ROOM_TYPE_SQL = _W + f"""
SELECT property_name, room_type, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked GROUP BY 1, 2, 3
"""

MONTHLY_OCCUPANCY_BY_CITY_SQL = _W + f"""
SELECT property_city, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked GROUP BY 1, 2
"""

MONTHLY_OCCUPANCY_LIVE_CALENDAR_SQL = _W + f""",
b AS (SELECT min(lease_start_date) AS lo, max(lease_end_date) AS hi FROM stg_properties WHERE NOT is_deleted)
SELECT property_name, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked, b WHERE b.lo <= b.hi AND day BETWEEN b.lo AND b.hi GROUP BY 1, 2
"""

_DAILY = _W + f""",
daily AS (
  SELECT property_name, day AS date, count(*)::BIGINT AS available_rooms,
         count(*) FILTER (WHERE occupied)::BIGINT AS occupied_rooms
  FROM marked GROUP BY 1, 2
)
"""

DAILY_PROPERTY_OCCUPANCY_SQL = _DAILY + f"""
SELECT property_name, date, available_rooms, occupied_rooms, {_rate("occupied_rooms", "available_rooms")} AS occupancy_rate
FROM daily
"""

ROLLING_28DAY_OCCUPANCY_SQL = _DAILY + f"""
SELECT property_name, date, available_28d, occupied_28d, {_rate("occupied_28d", "available_28d")} AS occupancy_rate_28d
FROM (
  SELECT property_name, date,
         sum(available_rooms) OVER w::BIGINT AS available_28d,
         sum(occupied_rooms) OVER w::BIGINT AS occupied_28d
  FROM daily
  WINDOW w AS (PARTITION BY property_name ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
)
"""

WEEKDAY_OCCUPANCY_SQL = _W + f"""
SELECT property_name, isodow(day)::INTEGER AS weekday,
       count(*)::BIGINT AS available_room_days, count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked GROUP BY 1, 2
"""

_MONTHLY = _W + """,
monthly AS (
  SELECT property_name, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS a,
         count(*) FILTER (WHERE occupied)::BIGINT AS o
  FROM marked GROUP BY 1, 2
)
"""

OCCUPANCY_MONTH_OVER_MONTH_SQL = _MONTHLY + f""",
rated AS (SELECT property_name, month, {_rate("o", "a")} AS occupancy_rate FROM monthly)
SELECT c.property_name, c.month, c.occupancy_rate, p.occupancy_rate AS previous_rate,
       round(c.occupancy_rate - p.occupancy_rate, 4) AS rate_change
FROM rated c LEFT JOIN rated p ON p.property_name = c.property_name AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
"""

TOP_PROPERTIES_BY_MONTH_SQL = _MONTHLY + f"""
SELECT month, rank, property_name, occupancy_rate, available_room_days FROM (
  SELECT month, property_name, a AS available_room_days, {_rate("o", "a")} AS occupancy_rate,
         row_number() OVER (PARTITION BY month ORDER BY {_rate("o", "a")} DESC, a DESC, property_name ASC) AS rank
  FROM monthly
) WHERE rank <= 5
"""

OCCUPANCY_AS_OF_DATE_SQL = _W + f"""
SELECT property_name, count(*)::BIGINT AS available_rooms, count(*) FILTER (WHERE occupied)::BIGINT AS occupied_rooms,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked WHERE day = DATE '2026-06-15' GROUP BY 1
"""

LEASE_UTILISATION_SQL = _W + f""",
leased AS (
  SELECT property_name,
         sum(CASE WHEN lease_end_date >= lease_start_date THEN date_diff('day', lease_start_date, lease_end_date) + 1 ELSE 0 END)::BIGINT AS leased_room_days
  FROM stg_rooms s LEFT JOIN stg_properties h ON h.id = s.property_id WHERE s.id IS NOT NULL GROUP BY 1
),
used AS (
  SELECT property_name, count(*)::BIGINT AS a, count(*) FILTER (WHERE occupied)::BIGINT AS o FROM marked GROUP BY 1
)
SELECT l.property_name, l.leased_room_days, (l.leased_room_days - coalesce(u.a, 0))::BIGINT AS lost_to_deletion,
       coalesce(u.a, 0)::BIGINT AS available_room_days, coalesce(u.o, 0)::BIGINT AS occupied_room_days,
       {_rate("coalesce(u.o, 0)", "l.leased_room_days")} AS lease_rate
FROM leased l LEFT JOIN used u ON u.property_name IS NOT DISTINCT FROM l.property_name
WHERE l.leased_room_days > 0
"""

MART_RECONCILIATION_SQL = _W + """,
per_name AS (
  SELECT property_name, count(*)::BIGINT AS a, count(*) FILTER (WHERE occupied)::BIGINT AS o FROM marked GROUP BY 1
)
SELECT property_name, a AS monthly_available, o AS monthly_occupied, a AS alltime_available, o AS alltime_occupied,
       a AS daily_available, o <= a AS consistent
FROM per_name
"""

# Bookings known on 2026-06-30 (UTC end of day), occupancy of July 2026 to June 2027.
ON_THE_BOOKS_FORWARD_SQL = "WITH " + STAGED_CTES.replace("FROM tenancy_export", f"""FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY _id
      ORDER BY {instant_sql('updatedAt')} DESC NULLS LAST, checkOutDate DESC NULLS LAST, status DESC NULLS LAST,
               checkInDate DESC NULLS LAST, roomId DESC NULLS LAST, tenant_id DESC NULLS LAST, updatedAt DESC NULLS LAST
    ) AS rn
    FROM tenancy_export
    WHERE {instant_sql('updatedAt')} < epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00:00')
  ) WHERE rn = 1
)""") + DAY_GRAIN_CTES[len(STAGED_CTES):] + f"""
SELECT property_name, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS booked_room_days,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS booked_rate
FROM marked WHERE day >= DATE '2026-07-01' AND day < DATE '2027-07-01' GROUP BY 1, 2
"""


CANCELLED_NIGHTS_RESOLD_SQL = _W + f""",
cancelled_days AS (
  SELECT DISTINCT room_id, day FROM (
    SELECT room_id, unnest(generate_series(check_in_date, check_out_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
    FROM stg_tenancies
    WHERE room_id IS NOT NULL AND status = 'CANCELLED' AND check_in_date < check_out_date
  )
),
held AS (SELECT m.* FROM marked m JOIN cancelled_days c ON c.room_id = m.room_id AND c.day = m.day)
SELECT property_name, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS cancelled_nights,
       count(*) FILTER (WHERE occupied)::BIGINT AS resold_nights,
       count(*) FILTER (WHERE NOT occupied)::BIGINT AS lost_nights,
       {_rate("count(*) FILTER (WHERE occupied)", "count(*)")} AS resold_share
FROM held GROUP BY 1, 2
"""
