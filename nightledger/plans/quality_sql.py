"""DuckDB SQL for the data-quality reports: brute-force pair joins and day-grain islands."""

from nightledger.plans.staging_sql import DAY_GRAIN_CTES, STAGED_CTES, written_date_sql

_S = "WITH " + STAGED_CTES

AUDIT_CANCELLED_OVERLAPS_SQL = _S + """
SELECT c.room_id, c.id AS cancelled_id, o.id AS other_id,
       date_diff('day', greatest(c.check_in_date, o.check_in_date), least(c.check_out_date, o.check_out_date))::BIGINT AS overlap_days
FROM stg_tenancies c JOIN stg_tenancies o
  ON c.room_id = o.room_id AND c.id <> o.id AND c.status = 'CANCELLED' AND o.status <> 'CANCELLED'
 AND c.check_in_date < o.check_out_date AND o.check_in_date < c.check_out_date
"""

AUDIT_DELETED_IN_LEASE_SQL = _S + """
SELECT id, deleted_at, lease_end_date,
       (date_diff('day', CASE WHEN lease_start_date > deleted_at THEN lease_start_date ELSE deleted_at END, lease_end_date) + 1)::BIGINT AS lease_days_lost
FROM stg_properties WHERE deleted_at IS NOT NULL AND lease_end_date IS NOT NULL AND deleted_at <= lease_end_date
"""

AUDIT_STAYS_PAST_DELETION_SQL = _S + """,
lc AS (
  SELECT r.id AS room_id,
         CASE WHEN r.deleted_at IS NULL THEN p.deleted_at WHEN p.deleted_at IS NULL THEN r.deleted_at
              ELSE least(r.deleted_at, p.deleted_at) END AS cutoff_date
  FROM stg_rooms r LEFT JOIN stg_properties p ON r.property_id = p.id
),
joined AS (
  SELECT t.id, t.room_id, lc.cutoff_date,
         date_diff('day', greatest(t.check_in_date, lc.cutoff_date), t.check_out_date)::BIGINT AS nights_lost
  FROM stg_tenancies t JOIN lc ON lc.room_id = t.room_id
  WHERE t.status <> 'CANCELLED' AND t.check_in_date IS NOT NULL AND t.check_out_date IS NOT NULL
    AND lc.cutoff_date IS NOT NULL
)
SELECT id, room_id, cutoff_date, nights_lost FROM joined WHERE nights_lost > 0
"""

_DATE_CELLS = """
date_cells AS (
  SELECT 'property_export' AS table_name, 'lease_start_date' AS column_name, _id AS record_id, lease_start_date AS value FROM property_export
  UNION ALL SELECT 'property_export', 'lease_end_date', _id, lease_end_date FROM property_export
  UNION ALL SELECT 'property_export', 'updatedAt', _id, updatedAt FROM property_export
  UNION ALL SELECT 'property_export', 'deletedAt', _id, deletedAt FROM property_export
  UNION ALL SELECT 'room_export', 'updatedAt', _id, updatedAt FROM room_export
  UNION ALL SELECT 'room_export', 'deletedAt', _id, deletedAt FROM room_export
  UNION ALL SELECT 'tenancy_export', 'checkInDate', _id, checkInDate FROM tenancy_export
  UNION ALL SELECT 'tenancy_export', 'checkOutDate', _id, checkOutDate FROM tenancy_export
  UNION ALL SELECT 'tenancy_export', 'updatedAt', _id, updatedAt FROM tenancy_export
)
"""

AUDIT_DATE_FORMATS_SQL = "WITH " + _DATE_CELLS + r"""
SELECT table_name, column_name,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}') THEN 'date'
            WHEN regexp_matches(value, '^\d{4}-\d{2}-\d{2}T') THEN 'iso'
            WHEN regexp_matches(value, '^\d{4}-\d{2}-\d{2} ') THEN 'space'
            ELSE 'other' END AS format,
       count(*)::BIGINT AS n
FROM date_cells GROUP BY 1, 2, 3
"""

STRICT_DATE_REPORT_SQL = "WITH " + _DATE_CELLS + f"""
SELECT table_name, column_name, record_id, value FROM date_cells
WHERE value IS NOT NULL AND {written_date_sql('value')} IS NULL
"""

AUDIT_ORPHAN_BOOKINGS_SQL = """
SELECT _id AS id, roomId AS room_id, coalesce(upper(status), 'UNKNOWN') AS status,
       CASE WHEN roomId IS NULL THEN 'no_room_id' ELSE 'unknown_room' END AS reason
FROM tenancy_export t
WHERE roomId IS NULL OR NOT EXISTS (SELECT 1 FROM room_export r WHERE r._id = t.roomId)
"""

AUDIT_ORPHAN_ROOMS_SQL = """
SELECT r._id AS id, r.propertyId AS property_id,
       CASE WHEN r.propertyId IS NULL THEN 'no_property_id' ELSE 'unknown_property' END AS reason,
       (SELECT count(*) FROM tenancy_export t WHERE t.roomId = r._id)::BIGINT AS booking_rows
FROM room_export r
WHERE r.propertyId IS NULL OR NOT EXISTS (SELECT 1 FROM property_export p WHERE p._id = r.propertyId)
"""


def _dupes(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, _id AS id, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d._id = t._id))::BIGINT AS distinct_rows
FROM {table} t GROUP BY _id HAVING count(*) > 1
"""


AUDIT_DUPLICATE_IDS_SQL = (
    _dupes("property_export") + " UNION ALL " + _dupes("room_export") + " UNION ALL " + _dupes("tenancy_export")
)

AUDIT_SHARED_PROPERTY_NAMES_SQL = _S + """
SELECT property_name, count(DISTINCT id)::BIGINT AS n_ids, list_sort(list(DISTINCT id)) AS property_ids
FROM stg_properties GROUP BY 1 HAVING count(DISTINCT id) > 1
"""

AUDIT_ROOMS_WITHOUT_AVAILABILITY_SQL = "WITH " + DAY_GRAIN_CTES + """
SELECT s.id AS room_id, s.property_id,
       CASE WHEN h.id IS NULL THEN 'unknown_property'
            WHEN lease_start_date IS NULL OR lease_end_date IS NULL THEN 'lease_bounds_missing'
            WHEN lease_end_date < lease_start_date THEN 'lease_inverted'
            ELSE 'deleted_before_lease' END AS reason
FROM stg_rooms s LEFT JOIN stg_properties h ON h.id = s.property_id
WHERE s.id IS NOT NULL AND NOT (
  lease_start_date IS NOT NULL AND lease_end_date IS NOT NULL AND lease_start_date <= lease_end_date
  AND (s.deleted_at IS NULL OR s.deleted_at > lease_start_date)
  AND (h.deleted_at IS NULL OR h.deleted_at > lease_start_date)
)
"""

AUDIT_STAYS_WITHOUT_NIGHTS_SQL = f"""
SELECT id, room_id, raw_check_in, raw_check_out,
       CASE WHEN ci IS NULL OR co IS NULL THEN 'missing_date' WHEN ci = co THEN 'empty' ELSE 'inverted' END AS reason
FROM (
  SELECT _id AS id, roomId AS room_id, checkInDate AS raw_check_in, checkOutDate AS raw_check_out,
         {written_date_sql('checkInDate')} AS ci, {written_date_sql('checkOutDate')} AS co,
         coalesce(upper(status), 'UNKNOWN') AS st
  FROM tenancy_export
) WHERE st <> 'CANCELLED' AND (ci IS NULL OR co IS NULL OR co <= ci)
"""

AUDIT_STATUS_VALUES_SQL = """
SELECT status, count(*)::BIGINT AS n, coalesce(upper(status), 'UNKNOWN') AS normalized,
       coalesce(upper(status), 'UNKNOWN') = 'CANCELLED' AS treated_as_cancelled
FROM tenancy_export GROUP BY status
"""

DOUBLE_BOOKED_NIGHTS_SQL = _S + """,
nights AS (
  SELECT DISTINCT room_id, id, unnest(generate_series(check_in_date, check_out_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
  FROM stg_tenancies WHERE room_id IS NOT NULL AND status <> 'CANCELLED' AND check_in_date < check_out_date
),
per_day AS (SELECT room_id, day, count(*) AS c FROM nights GROUP BY 1, 2)
SELECT room_id, date_trunc('month', day)::DATE AS month, count(*) FILTER (WHERE c >= 2)::BIGINT AS double_booked_nights,
       max(c)::BIGINT AS max_concurrent
FROM per_day GROUP BY 1, 2 HAVING count(*) FILTER (WHERE c >= 2) > 0
"""

ROOM_OCCUPIED_RUNS_SQL = "WITH " + DAY_GRAIN_CTES + """,
islands AS (
  SELECT room_id, day, day - (row_number() OVER (PARTITION BY room_id ORDER BY day))::INTEGER AS grp FROM occ_days
),
runs AS (
  SELECT room_id, min(day) AS run_start, (max(day) + 1)::DATE AS run_end FROM islands GROUP BY room_id, grp
)
SELECT r.room_id, r.run_start, r.run_end, date_diff('day', r.run_start, r.run_end)::BIGINT AS nights,
       (SELECT count(*) FROM stg_tenancies t WHERE t.room_id = r.room_id AND t.status <> 'CANCELLED'
          AND t.check_in_date < t.check_out_date AND t.check_in_date >= r.run_start AND t.check_in_date < r.run_end)::BIGINT AS bookings
FROM runs r
"""

ROOM_VACANCY_GAPS_SQL = "WITH " + DAY_GRAIN_CTES + """,
free AS (SELECT DISTINCT room_id, day FROM marked WHERE NOT occupied),
islands AS (SELECT room_id, day, day - (row_number() OVER (PARTITION BY room_id ORDER BY day))::INTEGER AS grp FROM free)
SELECT room_id, min(day) AS gap_start, max(day) AS gap_end, (date_diff('day', min(day), max(day)) + 1)::BIGINT AS gap_days
FROM islands GROUP BY room_id, grp
"""

ROOMS_NEVER_OCCUPIED_SQL = "WITH " + DAY_GRAIN_CTES + """
SELECT room_id, count(DISTINCT day)::BIGINT AS available_days, list_sort(list(DISTINCT property_name)) AS property_names
FROM marked GROUP BY room_id HAVING count(*) FILTER (WHERE occupied) = 0
"""


def _profile(table: str, columns) -> str:
    parts = [
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows,
       (count(*) - count("{c}"))::BIGINT AS null_count, count(DISTINCT "{c}")::BIGINT AS distinct_count,
       max(length("{c}"))::INTEGER AS max_chars FROM {table}"""
        for c in columns
    ]
    return " UNION ALL ".join(parts)


EXPORT_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile("property_export", ["_id", "name", "city", "lease_start_date", "lease_end_date", "updatedAt", "deletedAt"]),
        _profile("room_export", ["_id", "propertyId", "room_number", "type", "updatedAt", "deletedAt"]),
        _profile("tenancy_export", ["_id", "roomId", "tenant_id", "checkInDate", "checkOutDate", "status", "updatedAt"]),
    ]
)

