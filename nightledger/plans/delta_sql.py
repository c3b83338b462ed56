"""DuckDB SQL for the delta merges: latest version per id by row_number over all versions."""

from nightledger.plans.staging_sql import (
    half_up_sql,
    instant_sql,
    written_date_sql,
    stg_properties_sql,
    stg_rooms_sql,
    stg_tenancies_sql,
)
from nightledger.sources.export_lines_sql import LINE_VERDICTS_CTE, delta_records_sql

_FIELDS = {
    "properties": ["_id", "name", "city", "lease_start_date", "lease_end_date", "updatedAt", "deletedAt"],
    "rooms": ["_id", "propertyId", "room_number", "type", "updatedAt", "deletedAt"],
    "tenancies": ["_id", "roomId", "tenant_id", "checkInDate", "checkOutDate", "status", "updatedAt"],
}
_TIE = {
    "properties": ["deletedAt", "lease_end_date", "lease_start_date", "name", "city"],
    "rooms": ["deletedAt", "type", "room_number", "propertyId"],
    "tenancies": ["checkOutDate", "status", "checkInDate", "roomId", "tenant_id"],
}
_BASE = {"properties": "property_export", "rooms": "room_export", "tenancies": "tenancy_export"}


def versions_sql(collection: str) -> str:
    fields = _FIELDS[collection]
    cols = ", ".join(fields)
    return f"""
SELECT {cols}, {instant_sql('updatedAt')} AS instant, 0 AS source, NULL::BIGINT AS line_id FROM {_BASE[collection]}
UNION ALL
{delta_records_sql(collection, fields)}
"""


def _order(collection: str) -> str:
    rest = [f for f in _FIELDS[collection] if f not in _TIE[collection]]
    keys = ["instant", "source", "line_id"] + _TIE[collection] + rest
    return ", ".join(f"{k} DESC NULLS LAST" for k in keys)


def current_raw_sql(collection: str) -> str:
    return f"""
SELECT * EXCLUDE (rn, instant, source, line_id) FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY {_order(collection)}) AS rn FROM ({versions_sql(collection)})
) WHERE rn = 1
"""


_STAGE = {"properties": stg_properties_sql, "rooms": stg_rooms_sql, "tenancies": stg_tenancies_sql}


def current_staged_sql(collection: str) -> str:
    return "WITH " + LINE_VERDICTS_CTE + f", cur AS ({current_raw_sql(collection)}) " + _STAGE[collection]("cur")


CURRENT_PROPERTIES_AFTER_DELTA_SQL = current_staged_sql("properties")
CURRENT_ROOMS_AFTER_DELTA_SQL = current_staged_sql("rooms")
UPSERT_TENANCY_DELTA_SQL = current_staged_sql("tenancies")

TENANCY_VERSION_HISTORY_SQL = "WITH " + LINE_VERDICTS_CTE + f""",
v AS (SELECT * FROM ({versions_sql('tenancies')}) WHERE instant IS NOT NULL),
s AS (
  SELECT _id AS id, instant, roomId AS room_id, tenant_id,
         {written_date_sql('checkInDate')} AS check_in_date, {written_date_sql('checkOutDate')} AS check_out_date,
         coalesce(upper(status), 'UNKNOWN') AS status, {written_date_sql('updatedAt')} AS updated_at,
         source, line_id, checkOutDate AS raw_out, status AS raw_status, checkInDate AS raw_in
  FROM v
),
d AS (
  SELECT id, instant, room_id, tenant_id, check_in_date, check_out_date, status, updated_at,
         max(source) AS source, max(line_id) AS line_id, max(raw_out) AS raw_out, max(raw_status) AS raw_status,
         max(raw_in) AS raw_in
  FROM s GROUP BY id, instant, room_id, tenant_id, check_in_date, check_out_date, status, updated_at
)
SELECT id, room_id, check_in_date, check_out_date, status, make_timestamp(instant) AS valid_from,
       make_timestamp(lead(instant) OVER w) AS valid_to, lead(instant) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY id ORDER BY instant, source, line_id NULLS FIRST, raw_out NULLS FIRST,
                                          raw_status NULLS FIRST, raw_in NULLS FIRST, room_id NULLS FIRST,
                                          tenant_id NULLS FIRST)
"""

_POST_DELTA = "WITH " + LINE_VERDICTS_CTE + f""",
stg_properties AS ({stg_properties_sql()}),
stg_rooms AS ({stg_rooms_sql(f"({current_raw_sql('rooms')})")}),
stg_tenancies AS ({stg_tenancies_sql(f"({current_raw_sql('tenancies')})")})
"""

TENANCY_FACTS_CURRENT_SQL = "WITH " + LINE_VERDICTS_CTE + f""",
stg_properties AS ({stg_properties_sql(f"({current_raw_sql('properties')})")}),
stg_rooms AS ({stg_rooms_sql(f"({current_raw_sql('rooms')})")}),
stg_tenancies AS ({stg_tenancies_sql(f"({current_raw_sql('tenancies')})")})
SELECT t.id, t.tenant_id, t.check_in_date, t.check_out_date, t.status, t.updated_at, t.room_id,
       r.updated_at AS room_updated_at, coalesce(p.property_name, 'UNKNOWN') AS property_name,
       coalesce(p.property_city, 'UNKNOWN') AS property_city
FROM stg_tenancies t LEFT JOIN stg_rooms r ON r.id = t.room_id LEFT JOIN stg_properties p ON p.id = r.property_id
"""


def _monthly_after_delta() -> str:
    from nightledger.plans.staging_sql import DAY_GRAIN_CTES, STAGED_CTES

    day_grain = DAY_GRAIN_CTES[len(STAGED_CTES):]
    return _POST_DELTA + day_grain + f"""
SELECT property_name, date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS available_room_days,
       count(*) FILTER (WHERE occupied)::BIGINT AS occupied_room_days,
       {half_up_sql("count(*) FILTER (WHERE occupied)", "count(*)")} AS occupancy_rate
FROM marked GROUP BY 1, 2
"""


INCREMENTAL_MONTHLY_REFRESH_SQL = _monthly_after_delta()
