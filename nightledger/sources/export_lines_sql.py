"""DuckDB SQL for the delta-export line reports, using DuckDB's strict JSON reader."""

from nightledger.plans.staging_sql import instant_sql

# Verdict per line: trimmed text, reason (NULL when valid).
LINE_VERDICTS_CTE = r"""
trimmed AS (
  SELECT line_id, collection, exported_at, body, regexp_replace(body, '^\s+|\s+$', '', 'g') AS t FROM export_lines
),
verdicts AS (
  SELECT *,
         CASE WHEN t = '' THEN 'empty'
              WHEN NOT coalesce(json_valid(t), FALSE) OR json_type(t) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(t, '$._id'), '') <> 'VARCHAR' THEN 'bad_id' END AS reason
  FROM trimmed
)
"""

QUARANTINE_EXPORT_LINES_SQL = "WITH " + LINE_VERDICTS_CTE + """
SELECT line_id, collection, exported_at, CASE WHEN reason IS NULL THEN t ->> '$._id' END AS record_id,
       reason IS NULL AS valid, reason
FROM verdicts
"""

INFER_EXPORT_SCHEMA_SQL = "WITH " + LINE_VERDICTS_CTE + """,
objects AS (SELECT collection, t FROM verdicts WHERE reason IS NULL OR reason = 'bad_id'),
keyed AS (SELECT collection, t, unnest(json_keys(t)) AS field FROM objects),
typed AS (SELECT collection, field, json_type(json_extract(t, '$."' || field || '"')) AS jt FROM keyed)
SELECT collection, field, count(*)::BIGINT AS lines, count(*) FILTER (WHERE jt = 'NULL')::BIGINT AS null_lines,
       list_sort(list(DISTINCT CASE WHEN jt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                                    WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
                                    WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' END)
                 FILTER (WHERE jt <> 'NULL')) AS value_types
FROM typed GROUP BY 1, 2
"""

_TABLE_COLUMNS = """
SELECT * FROM (VALUES
  ('properties', '_id'), ('properties', 'name'), ('properties', 'city'), ('properties', 'lease_start_date'),
  ('properties', 'lease_end_date'), ('properties', 'updatedAt'), ('properties', 'deletedAt'),
  ('rooms', '_id'), ('rooms', 'propertyId'), ('rooms', 'room_number'), ('rooms', 'type'), ('rooms', 'updatedAt'),
  ('rooms', 'deletedAt'),
  ('tenancies', '_id'), ('tenancies', 'roomId'), ('tenancies', 'tenant_id'), ('tenancies', 'checkInDate'),
  ('tenancies', 'checkOutDate'), ('tenancies', 'status'), ('tenancies', 'updatedAt')
) v(collection, raw_name)
"""

NORMALIZE_COLUMN_NAMES_SQL = "WITH " + LINE_VERDICTS_CTE + f""",
names AS (
  SELECT DISTINCT collection, raw_name FROM (
    {_TABLE_COLUMNS}
    UNION ALL
    SELECT collection, unnest(json_keys(t)) FROM verdicts WHERE reason IS NULL OR reason = 'bad_id'
  )
),
snaked AS (SELECT collection, raw_name, lower(regexp_replace(raw_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS column_name FROM names)
SELECT collection, raw_name, column_name, count(*) OVER (PARTITION BY collection, column_name) > 1 AS collides FROM snaked
"""


def _field(name: str) -> str:
    snake = "".join("_" + c.lower() if c.isupper() else c for c in name)
    if snake == name:
        return f"(t ->> '$.{name}')"
    return f"coalesce(t ->> '$.{name}', t ->> '$.{snake}')"


def delta_records_sql(collection: str, fields) -> str:
    """Valid lines of one collection as raw rows with instant, source = 1 and line_id."""
    number = "json_type(t, '$.updatedAt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    millis = "CAST((t ->> '$.updatedAt')::DOUBLE AS BIGINT)"
    texts = {f: _field(f) for f in fields}
    texts["updatedAt"] = f"CASE WHEN {number} THEN strftime(epoch_ms({millis}), '%Y-%m-%d') ELSE {texts['updatedAt']} END"
    cols = ", ".join(f"{text} AS {f}" for f, text in texts.items())
    instant = (
        f"coalesce(CASE WHEN {number} THEN {millis} * 1000 "
        f"ELSE {instant_sql(_field('updatedAt'))} END, epoch_us(exported_at))"
    )
    return f"""
SELECT {cols}, {instant} AS instant, 1 AS source, line_id
FROM verdicts WHERE reason IS NULL AND collection = '{collection}'
"""
