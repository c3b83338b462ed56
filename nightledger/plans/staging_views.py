"""The staging rules as SQL, for catalog views over the stored raw tables.

A view outlives the session that made it and always shows the current raw table. Its columns and values are those of
:mod:`nightledger.plans.staging`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from nightledger.functions.dates import DATE_TEXT_PATTERN
from nightledger.functions.text import UNKNOWN


def _day(column: str, name: str) -> str:
    return f"CASE WHEN {column} RLIKE r'{DATE_TEXT_PATTERN}' THEN try_cast(substr({column}, 1, 10) AS DATE) END AS {name}"


def _upper(column: str, name: str) -> str:
    return f"coalesce(upper({column}), '{UNKNOWN}') AS {name}"


_DELETION = [_day("updated_at", "updated_at"), _day("deleted_at", "deleted_at"), "deleted_at IS NOT NULL AS is_deleted"]

#: View -> raw table and columns.
STAGING_VIEWS = {
    "stg_properties": ("properties", [
        "_id AS id", _upper("name", "property_name"), _upper("city", "property_city"),
        _day("lease_start_date", "lease_start_date"), _day("lease_end_date", "lease_end_date"), *_DELETION,
    ]),
    "stg_rooms": ("rooms", ["_id AS id", "property_id", "room_number", _upper("type", "room_type"), *_DELETION]),
    "stg_tenancies": ("tenancies", [
        "_id AS id", "room_id", "tenant_id", _day("check_in_date", "check_in_date"), _day("check_out_date", "check_out_date"),
        _upper("status", "status"), _day("updated_at", "updated_at"),
    ]),
}


def publish_staging_views(spark: SparkSession, raw: str, staging: str) -> None:
    """Create or replace the three views in namespace `staging` over the tables of namespace `raw`."""
    for view, (table, columns) in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {staging}.{view} AS SELECT {', '.join(columns)} FROM {raw}.{table}")
