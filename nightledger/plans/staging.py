"""Staging: raw export rows to typed rows.

One output row per input row; nothing is dropped, deduplicated or repaired.
Names, cities, room types and statuses are upper-cased (full Unicode mapping,
no trimming) with NULL becoming ``UNKNOWN``; dates follow the date rule of
:mod:`nightledger.functions.dates`; ``is_deleted`` tests the raw deletion
value, so an unparsable deletion is still a deletion.

``strict=True`` turns every non-null date text that the rule rejects into a
task failure naming the table, column, id and value. Each stage is a single
projection, so it fuses with the scan in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import written_date
from nightledger.functions.text import normalized_status, upper_or_unknown

# Raw date and timestamp columns of each export, as (raw column, staged column).
PROPERTY_DATE_COLUMNS = (
    ("lease_start_date", "lease_start_date"),
    ("lease_end_date", "lease_end_date"),
    ("updatedAt", "updated_at"),
    ("deletedAt", "deleted_at"),
)
ROOM_DATE_COLUMNS = (("updatedAt", "updated_at"), ("deletedAt", "deleted_at"))
TENANCY_DATE_COLUMNS = (
    ("checkInDate", "check_in_date"),
    ("checkOutDate", "check_out_date"),
    ("updatedAt", "updated_at"),
)


def _date(raw: str, staged: str, table: str, strict: bool) -> Column:
    parsed = written_date(raw)
    if strict:
        message = F.concat(
            F.lit(f"unparsable date in {table}.{raw} for _id "),
            F.coalesce(F.col("_id"), F.lit("NULL")),
            F.lit(": '"),
            F.col(raw),
            F.lit("'"),
        )
        parsed = F.when(F.col(raw).isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
    return parsed.alias(staged)


def stage_properties(raw: DataFrame, strict: bool = False) -> DataFrame:
    dates = {staged: _date(r, staged, "property_export", strict) for r, staged in PROPERTY_DATE_COLUMNS}
    return raw.select(
        F.col("_id").alias("id"),
        upper_or_unknown("name").alias("property_name"),
        upper_or_unknown("city").alias("property_city"),
        dates["lease_start_date"],
        dates["lease_end_date"],
        dates["updated_at"],
        dates["deleted_at"],
        F.col("deletedAt").isNotNull().alias("is_deleted"),
    )


def stage_rooms(raw: DataFrame, strict: bool = False) -> DataFrame:
    dates = {staged: _date(r, staged, "room_export", strict) for r, staged in ROOM_DATE_COLUMNS}
    return raw.select(
        F.col("_id").alias("id"),
        F.col("propertyId").alias("property_id"),
        F.col("room_number"),
        upper_or_unknown("type").alias("room_type"),
        dates["updated_at"],
        dates["deleted_at"],
        F.col("deletedAt").isNotNull().alias("is_deleted"),
    )


def tenancy_columns(strict: bool = False) -> dict:
    """Staged booking columns as expressions over raw tenancy columns, in output order."""
    dates = {staged: _date(r, staged, "tenancy_export", strict) for r, staged in TENANCY_DATE_COLUMNS}
    return {
        "id": F.col("_id"),
        "room_id": F.col("roomId"),
        "tenant_id": F.col("tenant_id"),
        "check_in_date": dates["check_in_date"],
        "check_out_date": dates["check_out_date"],
        "status": normalized_status("status"),
        "updated_at": dates["updated_at"],
    }


def stage_tenancies(raw: DataFrame, strict: bool = False) -> DataFrame:
    return raw.select(*[c.alias(name) for name, c in tenancy_columns(strict).items()])
