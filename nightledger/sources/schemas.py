"""Declared schemas of the three document exports.

Every field is a nullable string, exactly as exported; typing happens in
staging. Field names are the JSON keys (``_id``, camelCase).
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

PROPERTY_FIELDS = ("_id", "name", "city", "lease_start_date", "lease_end_date", "updatedAt", "deletedAt")
ROOM_FIELDS = ("_id", "propertyId", "room_number", "type", "updatedAt", "deletedAt")
TENANCY_FIELDS = ("_id", "roomId", "tenant_id", "checkInDate", "checkOutDate", "status", "updatedAt")

# Collection name (as in the delta export) -> raw field names.
COLLECTION_FIELDS = {
    "properties": PROPERTY_FIELDS,
    "rooms": ROOM_FIELDS,
    "tenancies": TENANCY_FIELDS,
}

# Collection -> id prefix of its documents.
ID_PREFIX = {"properties": "p_", "rooms": "r_", "tenancies": "t_"}


def string_schema(fields) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


PROPERTY_SCHEMA = string_schema(PROPERTY_FIELDS)
ROOM_SCHEMA = string_schema(ROOM_FIELDS)
TENANCY_SCHEMA = string_schema(TENANCY_FIELDS)

COLLECTION_SCHEMAS = {
    "properties": PROPERTY_SCHEMA,
    "rooms": ROOM_SCHEMA,
    "tenancies": TENANCY_SCHEMA,
}
