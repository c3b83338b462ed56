"""Room-level models: lifecycle, dimension and availability intervals.

A room has no start date of its own: it can be let from its property's lease
start through the lease end (inclusive), and stops being available on the
day either the room or its property is deleted. Repeated room or property rows
are not deduplicated; each pairing counts, exactly as the marts count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def room_lifecycle(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Each staged room row with its lease window and both deletion days (left join)."""
    r = stg_rooms.alias("r")
    p = stg_properties.alias("p")
    return r.join(p, F.col("r.property_id") == F.col("p.id"), "left").select(
        F.col("r.id").alias("room_id"),
        F.col("r.room_number"),
        F.col("r.room_type"),
        F.col("r.property_id"),
        F.col("p.property_name"),
        F.col("p.property_city"),
        F.col("r.deleted_at").alias("room_deleted_at"),
        F.col("p.deleted_at").alias("property_deleted_at"),
        F.col("p.lease_start_date"),
        F.col("p.lease_end_date"),
    )


def room_dimension(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Rooms denormalised with their property's attributes and both update days."""
    r = stg_rooms.alias("r")
    p = stg_properties.alias("p")
    return r.join(p, F.col("r.property_id") == F.col("p.id"), "left").select(
        F.col("r.id").alias("room_id"),
        F.col("r.updated_at").alias("room_updated_at"),
        F.col("r.room_number"),
        F.col("r.room_type"),
        F.col("r.property_id"),
        F.col("p.property_name"),
        F.col("p.property_city"),
        F.col("p.updated_at").alias("property_updated_at"),
        F.col("p.lease_start_date"),
        F.col("p.lease_end_date"),
    )


def availability_intervals(lifecycle: DataFrame) -> DataFrame:
    """Lifecycle rows that can be let, with their availability as [avail_start, avail_end).

    avail_end is the day after the lease end, cut short by the earlier deletion
    day. Rows without a room id or a lease bound, or with an empty window, are dropped.
    """
    end = F.least(
        F.date_add(F.col("lease_end_date"), 1), F.col("room_deleted_at"), F.col("property_deleted_at")
    )
    return (
        lifecycle.where(
            F.col("room_id").isNotNull()
            & F.col("lease_start_date").isNotNull()
            & F.col("lease_end_date").isNotNull()
        )
        .withColumn("avail_start", F.col("lease_start_date"))
        .withColumn("avail_end", end)
        .where(F.col("avail_start") < F.col("avail_end"))
    )


def daily_availability(lifecycle: DataFrame) -> DataFrame:
    """One row per lifecycle row per day on which the room can be let."""
    iv = availability_intervals(lifecycle)
    return iv.select(
        F.explode(F.sequence(F.col("avail_start"), F.date_sub(F.col("avail_end"), 1))).alias("date"),
        "room_id",
        "property_id",
        "property_name",
    )
