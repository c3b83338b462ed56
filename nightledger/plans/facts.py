"""Booking facts: every booking with its room's update day and its property's name and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import UNKNOWN, pack_id, unpack_id
from nightledger.operators.positions import with_positions

FACT_COLUMNS = (
    "id",
    "tenant_id",
    "check_in_date",
    "check_out_date",
    "status",
    "updated_at",
    "room_id",
    "room_updated_at",
    "property_name",
    "property_city",
)


def rooms_with_property(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """(room_id, room_updated_at, property_name, property_city) per room row per matching property row."""
    r = stg_rooms.alias("r")
    p = stg_properties.alias("p")
    return r.join(p, F.col("r.property_id") == F.col("p.id"), "left").select(
        F.col("r.id").alias("room_id"),
        F.col("r.updated_at").alias("room_updated_at"),
        F.col("p.property_name"),
        F.col("p.property_city"),
    )


def tenancy_facts(stg_tenancies: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Every booking, cancelled and orphaned ones too; repeated rooms or properties fan out.

    The booking side is the large one and streams through a shuffle join on
    room_id, with packed ids; AQE splits a skewed room partition. A NULL room id matches nothing.
    """
    rooms = rooms_with_property(stg_rooms, stg_properties).withColumn("room_id", pack_id("room_id"))
    t = stg_tenancies.withColumns({c: pack_id(c) for c in ("id", "tenant_id", "room_id")}).alias("t")
    joined = t.join(rooms.alias("x"), F.col("t.room_id") == F.col("x.room_id"), "left")
    return joined.select(
        unpack_id("t.id").alias("id"),
        unpack_id("t.tenant_id").alias("tenant_id"),
        F.col("t.check_in_date"),
        F.col("t.check_out_date"),
        F.col("t.status"),
        F.col("t.updated_at"),
        unpack_id("t.room_id").alias("room_id"),
        F.col("x.room_updated_at"),
        F.coalesce(F.col("x.property_name"), F.lit(UNKNOWN)).alias("property_name"),
        F.coalesce(F.col("x.property_city"), F.lit(UNKNOWN)).alias("property_city"),
    )


def facts_in_update_order(facts: DataFrame) -> DataFrame:
    """Facts with their position: oldest update first, unknown updates before all, then by id in code point order.

    The other columns break ties, so even an id with very many rows is spread over tasks unless the rows are equal.
    """
    others = [F.col(c) for c in FACT_COLUMNS if c not in ("updated_at", "id")]
    return with_positions(facts, [F.col("updated_at").asc_nulls_first(), F.col("id").asc(), *others])


def with_check_in_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("check_in_month", F.trunc("check_in_date", "month"))


def write_partitioned_facts(facts: DataFrame, path: str) -> None:
    """Write facts as a folder partitioned by check-in month, replacing its content.

    Rows are rebalanced by the partition column first (AQE splits a month too
    large for one task and merges small ones), so each task writes few files
    per month; NULL months land in their own default partition.
    """
    out = with_check_in_month(facts)
    (
        out.hint("rebalance", "check_in_month")
        .write.mode("overwrite")
        .partitionBy("check_in_month")
        .parquet(path)
    )


def read_partitioned_facts(spark, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*FACT_COLUMNS, F.col("check_in_month").cast("date").alias("check_in_month"))
