"""The full refresh: JSONL exports to raw, staging and mart relations, in order.

1. raw: each export folder loaded with its declared schema (FAILFAST),
   snake_case columns, published as raw.properties / raw.rooms / raw.tenancies;
2. staging: stg_properties, stg_rooms and stg_tenancies as catalog views over
   the stored raw tables, and the dim_date calendar as a table;
3. marts: fd_tenancies and fm_occupancy_rate from the views, and
   fsum_occupancy_rate rolled up from the stored monthly counts, so the
   room-month work is done once.

Every relation is published as a new committed version (see
:mod:`nightledger.sources.catalog`), so a rerun or a restart after a stop
at any point yields the same relations, and readers only ever see complete
ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.text import ratio_half_up
from nightledger.plans import calendar, facts, occupancy
from nightledger.plans.staging_views import STAGING_VIEWS, publish_staging_views
from nightledger.sources import catalog
from nightledger.sources.jsonl import COLLECTIONS, load_raw

RAW, STAGING, MARTS = "raw", "staging", "marts"

RELATIONS = (
    (RAW, "properties"),
    (RAW, "rooms"),
    (RAW, "tenancies"),
    (STAGING, "stg_properties"),
    (STAGING, "stg_rooms"),
    (STAGING, "stg_tenancies"),
    (STAGING, "dim_date"),
    (MARTS, "fd_tenancies"),
    (MARTS, "fm_occupancy_rate"),
    (MARTS, "fsum_occupancy_rate"),
)


def ingest_export_files(spark: SparkSession, jsonl_dir: str, target_root: str) -> DataFrame:
    """Load the three JSONL exports into raw tables (full replace); returns raw tenancies."""
    for collection in COLLECTIONS:
        catalog.publish(load_raw(spark, jsonl_dir, collection), target_root, RAW, collection)
    return catalog.read_current(spark, target_root, RAW, "tenancies")


def alltime_from_monthly(monthly: DataFrame) -> DataFrame:
    """All-time totals per property name from monthly counts (a ratio of totals)."""
    agg = monthly.groupBy("property_name").agg(
        F.sum("available_room_days").alias("available_room_days"),
        F.sum("occupied_room_days").alias("occupied_room_days"),
    )
    return agg.select(
        "property_name",
        "available_room_days",
        "occupied_room_days",
        ratio_half_up("occupied_room_days", "available_room_days").alias("occupancy_rate"),
    )


def full_refresh(spark: SparkSession, jsonl_dir: str, target_root: str) -> DataFrame:
    """Rebuild all ten relations in order; returns (relation, rows) for each."""
    ingest_export_files(spark, jsonl_dir, target_root)
    catalog.ensure_namespace(spark, target_root, STAGING)
    publish_staging_views(spark, RAW, STAGING)
    props, rooms_, tenancies = (spark.table(f"{STAGING}.{view}") for view in STAGING_VIEWS)
    catalog.publish(calendar.date_dimension(props), target_root, STAGING, "dim_date")
    catalog.publish(facts.tenancy_facts(tenancies, rooms_, props), target_root, MARTS, "fd_tenancies")
    # The stored facts have every booking, mostly with those of the same room together, so tasks combine a room's months.
    stays = catalog.read_current(spark, target_root, MARTS, "fd_tenancies")
    catalog.publish(occupancy.monthly_occupancy(props, rooms_, stays), target_root, MARTS, "fm_occupancy_rate")
    monthly = catalog.read_current(spark, target_root, MARTS, "fm_occupancy_rate")
    catalog.publish(alltime_from_monthly(monthly), target_root, MARTS, "fsum_occupancy_rate")
    return relation_counts(spark, target_root)


def relation_counts(spark: SparkSession, target_root: str) -> DataFrame:
    def rows_of(namespace: str, name: str) -> int:
        view = name in STAGING_VIEWS
        return (spark.table(f"{namespace}.{name}") if view else catalog.read_current(spark, target_root, namespace, name)).count()

    rows = [(name, rows_of(namespace, name)) for namespace, name in RELATIONS]
    return spark.createDataFrame(rows, "relation string, rows bigint")
