"""Applying the delta export to the current state of each collection.

Every delta line restates a whole document, so an absent key means NULL. The
current version of an id is the one with the greatest update instant; ties go
to the delta over the base export, then to the greater line id, then to the
greatest field values in binary order (NULL lowest). All of it is one
``max(struct)`` aggregate per id (see :mod:`nightledger.operators.latest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import instant_micros
from nightledger.operators.latest import ID_FIELDS, TENANCY_TIE_BREAK, latest_by
from nightledger.plans import staging
from nightledger.plans.facts import tenancy_facts
from nightledger.plans.rooms import room_lifecycle
from nightledger.sources.export_lines import delta_records
from nightledger.sources.schemas import COLLECTION_FIELDS

# Field tie-break after (instant, source, line id), most significant first.
TIE_BREAK = {
    "tenancies": TENANCY_TIE_BREAK,
    "rooms": ("deletedAt", "type", "room_number", "propertyId"),
    "properties": ("deletedAt", "lease_end_date", "lease_start_date", "name", "city"),
}

STAGE = {
    "tenancies": staging.stage_tenancies,
    "rooms": staging.stage_rooms,
    "properties": staging.stage_properties,
}


def versions(base: DataFrame | None, lines: DataFrame, collection: str) -> DataFrame:
    """Base export rows and delta rows of one collection with (instant, source, line_id)."""
    fields = COLLECTION_FIELDS[collection]
    delta = delta_records(lines, collection).select(
        *fields, "instant", F.lit(1).alias("source"), F.col("line_id")
    )
    if base is None:
        return delta
    b = base.select(
        *fields,
        instant_micros("updatedAt").alias("instant"),
        F.lit(0).alias("source"),
        F.lit(None).cast("long").alias("line_id"),
    )
    return b.unionByName(delta)


def ordering(collection: str) -> list[str]:
    """Columns that order the versions of one id."""
    first = ["instant", "source", "line_id", *TIE_BREAK[collection]]
    return first + [c for c in COLLECTION_FIELDS[collection] if c not in first and c != "_id"]


def current_raw(base: DataFrame | None, lines: DataFrame, collection: str) -> DataFrame:
    """One raw row per id: the latest version across the base export and the delta lines."""
    fields = COLLECTION_FIELDS[collection]
    v = versions(base, lines, collection)
    return latest_by(v, "_id", ordering(collection), list(fields), ID_FIELDS).select(*fields)


def current_after_delta(base: DataFrame | None, lines: DataFrame, collection: str) -> DataFrame:
    return STAGE[collection](current_raw(base, lines, collection))


def tenancy_version_history(raw_tenancies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct version of each booking with the interval during which it was current.

    Versions without an instant are left out; equal staged versions with the
    same instant count once (an aggregation, combined map-side). valid_to is
    the next version's instant within the id; ties in the instant are ordered
    as in the upsert.
    """
    v = versions(raw_tenancies, lines, "tenancies").where(F.col("instant").isNotNull())
    staged = staging.tenancy_columns()
    # Equal versions have the same instant, room and tenant, so those needn't be in the rank.
    shared = {"instant": "instant", "roomId": "room_id", "tenant_id": "tenant_id"}
    projected = v.select(
        F.col("_id").alias("id"),
        F.col("instant"),
        F.struct(*[c for c in ordering("tenancies") if c not in shared]).alias("_rank"),
        *[c.alias(name) for name, c in staged.items() if name != "id"],
    )
    keys = ["id", "instant", *[name for name in staged if name != "id"]]
    distinct = projected.groupBy(*keys).agg(F.max("_rank").alias("_rank"))
    order = Window.partitionBy("id").orderBy(*[shared.get(c, f"_rank.{c}") for c in ordering("tenancies")])
    nxt = F.lead("instant").over(order)
    return distinct.select(
        "id",
        "room_id",
        "check_in_date",
        "check_out_date",
        "status",
        F.timestamp_micros("instant").alias("valid_from"),
        F.timestamp_micros(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def tenancy_facts_current(exports, lines: DataFrame) -> DataFrame:
    """Booking facts over the current version of every booking, room and property (one row per booking id)."""
    bookings = current_after_delta(exports.tenancies, lines, "tenancies")
    rooms = current_after_delta(exports.rooms, lines, "rooms")
    properties = current_after_delta(exports.properties, lines, "properties")
    return tenancy_facts(bookings, rooms, properties)


def post_delta_inputs(exports, lines: DataFrame):
    """(properties, rooms, bookings) staged after the delta: properties as exported."""
    return (
        staging.stage_properties(exports.properties),
        current_after_delta(exports.rooms, lines, "rooms"),
        current_after_delta(exports.tenancies, lines, "tenancies"),
    )


def _changed_ids(before: DataFrame, after: DataFrame, columns) -> DataFrame:
    """Ids whose rows differ between two states: different count, content or presence."""
    b = before.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*columns)).alias("_b"))
    a = after.select("id", F.struct(*columns).alias("_a"))
    joined = b.join(a, "id", "full_outer")
    same = (F.col("_n") == 1) & F.col("_a").isNotNull() & F.col("_b").eqNullSafe(F.col("_a"))
    return joined.where(~F.coalesce(same, F.lit(False))).select("id")


def affected_property_months(before, after) -> DataFrame:
    """(property_name, month) groups whose counts may differ between two staged states.

    `before` and `after` are (properties, rooms, tenancies) triples. A group is
    affected when a room row contributing to it changed, or a booking on one
    of its rooms changed in a month the booking touches (old or new version).
    """
    from nightledger.plans.occupancy import NAME, available_room_months, live_stays, occupied_room_months

    room_cols = ["property_id", "room_number", "room_type", "updated_at", "deleted_at", "is_deleted"]
    stay_cols = ["room_id", "tenant_id", "check_in_date", "check_out_date", "status", "updated_at"]
    changed_rooms = _changed_ids(before[1], after[1], room_cols)
    changed_stays = _changed_ids(before[2], after[2], stay_cols)

    groups = []
    for props, rooms_, stays_ in (before, after):
        lifecycle = room_lifecycle(rooms_, props)
        room_months = available_room_months(lifecycle, NAME)
        groups.append(
            room_months.join(changed_rooms.withColumnRenamed("id", "room_id"), "room_id", "left_semi").select(
                "property_name", "month"
            )
        )
        touched = live_stays(stays_.join(changed_stays, "id", "left_semi"))
        stay_months = occupied_room_months(touched).select("room_id", "month")
        groups.append(room_months.join(stay_months, ["room_id", "month"], "left_semi").select("property_name", "month"))
    out = groups[0]
    for g in groups[1:]:
        out = out.unionByName(g)
    return out.distinct()


def recompute_groups(previous: DataFrame, affected: DataFrame, after) -> DataFrame:
    """`previous` with the `affected` (property_name, month) groups recomputed from `after`.

    Rooms of affected property names and their bookings are the only input
    rows read for recomputation; every other row of `previous` is kept as is.
    """
    from nightledger.plans.occupancy import NAME, monthly_counts, occupancy_room_months

    props, rooms_, stays_ = after
    names = affected.select("property_name").distinct()
    keep_props = props.join(names, "property_name", "left_semi")
    keep_rooms = rooms_.join(keep_props.select(F.col("id").alias("property_id")).distinct(), "property_id", "left_semi")
    keep_stays = stays_.join(keep_rooms.select(F.col("id").alias("room_id")).distinct(), "room_id", "left_semi")
    recomputed = monthly_counts(occupancy_room_months(props, keep_rooms, keep_stays, NAME), NAME).join(
        affected, ["property_name", "month"], "left_semi"
    )
    kept = previous.join(affected, ["property_name", "month"], "left_anti")
    return kept.unionByName(recomputed)


# Stored current-state tables -----------------------------------------------------------------------


def state_columns(collection: str) -> list[str]:
    return [*COLLECTION_FIELDS[collection], "instant", "source", "line_id"]


def base_versions(base: DataFrame, collection: str) -> DataFrame:
    return base.select(
        *COLLECTION_FIELDS[collection],
        instant_micros("updatedAt").alias("instant"),
        F.lit(0).alias("source"),
        F.lit(None).cast("long").alias("line_id"),
    )


def delta_versions(lines: DataFrame, collection: str) -> DataFrame:
    return delta_records(lines, collection).select(
        *COLLECTION_FIELDS[collection], "instant", F.lit(1).alias("source"), F.col("line_id")
    )


def merge_versions(spark, path: str, rows: DataFrame, collection: str) -> None:
    """Merge version rows into the stored current table of `collection`, in place."""
    from nightledger.operators.upsert import merge_latest

    merge_latest(spark, path, rows, "_id", ordering(collection), state_columns(collection))


def stored_raw(spark, path: str, collection: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLLECTION_FIELDS[collection])


def stored_current(spark, path: str, collection: str) -> DataFrame:
    """The stored current table, staged."""
    return STAGE[collection](stored_raw(spark, path, collection))


def current_after_delta_stored(spark, path: str, base: DataFrame, lines: DataFrame, collection: str) -> DataFrame:
    """Seed the stored current table from the base export, merge the delta lines in place, read it back."""
    merge_versions(spark, path, base_versions(base, collection), collection)
    merge_versions(spark, path, delta_versions(lines, collection), collection)
    return stored_current(spark, path, collection)
