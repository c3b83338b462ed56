"""What a delta export changes in occupancy, and a stored monthly mart that follows it.

A delta names the documents it restates, so only the rooms that these touch, before or after, can change. One aggregation
finds the latest version of each booking in both states. After a short delta it reads only the bookings of touched rooms,
found by id lists; with long lists those joins would move more than the aggregation of all bookings.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.text import ratio_half_up
from nightledger.operators.intervals import clip, mask_days, with_month_masks
from nightledger.plans import staging
from nightledger.plans.calendar import lease_bounds
from nightledger.plans.delta import STAGE, current_raw, ordering, versions
from nightledger.plans.occupancy import NAME, available_room_months, live_stays, monthly_occupancy, room_month_occupancy
from nightledger.plans.rooms import room_lifecycle
from nightledger.session import cut_lineage, with_known_size
from nightledger.sources import catalog
from nightledger.sources.export_lines import delta_records

MARTS, MONTHLY = "marts", "fm_occupancy_rate_current"
#: Restated documents up to which a delta is short: lists of the ids that they touch then fit into every task.
SHORT_DELTA = 10_000
STATES = ("before", "after")


class TouchedRooms(NamedTuple):
    """Staged properties, the rooms that a delta touches in both states, and their occupied nights where these matter."""

    properties: DataFrame
    rooms_before: DataFrame
    rooms_after: DataFrame
    #: (room_id, month, before, after): day masks of the months that differ, and of all months of restated rooms.
    nights: DataFrame


def stays_in_both_states(tenancies: DataFrame, lines: DataFrame) -> DataFrame:
    """(room_id, check_in_date, check_out_date, status, before, after): the latest stay of each booking in both states.

    A stay that the delta leaves alone is one row with both flags set.
    """
    # Versions that agree up to the room hold the same nights, so the fields after it needn't be compared or moved.
    order = ordering("tenancies")
    version = F.struct(*order[: order.index("roomId") + 1])
    exported = F.col("source") == 0
    latest = versions(tenancies, lines, "tenancies").groupBy("_id").agg(
        F.max(F.when(exported, version)).alias("before"), F.max(F.when(~exported, version)).alias("restated")
    )

    def stay(version: Column, *flags: bool) -> Column:
        fields = [version[c].alias(c) for c in ("roomId", "checkInDate", "checkOutDate", "status")]
        return F.struct(*fields, *[F.lit(flag).alias(state) for flag, state in zip(flags, STATES)])

    before, after = F.col("before"), F.col("after")
    same = stay(before).eqNullSafe(stay(after))
    rows = F.when(same, F.array(stay(after, True, True))).otherwise(F.array(stay(before, True, False), stay(after, False, True)))
    staged = staging.tenancy_columns()
    columns = [staged[c].alias(c) for c in ("room_id", "check_in_date", "check_out_date", "status")]
    return latest.select("before", F.greatest("before", "restated").alias("after")).select(F.inline(rows)).select(*columns, *STATES)


def _occupied_nights(stays: DataFrame, properties: DataFrame) -> DataFrame:
    """(room_id, month, before, after): nights that the stays occupy in each state, within the span of all leases."""
    bounds = lease_bounds(properties)
    leased = clip(live_stays(stays, *STATES), "stay_start", "stay_end", bounds.select("lo").scalar(), F.date_add(bounds.select("hi").scalar(), 1))
    masks = [F.coalesce(F.bit_or(F.when(F.col(state), F.col("mask"))), F.lit(0)).alias(state) for state in STATES]
    return with_month_masks(leased, "stay_start", "stay_end", "mask").groupBy("room_id", "month").agg(*masks)


def touched_rooms(exports, lines: DataFrame, short_delta: int = SHORT_DELTA) -> TouchedRooms:
    """What a delta touches; `short_delta` decides only how its bookings are found."""

    def ids(*frames: DataFrame) -> DataFrame:
        return with_known_size(reduce(DataFrame.union, frames).where("_id is not null").distinct())

    restated, restated_rooms = (ids(delta_records(lines, c).select("_id")) for c in ("tenancies", "rooms"))
    bookings = exports.tenancies
    if restated.count() + restated_rooms.count() <= short_delta:
        # Any version counts as touching its room; that adds rooms without a change, which show no difference later.
        changed = versions(bookings.join(restated, "_id", "left_semi"), lines, "tenancies")
        rooms = ids(changed.select(F.col("roomId").alias("_id")), restated_rooms)
        of_rooms = bookings.join(rooms.select(F.col("_id").alias("roomId")), "roomId", "left_semi")
        # A booking may have moved to one of the rooms or away, so all versions of each are needed.
        bookings = bookings.join(ids(of_rooms.select("_id"), restated), "_id", "left_semi")
    properties = staging.stage_properties(exports.properties)
    nights = _occupied_nights(stays_in_both_states(bookings, lines), properties)
    listed = restated_rooms.select(F.col("_id").alias("room_id"), F.lit(True).alias("restated"))
    nights = with_known_size(nights.join(listed, "room_id", "left").where("restated or before <> after").drop("restated"))
    touched = nights.select(F.col("room_id").alias("_id")).union(restated_rooms)
    room_rows = exports.rooms.join(touched, "_id", "left_semi")
    before, after = (STAGE["rooms"](current_raw(room_rows, some, "rooms")) for some in (lines.where("false"), lines))
    return TouchedRooms(properties, before, after, nights)


def _both_states(touched: TouchedRooms) -> DataFrame:
    """Room-months of the touched rooms before and after, told apart by column after."""

    def room_months(rooms: DataFrame, state: str) -> DataFrame:
        available = available_room_months(room_lifecycle(rooms, touched.properties), NAME)
        occupied = touched.nights.select("room_id", "month", F.col(state).alias("occupied_mask"))
        return room_month_occupancy(available, occupied).withColumn("after", F.lit(state == "after"))

    return room_months(touched.rooms_before, "before").unionByName(room_months(touched.rooms_after, "after"))


def occupancy_change_report(exports, lines: DataFrame) -> DataFrame:
    """Room-nights that each property name gained and lost in a month through the delta.

    A room counts once for a name and day, however many rows repeat it. Days are bits of a month's mask, so the
    difference of two states is the bits of one that the other lacks.
    """
    masks = [
        F.coalesce(F.bit_or(F.when(F.col("after") == after, F.col(f"{kind}_mask"))), F.lit(0)).alias(f"{kind}_{state}")
        for kind in ("avail", "occupied")
        for after, state in ((False, "before"), (True, "after"))
    ]
    rooms = _both_states(touched_rooms(exports, lines)).groupBy("property_name", "room_id", "month").agg(*masks)

    def nights(have: str, lack: str) -> Column:
        return F.sum(mask_days(F.col(have).bitwiseAND(F.bitwise_not(lack))))

    changes = {
        "available_gained": nights("avail_after", "avail_before"),
        "available_lost": nights("avail_before", "avail_after"),
        "occupied_gained": nights("occupied_after", "occupied_before"),
        "occupied_lost": nights("occupied_before", "occupied_after"),
    }
    report = rooms.groupBy("property_name", "month").agg(*[c.alias(name) for name, c in changes.items()])
    return report.where(" + ".join(changes) + " > 0")


def monthly_difference(touched: TouchedRooms) -> DataFrame:
    """(property_name, month, available, occupied): what the delta adds to the mart's counts, where that isn't zero."""
    sign = F.when(F.col("after"), 1).otherwise(-1)
    added = _both_states(touched).groupBy("property_name", "month").agg(
        F.sum(sign * mask_days("avail_mask")).alias("available"), F.sum(sign * mask_days("occupied_mask")).alias("occupied")
    )
    return added.where("available <> 0 or occupied <> 0")


def build_monthly_mart(spark: SparkSession, exports, target_root: str) -> None:
    """Store the monthly mart of the current rooms and bookings, one part for each month, replacing all parts."""
    none = exports.rooms.sparkSession.createDataFrame([], "line_id long, collection string, exported_at timestamp_ntz, body string")
    rooms, stays = STAGE["rooms"](current_raw(exports.rooms, none, "rooms")), stays_in_both_states(exports.tenancies, none)
    mart = monthly_occupancy(staging.stage_properties(exports.properties), rooms, stays)
    catalog.publish_parts(mart, target_root, MARTS, MONTHLY, "month", replace_all=True)


def read_monthly_mart(spark: SparkSession, target_root: str) -> DataFrame:
    columns = ("property_name", "month", "available_room_days", "occupied_room_days", "occupancy_rate")
    return catalog.read_parts(spark, target_root, MARTS, MONTHLY, "month").select(*columns)


def refresh_monthly_mart(spark: SparkSession, exports, lines: DataFrame, target_root: str) -> DataFrame:
    """Bring the stored mart of `exports` up to the state after all of `lines`, and return it.

    Room-days add up over rooms, so the touched rooms' difference is added to the counts that build_monthly_mart stored.
    Only months with a difference, now or at an earlier refresh, are written; the files of the others stay as they are.
    A repeated refresh gives the same mart.
    """
    place = (target_root, MARTS, MONTHLY, "month")
    added = cut_lineage(monthly_difference(touched_rooms(exports, lines)))
    # At most one row for each calendar month.
    months = added.select("month").union(catalog.parts_since_replaced(spark, *place)).distinct()
    built = catalog.read_parts(spark, *place, replaced=True).join(F.broadcast(months), "month", "left_semi")
    old = built.select("property_name", "month", F.col("available_room_days").alias("available"), F.col("occupied_room_days").alias("occupied"))
    counts = old.unionByName(added).groupBy("property_name", "month").agg(
        F.sum("available").alias("available_room_days"), F.sum("occupied").alias("occupied_room_days")
    )
    rate = ratio_half_up("occupied_room_days", "available_room_days").alias("occupancy_rate")
    catalog.publish_parts(counts.where("available_room_days > 0").select("*", rate), *place, parts=months)
    return read_monthly_mart(spark, target_root)
