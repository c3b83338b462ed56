"""Data-quality reports over the exports.

Overlap reports use the month-bucketed pair join of
:mod:`nightledger.operators.overlaps`; group-wise reports pre-aggregate with
map-side combining before any per-key work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import accepts_date_text, written_date
from nightledger.functions.text import CANCELLED, is_cancelled, normalized_status
from nightledger.operators.components import connected_components
from nightledger.operators.intervals import mask_has_day, merge_runs, with_month_masks
from nightledger.operators.overlaps import overlap_days, overlap_pairs
from nightledger.plans.calendar import lease_bounds
from nightledger.plans.rooms import availability_intervals, room_lifecycle
from nightledger.plans.occupancy import live_stays, occupied_room_months
from nightledger.plans.staging import PROPERTY_DATE_COLUMNS, ROOM_DATE_COLUMNS, TENANCY_DATE_COLUMNS
from nightledger.session import with_known_size

OVERLAP_CHECK = "OVERLAPPING TENANCIES"

# Raw date and timestamp columns examined by the format and strict-date reports.
DATE_COLUMNS = (
    ("property_export", [raw for raw, _ in PROPERTY_DATE_COLUMNS]),
    ("room_export", [raw for raw, _ in ROOM_DATE_COLUMNS]),
    ("tenancy_export", [raw for raw, _ in TENANCY_DATE_COLUMNS]),
)

_PAIR_COLUMNS = ("id", "room_id", "check_in_date", "check_out_date")


def tenancy_overlaps(stg_tenancies: DataFrame) -> DataFrame:
    """Every pair of booking rows on one room whose stays overlap, status ignored, a.id < b.id."""
    rows = stg_tenancies.select(*_PAIR_COLUMNS)
    pairs = overlap_pairs(rows, rows, F.col("a_id") < F.col("b_id"))
    return pairs.select(
        F.lit(OVERLAP_CHECK).alias("qc_check"),
        F.col("a_room_id").alias("room_id"),
        F.col("a_id").alias("tenancy_a"),
        F.col("a_check_in_date").alias("a_check_in"),
        F.col("a_check_out_date").alias("a_check_out"),
        F.col("b_id").alias("tenancy_b"),
        F.col("b_check_in_date").alias("b_check_in"),
        F.col("b_check_out_date").alias("b_check_out"),
        overlap_days().alias("overlap_days"),
    )


def audit_cancelled_overlaps(stg_tenancies: DataFrame) -> DataFrame:
    """Cancelled booking rows overlapping a live row of another id on the same room."""
    rows = stg_tenancies.select(*_PAIR_COLUMNS, "status")
    cancelled = rows.where(is_cancelled("status")).drop("status")
    live = rows.where(~is_cancelled("status")).drop("status")
    pairs = overlap_pairs(cancelled, live, F.col("a_id") != F.col("b_id"))
    return pairs.select(
        F.col("a_room_id").alias("room_id"),
        F.col("a_id").alias("cancelled_id"),
        F.col("b_id").alias("other_id"),
        overlap_days().alias("overlap_days"),
    )


def audit_deleted_in_lease(stg_properties: DataFrame) -> DataFrame:
    """Property rows soft-deleted on or before their lease end, with the lease days lost (both ends counted)."""
    p = stg_properties.where(
        F.col("deleted_at").isNotNull()
        & F.col("lease_end_date").isNotNull()
        & (F.col("deleted_at") <= F.col("lease_end_date"))
    )
    lost_from = F.greatest(F.col("deleted_at"), F.col("lease_start_date"))
    return p.select(
        "id",
        "deleted_at",
        "lease_end_date",
        (F.datediff("lease_end_date", lost_from) + 1).cast("long").alias("lease_days_lost"),
    )


def audit_stays_past_deletion(stg_tenancies: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Live bookings with nights on or after the earlier of the room's and property's deletion day."""
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    cutoffs = lifecycle.select(
        "room_id", F.least("room_deleted_at", "property_deleted_at").alias("cutoff_date")
    ).where(F.col("cutoff_date").isNotNull())
    t = stg_tenancies.where(
        ~is_cancelled("status") & F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
    ).select("id", "room_id", "check_in_date", "check_out_date")
    joined = t.join(cutoffs, "room_id", "inner")
    lost = F.datediff("check_out_date", F.greatest("check_in_date", "cutoff_date")).cast("long")
    return joined.select("id", "room_id", "cutoff_date", lost.alias("nights_lost")).where(F.col("nights_lost") > 0)


def _unpivot_dates(raw: DataFrame, table: str, columns) -> DataFrame:
    """(table_name, column_name, record_id, value) for the given raw columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    ).alias("cell")
    return raw.select(F.lit(table).alias("table_name"), F.col("_id").alias("record_id"), cells).select(
        "table_name", "cell.column_name", "record_id", "cell.value"
    )


def raw_date_cells(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    frames = {"property_export": properties, "room_export": rooms, "tenancy_export": tenancies}
    parts = [_unpivot_dates(frames[t], t, cols) for t, cols in DATE_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def date_format_class(value) -> F.Column:
    """Textual shape of a raw date value: null, date, iso, space or other (validity not checked)."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), "null")
        .when(v.rlike(r"^\d{4}-\d{2}-\d{2}\z"), "date")
        .when(v.rlike(r"^\d{4}-\d{2}-\d{2}T"), "iso")
        .when(v.rlike(r"^\d{4}-\d{2}-\d{2} "), "space")
        .otherwise("other")
    )


def audit_date_formats(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    cells = raw_date_cells(properties, rooms, tenancies)
    return cells.groupBy("table_name", "column_name", date_format_class("value").alias("format")).agg(
        F.count(F.lit(1)).alias("n")
    )


def strict_date_report(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Every non-null raw date cell the date rule rejects."""
    cells = raw_date_cells(properties, rooms, tenancies)
    return cells.where(F.col("value").isNotNull() & ~accepts_date_text("value"))


def audit_orphan_bookings(raw_tenancies: DataFrame, raw_rooms: DataFrame) -> DataFrame:
    """Booking rows whose room id is missing or names no exported room (exact match)."""
    room_ids = raw_rooms.select(F.col("_id").alias("roomId")).distinct()
    t = raw_tenancies.select("_id", "roomId", "status")
    no_id = t.where(F.col("roomId").isNull()).withColumn("reason", F.lit("no_room_id"))
    unknown = t.where(F.col("roomId").isNotNull()).join(room_ids, "roomId", "left_anti").withColumn(
        "reason", F.lit("unknown_room")
    )
    both = no_id.unionByName(unknown)
    return both.select(
        F.col("_id").alias("id"),
        F.col("roomId").alias("room_id"),
        normalized_status("status").alias("status"),
        "reason",
    )


def audit_orphan_rooms(raw_rooms: DataFrame, raw_properties: DataFrame, raw_tenancies: DataFrame) -> DataFrame:
    """Room rows whose property id is missing or unknown, with how many booking rows point at them."""
    prop_ids = raw_properties.select(F.col("_id").alias("propertyId")).distinct()
    r = raw_rooms.select("_id", "propertyId")
    no_id = r.where(F.col("propertyId").isNull()).withColumn("reason", F.lit("no_property_id"))
    unknown = r.where(F.col("propertyId").isNotNull()).join(prop_ids, "propertyId", "left_anti").withColumn(
        "reason", F.lit("unknown_property")
    )
    orphans = no_id.unionByName(unknown)
    counts = raw_tenancies.where(F.col("roomId").isNotNull()).groupBy(F.col("roomId").alias("_id")).agg(
        F.count(F.lit(1)).alias("booking_rows")
    )
    joined = orphans.join(counts, "_id", "left")
    return joined.select(
        F.col("_id").alias("id"),
        F.col("propertyId").alias("property_id"),
        "reason",
        F.coalesce(F.col("booking_rows"), F.lit(0)).cast("long").alias("booking_rows"),
    )


def duplicate_ids(raw: DataFrame, table: str) -> DataFrame:
    """Ids occurring in more than one row, with the number of distinct rows among them.

    Ids are counted first, so full rows are compared only for those that occur again. These collapse to distinct rows
    within tasks, so a hot id never gathers all its copies in one task.
    """
    repeated = with_known_size(raw.groupBy("_id").count().where("count > 1").select(F.col("_id").alias("_repeated")))
    rows = raw.join(repeated, F.col("_id").eqNullSafe(F.col("_repeated")), "left_semi")
    per_row = rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.select(
        F.lit(table).alias("table_name"),
        F.col("_id").alias("id"),
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
    )


def audit_duplicate_ids(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    return (
        duplicate_ids(properties, "property_export")
        .unionByName(duplicate_ids(rooms, "room_export"))
        .unionByName(duplicate_ids(tenancies, "tenancy_export"))
    )


def audit_shared_property_names(stg_properties: DataFrame) -> DataFrame:
    distinct_pairs = stg_properties.select("property_name", "id").distinct()
    agg = distinct_pairs.groupBy("property_name").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("property_ids")
    )
    return agg.where(F.col("n_ids") > 1).select("property_name", F.col("n_ids").cast("long"), "property_ids")


def audit_rooms_without_availability(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Lifecycle rows that can never be let, with the first reason that applies."""
    lc = room_lifecycle(stg_rooms, stg_properties).where(F.col("room_id").isNotNull())
    end = F.least(F.date_add("lease_end_date", 1), F.col("room_deleted_at"), F.col("property_deleted_at"))
    has_days = (
        F.col("lease_start_date").isNotNull()
        & F.col("lease_end_date").isNotNull()
        & (F.col("lease_start_date") < end)
    )
    first_deletion = F.least("room_deleted_at", "property_deleted_at")
    reason = (
        F.when(F.col("property_name").isNull(), "unknown_property")
        .when(F.col("lease_start_date").isNull() | F.col("lease_end_date").isNull(), "lease_bounds_missing")
        .when(F.col("lease_end_date") < F.col("lease_start_date"), "lease_inverted")
        .when(first_deletion <= F.col("lease_start_date"), "deleted_before_lease")
    )
    return lc.where(~has_days).select("room_id", "property_id", reason.alias("reason"))


def audit_stays_without_nights(raw_tenancies: DataFrame) -> DataFrame:
    """Live booking rows that cover no night: a missing date, an empty or an inverted stay."""
    t = raw_tenancies.select(
        F.col("_id").alias("id"),
        F.col("roomId").alias("room_id"),
        F.col("checkInDate").alias("raw_check_in"),
        F.col("checkOutDate").alias("raw_check_out"),
        written_date("checkInDate").alias("ci"),
        written_date("checkOutDate").alias("co"),
        normalized_status("status").alias("status"),
    ).where(~is_cancelled("status"))
    reason = (
        F.when(F.col("ci").isNull() | F.col("co").isNull(), "missing_date")
        .when(F.col("ci") == F.col("co"), "empty")
        .when(F.col("co") < F.col("ci"), "inverted")
    )
    return t.select("id", "room_id", "raw_check_in", "raw_check_out", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def audit_status_values(raw_tenancies: DataFrame) -> DataFrame:
    agg = raw_tenancies.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    norm = normalized_status("status")
    return agg.select("status", "n", norm.alias("normalized"), (norm == F.lit(CANCELLED)).alias("treated_as_cancelled"))


def double_booked_nights(stg_tenancies: DataFrame) -> DataFrame:
    """Per room and month: nights held by two or more distinct live booking ids, and the peak count.

    Versions and repeats of one id are OR-ed into one mask per (room, month,
    id); then the 31 day bits are summed per (room, month). Both steps
    combine map-side.
    """
    stays = stg_tenancies.where(
        F.col("room_id").isNotNull()
        & ~is_cancelled("status")
        & (F.col("check_in_date") < F.col("check_out_date"))
    ).select("room_id", "id", "check_in_date", "check_out_date")
    masks = with_month_masks(stays, "check_in_date", "check_out_date", "mask")
    per_id = masks.groupBy("room_id", "month", "id").agg(F.bit_or("mask").alias("mask"))
    per_day = per_id.groupBy("room_id", "month").agg(
        *[F.sum(mask_has_day("mask", d)).alias(f"c{d}") for d in range(31)]
    )
    counts = F.array(*[F.col(f"c{d}") for d in range(31)])
    out = per_day.select(
        "room_id",
        "month",
        F.size(F.filter(counts, lambda c: c >= 2)).cast("long").alias("double_booked_nights"),
        F.array_max(counts).cast("long").alias("max_concurrent"),
    )
    return out.where(F.col("double_booked_nights") > 0)


def overlap_clusters(stg_tenancies: DataFrame) -> DataFrame:
    """Groups of booking ids on a room linked by chains of overlapping stays, cancelled ones included.

    Instead of feeding every overlapping pair to a graph algorithm, normal
    stays (check-in before check-out) are merged per room into runs of strictly
    overlapping stays: all ids of a run are connected. Empty and inverted stays
    never overlap each other and attach to the runs of the normal stays they
    overlap (found with the bucketed pair join). Ids with rows in several runs
    bridge those runs; components are taken over the graph of bridged runs,
    whose diameter is the length of such bridge chains.
    """
    rows = stg_tenancies.where(
        F.col("room_id").isNotNull() & F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
    ).select(*_PAIR_COLUMNS)
    normal = rows.where(F.col("check_in_date") < F.col("check_out_date"))
    degenerate = rows.where(F.col("check_in_date") >= F.col("check_out_date"))
    runs = merge_runs(
        normal.select("room_id", F.col("check_in_date").alias("s"), F.col("check_out_date").alias("e")),
        ["room_id"],
        "s",
        "e",
        touching=False,
    ).select("room_id", F.col("s").alias("check_in_date"), "run_start")

    def id_node(room, ident):
        return F.struct(room.alias("room_id"), F.lit(0).alias("kind"), ident.alias("key"))

    def run_node(room, run_start):
        return F.struct(room.alias("room_id"), F.lit(1).alias("kind"), run_start.cast("string").alias("key"))

    normal_edges = normal.join(runs, ["room_id", "check_in_date"]).select(
        id_node(F.col("room_id"), F.col("id")).alias("src"),
        run_node(F.col("room_id"), F.col("run_start")).alias("dst"),
    )
    # Only rooms that have an empty or inverted stay need the pair join.
    near = normal.join(degenerate.select("room_id").distinct(), "room_id", "left_semi")
    attached = overlap_pairs(degenerate, near).join(
        runs.select(F.col("room_id").alias("b_room_id"), F.col("check_in_date").alias("b_check_in_date"), "run_start"),
        ["b_room_id", "b_check_in_date"],
    )
    degenerate_edges = attached.select(
        id_node(F.col("a_room_id"), F.col("a_id")).alias("src"),
        run_node(F.col("a_room_id"), F.col("run_start")).alias("dst"),
    )
    id_runs = with_known_size(normal_edges.unionByName(degenerate_edges))
    # Most ids sit in one run; only ids with rows in several runs bridge them, so
    # label propagation runs over the (usually tiny) graph of bridged runs only.
    per_id = with_known_size(id_runs.groupBy("src").agg(F.min("dst").alias("anchor"), F.max("dst").alias("last")))
    several = with_known_size(per_id.where("anchor != last").select("src", "anchor"))
    bridges = id_runs.join(several, "src").where(F.col("dst") != F.col("anchor")).select(F.col("anchor").alias("src"), "dst")
    if several.isEmpty():
        ids = per_id.select(F.col("src").alias("node"), F.col("anchor").alias("component"))
    else:
        run_labels = connected_components(bridges)
        ids = per_id.join(run_labels, per_id["anchor"] == run_labels["node"], "left").select(
            per_id["src"].alias("node"), F.coalesce(run_labels["label"], per_id["anchor"]).alias("component")
        )
    clusters = ids.groupBy("component").agg(
        F.min("node.key").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).where(F.col("cluster_size") >= 2)
    return ids.join(clusters, "component").select(
        F.col("node.room_id").alias("room_id"),
        F.col("node.key").alias("id"),
        "cluster_id",
        F.col("cluster_size").cast("long"),
    )


def room_occupied_runs(stg_tenancies: DataFrame) -> DataFrame:
    """Live stays per room merged into maximal runs of consecutive occupied nights (touching runs merge)."""
    stays = live_stays(stg_tenancies)
    merged = merge_runs(stays, ["room_id"], "stay_start", "stay_end", touching=True, count_col="n")
    runs = merged.groupBy("room_id", "run_start").agg(
        F.max("stay_end").alias("run_end"), F.sum("n").alias("bookings")
    )
    return runs.select(
        "room_id",
        "run_start",
        "run_end",
        F.datediff("run_end", "run_start").cast("long").alias("nights"),
        F.col("bookings").cast("long"),
    )


def _room_day_masks(
    stg_properties: DataFrame, stg_rooms: DataFrame, stg_tenancies: DataFrame, keys: Sequence[str] = ("room_id",)
) -> DataFrame:
    """Per `keys` (room_id among them) and month: union of available days and union of the room's occupied nights."""
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    iv = availability_intervals(lifecycle).select(*keys, "avail_start", "avail_end")
    avail = with_month_masks(iv, "avail_start", "avail_end", "m").groupBy(*keys, "month").agg(
        F.bit_or("m").alias("avail_mask")
    )
    # No room can be let outside all leases, so a check-out centuries ahead costs no rows.
    bounds = lease_bounds(stg_properties)
    occ = occupied_room_months(
        live_stays(stg_tenancies), bounds.select("lo").scalar(), F.date_add(bounds.select("hi").scalar(), 1)
    )
    return avail.join(occ, ["room_id", "month"], "left").withColumn(
        "occupied_mask", F.coalesce(F.col("occupied_mask"), F.lit(0))
    )


def _bit(mask, d):
    """True when day offset `d` (a Column) is set in `mask`."""
    return mask.bitwiseAND(F.pow(F.lit(2.0), d).cast("long")) != 0


def room_vacancy_gaps(
    stg_properties: DataFrame, stg_rooms: DataFrame, stg_tenancies: DataFrame, keys: Sequence[str] = ("room_id",)
) -> DataFrame:
    """Maximal runs of days on which a room could be let but no live booking holds it.

    With property_name among `keys`, a room has runs of its own under each name that lets it. Runs inside a month come from the free-day mask; runs that meet at a month
    boundary are joined by the bounded run merge (one row per run start).
    """
    rm = _room_day_masks(stg_properties, stg_rooms, stg_tenancies, keys)
    free = F.col("avail_mask").bitwiseAND(F.bitwise_not(F.col("occupied_mask")))
    offsets = F.sequence(F.lit(0), F.lit(30))
    starts = F.filter(offsets, lambda d: _bit(free, d) & ((d == 0) | ~_bit(free, d - 1)))
    ends = F.filter(offsets, lambda d: _bit(free, d) & ((d == 30) | ~_bit(free, d + 1)))
    pieces = rm.select(
        *keys, "month", F.inline(F.arrays_zip(starts.alias("s"), ends.alias("e")))
    ).select(
        *keys,
        F.date_add("month", F.col("s")).alias("gap_from"),
        F.date_add(F.date_add("month", F.col("e")), 1).alias("gap_until"),
    )
    merged = merge_runs(pieces, keys, "gap_from", "gap_until", touching=True)
    gaps = merged.groupBy(*keys, "run_start").agg(F.max("gap_until").alias("gap_until"))
    return gaps.select(
        *keys,
        F.col("run_start").alias("gap_start"),
        F.date_sub("gap_until", 1).alias("gap_end"),
        F.datediff("gap_until", "run_start").cast("long").alias("gap_days"),
    )


def rooms_never_occupied(stg_properties: DataFrame, stg_rooms: DataFrame, stg_tenancies: DataFrame) -> DataFrame:
    rm = _room_day_masks(stg_properties, stg_rooms, stg_tenancies)
    per_room = rm.groupBy("room_id").agg(
        F.sum(F.bit_count("avail_mask")).cast("long").alias("available_days"),
        F.sum(F.bit_count(F.col("avail_mask").bitwiseAND(F.col("occupied_mask")))).alias("occupied_days"),
    )
    names = (
        availability_intervals(room_lifecycle(stg_rooms, stg_properties))
        .select("room_id", "property_name")
        .distinct()
        .groupBy("room_id")
        .agg(F.array_sort(F.collect_list("property_name")).alias("property_names"))
    )
    never = per_room.where((F.col("available_days") > 0) & (F.col("occupied_days") == 0))
    return never.join(names, "room_id", "left").select("room_id", "available_days", "property_names")


def export_profile(properties: DataFrame, rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and longest value per export column.

    Each column is read and counted on its own, so a task holds the values of one column at a time.
    """
    parts = []
    tables = (("property_export", properties), ("room_export", rooms), ("tenancy_export", tenancies))
    for table, df, column in ((table, df, c) for table, df in tables for c in df.columns):
        per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.when(F.col("value").isNull(), F.col("n"))
        stats = per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(nulls), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.char_length("value")).alias("max_chars"),
        )
        parts.append(
            stats.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("rows").cast("long"),
                F.col("null_count").cast("long"),
                F.col("distinct_count").cast("long"),
                F.col("max_chars").cast("int"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
