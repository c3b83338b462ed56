"""New rooms for guests whose room or property is deleted during their stay.

Rooms have gaps: runs of nights on which they can be let and nobody holds them. Once a gap has begun, all that matters is
the day it ends. So the plan is first made with counts: how many stays of each start and end go into gaps of each end.
The stays are taken by start, each into the shortest gap that holds it, and the gap is open again when the stay ends. What
comes before a stay in its gap is of no use to later stays, so a stay that is turned down fits nowhere in the finished
plan either. Counts are bounded by the calendar, however many rooms a city has.

Then stays and gaps are put in line by day, separately for each end of gaps, and the n-th stay gets the n-th opening. That
is a gap, or what an earlier stay left of one; such links are followed back to the gap in steps that double in length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.plans.bookings import live_bookings
from nightledger.plans.quality import room_vacancy_gaps
from nightledger.plans.rooms import room_lifecycle
from nightledger.session import temporary_results, with_known_size

KIND = ("room_type", "property_city")
DAYS = ("move_from", "check_out_date", "gap_end")
SHARES = "room_type string, property_city string, move_from int, check_out_date int, gap_end int, first long, last long"


def displaced_stays(current: DataFrame, lifecycle: DataFrame, from_day: dt.date) -> DataFrame:
    """(id, room_id, move_from, check_out_date): live stays with nights from `from_day` on after their room's deletion."""
    deleted = lifecycle.groupBy("room_id").agg(F.min(F.least("room_deleted_at", "property_deleted_at")).alias("deleted"))
    stays = live_bookings(current).join(deleted.where("deleted is not null"), "room_id")
    move_from = F.greatest("check_in_date", F.lit(from_day), "deleted").alias("move_from")
    return stays.select("id", "room_id", move_from, "check_out_date").where("move_from < check_out_date")


def _share_out(kind: tuple[str, str], counts: pd.DataFrame) -> pd.DataFrame:
    """Which stays of one kind of room go into gaps of which end: the `first` to the `last` of those with equal dates."""
    gaps, stays = counts[counts["is_gap"]], counts[~counts["is_gap"]].sort_values(["start", "end"])
    ends = np.unique(gaps["end"])
    free, shares = np.zeros(len(ends), "int64"), []
    openings = list(zip(gaps["start"].tolist(), np.searchsorted(ends, gaps["end"]).tolist(), gaps["rows"].tolist()))
    heapify(openings)
    for start, end, waiting in zip(stays["start"].tolist(), stays["end"].tolist(), stays["rows"].tolist()):
        while openings and openings[0][0] <= start:
            _, at, rows = heappop(openings)
            free[at] += rows
        shortest, placed = int(np.searchsorted(ends, end)), 0
        for at in (np.flatnonzero(free[shortest:]) + shortest).tolist():
            taken = min(waiting - placed, int(free[at]))
            free[at] -= taken
            heappush(openings, (end, at, taken))
            shares.append((start, end, int(ends[at]), placed + 1, placed + taken))
            placed += taken
            if placed == waiting:
                break
    found = pd.DataFrame(shares, columns=[*DAYS, "first", "last"], dtype="int64")
    return found.assign(room_type=kind[0], property_city=kind[1])


def _place(store: Callable[[DataFrame], DataFrame], stays: DataFrame, gaps: DataFrame) -> DataFrame:
    """(id, move_from, check_out_date, new_room_id, gap_start): the stays that get a place, none of which overlap.

    Both sides have the columns of KIND, and no stay left over fits into what is left of the gaps.
    """
    sides = [(stays, "move_from", "check_out_date", False), (gaps, "gap_start", "gap_end", True)]
    counts = reduce(DataFrame.union, [
        side.groupBy(*KIND, F.unix_date(start).alias("start"), F.unix_date(end).alias("end")).agg(F.count("*").alias("rows")).withColumn("is_gap", F.lit(is_gap))
        for side, start, end, is_gap in sides
    ])
    shares = counts.groupBy(*KIND).applyInPandas(_share_out, SHARES)
    shares = store(shares.withColumns({day: F.date_from_unix_date(day) for day in DAYS}))
    dates = [*KIND, "move_from", "check_out_date"]
    numbered = stays.withColumn("number", F.row_number().over(Window.partitionBy(dates).orderBy("id")))
    placed = store(numbered.join(shares, dates).where("number between first and last").select("id", *dates, "gap_end"))

    line = Window.partitionBy(*KIND, "gap_end")
    nobody, no_gap = F.lit(None).cast("string").alias("after"), (F.lit(None).cast("string").alias("new_room_id"), F.lit(None).cast("date").alias("gap_start"))
    openings = gaps.select(*KIND, "gap_end", F.col("gap_start").alias("day"), "new_room_id", "gap_start", nobody).union(
        placed.select(*KIND, "gap_end", F.col("check_out_date").alias("day"), *no_gap, F.col("id").alias("after"))
    )
    openings = openings.withColumn("turn", F.row_number().over(line.orderBy("day", "new_room_id", "after"))).drop("day")
    turns = placed.withColumn("turn", F.row_number().over(line.orderBy("move_from", "id")))
    links = store(turns.join(openings, [*KIND, "gap_end", "turn"]).select("id", "move_from", "check_out_date", "new_room_id", "gap_start", "after"))
    found = []
    while True:
        found.append(links.where("after is null").drop("after"))
        following = links.where("after is not null")
        if following.isEmpty():
            return reduce(DataFrame.union, found)
        earlier = reduce(DataFrame.union, [f.select("id", "new_room_id", "gap_start", F.lit(None).cast("string").alias("after")) for f in found])
        earlier = earlier.union(following.select("id", "new_room_id", "gap_start", "after")).withColumnRenamed("id", "_id")
        links = store(following.select("id", "move_from", "check_out_date", F.col("after").alias("_id")).join(earlier, "_id").drop("_id"))


def _cut(gaps: DataFrame, accepted: DataFrame) -> DataFrame:
    """What is left of the gaps."""
    gap = ["new_room_id", "gap_start"]
    held = accepted.groupBy(gap).agg(F.sort_array(F.collect_list(F.struct("move_from", "check_out_date"))).alias("held"))
    starts = F.concat(F.array("gap_start"), F.coalesce("held.check_out_date", F.array().cast("array<date>")))
    ends = F.concat(F.coalesce("held.move_from", F.array().cast("array<date>")), F.array("gap_end"))
    pieces = F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("piece")
    left = gaps.join(held, gap, "left").select("new_room_id", "kinds", pieces)
    return left.select("new_room_id", "kinds", F.col("piece.start").alias("gap_start"), F.col("piece.end").alias("gap_end")).where("gap_start < gap_end")


def relocate_displaced_stays(
    current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame, from_day: dt.date
) -> DataFrame:
    """One row per displaced stay: id, room_id, move_from, check_out_date and new_room_id.

    The new room has the type and city of the old one and is free on every night from move_from on. It is null only if
    no such room would fit beside the finished plan. Moved stays still hold their old rooms.
    """
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    rooms = lifecycle.where("room_id is not null and property_city is not null")
    kinds = rooms.groupBy("room_id").agg(F.sort_array(F.collect_set(F.struct(*KIND))).alias("kinds"))
    with temporary_results(current.sparkSession) as store:
        # Nights before from_day play no part, neither those held nor those that could be let.
        live = live_bookings(current).where(F.col("check_out_date") > F.lit(from_day))
        live = store(live.select("id", "room_id", "check_in_date", "check_out_date", "status"))
        lease_start = F.when(F.col("lease_start_date").isNotNull(), F.greatest("lease_start_date", F.lit(from_day)))
        free = room_vacancy_gaps(stg_properties.withColumn("lease_start_date", lease_start), stg_rooms, live)
        stays = store(displaced_stays(live, lifecycle, from_day))
        last_day = stays.agg(F.max("check_out_date")).first()[0] or from_day
        start, end = F.greatest("gap_start", F.lit(from_day)).alias("gap_start"), F.least(F.date_add("gap_end", 1), F.lit(last_day)).alias("gap_end")
        gaps = store(free.join(kinds, "room_id").select(F.col("room_id").alias("new_room_id"), "kinds", start, end).where("gap_start < gap_end"))
        waiting, plan = store(stays.join(kinds, "room_id").drop("room_id")), []
        # Rooms listed with several types or cities count as one of these at a time, so that no gap is given away twice.
        most = [df.agg(F.coalesce(F.max(F.size("kinds")), F.lit(0))).first()[0] for df in (waiting, gaps)]
        for of_stay, of_gap in product(range(most[0]), range(most[1])):
            sides = [
                df.where(F.size("kinds") > i).select("*", F.col("kinds")[i]["room_type"].alias("room_type"), F.col("kinds")[i]["property_city"].alias("property_city")).drop("kinds")
                for df, i in ((waiting, of_stay), (gaps, of_gap))
            ]
            placed = store(_place(store, *sides))
            plan.append(placed.select("id", "new_room_id"))
            if (of_stay + 1, of_gap + 1) != tuple(most):
                gaps, waiting = store(_cut(gaps, placed)), store(waiting.join(placed, "id", "left_anti"))
        placed = reduce(DataFrame.union, plan, current.sparkSession.createDataFrame([], "id string, new_room_id string"))
        return with_known_size(stays.join(placed, "id", "left"))
