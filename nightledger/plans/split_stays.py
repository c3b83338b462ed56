"""Long stays that change rooms: how few moves fill vacancy that no single room has.

A guest who moves as late as possible, always into the room that stays free longest, moves least often. So for each
property name and day only one number matters: the day until which some room that is free now stays free. Spark reduces
all rooms to that number, at most one for each calendar day, before the moves of a name are counted together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.plans.quality import room_vacancy_gaps
from nightledger.plans.rooms import availability_intervals, room_lifecycle

NAME_AND_DAY = ("property_name", "day")


def _latest_from(day: np.ndarray, until: pd.Series, first: int, last: int) -> np.ndarray:
    """For each day from first to last, the latest `until` of the intervals that start by then."""
    latest = np.full(last - first + 1, first, dtype=np.int64)
    latest[day - first] = until.fillna(first)
    return np.maximum.accumulate(latest)


def _count_moves(name: pd.DataFrame, nights: int) -> pd.DataFrame:
    day = name["day"].to_numpy(np.int64)
    first, last = int(day.min()), int(name["let_until"].max())
    free_until = _latest_from(day, name["free_until"], first, last)
    let_until = _latest_from(day, name["let_until"], first, last)
    arrival = np.flatnonzero(let_until > np.arange(first, last + 1)) + first
    here, moves = arrival.copy(), np.full(len(arrival), -1)
    going = np.arange(len(arrival))
    while len(going):
        until = free_until[here[going] - first]
        free = until > here[going]
        moves[going] += 1
        moves[going[~free]] = -1
        here[going] = until
        going = going[free & (until < arrival[going] + nights)]
    counted = pd.array(moves, dtype="Int32")
    counted[moves < 0] = pd.NA
    return pd.DataFrame({"property_name": name["property_name"].iloc[0], "day": arrival, "moves": counted})


def split_stay_offers(
    stg_properties: DataFrame, stg_rooms: DataFrame, stg_tenancies: DataFrame, nights: int = 60
) -> DataFrame:
    """Per property name and day on which it lets rooms: the fewest room changes in a stay of `nights` nights from then on.

    0 means that one room is free throughout; null means that on some night no room of that name is free.
    """
    if nights < 1:
        raise ValueError(f"a stay has at least one night, not {nights}")
    let = availability_intervals(room_lifecycle(stg_rooms, stg_properties)).select(
        "property_name", F.unix_date("avail_start").alias("day"), F.unix_date("avail_end").alias("let_until"), F.lit(None).cast("int").alias("free_until")
    )
    gaps = room_vacancy_gaps(stg_properties, stg_rooms, stg_tenancies, ["property_name", "room_id"]).select(
        "property_name", F.unix_date("gap_start").alias("day"), F.lit(None).cast("int").alias("let_until"), (F.unix_date("gap_end") + 1).alias("free_until")
    )
    by_day = let.unionByName(gaps).groupBy(*NAME_AND_DAY).agg(F.max("let_until").alias("let_until"), F.max("free_until").alias("free_until"))
    counted = by_day.groupBy("property_name").applyInPandas(lambda name: _count_moves(name, nights), "property_name string, day int, moves int")
    return counted.select("property_name", F.date_from_unix_date("day").alias("arrival_date"), "moves")
