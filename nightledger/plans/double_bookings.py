"""Which bookings each room keeps, so that no night is held twice and most booked nights remain.

This is weighted interval scheduling: the best choice up to a day either skips the last stay or keeps it on top of the
best choice up to its check-in. Spark reduces equal stays to one, deals rooms to tasks and sorts each room by check-out
day; a task then reads its rooms as a stream. It remembers one choice for each check-out day, however many bookings
a room has and however long their chains of overlaps are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.plans.bookings import live_bookings

STAY = ("room_id", "check_in_date", "check_out_date")


class _Room:
    """Best choices of one room, fed with its stays in order of check-out."""

    def __init__(self) -> None:
        self.days, self.nights, self.last = [-(2**62)], [0], [None]

    def add(self, start: int, end: int, booking: str) -> None:
        before = bisect_right(self.days, start) - 1
        held = self.nights[before] + end - start
        if held > self.nights[-1]:
            if self.days[-1] == end:
                self.nights[-1], self.last[-1] = held, (booking, before)
            else:
                self.days.append(end)
                self.nights.append(held)
                self.last.append((booking, before))

    def kept(self) -> Iterator[str]:
        at = len(self.days) - 1
        while self.last[at]:
            booking, at = self.last[at]
            yield booking


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    room, choices = None, _Room()
    for batch in batches:
        kept = []
        for room_id, start, end, booking in batch.itertuples(index=False, name=None):
            if room_id != room:
                kept.extend(choices.kept())
                room, choices = room_id, _Room()
            choices.add(start, end, booking)
        yield pd.DataFrame({"id": kept}, dtype="object")
    yield pd.DataFrame({"id": list(choices.kept())}, dtype="object")


def double_booking_cleanup(current: DataFrame) -> DataFrame:
    """One row per live booking with a room: id, room_id, both dates, and whether the room keeps it.

    `current` has one row per booking id. The nights of a room's kept bookings add up to the largest total that is
    possible without a night held twice. Of equal stays on a room the smallest id is the one that can be kept.
    """
    bookings = live_bookings(current).where("room_id is not null").select("id", *STAY)
    stays = bookings.groupBy(*STAY).agg(F.min("id").alias("id"))
    days = [F.unix_date(c).alias(c) for c in STAY[1:]]
    by_room = stays.select("room_id", *days, "id").repartition("room_id").sortWithinPartitions("room_id", "check_out_date", "check_in_date")
    kept = by_room.mapInPandas(_keep, "id string").withColumn("kept", F.lit(True))
    return bookings.join(kept, "id", "left").select("id", *STAY, F.coalesce("kept", F.lit(False)).alias("kept"))
