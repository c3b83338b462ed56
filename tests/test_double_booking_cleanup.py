"""Bookings kept per room against every possible choice, on made-up portfolios."""

from collections import defaultdict
from itertools import combinations

import pytest

from nightledger.plans.double_bookings import double_booking_cleanup
from portfolios import live, nights, portfolio


def most_nights(stays):
    held = [nights(*s) for s in stays]
    choices = (c for n in range(len(held) + 1) for c in combinations(held, n))
    return max(sum(map(len, c)) for c in choices if len(set().union(*c)) == sum(map(len, c)))


@pytest.mark.parametrize(("seed", "rooms", "bookings"), [(1, 12, 110), (2, 3, 30), (3, 40, 60), (4, 2, 0)])
def test_rooms_keep_most_nights(spark, seed, rooms, bookings):
    current = portfolio(spark, seed, rooms, bookings)[2]
    expected = {b.id: (b.room_id, b.check_in_date, b.check_out_date) for b in live(current) if b.room_id}
    cleaned = double_booking_cleanup(current)
    rows = cleaned.collect()
    assert {r.id: (r.room_id, r.check_in_date, r.check_out_date) for r in rows} == expected and len(rows) == len(expected)
    by_room = defaultdict(list)
    for r in rows:
        by_room[r.room_id].append(r)
    for stays in by_room.values():
        kept = [nights(r.check_in_date, r.check_out_date) for r in stays if r.kept]
        assert len(set().union(*kept)) == sum(map(len, kept)), "a night is held twice"
        assert sum(map(len, kept)) == most_nights([(r.check_in_date, r.check_out_date) for r in stays])


def test_long_chain_and_second_cleaning(spark):
    # Every stay of 3 nights overlaps the next one by a night, over all batches that a task reads.
    chain = spark.range(30_000).selectExpr(
        "concat('t', id) id", "'r1' room_id", "date_add(date'1990-01-01', int(id * 2)) check_in_date",
        "date_add(date'1990-01-01', int(id * 2 + 3)) check_out_date", "'ACTIVE' status",
    )
    kept = double_booking_cleanup(chain).where("kept")
    assert kept.count() == 15_000
    assert double_booking_cleanup(kept.selectExpr("*", "'ACTIVE' status").drop("kept")).where("not kept").isEmpty()
