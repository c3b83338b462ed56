"""Relocation plans against the rules, night by night, on made-up portfolios."""

import datetime as dt
import random

import pandas as pd
import pytest

from nightledger.plans import staging
from nightledger.plans.relocation import _share_out, relocate_displaced_stays

FROM = dt.date(2030, 1, 10)


def nights(start, stop):
    return {start + dt.timedelta(d) for d in range((stop - start).days)}


@pytest.mark.parametrize(("seed", "rooms", "bookings"), [(1, 10, 25), (2, 24, 90), (3, 6, 0)])
def test_plan_keeps_the_rules(spark, seed, rooms, bookings):
    draw, first = random.Random(seed), dt.date(2030, 1, 1)

    def day(most):
        return first + dt.timedelta(draw.randrange(most))

    houses = [(f"p{i}", f"House {i}", ["Elm", "Ash", None][i % 3], "2030-01-01", "2030-03-01", None, str(day(50)) if i == 3 else None) for i in range(5)]
    flats = [(f"r{i}", f"p{draw.randrange(5)}", str(i), draw.choice(["studio", "master"]), None, str(day(40)) if draw.random() < 0.4 else None) for i in range(rooms)]
    flats += [(f"r{i}", f"p{draw.randrange(5)}", str(i), "studio", None, None) for i in range(0, rooms, 5)]
    stays = []
    for i in range(bookings):
        start = day(50)
        stays.append((f"t{i}", f"r{draw.randrange(rooms)}", "u", str(start), str(start + dt.timedelta(draw.randrange(12))), draw.choice(["active", "active", "cancelled"]), None))
    properties = staging.stage_properties(spark.createDataFrame(houses, "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"))
    staged_rooms = staging.stage_rooms(spark.createDataFrame(flats, "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"))
    current = staging.stage_tenancies(spark.createDataFrame(stays, "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"))

    house = {p.id: p for p in properties.collect()}
    kinds, free, deleted = {}, {}, {}
    for r in staged_rooms.collect():
        p = house[r.property_id]
        kinds.setdefault(r.id, set()).add((r.room_type, p.property_city))
        gone = [d for d in (r.deleted_at, p.deleted_at) if d]
        deleted[r.id] = min([*gone, deleted.get(r.id, dt.date.max)])
        free.setdefault(r.id, set()).update(nights(p.lease_start_date, min([p.lease_end_date + dt.timedelta(1), *gone])))
    displaced = {}
    for s in current.collect():
        if s.status != "CANCELLED" and s.check_in_date < s.check_out_date:
            free[s.room_id] -= nights(s.check_in_date, s.check_out_date)
            move = max(s.check_in_date, FROM, deleted[s.room_id])
            if deleted[s.room_id] != dt.date.max and move < s.check_out_date:
                displaced[s.id] = (s.room_id, move, s.check_out_date)

    plan = relocate_displaced_stays(current, staged_rooms, properties, FROM).collect()
    assert {r.id: (r.room_id, r.move_from, r.check_out_date) for r in plan} == displaced and len(plan) == len(displaced)
    assert bool(plan) == bool(bookings)
    for r in plan:
        if r.new_room_id:
            held = nights(r.move_from, r.check_out_date)
            assert r.new_room_id != r.room_id and kinds[r.new_room_id] & kinds[r.room_id]
            assert held <= free[r.new_room_id], "a room is taken twice or can't be let"
            free[r.new_room_id] -= held
    for r in plan:
        if not r.new_room_id:
            held = nights(r.move_from, r.check_out_date)
            assert not [room for room, open_nights in free.items() if kinds[room] & kinds[r.room_id] and held <= open_nights]


def test_equal_stays_are_planned_as_one_count():
    # Days are numbers here: stays from day 5 to 9, and gaps from day 0 to 7, 9 and 20.
    counts = pd.DataFrame(
        [(5, 9, 10**9, False), (9, 20, 10**6, False), (0, 7, 10**9, True), (0, 9, 10**6, True), (0, 20, 10**7, True)],
        columns=["start", "end", "rows", "is_gap"],
    )
    shares = _share_out(("studio", "ELM"), counts)[["move_from", "check_out_date", "gap_end", "first", "last"]]
    # The later stays get what the earlier ones leave of the longest gaps.
    assert shares.values.tolist() == [[5, 9, 9, 1, 10**6], [5, 9, 20, 10**6 + 1, 11 * 10**6], [9, 20, 20, 1, 10**6]]
