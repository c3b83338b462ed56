"""Room changes of long stays against a search over all rooms, night by night, on made-up portfolios."""

import datetime as dt
from collections import defaultdict

import pytest

from nightledger.plans.rooms import daily_availability, room_lifecycle
from nightledger.plans.split_stays import split_stay_offers
from portfolios import live, nights, portfolio


def fewest_moves(free, arrival, length):
    """Fewest changes to end each night in each room that is free then."""
    moves = {room: 0 for room, days in free.items() if arrival in days}
    for n in range(1, length):
        night, least = arrival + dt.timedelta(n), min(moves.values(), default=None)
        moves = {room: min(moves.get(room, least + 1), least + 1) for room, days in free.items() if night in days} if moves else {}
    return min(moves.values(), default=None)


@pytest.mark.parametrize(("seed", "rooms", "bookings", "length"), [(1, 9, 60, 14), (2, 20, 160, 9), (3, 4, 0, 30), (4, 6, 40, 1)])
def test_moves_are_fewest(spark, seed, rooms, bookings, length):
    properties, flats, stays = portfolio(spark, seed, rooms, bookings)
    held = defaultdict(set)
    for b in live(stays):
        held[b.room_id] |= nights(b.check_in_date, b.check_out_date)
    free, arrivals = defaultdict(lambda: defaultdict(set)), set()
    for a in daily_availability(room_lifecycle(flats, properties)).collect():
        arrivals.add((a.property_name, a.date))
        if a.date not in held[a.room_id]:
            free[a.property_name][a.room_id].add(a.date)
    rows = split_stay_offers(properties, flats, stays, length).collect()
    assert len(rows) == len(arrivals)
    assert {(r.property_name, r.arrival_date): r.moves for r in rows} == {(n, d): fewest_moves(free[n], d, length) for n, d in arrivals}
