"""Randomised checks of the interval plan against a plain set-of-days model.

Rows are made up for the tests: random leases (some deleted mid-month, some
with repeated room rows or shared names), random stays across month and year
ends (including leap days, empty, inverted, cancelled and duplicate stays).
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from nightledger.plans import occupancy, staging
from nightledger.sources.tables import Exports

P_COLS = "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"
R_COLS = "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"
T_COLS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"


def random_portfolio(seed):
    rng = random.Random(seed)
    day0 = dt.date(2027, 11, 1)

    def day(n):
        return day0 + dt.timedelta(days=n)

    props, rooms, stays = [], [], []
    for p in range(5):
        start = rng.randrange(0, 200)
        end = start + rng.randrange(-5, 500)
        deleted = day(start + rng.randrange(0, 600)).isoformat() + " 00:00:00" if rng.random() < 0.4 else None
        name = rng.choice(["Oak", "Elm", "oak"])
        props.append((f"p_{p}", name, "Town", day(start).isoformat(), day(end).isoformat(), None, deleted))
    for r in range(12):
        prop = f"p_{rng.randrange(6)}"  # p_5 does not exist
        deleted = day(rng.randrange(0, 700)).isoformat() if rng.random() < 0.3 else None
        row = (f"r_{r}", prop, "01", "studio", None, deleted)
        rooms.append(row)
        if rng.random() < 0.2:
            rooms.append(row)
    for t in range(150):
        ci = rng.randrange(-30, 700)
        co = ci + rng.choice([-2, 0, 1, 3, 10, 40, 120])
        status = rng.choice(["active", "active", "cancelled", "CANCELLED", None, "canceled"])
        row = (f"t_{t}", f"r_{rng.randrange(13)}", "u", day(ci).isoformat(), day(co).isoformat(), status, None)
        stays.append(row)
        if rng.random() < 0.1:
            stays.append(row)
    return props, rooms, stays


def model(props, rooms, stays):
    """Set-of-days model of the occupancy rules."""
    d = dt.date.fromisoformat
    nights = defaultdict(set)
    for _, room, _, ci, co, status, _ in stays:
        if (status or "").upper() == "CANCELLED" or room is None:
            continue
        a, b = d(ci), d(co)
        while a < b:
            nights[room].add(a)
            a += dt.timedelta(days=1)
    counts = defaultdict(lambda: [0, 0])
    for rid, pid, _, _, _, rdel in rooms:
        for p_id, name, _, ls, le, _, pdel in props:
            if p_id != pid:
                continue
            cut = [d(x[:10]) for x in (rdel, pdel) if x]
            day, end = d(ls), d(le)
            while day <= end:
                if all(day < c for c in cut):
                    key = (name.upper(), day.replace(day=1))
                    counts[key][1] += 1
                    counts[key][0] += day in nights[rid]
                day += dt.timedelta(days=1)
    return {k: tuple(v) for k, v in counts.items() if v[1] > 0}


@pytest.mark.parametrize("seed", range(4))
def test_month_masks_equal_set_of_days(spark, seed):
    props, rooms, stays = random_portfolio(seed)
    e = Exports(
        properties=spark.createDataFrame(props, P_COLS),
        rooms=spark.createDataFrame(rooms, R_COLS),
        tenancies=spark.createDataFrame(stays, T_COLS),
    )
    p, r, t = staging.stage_properties(e.properties), staging.stage_rooms(e.rooms), staging.stage_tenancies(e.tenancies)
    got = {
        (x.property_name, x.month): (x.occupied_room_days, x.available_room_days)
        for x in occupancy.monthly_occupancy(p, r, t).collect()
    }
    assert got == model(props, rooms, stays)
    daily = defaultdict(lambda: [0, 0])
    for x in occupancy.daily_property_occupancy(p, r, t).collect():
        key = (x.property_name, x.date.replace(day=1))
        daily[key][0] += x.occupied_rooms
        daily[key][1] += x.available_rooms
    assert {k: tuple(v) for k, v in daily.items()} == got
    totals = {x.property_name: (x.occupied_room_days, x.available_room_days) for x in occupancy.alltime_occupancy(p, r, t).collect()}
    summed = defaultdict(lambda: [0, 0])
    for (name, _), (o, a) in got.items():
        summed[name][0] += o
        summed[name][1] += a
    assert totals == {k: tuple(v) for k, v in summed.items()}
