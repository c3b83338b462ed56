"""Hot keys: one room and one tenant each hold about a third of the bookings.

Results must stay whole and exact; they are compared with brute force. The
rows are made up for the test.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from nightledger.plans import bookings, quality
from nightledger.plans.staging import stage_tenancies

T_COLS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"
DAY0 = dt.date(2031, 1, 1)


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(11)
    rows = []
    for i in range(900):
        room = "r_hot" if i % 3 == 0 else f"r_{rng.randrange(40)}"
        tenant = "u_hot" if i % 3 == 1 else f"u_{rng.randrange(200)}"
        ci = DAY0 + dt.timedelta(days=rng.randrange(400))
        co = ci + dt.timedelta(days=rng.choice([1, 2, 3, 7, 14, 30]))
        rows.append((f"t_{i:04d}", room, tenant, ci.isoformat(), co.isoformat(), "active", ci.isoformat()))
    return rows


def parsed(rows):
    return [(r[0], r[1], r[2], dt.date.fromisoformat(r[3]), dt.date.fromisoformat(r[4])) for r in rows]


def test_overlap_pairs_on_hot_room(spark, skewed_rows):
    staged = stage_tenancies(spark.createDataFrame(skewed_rows, T_COLS))
    got = {(r.tenancy_a, r.tenancy_b, r.overlap_days) for r in quality.tenancy_overlaps(staged).collect()}
    rows = parsed(skewed_rows)
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and a[3] < b[4] and b[3] < a[4]:
                x, y = (a, b) if a[0] < b[0] else (b, a)
                want.add((x[0], y[0], (min(a[4], b[4]) - max(a[3], b[3])).days))
    assert got == want
    assert sum(1 for p in want if p[0] in {r[0] for r in rows if r[1] == "r_hot"}) > 100


def merge(intervals, touching=True):
    out = []
    for s, e in sorted(intervals):
        if out and (s <= out[-1][1] if touching else s < out[-1][1]):
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return out


def test_runs_and_spells_on_hot_keys(spark, skewed_rows):
    staged = stage_tenancies(spark.createDataFrame(skewed_rows, T_COLS))
    rows = parsed(skewed_rows)
    runs = {(r.run_start, r.run_end, r.bookings) for r in quality.room_occupied_runs(staged).where("room_id = 'r_hot'").collect()}
    assert runs == {(s, e, n) for s, e, n in merge([(r[3], r[4]) for r in rows if r[1] == "r_hot"])}
    current = bookings.current_tenancies(spark.createDataFrame(skewed_rows, T_COLS))
    spells = {
        (r.spell_start, r.spell_end, r.stays)
        for r in bookings.continuous_residence_spells(current).where("tenant_id = 'u_hot'").collect()
    }
    assert spells == {(s, e, n) for s, e, n in merge([(r[3], r[4]) for r in rows if r[2] == "u_hot"])}


def test_double_booked_nights_on_hot_room(spark, skewed_rows):
    staged = stage_tenancies(spark.createDataFrame(skewed_rows, T_COLS))
    per_night = defaultdict(int)
    for _, room, _, ci, co in parsed(skewed_rows):
        if room != "r_hot":
            continue
        d = ci
        while d < co:
            per_night[d] += 1
            d += dt.timedelta(days=1)
    want = defaultdict(lambda: [0, 0])
    for d, c in per_night.items():
        m = d.replace(day=1)
        want[m][0] += c >= 2
        want[m][1] = max(want[m][1], c)
    want = {m: tuple(v) for m, v in want.items() if v[0] > 0}
    got = {
        r.month: (r.double_booked_nights, r.max_concurrent)
        for r in quality.double_booked_nights(staged).where("room_id = 'r_hot'").collect()
    }
    assert got == want
