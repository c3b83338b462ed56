"""Alerts of streamed export lines against a replay line by line. Bookings and lines are made up for the tests."""

import datetime as dt
import json
import random
import tempfile

import pytest

from nightledger.streaming.double_bookings import _split, stream_double_booking_alerts
from portfolios import FIRST, STAYS, nights

LINES = "line_id long, collection string, exported_at timestamp_ntz, body string"


def made_up(seed, bookings, lines):
    draw = random.Random(seed)

    def booking(i):
        start = FIRST + dt.timedelta(draw.randrange(25))
        room = None if draw.random() < 0.05 else f"r{draw.randrange(4)}"
        status = draw.choice(["active", "active", "active", "cancelled"])
        return f"t{i}", room, "u", str(start), str(start + dt.timedelta(draw.randrange(-1, 9))), status, f"2029-01-{draw.randrange(10, 29)}"

    exported = [booking(i) for i in range(bookings)]
    exported[0] = (*exported[0][:-1], None)
    keys = [c.split()[0] for c in STAYS.split(", ")]
    updates = [booking(draw.randrange(bookings + 5)) for _ in range(lines)]
    updates[lines // 2] = updates[lines // 3]
    bodies = [json.dumps(dict(zip(keys, u))) for u in updates]
    bodies[7] = bodies[7][:-5]
    return exported, updates, [(i, "rooms" if i == 5 else "tenancies", dt.datetime(2029, 2, 1), b) for i, b in enumerate(bodies)]


def held(booking):
    room, start, end = booking[1], dt.date.fromisoformat(booking[3]), dt.date.fromisoformat(booking[4])
    return {(room, n) for n in nights(start, end)} if room and booking[5] != "cancelled" else set()


def replay(exported, updates):
    state, alerts = {b[0]: b for b in exported}, set()
    for line, new in enumerate(updates):
        old = state.get(new[0])
        if line in (5, 7) or (old and old[6] and new[6] < old[6]):
            continue
        state[new[0]] = new
        for other in state.values():
            shared = held(new) & held(other)
            if other is not new and shared and not (old and held(old) & held(other)):
                alerts.add((line, new[0], other[0], new[1], min(n for _, n in shared), len(shared)))
    return alerts


@pytest.mark.parametrize(("seed", "borders", "batches_per_copy"), [(1, [0, 60], 50), (2, [0, 1, 9, 33, 60], 2)])
def test_alerts_equal_a_replay_line_by_line(spark, seed, borders, batches_per_copy):
    exported, updates, lines = made_up(seed, 30, 60)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.createDataFrame(exported, STAYS)
    for start, stop in zip(borders, borders[1:]):
        spark.createDataFrame(lines[start:stop], LINES).coalesce(1).write.mode("append").parquet(f"{folder}/lines")
        # Each call restarts the stream.
        alerts = stream_double_booking_alerts(spark, base, f"{folder}/lines", f"{folder}/out", f"{folder}/checkpoint", batches_per_copy)
    rows = [tuple(a) for a in alerts.collect()]
    assert len(rows) == len(set(rows)) > 10 and set(rows) == replay(exported, updates)


def test_long_lists_of_ids_shuffle_no_bookings(spark):
    bookings = spark.range(1000).selectExpr("if(id % 10 = 0, null, cast(id as string)) as id")
    values = spark.range(500, 2000).selectExpr("cast(id as string) as id")
    maybe, others = _split(bookings, "id", values)
    assert maybe.count() == 450 and others.count() == 550
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert all("SortMergeJoin" not in part._jdf.queryExecution().executedPlan().toString() for part in (maybe, others))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
