"""Scenarios with results worked out by hand: a small portfolio, then one
edge case at a time on a one-room property leased for January 2030.

All ids, names and dates are invented for these tests.
"""

import datetime as dt

import pytest

from nightledger.plans import calendar, facts, occupancy, quality, rooms, staging
from nightledger.sources.tables import Exports

D = dt.date
P_COLS = "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"
R_COLS = "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"
T_COLS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"


def exports(spark, props, rooms_, stays):
    return Exports(
        properties=spark.createDataFrame(props, P_COLS),
        rooms=spark.createDataFrame(rooms_, R_COLS),
        tenancies=spark.createDataFrame(stays, T_COLS),
    )


def staged(e: Exports):
    return (
        staging.stage_properties(e.properties),
        staging.stage_rooms(e.rooms),
        staging.stage_tenancies(e.tenancies),
    )


# Two buildings in 2031 ---------------------------------------------------------------------------


def portfolio(spark):
    """Quay Nine (two rooms, one closed in May) and the Old Mill (one room, given up in June)."""
    props = [
        ("p_quay", "Quay Nine", "Ostmark", "2031-03-10", "2031-05-20", "2031-03-01", None),
        ("p_mill", "Old Mill", "Tarnby", "2031-04-01", "2031-06-30", "2031-03-01", "2031-06-16 09:00:00"),
    ]
    rms = [
        ("r_quay_a", "p_quay", "A", "studio", "2031-03-01", None),
        ("r_quay_b", "p_quay", "B", "studio", "2031-03-01", "2031-05-01"),
        ("r_mill", "p_mill", "1", "master", "2031-03-01", None),
    ]
    spans = {
        "before_lease": ("r_quay_a", "2031-03-05", "2031-03-20", "active"),
        "called_off": ("r_quay_a", "2031-04-10", "2031-04-15", "cancelled"),
        "spring": ("r_quay_a", "2031-04-12", "2031-05-02", "active"),
        "closing": ("r_quay_b", "2031-04-20", "2031-05-10", "active"),
        "first": ("r_mill", "2031-04-01", "2031-04-11", "active"),
        "second": ("r_mill", "2031-04-08", "2031-04-18", "active"),
        "last": ("r_mill", "2031-06-10", "2031-06-25", "active"),
    }
    stays = [(i, room, f"u_{i}", a, b, status, a) for i, (room, a, b, status) in spans.items()]
    return exports(spark, props, rms, stays)


def test_portfolio_monthly_occupancy(spark):
    got = {
        (r.property_name, r.month.month): (r.occupied_room_days, r.available_room_days, r.occupancy_rate)
        for r in occupancy.monthly_occupancy(*staged(portfolio(spark))).collect()
    }
    assert got == {
        ("QUAY NINE", 3): (10, 44, 0.2273),
        ("QUAY NINE", 4): (30, 60, 0.5),
        ("QUAY NINE", 5): (1, 20, 0.05),
        ("OLD MILL", 4): (17, 30, 0.5667),
        ("OLD MILL", 5): (0, 31, 0.0),
        ("OLD MILL", 6): (6, 15, 0.4),
    }


def test_portfolio_alltime_and_ranking(spark):
    ranked = occupancy.alltime_occupancy_ranked(*staged(portfolio(spark))).orderBy("position").collect()
    assert [(r.position, r.property_name, r.occupied_room_days, r.available_room_days, r.occupancy_rate) for r in ranked] == [
        (1, "QUAY NINE", 41, 124, 0.3306),
        (2, "OLD MILL", 23, 76, 0.3026),
    ]


def test_portfolio_calendars_and_day_grain(spark):
    p, r, t = staged(portfolio(spark))
    days = [x.date for x in calendar.date_dimension(p).collect()]
    assert (len(days), min(days), max(days)) == (113, D(2031, 3, 10), D(2031, 6, 30))
    live = [x.date for x in calendar.date_spine_live(p).collect()]
    assert (len(live), max(live)) == (72, D(2031, 5, 20))
    assert rooms.daily_availability(rooms.room_lifecycle(r, p)).count() == 200
    assert occupancy.monthly_occupancy(p, r, t, calendar="live").count() == 5


def test_portfolio_facts_and_quality(spark):
    p, r, t = staged(portfolio(spark))
    f = facts.tenancy_facts(t, r, p).collect()
    assert len(f) == 7 and all(x.property_name != "UNKNOWN" for x in f)
    pairs = {(x.room_id, x.tenancy_a, x.tenancy_b, x.overlap_days) for x in quality.tenancy_overlaps(t).collect()}
    assert pairs == {("r_quay_a", "called_off", "spring", 3), ("r_mill", "first", "second", 3)}
    assert [tuple(x) for x in quality.audit_cancelled_overlaps(t).collect()] == [("r_quay_a", "called_off", "spring", 3)]
    assert [(x.id, x.lease_days_lost) for x in quality.audit_deleted_in_lease(p).collect()] == [("p_mill", 15)]
    past = {(x.id, x.nights_lost) for x in quality.audit_stays_past_deletion(t, r, p).collect()}
    assert past == {("closing", 9), ("last", 9)}


def test_far_future_check_out_adds_no_months(spark):
    e = exports(spark, [BASE_PROPERTY], [BASE_ROOM], [stay(jan(10), "9999-12-31")])
    p, r, t = staged(e)
    assert occupancy.occupancy_room_months(p, r, t).count() == 1


# Edge cases on one room leased for January 2030 ---------------------------------------------------

BASE_PROPERTY = ("p_x", "Lone Lodge", "Norvale", "2030-01-01", "2030-01-31", "2030-01-01", None)
BASE_ROOM = ("r_x", "p_x", "01-01", "standard", "2030-01-01", None)


def stay(ci, co, status="active", room="r_x", ident=None):
    return (ident or f"t_{ci}_{co}", room, "u_1", ci, co, status, "2030-01-01T00:00:00Z")


def jan(d):
    return f"2030-01-{d:02d}" if isinstance(d, int) else d


EDGE_CASES = {
    "vacant": ([], None, None, {"2030-01": (0, 31)}),
    "simple": ([stay(jan(10), jan(15))], None, None, {"2030-01": (5, 31)}),
    "back_to_back": ([stay(jan(10), jan(15)), stay(jan(15), jan(20))], None, None, {"2030-01": (10, 31)}),
    "overlap": ([stay(jan(10), jan(20)), stay(jan(15), jan(25))], None, None, {"2030-01": (15, 31)}),
    "nested": (
        [stay(jan(1), jan(30)), stay(jan(5), jan(6)), stay(jan(10), jan(12))], None, None, {"2030-01": (29, 31)},
    ),
    "beyond_lease": ([stay("2029-12-20", "2030-02-10")], None, None, {"2030-01": (31, 31)}),
    "cancelled": ([stay(jan(10), jan(15), "Cancelled")], None, None, {"2030-01": (0, 31)}),
    "null_status": ([stay(jan(10), jan(15), None)], None, None, {"2030-01": (5, 31)}),
    "misspelt_cancel": ([stay(jan(10), jan(15), "canceled")], None, None, {"2030-01": (5, 31)}),
    "no_check_out": ([stay(jan(10), None)], None, None, {"2030-01": (0, 31)}),
    "inverted": ([stay(jan(15), jan(10))], None, None, {"2030-01": (0, 31)}),
    "empty_inside": ([stay(jan(10), jan(20)), stay(jan(12), jan(12))], None, None, {"2030-01": (10, 31)}),
    "room_deleted": (
        [stay(jan(10), jan(15))], None, [("r_x", "p_x", "01-01", "standard", "2030-01-01", "2030-01-12 00:00:00")],
        {"2030-01": (2, 11)},
    ),
    "property_deleted_at_start": (
        [], [BASE_PROPERTY[:6] + ("2030-01-01T00:00:00Z",)], None, {},
    ),
    "junk_deletion": ([], None, [("r_x", "p_x", "01-01", "standard", "2030-01-01", "junk")], {"2030-01": (0, 31)}),
    "no_lease_end": ([], [("p_x", "Lone Lodge", "Norvale", "2030-01-01", None, "2030-01-01", None)], None, {}),
    "orphan_stay": ([stay(jan(10), jan(15), room="r_missing")], None, None, {"2030-01": (0, 31)}),
    "duplicate_room": ([stay(jan(10), jan(15))], None, [BASE_ROOM, BASE_ROOM], {"2030-01": (10, 62)}),
    "same_name": (
        [stay(jan(10), jan(15))],
        [BASE_PROPERTY, ("p_y",) + BASE_PROPERTY[1:]],
        [BASE_ROOM, ("r_y", "p_y", "01-01", "standard", "2030-01-01", None)],
        {"2030-01": (5, 62)},
    ),
    "uneven_months": (
        [stay("2030-02-01", "2030-02-02")],
        [("p_x", "Lone Lodge", "Norvale", "2030-01-01", "2030-02-01", "2030-01-01", None)],
        None,
        {"2030-01": (0, 31), "2030-02": (1, 1)},
    ),
}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
def test_edge_case_monthly(spark, case):
    stays, props, rms, want = EDGE_CASES[case]
    e = exports(spark, props or [BASE_PROPERTY], rms or [BASE_ROOM], stays)
    got = {
        r.month.strftime("%Y-%m"): (r.occupied_room_days, r.available_room_days)
        for r in occupancy.monthly_occupancy(*staged(e)).collect()
    }
    assert got == want


def test_edge_overlap_pairs(spark):
    def pairs(stays):
        e = exports(spark, [BASE_PROPERTY], [BASE_ROOM], stays)
        return sorted(r.overlap_days for r in quality.tenancy_overlaps(staged(e)[2]).collect())

    assert pairs([stay(jan(10), jan(15)), stay(jan(15), jan(20))]) == []
    assert pairs([stay(jan(10), jan(20)), stay(jan(15), jan(25))]) == [5]
    assert pairs([stay(jan(1), jan(30)), stay(jan(5), jan(6)), stay(jan(10), jan(12))]) == [1, 2]
    assert pairs([stay(jan(10), jan(20)), stay(jan(12), jan(12))]) == [0]
    assert pairs([stay(jan(5), jan(20)), stay(jan(15), jan(10))]) == [-5]


def test_edge_facts_keep_cancelled_and_orphans(spark):
    e = exports(spark, [BASE_PROPERTY], [BASE_ROOM, BASE_ROOM],
                [stay(jan(10), jan(15), "Cancelled"), stay(jan(10), jan(15), room="r_missing", ident="t_orphan")])
    rows = facts.tenancy_facts(*[staged(e)[i] for i in (2, 1, 0)]).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert len(by_id["t_orphan"]) == 1 and by_id["t_orphan"][0].property_name == "UNKNOWN"
    assert len([r for r in rows if r.id != "t_orphan"]) == 2


def test_edge_junk_deletion_flag_and_strict_mode(spark):
    e = exports(spark, [BASE_PROPERTY], [("r_x", "p_x", "01-01", "standard", "2030-01-01", "junk")], [])
    row = staging.stage_rooms(e.rooms).first()
    assert row.is_deleted is True and row.deleted_at is None
    with pytest.raises(Exception, match="junk"):
        staging.stage_rooms(e.rooms, strict=True).collect()


def test_edge_uneven_months_alltime(spark):
    stays, props, _, _ = EDGE_CASES["uneven_months"]
    e = exports(spark, props, [BASE_ROOM], stays)
    row = occupancy.alltime_occupancy(*staged(e)).first()
    assert (row.occupied_room_days, row.available_room_days, row.occupancy_rate) == (1, 32, 0.0313)


def test_edge_live_calendar_drops_deleted_property(spark):
    e = exports(spark, [BASE_PROPERTY[:6] + ("2030-01-21 00:00:00",)], [BASE_ROOM], [])
    p, r, t = staged(e)
    assert [(x.occupied_room_days, x.available_room_days) for x in occupancy.monthly_occupancy(p, r, t).collect()] == [
        (0, 20)
    ]
    assert occupancy.monthly_occupancy(p, r, t, calendar="live").count() == 0


def test_adding_repeated_or_cancelled_booking_changes_nothing(spark):
    base = [stay(jan(3), jan(9)), stay(jan(20), "2030-02-05")]
    extra = base + [base[0], stay(jan(1), jan(31), "CANCELLED", ident="t_c")]

    def result(stays):
        e = exports(spark, [BASE_PROPERTY], [BASE_ROOM], stays)
        return sorted(tuple(r) for r in occupancy.monthly_occupancy(*staged(e)).collect())

    assert result(base) == result(extra)
