"""Changes through a delta, the stored mart and the erasure of tenants."""

import json
import os
from collections import Counter

import pytest

from export_tables import as_bag, data_dir
from nightledger.plans import changes, delta, erasure
from nightledger.plans.occupancy import monthly_occupancy
from nightledger.sources.tables import load_export_lines, load_exports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    folder = data_dir(request.param)
    return load_exports(spark, folder), load_export_lines(spark, folder)


def room_nights(properties, rooms, stays):
    """Sets of available and occupied (name, room, day), day by day."""
    import datetime as dt

    by_id, nights = {}, set()
    for p in properties.collect():
        by_id.setdefault(p.id, []).append(p)
    for s in stays.collect():
        if s.status != "CANCELLED" and s.check_in_date and s.check_out_date:
            last = min(s.check_out_date, dt.date(2045, 1, 1))
            nights |= {(s.room_id, s.check_in_date + dt.timedelta(d)) for d in range((last - s.check_in_date).days)}
    free = set()
    for r in rooms.collect():
        for p in by_id.get(r.property_id, []):
            if p.lease_start_date and p.lease_end_date:
                end = min(d for d in (p.lease_end_date + dt.timedelta(1), r.deleted_at, p.deleted_at) if d)
                free |= {(p.property_name, r.id, p.lease_start_date + dt.timedelta(d)) for d in range((end - p.lease_start_date).days)}
    return free, {t for t in free if t[1:] in nights}


def test_change_report_equals_sets_of_days(spark, tables):
    exports, lines = tables
    none = lines.where("false")
    before, after = (
        room_nights(delta.post_delta_inputs(exports, some)[0], *delta.post_delta_inputs(exports, some)[1:]) for some in (none, lines)
    )
    expected = Counter()
    for i, kind in enumerate(("available", "occupied")):
        for change, days in (("gained", after[i] - before[i]), ("lost", before[i] - after[i])):
            for name, _, day in days:
                expected[name, day.replace(day=1), f"{kind}_{change}"] += 1
    found = Counter()
    for row in changes.occupancy_change_report(exports, lines).collect():
        found.update({(row.property_name, row.month, c): row[c] for c in row.__fields__[2:]})
    assert +found == expected and expected
    assert changes.occupancy_change_report(exports, none).count() == 0


def test_long_deltas_find_the_same_nights_with_one_shuffle_of_bookings(tables):
    exports, lines = tables
    listed, all_bookings = (changes.touched_rooms(exports, lines, short_delta) for short_delta in (10**9, 0))
    assert as_bag(listed.nights.collect()) == as_bag(all_bookings.nights.collect()) and not listed.nights.isEmpty()
    plan = changes.stays_in_both_states(exports.tenancies, lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


def test_refreshed_mart_equals_a_rebuild_and_leaves_other_files(spark, tables, tmp_path):
    exports, lines = tables
    changes.build_monthly_mart(spark, exports, str(tmp_path))
    old = files(tmp_path)
    for some in (lines.where("line_id % 2 = 0"), lines, lines, lines.where("line_id % 3 = 0")):
        found = changes.refresh_monthly_mart(spark, exports, some, str(tmp_path))
        assert as_bag(found.collect()) == as_bag(monthly_occupancy(*delta.post_delta_inputs(exports, some)).collect())
    assert old.items() <= files(tmp_path).items()


def test_refresh_empties_a_month_that_lost_its_only_room(spark, tmp_path):
    # Exports and lines made up for the test.
    import datetime as dt

    from nightledger.sources.tables import Exports

    exports = Exports(
        spark.createDataFrame([("p", "Wren", "Elm", "2030-01-01", "2030-02-28", None, None)], "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"),
        spark.createDataFrame([("r", "p", "1", "studio", "2029-01-01", None)], "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"),
        spark.createDataFrame([], "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"),
    )
    body = json.dumps({"_id": "r", "propertyId": "p", "updatedAt": "2030-01-05", "deletedAt": "2030-01-11"})
    lines = spark.createDataFrame([(1, "rooms", dt.datetime(2030, 1, 5), body)], "line_id long, collection string, exported_at timestamp_ntz, body string")
    changes.build_monthly_mart(spark, exports, str(tmp_path))
    assert changes.read_monthly_mart(spark, str(tmp_path)).count() == 2
    found = changes.refresh_monthly_mart(spark, exports, lines, str(tmp_path)).collect()
    assert [(r.month, r.available_room_days) for r in found] == [(dt.date(2030, 1, 1), 10)]


def test_erasure_removes_listed_tenants_and_nothing_else(spark, tables, tmp_path):
    exports, lines = tables
    erased = exports.tenancies.select("tenant_id").where("tenant_id like '%a'").distinct()
    listed = {r.tenant_id for r in erased.collect()}
    bookings, body = exports.tenancies, {r.line_id: r.body for r in lines.collect()}
    for run in range(2):
        bookings, lines = erasure.erase_tenants(bookings, lines, erased, str(tmp_path / str(run)))
        expected = Counter(tuple(None if c == "tenant_id" and r[c] in listed else r[c] for c in r.__fields__) for r in exports.tenancies.collect())
        assert Counter(tuple(r) for r in bookings.collect()) == expected
        new = {r.line_id: r.body for r in lines.collect()}
        assert new.keys() == body.keys()
        assert run == 0 or new == before_second
        before_second = new
    for line, text in body.items():
        held = [i for i in listed if f'"{i}"' in text]
        if not held:
            assert new[line] == text
        else:
            assert new[line] in ("", text.replace(f'"{held[0]}"', "null"))


@pytest.mark.parametrize(("text", "expected"), [
    ('{"a":1 , "tenantId" : "u" ,"b":{"tenant_id":"u"}}', '{"a":1 , "tenantId" : null ,"b":{"tenant_id":"u"}}'),
    (' {"tenant_id":"\\u0075\\"","c":"\\u00e9é"} ', ' {"tenant_id":null,"c":"\\u00e9é"} '),
    ("{}", "{}"),
])
def test_only_the_tenants_value_changes(text, expected):
    assert erasure.with_null_tenant(text) == expected
