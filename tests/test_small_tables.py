"""Corner cases of profiles, streams and learning jobs on small tables that the tests invent."""

import datetime as dt

from nightledger.plans import models, quality, staging
from nightledger.streaming.lines import hourly_counts, raw_delta_table

LINES = "line_id long, collection string, exported_at timestamp_ntz, body string"
ROOMS = "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"
PROPERTIES = "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"
STAYS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"


def test_profile_of_empty_tables_lists_their_columns(spark):
    rooms = spark.createDataFrame([("r1", None), ("r2", None)], "_id string, type string")
    empty = spark.createDataFrame([], "_id string")
    got = {tuple(r) for r in quality.export_profile(empty, rooms, empty).collect()}
    assert got == {
        ("property_export", "_id", 0, 0, 0, None),
        ("tenancy_export", "_id", 0, 0, 0, None),
        ("room_export", "_id", 2, 0, 2, 2),
        ("room_export", "type", 2, 2, 0, None),
    }


def test_hours_ignore_clock_changes_of_the_session(spark):
    # 02:30 does not exist in New York on this day.
    lines = spark.createDataFrame([(1, "rooms", dt.datetime(2025, 3, 9, 2, 30), '{"_id": "r1"}')], LINES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r) for r in hourly_counts(lines).collect()] == [(dt.datetime(2025, 3, 9, 2), "rooms", 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_raw_delta_keeps_undeclared_keys(spark):
    body = '{"_id": "r1", "roomSource": "import", "floor": 2, "type": "studio"}'
    lines = spark.createDataFrame([(1, "rooms", dt.datetime(2025, 3, 9), body)], LINES)
    row = raw_delta_table(lines, "rooms").first()
    assert row.type == "studio" and {tuple(f) for f in row.other_fields} == {("room_source", "import"), ("floor", "2")}


def test_bookings_count_once_in_rooms_of_several_properties(spark):
    rooms = spark.createDataFrame([("r1", "p1", "1", None, None, None), ("r1", "p2", "1", None, None, None), ("r2", "p1", "2", None, None, None)], ROOMS)
    properties = spark.createDataFrame([], PROPERTIES)
    stays = [("s1", "r1", "t1", "2030-01-01", "2030-01-03", "active", None), ("s2", "r2", "t1", "2030-02-01", "2030-02-09", "active", None), ("s3", None, "t2", "2030-02-01", "2030-02-02", "cancelled", None)]
    staged = staging.stage_tenancies(spark.createDataFrame(stays, STAYS))
    got = {r.tenant_id: (r.bookings, r.mean_nights, r.properties, r.cancel_share) for r in models.tenant_features(staged, staging.stage_rooms(rooms), staging.stage_properties(properties)).collect()}
    assert got == {"t1": (2, 5.0, 2, 0.0), "t2": (1, 0.0, 0, 1.0)}


def test_no_forecast_after_the_lease(spark):
    months = [("Oak", dt.date(2030, m, 1), 10, 5) for m in range(1, 6)] + [("Elm", dt.date(2030, m, 1), 10, 2) for m in range(1, 4)]
    monthly = spark.createDataFrame(months, "property_name string, month date, available_room_days long, occupied_room_days long")
    got = {(r.property_name, r.month.month): r.forecast_rate for r in models.occupancy_forecast(monthly, dt.date(2030, 4, 15)).collect()}
    assert got == {("Oak", 4): 0.5, ("Oak", 5): 0.5}
