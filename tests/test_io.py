"""JSONL loading, versioned publication and the partitioned facts export.

The JSONL lines written here are made up for the tests, including one
deliberately truncated line.
"""

import datetime as dt
import json
import os
import tempfile
import time

import pytest

from nightledger.plans import pipeline
from nightledger.plans.facts import read_partitioned_facts, write_partitioned_facts
from nightledger.sources import catalog
from nightledger.sources.export_lines import delta_records
from nightledger.sources.jsonl import load_raw


def write_jsonl(folder, name, rows, raw_lines=()):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part-0.jsonl", "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
        for line in raw_lines:
            fh.write(line + "\n")


def sample_exports(folder, bad_line=False):
    write_jsonl(folder, "properties", [
        {"_id": "p_1", "name": "Wren Row", "city": "Elmsby", "lease_start_date": "2030-01-01",
         "lease_end_date": "2030-03-31", "updatedAt": "2030-01-01T00:00:00Z"},
    ])
    write_jsonl(folder, "rooms", [
        {"_id": "r_1", "propertyId": "p_1", "room_number": "01-01", "type": "studio",
         "updatedAt": "2030-01-01T00:00:00Z", "deletedAt": None},
        {"_id": "r_2", "propertyId": "p_1", "room_number": "01-02", "type": None, "updatedAt": "2030-01-01"},
    ])
    write_jsonl(
        folder,
        "tenancies",
        [
            {"_id": "t_1", "roomId": "r_1", "tenant_id": "u_1", "checkInDate": "2030-01-05",
             "checkOutDate": "2030-01-09", "status": "active", "updatedAt": "2030-01-05T00:00:00Z"},
            {"_id": "t_2", "roomId": "r_2", "tenant_id": None, "checkInDate": "2030-02-01",
             "checkOutDate": "2030-02-11", "status": "Cancelled"},
        ],
        ['{"_id": "t_3", "roomId": "r_1", "checkInD'] if bad_line else (),
    )


def test_load_declares_all_columns_and_snake_cases(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_exports(folder)
    props = load_raw(spark, folder, "properties")
    assert props.columns == ["_id", "name", "city", "lease_start_date", "lease_end_date", "updated_at", "deleted_at"]
    assert props.first().deleted_at is None
    rooms_ = load_raw(spark, folder, "rooms").orderBy("_id").collect()
    assert [r.deleted_at for r in rooms_] == [None, None] and rooms_[1].type is None


def test_malformed_line_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_exports(folder, bad_line=True)
    with pytest.raises(Exception):
        load_raw(spark, folder, "tenancies").collect()


def test_ingest_twice_equals_one_load(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_exports(folder)
    target = f"{folder}/warehouse"
    first = sorted(tuple(r) for r in pipeline.ingest_export_files(spark, folder, target).collect())
    second = sorted(tuple(r) for r in pipeline.ingest_export_files(spark, folder, target).collect())
    assert first == second and len(first) == 2
    assert first[0] == ("t_1", "r_1", "u_1", "2030-01-05", "2030-01-09", "active", "2030-01-05T00:00:00Z")


def test_full_refresh_is_idempotent_and_skips_uncommitted_versions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_exports(folder)
    target = f"{folder}/warehouse"
    one = {r.relation: r.rows for r in pipeline.full_refresh(spark, folder, target).collect()}
    # A stopped run leaves a version folder without its commit marker; readers ignore it.
    os.makedirs(f"{target}/marts/fm_occupancy_rate/v=99999999999999999999-stopped")
    two = {r.relation: r.rows for r in pipeline.full_refresh(spark, folder, target).collect()}
    assert one == two
    assert one["fd_tenancies"] == 2 and one["dim_date"] == 90 and one["fsum_occupancy_rate"] == 1
    monthly = spark.table("marts.fm_occupancy_rate").orderBy("month").collect()
    assert [(r.occupied_room_days, r.available_room_days) for r in monthly] == [(4, 62), (0, 56), (0, 62)]
    assert catalog.current_version_path(spark, f"{target}/marts/fm_occupancy_rate").endswith(
        catalog.committed_versions(spark, f"{target}/marts/fm_occupancy_rate")[-1]
    )


def test_partitioned_facts_rerun_replaces(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts = spark.createDataFrame(
        [("t_1", "u_1", "2030-01-05", "2030-01-09", "ACTIVE", "2030-01-05", "r_1", "2030-01-01", "A", "B"),
         ("t_2", None, None, None, "UNKNOWN", None, None, None, "UNKNOWN", "UNKNOWN")],
        "id string, tenant_id string, check_in_date string, check_out_date string, status string, updated_at string,"
        " room_id string, room_updated_at string, property_name string, property_city string",
    )
    for c in ("check_in_date", "check_out_date", "updated_at", "room_updated_at"):
        facts = facts.withColumn(c, facts[c].cast("date"))
    path = f"{folder}/facts"
    write_partitioned_facts(facts, path)
    write_partitioned_facts(facts, path)
    back = read_partitioned_facts(spark, path).collect()
    assert len(back) == 2
    months = {r.id: r.check_in_month for r in back}
    assert str(months["t_1"]) == "2030-01-01" and months["t_2"] is None
    assert sorted(d for d in os.listdir(path) if d.startswith("check_in_month=")) == [
        "check_in_month=2030-01-01",
        "check_in_month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_stored_merge_equals_direct_and_is_idempotent(spark):
    from collections import Counter

    from export_tables import data_dir
    from nightledger.plans import delta
    from nightledger.sources.tables import load_export_lines, load_exports

    folder = data_dir("sf0.001")
    e, lines = load_exports(spark, folder), load_export_lines(spark, folder)
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/current_rooms"
    stored = Counter(tuple(r) for r in delta.current_after_delta_stored(spark, table, e.rooms, lines, "rooms").collect())
    direct = Counter(tuple(r) for r in delta.current_after_delta(e.rooms, lines, "rooms").collect())
    assert stored == direct
    delta.merge_versions(spark, table, delta.delta_versions(lines, "rooms"), "rooms")
    again = Counter(tuple(r) for r in delta.stored_current(spark, table, "rooms").collect())
    assert again == direct


def test_inferred_load_types_columns_by_every_value(spark, tmp_path):
    from nightledger.sources.inferred import load_inferred

    write_jsonl(str(tmp_path), "rooms", [
        {"_id": "r_1", "day": "2030-01-01", "at": "2030-01-01", "odd": "2030-01-01", "a.b `c`": "x", "none": None},
        {"_id": "r_2", "day": None, "at": "2030-01-01T10:00:00+08:00", "odd": "2030-02-30", "floor": 3, "deep": {"a": [1]}},
        {"_id": "r_2", "day": "2030-01-02", "at": "2030-01-01 10:00:00.5"},
    ], ["", "   "])
    for _ in range(2):
        found = load_inferred(spark, str(tmp_path / "rooms"), str(tmp_path / "tables"), "rooms_found")
    assert {tuple(r) for r in found.collect()} == {
        ("_id", "string", 3), ("day", "date", 2), ("at", "timestamp", 3), ("odd", "string", 2), ("floor", "string", 1),
        ("deep", "string", 1), ("a.b `c`", "string", 1),
    }
    stored = catalog.read_current(spark, str(tmp_path / "tables"), "inferred", "rooms_found")
    assert stored.count() == 3
    assert stored.selectExpr("min(unix_micros(at))", "max(deep)").first() == (1893456000000000, '{"a":[1]}')


def test_line_with_a_million_blanks_is_read_at_once(spark, tmp_path):
    blanks = " " * 1_000_000
    write_jsonl(str(tmp_path), "rooms", [{"_id": "r_1", "type": f"a{blanks}b"}], [blanks + '{"_id": "r_2"}' + blanks])
    started = time.monotonic()
    assert {len(r.type or "") for r in load_raw(spark, str(tmp_path), "rooms").collect()} == {0, 1_000_002}
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("line", ['{"_id": "a"} {"_id": "b"}', '{"_id": "a"} more', '{"_id": "a"', "7"])
def test_line_that_is_not_one_object_fails_the_load(spark, tmp_path, line):
    (tmp_path / "rooms").mkdir()
    # Deliberately damaged lines, made up for the test.
    (tmp_path / "rooms" / "1.jsonl").write_text('{"_id": "ok"}\n' + line + "\n")
    with pytest.raises(Exception, match="not exactly one JSON object"):
        load_raw(spark, str(tmp_path), "rooms").collect()


def test_delta_lines_with_numeric_and_unreadable_update_times(spark):
    # Export lines made up for the test.
    bodies = ['{"_id": "a", "updatedAt": 1767225600000}', '{"_id": "b", "updatedAt": "soon"}', '{"_id": "c"}']
    lines = spark.createDataFrame(
        [(i, "rooms", dt.datetime(2026, 1, 2), body) for i, body in enumerate(bodies)],
        "line_id long, collection string, exported_at timestamp_ntz, body string",
    )
    got = {r["_id"]: (r.updatedAt, r.instant) for r in delta_records(lines, "rooms").collect()}
    day = 86_400_000_000
    first = 1_767_225_600_000_000
    assert got == {"a": ("2026-01-01", first), "b": ("soon", first + day), "c": (None, first + day)}
