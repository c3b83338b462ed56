"""Stored bookings: a few updates are stored and shuffled as few rows, not as copies of the table."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq

from nightledger.plans import delta
from nightledger.sources.schemas import PROPERTY_FIELDS, ROOM_FIELDS, TENANCY_FIELDS
from nightledger.sources.tables import Exports
from nightledger.streaming.lines import stream_monthly_occupancy

BOOKINGS = 640
LINES = "line_id long, collection string, exported_at timestamp_ntz, body string"


def table(spark, fields, rows):
    return spark.createDataFrame([[row.get(f) for f in fields] for row in rows], ", ".join(f"`{f}` string" for f in fields))


def bookings(spark):
    day = {"roomId": "r", "checkInDate": "2030-01-01", "checkOutDate": "2030-01-03", "updatedAt": "2029-01-01", "status": "ACTIVE"}
    return table(spark, TENANCY_FIELDS, [{"_id": f"t_{i}", **day} for i in range(BOOKINGS)])


def line(spark, line_id, **record):
    # Export lines made up for the test.
    return spark.createDataFrame([(line_id, "tenancies", dt.datetime(2030, 1, 1), json.dumps(record))], LINES).coalesce(1)


def test_stream_stores_only_the_bookings_that_lines_change(spark, tmp_path):
    leased = {"_id": "p", "name": "a", "lease_start_date": "2030-01-01", "lease_end_date": "2030-01-31"}
    exports = Exports(table(spark, PROPERTY_FIELDS, [leased]), table(spark, ROOM_FIELDS, [{"_id": "r", "propertyId": "p"}]), bookings(spark))
    source, out = str(tmp_path / "lines"), tmp_path / "out"
    for line_id, last in ((1, "2030-01-11"), (2, "2030-01-06")):
        stay = {"roomId": "r", "checkInDate": "2030-01-01", "checkOutDate": last, "updatedAt": f"2030-01-0{line_id}"}
        line(spark, line_id, _id="t_7", **stay).write.mode("append").parquet(source)
        mart = stream_monthly_occupancy(spark, exports, source, str(out), str(tmp_path / "checkpoint"), batches_per_copy=2)
        nights = int(last[-2:]) - 1
        assert [tuple(r)[2:4] for r in mart.collect()] == [(31, nights)]
        files = [pq.ParquetFile(f) for f in Path(out).rglob("*.parquet")]
        stored = sum(f.metadata.num_rows for f in files if "checkInDate" in f.schema_arrow.names)
        # The second batch stores a new full copy.
        assert stored == BOOKINGS * line_id + line_id


def test_merge_leaves_no_copy_of_the_table(spark, tmp_path):
    scratch = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {f for f in scratch.rglob("*") if f.is_file()}
    path = str(tmp_path / "current")
    delta.merge_versions(spark, path, delta.base_versions(bookings(spark), "tenancies"), "tenancies")
    delta.merge_versions(spark, path, delta.delta_versions(line(spark, 1, _id="t_7", status="CANCELLED"), "tenancies"), "tenancies")
    found = {r["_id"]: r.status for r in delta.stored_raw(spark, path, "tenancies").collect()}
    assert found == {f"t_{i}": "CANCELLED" if i == 7 else "ACTIVE" for i in range(BOOKINGS)}
    assert {f for f in scratch.rglob("*") if f.is_file()} == before
