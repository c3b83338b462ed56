"""Column expressions: the date rule, update instants, snake_case and exact rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.functions.dates import instant_micros, written_date
from nightledger.functions.text import pack_id, ratio_half_up, snake_case, snake_case_name, unpack_id, upper_or_unknown
from nightledger.operators.latest import latest_by

DATE_CASES = [
    ("2025-01-10", dt.date(2025, 1, 10)),
    ("2025-01-10T08:15:00Z", dt.date(2025, 1, 10)),
    ("2025-01-10T08:15:00.000Z", dt.date(2025, 1, 10)),
    ("2025-01-10 08:15:00", dt.date(2025, 1, 10)),
    ("2025-01-10T23:15:00-08:00", dt.date(2025, 1, 10)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2025-02-30", None),
    ("2025-05", None),
    ("2030", None),
    ("n/a", None),
    ("unknown", None),
    ("2025-05-01 14:00:00 local", None),
    ("2025-05-01 24:00:00", None),
    (" 2025-05-01", None),
    ("2025-05-1 ", None),
    ("2025-5-01 ", None),
    ("+025-05-01", None),
    ("2025-05-0a", None),
    ("2025-13-01", None),
    ("2025-05-01T", None),
    ("2025-05-01 08:15:00Z", dt.date(2025, 5, 1)),
    ("", None),
    (None, None),
]


def test_written_date(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(written_date("s")).collect()]
    assert got == [d for _, d in DATE_CASES]


INSTANT_CASES = [
    ("2025-01-10", dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)),
    ("2025-01-10T08:15:00Z", dt.datetime(2025, 1, 10, 8, 15, tzinfo=dt.timezone.utc)),
    ("2025-01-10 08:15:00", dt.datetime(2025, 1, 10, 8, 15, tzinfo=dt.timezone.utc)),
    ("2025-01-10T08:15:00.5Z", dt.datetime(2025, 1, 10, 8, 15, 0, 500000, tzinfo=dt.timezone.utc)),
    ("2025-01-10T08:15:00.123456789Z", dt.datetime(2025, 1, 10, 8, 15, 0, 123456, tzinfo=dt.timezone.utc)),
    ("2025-01-10T08:15:00+08:00", dt.datetime(2025, 1, 10, 0, 15, tzinfo=dt.timezone.utc)),
    ("2025-01-10T08:15:00-02:30", dt.datetime(2025, 1, 10, 10, 45, tzinfo=dt.timezone.utc)),
    ("2025-01-10 08:15:00.250+01:00", dt.datetime(2025, 1, 10, 7, 15, 0, 250000, tzinfo=dt.timezone.utc)),
    ("2025-02-30T00:00:00Z", None),
    ("junk", None),
]


def test_instant_micros(spark):
    df = spark.createDataFrame([(s,) for s, _ in INSTANT_CASES], "s string")
    got = [r[0] for r in df.select(instant_micros("s")).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = [None if t is None else (t - epoch) // dt.timedelta(microseconds=1) for _, t in INSTANT_CASES]
    assert got == want


@pytest.mark.parametrize(
    "raw,snake",
    [
        ("_id", "_id"),
        ("roomId", "room_id"),
        ("checkInDate", "check_in_date"),
        ("room_id", "room_id"),
        ("tenant_id", "tenant_id"),
        ("ABc", "abc"),
        ("aBC", "a_bc"),
        ("a1B", "a1_b"),
        ("deletedAt", "deleted_at"),
        ("café", "café"),
    ],
)
def test_snake_case(spark, raw, snake):
    assert snake_case_name(raw) == snake
    assert spark.createDataFrame([(raw,)], "s string").select(snake_case("s")).first()[0] == snake


def test_upper_or_unknown(spark):
    df = spark.createDataFrame([("straße",), (" norvale ",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(upper_or_unknown("s")).collect()] == ["STRASSE", " NORVALE ", "", "UNKNOWN"]


def test_ratio_half_up_is_exact(spark):
    rows = [(57, 800), (1, 3), (2, 3), (1, 8), (5, 10000 * 2), (0, 7), (7, 7), (3, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    from fractions import Fraction

    def half_up(n, d):
        if d == 0:
            return None
        q = Fraction(n, d) * 10000
        return int(q + Fraction(1, 2)) / 10000

    assert got == [half_up(n, d) for n, d in rows]
    assert got[0] == 0.0713


def test_packed_ids_are_short_and_lose_nothing(spark):
    ids = ["r_5c2170a80000d2054ac257c8", "r_5C2170A8", "r_5c2", "r_", "r", "", "é_12ab", "room 7", "ab12\n", "ÿÿ12", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack_id("id").alias("packed"))
    rows = packed.select("*", unpack_id("packed").alias("again")).collect()
    assert all(r.id == r.again for r in rows) and len({bytes(r.packed) for r in rows if r.id is not None}) == len(ids) - 1
    assert len(rows[0].packed) == 14


def test_latest_version_among_packed_and_other_ids(spark):
    rooms = ["r_12ab", "r_12", "r_1", "r_12zz", "r_12a", "R_ffff", None, "é"]
    rows = [(k, 1, a, b) for k in ("t_00", "other", None) for a in rooms for b in rooms if k != "t_00" or "é" not in (a, b)]
    df = spark.createDataFrame(rows, "id string, at int, room string, tenant string")
    found = latest_by(df, "id", ["at", "room", "tenant"], ["id", "room", "tenant"], ids=("id", "room", "tenant")).collect()
    assert set(found) == {("t_00", "r_12zz", "r_12zz"), ("other", "é", "é"), (None, "é", "é")}
