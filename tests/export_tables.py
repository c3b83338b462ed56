"""Helpers for tests over the export tables."""

import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
EXPORT_TABLES = ("property_export", "room_export", "tenancy_export", "export_lines")


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_over(folder: str):
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows):
    from collections import Counter

    return Counter(tuple(normalise(v) for v in row) for row in rows)
