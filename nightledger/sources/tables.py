"""Reading the export tables from a folder of Parquet files.

A source folder holds one Parquet table per export: ``property_export``,
``room_export``, ``tenancy_export`` (document exports with every field as
text) and ``export_lines`` (a later delta export, one raw JSON line per row).
Only the columns a plan uses are read: Catalyst prunes the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.schemas import PROPERTY_FIELDS, ROOM_FIELDS, TENANCY_FIELDS

PROPERTY_EXPORT = "property_export"
ROOM_EXPORT = "room_export"
TENANCY_EXPORT = "tenancy_export"
EXPORT_LINES = "export_lines"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Exports:
    """The three raw document exports."""

    properties: DataFrame
    rooms: DataFrame
    tenancies: DataFrame


def load_exports(spark: SparkSession, source_dir: str) -> Exports:
    return Exports(
        properties=read_table(spark, source_dir, PROPERTY_EXPORT).select(*PROPERTY_FIELDS),
        rooms=read_table(spark, source_dir, ROOM_EXPORT).select(*ROOM_FIELDS),
        tenancies=read_table(spark, source_dir, TENANCY_EXPORT).select(*TENANCY_FIELDS),
    )


def load_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EXPORT_LINES).select("line_id", "collection", "exported_at", "body")
