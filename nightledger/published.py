"""Jobs that also publish their result: staging as views, marts and calendars as tables, bad lines as a quarantine table.

Each takes the folder to publish under; by default that is one fixed folder in the session's shared checkpoint folder,
and without such a folder the job fails. A rerun replaces what the job published before, in one step, so readers never
see half a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger import jobs
from nightledger.session import require_checkpoint_dir
from nightledger.sources import catalog, export_lines
from nightledger.sources.schemas import COLLECTION_FIELDS
from nightledger.sources.tables import load_export_lines

RAW, STAGING, MARTS = "raw", "staging", "marts"


def _table(df: DataFrame, namespace: str, name: str, target: str | None) -> DataFrame:
    """Publish `df` as namespace.name and read it back."""
    spark = df.sparkSession
    root = target or f"{require_checkpoint_dir(spark)}/nightledger/published"
    return spark.read.schema(df.schema).parquet(catalog.publish(df, root, namespace, name))


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stage_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(jobs.stage_properties(spark, source_dir), "stg_properties")


def stage_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(jobs.stage_rooms(spark, source_dir), "stg_rooms")


def stage_tenancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(jobs.stage_tenancies(spark, source_dir), "stg_tenancies")


def date_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _table(jobs.date_dimension(spark, source_dir), STAGING, "dim_date", target)


def tenancy_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _table(jobs.tenancy_facts(spark, source_dir), MARTS, "fd_tenancies", target)


def tenancy_facts_current(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _table(jobs.tenancy_facts_current(spark, source_dir), MARTS, "fd_tenancies_current", target)


def monthly_occupancy(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _table(jobs.monthly_occupancy(spark, source_dir), MARTS, "fm_occupancy_rate", target)


def alltime_occupancy(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _table(jobs.alltime_occupancy(spark, source_dir), MARTS, "fsum_occupancy_rate", target)


def quarantine_export_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One verdict for each line; bad lines go to raw.quarantined_lines, good ones on to raw.delta_<collection>."""
    lines = load_export_lines(spark, source_dir)
    _table(export_lines.quarantined_lines(lines), RAW, "quarantined_lines", target)
    for collection in COLLECTION_FIELDS:
        _table(export_lines.delta_records(lines, collection), RAW, f"delta_{collection}", target)
    return jobs.quarantine_export_lines(spark, source_dir)


def upsert_tenancy_delta(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the delta's bookings into the stored current ones; lines that can't be merged go to raw.quarantined_lines."""
    _table(export_lines.quarantined_lines(load_export_lines(spark, source_dir)), RAW, "quarantined_lines", target)
    return jobs.upsert_tenancy_delta(spark, source_dir, target and f"{target.rstrip('/')}/current_tenancies")
