"""Calendars spanning the leases.

The bounds are one global aggregate (a single row), computed with partial
aggregation; the calendar itself is one ``sequence`` exploded on that row.
Joining a one-row bounds frame is the only cross join in the library, and it
is broadcast because its size is exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import written_date


def lease_bounds(stg_properties: DataFrame) -> DataFrame:
    """One row (lo, hi): earliest lease start and latest lease end; NULLs ignored."""
    return stg_properties.agg(
        F.min("lease_start_date").alias("lo"), F.max("lease_end_date").alias("hi")
    )


def live_calendar_bounds(stg_properties: DataFrame) -> DataFrame:
    """Bounds over properties whose raw deletion value is absent; (NULL, NULL) if the span is empty."""
    b = lease_bounds(stg_properties.where(~F.col("is_deleted")))
    ok = F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    return b.select(F.when(ok, F.col("lo")).alias("lo"), F.when(ok, F.col("hi")).alias("hi"))


def _days(bounds: DataFrame) -> DataFrame:
    valid = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    return valid.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("date"))


def date_dimension(stg_properties: DataFrame) -> DataFrame:
    """One row per day from the earliest lease start to the latest lease end, all properties."""
    days = _days(lease_bounds(stg_properties))
    return days.select(
        "date",
        F.trunc("date", "month").alias("month_start"),
        F.date_format("date", "yyyy-MM").alias("month_label"),
    )


def date_spine_live(stg_properties: DataFrame) -> DataFrame:
    """Days spanned by the leases of properties that carry no deletion value."""
    return _days(live_calendar_bounds(stg_properties))


def raw_lease_bounds(raw_properties: DataFrame) -> DataFrame:
    """Lease bounds straight from raw properties (same rule as staging)."""
    return raw_properties.agg(
        F.min(written_date("lease_start_date")).alias("lo"), F.max(written_date("lease_end_date")).alias("hi")
    )
