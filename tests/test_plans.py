"""Physical plans stay on the JVM and never pair rows without a key.

No job may plan a Python UDF, a Cartesian product or a nested-loop join,
except the jobs that join a one-row aggregate (calendar bounds, a grand total).
Scans read only the columns a job needs.
"""

import pytest

from export_tables import data_dir
from nightledger import jobs

ONE_ROW_CROSS = {"monthly_occupancy_live_calendar", "daily_occupancy", "heavy_hitter_tenants"}

PLANNED = [
    "stage_tenancies", "date_dimension", "room_lifecycle", "daily_availability", "daily_occupancy",
    "monthly_occupancy", "alltime_occupancy", "monthly_occupancy_live_calendar", "monthly_occupancy_by_room_type",
    "daily_property_occupancy", "rolling_28day_occupancy", "occupancy_as_of_date", "on_the_books_forward",
    "lease_utilisation", "mart_reconciliation", "tenancy_facts", "tenancy_overlaps", "audit_cancelled_overlaps",
    "double_booked_nights", "room_occupied_runs", "room_vacancy_gaps", "rooms_never_occupied",
    "current_tenancies", "length_of_stay_stats", "continuous_residence_spells", "heavy_hitter_tenants",
    "quarantine_export_lines", "upsert_tenancy_delta", "tenancy_version_history", "incremental_monthly_refresh",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"
    if name not in ONE_ROW_CROSS:
        assert "BroadcastNestedLoopJoin" not in plan, f"{name} plans a nested-loop join"


def test_monthly_scan_reads_only_needed_columns(spark):
    plan = physical_plan(jobs.monthly_occupancy(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<roomId:string,checkInDate:string,checkOutDate:string,status:string>" in plan or (
        "roomId:string,checkInDate:string,checkOutDate:string,status:string" in plan
    )
    assert "tenant_id" not in plan and "updatedAt" not in plan
