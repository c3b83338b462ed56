"""Ready-to-run jobs: each takes a Spark session and a source folder of export
tables (see :mod:`nightledger.sources.tables`) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameterised jobs
take their parameter as a keyword with the documented default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nightledger.plans import (
    anonymous,
    bookings,
    calendar,
    changes,
    delta,
    double_bookings,
    erasure,
    facts,
    occupancy,
    quality,
    relocation,
    rooms,
    split_stays,
    staging,
)
from nightledger.session import scratch_path
from nightledger.sources import export_lines
from nightledger.sources.tables import Exports, load_export_lines, load_exports


class Staged:
    """Staged views of one source folder, built lazily."""

    def __init__(self, exports: Exports, strict: bool = False):
        self.raw = exports
        self.properties = staging.stage_properties(exports.properties, strict)
        self.rooms = staging.stage_rooms(exports.rooms, strict)
        self.tenancies = staging.stage_tenancies(exports.tenancies, strict)

    @property
    def psr(self):
        return self.properties, self.rooms, self.tenancies


def staged(spark: SparkSession, source_dir: str, strict: bool = False) -> Staged:
    return Staged(load_exports(spark, source_dir), strict)


# Staging and dimensions -------------------------------------------------------------------------


def stage_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).properties


def stage_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).rooms


def stage_tenancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).tenancies


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_dimension(staged(spark, source_dir).properties)


def date_spine_live(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_spine_live(staged(spark, source_dir).properties)


def room_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return rooms.room_lifecycle(s.rooms, s.properties)


def room_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return rooms.room_dimension(s.rooms, s.properties)


def daily_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return rooms.daily_availability(rooms.room_lifecycle(s.rooms, s.properties))


# Occupancy marts --------------------------------------------------------------------------------


def monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.monthly_occupancy(*staged(spark, source_dir).psr)


def alltime_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.alltime_occupancy(*staged(spark, source_dir).psr)


def alltime_occupancy_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.alltime_occupancy_ranked(*staged(spark, source_dir).psr)


def monthly_occupancy_live_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.monthly_occupancy_live_calendar(*staged(spark, source_dir).psr)


def monthly_occupancy_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.monthly_occupancy_by_room_type(*staged(spark, source_dir).psr)


def monthly_occupancy_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.monthly_occupancy_by_city(*staged(spark, source_dir).psr)


def daily_property_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.daily_property_occupancy(*staged(spark, source_dir).psr)


def rolling_28day_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.rolling_28day_occupancy(*staged(spark, source_dir).psr)


def weekday_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.weekday_occupancy(*staged(spark, source_dir).psr)


def occupancy_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.occupancy_month_over_month(*staged(spark, source_dir).psr)


def top_properties_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.top_properties_by_month(*staged(spark, source_dir).psr)


def occupancy_as_of_date(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    return occupancy.occupancy_as_of_date(*staged(spark, source_dir).psr, as_of=as_of)


def on_the_books_forward(
    spark: SparkSession, source_dir: str, known_at: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    s = staged(spark, source_dir)
    return occupancy.on_the_books_forward(s.properties, s.rooms, s.raw.tenancies, known_at)


def lease_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.lease_utilisation(*staged(spark, source_dir).psr)


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.mart_reconciliation(*staged(spark, source_dir).psr)


def sampled_occupancy_estimate(spark: SparkSession, source_dir: str, fraction: float = 0.01) -> DataFrame:
    return occupancy.sampled_occupancy_estimate(*staged(spark, source_dir).psr, fraction=fraction)


# Booking facts ----------------------------------------------------------------------------------


def tenancy_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return facts.tenancy_facts(s.tenancies, s.rooms, s.properties)


def facts_in_update_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.facts_in_update_order(tenancy_facts(spark, source_dir))


def daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return occupancy.daily_occupancy(s.properties, s.tenancies)


# Data quality -----------------------------------------------------------------------------------


def tenancy_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.tenancy_overlaps(staged(spark, source_dir).tenancies)


def audit_cancelled_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_cancelled_overlaps(staged(spark, source_dir).tenancies)


def audit_deleted_in_lease(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_deleted_in_lease(staged(spark, source_dir).properties)


def audit_stays_past_deletion(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return quality.audit_stays_past_deletion(s.tenancies, s.rooms, s.properties)


def audit_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.audit_date_formats(e.properties, e.rooms, e.tenancies)


def strict_date_report(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.strict_date_report(e.properties, e.rooms, e.tenancies)


def audit_orphan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.audit_orphan_bookings(e.tenancies, e.rooms)


def audit_orphan_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.audit_orphan_rooms(e.rooms, e.properties, e.tenancies)


def audit_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.audit_duplicate_ids(e.properties, e.rooms, e.tenancies)


def audit_shared_property_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_shared_property_names(staged(spark, source_dir).properties)


def audit_rooms_without_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return quality.audit_rooms_without_availability(s.rooms, s.properties)


def audit_stays_without_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_stays_without_nights(load_exports(spark, source_dir).tenancies)


def audit_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_status_values(load_exports(spark, source_dir).tenancies)


def double_booked_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.double_booked_nights(staged(spark, source_dir).tenancies)


def overlap_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.overlap_clusters(staged(spark, source_dir).tenancies)


def relocate_displaced_stays(
    spark: SparkSession, source_dir: str, from_day: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """New rooms, from `from_day` on, for guests whose room or property is deleted during their stay."""
    return relocation.relocate_displaced_stays(*_current_with_dims(spark, source_dir), from_day)


def double_booking_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    return double_bookings.double_booking_cleanup(_current_with_dims(spark, source_dir)[0])


def split_stay_offers(spark: SparkSession, source_dir: str, nights: int = 60) -> DataFrame:
    return split_stays.split_stay_offers(*staged(spark, source_dir).psr, nights)


def anonymous_stay_release(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return anonymous.anonymous_stay_release(*_current_with_dims(spark, source_dir), k)


def room_occupied_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.room_occupied_runs(staged(spark, source_dir).tenancies)


def room_vacancy_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.room_vacancy_gaps(*staged(spark, source_dir).psr)


def rooms_never_occupied(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rooms_never_occupied(*staged(spark, source_dir).psr)


def export_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return quality.export_profile(e.properties, e.rooms, e.tenancies)


# Bookings and tenants ---------------------------------------------------------------------------


def current_tenancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.current_tenancies(load_exports(spark, source_dir).tenancies)


def _current_with_dims(spark: SparkSession, source_dir: str):
    s = staged(spark, source_dir)
    return bookings.current_tenancies(s.raw.tenancies), s.rooms, s.properties


def monthly_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.monthly_cancellation_rate(*_current_with_dims(spark, source_dir))


def length_of_stay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.length_of_stay_stats(*_current_with_dims(spark, source_dir))


def approx_stay_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.approx_stay_length_quantiles(*_current_with_dims(spark, source_dir))


def approx_distinct_tenants_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.approx_distinct_tenants_monthly(*_current_with_dims(spark, source_dir))


def arrivals_departures_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.arrivals_departures_daily(*_current_with_dims(spark, source_dir))


def room_turnover_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.room_turnover_monthly(current_tenancies(spark, source_dir))


def tenant_stay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.tenant_stay_summary(current_tenancies(spark, source_dir))


def tenant_return_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.tenant_return_cohorts(current_tenancies(spark, source_dir))


def heavy_hitter_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.heavy_hitter_tenants(current_tenancies(spark, source_dir))


def continuous_residence_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return bookings.continuous_residence_spells(current_tenancies(spark, source_dir))


# Delta export -----------------------------------------------------------------------------------


def quarantine_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_lines.quarantine_export_lines(load_export_lines(spark, source_dir))


def infer_export_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_lines.infer_export_schema(load_export_lines(spark, source_dir))


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    columns = {"properties": e.properties.columns, "rooms": e.rooms.columns, "tenancies": e.tenancies.columns}
    return export_lines.normalize_column_names(load_export_lines(spark, source_dir), columns)


def _current_after_delta_job(spark: SparkSession, source_dir: str, collection: str, table: str | None) -> DataFrame:
    """Current state after the delta: the base export is stored and the delta merged into it in place.

    `table` is the folder of the stored table, by default a fresh one under the session's checkpoint folder.
    """
    e = load_exports(spark, source_dir)
    base = {"properties": e.properties, "rooms": e.rooms, "tenancies": e.tenancies}[collection]
    lines = load_export_lines(spark, source_dir)
    table = table or scratch_path(spark, f"current_{collection}")
    return delta.current_after_delta_stored(spark, table, base, lines, collection)


def current_properties_after_delta(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return _current_after_delta_job(spark, source_dir, "properties", table)


def current_rooms_after_delta(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return _current_after_delta_job(spark, source_dir, "rooms", table)


def upsert_tenancy_delta(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return _current_after_delta_job(spark, source_dir, "tenancies", table)


def tenancy_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_exports(spark, source_dir)
    return delta.tenancy_version_history(e.tenancies, load_export_lines(spark, source_dir))


def tenancy_facts_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return delta.tenancy_facts_current(load_exports(spark, source_dir), load_export_lines(spark, source_dir))


def occupancy_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.occupancy_change_report(load_exports(spark, source_dir), load_export_lines(spark, source_dir))


def incremental_monthly_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the monthly mart of the exports, then bring it up to the delta by rewriting only the months it changes.

    `target` is the folder for the mart, by default a fresh one under the session's checkpoint folder.
    """
    exports = load_exports(spark, source_dir)
    target = target or scratch_path(spark, "monthly_mart")
    changes.build_monthly_mart(spark, exports, target)
    return changes.refresh_monthly_mart(spark, exports, load_export_lines(spark, source_dir), target)


def erase_tenants(spark: SparkSession, source_dir: str, erased: DataFrame, target: str | None = None) -> DataFrame:
    """Store bookings and export lines without the tenants in `erased` (tenant_id); returns the stored bookings."""
    tenancies = load_exports(spark, source_dir).tenancies
    target = target or scratch_path(spark, "erased_tenants")
    return erasure.erase_tenants(tenancies, load_export_lines(spark, source_dir), erased, target)[0]


def partitioned_facts_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write booking facts partitioned by check-in month and read everything written back.

    `target` defaults to a fresh folder under the session's checkpoint folder.
    """
    path = target or scratch_path(spark, "partitioned_facts_export")
    s = staged(spark, source_dir)
    facts.write_partitioned_facts(facts.tenancy_facts(s.tenancies, s.rooms, s.properties), path)
    return facts.read_partitioned_facts(spark, path)


# Models -----------------------------------------------------------------------------------------


def cancellation_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on bookings checking in before 2026, store the model, score the later bookings.

    The model is stored at `model_path`, by default in a fresh folder under the session's checkpoint folder.
    """
    from nightledger.plans import models

    current, rooms_, props = _current_with_dims(spark, source_dir)
    return models.cancellation_model(current, rooms_, props, model_path or scratch_path(spark, "cancellation_model"))


def occupancy_forecast(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 12, 1), horizon: int = 6
) -> DataFrame:
    from nightledger.plans import models

    return models.occupancy_forecast(monthly_occupancy(spark, source_dir), as_of, horizon)


def booking_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from nightledger.plans import models

    s = staged(spark, source_dir)
    return models.booking_anomaly_scores(s.tenancies, s.rooms, s.properties)


def tenant_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    from nightledger.plans import models

    return models.tenant_segments(*_current_with_dims(spark, source_dir))


def tenant_property_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from nightledger.plans import models

    return models.tenant_property_components(*_current_with_dims(spark, source_dir))


def cancelled_nights_resold(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.cancelled_nights_resold(*staged(spark, source_dir).psr)
