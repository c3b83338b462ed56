"""Booking and tenant analytics on the latest version of each booking."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import UNKNOWN, is_cancelled, ratio_half_up
from nightledger.operators.frequent import frequent_items
from nightledger.operators.intervals import merge_runs, months_touched
from nightledger.operators.latest import latest_tenancy_versions
from nightledger.plans.rooms import room_lifecycle
from nightledger.plans.staging import stage_tenancies
from nightledger.session import cut_lineage


def current_tenancies(raw_tenancies: DataFrame) -> DataFrame:
    """One staged row per booking id: the version with the greatest update instant."""
    return stage_tenancies(latest_tenancy_versions(raw_tenancies))


def room_names(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Distinct (room_id, property_name) pairs of the rooms that have a named property."""
    lc = room_lifecycle(stg_rooms, stg_properties)
    return lc.where(F.col("property_name").isNotNull()).select("room_id", "property_name").distinct()


def with_property_names(bookings: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Each booking once per property name its room maps to; UNKNOWN when there is none."""
    names = room_names(stg_rooms, stg_properties)
    joined = bookings.join(names, "room_id", "left")
    return joined.withColumn("property_name", F.coalesce("property_name", F.lit(UNKNOWN)))


def live_bookings(current: DataFrame) -> DataFrame:
    return current.where(~is_cancelled("status") & (F.col("check_in_date") < F.col("check_out_date")))


def monthly_cancellation_rate(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    b = with_property_names(current.where(F.col("check_in_date").isNotNull()), stg_rooms, stg_properties)
    agg = b.groupBy("property_name", F.trunc("check_in_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(is_cancelled("status").cast("long")).alias("cancelled"),
    )
    return agg.select(
        "property_name",
        "month",
        F.col("bookings").cast("long"),
        F.col("cancelled").cast("long"),
        ratio_half_up("cancelled", "bookings").alias("cancellation_rate"),
    )


def length_of_stay_stats(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Per property name and check-in month: bookings, total, mean, median and longest stay.

    The median is the ceil(n/2)-th smallest value. It is exact: stays are first
    counted per (group, nights value), which bounds every group by the number
    of distinct stay lengths, and the running count finds the median value.
    """
    b = with_property_names(live_bookings(current), stg_rooms, stg_properties).select(
        "property_name",
        F.trunc("check_in_date", "month").alias("month"),
        F.datediff("check_out_date", "check_in_date").cast("long").alias("nights"),
    )
    keys = ["property_name", "month"]
    per_value = b.groupBy(*keys, "nights").agg(F.count(F.lit(1)).alias("n"))
    totals = per_value.groupBy(*keys).agg(
        F.sum("n").alias("bookings"),
        F.sum(F.col("n") * F.col("nights")).alias("total_nights"),
        F.max("nights").alias("max_nights"),
    )
    order = Window.partitionBy(*keys).orderBy("nights").rowsBetween(Window.unboundedPreceding, 0)
    running = per_value.withColumn("cum", F.sum("n").over(order)).join(totals, keys)
    median = (
        running.where(F.col("cum") >= F.ceil(F.col("bookings") / 2))
        .groupBy(*keys)
        .agg(F.min("nights").alias("median_nights"))
    )
    out = totals.join(median, keys)
    return out.select(
        *keys,
        F.col("bookings").cast("long"),
        F.col("total_nights").cast("long"),
        (F.col("total_nights") / F.col("bookings")).alias("avg_nights"),
        F.col("median_nights").cast("long"),
        F.col("max_nights").cast("long"),
    )


def approx_stay_length_quantiles(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile stay length per property name from a mergeable sketch."""
    b = with_property_names(live_bookings(current), stg_rooms, stg_properties).select(
        "property_name", F.datediff("check_out_date", "check_in_date").alias("nights")
    )
    agg = b.groupBy("property_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx("nights", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "property_name",
        F.col("bookings").cast("long"),
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_distinct_tenants_monthly(
    current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct tenants with a night in each month per property name (HyperLogLog++)."""
    b = with_property_names(
        live_bookings(current).where(F.col("tenant_id").isNotNull()), stg_rooms, stg_properties
    )
    months = b.select(
        "property_name", "tenant_id", F.explode(months_touched("check_in_date", "check_out_date")).alias("month")
    )
    agg = months.groupBy("property_name", "month").agg(
        F.approx_count_distinct("tenant_id", rsd).cast("double").alias("tenants_estimate")
    )
    return agg


def tenant_bookings(current: DataFrame) -> DataFrame:
    """Live bookings with a tenant id and at least one night (one row per booking id)."""
    return live_bookings(current).where(F.col("tenant_id").isNotNull())


def tenant_stay_summary(current: DataFrame) -> DataFrame:
    """Per tenant: live stays, nights, distinct rooms, first check-in and last check-out."""
    b = tenant_bookings(current)
    return b.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(F.datediff("check_out_date", "check_in_date")).cast("long").alias("nights"),
        F.countDistinct("room_id").alias("rooms"),
        F.min("check_in_date").alias("first_check_in"),
        F.max("check_out_date").alias("last_check_out"),
    )


def tenant_return_cohorts(current: DataFrame) -> DataFrame:
    """Of the tenants who first checked in in a month, how many check in again in each later month.

    A tenant's check-ins shrink to one set of months before any shuffle, at most one entry for each calendar month.
    """
    months = F.collect_set(F.trunc("check_in_date", "month")).alias("months")
    tenants = tenant_bookings(current).groupBy("tenant_id").agg(months)
    visits = tenants.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.round(F.months_between("month", "cohort_month")).cast("int")
    counts = visits.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("returned_tenants"))
    # Every tenant of a cohort checks in in its first month.
    first = F.max(F.when(F.col("months_later") == 0, F.col("returned_tenants")))
    sized = counts.withColumn("cohort_tenants", first.over(Window.partitionBy("cohort_month")))
    share = F.col("returned_tenants") / F.col("cohort_tenants")
    return sized.select("cohort_month", "months_later", "cohort_tenants", "returned_tenants", share.alias("return_share"))


def heavy_hitter_tenants(current: DataFrame, share: float = 0.001) -> DataFrame:
    """Tenants whose nights exceed `share` of all nights, with their nights.

    A first pass keeps a sketch of fixed size for each task, whatever the number of tenants, and names every tenant
    that can exceed the share. Only these few are then counted exactly.
    """
    nights = cut_lineage(
        tenant_bookings(current).select(
            "tenant_id", F.datediff("check_out_date", "check_in_date").cast("long").alias("nights")
        )
    )
    total = nights.agg(F.coalesce(F.sum("nights"), F.lit(0))).first()[0]
    likely = frequent_items(nights, "tenant_id", "nights", ceil(4 / share)).where(F.col("at_most") > share * total)
    # Fewer than 2 / share tenants can be likely.
    counted = nights.join(F.broadcast(likely.select("tenant_id")), "tenant_id").groupBy("tenant_id")
    return counted.agg(F.sum("nights").alias("nights_estimate")).where(F.col("nights_estimate") > share * total)


def continuous_residence_spells(current: DataFrame) -> DataFrame:
    """Per tenant, stays in any room that overlap or touch merged into maximal spells.

    The run merge sorts one row per (tenant, check-in day), so even an account
    holding a tenth of all bookings sorts at most one row per calendar day.
    Bookings then find their spell by an equi-join on (tenant, check-in day).
    """
    b = tenant_bookings(current).select(
        "tenant_id", "room_id", F.col("check_in_date").alias("s"), F.col("check_out_date").alias("e")
    )
    starts = merge_runs(b, ["tenant_id"], "s", "e", touching=True).select("tenant_id", "s", "run_start")
    assigned = b.join(starts, ["tenant_id", "s"])
    spells = assigned.groupBy("tenant_id", F.col("run_start").alias("spell_start")).agg(
        F.max("e").alias("spell_end"),
        F.count(F.lit(1)).alias("stays"),
        F.countDistinct("room_id").alias("rooms"),
    )
    return spells.select(
        "tenant_id",
        "spell_start",
        "spell_end",
        F.datediff("spell_end", "spell_start").cast("long").alias("nights"),
        F.col("stays").cast("long"),
        F.col("rooms").cast("long"),
    )


def arrivals_departures_daily(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    b = with_property_names(live_bookings(current), stg_rooms, stg_properties)
    events = b.select(
        "property_name",
        F.explode(
            F.array(
                F.struct(F.col("check_in_date").alias("date"), F.lit(1).alias("a"), F.lit(0).alias("d")),
                F.struct(F.col("check_out_date").alias("date"), F.lit(0).alias("a"), F.lit(1).alias("d")),
            )
        ).alias("ev"),
    )
    agg = events.groupBy("property_name", F.col("ev.date").alias("date")).agg(
        F.sum("ev.a").cast("long").alias("arrivals"), F.sum("ev.d").cast("long").alias("departures")
    )
    return agg


def room_turnover_monthly(current: DataFrame) -> DataFrame:
    """Per room and month: check-ins, check-outs and changeover days of live bookings.

    Each booking id has one row here, and a live stay never checks in and out
    on one day, so a changeover day is any day with both a check-in and a check-out.
    """
    b = live_bookings(current).where(F.col("room_id").isNotNull())
    events = b.select(
        "room_id",
        F.explode(
            F.array(
                F.struct(F.col("check_in_date").alias("day"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("check_out_date").alias("day"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("ev"),
    )
    per_day = events.groupBy("room_id", F.col("ev.day").alias("day")).agg(
        F.sum("ev.i").alias("ins"), F.sum("ev.o").alias("outs")
    )
    agg = per_day.groupBy("room_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("ins").cast("long").alias("check_ins"),
        F.sum("outs").cast("long").alias("check_outs"),
        F.sum(((F.col("ins") > 0) & (F.col("outs") > 0)).cast("long")).alias("changeovers"),
    )
    return agg
