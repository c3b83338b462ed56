"""Occupancy marts.

For each room row and day: the room is *available* when the day lies in its
availability window (see :mod:`nightledger.plans.rooms`), and the night is
*occupied* when a booking on that room id that is not cancelled covers it
(check-in <= day < check-out). Rates are occupied / available, rounded half-up
to four places, per property name (upper-cased; equal names merge).

Plan shape, the same for every mart here:

1. availability windows per room row, split by month into day masks;
2. live stays, split by month into day masks and OR-ed per (room, month) with
   ``bit_or`` (partial aggregation, one long of state per group);
3. one equi-join on (room_id, month), where ``avail & occupied`` gives the
   occupied available nights of each room row;
4. one aggregation by the mart's keys.

No step expands rows to days or cross-joins a calendar, so the cost follows
bookings and room-months; double bookings and repeated stays collapse in the
OR, so a hot room cannot skew a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import end_of_day_micros, instant_micros
from nightledger.functions.text import is_cancelled, pack_id, ratio_half_up
from nightledger.operators.intervals import (
    clip,
    mask_days,
    mask_has_day,
    with_month_masks,
)
from nightledger.operators.latest import latest_tenancy_versions
from nightledger.operators.positions import with_positions
from nightledger.plans.calendar import lease_bounds, live_calendar_bounds
from nightledger.plans.rooms import availability_intervals, room_lifecycle

NAME = ("property_name",)


def live_stays(stg_tenancies: DataFrame, *more: str) -> DataFrame:
    """Bookings that occupy nights: a room id, not cancelled, check-in before check-out.

    Returns (room_id, stay_start, stay_end) and the columns in `more`.
    """
    return stg_tenancies.where(
        F.col("room_id").isNotNull()
        & ~is_cancelled(F.col("status"))
        & (F.col("check_in_date") < F.col("check_out_date"))
    ).select(
        "room_id",
        F.col("check_in_date").alias("stay_start"),
        F.col("check_out_date").alias("stay_end"),
        *more,
    )


def occupied_room_months(stays: DataFrame, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """(room_id, month, occupied_mask): nights covered by at least one live stay."""
    clipped = clip(stays, "stay_start", "stay_end", lo, hi)
    pieces = with_month_masks(clipped, "stay_start", "stay_end", "stay_mask")
    return pieces.groupBy("room_id", "month").agg(F.bit_or("stay_mask").alias("occupied_mask"))


def available_room_months(
    lifecycle: DataFrame, keys: Sequence[str], lo: Column | None = None, hi: Column | None = None
) -> DataFrame:
    """(room_id, keys..., month, avail_mask) per lifecycle row and month it can be let."""
    bounds = [c for c in ("lo", "hi") if c in lifecycle.columns]
    iv = availability_intervals(lifecycle).select("room_id", *keys, "avail_start", "avail_end", *bounds)
    iv = clip(iv, "avail_start", "avail_end", lo, hi)
    return with_month_masks(iv, "avail_start", "avail_end", "avail_mask").drop("avail_start", "avail_end", *bounds)


def room_month_occupancy(available: DataFrame, occupied: DataFrame) -> DataFrame:
    """Available room-months with the occupied part of each mask (left join on room and month)."""
    joined = available.join(occupied, ["room_id", "month"], "left")
    return joined.withColumn(
        "occupied_mask", F.col("avail_mask").bitwiseAND(F.coalesce(F.col("occupied_mask"), F.lit(0)))
    )


def occupancy_room_months(
    stg_properties: DataFrame,
    stg_rooms: DataFrame,
    stg_tenancies: DataFrame,
    keys: Sequence[str] = NAME,
    calendar: str = "all",
    window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Room-month rows with avail_mask and occupied_mask, keyed by `keys`.

    calendar="all" counts every day of any lease; stays are cut to that span, so a
    check-out centuries ahead costs no rows. calendar="live" limits both sides to the span of the
    leases of properties that carry no deletion value; nothing remains when
    that span is empty. `window` = (first day, day after last) limits both
    sides to a date range.
    """
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    stays = live_stays(stg_tenancies)
    lo = hi = None
    if calendar == "live":
        bounds = F.broadcast(live_calendar_bounds(stg_properties).where(F.col("lo").isNotNull()))
        lifecycle = lifecycle.crossJoin(bounds)
        stays = stays.crossJoin(bounds)
        lo, hi = F.col("lo"), F.date_add(F.col("hi"), 1)
        stay_lo, stay_hi = lo, hi
    elif calendar == "all":
        bounds = lease_bounds(stg_properties)
        stay_lo, stay_hi = bounds.select("lo").scalar(), F.date_add(bounds.select("hi").scalar(), 1)
    else:
        raise ValueError(f"calendar must be 'all' or 'live', not {calendar!r}")
    if window is not None:
        w_lo, w_hi = F.lit(window[0]), F.lit(window[1])
        lo = w_lo if lo is None else F.greatest(lo, w_lo)
        hi = w_hi if hi is None else F.least(hi, w_hi)
        stay_lo, stay_hi = F.greatest(stay_lo, w_lo), F.least(stay_hi, w_hi)
    available = available_room_months(lifecycle, keys, lo, hi)
    occupied = occupied_room_months(stays, stay_lo, stay_hi)
    return room_month_occupancy(available, occupied)


def rate_columns(available: str, occupied: str, rate: str) -> list[Column]:
    return [
        F.col(available),
        F.col(occupied),
        ratio_half_up(F.col(occupied), F.col(available)).alias(rate),
    ]


def monthly_counts(room_months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Available and occupied room-days with the rounded rate per keys and month."""
    agg = room_months.groupBy(*keys, "month").agg(
        F.sum(mask_days("avail_mask")).alias("available_room_days"),
        F.sum(mask_days("occupied_mask")).alias("occupied_room_days"),
    )
    return agg.where(F.col("available_room_days") > 0).select(
        *keys, "month", *rate_columns("available_room_days", "occupied_room_days", "occupancy_rate")
    )


def total_counts(room_months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals over all months per keys, with the rate as a ratio of totals."""
    agg = room_months.groupBy(*keys).agg(
        F.sum(mask_days("avail_mask")).alias("available_room_days"),
        F.sum(mask_days("occupied_mask")).alias("occupied_room_days"),
    )
    return agg.where(F.col("available_room_days") > 0).select(
        *keys, *rate_columns("available_room_days", "occupied_room_days", "occupancy_rate")
    )


def monthly_occupancy(stg_properties, stg_rooms, stg_tenancies, calendar: str = "all") -> DataFrame:
    # Room ids only match rooms with stays here, so they are shuffled packed.
    rooms, stays = stg_rooms.withColumn("id", pack_id("id")), stg_tenancies.withColumn("room_id", pack_id("room_id"))
    rm = occupancy_room_months(stg_properties, rooms, stays, NAME, calendar)
    return monthly_counts(rm, NAME)


def alltime_occupancy(stg_properties, stg_rooms, stg_tenancies, calendar: str = "all") -> DataFrame:
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, NAME, calendar)
    return total_counts(rm, NAME)


def alltime_occupancy_ranked(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    """All-time rows with a dense position: highest rounded rate first, ties by name."""
    totals = alltime_occupancy(stg_properties, stg_rooms, stg_tenancies)
    return with_positions(totals, [F.desc("occupancy_rate"), F.asc("property_name")])


def monthly_occupancy_by_room_type(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    keys = ("property_name", "room_type")
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, keys)
    return monthly_counts(rm, keys)


def monthly_occupancy_by_city(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    keys = ("property_city",)
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, keys)
    return monthly_counts(rm, keys)


def daily_counts(room_months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per keys and date: available_rooms, occupied_rooms and the rounded rate.

    Sums each of the 31 day bits per (keys, month) in one aggregation, then
    unpivots to days, so no row is ever expanded per room-day.
    """
    aggs = []
    for d in range(31):
        aggs.append(F.sum(mask_has_day("avail_mask", d)).alias(f"a{d}"))
        aggs.append(F.sum(mask_has_day("occupied_mask", d)).alias(f"o{d}"))
    per_month = room_months.groupBy(*keys, "month").agg(*aggs)
    days = F.array(
        *[
            F.struct(F.lit(d).alias("d"), F.col(f"a{d}").alias("a"), F.col(f"o{d}").alias("o"))
            for d in range(31)
        ]
    )
    exploded = per_month.select(*keys, "month", F.inline(days))
    return exploded.where(F.col("a") > 0).select(
        *keys,
        F.date_add(F.col("month"), F.col("d")).alias("date"),
        F.col("a").alias("available_rooms"),
        F.col("o").alias("occupied_rooms"),
        ratio_half_up(F.col("o"), F.col("a")).alias("occupancy_rate"),
    )


def daily_property_occupancy(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, NAME)
    return daily_counts(rm, NAME)


def rolling_28day_occupancy(stg_properties, stg_rooms, stg_tenancies, days: int = 28) -> DataFrame:
    """Trailing `days`-day sums per property name on every day with availability.

    A range frame over the day number treats missing days as zero. Each window
    partition holds one row per day of one name, bounded by the calendar.
    """
    daily = daily_property_occupancy(stg_properties, stg_rooms, stg_tenancies)
    frame = Window.partitionBy("property_name").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "property_name",
        "date",
        F.sum("available_rooms").over(frame).alias("available_28d"),
        F.sum("occupied_rooms").over(frame).alias("occupied_28d"),
    )
    return rolled.withColumn("occupancy_rate_28d", ratio_half_up("occupied_28d", "available_28d"))


def weekday_occupancy(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    """Available and occupied room-days per property name and ISO weekday (1 = Monday), all time."""
    daily = daily_property_occupancy(stg_properties, stg_rooms, stg_tenancies)
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")
    agg = daily.groupBy("property_name", weekday).agg(
        F.sum("available_rooms").alias("available_room_days"),
        F.sum("occupied_rooms").alias("occupied_room_days"),
    )
    return agg.select(
        "property_name",
        "weekday",
        *rate_columns("available_room_days", "occupied_room_days", "occupancy_rate"),
    )


def occupancy_as_of_date(stg_properties, stg_rooms, stg_tenancies, as_of: dt.date) -> DataFrame:
    """One day's snapshot per property name: rooms available, occupied and the rate.

    Only availability windows and stays that contain the day are read, and a
    distinct set of occupied room ids is joined back: no month split needed.
    """
    day = F.lit(as_of)
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    avail = availability_intervals(lifecycle).where(
        (F.col("avail_start") <= day) & (day < F.col("avail_end"))
    ).select("room_id", "property_name")
    occupied = (
        live_stays(stg_tenancies)
        .where((F.col("stay_start") <= day) & (day < F.col("stay_end")))
        .select("room_id")
        .distinct()
        .withColumn("is_occupied", F.lit(1))
    )
    joined = avail.join(occupied, "room_id", "left")
    agg = joined.groupBy("property_name").agg(
        F.count(F.lit(1)).alias("available_rooms"),
        F.count("is_occupied").alias("occupied_rooms"),
    )
    return agg.select("property_name", *rate_columns("available_rooms", "occupied_rooms", "occupancy_rate"))


def occupancy_month_over_month(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    """Each name's monthly rate next to the rate of the calendar month before (no gap bridging)."""
    monthly = monthly_occupancy(stg_properties, stg_rooms, stg_tenancies).select(
        "property_name", "month", "occupancy_rate"
    )
    previous = monthly.select(
        "property_name",
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("occupancy_rate").alias("previous_rate"),
    )
    joined = monthly.join(previous, ["property_name", "month"], "left")
    return joined.select(
        "property_name",
        "month",
        "occupancy_rate",
        "previous_rate",
        F.round(F.col("occupancy_rate") - F.col("previous_rate"), 4).alias("rate_change"),
    )


def top_properties_by_month(stg_properties, stg_rooms, stg_tenancies, top: int = 5) -> DataFrame:
    """The `top` best-occupied property names of each month: by rate, then available days, then name.

    The window runs over monthly rows (names per month), not over bookings.
    """
    monthly = monthly_occupancy(stg_properties, stg_rooms, stg_tenancies)
    order = Window.partitionBy("month").orderBy(F.desc("occupancy_rate"), F.desc("available_room_days"), "property_name")
    ranked = monthly.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "property_name", "occupancy_rate", "available_room_days")


def monthly_occupancy_live_calendar(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    return monthly_occupancy(stg_properties, stg_rooms, stg_tenancies, calendar="live")


def on_the_books_forward(stg_properties, stg_rooms, raw_tenancies: DataFrame, known_at: dt.date) -> DataFrame:
    """Booking pace: occupancy of the twelve months after known_at's month, as known on known_at.

    Bookings are the latest version of each id among rows whose update instant
    is on or before the end of known_at (UTC).
    """
    from nightledger.plans.staging import stage_tenancies

    known = raw_tenancies.where(instant_micros("updatedAt") < end_of_day_micros(F.lit(known_at)))
    bookings = stage_tenancies(latest_tenancy_versions(known))
    first = (known_at.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    last_excl = first
    for _ in range(12):
        last_excl = (last_excl + dt.timedelta(days=32)).replace(day=1)
    rm = occupancy_room_months(stg_properties, stg_rooms, bookings, NAME, window=(first, last_excl))
    counts = monthly_counts(rm, NAME)
    return counts.select(
        "property_name",
        "month",
        "available_room_days",
        F.col("occupied_room_days").alias("booked_room_days"),
        F.col("occupancy_rate").alias("booked_rate"),
    )


def lease_utilisation(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    """Per property name: room-days leased, lost to deletions, available, occupied, rate against the lease."""
    lifecycle = room_lifecycle(stg_rooms, stg_properties).where(F.col("room_id").isNotNull())
    leased_days = F.when(
        F.col("lease_end_date") >= F.col("lease_start_date"),
        F.datediff("lease_end_date", "lease_start_date") + 1,
    ).otherwise(F.lit(0))
    leased = lifecycle.groupBy("property_name").agg(F.sum(leased_days.cast("long")).alias("leased_room_days"))
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, NAME)
    used = rm.groupBy("property_name").agg(
        F.sum(mask_days("avail_mask")).alias("available_room_days"),
        F.sum(mask_days("occupied_mask")).alias("occupied_room_days"),
    )
    joined = leased.where(F.col("leased_room_days") > 0).join(used, "property_name", "left")
    a = F.coalesce(F.col("available_room_days"), F.lit(0)).cast("long")
    o = F.coalesce(F.col("occupied_room_days"), F.lit(0)).cast("long")
    return joined.select(
        "property_name",
        "leased_room_days",
        (F.col("leased_room_days") - a).alias("lost_to_deletion"),
        a.alias("available_room_days"),
        o.alias("occupied_room_days"),
        ratio_half_up(o, F.col("leased_room_days")).alias("lease_rate"),
    )


def mart_reconciliation(stg_properties, stg_rooms, stg_tenancies) -> DataFrame:
    """Monthly sums, all-time totals and day-grain counts side by side per property name.

    The day-grain count is the summed length of availability windows, a
    different method from the month masks, so disagreement exposes a bug.
    """
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, NAME)
    monthly = monthly_counts(rm, NAME).groupBy("property_name").agg(
        F.sum("available_room_days").alias("monthly_available"),
        F.sum("occupied_room_days").alias("monthly_occupied"),
    )
    alltime = total_counts(rm, NAME).select(
        "property_name",
        F.col("available_room_days").alias("alltime_available"),
        F.col("occupied_room_days").alias("alltime_occupied"),
    )
    lifecycle = room_lifecycle(stg_rooms, stg_properties)
    daily = (
        availability_intervals(lifecycle)
        .groupBy("property_name")
        .agg(F.sum(F.datediff("avail_end", "avail_start").cast("long")).alias("daily_available"))
    )
    names = monthly.select("property_name").unionByName(alltime.select("property_name")).distinct()
    joined = names.join(monthly, "property_name", "left").join(alltime, "property_name", "left").join(
        daily, "property_name", "left"
    )
    cols = ["monthly_available", "monthly_occupied", "alltime_available", "alltime_occupied", "daily_available"]
    filled = joined.select("property_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    consistent = (
        (F.col("monthly_available") == F.col("alltime_available"))
        & (F.col("alltime_available") == F.col("daily_available"))
        & (F.col("monthly_occupied") == F.col("alltime_occupied"))
        & (F.col("monthly_occupied") <= F.col("monthly_available"))
    )
    return filled.withColumn("consistent", consistent)


def sampled_occupancy_estimate(
    stg_properties, stg_rooms, stg_tenancies, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Portfolio occupancy per month estimated from a random sample of room ids.

    A room id is in the sample when a seeded 64-bit hash of it falls below
    `fraction`, so all rows of one room are in or out together, the sample
    is reproducible, and the filter runs before any join or shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 40)).cast("double") / float(1 << 40)
    bucket_t = F.pmod(F.xxhash64(F.lit(seed), F.col("room_id")), F.lit(1 << 40)).cast("double") / float(1 << 40)
    rooms = stg_rooms.where(bucket < fraction)
    tenancies = stg_tenancies.where(bucket_t < fraction)
    rm = occupancy_room_months(stg_properties, rooms, tenancies, ())
    per_room = rm.groupBy("month", "room_id").agg(
        F.sum(mask_days("avail_mask")).alias("a"), F.sum(mask_days("occupied_mask")).alias("o")
    )
    agg = per_room.where(F.col("a") > 0).groupBy("month").agg(
        F.count(F.lit(1)).alias("sampled_rooms"), F.sum("a").alias("a"), F.sum("o").alias("o")
    )
    return agg.select(
        "month",
        "sampled_rooms",
        (F.col("a") / F.lit(fraction)).alias("est_available_room_days"),
        (F.col("o") / F.lit(fraction)).alias("est_occupied_room_days"),
        (F.col("o") / F.col("a")).alias("occupancy_rate"),
    )


def daily_occupancy(stg_properties: DataFrame, stg_tenancies: DataFrame) -> DataFrame:
    """Distinct (date, room_id) nights covered by a live booking, inside the lease calendar.

    Nights come from the OR-ed month masks, so overlapping and repeated stays
    are already collapsed before any row is expanded to a day.
    """
    from nightledger.plans.calendar import lease_bounds
    from nightledger.operators.intervals import mask_to_dates

    bounds = F.broadcast(lease_bounds(stg_properties).where(F.col("lo").isNotNull() & F.col("hi").isNotNull()))
    stays = live_stays(stg_tenancies).crossJoin(bounds)
    masks = occupied_room_months(stays, F.col("lo"), F.date_add(F.col("hi"), 1))
    return masks.select(F.explode(mask_to_dates("month", "occupied_mask")).alias("date"), "room_id")


def cancelled_nights_resold(stg_properties: DataFrame, stg_rooms: DataFrame, stg_tenancies: DataFrame) -> DataFrame:
    """Per property name and month: available room-nights held by cancelled bookings, how many of
    them a live booking still occupies (resold), and how many stayed empty (lost).

    Cancelled stays become month masks OR-ed per (room, month) like live ones,
    so overlapping cancellations count a night once.
    """
    cancelled = stg_tenancies.where(
        F.col("room_id").isNotNull()
        & is_cancelled(F.col("status"))
        & (F.col("check_in_date") < F.col("check_out_date"))
    ).select("room_id", F.col("check_in_date").alias("stay_start"), F.col("check_out_date").alias("stay_end"))
    bounds = lease_bounds(stg_properties)
    lo, hi = bounds.select("lo").scalar(), F.date_add(bounds.select("hi").scalar(), 1)
    cancelled_masks = occupied_room_months(cancelled, lo, hi).withColumnRenamed("occupied_mask", "cancelled_mask")
    rm = occupancy_room_months(stg_properties, stg_rooms, stg_tenancies, NAME)
    joined = rm.join(cancelled_masks, ["room_id", "month"], "inner")
    held = F.col("avail_mask").bitwiseAND(F.col("cancelled_mask"))
    agg = joined.groupBy("property_name", "month").agg(
        F.sum(mask_days(held)).alias("cancelled_nights"),
        F.sum(mask_days(held.bitwiseAND(F.col("occupied_mask")))).alias("resold_nights"),
    )
    return agg.where(F.col("cancelled_nights") > 0).select(
        "property_name",
        "month",
        "cancelled_nights",
        "resold_nights",
        (F.col("cancelled_nights") - F.col("resold_nights")).alias("lost_nights"),
        ratio_half_up("resold_nights", "cancelled_nights").alias("resold_share"),
    )
