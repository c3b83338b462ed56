"""Small portfolios that tests invent, as staged tables."""

import datetime as dt
import random

from nightledger.plans import staging

PROPERTIES = "_id string, name string, city string, lease_start_date string, lease_end_date string, updatedAt string, deletedAt string"
ROOMS = "_id string, propertyId string, room_number string, type string, updatedAt string, deletedAt string"
STAYS = "_id string, roomId string, tenant_id string, checkInDate string, checkOutDate string, status string, updatedAt string"
FIRST = dt.date(2030, 1, 1)


def portfolio(spark, seed: int, rooms: int, bookings: int, tenants: int = 20, longest: int = 12):
    """(properties, rooms, bookings), with shared names, repeated rooms, deletions, orphans, and null and inverted dates."""
    draw = random.Random(seed)

    def day(most):
        return FIRST + dt.timedelta(draw.randrange(most))

    houses = [(f"p{i}", f"House {i % 3}", ["Elm", "Ash", None][i % 3], str(day(9)), str(day(20) + dt.timedelta(30)), None, "2030-02-05" if i == 3 else None) for i in range(5)]
    flats = [(f"r{i}", f"p{draw.randrange(6)}", str(i), "studio", None, str(day(40)) if draw.random() < 0.2 else None) for i in range(rooms)]
    flats += [(f"r{i}", f"p{draw.randrange(5)}", str(i), "studio", None, None) for i in range(0, rooms, 3)]
    stays = []
    for i in range(bookings):
        start, room = day(50), None if i % 17 == 16 else f"r{draw.randrange(rooms)}"
        end = None if i % 19 == 18 else str(start + dt.timedelta(draw.randrange(-1, longest)))
        stays.append((f"t{i}", room, None if i % 23 == 22 else f"u{draw.randrange(tenants)}", str(start), end, draw.choice(["active", "active", "cancelled"]), None))
    return (
        staging.stage_properties(spark.createDataFrame(houses, PROPERTIES)),
        staging.stage_rooms(spark.createDataFrame(flats, ROOMS)),
        staging.stage_tenancies(spark.createDataFrame(stays, STAYS)),
    )


def live(bookings):
    """Collected bookings that hold nights."""
    return [b for b in bookings.collect() if b.status != "CANCELLED" and b.check_in_date and b.check_out_date and b.check_in_date < b.check_out_date]


def nights(start, stop):
    return {start + dt.timedelta(d) for d in range((stop - start).days)}
