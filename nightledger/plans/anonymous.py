"""Stay data in groups of at least k tenants, as fine as that allows.

Each city starts as one group of stays, with two axes: check-in day and number of nights. A group is cut in two where the
smaller side keeps most tenants, as long as both sides keep k, and then each half is cut again. How many tenants a side
has follows from each tenant's first and last value on the axis: a tenant is left of a cut if the first value is, and
right of it if the last one is. So Spark finds the cuts of all large groups at once from counts per value. A group that
fits into a task is cut to the end there, by the same rule, so its size never shows in the result.

A tenant's stays in a city are one row, so each task counts its own tenants and only the counts are shuffled. Which group
a stay is in follows from the cuts so far; the stays themselves move once, when their group fits into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.plans.bookings import tenant_bookings
from nightledger.plans.rooms import room_lifecycle
from nightledger.functions.text import UNKNOWN, pack_id
from nightledger.session import temporary_results, with_known_size

AXES = ("day", "nights")
GROUP = "city string, first_day int, last_day int, min_nights int, max_nights int, bookings long, tenants long"
MARKS = "city string, part string, axis int, value int, left long, gone long, stays long"
STAYS = "city string, part string, tenant long, day int, nights int, bookings long"
ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
#: Distinct stays of a group that one task cuts up alone, some 100 bytes each.
STAYS_IN_A_TASK = 500_000

#: Where groups were cut: (city, part) -> (axis, last value of the left side). Parts are named by the sides taken, 0 or 1.
Cuts = dict[tuple[str, str], tuple[int, int]]


def city_stays(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """(city, tenant, stays): a number for each tenant of a city, with the different stays there, counted.

    How many stays differ is bounded by the calendar.
    """
    cities = room_lifecycle(stg_rooms, stg_properties).groupBy(pack_id("room_id").alias("room")).agg(F.min("property_city").alias("city"))
    bookings = tenant_bookings(current).select(
        pack_id("room_id").alias("room"),
        pack_id("tenant_id").alias("tenant_id"),
        F.unix_date("check_in_date").alias("day"),
        F.datediff("check_out_date", "check_in_date").alias("nights"),
    )
    stays = bookings.join(cities, "room", "left").withColumn("city", F.coalesce("city", F.lit(UNKNOWN)))
    counted = stays.groupBy("city", "tenant_id", *AXES).agg(F.count("*").alias("bookings"))
    tenants = counted.groupBy("city", "tenant_id").agg(F.collect_list(F.struct(*AXES, "bookings")).alias("stays"))
    return tenants.select("city", F.monotonically_increasing_id().alias("tenant"), "stays")


def _placed(batch: pa.RecordBatch, cuts: Cuts) -> tuple[pd.DataFrame, list[tuple[str, str]]]:
    """The stays of a batch of tenants with the number of their group, and the (city, part) of each group."""
    lists, city = batch["stays"], batch["city"].dictionary_encode()
    stays = pd.DataFrame({name: lists.flatten().field(name).to_numpy() for name in (*AXES, "bookings")})
    sizes = lists.value_lengths().to_numpy()
    stays["tenant"] = np.repeat(batch["tenant"].to_numpy(), sizes)
    cities = np.repeat(city.indices.to_numpy(), sizes)
    order = np.argsort(cities, kind="stable")
    ends = np.searchsorted(cities[order], np.arange(1, len(city.dictionary)))
    waiting = [(name, "", rows) for name, rows in zip(city.dictionary.to_pylist(), np.split(order, ends))]
    axes, group, names = [stays[a].to_numpy() for a in AXES], np.zeros(len(stays), np.int64), []
    while waiting:
        name, part, rows = waiting.pop()
        if (name, part) in cuts:
            axis, value = cuts[name, part]
            left = axes[axis][rows] <= value
            waiting += [(name, part + "0", rows[left]), (name, part + "1", rows[~left])]
        else:
            group[rows] = len(names)
            names.append((name, part))
    stays["group"] = group
    return stays, names


def _named(rows: pd.DataFrame, names: list[tuple[str, str]], schema: str) -> pa.RecordBatch:
    """Rows with the city and part of their group, in the columns of `schema`."""
    for i, column in enumerate(("city", "part")):
        rows[column] = np.array([n[i] for n in names], object)[rows["group"]]
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_pandas(rows, pa.schema([(column, ARROW[kind]) for column, kind in columns]), preserve_index=False)


def _marks(batches: Iterator[pa.RecordBatch], cuts: Cuts, depth: int) -> Iterator[pa.RecordBatch]:
    """For groups cut `depth` times: tenants whose first (left) or last (gone) value on an axis is `value`, and their stays."""
    for batch in batches:
        stays, names = _placed(batch, cuts)
        newest = np.array([len(part) == depth for _, part in names], bool)
        tenants = stays[newest[stays["group"]]].groupby(["group", "tenant"])
        found = []
        for axis, name in enumerate(AXES):
            ends = tenants[name].agg(["min", "max", "size"]).reset_index()
            first = ends.groupby(["group", "min"])["size"].agg(left="size", stays="sum").rename_axis(["group", "value"])
            last = ends.groupby(["group", "max"])["size"].agg(gone="size").rename_axis(["group", "value"])
            found.append(first.join(last, how="outer").fillna(0).astype(np.int64).reset_index().assign(axis=axis))
        yield _named(pd.concat(found, ignore_index=True), names, MARKS)


def _spread(batches: Iterator[pa.RecordBatch], cuts: Cuts, whole: set[tuple[str, str]], of_whole: bool) -> Iterator[pa.RecordBatch]:
    """The stays with their group: those of the groups in `whole`, or all others."""
    for batch in batches:
        stays, names = _placed(batch, cuts)
        chosen = np.array([(n in whole) == of_whole for n in names], bool)
        yield _named(stays[chosen[stays["group"]]].copy(), names, STAYS)


def _summary(stays: DataFrame) -> DataFrame:
    """One row per group with its extremes; a tenant's stays are counted up before tenants are."""
    extremes = [F.min("day"), F.max("day"), F.min("nights"), F.max("nights"), F.sum("bookings")]
    names = ["first_day", "last_day", "min_nights", "max_nights", "bookings"]
    tenants = stays.groupBy("city", "part", "tenant").agg(*[e.alias(n) for e, n in zip(extremes, names)])
    return tenants.groupBy("city", "part").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.min("min_nights").alias("min_nights"),
        F.max("max_nights").alias("max_nights"), F.sum("bookings").alias("bookings"), F.count("*").alias("tenants"),
    )


def _cuts(marks: DataFrame, k: int) -> DataFrame:
    """(city, part, stays, axis, value): each group with its best cut, just after `value`; nulls if it has none."""
    counts = marks.groupBy("city", "part", "axis", "value").agg(*[F.sum(c).alias(c) for c in ("left", "gone", "stays")])
    axis = Window.partitionBy("city", "part", "axis")
    so_far = axis.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    right = F.sum("gone").over(axis) - F.sum("gone").over(so_far)
    sides = counts.withColumn("fewest", F.least(F.sum("left").over(so_far), right))
    best = F.max(F.when(F.col("fewest") >= k, F.struct("fewest", (-F.col("axis")).alias("axis"), (-F.col("value")).alias("value"))))
    stays = F.sum(F.when(F.col("axis") == 0, F.col("stays")))
    chosen = sides.groupBy("city", "part").agg(best.alias("best"), stays.alias("stays"))
    return chosen.select("city", "part", "stays", (-F.col("best.axis")).alias("axis"), (-F.col("best.value")).alias("value"))


def _best_cut(tenant: np.ndarray, axes: list[np.ndarray], k: int) -> tuple[int, int] | None:
    """(axis, value) of the cut that _cuts would choose for one group."""
    best, chosen = k - 1, None
    _, tenant = np.unique(tenant, return_inverse=True)
    for i, values in enumerate(axes):
        order = np.lexsort((values, tenant))
        new = np.flatnonzero(np.diff(tenant[order], prepend=-1))
        first, last = np.sort(values[order[new]]), np.sort(values[order[np.append(new[1:], len(order)) - 1]])
        # Sides change only at a tenant's first or last value.
        marks = np.union1d(first, last)
        fewest = np.minimum(np.searchsorted(first, marks, "right"), len(last) - np.searchsorted(last, marks, "right"))
        at = int(fewest.argmax())
        if fewest[at] > best:
            best, chosen = int(fewest[at]), (i, int(marks[at]))
    return chosen


def _cut_up(stays: pd.DataFrame, k: int) -> pd.DataFrame:
    """The finished groups of one group that fits into a task."""
    tenant = stays["tenant"].to_numpy()
    axes = [stays[a].to_numpy() for a in AXES]
    bookings, waiting, done = stays["bookings"].to_numpy(), [np.arange(len(stays))], []
    while waiting:
        rows = waiting.pop()
        day, nights = (a[rows] for a in axes)
        cut = _best_cut(tenant[rows], [day, nights], k)
        if cut:
            left = axes[cut[0]][rows] <= cut[1]
            waiting += [rows[left], rows[~left]]
        else:
            done.append((stays["city"].iloc[0], day.min(), day.max(), nights.min(), nights.max(), bookings[rows].sum(), len(np.unique(tenant[rows]))))
    return pd.DataFrame(done, columns=[c.split()[0] for c in GROUP.split(", ")])


def anonymous_stay_release(
    current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame, k: int = 10, stays_in_a_task: int = STAYS_IN_A_TASK
) -> DataFrame:
    """One row per group: city, ranges of check-in day and nights, bookings, and tenants (k at least).

    Groups of a city don't overlap, and none can be cut in two with k tenants on each side. A city with fewer tenants is
    left out. `stays_in_a_task` bounds a task's memory and changes no group.
    """
    if k < 1:
        raise ValueError(f"a group has at least one tenant, not {k}")
    with temporary_results(current.sparkSession) as store:
        tenants = store(city_stays(current, stg_rooms, stg_properties))
        cuts, whole, depth, found = {}, set(), 0, True
        while found:
            marks = tenants.mapInArrow(lambda batches: _marks(batches, cuts, depth), MARKS)
            # The few large groups are known by name here, never their stays.
            large = _cuts(marks, k).where(F.col("stays") > stays_in_a_task).collect()
            found = {(g.city, g.part): (g.axis, g.value) for g in large if g.axis is not None}
            whole |= {(g.city, g.part) for g in large if g.axis is None}
            cuts, depth = cuts | found, depth + 1
        small = tenants.mapInArrow(lambda batches: _spread(batches, cuts, whole, False), STAYS)
        groups = [small.groupBy("city", "part").applyInPandas(lambda g: _cut_up(g, k), GROUP)]
        if whole:
            groups.append(_summary(tenants.mapInArrow(lambda batches: _spread(batches, cuts, whole, True), STAYS)).drop("part"))
        released = with_known_size(reduce(DataFrame.unionByName, groups).where(F.col("tenants") >= k))
    first, last = (F.date_from_unix_date(c) for c in ("first_day", "last_day"))
    return released.select("city", first.alias("first_check_in"), last.alias("last_check_in"), "min_nights", "max_nights", "bookings", "tenants")
