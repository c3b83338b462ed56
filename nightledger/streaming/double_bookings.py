"""Alerts for double bookings, raised by the export line that creates them.

Each booking is a series of states: its exported row, then one state for each line that updates it. A state lasts from
its line to the next one's. Two bookings clash when both hold their room on one night, so an alert is a pair of a line's
new state and another booking's state at that line, unless the booking's state before already clashed with it. All
lines of a micro-batch are judged in one join, in line order, whatever the batch holds.

Bookings are stored once, and each batch adds only the states that its lines made, so a batch never rewrites the table;
after `batches_per_copy` batches the bookings are written anew with all changes. A batch reads only what earlier ones
stored and overwrites what an interrupted attempt left. So a restart neither loses nor repeats an alert. Lines have to
arrive in the order of their line_id, as an export writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.functions.dates import instant_micros
from nightledger.functions.text import is_cancelled
from nightledger.operators.latest import TENANCY_TIE_BREAK, latest_by
from nightledger.operators.overlaps import overlap_days, overlap_pairs
from nightledger.plans.staging import tenancy_columns
from nightledger.sources.export_lines import delta_records
from nightledger.streaming.batches import committed_batches, read_batches, write_batch
from nightledger.streaming.lines import drain, export_lines_stream

STAY = "room_id string, check_in_date date, check_out_date date"
BOOKING = f"id string, {STAY}, instant long, line_id long"
STATE = f"{BOOKING}, was struct<{STAY}>, until long"
ALERT = "line_id long, id string, other_id string, room_id string, first_night date, nights long"
BOOKING_COLUMNS = ("id", "room_id", "check_in_date", "check_out_date", "instant", "line_id")


def _exported(raw_tenancies: DataFrame) -> DataFrame:
    """The latest exported version of each booking, as far as its nights need it."""
    # Versions that agree up to the room hold the same nights, so the tie-break stops there.
    order = ["instant", *TENANCY_TIE_BREAK[: TENANCY_TIE_BREAK.index("roomId") + 1]]
    latest = latest_by(raw_tenancies.withColumn("instant", instant_micros("updatedAt")), "_id", order, ["_id", *order])
    return latest.withColumn("line_id", F.lit(None).cast("long"))


def _bookings(raw: DataFrame) -> DataFrame:
    """Raw bookings with instant and line_id as id, room, dates; the room is null if they hold no night in it."""
    staged = tenancy_columns()
    start, end = staged["check_in_date"].alias("check_in_date"), staged["check_out_date"].alias("check_out_date")
    dated = raw.select(staged["id"].alias("id"), staged["room_id"].alias("room_id"), start, end, staged["status"].alias("status"), "instant", "line_id")
    holds = ~is_cancelled("status") & (F.col("check_in_date") < F.col("check_out_date"))
    return dated.withColumn("room_id", F.when(holds, F.col("room_id"))).select(*BOOKING_COLUMNS)


def _split(bookings: DataFrame, column: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings whose `column` may be among `values`, and those where it is not, without a shuffle of bookings.

    Tasks get the hashes of the values, 8 bytes each, whose number is bounded by the lines between two copies. A hash can
    let a few others into the first part, so an exact join has to follow where that matters.
    """
    hashes = F.broadcast(values.select(F.xxhash64(column).alias("_hash")).distinct())
    listed = F.xxhash64(bookings[column]) == hashes["_hash"]
    return bookings.join(hashes, listed, "left_semi"), bookings.join(hashes, listed, "left_anti")


def _stored_bookings(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    """The latest state of each booking before a batch."""
    copy = max(b for b in committed_batches(spark, f"{out_root}/bookings") if b < batch_id)
    bookings = read_batches(spark, f"{out_root}/bookings", StructType.fromDDL(BOOKING), upto=copy).where(F.col("batch_id") == copy)
    states = read_batches(spark, f"{out_root}/states", StructType.fromDDL(STATE), upto=batch_id - 1)
    changed = latest_by(states.where((F.col("batch_id") > copy) & F.col("line_id").isNotNull()), "id", [F.col("line_id")], BOOKING_COLUMNS)
    maybe, unchanged = _split(bookings.select(*BOOKING_COLUMNS), "id", changed)
    return unchanged.unionByName(maybe.join(changed, "id", "left_anti")).unionByName(changed)


def _states(before: DataFrame, updates: DataFrame) -> DataFrame:
    """States of the updated bookings in line order, the one before the batch first and without a line_id.

    Outdated updates make no state. `was` is the stay of the state before, `until` the line that ends a state.
    """
    known = _split(before, "id", updates)[0].join(updates.select("id").distinct(), "id", "left_semi").withColumn("line_id", F.lit(None).cast("long"))
    lines = Window.partitionBy("id").orderBy(F.asc_nulls_first("line_id"))
    newest = F.max("instant").over(lines.rowsBetween(Window.unboundedPreceding, -1))
    current = known.unionByName(updates).withColumn("newest", newest).where("newest is null or instant >= newest").drop("newest")
    stay = F.struct("room_id", "check_in_date", "check_out_date")
    return current.withColumn("was", F.lag(stay).over(lines)).withColumn("until", F.lead("line_id").over(lines))


def _alerts(states: DataFrame, before: DataFrame) -> DataFrame:
    """One row per line and clash that exists after the line but not just before it."""
    new = states.where("line_id is not null and room_id is not null")
    # The search for pairs compares rooms itself, so a few bookings of other rooms do no harm.
    maybe, others = _split(_split(before, "room_id", new)[0], "id", states)
    others = others.unionByName(maybe.join(states.select("id").distinct(), "id", "left_anti"))
    unchanged = others.select("id", "room_id", "check_in_date", "check_out_date", F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("long").alias("until"))
    rivals = unchanged.unionByName(states.where("room_id is not null").select(unchanged.columns))
    at_line = F.expr("a_id != b_id and coalesce(b_line_id < a_line_id, true) and coalesce(a_line_id < b_until, true)")
    clashed = F.expr("coalesce(a_was.room_id = b_room_id and a_was.check_in_date < b_check_out_date and b_check_in_date < a_was.check_out_date, false)")
    pairs = overlap_pairs(new, rivals, at_line & ~clashed)
    return pairs.select(
        F.col("a_line_id").alias("line_id"),
        F.col("a_id").alias("id"),
        F.col("b_id").alias("other_id"),
        F.col("a_room_id").alias("room_id"),
        F.greatest("a_check_in_date", "b_check_in_date").alias("first_night"),
        overlap_days().alias("nights"),
    )


def stream_double_booking_alerts(
    spark: SparkSession, raw_tenancies: DataFrame, source: str, out_root: str, checkpoint: str, batches_per_copy: int = 50
) -> DataFrame:
    """Follow the export lines in `source` to their end; returns all alerts stored under `out_root` so far.

    An alert names the line, its booking, the other booking, their room, the first night they share and how many.
    `raw_tenancies` are the bookings before the first line; they are read only when `out_root` is new.
    """
    if not committed_batches(spark, f"{out_root}/bookings"):
        write_batch(_bookings(_exported(raw_tenancies)), f"{out_root}/bookings", -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{out_root}/alerts"):
            return
        before = _stored_bookings(spark, out_root, batch_id)
        write_batch(_states(before, _bookings(delta_records(batch, "tenancies"))), f"{out_root}/states", batch_id)
        states = spark.read.schema(STATE).parquet(f"{out_root}/states/batch_id={batch_id}")
        copied = batch_id in committed_batches(spark, f"{out_root}/bookings")
        if batch_id % batches_per_copy == batches_per_copy - 1 and not copied:
            write_batch(_stored_bookings(spark, out_root, batch_id + 1), f"{out_root}/bookings", batch_id)
        write_batch(_alerts(states, before), f"{out_root}/alerts", batch_id)

    drain(export_lines_stream(spark, source), handle, checkpoint)
    return read_batches(spark, f"{out_root}/alerts", StructType.fromDDL(ALERT)).drop("batch_id")
