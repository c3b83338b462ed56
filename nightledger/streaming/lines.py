"""Streaming jobs over the delta export lines.

The source is a folder of Parquet files with the export_lines columns, read
as a file stream (new files are new lines). Parsing is the same projection
as in batch (:mod:`nightledger.sources.export_lines`), so batch and stream
agree line for line. Every job drains with ``availableNow`` and resumes from
its checkpoint; outputs are per-batch folders (see
:mod:`nightledger.streaming.batches`), so replays never write twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from nightledger.functions.text import snake_case_name
from nightledger.operators.latest import latest_by
from nightledger.plans import delta, staging
from nightledger.plans.occupancy import monthly_occupancy
from nightledger.session import temporary_results
from nightledger.sources.export_lines import delta_records, parse_lines, quarantine_export_lines
from nightledger.sources.schemas import COLLECTION_FIELDS
from nightledger.streaming.batches import committed_batches, read_batches, write_batch

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("collection", StringType(), True),
        StructField("exported_at", TimestampNTZType(), True),
        StructField("body", StringType(), True),
    ]
)


#: An export of many files is taken in few batches, each read by many tasks.
FILES_PER_BATCH = 100


def export_lines_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(EXPORT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def drain(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Ingest ------------------------------------------------------------------------------------------

INGESTED_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("collection", StringType(), True),
        StructField("record_id", StringType(), True),
        StructField("exported_at", TimestampNTZType(), True),
    ]
)


def raw_delta_table(lines: DataFrame, collection: str) -> DataFrame:
    """Valid lines of a collection as raw delta rows: snake_case fields as text, undeclared ones in other_fields."""
    fields = COLLECTION_FIELDS[collection]
    recs = delta_records(lines, collection)
    return recs.select(*[F.col(f).alias(snake_case_name(f)) for f in fields], "other_fields", "line_id", "exported_at")


def ingest_batch(out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        p = parse_lines(batch).persist()
        try:
            valid = p.where(F.col("valid"))
            write_batch(valid.select("line_id", "collection", "record_id", "exported_at"), f"{out_root}/ingested", batch_id)
            for collection in COLLECTION_FIELDS:
                write_batch(raw_delta_table(batch, collection), f"{out_root}/raw_delta/{collection}", batch_id)
            write_batch(
                p.where(~F.col("valid")).select("line_id", "collection", "exported_at", "reason", "body"),
                f"{out_root}/quarantine",
                batch_id,
            )
        finally:
            p.unpersist()

    return handle


def stream_export_lines_ingest(spark: SparkSession, source: str, out_root: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream to the end of its input; returns every ingested valid line."""
    drain(export_lines_stream(spark, source), ingest_batch(out_root), checkpoint)
    return read_batches(spark, f"{out_root}/ingested", INGESTED_SCHEMA).drop("batch_id")


# Hourly line counts ------------------------------------------------------------------------------

COUNTS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType(), True),
        StructField("collection", StringType(), True),
        StructField("lines", LongType(), True),
        StructField("valid_lines", LongType(), True),
    ]
)


def hourly_counts(lines: DataFrame) -> DataFrame:
    v = quarantine_export_lines(lines)
    at = F.col("exported_at")
    # date_trunc would read the time in the session's zone, where clock changes move an hour.
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return v.groupBy(hour.alias("window_start"), "collection").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("valid").cast("long")).alias("valid_lines")
    )


def stream_line_counts_hourly(spark: SparkSession, source: str, out_root: str, checkpoint: str) -> DataFrame:
    """Lines and valid lines per collection and hour of export time, late lines in their own hour.

    Each micro-batch writes its partial counts; the result sums the partials.
    No window state is kept open waiting for late lines and none is ever
    dropped by a watermark, so a line arriving days late still lands in its
    hour, and the state on disk is bounded by hours x collections x batches
    (compactable by summing).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_counts(batch), f"{out_root}/partials", batch_id)

    drain(export_lines_stream(spark, source), handle, checkpoint)
    partials = read_batches(spark, f"{out_root}/partials", COUNTS_SCHEMA)
    return partials.groupBy("window_start", "collection").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("valid_lines").cast("long").alias("valid_lines")
    )


# Current bookings --------------------------------------------------------------------------------

_TENANCY_FIELDS = COLLECTION_FIELDS["tenancies"]
LATEST_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in _TENANCY_FIELDS]
    + [StructField("instant", LongType(), True), StructField("line_id", LongType(), True)]
)


def _tenancy_ordering():
    return [F.col("instant"), F.col("line_id")] + [F.col(f) for f in _TENANCY_FIELDS]


def stream_current_tenancies(spark: SparkSession, source: str, out_root: str, checkpoint: str) -> DataFrame:
    """Latest version of each booking seen in the lines: greatest instant, then greater line id.

    A streaming aggregation keeps ``max(struct(instant, line_id, ...))`` per
    id in the state store (checkpointed, so it survives a restart); late lines
    with an older instant cannot win and repeated lines change nothing. Each
    micro-batch upserts the changed ids into the stored table, whose current
    row per id is the greatest version across its batches.
    """
    recs = delta_records(export_lines_stream(spark, source), "tenancies")
    payload = list(_TENANCY_FIELDS) + ["instant", "line_id"]
    latest = latest_by(recs, "_id", _tenancy_ordering(), payload)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*payload), f"{out_root}/upserts", batch_id)

    drain(latest, handle, checkpoint, output_mode="update")
    stored = read_batches(spark, f"{out_root}/upserts", LATEST_SCHEMA)
    current = latest_by(stored, "_id", _tenancy_ordering(), payload).select(*_TENANCY_FIELDS)
    return staging.stage_tenancies(current)


# Monthly occupancy -------------------------------------------------------------------------------


MART_SCHEMA = StructType(
    [
        StructField("property_name", StringType(), True),
        StructField("month", DateType(), True),
        StructField("available_room_days", LongType(), True),
        StructField("occupied_room_days", LongType(), True),
        StructField("occupancy_rate", DoubleType(), True),
    ]
)


def _state_schema(collection: str) -> StructType:
    fields = [StructField(f, StringType(), True) for f in COLLECTION_FIELDS[collection]]
    return StructType(
        fields
        + [
            StructField("instant", LongType(), True),
            StructField("source", IntegerType(), True),
            StructField("line_id", LongType(), True),
        ]
    )


def _latest_versions(rows: DataFrame, collection: str) -> DataFrame:
    columns = delta.state_columns(collection)
    return latest_by(rows, "_id", delta.ordering(collection), columns).select(columns)


def _stored_versions(spark: SparkSession, out_root: str, collection: str, batch_id: int) -> DataFrame:
    """The latest version of each id after a batch: the last full copy with the changes since."""
    copies, changes, schema = f"{out_root}/current/{collection}", f"{out_root}/changes/{collection}", _state_schema(collection)
    copy = max(b for b in committed_batches(spark, copies) if b <= batch_id)
    stored = read_batches(spark, copies, schema, upto=copy).where(F.col("batch_id") == copy).drop("batch_id")
    if not any(copy < b <= batch_id for b in committed_batches(spark, changes)):
        return stored
    since = read_batches(spark, changes, schema, upto=batch_id).where(F.col("batch_id") > copy).drop("batch_id")
    changed = _latest_versions(since, collection)
    return stored.join(since.select("_id").distinct(), "_id", "left_anti").select(stored.columns).unionByName(changed)


def stream_monthly_occupancy(
    spark: SparkSession, exports, source: str, out_root: str, checkpoint: str, batches_per_copy: int = 50
) -> DataFrame:
    """Keep the monthly occupancy mart current as export lines stream in.

    State is the latest version of each booking and room: a full copy, and for
    each micro-batch since then the versions of the ids it touches, so a batch
    writes no more than it changes. Only the property months those changes can
    affect are recomputed on top of the previous batch's mart. A batch reads
    only what earlier ones wrote and a replay replaces its own output, so the
    mart after the last batch equals a full rebuild, however the lines were split.
    """
    props = staging.stage_properties(exports.properties)
    mart_root, collections = f"{out_root}/mart", ("rooms", "tenancies")

    def current(collection: str, batch_id: int) -> DataFrame:
        return delta.STAGE[collection](_stored_versions(spark, out_root, collection, batch_id))

    if -1 not in committed_batches(spark, mart_root):
        for collection in collections:
            base = delta.base_versions(getattr(exports, collection), collection)
            write_batch(_latest_versions(base, collection), f"{out_root}/current/{collection}", -1)
        write_batch(monthly_occupancy(props, current("rooms", -1), current("tenancies", -1)), mart_root, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = committed_batches(spark, mart_root)
        if batch_id in done:
            return
        previous_id = max(b for b in done if b < batch_id)
        with temporary_results(spark) as store:
            touched = {}
            for collection in collections:
                updates = store(delta.delta_versions(batch, collection))
                ids = store(updates.select("_id").distinct())
                before = store(_stored_versions(spark, out_root, collection, batch_id - 1).join(ids, "_id", "left_semi"))
                after = _latest_versions(before.unionByName(updates), collection)
                write_batch(after, f"{out_root}/changes/{collection}", batch_id)
                touched[collection] = before, after
            stays_before, stays_after = (staging.stage_tenancies(rows) for rows in touched["tenancies"])
            rooms_after = current("rooms", batch_id)
            affected = store(
                delta.affected_property_months(
                    (props, current("rooms", batch_id - 1), stays_before), (props, rooms_after, stays_after)
                )
            )
            marts = read_batches(spark, mart_root, MART_SCHEMA, upto=previous_id)
            previous = marts.where(F.col("batch_id") == previous_id).drop("batch_id")
            full_after = (props, rooms_after, current("tenancies", batch_id))
            if batch_id % batches_per_copy == batches_per_copy - 1:
                for collection in collections:
                    if batch_id not in committed_batches(spark, f"{out_root}/current/{collection}"):
                        write_batch(_stored_versions(spark, out_root, collection, batch_id), f"{out_root}/current/{collection}", batch_id)
            write_batch(delta.recompute_groups(previous, affected, full_after), mart_root, batch_id)

    drain(export_lines_stream(spark, source), handle, checkpoint)
    last = committed_batches(spark, mart_root)[-1]
    return read_batches(spark, mart_root, MART_SCHEMA, upto=last).where(F.col("batch_id") == last).drop("batch_id")
