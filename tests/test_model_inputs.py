"""Learning jobs read their input a fixed number of times, however often the fitting goes over the features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightledger.plans import models

BOOKINGS = 200


@pytest.mark.parametrize("job", [models.tenant_segments, lambda *tables: models.cancellation_model(*tables, None, dt.date(2030, 3, 1))])
def test_fitting_reads_bookings_at_most_twice(spark, job):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(status):
        reads.add(1)
        return status

    i = F.col("id")
    rows = spark.range(BOOKINGS).select(
        F.concat(F.lit("t_"), i).alias("id"), F.lit("r").alias("room_id"), F.concat(F.lit("u_"), i % 40).alias("tenant_id"),
        F.date_add(F.lit(dt.date(2030, 1, 1)), (i % 90).cast("int")).alias("check_in_date"),
        F.date_add(F.lit(dt.date(2030, 1, 2)), (i % 90 + i % 7).cast("int")).alias("check_out_date"),
        F.when(i % 3 == 0, "CANCELLED").otherwise("ACTIVE").alias("status"),
    )
    rooms = spark.createDataFrame([("r", "p", "1", "A", None)], "id string, property_id string, room_number string, room_type string, deleted_at date")
    properties = spark.createDataFrame(
        [("p", "A", "B", None, None, None)],
        "id string, property_name string, property_city string, deleted_at date, lease_start_date date, lease_end_date date",
    )
    assert job(rows.withColumn("status", counted("status")), rooms, properties).count() > 0
    assert 0 < reads.value <= 2 * BOOKINGS
