"""Exactly-once micro-batch outputs.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same input (offsets are logged before the batch runs).
Every sink here writes a batch's rows to ``<root>/batch_id=<id>`` with
overwrite, so a replay replaces its own earlier attempt instead of adding to
it: output is exactly once. Readers take the committed batch folders
(those with Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nightledger.sources.catalog import SUCCESS_MARKER, _fs


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """Rows of all committed batches (up to and including `upto`), with their batch_id."""
    batches = [b for b in committed_batches(spark, root) if upto is None or b <= upto]
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    if not batches:
        return spark.createDataFrame([], with_batch)
    base = root.rstrip("/")
    paths = [f"{base}/batch_id={b}" for b in batches]
    df = spark.read.schema(with_batch).option("basePath", base).parquet(*paths)
    return df.select(*schema.fieldNames(), F.col("batch_id").cast("long"))
