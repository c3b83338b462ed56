"""A current-state table merged in place, one id bucket at a time.

The table is Parquet partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
A merge reads only the buckets its updates touch (partition pruning) and
overwrites just those with dynamic partition overwrite. Rows of updated keys
are compared by the same ``max(struct)`` rule as in the batch jobs; all others
are copied within their task, so a short list of updates shuffles little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.latest import latest_by
from nightledger.session import temporary_results

DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _write(df: DataFrame, path: str) -> None:
    # Spark moves the new files into their buckets after the last task has read the old ones.
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    from nightledger.sources.catalog import _fs

    fs, p = _fs(spark, path)
    return fs.exists(p)


def merge_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    ordering: Sequence[Column | str],
    columns: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert `updates` into the table at `path`: per key the greatest `ordering` wins."""
    kept = [*columns, "bucket"]
    upd = updates.select(*columns).withColumn("bucket", bucket_of(key, buckets))
    if not _exists(spark, path):
        # One writer per bucket keeps one file per bucket; size the bucket count so a
        # bucket is a few hundred megabytes.
        new = latest_by(upd, key, ordering, columns).withColumn("bucket", bucket_of(key, buckets))
        if not updates.isEmpty():
            _write(new.select(kept).repartition("bucket"), path)
        return
    with temporary_results(spark) as store:
        upd = store(upd)
        touched = touched_buckets(upd)
        if not touched:
            return
        old = read_buckets(spark, path, touched).select(kept)
        keys = store(upd.select(F.col(key).alias("_key")).distinct())
        updated = F.col(key).eqNullSafe(F.col("_key"))
        changed = latest_by(old.join(keys, updated, "left_semi").unionByName(upd), key, ordering, kept)
        _write(old.join(keys, updated, "left_anti").unionByName(changed.select(kept)), path)


def touched_buckets(df_with_bucket: DataFrame) -> list[int]:
    """Distinct buckets of a frame (at most `buckets` values, so collecting them is bounded)."""
    return sorted(r["bucket"] for r in df_with_bucket.select("bucket").distinct().collect())


def read_buckets(spark: SparkSession, path: str, buckets: Sequence[int]) -> DataFrame:
    """Rows of the given bucket partitions only (partition pruning)."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("bucket").isin(list(buckets)))


def read_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
