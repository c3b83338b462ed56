"""Session-level settings the jobs rely on.

Jobs that write intermediate or final folders, or cut lineage in iterative
algorithms, use the shared folder the cluster names in ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``). On a cluster without one they
fail clearly. Only in local mode, where one machine does everything, a
temporary folder takes its place.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        d = tempfile.mkdtemp(prefix="nightledger-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "this job needs a shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return d.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/nightledger/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder, so later plans stay short and survive lost executors."""
    folder = require_checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def with_known_size(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read again, so Spark knows its size when it plans a join.

    A short list of ids then goes to the tasks, and the texts it is joined with need no shuffle; a long one is
    joined by shuffling, as Spark's own threshold says.
    """
    path = scratch_path(df.sparkSession, "ids")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a frame like with_known_size; what it stored is deleted when the block ends.

    Frames that outlive the block must not read from stored ones.
    """
    folder = scratch_path(spark, "temporary")

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
