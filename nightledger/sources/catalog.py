"""Publishing relations so that readers never see a half-written one.

A relation lives in a folder ``<root>/<namespace>/<name>/`` holding one
sub-folder per published version, ``v=<token>``, where tokens sort by
publication time. Spark writes a ``_SUCCESS`` marker only after the job
commits every file, so the current version is the greatest token with that
marker: a run stopped at any point leaves a version without it, which
readers skip. The session catalog table ``<namespace>.<name>`` is then
pointed at the new version in one metadata operation.

Older versions are left in place for readers still scanning them; expiring
them is a storage lifecycle policy, not something a job run deletes.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def relation_root(root: str, namespace: str, name: str) -> str:
    return f"{root.rstrip('/')}/{namespace}/{name}"


def new_version_token() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, rel_root: str) -> list[str]:
    fs, p = _fs(spark, rel_root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                out.append(name[2:])
    return sorted(out)


def current_version_path(spark: SparkSession, rel_root: str) -> str | None:
    versions = committed_versions(spark, rel_root)
    return f"{rel_root}/v={versions[-1]}" if versions else None


def ensure_namespace(spark: SparkSession, root: str, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root.rstrip('/')}/{namespace}'")


def register(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Point catalog table namespace.name at `path` (create it on first use)."""
    table = f"{namespace}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def publish(df: DataFrame, root: str, namespace: str, name: str) -> str:
    """Write `df` as a new version of namespace.name and make it current; returns its path."""
    spark = df.sparkSession
    path = f"{relation_root(root, namespace, name)}/v={new_version_token()}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    ensure_namespace(spark, root, namespace)
    register(spark, namespace, name, path)
    return path


def read_current(spark: SparkSession, root: str, namespace: str, name: str) -> DataFrame:
    path = current_version_path(spark, relation_root(root, namespace, name))
    if path is None:
        raise FileNotFoundError(f"no committed version of {namespace}.{name} under {root}")
    return spark.read.parquet(path)


# Relations stored in parts ------------------------------------------------------------------------

#: Marks a part that a version replaces, so that a part left without rows is known to be empty.
PRESENT = "_present"


def publish_parts(
    df: DataFrame, root: str, namespace: str, name: str, part: str, parts: DataFrame | None = None, replace_all: bool = False
) -> str:
    """Write `df` as new contents of the parts that it and `parts` (values of column `part`) name; returns the path.

    All parts of a version become current together, when Spark has committed them. Files of other parts are not
    touched. With `replace_all`, parts of earlier versions are no longer current.
    """
    path = f"{relation_root(root, namespace, name)}/v={new_version_token()}" + ("-all" if replace_all else "")
    named = df.select(part).union(parts.select(part)) if parts is not None else df.select(part)
    rows = df.withColumn(PRESENT, F.lit(True)).unionByName(named.distinct(), allowMissingColumns=True)
    rows.hint("rebalance", part).write.partitionBy(part).parquet(path)
    return path


def _part_folders(spark: SparkSession, rel_root: str, part: str) -> list[dict[str, str]]:
    """Folder of each part in each committed version since all parts were last replaced, oldest first."""
    found: list[dict[str, str]] = []
    fs, _ = _fs(spark, rel_root)
    for version in committed_versions(spark, rel_root):
        folders = [s.getPath() for s in fs.listStatus(_fs(spark, f"{rel_root}/v={version}")[1]) if s.isDirectory()]
        parts = {f.getName(): str(f) for f in folders if f.getName().startswith(f"{part}=")}
        found = [parts] if version.endswith("-all") else [*found, parts]
    return found


def read_parts(spark: SparkSession, root: str, namespace: str, name: str, part: str, replaced: bool = False) -> DataFrame:
    """The relation with the newest committed version of each part.

    With `replaced`, the relation as it was when all parts were last replaced, without the parts published since.
    """
    rel_root = relation_root(root, namespace, name)
    versions = _part_folders(spark, rel_root, part)[: 1 if replaced else None]
    if not versions:
        raise FileNotFoundError(f"no committed version of {namespace}.{name} under {root}")
    newest = {folder: path for parts in versions for folder, path in parts.items()}
    if not newest:
        return spark.read.parquet(current_version_path(spark, rel_root)).where(PRESENT).drop(PRESENT)
    found = spark.read.option("basePath", rel_root).parquet(*newest.values())
    return found.where(PRESENT).drop(PRESENT, "v")


def parts_since_replaced(spark: SparkSession, root: str, namespace: str, name: str, part: str) -> DataFrame:
    """(part): the parts published since all were last replaced."""
    rel_root = relation_root(root, namespace, name)
    paths = [path for parts in _part_folders(spark, rel_root, part)[1:] for path in parts.values()]
    if not paths:
        return read_parts(spark, root, namespace, name, part).select(part).where("false")
    return spark.read.option("basePath", rel_root).parquet(*paths).select(part).distinct()
