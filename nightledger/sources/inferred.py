"""Loading JSONL exports whose fields are not known beforehand.

Columns and their types come from one aggregate over every value of every line, which Spark combines within tasks, so
one odd value anywhere makes a column text and no value is lost by typing. The tables are published like any other
relation: a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import accepts_date_text, instant_micros, written_date
from nightledger.sources import catalog
from nightledger.sources.jsonl import COLLECTIONS, read_checked_lines

NAMESPACE = "inferred"


def inferred_types(documents: DataFrame) -> DataFrame:
    """(column_name, column_type) for each key of `documents` (a map of texts named fields) with a value other than null.

    A column is 'date' if all its values are dates YYYY-MM-DD, else 'timestamp' if all pass the date rule of staging,
    else 'string'. Numbers, booleans, arrays and objects count as text, as JSON writes them; none of these reads as a date.
    """
    # With a plain explode, Spark filters empty maps first and parses each line again for that.
    values = documents.select(F.explode_outer("fields").alias("column_name", "text")).where("text is not null")
    checked = values.select("column_name", (F.length("text") == 10).alias("short"), accepts_date_text("text").alias("dated"))
    types = checked.groupBy("column_name").agg(F.every(F.col("short") & F.col("dated")).alias("dates"), F.every("dated").alias("times"))
    kind = F.when(F.col("dates"), "date").when(F.col("times"), "timestamp").otherwise("string")
    return types.select("column_name", kind.alias("column_type"))


def _typed(text: Column, column_type: str) -> Column:
    if column_type == "date":
        return written_date(text)
    return F.timestamp_micros(instant_micros(text)) if column_type == "timestamp" else text


def load_inferred(spark: SparkSession, folder: str, target_root: str, table: str) -> DataFrame:
    """Store one JSONL folder as a typed table; returns (column_name, column_type, filled) from what was stored.

    Timestamps are stored as instants; a text without an offset is read as UTC. A line that isn't one JSON object fails
    the load, blank lines are skipped, and a folder without any value gives a table without rows or columns to report.
    """
    documents = read_checked_lines(spark, folder, F.try_variant_get(F.try_parse_json("line"), "$", "map<string,string>"), "fields")
    # One row for each column of the table.
    types = {row.column_name: row.column_type for row in inferred_types(documents).orderBy("column_name").collect()}
    if not types:
        return spark.createDataFrame([], "column_name string, column_type string, filled long")
    columns = [_typed(F.try_element_at("fields", F.lit(name)), kind).alias(name) for name, kind in types.items()]
    catalog.publish(documents.select(columns), target_root, NAMESPACE, table)
    stored = catalog.read_current(spark, target_root, NAMESPACE, table)
    # Counted by place, as a name may hold any character.
    filled = stored.toDF(*map(str, range(len(types)))).agg(*[F.count(str(i)) for i in range(len(types))]).first()
    report = [(name, kind, n) for (name, kind), n in zip(types.items(), filled, strict=True)]
    return spark.createDataFrame(report, "column_name string, column_type string, filled long")


def load_inferred_exports(spark: SparkSession, jsonl_dir: str, target_root: str) -> DataFrame:
    """Load the three exports without a declared schema; one row per table_name and column_name with type and filled."""
    reports = []
    for table in COLLECTIONS:
        report = load_inferred(spark, f"{jsonl_dir.rstrip('/')}/{table}", target_root, table)
        reports.append(report.select(F.lit(table).alias("table_name"), "*"))
    return reports[0].union(reports[1]).union(reports[2])
