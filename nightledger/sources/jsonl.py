"""Loading the JSONL document exports into raw tables.

Each export is a folder of JSON-lines files, one flat object per line. Lines
are parsed with the declared all-string schema, so a key absent from every line
still yields its column, and an absent key loads like an explicit null. A line
that isn't exactly one object fails the load: none is lost or turned into NULLs. camelCase keys become snake_case column names. Executors parse their
file splits in parallel; there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.text import snake_case_name
from nightledger.sources.export_lines import is_single_object, trimmed_body
from nightledger.sources.schemas import COLLECTION_SCHEMAS

# Export folder names, as delivered by the document store.
COLLECTIONS = ("properties", "rooms", "tenancies")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the snake_case rule; refuse names that would collide."""
    names = [snake_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after snake_case: {df.columns} -> {names}")
    return df.toDF(*names)


def read_checked_lines(spark: SparkSession, folder: str, value: Column, name: str) -> DataFrame:
    """`value` as column `name` for each line of a folder that isn't blank; a line that isn't exactly one JSON object fails.

    `value` reads the trimmed text from column line. If it uses try_parse_json("line"), a line is parsed once for both.
    """
    lines = spark.read.text(folder).select(trimmed_body("value").alias("line")).where("line != ''")
    single = is_single_object(F.col("line"), F.try_parse_json("line"))
    failure = F.raise_error(F.concat(F.lit("not exactly one JSON object: "), F.substring("line", 1, 200)))
    return lines.select(F.when(single, value).otherwise(failure).alias(name))


def read_export_jsonl(spark: SparkSession, folder: str, collection: str) -> DataFrame:
    """One export folder as a DataFrame with the export's raw field names; blank lines are skipped."""
    record = F.from_json("line", COLLECTION_SCHEMAS[collection], {"mode": "FAILFAST"})
    return read_checked_lines(spark, folder, record, "record").select("record.*")


def load_raw(spark: SparkSession, jsonl_dir: str, collection: str) -> DataFrame:
    """Raw table of one collection: declared schema, snake_case columns."""
    return snake_case_columns(read_export_jsonl(spark, f"{jsonl_dir.rstrip('/')}/{collection}", collection))
