"""The delta export: raw JSON lines, validated and parsed on the JVM.

Each body is trimmed of surrounding white space and parsed once into a
VARIANT. A line is valid when the trimmed text is exactly one JSON object
whose ``_id`` key (compared after the snake_case rule) holds a JSON string.
Keys are matched to the export's fields through the same snake_case rule,
so ``roomId`` and ``room_id`` both feed ``roomId``. Parsing is a projection:
no shuffle, and malformed lines become verdicts instead of failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import instant_micros, ntz_micros
from nightledger.functions.text import snake_case, snake_case_name
from nightledger.sources.schemas import COLLECTION_FIELDS

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


#: ASCII white space around a line; trimming by characters takes one step for each, however long a run is.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed_body(body="body") -> Column:
    return F.btrim(F.col(body) if isinstance(body, str) else body, F.lit(WHITE_SPACE))


def is_single_object(text: Column, parsed: Column) -> Column:
    # The parser stops after the first value, so trailing text is caught by
    # parsing "[text,0]" as an array that must have exactly two elements.
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return (
        text.startswith("{")
        & text.endswith("}")
        & parsed.isNotNull()
        & (F.coalesce(F.json_array_length(wrapped), F.lit(0)) == 2)
    )


def _entries(parsed: Column) -> Column:
    """Array of (k = snake_case key, raw = key, v = variant value), keys in binary order."""
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    return F.transform(
        F.map_entries(as_map),
        lambda e: F.struct(snake_case(e["key"]).alias("k"), e["key"].alias("raw"), e["value"].alias("v")),
    )


def field_value(entries: Column, name: str) -> Column:
    """Variant value of the first key whose snake_case form equals that of `name`."""
    target = snake_case_name(name)
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == F.lit(target)), F.lit(1))["v"]


def value_text(v: Column) -> Column:
    """JSON value as text: strings unquoted, numbers and objects as JSON text, null as NULL."""
    return F.try_variant_get(v, "$", "string")


def value_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Export lines with text, parsed value, key entries, verdict and record id."""
    with_text = lines.select("line_id", "collection", "exported_at", "body", trimmed_body().alias("text"))
    with_parse = with_text.withColumn("parsed", F.try_parse_json(F.col("text")))
    single = is_single_object(F.col("text"), F.col("parsed"))
    with_entries = with_parse.withColumn("entries", F.when(single, _entries(F.col("parsed"))))
    id_value = field_value(F.col("entries"), "_id")
    reason = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(~single, F.lit("malformed"))
        .when(F.coalesce(value_type(id_value), F.lit("")) != "STRING", F.lit("bad_id"))
    )
    out = with_entries.withColumn("reason", reason)
    return out.withColumn("valid", F.col("reason").isNull()).withColumn(
        "record_id", F.when(F.col("valid"), value_text(id_value))
    )


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """One verdict per line: line_id, collection, exported_at, record_id, valid, reason."""
    p = parse_lines(lines)
    return p.select("line_id", "collection", "exported_at", "record_id", "valid", "reason")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their original text, for the quarantine table."""
    p = parse_lines(lines)
    return p.where(~F.col("valid")).select("line_id", "collection", "exported_at", "reason", "body")


def delta_records(lines: DataFrame, collection: str) -> DataFrame:
    """Valid lines of one collection as raw export rows (export field names, values as text).

    Adds line_id, exported_at and ``instant`` (epoch microseconds): the
    updatedAt text read as an instant, or epoch milliseconds when it is a
    JSON number, or exported_at read as UTC when neither gives an instant.
    A numeric updatedAt becomes the text of its UTC day. Keys that the export
    doesn't declare are in other_fields, as (snake_case name, value as text).
    """
    fields = COLLECTION_FIELDS[collection]
    p = parse_lines(lines.where(F.col("collection") == collection)).where(F.col("valid"))
    values = {f: field_value(F.col("entries"), f) for f in fields}
    updated = values["updatedAt"]
    utype = value_type(updated)
    millis = F.when(utype.isin(*NUMBER_TYPES) | utype.startswith("DECIMAL"), F.try_variant_get(updated, "$", "double"))
    instant = F.coalesce((millis * 1000).cast("long"), instant_micros(value_text(updated)), ntz_micros("exported_at"))
    day = F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int")).cast("string")
    texts = {f: value_text(v) for f, v in values.items()}
    texts["updatedAt"] = F.coalesce(day, texts["updatedAt"])
    others = F.filter("entries", lambda e: ~e["k"].isin([snake_case_name(f) for f in fields]))
    return p.select(
        *[texts[f].alias(f) for f in fields],
        F.transform(others, lambda e: F.struct(e["k"].alias("name"), value_text(e["v"]).alias("value"))).alias("other_fields"),
        "line_id",
        "exported_at",
        instant.alias("instant"),
    )


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Per collection and top-level key: lines holding it, lines holding null, JSON types of the rest."""
    p = parse_lines(lines).where(F.col("entries").isNotNull())
    keys = p.select("collection", F.explode("entries").alias("e")).select(
        "collection", F.col("e.raw").alias("field"), value_type(F.col("e.v")).alias("t")
    )
    json_type = (
        F.when(F.col("t") == "VOID", F.lit(None))
        .when(F.col("t").startswith("OBJECT"), "object")
        .when(F.col("t").startswith("ARRAY"), "array")
        .when(F.col("t") == "BOOLEAN", "boolean")
        .when(F.col("t") == "STRING", "string")
        .otherwise("number")
    )
    typed = keys.withColumn("json_type", json_type)
    return typed.groupBy("collection", "field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("t") == "VOID").cast("long")).alias("null_lines"),
        F.array_sort(F.collect_set("json_type")).alias("value_types"),
    )


def raw_field_names(lines: DataFrame, export_columns: dict[str, list[str]]) -> DataFrame:
    """(collection, raw_name) for export table columns and for keys seen in valid JSON objects."""
    spark = lines.sparkSession
    table_names = spark.createDataFrame(
        [(c, n) for c, names in export_columns.items() for n in names], "collection string, raw_name string"
    )
    p = parse_lines(lines).where(F.col("entries").isNotNull())
    line_keys = p.select("collection", F.explode("entries.raw").alias("raw_name"))
    return table_names.unionByName(line_keys).distinct()


def normalize_column_names(lines: DataFrame, export_columns: dict[str, list[str]]) -> DataFrame:
    names = raw_field_names(lines, export_columns).withColumn("column_name", snake_case("raw_name"))
    per_column = names.groupBy("collection", "column_name").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(per_column, ["collection", "column_name"]).select(
        "collection", "raw_name", "column_name", (F.col("_n") > 1).alias("collides")
    )
