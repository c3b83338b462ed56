"""Erase tenants from stored booking data on request.

Bookings stay, so occupancy doesn't change; only the tenant goes. In raw export lines the tenant's value is replaced
within the JSON text and every other byte stays.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import snake_case_name
from nightledger.session import with_known_size
from nightledger.sources import catalog
from nightledger.sources.export_lines import parse_lines, value_text

TENANT = "tenant_id"
ERASED = "erased"


def without_tenants(tenancies: DataFrame, erased: DataFrame) -> DataFrame:
    """`tenancies` with a null tenant_id where it is one of `erased` (tenant_id), compared exactly."""
    listed = with_known_size(erased.where(F.col(TENANT).isNotNull()).select(F.col(TENANT).alias("_erased")).distinct())
    marked = tenancies.join(listed, F.col(TENANT) == F.col("_erased"), "left")
    kept = F.when(F.col("_erased").isNull(), F.col(TENANT)).alias(TENANT)
    return marked.select([kept if c == TENANT else F.col(c) for c in tenancies.columns])


def with_null_tenant(body: str) -> str:
    """A JSON object's text with null as the value of its tenant key, whichever way that is written."""
    decoder, at, out, copied = json.JSONDecoder(strict=False), body.index("{") + 1, [], 0

    def skip(at: int) -> int:
        while body[at] in " \t\r\n,:":
            at += 1
        return at

    while body[at := skip(at)] != "}":
        key, at = decoder.raw_decode(body, at)
        start = skip(at)
        _, at = decoder.raw_decode(body, start)
        if snake_case_name(key) == TENANT:
            out += [body[copied:start], "null"]
            copied = at
    return "".join([*out, body[copied:]])


def lines_without_tenants(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Export lines without the tenants in `erased`.

    A line that is one JSON object gets null for a listed tenant. Any other line that holds a listed id in double quotes
    becomes empty. All other lines stay as they are. Ids with a double quote in them are found in objects only.
    """
    tenant = F.filter("entries", lambda e: e["k"] == TENANT)
    in_object = F.transform(tenant, lambda e: value_text(e["v"]))
    between_quotes = F.split("body", '"')
    quoted = F.slice(between_quotes, 2, F.greatest(F.size(between_quotes) - 2, F.lit(0)))
    named = parse_lines(lines).select("line_id", F.explode(F.coalesce(in_object, quoted)).alias(TENANT), F.col("entries").isNotNull().alias("is_object"))
    hit = named.join(erased.select(TENANT).distinct(), TENANT, "left_semi").select(F.col("line_id").alias("_line"), "is_object").distinct()
    marked = lines.join(with_known_size(hit), F.col("line_id") == F.col("_line"), "left")
    others = marked.where("_line is null or not is_object")
    others = others.withColumn("body", F.when(F.col("_line").isNull(), F.col("body")).otherwise("")).select(lines.columns)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["new_body"] = batch["body"].map(with_null_tenant)
            yield batch[["line_id", "new_body"]]

    # Only the few lines that change are read by Python.
    objects = marked.where("is_object")
    new = objects.select("line_id", "body").mapInPandas(rewrite, f"line_id {lines.schema['line_id'].dataType.simpleString()}, new_body string")
    rewritten = objects.join(new, "line_id").withColumn("body", F.col("new_body")).select(lines.columns)
    return others.unionByName(rewritten)


def erase_tenants(tenancies: DataFrame, lines: DataFrame, erased: DataFrame, target_root: str) -> tuple[DataFrame, DataFrame]:
    """Store both tables without the tenants in `erased` under `target_root`; returns what was stored."""
    spark = tenancies.sparkSession
    catalog.publish(without_tenants(tenancies, erased), target_root, ERASED, "tenancy_export")
    catalog.publish(lines_without_tenants(lines, erased), target_root, ERASED, "export_lines")
    return tuple(catalog.read_current(spark, target_root, ERASED, name) for name in ("tenancy_export", "export_lines"))
