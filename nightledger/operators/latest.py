"""Choosing the latest version of each document.

``max(struct(ordering..., payload...))`` per id is an ordinary aggregate with
a fixed-size buffer, so Spark combines it map-side: an id repeated millions of
times never gathers its rows in one place, unlike a ``row_number`` window.
Struct ordering compares fields left to right with NULL lowest, and strings in
binary (code point) order, which is exactly the tie-break the exports need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import as_col
from nightledger.functions.dates import instant_micros
from nightledger.functions.text import is_hex_id, pack_id, unpack_id
from nightledger.sources.schemas import TENANCY_FIELDS

#: Fields of the exports that hold ids of documents.
ID_FIELDS = ("_id", "roomId", "tenant_id", "propertyId")

# Tie-break fields after the update instant, most significant first.
TENANCY_TIE_BREAK = ("checkOutDate", "status", "checkInDate", "roomId", "tenant_id")


def latest_by(
    df: DataFrame, key: str, ordering: Sequence[Column | str], payload: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """One row per `key`: the payload of the row with the greatest `ordering` tuple.

    Payload columns that also order the rows are best given by name: they are then shuffled once, not twice. So are
    `ids`, text columns of ids (the key may be one), which are packed for the shuffle.
    """
    named = [o for o in ordering if isinstance(o, str)]
    order_fields = {o if isinstance(o, str) else f"_o{i}": as_col(o) for i, o in enumerate(ordering)}
    fields = order_fields | {c: F.col(c) for c in payload if c != key and c not in named}
    whole = F.struct(*[c.alias(name) for name, c in fields.items()])
    packed_fields = [c for c in ids if c in fields]
    if packed_fields:
        # Packed ids sort like their texts only among themselves, so rows with other ids compete apart until the end.
        short = reduce(and_, [F.coalesce(is_hex_id(c), F.lit(True)) for c in packed_fields])
        packed = F.struct(*[(pack_id(c) if name in ids else c).alias(name) for name, c in fields.items()])
        found = df.groupBy((pack_id(key) if key in ids else F.col(key)).alias("_key")).agg(
            F.max(F.when(short, packed)).alias("_packed"), F.max(F.when(~short, whole)).alias("_whole")
        )
        texts = {name: unpack_id(f"_packed.{name}") if name in ids else F.col(f"_packed.{name}") for name in fields}
        # Almost always one of the two is missing, and then no text is unpacked to compare them.
        later = F.col("_whole") > F.struct(*[c.alias(name) for name, c in texts.items()])
        other = F.col("_whole").isNotNull() & (F.col("_packed").isNull() | later)
        best = {c: F.when(other, F.col(f"_whole.{c}")).otherwise(texts[c]) for c in payload if c != key}
        found_key = unpack_id("_key") if key in ids else F.col("_key")
        return found.select(found_key.alias(key), *[c.alias(name) for name, c in best.items()])
    found = df.groupBy(key).agg(F.max(whole).alias("_best"))
    return found.select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in payload if c != key])


def latest_tenancy_versions(raw_tenancies: DataFrame) -> DataFrame:
    """Latest raw row per booking _id: greatest update instant, then the tie-break fields.

    Exact repeats and row order never matter. Returns raw columns.
    """
    ordering = [instant_micros("updatedAt"), *TENANCY_TIE_BREAK, "updatedAt"]
    out = latest_by(raw_tenancies, "_id", ordering, TENANCY_FIELDS, ID_FIELDS)
    return out.select(*TENANCY_FIELDS)
