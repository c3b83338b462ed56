"""Text normalisation used by staging and the audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.columns import as_col

UNKNOWN = "UNKNOWN"
CANCELLED = "CANCELLED"

#: First byte of packed ids that are kept as text; no UTF-8 text starts with it.
_PLAIN = b"\xff"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def upper_or_unknown(c) -> Column:
    """Upper-case with full Unicode mapping (ß becomes SS), no trimming; NULL becomes UNKNOWN."""
    return F.coalesce(F.upper(as_col(c)), F.lit(UNKNOWN))


def normalized_status(c) -> Column:
    """Booking status as staged: upper-cased, not trimmed, NULL becomes UNKNOWN."""
    return upper_or_unknown(c)


def is_cancelled(staged_status) -> Column:
    """Occupancy treats a booking as cancelled only when its staged status is exactly CANCELLED."""
    return as_col(staged_status) == F.lit(CANCELLED)


def is_hex_id(c) -> Column:
    """True for two ASCII characters and pairs of lower-case hexadecimal digits, the usual ids of document stores."""
    return as_col(c).rlike(r"^[ -~]{2}([0-9a-f]{2})*\z")


def pack_id(c) -> Column:
    """A text id as bytes, for shuffles: hexadecimal digits take half the room, and any other text one byte more.

    Only equal ids have equal bytes. Among ids that is_hex_id accepts, bytes sort as the texts do.
    """
    c = as_col(c)
    packed = F.concat(F.substring(c, 1, 2).cast("binary"), F.unhex(c.substr(F.lit(3), F.length(c))))
    return F.when(is_hex_id(c), packed).otherwise(F.concat(F.lit(_PLAIN), c.cast("binary")))


def unpack_id(c) -> Column:
    """The text that pack_id packed."""
    c = as_col(c)
    digits = F.lower(F.hex(c.substr(F.lit(3), F.length(c))))
    packed = F.concat(c.substr(1, 2).cast("string"), digits)
    return F.when(c.substr(1, 1) == F.lit(_PLAIN), c.substr(F.lit(2), F.length(c)).cast("string")).otherwise(packed)


def snake_case(c) -> Column:
    """camelCase to snake_case.

    Inserts '_' before each upper-case ASCII letter that follows a lower-case
    ASCII letter or digit, then lower-cases ASCII letters only. '_id' stays '_id'.
    """
    split = F.regexp_replace(as_col(c), r"([a-z0-9])([A-Z])", "$1_$2")
    return F.translate(split, _ASCII_UPPER, _ASCII_LOWER)


def snake_case_name(name: str) -> str:
    """The same rule for a plain Python string (used for DataFrame column names)."""
    out = []
    for i, ch in enumerate(name):
        prev = name[i - 1] if i > 0 else ""
        if "A" <= ch <= "Z" and ("a" <= prev <= "z" or "0" <= prev <= "9"):
            out.append("_")
        out.append(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch)
    return "".join(out)


def ratio_half_up(numerator, denominator, places: int = 4) -> Column:
    """numerator / denominator rounded half-up to `places` decimals, computed exactly.

    Integer arithmetic avoids the binary-float ties that make the rounding of
    ratios such as 57/800 engine dependent. NULL when the denominator is 0.
    """
    n = as_col(numerator).cast("long")
    d = as_col(denominator).cast("long")
    scale = 10**places
    # Narrow decimals keep 18 fractional digits in the quotient, so floor() is exact.
    x = (n * F.lit(2 * scale) + d).cast("decimal(20,0)")
    y = (d * F.lit(2)).cast("decimal(20,0)")
    return F.when(d != 0, F.floor(x / y).cast("double") / F.lit(float(scale)))
