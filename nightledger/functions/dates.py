"""Date and instant parsing for the raw exports.

Every temporal field of the exports is text. The date rule used throughout
the library: a text gives its written calendar day when it is a valid date
``YYYY-MM-DD``, alone or followed by ``T`` or one space and a valid time
``HH:MM:SS`` with an optional fraction and an optional ``Z`` or ``±HH:MM``
offset. Anything else gives NULL. The offset never moves the day.

Spark's own casts are too lenient for this (``'2025-05'`` and ``'2030'`` cast
to dates), so the shape is checked with one regular expression first and only
the ten date characters are cast, which also rejects impossible days such as
``2025-02-30``. Everything stays a built-in expression, so it runs inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.columns import as_col

# Shape of an accepted date or timestamp text.
DATE_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _bare_date_shape(c: Column) -> Column:
    # Ten characters, dashes at 5 and 8, digits at both ends: with a successful
    # cast this is exactly the bare YYYY-MM-DD form, checked without a regex.
    return (
        (F.length(c) == 10)
        & (c.substr(5, 1) == "-")
        & (c.substr(8, 1) == "-")
        & c.substr(1, 1).between("0", "9")
        & c.substr(10, 1).between("0", "9")
    )


def written_date(c) -> Column:
    """The calendar day written in the text, or NULL when the rule rejects it."""
    c = as_col(c)
    return F.when(_bare_date_shape(c), c.try_cast("date")).when(
        (F.length(c) > 10) & c.rlike(DATE_TEXT_PATTERN), c.substr(1, 10).try_cast("date")
    )


def accepts_date_text(c) -> Column:
    """True when the text has the accepted shape and a real calendar day."""
    return F.coalesce(written_date(c).isNotNull(), F.lit(False))


def instant_micros(c) -> Column:
    """Microseconds since the epoch (UTC) of an accepted text, else NULL.

    The offset is applied; ``Z`` or no zone means UTC; a bare date is midnight UTC.
    """
    c = as_col(c)
    day = c.substr(1, 10).try_cast("date")
    has_time = F.length(c) > 10
    seconds = (
        c.substr(12, 2).cast("long") * 3600
        + c.substr(15, 2).cast("long") * 60
        + c.substr(18, 2).cast("long")
    )
    # The shape is already checked, so plain substrings locate the optional parts.
    fraction = F.when(c.substr(20, 1) == ".", F.regexp_extract(c.substr(21, 12), r"^(\d+)", 1)).otherwise(
        F.lit("")
    )
    fraction_micros = F.when(
        fraction != "", F.rpad(fraction.substr(1, 6), 6, "0").cast("long")
    ).otherwise(F.lit(0))
    offset_text = F.substring(c, -6, 6)
    has_offset = (F.length(c) > 19) & offset_text.substr(1, 1).isin("+", "-")
    offset_minutes = F.when(
        has_offset,
        (offset_text.substr(2, 2).cast("long") * 60 + offset_text.substr(5, 2).cast("long"))
        * F.when(offset_text.startswith("-"), F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    time_micros = F.when(
        has_time,
        seconds * MICROS_PER_SECOND + fraction_micros - offset_minutes * 60 * MICROS_PER_SECOND,
    ).otherwise(F.lit(0))
    total = F.unix_date(day).cast("long") * MICROS_PER_DAY + time_micros
    return F.when(accepts_date_text(c), total)


def ntz_micros(c) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ value read as UTC."""
    c = as_col(c)
    clock = (F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60) * MICROS_PER_SECOND
    seconds = (F.date_part(F.lit("SECOND"), c) * MICROS_PER_SECOND).cast("long")
    return F.unix_date(c.cast("date")).cast("long") * MICROS_PER_DAY + clock + seconds


def end_of_day_micros(day) -> Column:
    """First microsecond after the given day, UTC (exclusive end of that day)."""
    return (F.unix_date(as_col(day)).cast("long") + 1) * MICROS_PER_DAY


def micros_to_timestamp(c) -> Column:
    """Epoch microseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Built from the day number and the microsecond of the day, so the value
    does not depend on the session time zone.
    """
    m = as_col(c)
    day = F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))
    within = F.pmod(m, F.lit(MICROS_PER_DAY))
    return F.when(m.isNotNull(), F.timestamp_add("MICROSECOND", within, day.cast("timestamp_ntz")))
