"""Interval arithmetic on date ranges, without a calendar cross join.

All intervals are half-open ``[start, end)`` DATE ranges. Occupancy is kept at
(room, month) grain as a 31-bit day mask: bit ``d`` is set when day ``d + 1``
of the month is covered. Masks combine with the built-in ``bit_or`` aggregate,
whose buffer is one long, so Spark aggregates them map-side before any shuffle
and no key, however hot, ever gathers its rows in one task. Counting days is
``bit_count``, intersecting two sets is ``&``.

Per-key sort windows (run merging) are only applied after a pre-aggregation
that bounds each group by the length of the calendar, not by the data volume:
:func:`merge_runs` first reduces rows to one per (key, start day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.columns import as_col

def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")

DAYS_IN_LONGEST_MONTH = 31


def months_touched(start, end) -> Column:
    """Array of first days of the months that [start, end) touches (start < end)."""
    s, e = as_col(start), as_col(end)
    return F.sequence(F.trunc(s, "month"), F.trunc(F.date_sub(e, 1), "month"), one_month())


def month_pieces(df: DataFrame, start: str, end: str, month: str = "month") -> DataFrame:
    """One row per month touched by each [start, end) interval, with the piece inside that month.

    Rows must satisfy start < end. Adds ``month``, ``piece_start`` and ``piece_end``.
    """
    out = df.withColumn(month, F.explode(months_touched(start, end)))
    m = F.col(month)
    return out.withColumn("piece_start", F.greatest(F.col(start), m)).withColumn(
        "piece_end", F.least(F.col(end), F.add_months(m, 1))
    )


def _pow2(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent).cast("long")


def day_mask(month, piece_start, piece_end) -> Column:
    """Mask of the days [piece_start, piece_end) inside `month` (both within the month)."""
    lo = F.datediff(as_col(piece_start), as_col(month))
    hi = F.datediff(as_col(piece_end), as_col(month))
    return _pow2(hi) - _pow2(lo)


def with_month_masks(df: DataFrame, start: str, end: str, mask: str, month: str = "month") -> DataFrame:
    """Split [start, end) into months and attach each piece's day mask."""
    pieces = month_pieces(df, start, end, month)
    return pieces.withColumn(mask, day_mask(month, "piece_start", "piece_end")).drop("piece_start", "piece_end")


def mask_days(mask) -> Column:
    """Number of days in a mask."""
    return F.bit_count(as_col(mask)).cast("long")


def mask_has_day(mask, day_offset: int) -> Column:
    """1 when day `day_offset` (0-based) is in the mask, else 0."""
    return F.shiftright(as_col(mask), day_offset).bitwiseAND(F.lit(1)).cast("long")


def mask_to_dates(month, mask) -> Column:
    """Array of the dates whose bits are set in a month mask."""
    m, k = as_col(month), as_col(mask)
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(DAYS_IN_LONGEST_MONTH - 1)),
        lambda d: k.bitwiseAND(_pow2(d)) != 0,
    )
    return F.transform(offsets, lambda d: F.date_add(m, d))


def clip(df: DataFrame, start: str, end: str, lo: Column | None, hi_exclusive: Column | None) -> DataFrame:
    """Clip [start, end) to [lo, hi_exclusive) and keep the non-empty rows."""
    out = df
    if lo is not None:
        out = out.withColumn(start, F.greatest(F.col(start), lo))
    if hi_exclusive is not None:
        out = out.withColumn(end, F.least(F.col(end), hi_exclusive))
    return out.where(F.col(start) < F.col(end))


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    touching: bool,
    count_col: str | None = None,
) -> DataFrame:
    """Merge [start, end) intervals per key into maximal runs.

    ``touching=True`` also joins intervals where one ends on the day the next
    starts. Rows are first reduced to one per (key, start) with the latest end
    (and a row count when `count_col` is given), so each window partition holds
    at most one row per calendar day. Returns one row per (key, start) with its
    ``run_start``; callers aggregate or join on it.
    """
    aggs = [F.max(end).alias(end)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    by_start = df.groupBy(*keys, start).agg(*aggs)
    order = Window.partitionBy(*keys).orderBy(start)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(end).over(earlier)
    if touching:
        new_run = reach.isNull() | (F.col(start) > reach)
    else:
        new_run = reach.isNull() | (F.col(start) >= reach)
    # Starts ascend within a key, so the latest start that opened a run is the current run's start.
    flagged = by_start.withColumn("_new_run", new_run)
    opened = F.when(F.col("_new_run"), F.col(start))
    return flagged.withColumn(
        "run_start", F.max(opened).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new_run")
