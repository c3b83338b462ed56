"""Number all rows in a global order without gathering them in one task.

Rows are sorted by range partitions: every row of a partition comes before every row of the next. A row's position is
its place within its partition plus the number of rows in the partitions before, so only one count for each partition
comes back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.session import cut_lineage

#: monotonically_increasing_id keeps the partition above these bits and the row's place within it below.
PLACE_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """`df` with a column `position`: 1, 2, 3 ... without gaps in the given order; equal rows stand in any order."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id_", F.monotonically_increasing_id())
    # The ids must not change between the two readings.
    placed = cut_lineage(placed)
    part = F.shiftrightunsigned("_id_", PLACE_BITS)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=1)
    offsets = [(p, first) for (p, _), first in zip(sizes, before)]
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part long, _first long"))
    place = F.col("_id_").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(starts, part == F.col("_part")).select((F.col("_first") + place).alias(position), *df.columns)
