"""Frequent items of a weighted column, found with a fixed number of counters.

Each task keeps at most `counters` sums. When more items turn up, the largest sum that no longer fits is taken off all
of them and what falls to zero is forgotten. This takes at least `counters` + 1 times that amount off the task's weight,
so no item loses more than the task's weight / (`counters` + 1). Sums of different tasks add up, and so do their losses.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item: str, weight: str, counters: int = 4000) -> DataFrame:
    """(item, at_least, at_most): bounds of the summed weight, which is positive in each row, for items that stood out.

    Every item with more than all weight / (`counters` + 1) is there, and the bounds are at most that far apart. Other
    items may be there too; the number of rows is at most `counters` for each task.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, lost = pd.Series(dtype="int64"), 0
        for batch in batches:
            sums = sums.add(batch.groupby(item)[weight].sum(), fill_value=0).astype("int64")
            if len(sums) > counters:
                excess = int(sums.nlargest(counters + 1).iloc[-1])
                sums, lost = sums[sums > excess] - excess, lost + excess
        yield pd.DataFrame({item: sums.index.astype(object), "sum": sums.to_numpy(), "lost": 0})
        yield pd.DataFrame({item: [None], "sum": [0], "lost": [lost]})

    schema = f"{item} {df.schema[item].dataType.simpleString()}, sum long, lost long"
    found = df.where(F.col(item).isNotNull()).select(item, weight).mapInPandas(summarise, schema)
    sums = found.groupBy(item).agg(F.sum("sum").alias("at_least"), F.sum("lost").alias("lost"))
    # The row without an item has what every item may have lost.
    lost = F.broadcast(sums.where(F.col(item).isNull()).select(F.col("lost").alias("all_lost")))
    kept = sums.where(F.col(item).isNotNull()).crossJoin(lost)
    return kept.select(item, "at_least", (F.col("at_least") + F.col("all_lost")).alias("at_most"))
