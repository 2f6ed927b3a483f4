"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Quantiles between which the middle of a group is looked for.
MIDDLE = (0.495, 0.505)


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The median of ``column`` per ``keys``; of an even number, the mean of the middle two.

    A bounded sketch of each group splits it into a lower, a middle and an upper part, and
    counting the parts tells which of them hold the middle ranks.  Only the different values
    of those parts are put in order, normally a hundredth of the group.  A poor sketch costs
    time, never exactness.  Null values don't count; keys must not be null.  ``df`` is read
    twice.  Returns the keys and ``median``.
    """
    keys = list(keys)
    valued = df.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("_v"))
    sketch = valued.groupBy(*keys).agg(F.percentile_approx("_v", list(MIDDLE), 2000).alias("_cut"))
    part = F.when(F.col("_v") < F.col("_cut")[0], 0).when(F.col("_v") <= F.col("_cut")[1], 1).otherwise(2)
    # Rows pass through both joins and the count of the parts in a stream, so a task's memory
    # follows the number of groups and their middle parts, not the rows.
    split = valued.join(sketch.hint("shuffle_hash"), keys).select(*keys, "_v", part.alias("_in"))

    # At most three rows per group reach these windows.
    by_part = Window.partitionBy(*keys).orderBy("_part")
    whole = Window.partitionBy(*keys)
    parts = (split.groupBy(*keys, F.col("_in").alias("_part")).agg(F.count("*").alias("_size"))
             .withColumn("_upto", F.sum("_size").over(by_part))
             .withColumn("_total", F.sum("_size").over(whole))
             .withColumn("_low", F.floor((F.col("_total") + 1) / 2))
             .withColumn("_high", F.floor(F.col("_total") / 2) + 1)
             .withColumn("_before", F.col("_upto") - F.col("_size"))
             .where((F.col("_before") < F.col("_high")) & (F.col("_upto") >= F.col("_low")))
             .select(*keys, "_part", "_before", "_low", "_high"))
    in_order = Window.partitionBy(*keys, "_part").orderBy("_v")
    ranked = (split.join(parts.hint("shuffle_hash"), keys).where(F.col("_in") == F.col("_part"))
              .groupBy(*keys, "_part", "_before", "_low", "_high", "_v").agg(F.count("*").alias("_n"))
              .withColumn("_last", F.col("_before") + F.sum("_n").over(in_order))
              .withColumn("_first", F.col("_last") - F.col("_n") + 1))

    def at(rank: str):
        return F.max(F.when(F.col(rank).between(F.col("_first"), F.col("_last")), F.col("_v")))

    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias("median"))
