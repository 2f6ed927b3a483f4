"""Unbroken runs in evenly spaced series, found in slices of time and then joined up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 28 days: an hourly series has 672 points in a slice.
SLICE_MS = 28 * 86_400_000


def find_runs(points: DataFrame, keys: Sequence[str], inside: Column, step_ms: Column,
              slice_ms: int = SLICE_MS) -> DataFrame:
    """The longest stretches of points that are ``inside``, each one step after the last.

    ``points`` needs the keys, ``timestamp_ms`` and ``value``, with one row per key and
    instant.  Any point that is not inside, or not exactly one step after the one before,
    ends a run.  Each slice of a series is ordered on its own.  Only runs that touch the
    border of their slice, at most two per slice, are then put in order per series.

    Returns the keys, ``first_ms``, ``last_ms``, ``points``, ``lowest`` and ``total`` (the
    smallest value and the sum of values).
    """
    keys = list(keys)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("timestamp_ms")
    before = F.lag(F.struct("timestamp_ms", "_inside")).over(in_slice)
    marked = (points.select(*keys, "timestamp_ms", "value", inside.alias("_inside"), step_ms.alias("_step"),
                            F.floor(F.col("timestamp_ms") / slice_ms).alias("_slice"))
              .withColumn("_before", before)
              .withColumn("_opens", F.col("_before").isNull())
              .withColumn("_closes", F.lead("timestamp_ms").over(in_slice).isNull())
              .withColumn("_starts", F.when(
                  F.col("_before._inside")
                  & (F.col("timestamp_ms") - F.col("_before.timestamp_ms") == F.col("_step")), 0).otherwise(1))
              .withColumn("_run", F.sum("_starts").over(in_slice)))
    pieces = (marked.where("_inside").groupBy(*keys, "_slice", "_run")
              .agg(F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"),
                   F.count("*").alias("points"), F.min("value").alias("lowest"), F.sum("value").alias("total"),
                   F.max("_opens").alias("_opens"), F.max("_closes").alias("_closes"),
                   F.first("_step").alias("_step")))

    at_border = F.col("_opens") | F.col("_closes")
    in_order = Window.partitionBy(*keys).orderBy("first_ms")
    last = F.lag(F.struct("last_ms", "_closes")).over(in_order)
    goes_on = F.col("_last._closes") & F.col("_opens") & (F.col("_last.last_ms") + F.col("_step") == F.col("first_ms"))
    joined = (pieces.where(at_border).withColumn("_last", last)
              .withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_order))
              .groupBy(*keys, "_run")
              .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                   F.sum("points").alias("points"), F.min("lowest").alias("lowest"), F.sum("total").alias("total")))
    columns = [*keys, "first_ms", "last_ms", "points", "lowest", "total"]
    return pieces.where(~at_border).select(*columns).unionByName(joined.select(*columns))
