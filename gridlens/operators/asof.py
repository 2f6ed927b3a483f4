"""As-of join: for each left row, the latest right row at or before its instant.

Spark has no as-of join, and a window over each key's whole history puts a hot
key's rows in one task.  Here time is cut into periods: inside a period a window
partitioned by (key, period) finds the latest right row so far, and the latest
right row of all earlier periods is carried in from a per-period summary, whose
window holds one row per period of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
              right_time: str, right_cols: Sequence[str] = (), out: str = "match",
              period: str = "month") -> DataFrame:
    """Add struct column ``out`` = (``right_time``, ``right_cols``...) of the latest
    right row with the same ``by`` keys and ``right_time <= left_time``; null if none.

    ``period`` is a ``date_trunc`` unit that splits each key's timeline.
    """
    by = list(by)
    payload = [right_time] + [c for c in right_cols if c != right_time]
    left_cols = left.columns
    left_p = left.withColumn("_period", F.date_trunc(period, F.col(left_time)))
    right_s = right.select(*by, F.date_trunc(period, F.col(right_time)).alias("_period"),
                           F.struct(*[F.col(c) for c in payload]).alias("_r"))
    r_type = right_s.schema["_r"].dataType
    l_type = left_p.select(F.struct(*left_cols).alias("_l")).schema["_l"].dataType

    # Latest right row per (key, period), then the latest one of all earlier periods.
    per_period = right_s.groupBy(*by, "_period").agg(F.max("_r").alias("_last"))
    periods = left_p.select(*by, "_period").distinct().join(per_period, by + ["_period"], "full_outer")
    earlier = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carry = periods.withColumn("_carry", F.max("_last").over(earlier)).select(*by, "_period", "_carry")

    # Within a period: right rows sort before left rows at the same instant.
    rows = (left_p.select(*by, "_period", F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
                          F.struct(*left_cols).alias("_l"), F.lit(None).cast(r_type).alias("_r"))
            .unionByName(right_s.select(*by, "_period", F.col("_r")[right_time].alias("_t"),
                                        F.lit(0).alias("_kind"), F.lit(None).cast(l_type).alias("_l"),
                                        "_r")))
    so_far = Window.partitionBy(*by, "_period").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (rows.withColumn("_in", F.last("_r", ignorenulls=True).over(so_far))
              .where(F.col("_kind") == 1).select(*by, "_period", "_l", "_in"))
    return (inside.join(carry, by + ["_period"], "left")
            .select(*[F.col(f"_l.{c}").alias(c) for c in left_cols],
                    F.coalesce("_in", "_carry").alias(out)))
