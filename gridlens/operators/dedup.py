"""Latest-revision selection over an append-only revision log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order that picks the kept revision of a point: the latest fetch, then (for rows of
# one fetch that disagree) the larger value, the finer resolution name and the later
# ingestion date.  Any choice among tied fetches is valid; this one is deterministic.
LATEST_ORDER = ("fetched_at", "value", "resolution", "ingestion_date")


def keep_latest(df: DataFrame, keys: Sequence[str],
                order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    Written as a grouped ``max`` over a struct rather than a ranking window, so each
    map task collapses its rows of a key before the shuffle.  A point fetched
    millions of times costs one row per task on the wire, not one sort in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                         for c in df.columns])


def latest_values(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys and the non-null ``value`` of each key's latest fetch.

    Rows of one fetch must agree in value, or any of their values may be kept.  Unlike
    ``keep_latest`` this carries no other column, so each map task aggregates in a hash table
    instead of sorting its rows.
    """
    return (raw.where(F.col("value").isNotNull()).groupBy(*keys)
            .agg(F.max_by("value", "fetched_at").alias("value")))


def latest_in_all_and_part(df: DataFrame, keys: Sequence[str], part: Column,
                           order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """The latest row of each key among all rows and among those that satisfy ``part``.

    Returns the keys and two structs of the ``order`` columns, ``in_all`` and ``in_part``.  The
    second is null where no row of the key satisfies ``part``.  One aggregation finds both, so
    comparing two states of the revision log needs no join.
    """
    packed = F.struct(*order)
    return df.groupBy(*keys).agg(F.max(packed).alias("in_all"), F.max(F.when(part, packed)).alias("in_part"))
