"""Giving rows the values of their group when one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A group with at least this part of all rows is large; there can't be more such groups than this.
LARGE_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key`` with the group's ``size``.

    ``total`` is the number of rows in all groups.  At most 1,000 groups can hold a thousandth
    of it each.  Those are broadcast, so that their rows stay where they are; all other rows
    meet their group in a merge join.  A null key is a group like any other.  Both tables are
    read twice.
    """
    named = groups.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    large = F.broadcast(named.where(F.col(size) * LARGE_PART >= total))
    small = rows.join(large, same, "left_anti").join(named.where(F.col(size) * LARGE_PART < total).hint("merge"), same)
    return rows.join(large, same).unionByName(small).drop("_key")
