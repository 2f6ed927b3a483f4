"""Withdrawing faulty loads from the raw table, and putting them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.dedup import latest_in_all_and_part
from gridlens.plans.refresh import full_refresh
from gridlens.plans.staging import POINT_KEY
from gridlens.session import run_dir
from gridlens.sources.raw_table import RawTable, loaded_between
from gridlens.sources.tables import read_catalog, read_observations

FAULTY_FIRST, FAULTY_LAST = date(2025, 3, 1), date(2025, 3, 31)


def withdrawn_values(raw: DataFrame, first: date, last: date) -> DataFrame:
    """Points whose clean value comes from a load of these dates, and what they fall back to.

    ``restored_value`` and ``restored_fetched_at`` are null for a point that only these loads
    gave a value.  Points whose faulty rows a later fetch had already replaced don't count.
    """
    latest = latest_in_all_and_part(raw.where(F.col("value").isNotNull()), POINT_KEY, ~loaded_between(first, last))
    return (latest.where(F.col("in_all.ingestion_date").between(first, last))
            .select(*POINT_KEY, F.col("in_all.value").alias("withdrawn_value"),
                    F.col("in_all.fetched_at").alias("withdrawn_fetched_at"),
                    F.col("in_part.value").alias("restored_value"),
                    F.col("in_part.fetched_at").alias("restored_fetched_at")))


def withdraw_loads(spark: SparkSession, table: RawTable, catalog: DataFrame, marts: str,
                   first: date, last: date) -> DataFrame:
    """Withdraw the loads of these dates and rebuild the marts below ``marts`` without them.

    Returns the points that changed their clean value or lost it.  The table keeps the rows
    apart, see ``put_back_loads``.  A repeated call finds nothing to withdraw; it only rebuilds
    the marts, so it also completes a call that stopped before them.
    """
    changed = withdrawn_values(table.read(), first, last)
    table.withdraw(first, last)
    full_refresh(spark, table.read(), catalog, marts)
    return changed


def put_back_loads(spark: SparkSession, table: RawTable, catalog: DataFrame, marts: str,
                   first: date, last: date) -> None:
    """Undo ``withdraw_loads``: the raw rows return, repeats included, and so do the marts."""
    table.put_back(first, last)
    full_refresh(spark, table.read(), catalog, marts)


def load_rollback_job(spark: SparkSession, data_dir: str, first: date = FAULTY_FIRST,
                      last: date = FAULTY_LAST) -> DataFrame:
    """Load the stored observations into a raw table and withdraw the loads of one month."""
    path = run_dir(spark, "load-rollback")
    table = RawTable(spark, f"{path}/raw")
    table.append(read_observations(spark, data_dir))
    return withdraw_loads(spark, table, read_catalog(spark, data_dir), f"{path}/marts", first, last)


_LATEST = """SELECT filter_id, region, timestamp_ms, value, fetched_at, ingestion_date FROM observations
  WHERE value IS NOT NULL {without}
  QUALIFY row_number() OVER (PARTITION BY filter_id, region, timestamp_ms
    ORDER BY fetched_at DESC, value DESC, resolution DESC, ingestion_date DESC) = 1"""
_FAULTY = "ingestion_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"

LOAD_ROLLBACK_SQL = f"""
WITH before AS ({_LATEST.format(without="")}),
after AS ({_LATEST.format(without=f"AND NOT ({_FAULTY})")})
SELECT b.filter_id, b.region, b.timestamp_ms, b.value AS withdrawn_value, b.fetched_at AS withdrawn_fetched_at,
       a.value AS restored_value, a.fetched_at AS restored_fetched_at
FROM before b LEFT JOIN after a USING (filter_id, region, timestamp_ms)
WHERE b.{_FAULTY}"""
