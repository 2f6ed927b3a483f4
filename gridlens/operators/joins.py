"""Joins against dimensions.  Spark broadcasts a side by its measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(facts: DataFrame, dim: DataFrame, on: Sequence[str] | str,
           how: str = "left") -> DataFrame:
    """Left-join dimension attributes onto facts.

    Unmatched facts keep null attributes and a key listed n times in the dimension
    yields n rows, as a plain left join does.
    """
    return facts.join(dim, on=on, how=how)
