"""As-of joins: what was known at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_known(moments: DataFrame, facts: DataFrame, by: Sequence[str], at: str, known_at: str, best: dict[str, Column]) -> DataFrame:
    """Each row of ``moments`` with the best facts of its ``by`` keys that were known by its time ``at``.

    ``best`` names the new columns; each takes the greatest value that its expression over ``facts`` has
    among those with ``known_at`` at or before ``at`` (a struct compares field by field), or null.
    Both sides are sorted together by time and the best value so far is carried forward, so a row
    is never paired with every fact before it. Null keys never match."""
    keys = [F.col(k).isNotNull() for k in by]
    asked = moments.withColumns({"_time": F.col(at), "_asked": F.lit(1)})
    told = facts.where(F.col(known_at).isNotNull()).select(
        *by, F.col(known_at).alias("_time"), F.lit(0).alias("_asked"), *[value.alias(name) for name, value in best.items()])
    for there in keys:
        told = told.where(there)
    so_far = Window.partitionBy(*by).orderBy("_time", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(told, allowMissingColumns=True)
    return both.withColumns({name: F.max(name).over(so_far) for name in best}).where("_asked = 1").drop("_time", "_asked")
