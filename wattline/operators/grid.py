"""Gapless hourly grids, so row-position features mean fixed time offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import hours_between


def regular_grid(df: DataFrame, by: Sequence[str], ts: str, values: Sequence[str],
                 unique: bool = True) -> DataFrame:
    """Put each series on a gapless hourly grid from its first to last ``ts``.

    Absent hours get NULL values. With ``unique`` a repeated key fails the job,
    checked inside the plan; otherwise a repeated key keeps its largest values.

    Each row emits itself and a NULL row for every missing hour before the next
    row of its series (``lead`` over the series), so the grid needs one window
    and neither a bounds aggregate nor a join back to the input."""
    keyed = df.groupBy(*by, ts).agg(F.count(F.lit(1)).alias("_n"), *[F.max(v).alias(v) for v in values])
    if unique:
        # A filter, unlike a projected column, cannot be pruned away by the optimizer.
        keyed = keyed.where((F.col("_n") == 1) | F.raise_error(F.lit("repeated key in a regular series")).cast("boolean"))
    nxt = F.lead(ts).over(Window.partitionBy(*by).orderBy(ts))
    gap = hours_between(F.col(ts), nxt).cast("long")
    with_gap = keyed.select(*by, ts, *values, gap.alias("_gap"))
    steps = F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce("_gap", F.lit(1)) - 1, F.lit(0).cast("long")))
    filled = with_gap.select(*by, ts, *values, F.explode(steps).alias("_k"))
    return filled.select(*by, (F.col(ts) + F.make_dt_interval(hours=F.col("_k"))).alias(ts),
                         *[F.when(F.col("_k") == 0, F.col(v)).alias(v) for v in values])
