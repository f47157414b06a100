"""Window operators. Every window is partitioned by its series keys, so the
work spreads over keys; none runs over an unpartitioned frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import wall_seconds


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Spark plans this as a partial top-1 before the shuffle (WindowGroupLimit), so
    only candidate rows cross the network."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def series_window(by: Sequence[str], ts: str) -> Window:
    return Window.partitionBy(*by).orderBy(ts)


def lag_rows(col: str, n: int, by: Sequence[str], ts: str) -> Column:
    """Value ``n`` rows earlier; on a gapless grid this is ``n`` steps earlier."""
    return F.lag(col, n).over(series_window(by, ts))


def trailing_mean(col: str, n: int, by: Sequence[str], ts: str) -> Column:
    """Mean of the previous ``n`` rows, excluding the current one; NULL unless all
    ``n`` rows exist and are non-null."""
    frame = series_window(by, ts).rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def value_hours_before(col: str, hours: int, by: Sequence[str], ts: str) -> Column:
    """The value exactly ``hours`` hours earlier by time, NULL when that hour is absent."""
    w = Window.partitionBy(*by).orderBy(wall_seconds(ts)).rangeBetween(-hours * 3600, -hours * 3600)
    return F.max(col).over(w)


def trim_trailing_zeros(df: DataFrame, by: Sequence[str], ts: str, col: str) -> DataFrame:
    """Drop rows after each series' last non-null, non-zero ``col``. A series
    with no such row is kept whole; interior zeros stay."""
    last = F.max(F.when(F.col(col).isNotNull() & (F.col(col) != 0), F.col(ts))).over(Window.partitionBy(*by))
    return (df.withColumn("_last", last)
              .where(F.col("_last").isNull() | (F.col(ts) <= F.col("_last")))
              .drop("_last"))
