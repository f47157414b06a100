"""Writing DataFrames: staged copies in the shared folder and rows clustered by partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def by_partition(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition so each partition folder gets few
    writers (few files) instead of one file per task. The rebalance hint lets
    adaptive execution split a partition that holds far more rows than the
    others (a hot day) and merge small ones."""
    return df.hint("rebalance", *partitions) if partitions else df


def stage(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a checkpoint in the shared folder.

    With ``partitions``, a reader of some of their values reads only those files."""
    by_partition(df, partitions).write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
