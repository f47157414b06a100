"""Set differences with NULL equal to NULL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_null_safe(batch: DataFrame, stored: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Batch rows with no equal stored row, comparing ``cols`` (default: all
    batch columns) with NULL equal to NULL. Batch repeats survive."""
    cols = list(cols or batch.columns)
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(s[f"_s_{c}"]) for c in cols])
    return batch.join(s, cond, "left_anti")


def anti_join_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch (what survives a delete by key)."""
    return stored.join(batch.select(*keys).distinct(), list(keys), "left_anti")
