"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The documents' fold: crc32 of doc_id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels, at most ``most`` of either label, the same ones on every run.

    ``labels`` has doc_id and ``label``. Only the chosen ids, a bounded table, are sent to
    the tasks that read ``docs``."""
    chosen = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label")).distinct()
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "label"])
    return [x or "" for x in rows["text"]], rows["label"].astype(int).tolist()
