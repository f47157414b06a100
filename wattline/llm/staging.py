"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.session import run_folder, ship_package


class Staging:
    """A folder of one run under the shared checkpoint folder.

    ``keep`` writes a DataFrame there and reads it back: the plan is cut, every
    later reader sees the same rows, and a lost executor costs no recomputation.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark, self.root = spark, run_folder(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote with ``keep`` and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the text of each piece is at most ``most`` bytes, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = total = 0
        for i, n in enumerate(lengths):
            if total + n > most and i > first:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += n
        if len(lengths) > first:
            yield batch.slice(first)


def map_arrow(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for a step that yields dicts of arrays instead of record batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in step(batches):
            yield pa.RecordBatch.from_arrays(
                [x.cast(f.type) if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in arrow],
                schema=arrow)

    return df.mapInArrow(run, schema)
