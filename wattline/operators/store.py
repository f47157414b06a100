"""Stored tables that change together.

A store is a folder of partitioned Parquet tables and a list of versions. New files are written
beside the old ones, in a folder of their own in each partition. A version is one small file that
names, for every partition of every table, the folders that count. It appears under its number in
one step, so a run publishes all of its tables or none: readers see the last version throughout, and
a run stopped anywhere before that step has changed nothing and can simply be run again. If two
writers start from one version, the second one fails instead of hiding the first one's rows.

The list grows with the partitions (days, months, feeds), not with the rows."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.operators.sets import anti_join_null_safe
from wattline.operators.sinks import by_partition

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(columns: Sequence[str], values: Sequence) -> str:
    """``day=2024-01-31/...`` as Spark names it, for dates, numbers, plain names and null."""
    names = [NO_VALUE if v is None else str(v) for v in values]
    if unfit := [n for n in names if not re.fullmatch(r"[\w.-]+", n)]:
        raise ValueError(f"no partition can be named {unfit[0]!r}")
    return "/".join(f"{c}={n}" for c, n in zip(columns, names, strict=True))


class TableStore:
    """The tables under ``root``; there are none at first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}" if name else self.root)

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the last version (0 and no tables at first)."""
        found = self._files.globStatus(self._path("_versions/*.json")) or []
        if not len(found):
            return 0, {}
        last = max(found, key=lambda s: s.getPath().getName()).getPath()
        stream = self._files.open(last)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(last.getName().removesuffix(".json")), json.loads(text)

    def tables(self) -> list[str]:
        return sorted(self._newest()[1])

    def _rows(self, name: str, table: dict, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.root}/{name}/{p + '/' if p else ''}run={run}" for p in partitions for run in table["partitions"].get(p, ())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths).select(*schema.names)

    def read(self, name: str) -> DataFrame:
        """A table as of the last version."""
        table = self._newest()[1].get(name)
        if table is None:
            raise KeyError(f"no table {name} in {self.root}")
        return self._rows(name, table, table["partitions"])

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Changes to any number of tables, published together at the end unless something fails."""
        number, tables = self._newest()
        change = Change(self, tables)
        yield change
        self._publish(number + 1, change.tables)

    def replace_in_turn(self, batches: dict[str, tuple[DataFrame, Sequence[str], str]], turns: Sequence[dt.date], partition: str = "day") -> None:
        """Replace the stored rows of each batch's keys turn after turn, and publish a version for each turn.

        ``batches`` has a written table, its key columns and the name of a date column for every stored
        table. The rows with one date are the batch of that turn; ``turns`` lists all dates in order.
        Versions are those that ``Change.replace`` would make one by one, but each table's files are
        written by one job."""
        number, tables = self._newest()
        change = Change(self, tables)

        def write(name: str) -> dict[str, list[str]]:
            batch, keys, turn = batches[name]
            table = change._table(name, batch.schema)
            folders = [f for f in Change._folders(batch, [partition]) if f in table["partitions"]]
            now = F.unix_date(turn)
            rows = batch.withColumn("_turn", now)
            if folders:
                rows = rows.unionByName(self._rows(name, table, folders).withColumn("_turn", F.lit(-2**31).cast("int")))
            later = Window.partitionBy(*keys).orderBy("_turn").rangeBetween(1, Window.unboundedFollowing)
            rows = rows.withColumn("_until", F.min("_turn").over(later))
            # A partition is written anew in each turn that has rows for it.
            written = F.broadcast(batch.select(F.col(partition).alias("_in"), now.alias("_now")).distinct())
            rows = rows.join(written, F.col(partition).eqNullSafe(F.col("_in")) & F.expr("_turn <= _now and (_until is null or _now < _until)"))
            rows = rows.withColumn("run", F.concat(F.lit(f"{change.run}-"), "_now")).drop("_in", "_now", "_turn", "_until")
            by_partition(rows, [partition, "run"]).write.mode("append").partitionBy(partition, "run").parquet(f"{self.root}/{name}")
            found: dict[str, list[str]] = {}
            for status in self._files.globStatus(self._path(f"{name}/*/run={change.run}-*")) or []:
                folder, run = status.getPath().toString().split("/")[-2:]
                found.setdefault(run.removeprefix("run="), []).append(folder)
            return found

        with ThreadPoolExecutor(max_workers=len(batches)) as pool:
            found = dict(zip(batches, pool.map(write, batches), strict=True))
        for k, value in enumerate(turns, 1):
            run = f"{change.run}-{(value - dt.date(1970, 1, 1)).days}"
            for name in batches:
                change.tables[name]["partitions"] |= {folder: [run] for folder in found[name].get(run, ())}
            self._publish(number + k, change.tables)

    def _publish(self, number: int, tables: dict) -> None:
        draft = self._path(f"_versions/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        try:
            out.write(bytearray(json.dumps(tables).encode()))
        finally:
            out.close()
        # Unlike FileSystem.rename, this one never replaces a file.
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._conf)
        kind = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(kind, 1)
        options[0] = kind.NONE
        context.rename(draft, self._path(f"_versions/{number:012d}.json"), options)


class Change:
    """The next version of a store's tables while it is made. Methods for different tables may run in threads."""

    def __init__(self, store: TableStore, tables: dict):
        self.store, self.run = store, uuid.uuid4().hex[:12]
        self.tables = {name: {**t, "partitions": dict(t["partitions"])} for name, t in tables.items()}

    def _table(self, name: str, schema: StructType) -> dict:
        return self.tables.setdefault(name, {"schema": json.loads(schema.json()), "partitions": {}})

    def read(self, name: str, near: DataFrame | None = None, partitions: Sequence[str] = ("day",)) -> DataFrame | None:
        """A table with the changes made so far, or only its partitions that ``near`` has rows of; None if there is no table."""
        table = self.tables.get(name)
        if table is None:
            return None
        return self.store._rows(name, table, table["partitions"] if near is None else self._folders(near, partitions))

    @staticmethod
    def _folders(rows: DataFrame, partitions: Sequence[str]) -> list[str]:
        return sorted({partition_folder(partitions, r) for r in rows.select(*partitions).distinct().collect()})

    def _write(self, name: str, rows: DataFrame, partitions: Sequence[str]) -> list[str]:
        """Write rows beside the others; returns the partitions that got some."""
        by_partition(rows, partitions).withColumn("run", F.lit(self.run)).write.mode("append").partitionBy(*partitions, "run").parquet(
            f"{self.store.root}/{name}")
        depth = len(partitions)
        found = self.store._files.globStatus(self.store._path(f"{name}/" + "*/" * depth + f"run={self.run}")) or []
        return ["/".join(s.getPath().toString().split("/")[-1 - depth:-1]) for s in found]

    def replace(self, name: str, batch: DataFrame, keys: Sequence[str], partitions: Sequence[str] = ("day",),
                gone: DataFrame | None = None, within: Iterable[Sequence] | None = None) -> None:
        """Replace the stored rows of the keys in ``batch`` by its rows; repeats inside the batch stay.

        Only partitions that the batch touches are read and written. To find them the batch is read
        once more, so it should be a written table, unless ``within`` lists values of all partitions
        that it can have. ``gone`` (keys and partition columns) names more keys whose stored rows go;
        a key that moves to another partition needs its old one there. Null equals null."""
        if within is None:
            touched = batch.select(*partitions)
            folders = self._folders(touched if gone is None else touched.union(gone.select(*partitions)), partitions)
        else:
            folders = [partition_folder(partitions, values) for values in within]
        table = self._table(name, batch.schema)
        rows = batch
        if any(f in table["partitions"] for f in folders):
            rows = self.store._rows(name, table, folders).withColumn("_turn", F.lit(0)).unionByName(batch.withColumn("_turn", F.lit(1)))
            if gone is not None:
                rows = rows.unionByName(gone.select(*dict.fromkeys([*keys, *partitions])).withColumn("_turn", F.lit(2)), allowMissingColumns=True)
            last = F.max("_turn").over(Window.partitionBy(*keys))
            rows = rows.withColumn("_last", last).where("_turn = 1 or _last = 0").drop("_turn", "_last")
        written = self._write(name, rows, partitions)
        for folder in folders:
            table["partitions"].pop(folder, None)
        table["partitions"] |= {folder: [self.run] for folder in written}

    def append(self, name: str, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Add rows to the stored ones."""
        table = self._table(name, rows.schema)
        for folder in self._write(name, rows, partitions):
            table["partitions"][folder] = [*table["partitions"].get(folder, []), self.run]

    def missing(self, name: str, batch: DataFrame, columns: Sequence[str], partitions: Sequence[str] = ()) -> DataFrame:
        """Rows of ``batch`` that are not stored yet, comparing ``columns`` with null equal to null.

        Repeats inside the batch stay. Only partitions that the batch touches are read."""
        stored = self.read(name, batch if partitions else None, partitions)
        return batch if stored is None else anti_join_null_safe(batch, stored, columns)

    def drop(self, name: str, **partition) -> None:
        """Drop the partition with these values; files stay, but no longer count."""
        if name in self.tables:
            self.tables[name]["partitions"].pop(partition_folder(list(partition), list(partition.values())), None)


def as_values(tables: dict[str, DataFrame], ids: Sequence[str] = ("zone", "date")) -> DataFrame:
    """(table_name, *ids, measure, value): every other column of the tables as a row, null values too."""
    return reduce(DataFrame.unionByName, [
        rows.unpivot(list(ids), [c for c in rows.columns if c not in ids], "measure", "value")
        .select(F.lit(name).alias("table_name"), *ids, "measure", "value") for name, rows in tables.items()])
