"""A folder of Parquet tables that are written in loads.

Spark's writer puts each load of a table in a folder of its own, and an empty
marker file tells that the load is finished.  A job that fails half way leaves
no marker, so readers go on with what was there before.  All tables written
inside ``with store.load():`` share one marker and become visible together.

* ``replace``: the newest load is the whole table.
* ``append``: all loads together are the table.
* ``patch``: rows lie in buckets by a hash of their key.  A load holds the whole
  new contents of the buckets it touches, and the newest load of each bucket
  counts.

The content hash of a change would be most of its bytes, and it follows from the
rest of the row.  So files of tables with whole changes hold NULL in its place,
and ``read`` fills it in.

Earlier loads stay readable where they are.  One writer at a time is assumed,
as a scheduled warehouse has.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.columns import HASHED_COLUMNS, change_hash, key_bucket

# Size the count so that a bucket of the full table is a few gigabytes
# (thousands of buckets for tens of terabytes).  It stays with the table:
# another number affects new tables only.
BUCKETS = 16
_BUCKET = "_bucket"


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A small DataFrame of literal rows, built as one Spark expression
    (cheaper than shipping Python objects for a handful of rows)."""
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _hash_follows(columns: Sequence[str]) -> bool:
    """Whether a table has the hash of a change and all that it is made of."""
    return {"hash", *HASHED_COLUMNS}.issubset(columns)


class TableStore:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_metrics: dict = {}
        self._open: str | None = None
        self._schemas: dict[str, StructType] = {}  # of tables written here, so that Spark need not look into their files

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _names(self, *parts: str) -> list[str]:
        path, fs = self._path(*parts)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _finished(self) -> dict[str, str]:
        """Finished loads, and the one being written, with their tags."""
        found = dict(name.partition("@")[::2] for name in self._names("_finished"))
        return found | ({self._open: ""} if self._open else {})

    def _loads(self, name: str) -> tuple[str, list[str]]:
        """How the table is laid out, and its visible loads, oldest first."""
        finished = self._finished()
        for layout in self._names(name):
            if loads := [x for x in self._names(name, layout) if x in finished]:
                return layout, loads
        return "", []

    def exists(self, name: str) -> bool:
        return bool(self._loads(name)[1])

    def tags(self, name: str) -> list[str]:
        """The tags of the table's finished loads, oldest first."""
        finished = self._finished()
        return [finished[x] for x in self._loads(name)[1]]

    @contextmanager
    def load(self, tag: str = "") -> Iterator[TableStore]:
        """Make all tables written in the block visible together when it ends,
        or none if it fails.  Within another load, the block is part of that one."""
        if self._open:
            yield self
            return
        self._open = f"{len(self._finished()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        try:
            yield self
            if self._open:
                path, fs = self._path("_finished", f"{self._open}@{tag}")
                fs.create(path).close()
        finally:
            self._open = None

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table as of its last finished load; of a table in buckets, optionally only some."""
        rows = self._stored(name, buckets)
        if _hash_follows(rows.columns):
            parts = [F.col(c).cast("timestamp") if c.endswith("_dttm") else F.col(c) for c in HASHED_COLUMNS]
            rows = rows.withColumn("hash", F.coalesce("hash", change_hash(*parts)))
        return rows

    def _stored(self, name: str, buckets: Sequence[int] | None) -> DataFrame:
        layout, loads = self._loads(name)
        if not loads:
            raise FileNotFoundError(f"table {name!r} has no finished load under {self.root}")
        folder = f"{self.root}/{name}/{layout}"
        reader = self.spark.read.schema(self._schemas[name]) if name in self._schemas else self.spark.read
        if layout == "whole":
            return reader.parquet(f"{folder}/{loads[-1]}")
        if layout == "added":
            return reader.parquet(*[f"{folder}/{x}" for x in loads])
        open_ = {f"{_BUCKET}={b}" for b in (range(self._bucket_count(layout)) if buckets is None else buckets)}
        paths = [f"{folder}/columns"]  # holds no rows, but tells the columns when no bucket has any
        for load in reversed(loads):
            found = open_.intersection(self._names(name, layout, load)) if open_ else set()
            paths += [f"{folder}/{load}/{b}" for b in sorted(found)]
            open_ -= found
        return reader.parquet(*paths)

    @staticmethod
    def _bucket_count(layout: str) -> int:
        return int(layout.removeprefix("buckets="))

    def read_touched(self, name: str, changes: DataFrame, key: str) -> DataFrame | None:
        """The rows of the buckets in which the keys of ``changes`` lie; None if there is no such table yet."""
        layout, loads = self._loads(name)
        if not loads:
            return None
        bucket = key_bucket(F.col(key), self._bucket_count(layout)).alias("b")
        return self.read(name, [r.b for r in changes.select(bucket).distinct().collect()])  # at most one row per bucket

    def _write(self, name: str, df: DataFrame, layout: str, observe: Sequence[Column], columns: Sequence[str] | None,
               accept=None, partitions: Sequence[str] = (), key: str | None = None) -> DataFrame | None:
        with self.load():
            counter = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
            columns = columns or [c for c in df.columns if c not in partitions]
            if _hash_follows(columns):
                df = df.withColumn("hash", F.lit(None).cast("string"))
            if partitions:
                df.select(*columns).limit(0).write.mode("ignore").parquet(f"{self.root}/{name}/{layout}/columns")
            df = df.observe(counter, F.count(F.lit(1)).alias("rows"), *observe).select(*columns, *partitions)
            if partitions:  # a bucket's rows meet in one task, or a few for a large one, so files stay few
                df = df.hint("rebalance", *[F.col(c) for c in partitions]).sortWithinPartitions(*partitions, key)
            df.write.mode("errorifexists").partitionBy(*partitions).parquet(
                f"{self.root}/{name}/{layout}/{self._open}", compression="zstd"
            )
            self._schemas[name] = StructType([f for f in df.schema if f.name not in partitions])
            self.last_metrics = dict(counter.get)
            if accept is not None and not accept(self.last_metrics):
                self._open = None
                return None
            return self.read(name)

    def replace(self, name: str, df: DataFrame, observe: Sequence[Column] = (), columns: Sequence[str] | None = None,
                accept=None) -> DataFrame | None:
        """Make ``df`` the whole table and return it as written.

        ``observe`` takes aggregate columns computed while writing; their
        values, and the row count, are left in ``last_metrics``.  ``columns``
        keeps only those columns, after observing.  ``accept``, given the
        metrics, decides whether the load counts; if not, the load is given
        up, the previous one stays the table, and None is returned."""
        return self._write(name, df, "whole", observe, columns, accept)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to the table and return the whole table."""
        return self._write(name, df, "added", (), None)

    def patch(self, name: str, df: DataFrame, key: str, buckets: int = BUCKETS, observe: Sequence[Column] = (),
              columns: Sequence[str] | None = None) -> DataFrame:
        """Replace the buckets that ``df`` has rows for, by hash of ``key``, and
        return the whole table.  ``buckets`` is how many a new table gets."""
        layout, loads = self._loads(name)
        layout = layout if loads else f"buckets={buckets}"
        df = df.withColumn(_BUCKET, key_bucket(F.col(key), self._bucket_count(layout)))
        return self._write(name, df, layout, observe, columns, None, [_BUCKET], key)
