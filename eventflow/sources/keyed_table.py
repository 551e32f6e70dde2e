"""A table keyed by one column, kept current by per-batch upserts on plain Parquet.

Parquet has no in-place update, so the table is a base snapshot plus the
reduced rows of every upserted micro-batch::

    <path>/_manifest/gen=<g>/           one small JSON row per generation
    <path>/snapshot/gen=<g>/            the base rows of generation g (if written here)
    <path>/changes/run=<r>/batch=<b>/   one row per key changed by batch b
    <path>/commits/                     one row per batch that is in the table

A batch is in the table once the commit log names it. Its entry is one file,
written after all its rows, so a read shows a batch wholly or not at all, and
what a crashed upsert left behind stays invisible until the batch is replayed.
One job writes at a time; ``run`` rises with each new checkpoint because batch
ids restart at 0 there (:meth:`KeyedTable.run_of` keeps count).

A read takes, per key, the row of the greatest (run, batch) over the base and
the later changes. A new generation starts with :meth:`KeyedTable.compact` (a
snapshot of the current rows) or :meth:`KeyedTable.reset` (empty). Its manifest is
written last and names the last (run, batch) that its base holds, so readers
switch in one step and a batch that was being written meanwhile is read on top.
Earlier generations and changes stay, so :meth:`KeyedTable.read_at` can show
the table as of any batch; ``retired`` lists what is only needed for that.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import is_complete

_MANIFEST = T.StructType([
    T.StructField("gen", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("created_ms", T.LongType()),
    T.StructField("last_run", T.LongType()),
    T.StructField("last_batch", T.LongType()),
])

#: An entry of the commit log; snapshots keep it beside each row.
_COMMIT = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("batch", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def up_to(last: tuple[int, int]) -> Column:
    """Whether a row was written by the (run, batch) ``last`` or an earlier one."""
    return (F.col("run") < last[0]) | ((F.col("run") == last[0]) & (F.col("batch") <= last[1]))


class KeyedTable:
    """A keyed table stored under ``path``; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, gen: int,
                 base: str | None, last: tuple[int, int] = (-1, -1)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.gen = gen
        self.base = base
        self.last = last

    # -- creation and opening -------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, path: str, key: str, schema: T.StructType,
               base: str | None = None) -> "KeyedTable":
        """Start a table at generation 0, optionally on an existing Parquet table ``base``."""
        table = cls(spark, path, key, schema, 0, base)
        table._write_manifest(0, base)
        return table

    @classmethod
    def generations(cls, spark: SparkSession, path: str) -> list["KeyedTable"]:
        """The table at ``path`` as of each of its generations, the current one last."""
        rows = spark.read.schema(_MANIFEST).json(f"{path.rstrip('/')}/_manifest").orderBy("gen").collect()
        return [cls(spark, path, r["key"], T.StructType.fromJson(json.loads(r["schema"])), r["gen"], r["base"],
                    (r["last_run"], r["last_batch"])) for r in rows]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the current generation of the table at ``path``."""
        found = cls.generations(spark, path)
        if not found:
            raise FileNotFoundError(f"no keyed table at {path}")
        return found[-1]

    def _write_manifest(self, gen: int, base: str | None, last: tuple[int, int] = (-1, -1)) -> None:
        row = (gen, base, self.key, json.dumps(self.schema.jsonValue()), int(time.time() * 1000), *last)
        (self.spark.createDataFrame([row], _MANIFEST).drop("gen").coalesce(1)
         .write.mode("errorifexists").json(f"{self.path}/_manifest/gen={gen}"))

    # -- reading ---------------------------------------------------------------
    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _base_rows(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, *_COMMIT.fields])
        if self.base is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.base)

    def _folder(self, name: str, schema: str | T.StructType) -> DataFrame:
        """The rows under ``name``, none before the first write."""
        location = f"{self.path}/{name}"
        try:
            return self.spark.read.schema(schema).option("basePath", location).parquet(location)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def commits(self) -> DataFrame:
        """The batches in the table: run, batch and when each was committed."""
        return self._folder("commits", _COMMIT).groupBy("run", "batch").agg(F.max("committed_at").alias("committed_at"))

    def changes(self) -> DataFrame:
        """Committed rows that the base does not hold yet, with their run, batch and commit time."""
        rows = self._folder("changes", T.StructType([*self.schema.fields, *_COMMIT.fields[:2]]))
        return rows.where(~up_to(self.last)).join(self.commits(), ["run", "batch"])

    def _last_commit(self) -> tuple[int, int]:
        newest = self.commits().agg(F.max(F.struct("run", "batch")).alias("last")).first()["last"]
        return max(tuple(newest), self.last) if newest else self.last

    def rows(self, last: tuple[int, int] | None = None) -> DataFrame:
        """Current rows with the run, batch and commit time that last wrote each (null: none did), up to ``last`` if given."""
        names = [*self._columns(), *_COMMIT.fieldNames()]
        base, changes = self._base_rows().select(names), self.changes()
        if last is not None:
            changes = changes.where(up_to(last))
        values = [c for c in names if c != self.key]
        written = F.struct(F.coalesce("run", F.lit(-1)), F.coalesce("batch", F.lit(-1)))
        return (base.unionByName(changes.select(names)).groupBy(self.key)
                .agg(F.max_by(F.struct(*values), written).alias("_v")).select(self.key, "_v.*"))

    def read(self) -> DataFrame:
        """Current rows: per key, the values of the latest committed upsert over the base."""
        return self.rows().select(*self._columns())

    def read_at(self, batch: int, run: int = 0) -> DataFrame:
        """The rows as they stood after ``batch`` of ``run``, whatever was committed, compacted or reset since."""
        if not self.commits().where((F.col("run") == run) & (F.col("batch") == batch)).take(1):
            raise ValueError(f"batch {batch} of run {run} was never committed")
        # A generation that starts at this very batch may be a later reset, so the one before serves.
        gens = [t for t in self.generations(self.spark, self.path) if t.last < (run, batch)]
        return gens[-1].rows((run, batch)).select(*self._columns())

    def retired(self) -> list[str]:
        """Files and folders that only :meth:`read_at` of batches before the current base needs."""
        old = [t.base for t in self.generations(self.spark, self.path) if t.gen < self.gen and t.base and t.base.startswith(self.path)]
        batches = self.commits().where(up_to(self.last)).orderBy("run", "batch")
        return old + [f"{self.path}/changes/run={r['run']}/batch={r['batch']}" for r in batches.toLocalIterator()]

    # -- writing ---------------------------------------------------------------
    def upsert(self, rows: DataFrame, run: int, batch: int | None = None, batch_col: str | None = None,
               commits: DataFrame | None = None) -> None:
        """Add reduced rows (one per key and batch) as batch ``batch`` of ``run``, or as the batches that column ``batch_col`` names.

        A batch that is committed already stays as it is. ``commits`` (batch,
        committed_at) says which batches to commit, and when they were, if these are not the
        ones in ``rows`` and now.
        """
        cols = self._columns()
        if batch_col is None:
            if self.commits().where((F.col("run") == run) & (F.col("batch") == batch)).take(1):
                return
            staged = rows.select(*cols).withColumn("batch", F.lit(batch).cast("long"))
            commits = self.spark.range(1).select(F.lit(batch).alias("batch"), F.current_timestamp().alias("committed_at"))
        else:
            # Ranges of (batch, key): each task writes files for few batches, and
            # a batch with most of the rows is written by many tasks.
            staged = rows.select(*cols, F.col(batch_col).cast("long").alias("batch")).repartitionByRange("batch", self.key)
            if commits is None:
                commits = rows.select(F.col(batch_col).alias("batch")).distinct().withColumn("committed_at", F.current_timestamp())
        (staged.withColumn("run", F.lit(run).cast("long"))
         .write.mode("append").partitionBy("run", "batch").parquet(f"{self.path}/changes"))
        entries = commits.select(F.lit(run).cast("long").alias("run"), F.col("batch").cast("long"), "committed_at")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def run_of(self, checkpoint: str) -> int:
        """The run of the job with this checkpoint: the one it had before, or the next of the table."""
        noted = f"{checkpoint.rstrip('/')}-run"
        if not is_complete(self.spark, noted):
            self.spark.createDataFrame([(self._last_commit()[0] + 1,)], "run long").coalesce(1).write.mode("append").json(noted)
        return self.spark.read.schema("run long").json(noted).agg(F.max("run")).first()[0]

    def compact(self) -> "KeyedTable":
        """Write the current rows as one snapshot and switch readers to it."""
        gen, last = self.gen + 1, self._last_commit()
        location = f"{self.path}/snapshot/gen={gen}"
        self.rows(last).write.mode("errorifexists").parquet(location)
        self._write_manifest(gen, location, last)
        return KeyedTable(self.spark, self.path, self.key, self.schema, gen, location, last)

    def reset(self) -> "KeyedTable":
        """Start a new, empty generation. The next job must use a new checkpoint and a higher run."""
        gen, last = self.gen + 1, self._last_commit()
        self._write_manifest(gen, None, last)
        return KeyedTable(self.spark, self.path, self.key, self.schema, gen, None, last)
