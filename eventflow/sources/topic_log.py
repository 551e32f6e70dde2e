"""A topic kept as Parquet files, to which each append adds all its records or none.

    <path>/records/<name>/   the records of one append
    <path>/appends/          one row for each append that is in the topic

An append is in the topic once its row is written, after all its records. What
a stopped job leaves behind has no row and is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import store


class TopicLog:
    """Records with the columns ``schema`` under ``path``; see the module docstring. One job appends at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _appends(self) -> list[str]:
        try:
            return [r["name"] for r in self.spark.read.schema("name string").json(f"{self.path}/appends").collect()]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def read(self) -> DataFrame:
        """All records, none before the first append."""
        names = self._appends()
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/records/{name}" for name in names))

    def missing(self, records: DataFrame, key: list[str]) -> DataFrame:
        """Those of ``records`` whose ``key`` no record of the topic has."""
        return records.join(self.read().select(*key), key, "left_anti") if self._appends() else records

    def append(self, records: DataFrame) -> None:
        name = uuid.uuid4().hex
        records.select(*self.schema.names).write.parquet(f"{self.path}/records/{name}")
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").json(f"{self.path}/appends")

    def append_ordered(self, records: DataFrame, order: list[str]) -> None:
        """Append records that have a ``partition`` but no ``offset`` yet.

        Offsets go on from the last of each partition, without gaps, in the order
        of ``order``, which must tell all records apart. Records are sorted by range over all tasks;
        only the size of each range is then summed up, so no partition is numbered in one task.
        """
        ranged = records.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
        # The upper bits of the id are the range, the lower 33 the place in it. Stored, so that neither changes.
        placed = store(ranged.withColumn("_place", F.monotonically_increasing_id())
                       .withColumn("_range", F.shiftright("_place", 33)))
        sizes = placed.groupBy("partition", "_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
        ends = self.read().groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        before = F.coalesce(F.expr("sum(_size) OVER (PARTITION BY partition ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"), F.lit(0))
        starts = (sizes.join(ends, "partition", "left")
                  .select("partition", "_range", (before + F.coalesce("_end", F.lit(0)) - F.col("_first")).alias("_shift")))
        # At most one row for each range and one more for each partition.
        numbered = placed.join(F.broadcast(starts), ["partition", "_range"])
        self.append(numbered.withColumn("offset", F.col("_place") + F.col("_shift")))
