"""A streaming source that tells the time: each micro-batch is one row with the span since the last.

Its offsets are times, so a restarted query gets the spans that its checkpoint
names, and the next one starts where the last one ended, however long the query was down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_clock(spark: SparkSession) -> DataFrame:
    """A stream of rows (after, until): microseconds since 1970, the first from the beginning of time."""
    from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

    # Defined here so that they travel to Spark's Python processes by value.
    class ClockReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"us": -(1 << 62)}

        def read(self, start):
            import time

            now = {"us": max(time.time_ns() // 1000, start["us"])}
            return self.readBetweenOffsets(start, now), now

        def readBetweenOffsets(self, start, end):
            return iter([(start["us"], end["us"])])

    class Clock(DataSource):
        @classmethod
        def name(cls):
            return "clock"

        def schema(self):
            return "after long, until long"

        def simpleStreamReader(self, schema):
            return ClockReader()

    spark.dataSource.register(Clock)
    return spark.readStream.format("clock").load()
