"""Topic sources and sinks: Kafka through Spark's connector, or envelope folders.

The Kafka forms need the ``spark-sql-kafka`` package on the classpath. The
folder forms keep the same envelope columns as Parquet and serve tests, replays
and deployments without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventflow.operators.envelopes import parse_topic_list
from eventflow.schemas import ENVELOPE, ENVELOPE_COLUMNS


def read_kafka_stream(spark: SparkSession, brokers: str, topics: str | list[str],
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of the subscribed topics from Kafka. A new query starts at
    ``starting_offsets``; a restarted one resumes from its checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(parse_topic_list(topics)))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_COLUMNS)


def read_envelope_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes from Parquet files landing in ``folder``, oldest file first."""
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def publish_kafka(records: DataFrame, brokers: str) -> None:
    """Send ``topic``/``key``/``value`` rows to Kafka, acknowledged by all replicas.

    Send errors fail the job; Spark retries the failed task, so delivery is at
    least once.
    """
    (records.select(*[c for c in ("topic", "key", "value") if c in records.columns])
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("kafka.acks", "all").save())


def kafka_stream_sink(records: DataFrame, brokers: str) -> DataStreamWriter:
    """A stream writer sending ``topic``/``key``/``value`` rows to Kafka with acks=all."""
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("kafka.acks", "all"))


def publish_folder(records: DataFrame, folder: str) -> None:
    """Append records to a topic folder, partitioned by topic."""
    records.write.mode("append").partitionBy("topic").parquet(folder)


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a topic folder back; ``schema`` includes the topic column."""
    return spark.read.schema(schema).parquet(folder)
