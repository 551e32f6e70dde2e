"""eventflow: event-stream processing on Apache Spark.

Batch and streaming jobs over topic envelopes (key, value, topic, partition,
offset, timestamp, timestampType): decoding JSON events, keeping a keyed event
table current, running word totals seeded from a stored table, log health
reports, and a distributed synthetic event producer.
"""

__all__ = ["session"]
