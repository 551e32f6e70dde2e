from pyspark.sql import functions as F

from eventflow.plans import events as pe
from eventflow.plans import log_health as lh
from eventflow.plans import words as pw
from tests.helpers import data_dir


def _instants(df, column):
    return sorted(tuple(r) for r in df.withColumn(column, F.unix_micros(F.col(column).cast("timestamp"))).collect())


def test_buckets_do_not_depend_on_session_time_zone(spark):
    root = data_dir("sf0.001")
    queries = [(pw.words_per_hour, "window_start"), (pe.bad_record_rates, "hour"),
               (lh.throughput_per_minute, "minute"), (pw.distinct_words_per_day_approx, "day")]
    utc = {q.__name__: _instants(q(spark, root), c) for q, c in queries}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for q, c in queries:
            assert _instants(q(spark, root), c) == utc[q.__name__], q.__name__
        days = {r.day for r in lh.archive_messages(spark, root).select("day").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc_days = {r.day for r in lh.archive_messages(spark, root).select("day").distinct().collect()}
    assert days == utc_days
