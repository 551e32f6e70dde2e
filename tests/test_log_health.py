import pytest

from eventflow.plans import log_health as lh
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (lh.subscribe_topics, lh.SUBSCRIBE_TOPICS_SQL),
    (lh.dedup_messages, lh.DEDUP_MESSAGES_SQL),
    (lh.duplicate_deliveries, lh.DUPLICATE_DELIVERIES_SQL),
    (lh.republished_payloads, lh.REPUBLISHED_PAYLOADS_SQL),
    (lh.offset_gaps, lh.OFFSET_GAPS_SQL),
    (lh.late_messages, lh.LATE_MESSAGES_SQL),
    (lh.throughput_per_minute, lh.THROUGHPUT_PER_MINUTE_SQL),
    (lh.partition_skew, lh.PARTITION_SKEW_SQL),
    (lh.volume_anomalies, lh.VOLUME_ANOMALIES_SQL),
    (lh.message_batches, lh.MESSAGE_BATCHES_SQL),
    (lh.consumer_lag, lh.CONSUMER_LAG_SQL),
    (lh.batch_sizes, lh.BATCH_SIZES_SQL),
    (lh.commit_latency, lh.COMMIT_LATENCY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck(root).sql(sql).df())
