import os
import tempfile

from eventflow.plans.log_health import archive_messages
from tests.helpers import data_dir


def test_archive_reads_one_file_or_a_folder_of_part_files(spark):
    root = data_dir("sf0.001")
    parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    messages = spark.read.parquet(f"{root}/messages.parquet")
    messages.repartition(3).write.parquet(os.path.join(parts, "messages.parquet"))
    want = messages.select("topic", "partition", "offset").distinct().count()
    assert archive_messages(spark, root).count() == archive_messages(spark, parts).count() == want
