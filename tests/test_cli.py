import os
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from eventflow.cli import check_consumer_args, main
from eventflow.sources.keyed_table import KeyedTable
from tests.helpers import assert_same_rows, data_dir


def test_consumer_arguments():
    assert check_consumer_args(["b1:9092, b2:9092", " events ,texts,events,"]) == (["b1:9092", "b2:9092"],
                                                                                  ["events", "texts"])
    for args, error in [([], "missing arguments"), (["b"], "missing arguments"), (["b", "t", "x"], "too many arguments"),
                        ([" , ", "t"], "no brokers"), (["b", " ,"], "no topics")]:
        with pytest.raises(ValueError, match=error):
            check_consumer_args(args)


def test_ingest_command_over_a_folder(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    shutil.copyfile(f"{root}/messages.parquet", os.path.join(folder, "messages.parquet"))
    table = f"{work}/table"
    from eventflow.schemas import EVENT

    KeyedTable.create(spark, table, "id", EVENT, base=f"{root}/event_store.parquet")
    code = main(["ingest", "unused:9092", "events", "--table", table, "--checkpoint", f"{work}/chk",
                 "--quarantine", f"{work}/q", "--folder", folder, "--once"])
    assert code == 0
    got = KeyedTable.open(spark, table).read()
    # One micro-batch holds the whole log, so every record applies in (time, topic, partition, offset) order.
    from eventflow.operators import events as ev
    from eventflow.sources import tables
    from eventflow.streaming.ingest import reduce_winners

    winners = reduce_winners(ev.good_events(tables.messages(spark, root)))
    applied = winners.select("id", F.col("name").alias("_n"), F.lit(True).alias("_w"))
    want = tables.event_store(spark, root).join(applied, "id", "full")
    want = want.select("id", F.when(F.col("_w"), F.col("_n")).otherwise(F.col("name")).alias("name"))
    assert_same_rows(got, want.toPandas())


def test_count_words_command_with_quarantine(spark):
    from eventflow.plans import words as pw
    from eventflow.schemas import WORD_TOTAL

    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="cli-words-", dir="/tmp")
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    shutil.copyfile(f"{root}/messages.parquet", os.path.join(folder, "messages.parquet"))
    table = f"{work}/table"
    KeyedTable.create(spark, table, "word", WORD_TOTAL, base=f"{root}/word_totals.parquet")
    code = main(["count-words", "unused:9092", "texts", "--table", table, "--checkpoint", f"{work}/chk",
                 "--quarantine", f"{work}/q", "--folder", folder, "--once"])
    assert code == 0
    got = KeyedTable.open(spark, table).read().select("word", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))
    assert_same_rows(got, pw.count_words(spark, root).toPandas())
    reasons = {r.reason for r in spark.read.parquet(f"{work}/q").select("reason").distinct().collect()}
    assert reasons and reasons <= {"tombstone", "blank", "unparseable", "nested_value", "null_name"}
