"""Storage rules: finished attempts are reused, nothing is overwritten or deleted."""

import os

from casematch.plans import jobs
from casematch.sources.sinks import finished_attempt
from casematch.streaming.batch_tables import read_batches, write_batch


def test_stage_reuses_the_finished_attempt_and_keeps_others(spark, tmp_dir):
    stage = f"{tmp_dir}/stage"
    os.makedirs(f"{stage}/attempt-0-unfinished")          # a stopped write: no _SUCCESS
    calls = []

    def make():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    a = jobs._stage(spark, make, stage).collect()
    b = jobs._stage(spark, make, stage).collect()
    assert a == b and len(calls) == 1
    assert os.path.isdir(f"{stage}/attempt-0-unfinished")
    assert finished_attempt(spark, stage) != f"{stage}/attempt-0-unfinished"


def test_repeated_batch_writes_nothing(spark, tmp_dir):
    table = f"{tmp_dir}/t"
    write_batch(spark.createDataFrame([("a",)], "k string"), table, 0)
    write_batch(spark.createDataFrame([("b",)], "k string"), table, 0)   # a retried batch 0
    write_batch(spark.createDataFrame([("c",)], "k string"), table, 1)
    rows = sorted((r.k, r.batch) for r in read_batches(spark, table, spark.createDataFrame([], "k string").schema)
                  .collect())
    assert rows == [("a", 0), ("c", 1)]
