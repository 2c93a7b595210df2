"""Pages of a table that is stored in key order."""

import pytest

from casematch.sources.paged_table import read_page, store_in_ranges


def test_pages_follow_each_other(spark, tmp_dir):
    table = spark.createDataFrame([(f"{i:05d}", i) for i in range(2997, -1, -3)], "k string, v int").repartition(5)
    directory = store_in_ranges(spark, lambda: table, "k", tmp_dir, ranges=7)
    keys = [f"{i:05d}" for i in range(0, 3000, 3)]
    for offset, limit in ((0, 10), (10, 10), (0, 250), (250, 250), (900, 250), (990, 100), (0, 5000), (1000, 10), (5, 0)):
        page = read_page(directory, table.schema, "k", offset, limit)
        assert page.columns == table.columns
        assert [r.k for r in page.collect()] == keys[offset:offset + limit]


def test_a_second_page_reads_only_its_ranges(spark, tmp_dir):
    table = spark.range(1000).withColumnRenamed("id", "k")
    store_in_ranges(spark, lambda: table, "k", tmp_dir, ranges=10)

    def again():
        raise AssertionError("the table was made twice")

    directory = store_in_ranges(spark, again, "k", tmp_dir)
    page = read_page(directory, table.schema, "k", 500, 20)
    assert [r.k for r in page.collect()] == list(range(500, 520))
    assert len(page.inputFiles()) <= 2 < directory.count()


def test_a_stopped_write_begins_anew(spark, tmp_dir):
    table = spark.createDataFrame([(None, 1), ("b", 2), ("é", 3), ("B", 4)], "k string, v int")

    def fails():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store_in_ranges(spark, fails, "k", tmp_dir)
    directory = store_in_ranges(spark, lambda: table, "k", tmp_dir)
    assert [r.v for r in read_page(directory, table.schema, "k", 0, 9).collect()] == [1, 4, 2, 3]


def test_an_empty_table_has_no_pages(spark, tmp_dir):
    none = spark.createDataFrame([], "k string, v int")
    directory = store_in_ranges(spark, lambda: none, "k", tmp_dir)
    assert read_page(directory, none.schema, "k", 0, 10).collect() == []
