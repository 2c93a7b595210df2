"""The stages of the corpus pipeline on rows without an id and on rows that share one."""

import random

import corpus_pipeline as p


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)   # random words made up for the test
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_rows_with_missing_and_repeated_ids_survive(spark, tmp_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, pipeline_row string"
    near = prose(4) + " end"
    texts = [(1, prose(1)), (2, "short"), (None, prose(2)), (None, "short too"), (None, prose(2)), (7, prose(3)),
             (7, "short again"), (7, prose(4)), (8, near), (None, None), (9, prose(1))]
    rows = [(i, t, "en", "web", len(t or ""), "kept") for i, t in texts]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")

    def after(stage, docs):
        out = p.store(stage(spark, docs, tmp_dir), "stage")
        assert out.columns == docs.columns
        return out, sorted((r.text, r.doc_id or 0) for r in out.collect())

    docs, found = after(p.keep_good, docs)
    assert found == sorted((t, i or 0) for i, t in texts if t and not t.startswith("short"))
    docs, found = after(p.drop_copies, docs)
    assert found == sorted([(prose(1), 9), (prose(2), 0), (prose(3), 7), (prose(4), 7), (near, 8)])
    docs, found = after(p.drop_near_copies, docs)
    assert found == sorted([(prose(1), 9), (prose(2), 0), (prose(3), 7), (prose(4), 7)])
    docs, mixed = after(p.mix_sources, docs)
    assert mixed == found   # one source is taken once as a whole
    assert p.encode(spark, docs, tmp_dir).where("n_tokens > 0").count() == 4


def test_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for _, stage in p.STAGES:
        assert stage(spark, docs, tmp_dir).count() == 0


def test_dropping_rows_moves_no_row_that_stays(spark):
    rows = spark.range(100).selectExpr("id as own_key", "id % 7 as id", "'text' as marks", "cast(null as string) as row")
    rest = p._without(rows, rows.where("own_key % 10 = 0"), "own_key")
    assert rest.columns == ["id", "marks", "row"] and rest.count() == 90
    assert sorted(r.id for r in rest.collect()) == sorted(i % 7 for i in range(100) if i % 10)
    assert "filter_word" in rest._jdf.queryExecution().optimizedPlan().toString()
