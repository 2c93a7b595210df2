"""Selecting or dropping the texts of listed ids without moving all texts."""

from casematch.llm import shingle_join


def test_rows_are_filtered_before_the_exact_join(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("if(id = 5, null, id) as id", "'text' as text")
    rows = rows.unionByName(rows.where("id = 40"))
    listed = spark.range(-20_000, 20_000, 40)
    likely, exact = shingle_join.likely_among(rows, listed), shingle_join.rows_among(rows, listed.union(listed))
    assert likely.columns == exact.columns == ["id", "text"]
    assert exact.count() == 1_001 and likely.count() < 1_100
    joins = [line for line in exact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and "filter_word" not in joins[0] and "filter_word" in joins[1]


def test_unlisted_rows_stay_where_they_are(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("if(id = 5, null, id) as id", "'text' as text")
    rows = rows.unionByName(rows.where("id in (40, 41)"))
    listed = spark.range(-20_000, 20_000, 40)
    rest = shingle_join.rows_without(rows, listed.union(listed))
    assert rest.columns == ["id", "text"]
    assert rest.count() == 39_001 and rest.where("id % 40 = 0").isEmpty() and rest.where("id is null").count() == 1
    joins = [line for line in rest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 3 and ["filter_word" in line for line in joins] == [True, False, True]


def test_keys_without_a_proposal_are_not_searched_again(spark, monkeypatch):
    words = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    docs = spark.createDataFrame([(1, words(0, 300)), (2, words(0, 310)), (3, words(1000, 1300)), (4, words(1150, 1450)),
                                  (5, words(1000, 1150) + " " + words(2000, 2150))], "doc_id long, text string")
    stored, store = {}, shingle_join.store
    monkeypatch.setattr(shingle_join, "store", lambda df, name: stored.setdefault(name, []).append(store(df, name))
                        or stored[name][-1])
    groups = {r.doc_id: r.component_id for r in shingle_join.linked_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert {r.id for r in stored["keys"][0].collect()} > {1, 2}
    assert {r.id for r in stored["live"][0].collect()} == {1, 2}
