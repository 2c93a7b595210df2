"""Toxicity on small rows made up for the test; its insults are invented words."""

import random

from casematch.llm import toxic_lexicon as lex


def test_folding_reads_disguised_letters():
    assert lex.fold("The Glоrk5 met gl0rk, G1ÖRK! 2025 fl@rp $$$ a_b") == [   # made-up words, the first with a Cyrillic o
        "the", "glorks", "met", "glork", "giork", "flarp", "a", "b"]
    assert lex.fold("") == lex.fold("%% 12 $$") == []


def test_longest_match_wins_and_exceptions_weigh_nothing():
    entries = lex.automaton({" glork ": 2.0, " fla": 1.0, " flarp": 3.0, " glork  sauce ": 0.0})
    weight = lambda text: lex.text_weight(text, entries) * (len(lex.fold(text)) + 5) ** 0.5
    assert [round(weight(t), 6) for t in ("glork glork", "flarps flat", "glork sauce glork", "glorks", "")] == [4, 4, 2, 0, 0]
    assert lex.text_weight("glork", lex.automaton({})) == 0 and lex.text_weight(None, entries) == 0


def test_nested_beginnings_are_dropped():
    found = {" glo": (10, 1.0), " glor": (10, 1.0), " glork ": (10, 2.0), " fla": (30, 1.0), " flarp ": (9, 2.0)}
    assert lex.without_nested(found) == {" glork ": 2.0, " fla": 1.0, " flarp ": 2.0}


def test_learned_lexicon_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = [f"{a}{b}{c}" for a in "bkmrs" for b in ("adan", "olip", "itor", "uvex", "ezum") for c in "aeioumnst"]
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 60))]
        if i % 4 == 0:
            words[3] = rng.choice(["glork", "flarp"])
        elif i % 20 == 1:
            words[3:5] = ["glork", "sauce"]      # a harmless phrase around an insult
        rows.append((i, " ".join(words).replace("glork", "gl0rk") if i % 8 == 0 else " ".join(words), "a", 1.0))
        labels.append((i, int(i % 4 == 0), "b"))
    rows += [(1000, None, "a", 1.0), (1001, "", "a", 1.0), (None, "flarp flarp", "a", 1.0)]
    labels += [(None, 1, "b"), (2000, 1, "b"), (1001, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, weight double").repartition(4)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    lexicon = lex.fit(docs, known.where("doc_id % 5 != 0 or doc_id is null"), least_log_odds=1.5)
    assert lexicon.weights[" glork  sauce "] == 0 and lexicon.weights[" flarp "] > 0
    got = {r.doc_id: r.score for r in lex.score(docs, lexicon).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and got[1000] == got[1001] < 0.5 <= got[None]

    nothing = lex.fit(docs, known.where("toxic = 2"))
    assert nothing.weights == {} and max(r.score for r in lex.score(docs, nothing).collect()) < 0.5
    assert lex.score(docs.where("false"), lexicon).count() == 0
