"""The language model against plain counts, and its two ways of finding word counts against each other."""

import collections
import math
import random
import re

import numpy as np
import pytest

from casematch.llm import hidden_markov


def random_model(rng: np.random.Generator, states: int = 4, symbols: int = 9) -> hidden_markov.Model:
    share = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    return hidden_markov.Model(share(rng.random(states), 0), share(rng.random((states, states)) ** 4, 1),
                               share(rng.random((symbols, states)) ** 4, 0))


def test_training_counts_cross_the_borders_of_pieces(monkeypatch):
    rng = np.random.default_rng(3)
    model, start = random_model(rng), np.array([0, 1, 700, 700, 1000])
    symbols = rng.integers(0, 9, 1000)
    cut = hidden_markov.expected_counts(model, symbols, start)
    monkeypatch.setattr(hidden_markov, "PIECE", 1000)
    whole = hidden_markov.expected_counts(model, symbols, start)
    first, move, emit = np.split(cut, [4, 20])
    assert (first.sum(), move.sum(), emit.sum()) == pytest.approx((3, 997, 1000), rel=1e-4)
    assert cut == pytest.approx(whole, abs=0.05)


def test_scores_equal_plain_counts_for_broadcast_and_joined_words(spark):
    rng = random.Random(4)
    texts = {i: " ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randrange(60))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "Never seen BEFORE never", 63: "W1 w1\tw2"}
    docs = spark.createDataFrame([(i, t, i % 5 == 1 or i > 60) for i, t in texts.items()],
                                 "doc_id long, text string, held_out boolean")
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in texts.items()}
    count = collections.Counter(w for i, words in tokens.items() if not (i % 5 == 1 or i > 60) for w in words)
    total = sum(count.values())
    runs = []
    for listed in (1 << 22, 100, 1):    # all words broadcast, some, none
        rows = {r.doc_id: r for r in hidden_markov.score_texts(docs, listed=listed).collect()}
        assert rows.keys() == texts.keys()
        for i, words in tokens.items():
            assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in count for w in words), total)
            assert rows[i].base_score == pytest.approx(
                sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words))
        runs.append({i: r.score for i, r in rows.items()})
    assert runs[1] == pytest.approx(runs[0]) and runs[2] == pytest.approx(runs[0])


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert hidden_markov.score_texts(none).count() == 0
