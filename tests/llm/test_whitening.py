"""Whitening against plain numpy, with vectors that must be left out."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casematch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, i long"


def test_products_from_bit_planes():
    x = np.random.default_rng(1).integers(0, 5000, (1000, 5))
    x[:, 3] = 7
    assert (whitening.product_sums(x) == x.T @ x).all()


def test_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rng = random.Random(2)
    good = [[rng.gauss(0, 1 + d) + (d == 2) * 500 for d in range(6)] for _ in range(300)]
    good += [good[0], [1e6] * 6]
    bad = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5]
    rows = [(i if i else None, v, "a", "b", 1) for i, v in enumerate(good + bad)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit(vectors)
    got = sorted(whitening.whiten(vectors, model, 4).collect(), key=lambda r: r.vec_id or 0)

    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert (model.n, model.sums, len(got)) == (n, sums.tolist(), n)
    assert [int(r.deviation) for r in got] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([r.whitened for r in got])
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-6
    assert np.allclose(model.explained, values[::-1] / values.sum())
    assert whitening.identity_error(whitening.whiten(vectors, model, 4)) < 1e-6


def test_directions_without_variance_have_no_component(spark):
    vectors = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<float>")
    model = whitening.fit(vectors)
    assert {len(r.whitened) for r in whitening.whiten(vectors, model).collect()} == {1}
    single = whitening.fit(vectors.where("vec_id = 3"))
    assert whitening.whiten(vectors.where("vec_id = 3"), single).first().whitened == []
    nothing = vectors.where(F.lit(False))
    assert whitening.fit(nothing) is None and whitening.whiten(nothing, None).count() == 0


def test_entries_beyond_exact_numbers_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        whitening.fit(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"))
