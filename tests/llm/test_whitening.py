"""Whitening against a full eigendecomposition, with exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cropcast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, key string, value int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", 1) for i, v in vectors], SCHEMA)


def test_close_eigenvalues_end_in_a_full_decomposition():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.normal(size=(60, 60)))[0]
    matrix = turn @ np.diag(1 + np.linspace(0, 1e-3, 60)) @ turn.T
    values, directions = whitening.leading_directions(lambda q: matrix @ q, 60, 4)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-12
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12)


def test_vectors_that_hardly_vary(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, None), (2, []), (3, [math.nan])])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    # Two distinct vectors vary in one direction; the short one ends in a zero.
    rows = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0]), (None, [1.0, 0.0])])).collect()
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 9), int(r.deviation)) for r in rows) == [
        ("1", 1, 1.0, 512 ** 2), ("2", 1, 1.0, 512 ** 2), ("None", 1, 1.0, 512 ** 2)]
