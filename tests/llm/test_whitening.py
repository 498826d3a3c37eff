"""Whitening against numpy's eigenvalue solver, and its behaviour on odd vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from cakeledger.llm import queries
from cakeledger.llm.whitening import whiten_embeddings


def check(rows, vectors, components=4):
    """``rows`` of the result against a plain restatement over ``vectors``, pairs of id and entries."""
    usable = [(key, tuple(math.floor(256 * float(c)) for c in v)) for key, v in vectors
              if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({x for _, x in usable}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = {key: (np.array(x), sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums))) for key, x in usable}
    assert len(rows) == len(usable) * components
    signs = defaultdict(set)
    for r in rows:
        x, deviation = want[r.vec_id]
        k = r.component - 1
        place = (x - sums / n) @ directions[:, k] / math.sqrt(values[k])
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(abs(r.whitened) - abs(place)) < 1e-9 and abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9
        assert r.identity_error < 1e-9
        if abs(place) > 1e-6:
            signs[k].add(r.whitened * place > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_query_equals_eigenvalue_solver(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        check(queries.whitened_embeddings(spark, folder).dropDuplicates(["vec_id", "component"]).collect(), dict(vectors).items())


def test_unusable_and_repeated_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, (draw.normal(size=6) * [9, 5, 3, 2, 1, 1]).tolist()) for i in range(200)]
    vectors += [(200 + i, vectors[0][1]) for i in range(400)]
    vectors += [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] + [0.0] * 5), (903, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors], "vec_id int, embedding array<double>, x int, n int")
    check(whiten_embeddings(table.repartition(6)).collect(), vectors)


def test_directions_without_variance_have_no_component(spark):
    draw = np.random.default_rng(6)
    rows = [(i, [float(a), float(b), float(a + b), 1.0, 0.0]) for i, (a, b) in enumerate(draw.integers(-40, 40, (150, 2)))]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    check(whiten_embeddings(table).collect(), rows, components=2)
    assert whiten_embeddings(table.filter("vec_id = 0")).count() == 0
    assert whiten_embeddings(table.limit(0)).count() == 0


def test_short_vectors_end_in_zeros_and_large_ones_stay_exact(spark):
    rows = [(1, [1.0]), (2, [1.0, 2.0]), (3, [3e12, -1.0]), (4, [5.0, 0.5])]
    got = whiten_embeddings(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), components=1).collect()
    assert sorted(r.vec_id for r in got if r.deviation is None) == [1, 2, 3, 4] and len(got) == 4
