"""Neighbour search on small tables and on vectors of very different length, against all inner products."""

import numpy as np

from regionspark.llm.nearest import nearest_neighbours


def search(spark, vectors, k):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(spark, table, table.vec_id % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_small_table_gives_every_candidate(spark):
    found = search(spark, np.random.default_rng(1).standard_normal((15, 8)), 20)
    assert {q: sorted(v) for q, v in found.items()} == {0: list(range(1, 15))}


def test_long_vectors_do_not_hide_others(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 30
    vectors[8] *= 1e-3
    found = search(spark, vectors, 20)
    products = vectors.astype(np.float32).astype(float) @ vectors.astype(np.float32).astype(float).T
    np.fill_diagonal(products, -np.inf)
    hits = sum(len(set(found[q]) & set(np.argsort(-products[q])[:20])) for q in range(0, 3000, 20))
    assert hits >= 0.9 * 20 * 150
