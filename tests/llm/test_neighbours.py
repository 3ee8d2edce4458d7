"""Nearest neighbours against exact search."""

import numpy as np

from panelworks.llm.neighbours import nearest


def test_recall_scores_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 32)).astype(np.float32)
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist(), "s") for i, v in enumerate(vectors)]
    odd = [(5000, None, "s"), (5050, [0.0] * 32, "s"), (5100, [float("nan")] * 32, "s"), (5150, [None] * 32, "s"), (5200, [], "s"), (None, [1.0] * 32, "s")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0 OR vec_id = 10")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -9
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(best) & {v for v, _ in found[query].values()})
        assert all(abs(scores[v] - s) < 1e-12 for v, s in found[query].values())
    assert hits >= 0.9 * 300
    assert [found[10][rank][0] for rank in range(1, 6)] == [11, 12, 13, 14, 15]
    assert not set(found) & {5000, 5050, 5100, 5150, 5200}


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.1]), (3, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(table, table).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
