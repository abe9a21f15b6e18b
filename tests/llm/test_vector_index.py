import numpy as np
from pyspark.sql import functions as F

from tablelens.llm.vector_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest(vectors, ids, i, k=10):
    apart = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
    order = [j for j in np.lexsort((ids, apart)) if ids[j] != ids[i]][:k]
    return [(ids[j], apart[j]) for j in order]


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 16))
    vectors = (centres[random.integers(40, size=9000)] + 0.3 * random.standard_normal((9000, 16))).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, block_rows=700).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 9000, 100):
        right = nearest(vectors, np.arange(9000), q)
        hits += len({i for i, _ in right} & {i for i, _ in found[q]})
        assert len(found[q]) == 10 and all(np.isclose(s, np.sqrt(((vectors[i] - vectors[q]) ** 2).sum())) for i, s in found[q])
    assert hits >= 0.9 * 900


def test_odd_rows(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(30)] + [(30, [0.0, 1.0], None), (30, [0.0, 1.0], None), (31, None, ""), (32, [0.0, 0.0], ""), (33, [float("nan"), 1.0], ""), (34, [None, 1.0], ""), (None, [1.0, 0.0], ""), (35, [1.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id").isin(0, 29, 30, 31, 32)).orderBy("query_id", "rank").collect()
    near = lambda q: [(r.vec_id, round(r.score, 6)) for r in found if r.query_id == q]
    assert near(0) == [(i, 0) for i in range(1, 11)] and near(29) == [(i, 0) for i in range(10)]
    assert near(30) == [(i, 1.414214) for i in range(10)] and near(31) == near(32) == []
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
    assert nearest_neighbours(table.where("vec_id >= 30"), F.lit(True)).count() == 0
