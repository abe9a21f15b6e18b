import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import hard_negatives as module
from tablelens.llm.hard_negatives import CoverTree, Wanted, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, tree int, vector string"


def brute_force(rows, every):
    """The same rows from comparing each anchor with every other row."""
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows}
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, (_, v) in rows.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            near = [(-s, i) for s, i in scores if rows[i][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_result_is_that_of_brute_force(spark, monkeypatch, small):
    if small:  # many trees with several levels, and several tasks for one tree
        for name, value in {"TREE_ROWS": 60, "TASK_ANCHORS": 20, "LEAST_ROWS": 5, "LEAF_ROWS": 20, "SAMPLE": 40}.items():
            monkeypatch.setattr(module, name, value)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 5))
    vectors = np.concatenate([centres[draw.integers(6, size=300)] + draw.normal(size=(300, 5)) / 5, np.tile(centres[0], (60, 1)), np.zeros((3, 5)), 40 * centres[:2]])
    rows = [(i, v.astype(float).tolist(), int(draw.integers(4))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1), (903, [float("inf")] * 5, 1), (904, [1.0] * 5, None), (905, [1.0], 1), (None, [1.0] * 5, 1), rows[0]]
    table = spark.createDataFrame([(*r, "x", None, "y") for r in rows + odd], SCHEMA)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, 5)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "", 0, ""), (1, [1.0, 0.0], 1, "", 0, ""), (2, [0.9, 0.1], 2, "", 0, "")], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id").collect()] == [(0, 1, 1, 2)]
    for none in (table.where("false"), table.where("vec_id = 0"), table.withColumn("label", F.lit(None).cast("int"))):
        assert hard_negatives(none, F.col("vec_id") == 0).count() == 0


def test_search_leaves_most_of_a_clustered_tree_out():
    draw = np.random.default_rng(2)
    centres = np.round(1000 * draw.normal(size=(40, 16)))
    vectors = np.concatenate([np.round(c + 20 * draw.normal(size=(500, 16))) for c in centres])
    tree = CoverTree(np.arange(len(vectors)), np.zeros(len(vectors), dtype=int), vectors)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    anchor = vectors[7]
    found = [(s, i) for _, _, s, i in tree.search(anchor[None], [Wanted(7, 0, [-(2**62)], [2**62], True, 5)])]
    expected = sorted((-int(s), i) for i, s in enumerate(vectors @ anchor) if i != 7)[:5]
    assert found == [(-s, i) for s, i in expected]
    assert sum(scored) < len(vectors) / 10
