"""Hard negatives for contrastive training: vectors of another label that score just below a positive.

The largest inner product is a nearest-neighbour search once every candidate gets one more
component that brings all to the same norm.  Candidates lie in cover trees, a bounded number in
each.  A node's covering radius bounds the inner products of all its vectors with an anchor; the
search goes on at the node with the highest bound, leaves out nodes whose scores all miss what is
wanted, and works out exact scores in the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.output import write_result

#: How much each level's covering radius is smaller than that of the level above.
SHRINK = 1.2
#: Children that a node has at most.
CHILDREN = 16
#: Nodes with at most ``LEAST_ROWS`` vectors are leaves, and with at most ``LEAF_ROWS`` where children would hardly be tighter.
LEAST_ROWS, LEAF_ROWS = 100, 1500
#: Vectors in one tree, and anchors that one task takes to it.
TREE_ROWS, TASK_ANCHORS = 10_000, 20_000
#: Vectors that choose the cells and give a first limit for the scores of each anchor; all vectors are searched.
SAMPLE = 10_000
MOST_CELLS = 1024
LIMIT = 2**62


def _augmented(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with one more component, which makes the square of each norm ``reach``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(reach - (vectors * vectors).sum(axis=1), 0))])


def _bounds(anchors: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most that anchors may score with any vector within ``radii`` of augmented ``centres``."""
    total = (anchors * anchors).sum(axis=1)[:, None] + reach
    away = np.sqrt(np.maximum(total - 2 * anchors @ centres[:, :-1].T, 0))
    slack = 1e-9 * total + 1e-6
    return (total - (away + radii) ** 2) / 2 - slack, (total - np.maximum(away - radii, 0) ** 2) / 2 + slack


@dataclass
class Wanted:
    """What an anchor looks for: the ``most`` best scores within each window, by rows of the same or of another label."""

    anchor: int
    label: int
    lows: list[int]
    highs: list[int]
    same: bool
    most: int


class CoverTree:
    """A cover tree over integer vectors; ``rows`` holds the vectors of a leaf side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.reach = float((vectors * vectors).sum(axis=1).max())
        points = _augmented(vectors, self.reach)
        self.centres, self.radii, self.children, self.spans, order = [], [], [], [], []

        def grow(rows: np.ndarray, centre: int, away: np.ndarray) -> int:
            node, radius = len(self.radii), float(away.max())
            self.centres.append(centre)
            self.radii.append(radius)
            self.children.append([])
            self.spans.append(None)
            # The node's own centre is the first child's; others are added until all rows are near one.
            chosen, all_away = [centre], [away]
            while len(chosen) < CHILDREN and (far := np.min(all_away, axis=0) > radius / SHRINK).any():
                chosen.append(rows[far.argmax()])
                all_away.append(np.sqrt(((points[rows] - points[chosen[-1]]) ** 2).sum(axis=1)))
            nearest = np.argmin(all_away, axis=0)
            parts = [(i, nearest == i) for i in np.unique(nearest)]
            tighter = sum(all_away[i][own].max() * own.sum() for i, own in parts) < len(rows) * radius / SHRINK
            if len(rows) <= LEAST_ROWS or radius <= 1e-6 * (1 + self.reach**0.5) or (len(rows) <= LEAF_ROWS and not tighter):
                start = sum(map(len, order))
                order.append(rows)
                self.spans[node] = (start, start + len(rows))
                return node
            for i, own in parts:
                self.children[node].append(grow(rows[own], chosen[i], all_away[i][own]))
            return node

        grow(np.arange(len(ids)), 0, np.sqrt(((points - points[0]) ** 2).sum(axis=1)))
        rows = np.concatenate(order)
        self.centres, self.radii = points[self.centres], np.array(self.radii)
        self.ids, self.labels, self.vectors = ids[rows], labels[rows], vectors[rows]

    def search(self, anchors: np.ndarray, wanted: list[Wanted]) -> Iterator[tuple[int, int, int, int]]:
        """Anchor, number of the window, score and id of all that may be among the best."""
        for at in range(0, len(anchors), 256):
            least, most = _bounds(anchors[at : at + 256], self.centres, self.radii, self.reach)
            for vector, want, low, high in zip(anchors[at : at + 256], wanted[at : at + 256], least.tolist(), most.tolist(), strict=True):
                for window, best in enumerate(self._best(vector, want, low, high)):
                    yield from ((want.anchor, window, -score, found) for score, found in best)

    def _best(self, vector: np.ndarray, want: Wanted, least: list[float], most: list[float]) -> list[list[tuple[int, int]]]:
        needed, highs = list(want.lows), want.highs
        best: list[list[tuple[int, int]]] = [[] for _ in highs]
        heap = [(-most[0], 0)]
        while heap and -heap[0][0] >= min(needed):
            node = heapq.heappop(heap)[1]
            if not any(most[node] >= n and least[node] <= h for n, h in zip(needed, highs, strict=True)):
                continue
            for child in self.children[node]:
                heapq.heappush(heap, (-most[child], child))
            if self.spans[node] is None:
                continue
            own = slice(*self.spans[node])
            scores = self.vectors[own] @ vector
            fits = np.flatnonzero((scores >= min(needed)) & (scores <= max(highs)) & ((self.labels[own] == want.label) == want.same) & (self.ids[own] != want.anchor))
            if not len(fits):
                continue
            scores, ids = scores[fits].astype(np.int64), self.ids[own][fits]
            for w, high in enumerate(highs):
                inside = np.flatnonzero((scores >= needed[w]) & (scores <= high))
                inside = inside[np.lexsort((ids[inside], -scores[inside]))[: want.most]]
                best[w] = sorted(best[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)))[: want.most]
                if len(best[w]) == want.most:
                    needed[w] = max(needed[w], -best[w][-1][0])
        return best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Cells:
    """The top of all trees: each vector belongs to the nearest centre, and large cells have several trees."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    reach: float
    centres: np.ndarray
    radii: np.ndarray
    trees: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, total: int, reach: float) -> Cells:
        """Centres as far from each other as the sample has them."""
        vectors = _matrix(sample.column("vector"))
        points, chosen = _augmented(vectors, reach), [0]
        away = ((points - points[0]) ** 2).sum(axis=1)
        while len(chosen) < min(-(-total // TREE_ROWS), MOST_CELLS) and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        none = np.zeros(len(chosen))
        return cls(sample.column("id").to_numpy(), sample.column("label").to_numpy(), vectors, reach, points[chosen], none, none.astype(np.int64))

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's cell and distance from the cell's centre."""
        for batch in batches:
            if batch.num_rows:
                points = _augmented(_matrix(batch.column("vector")), self.reach)
                cells = ((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T).argmin(axis=1)
                away = np.sqrt(((points - self.centres[cells]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    def visits(self, same: bool, most: int):
        """The trees that may hold what each anchor looks for, with windows narrowed to what the sample already has."""
        first = np.concatenate(([0], np.cumsum(self.trees)))

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 128):
                    batch = whole.slice(start, 128)
                    anchors = _matrix(batch.column("vector"))
                    scores = anchors @ self.vectors.T
                    low, high = _bounds(anchors, self.centres, self.radii, self.reach)
                    rows, trees, lows = [], [], []
                    asked = zip(*(batch.column(c).to_pylist() for c in ("id", "label", "lows", "highs")), strict=True)
                    for i, (anchor, label, needed, highs) in enumerate(asked):
                        known = scores[i, ((self.labels == label) == same) & (self.ids != anchor)]
                        for w, top in enumerate(highs):
                            inside = known[(known >= needed[w]) & (known <= top)]
                            if len(inside) >= most:
                                needed[w] = int(np.partition(inside, -most)[-most])
                        fits = np.any([(high[i] >= n) & (low[i] <= h) for n, h in zip(needed, highs, strict=True)], axis=0)
                        found = [t for c in np.flatnonzero(fits) for t in range(first[c], first[c + 1])]
                        rows += [i] * len(found)
                        trees += found
                        lows += [needed] * len(found)
                    taken = batch.take(pa.array(rows, pa.int64()))
                    columns = [pa.array(trees, pa.int64()), *(taken.column(c) for c in ("id", "label", "vector")), pa.array(lows, pa.list_(pa.int64())), taken.column("highs")]
                    yield pa.RecordBatch.from_arrays(columns, names=["tree", "id", "label", "vector", "lows", "highs"])

        return of


def _index(rows: DataFrame) -> tuple[Cells, DataFrame]:
    """The cells, and all rows with the number of their tree."""
    total, reach = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    cells = Cells.of(sample, total, reach)
    placed = write_result(rows.sparkSession, rows.mapInArrow(cells.nearest, "id long, label long, vector array<double>, cell long, away double"), "cells")
    for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).collect():
        cells.radii[r.cell], cells.trees[r.cell] = r.radius, -(-r.rows // TREE_ROWS)
    first = np.concatenate(([0], np.cumsum(cells.trees)[:-1])).tolist()
    of_cell = lambda values: F.element_at(F.lit(values), (F.col("cell") + 1).cast("int"))
    tree = of_cell(first) + F.pmod(F.xxhash64("id"), of_cell(cells.trees.clip(1).tolist()))
    return cells, placed.select(tree.alias("tree"), "id", "label", "vector")


def _search(index: tuple[Cells, DataFrame], anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """``anchor``, ``window``, ``place``, ``score`` and ``found``: the best rows in each of an anchor's windows."""
    cells, placed = index
    shares = max(-(-anchors.count() // TASK_ANCHORS), 1)
    asking = anchors.mapInArrow(cells.visits(same, most), "tree long, id long, label long, vector array<double>, lows array<long>, highs array<long>")
    asking = asking.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    trees = placed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def searched(tree: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if tree.num_rows and asked.num_rows:
            names = ("id", "label", "lows", "highs")
            wanted = [Wanted(*values, same, most) for values in zip(*(asked.column(c).to_pylist() for c in names), strict=True)]
            grown = CoverTree(tree.column("id").to_numpy(), tree.column("label").to_numpy(), _matrix(tree.column("vector")))
            found = list(grown.search(_matrix(asked.column("vector")), wanted))
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        return pa.table([pa.array(c) for c in columns], names=["anchor", "window", "score", "found"])

    found = trees.groupBy("tree", "share").cogroup(asking.groupBy("tree", "share")).applyInArrow(searched, "anchor long, window long, score long, found long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down.  An anchor's positives are the best ``positives`` other rows of its label, and a
    positive's hard negatives the best ``negatives`` rows of other labels that score between the two
    percentages in ``window`` of the positive's score.  Ties go to the smaller id; fewer rows than
    asked for are all returned.

    Rows with a null id or label, a null vector or one with a null or infinite component take no
    part, nor do vectors of another length than most.  Of rows that share an id the one with the smallest
    label and vector counts.  Components have to be so small that scores stay below 2**53.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")).cast("double"))
    whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
    rows = write_result(spark, rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == usual["size"])
    index = _index(rows.drop("asks"))
    asking = rows.where("asks").drop("asks")

    everything = asking.withColumns({"lows": F.array(F.lit(-LIMIT)), "highs": F.array(F.lit(LIMIT))})
    best = _search(index, everything, same=True, most=positives)
    best = write_result(spark, best.select(F.col("anchor").alias("id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    hundredth = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))  # rounded down
    low = F.transform("scores", lambda s: hundredth(s * window[0] + 99))
    high = F.transform("scores", lambda s: hundredth(s * window[1]))
    windows = best.groupBy("id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    near = _search(index, asking.join(windows, "id").withColumns({"lows": low, "highs": high}), same=False, most=negatives)
    scores = windows.select("id", F.posexplode("scores").alias("window", "positive_score"))
    found = best.join(scores, ["id", "positive_score"]).join(near.withColumnRenamed("anchor", "id"), ["id", "window"])
    return found.select(F.col("id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
