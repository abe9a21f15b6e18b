"""Nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised separately, so two small codebooks make a fine grid of
cells.  For a query, the cells are visited in order of the summed distance of its halves to the
two centroids, taken from a heap, until they hold a given share of all vectors.  The vectors in
these cells are then ranked by their true distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelens.llm.common import read
from tablelens.output import write_result

#: Vectors that the codebooks are fitted on; all vectors are indexed.
SAMPLE = 20_000
MOST_CENTROIDS = 1024
#: Mean number of vectors in a cell.
CELL_ROWS = 16
#: Share of the vectors that a query is compared with.  Embeddings without clusters need a large
#: one: their nearest neighbours are hardly nearer than any other vector.
PROBED = 0.5
#: A query is compared with at least so many, which makes the search of a small table exact.
LEAST_PROBED = 4000
#: Vectors that one unit of work holds in memory.
BLOCK_ROWS = 20_000


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null or zero, all components finite numbers."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def _centroids(rows: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """The centres of ``number`` groups of near rows, by Lloyd's algorithm."""
    centres = rows[np.random.default_rng(0).choice(len(rows), min(number, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, rows[:, d], len(centres)) for d in range(rows.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class MultiIndex:
    """Two codebooks, and where the vectors of each cell are worked on."""

    halves: list[np.ndarray]
    sizes: np.ndarray | None = None
    first_block: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        cut = self.halves[0].shape[1]
        return [_squares(part, half) for part, half in zip((vectors[:, :cut], vectors[:, cut:]), self.halves, strict=True)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = (d.argmin(axis=1) for d in self.distances(vectors))
        return left * len(self.halves[1]) + right

    def place(self, sizes: np.ndarray, block_rows: int) -> None:
        """Pack cells into blocks of up to ``block_rows`` vectors; a larger cell gets several to itself."""
        self.sizes, self.blocks = sizes, np.maximum(-(-sizes // block_rows), 1)
        self.first_block, block, used = np.zeros(len(sizes), dtype=np.int64), 0, 0
        for cell, size in enumerate(sizes):
            if used and used + size > block_rows:
                block, used = block + 1, 0
            self.first_block[cell] = block
            used += size
            if self.blocks[cell] > 1:
                block, used = block + int(self.blocks[cell]), 0

    def visit(self, left: np.ndarray, right: np.ndarray, wanted: float) -> list[int]:
        """The cells nearest to a query by summed distance, until they hold ``wanted`` vectors."""
        by_left, by_right = left.argsort(kind="stable"), right.argsort(kind="stable")
        heap, found, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(by_left[i] * len(right) + by_right[j])
            if self.sizes[cell]:
                found.append(cell)
                held += self.sizes[cell]
            if j + 1 < len(right):
                heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
        return found


def _ranked(most: int):
    """Ranks each block's queries, which follow its vectors, against them."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if block != keys[start] // 2:
                    block, held, vectors = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    held.append(pa.Table.from_batches([rows]))
                    continue
                if not held:
                    continue
                if vectors is None:
                    table = pa.concat_tables(held)
                    vectors, ids = _matrix(table.column("vector")), table.column("ids").to_pylist()
                    cells = np.array([c[0] for c in table.column("cells").to_pylist()])
                for at in range(0, len(rows), 128):
                    yield from _nearest(rows.slice(at, 128), vectors, cells, ids, most)

    return of


def _nearest(queries: pa.RecordBatch, vectors: np.ndarray, cells: np.ndarray, ids: list[list[int]], most: int) -> Iterator[pa.RecordBatch]:
    asked = _matrix(queries.column("vector"))
    rough = _squares(asked, vectors)
    numbers, scores, found = [], [], []
    for i, (number, visited) in enumerate(zip(queries.column("ids").to_pylist(), queries.column("cells").to_pylist(), strict=True)):
        own = np.flatnonzero(np.isin(cells, visited))
        if len(own) > most:  # all that rounding might put among the nearest
            own = own[rough[i, own] <= np.partition(rough[i, own], most)[most] + 1e-6]
        exact = np.sqrt(((vectors[own] - asked[i]) ** 2).sum(axis=1))
        for score, j in sorted(zip(exact, own, strict=True), key=lambda x: (x[0], ids[x[1]][0]))[:most]:
            numbers.append(number[0])
            scores.append(score)
            found.append(ids[j])
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.int64()))], names=["asked", "score", "ids"])


def nearest_neighbours(
    vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, probed: float = PROBED, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` nearest vectors found for each row where ``queries`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is Euclidean distance; ties go to the smaller id.  A query's own id is no candidate,
    other copies of its vector are.  Copies are searched once, so any number of them is no burden.
    Rows with a null id and vectors that are null, zero or not finite take no part, nor do
    vectors of another length than most; fewer than ``k`` candidates are all returned.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = write_result(spark, rows.where(usable("vector") & F.col("id").isNotNull()).distinct(), "vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None or usual.size < 2:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == usual.size)
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.withColumn("at", order).where(F.col("at") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    copies = write_result(spark, copies, "distinct-vectors")
    total = copies.count()
    sample = _matrix(copies.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow().column("vector"))
    number = int(np.clip(np.sqrt(total / CELL_ROWS), 1, MOST_CENTROIDS))
    index = MultiIndex([_centroids(half, number) for half in np.array_split(sample, 2, axis=1)])

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=["vector", "ids", "cell"])

    placed = write_result(spark, copies.mapInArrow(quantise, "vector array<double>, ids array<bigint>, cell long"), "cells")
    sizes = np.zeros(len(index.halves[0]) * len(index.halves[1]), dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]
    index.place(sizes, block_rows)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            part = np.array([ids[0] for ids in batch.column("ids").to_pylist()], dtype=np.int64) % index.blocks[cells] if len(cells) else cells
            made = [pa.array(index.first_block[cells] + part), pa.array(np.zeros(len(cells), dtype=bool)), batch.column("ids"), batch.column("vector")]
            yield pa.RecordBatch.from_arrays([*made, pa.array([[c] for c in cells.tolist()], pa.list_(pa.int64()))], names=["block", "asks", "ids", "vector", "cells"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            out = []
            asked = zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), *index.distances(_matrix(batch.column("vector"))), strict=True)
            for number, vector, left, right in asked:
                by_block: dict[int, list[int]] = {}
                for cell in index.visit(left, right, max(probed * total, LEAST_PROBED)):
                    for part in range(index.blocks[cell]):
                        by_block.setdefault(int(index.first_block[cell]) + part, []).append(cell)
                out += [{"block": b, "asks": True, "ids": [number], "vector": vector, "cells": cells} for b, cells in by_block.items()]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("block", pa.int64()), ("asks", pa.bool_()), ("ids", pa.list_(pa.int64())), ("vector", pa.list_(pa.float64())), ("cells", pa.list_(pa.int64()))]))

    schema = "block long, asks boolean, ids array<bigint>, vector array<double>, cells array<bigint>"
    asking = rows.where("asks")
    once = asking.groupBy("vector").agg(F.min("id").alias("id"))
    work = placed.mapInArrow(blocks, schema).union(once.select("id", "vector").mapInArrow(visits, schema))
    ranked = work.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(_ranked(k + 1), "asked long, score double, ids array<bigint>")
    ranked = ranked.select("asked", "score", F.explode("ids").alias("vec_id"))
    best = lambda by: F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))
    ranked = ranked.withColumn("rank", best("asked")).where(F.col("rank") <= k + 1).drop("rank")
    ids = asking.join(once.withColumnRenamed("id", "asked"), "vector").select(F.col("id").alias("query_id"), "asked").distinct()
    found = ids.join(ranked, "asked").where("vec_id <> query_id").withColumn("rank", best("query_id"))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
