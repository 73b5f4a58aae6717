"""Approximate nearest neighbours by inner product over an inverted multi-index.

Vectors are cut into halves, and each half is quantised to its own centroids;
a pair of centroids is a cell.  A query walks through the cells by summed
distance, nearest first, with a heap that holds the next cell of each row.  It
stops when the cells seen hold the share of all vectors that the fit found to
be enough, and the vectors in them are scored exactly.

The centroids and the share come from a bounded sample; every vector is
indexed.  The share is the smallest with which queries from the sample find
`recall` of their true neighbours in it, so data without clusters are searched
more widely than data with them.

Null and zero vectors, and those with null or non-finite components, take no
part.  All others have the same number of components.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.vectors import FIT_VECTORS, centroids, clean_vectors, distances, matrix, ranked, sample, score_blocks
from adsight.session import cut_lineage

CENTROIDS = 32
RECALL = 0.95
FIT_QUERIES = 200


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and second half of all vectors; a single component has zeros for its second half."""
    half = max(1, points.shape[1] // 2)
    return points[:, :half], points[:, half:] if points.shape[1] > 1 else np.zeros((len(points), 1))


class MultiIndex:
    def __init__(self, points: np.ndarray, best: int, *, count: int = CENTROIDS, recall: float = RECALL):
        self.centres = [centroids(x, count) for x in halves(points)]
        first, second = self.cells(points)
        sizes = np.zeros((len(self.centres[0]), len(self.centres[1])), np.int64)
        np.add.at(sizes, (first, second), 1)
        asked = points[::max(1, len(points) // FIT_QUERIES)]
        scores = asked @ points.T
        near = np.argpartition(scores, -min(best + 1, len(points)), 1)[:, -min(best + 1, len(points)):]
        # For each true neighbour: the share of vectors that the walk has seen when it comes to its cell.
        needed = []
        for distance, true in zip(self.distances(asked), near):
            seen, at = 0, np.full(sizes.shape, 1.0)
            for cell in walk(*distance):
                seen += sizes[cell]
                at[cell] = seen / len(points)
            needed.append(at[first[true], second[true]])
        self.share = float(np.quantile(np.concatenate(needed), recall))

    def distances(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each point, the squared distances of its halves to their centroids."""
        return list(zip(*[distances(x, c) for x, c in zip(halves(points), self.centres)]))

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each half."""
        return tuple(distances(x, c).argmin(1) for x, c in zip(halves(points), self.centres))


def walk(first: np.ndarray, second: np.ndarray):
    """Cells (i, j) by first[i] + second[j], smallest first."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = first[rows].tolist(), second[columns].tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield rows[i], columns[j]
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def nearest_neighbours(table: DataFrame, is_query: Column, best: int, *, key: str = "vec_id", vector: str = "embedding",
                       recall: float = RECALL, fit_vectors: int = FIT_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its `best` nearest found, largest inner product first.

    `is_query` is a condition on the column `id`, the vector's key.
    """
    vectors = clean_vectors(table, key, vector).where(F.exists("v", lambda x: x != 0))
    points = sample(vectors, fit_vectors)
    if not len(points):
        return ranked(table.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), best)
    index = table.sparkSession.sparkContext.broadcast(MultiIndex(points, best, recall=recall))

    def file(batches):
        for batch in batches:
            first, second = index.value.cells(matrix(batch.column("v"))) if batch.num_rows else (np.zeros(0, int),) * 2
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(first, pa.int32()), pa.array(second, pa.int32())], names=["id", "v", "part", "cell"])

    filed = cut_lineage(vectors.mapInArrow(file, "id long, v array<double>, part int, cell int"))
    # One row for each pair of centroids at most.
    counted = filed.groupBy("part", "cell").agg(F.count("*").alias("n"), F.count_if(is_query).alias("asked")).collect()
    sizes = np.zeros(tuple(map(len, index.value.centres)), np.int64)
    for row in counted:
        sizes[row["part"], row["cell"]] = row["n"]
    enough = index.value.share * sizes.sum()

    def visit(batches):
        for batch in batches:
            points = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, 2))
            rows, parts, cells = [], [], []
            for row, distance in enumerate(index.value.distances(points) if len(points) else ()):
                seen, wanted = 0, np.zeros(sizes.shape, np.uint8)
                for cell in walk(*distance):
                    wanted[cell] = 1
                    seen += sizes[cell]
                    if seen >= enough and seen > best:
                        break
                met = np.flatnonzero((wanted * sizes).any(1))
                rows += [row] * len(met)
                parts += met.tolist()
                cells += [wanted[i].tobytes() for i in met]
            take = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), batch.column("id").take(take), batch.column("v").take(take), pa.array(cells, pa.binary())], names=["part", "id", "v", "cells"])

    asked = filed.where(is_query).select("id", "v").mapInArrow(visit, "part int, id long, v array<double>, cells binary")
    part_sizes = {i: n for i, n in enumerate(sizes.sum(1).tolist()) if n}
    return ranked(score_blocks(filed, asked, part_sizes, sum(r["asked"] for r in counted), best), best)
