"""Exact search for the largest integer inner products over a pivot-distance index.

One more component makes all vectors equally long.  Then the largest inner
product is the smallest distance, and the triangle inequality holds: a vector
at distance r from a pivot is at least |r - d| away from a query at distance d
from the same pivot.  Each vector is keyed by its nearest pivot and its
distance from it, and each pivot's vectors are cut into rings by distance.

A query first looks into the ring it would lie in.  What it finds there bounds
the distance that can still matter, and it then sees all other rings that the
bound does not rule out, whichever their number, so that the result is exact.

Vectors become integers by floor(scale * component).  Null vectors and those
with null or non-finite components take no part; all others have the same
number of components.  Sums of products beyond 64 bits wrap around.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.vectors import FIT_VECTORS, centroids, clean_vectors, distances, matrix, ranked, sample, score_blocks
from adsight.session import cut_lineage

PIVOTS = 16
RINGS = 8


def top_products(table: DataFrame, is_query: Column, best: int, *, scale: int = 256, key: str = "vec_id",
                 vector: str = "embedding", fit_vectors: int = FIT_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the `best` largest integer inner products, ties to the smaller id.

    `is_query` is a condition on the column `id`, the vector's key.
    """
    whole = (clean_vectors(table, key, vector)
             .withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))))
    squared = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    vectors = cut_lineage(whole.withColumn("squared", squared))
    longest = vectors.agg(F.max("squared")).first()[0]
    if longest is None:
        return ranked(table.sparkSession.createDataFrame([], "query_id long, vec_id long, score long"), best)

    def raised(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0))])

    points = raised(sample(vectors, fit_vectors))
    pivots = centroids(points, PIVOTS)
    away = distances(points, pivots)
    nearest = away.argmin(1)
    cuts = [np.quantile(np.sqrt(away[nearest == p, p]), np.linspace(0, 1, RINGS + 1)[1:-1]) if (nearest == p).any() else np.zeros(RINGS - 1) for p in range(len(pivots))]

    def file(batches):
        for batch in batches:
            far = np.sqrt(distances(raised(matrix(batch.column("v"))), pivots)) if batch.num_rows else np.zeros((0, len(pivots)))
            pivot = far.argmin(1)
            distance = far[np.arange(len(far)), pivot]
            ring = np.array([np.searchsorted(cuts[p], d) for p, d in zip(pivot.tolist(), distance.tolist())], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(pivot * RINGS + ring, pa.int32()), pa.array(distance)], names=["id", "v", "part", "distance"])

    filed = cut_lineage(vectors.select("id", "v").mapInArrow(file, "id long, v array<double>, part int, distance double"))
    # One row for each ring.
    rings = filed.groupBy("part").agg(F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.count_if(is_query).alias("asked")).toPandas()
    sizes, queries = dict(zip(rings["part"].tolist(), rings["n"].tolist())), int(rings["asked"].sum())
    part, near, far = (rings[c].to_numpy() for c in ("part", "near", "far"))
    members = filed.select("part", "id", "v", F.lit(0).alias("cell"))
    asked = filed.where(is_query)
    home = ranked(score_blocks(members, asked.select("part", "id", "v", F.lit(b"\1").alias("cells")), sizes, queries, best, integers=True), best)
    bound = home.where(F.col("rank") == best).select(F.col("query_id").alias("id"), "score")

    def expand(batches):
        for batch in batches:
            points = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, pivots.shape[1] - 1))
            # The query's own added component is 0: its products with all vectors stay as they are.
            to_pivot = np.sqrt(distances(np.column_stack([points, np.zeros(len(points))]), pivots))[:, part // RINGS]
            least = np.maximum(np.maximum(near - to_pivot, to_pivot - far), 0)
            most = ((points ** 2).sum(1)[:, None] + longest - least ** 2) / 2
            known = batch.column("score").fill_null(np.iinfo(np.int64).min).to_numpy()[:, None]
            # A little slack for rounding in the distances; a ring too many does no harm.
            row, ring = np.nonzero((most + 1 + 1e-9 * longest >= known) & (part != batch.column("part").to_numpy()[:, None]))
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(part[ring], pa.int32()), batch.column("id").take(take), batch.column("v").take(take)], names=["part", "id", "v"])

    others = (asked.select("id", "v", "part").join(bound, "id", "left").mapInArrow(expand, "part int, id long, v array<double>")
              .withColumn("cells", F.lit(b"\1")))
    rest = score_blocks(members, others, sizes, queries, best, integers=True)
    return ranked(home.select("query_id", "vec_id", "score").unionByName(rest), best)
