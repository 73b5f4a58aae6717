"""Parts that the vector searches share: clean input, blocks of vectors, and scoring queries against blocks.

Vectors lie in blocks of bounded size and queries in packs of bounded size.  A
join brings a pack to each block that it has to see, and one matrix product
scores the two against each other, so no task holds more than a pack and a
block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4_000
PACK_ROWS = 500
# Blocks that one copy of a pack sees; larger parts are dealt out under several keys.
GROUP_BLOCKS = 8
FIT_VECTORS = 20_000


def clean_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v array<double>) of all vectors whose components are all finite numbers.

    An id that repeats stands for one vector, the smallest of its rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.where((F.size(vector) > 0) & F.coalesce(finite, F.lit(False)) & F.col(key).isNotNull())
            .select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def sample(vectors: DataFrame, most: int = FIT_VECTORS) -> np.ndarray:
    """Up to `most` vectors, those whose ids hash lowest."""
    table = vectors.orderBy(F.xxhash64("id"), "id").limit(most).select("v").toArrow().combine_chunks()
    return matrix(table.column("v").combine_chunks()) if table.num_rows else np.zeros((0, 1))


def centroids(points: np.ndarray, count: int, *, passes: int = 12, seed: int = 0) -> np.ndarray:
    """k-means centres of the points; fewer if there are fewer distinct points."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.choice(len(distinct), min(count, len(distinct)), replace=False)]
    for _ in range(passes):
        nearest = distances(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        total = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], 1)
        centres = np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


def blocks_of(sizes: dict[int, int], part: Column) -> Column:
    """How many blocks of about BLOCK_ROWS rows a part has."""
    return F.create_map(*[F.lit(x) for part_, size in sizes.items() for x in (int(part_), -(-int(size) // BLOCK_ROWS))])[part]


def score_blocks(members: DataFrame, asked: DataFrame, sizes: dict[int, int], queries: int, best: int, integers: bool = False) -> DataFrame:
    """(query_id, vec_id, score): for each query and block, at least the `best` highest inner products.

    `members` has (part, id, v, cell) and `asked` (part, id, v, cells): a query
    sees the vectors of a part whose `cell` is set in the bytes of `cells`.
    `sizes` has the number of members of each part, and `queries` bounds the
    number of queries of a part.  The join has a key for every GROUP_BLOCKS blocks, so
    more tasks share the scoring as parts grow.
    """
    count = blocks_of(sizes, F.col("part"))
    group = F.floor(F.col("block") / GROUP_BLOCKS).cast("int").alias("group")
    blocks = (members.withColumn("block", F.pmod(F.xxhash64("id"), count).cast("int")).groupBy("part", "block")
              .agg(F.collect_list(F.struct("id", "v", "cell")).alias("members")).select("part", group, "members"))
    packs = (asked.groupBy("part", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-queries // PACK_ROWS)))).alias("pack"))
             .agg(F.collect_list(F.struct("id", "v", "cells")).alias("asked"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.floor((count - 1) / GROUP_BLOCKS).cast("int")))))
    kind = "long" if integers else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _best_of(batch.column("asked")[row].values, batch.column("members")[row].values, best, integers)

    return (packs.join(blocks, ["part", "group"]).select("asked", "members").mapInArrow(run, f"query_id long, vec_id long, score {kind}"))


def _best_of(asked: pa.StructArray, members: pa.StructArray, best: int, integers: bool) -> pa.RecordBatch:
    query_ids, ids = (x.field("id").to_numpy() for x in (asked, members))
    queries, vectors = matrix(asked.field("v")), matrix(members.field("v"))
    seen = np.frombuffer(b"".join(asked.field("cells").to_pylist()), np.uint8).reshape(len(asked), -1) > 0
    large = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    whole = integers and large >= 2 ** 53  # beyond that, doubles no longer hold every sum of products
    scores = queries.astype(np.int64) @ vectors.astype(np.int64).T if whole else queries @ vectors.T
    open_ = seen[:, members.field("cell").to_numpy()] & (query_ids[:, None] != ids)
    lowest = np.iinfo(np.int64).min if whole else -np.inf
    scores = np.where(open_, scores, lowest)
    # Rounding in the matrix product may part equal scores, so what lies that close to the last place stays in.
    last = np.partition(scores, -best, 1)[:, -best, None] if len(ids) > best else np.full((len(asked), 1), lowest)
    row, column = np.nonzero(open_ & (scores >= (last if integers else last - 1e-12 * large)))
    if integers:
        exact = scores[row, column].astype(np.int64)
    else:
        exact = np.zeros(len(row))
        for i in range(queries.shape[1]):
            exact += queries[row, i] * vectors[column, i]
    order = np.lexsort((ids[column], -exact, row))
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    order = order[place < best]
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row[order]]), pa.array(ids[column[order]]), pa.array(exact[order])], names=["query_id", "vec_id", "score"])


def ranked(scored: DataFrame, best: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the `best` highest scores of each query, ties to the smaller id."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
