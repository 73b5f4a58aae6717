"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Each turn gets the digest of all turns
up to it, so equal digests are equal openings, and Spark counts them by grouping.

What a node's subtree holds is summed up in shards.  A shard is the paths of
some conversations.  It numbers their distinct digests with a minimal perfect hash:
levels of hash positions, of which each digest takes one that no other wants.  Every
slot keeps its digest, so that a look-up is verified.  Counts are scattered into flat
arrays by slot, and added to the parent's slot from the deepest turns up.  Each
node's own share is put in once, in the shard of its smallest member, so the shards'
sums add up to the whole.  Openings that only one conversation has need no shard: nothing
branches there.

Turns follow in the order of `order` (null first), ties in the order of their fields.
Null fields are empty texts.  Rows without a conversation id take no part.  A row
that is repeated is a turn again.  The turns of one conversation pass through one task, one
batch at a time.  An empty table gives no nodes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.session import cut_lineage

NODE = ["a", "b", "up_a", "up_b", "depth", "size"]
SHARD_ROWS = 1 << 19
LEAST_SHARDS = 32
# Members whose ids differ only below this are listed together before their digest is taken.
LISTED = 4096


def _paths(turns: DataFrame, conv: str, order: str, fields: Sequence[str], weigh: str) -> DataFrame:
    """(conv, a, b, up_a, up_b, depth, size, last) for every turn: its node, the node before, and the bytes of `weigh`."""
    filled = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f"f{i}") for i, f in enumerate(fields)]
    names = [f"f{i}" for i in range(len(fields))]
    weight = fields.index(weigh)
    ordered = (turns.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"), F.col(order).alias("at"), *filled)
               .repartition("conv").sortWithinPartitions("conv", F.col("at").asc_nulls_first(), *names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last turn of a batch waits for the next one, which shows whether its conversation goes on.
        current, digest, depth, waiting = None, b"", 0, None
        for batch in batches:
            made = [waiting] if waiting else []
            columns = [batch.column(c).cast(pa.binary()).to_pylist() for c in names]
            for c, *texts in zip(batch.column("conv").to_pylist(), *columns):
                if c != current:
                    current, digest, depth = c, bytes(16), 0
                state = blake2b(digest, digest_size=16)
                for t in texts:
                    state.update(struct.pack("<q", len(t)))
                    state.update(t)
                before, digest, depth = digest, state.digest(), depth + 1
                made.append((c, digest, before, depth, len(texts[weight])))
            if made:
                waiting = made.pop()
                yield table(made, [x[0] for x in made[1:]] + [waiting[0]])
        if waiting:
            yield table([waiting], [None])

    def table(rows: list[tuple], following: list) -> pa.RecordBatch:
        of = lambda i, kind: pa.array([r[i] for r in rows], kind)
        node, before = (np.frombuffer(b"".join(r[i] for r in rows), "<i8").reshape(-1, 2) for i in (1, 2))
        return pa.RecordBatch.from_pydict({
            "conv": of(0, pa.int64()), "a": pa.array(node[:, 0]), "b": pa.array(node[:, 1]), "up_a": pa.array(before[:, 0]), "up_b": pa.array(before[:, 1]),
            "depth": of(3, pa.int64()), "size": of(4, pa.int64()), "last": pa.array([r[0] != f for r, f in zip(rows, following)], pa.bool_())})

    return ordered.select("conv", *names).mapInArrow(run, "conv long, a long, b long, up_a long, up_b long, depth long, size long, last boolean")


class PerfectSlots:
    """Slots 0 to n - 1 for n distinct digests of two 64-bit halves, without gaps or shared slots."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        left, used = np.arange(len(a)), 0
        self.a, self.b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        while len(left):
            size = 2 * len(left) + 1
            at = self._place(a[left], b[left], len(self.levels), size)
            taken = np.bincount(at, minlength=size) == 1
            rank = np.cumsum(taken) - taken
            alone = taken[at]
            slots = used + rank[at[alone]]
            self.a[slots], self.b[slots] = a[left[alone]], b[left[alone]]
            self.levels.append((size, np.where(taken, used + rank, -1), used))
            used, left = used + int(alone.sum()), left[~alone]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (a.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xC2B2AE3D27D4EB4F) + b.view(np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x165667B19E3779F9)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 where it has none."""
        found = np.full(len(a), -1)
        for level, (size, slots, _) in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._place(a[open_], b[open_], level, size)]
            wrong = (found[open_] >= 0) & ((self.a[found[open_]] != a[open_]) | (self.b[found[open_]] != b[open_]))
            found[open_[wrong]] = -1
        return found


def subtree_sums(a: np.ndarray, b: np.ndarray, up_a: np.ndarray, up_b: np.ndarray, depth: np.ndarray, values: list[np.ndarray]) -> tuple[PerfectSlots, list[np.ndarray]]:
    """The slots of the nodes, and for each array of values its sums over every slot's subtree."""
    slots = PerfectSlots(a, b)
    at, up = slots.of(a, b), slots.of(up_a, up_b)
    parent, level = np.full(len(a), -1), np.zeros(len(a), np.int64)
    parent[at], level[at] = up, depth
    sums = [np.zeros(len(a), np.int64) for _ in values]
    for total, value in zip(sums, values):
        total[at] = value
    by_depth = np.argsort(-level, kind="stable")
    for part in np.split(by_depth, np.flatnonzero(np.diff(level[by_depth])) + 1):
        if len(part) and level[part[0]] > 0:
            for total in sums:
                np.add.at(total, parent[part], total[part])
    return slots, sums


def _sum_shard(table: pa.Table) -> pa.Table:
    column = lambda name: table.column(name).to_numpy()
    a, b, up_a, up_b = (np.ascontiguousarray(column(c)) for c in ("a", "b", "up_a", "up_b"))
    slots, (leaves, saved) = subtree_sums(a, b, up_a, up_b, column("depth"), [column("own_leaves"), column("own_saved")])
    return pa.table({"a": slots.a, "b": slots.b, "n_leaves": leaves, "saved": saved})


def _member_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the ascending decimal ids of the conversations that end at each node, comma-joined."""
    chunk = F.floor(F.col("conv") / F.lit(LISTED))
    listed = ends.groupBy("a", "b", chunk.alias("chunk")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) != current:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (a, b), sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        if current:
            yield rows([(*current, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends_sha256"])

    return (listed.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, *, conv: str = "conv_id", order: str = "turn",
                 fields: Sequence[str] = ("role", "text"), weigh: str = "text") -> DataFrame:
    """One row for each node of the trie, the textless root included.

    conv_id (smallest member), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (what
    storing each opening of the subtree once saves, in bytes of `weigh`) and ends_sha256
    (digest of the ids that end here).  `conversations` may list further ids, which
    have no turns and end at the root.
    """
    paths = cut_lineage(_paths(turns, conv, order, fields, weigh))
    ids = paths.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if conversations is not None:
        given = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")).distinct()
        ids = ids.unionByName(given.join(ids, "conv", "left_anti").withColumn("last", F.lit(True)))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.select("conv", zero.alias("a"), zero.alias("b"), none.alias("up_a"), none.alias("up_b"), zero.alias("depth"), zero.alias("size"), "last")
    paths = cut_lineage(paths.unionByName(roots))
    shards = max(LEAST_SHARDS, paths.count() // SHARD_ROWS)

    local = cut_lineage(paths.groupBy(F.pmod(F.hash("conv"), F.lit(shards)).alias("shard"), *NODE).agg(F.count("*").alias("n"), F.min("conv").alias("conv")))
    nodes = cut_lineage(local.groupBy(*NODE).agg(F.sum("n").alias("n_convs"), F.min("conv").alias("conv_id")))
    children = (nodes.where(F.col("up_a").isNotNull()).groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")))
    counted = cut_lineage(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children", "single"]))

    shared = counted.where("n_convs > 1").select("a", "b", "n_convs", "n_children", "single", "conv_id")
    here = F.col("conv") == F.col("conv_id")
    once = lambda value: F.when(here, value).otherwise(F.lit(0)).cast("long")
    own = local.join(shared, ["a", "b"]).select(
        "shard", "a", "b", F.coalesce("up_a", zero).alias("up_a"), F.coalesce("up_b", zero).alias("up_b"), "depth",
        once(F.when(F.col("n_children") == 0, 1).otherwise(F.col("single"))).alias("own_leaves"), once((F.col("n_convs") - 1) * F.col("size")).alias("own_saved"))
    sums = (own.groupBy("shard").applyInArrow(_sum_shard, "a long, b long, n_leaves long, saved long")
            .groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    parents = counted.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    ends = _member_digests(paths.where("last").select("a", "b", "conv"))
    or_else = lambda name, value: F.coalesce(F.col(name), value).alias(name)
    return (counted.join(sums, ["a", "b"], "left").join(ends, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", or_else("n_leaves", F.lit(1).cast("long")),
                    or_else("saved_tokens", zero), or_else("ends_sha256", F.lit(sha256(b"").hexdigest()))))
