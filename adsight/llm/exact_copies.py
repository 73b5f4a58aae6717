"""Exact duplicates by an exchange of compressed fingerprints.

Most texts occur once, so only the few that may have a copy should travel.

1. Every partition sorts the fingerprints of its texts, each once, and sends them
   to the owners of their value ranges as Golomb-coded gaps, with one parameter
   for a whole list (a power of two, which is Rice's form of the code).
2. An owner marks the fingerprints that came from several lists or several times
   from one, and answers each list with a bitmap.
3. The marked fingerprints set the bits of a table of fixed size.  Texts that hit
   it are shuffled, and grouped by their bytes.

Fingerprints only choose which texts are compared; a chance hit costs a
comparison and changes nothing.  A text that very many rows share is one
fingerprint for each list, and is counted in each task before the shuffle.

Texts are equal when they are after each run of ASCII white space has become one
space.  Null counts as empty.  A row that is repeated in full counts each time, and
one of its copies stays.  Rows without a key are counted, and stay only in a group
that has no key at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.bitmaps import bit_filter, collect_bitmap
from adsight.session import cut_lineage

PRINT_BITS = 48
# Fingerprints in one sorted list, and those that one owner sees (about), which bound the memory of a task.
LIST_PRINTS = 1 << 22
OWNED_PRINTS = 1 << 22
LEAST_OWNERS = 64
# The table of marked fingerprints has 16 bits for each document, and 32 MB at most.
MOST_TABLE_BITS = 28


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Sorted distinct values below 2 ** bits, as coded gaps."""
    low = max(0, bits - len(values).bit_length())
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = np.unpackbits(gaps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
    return np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(data: bytes, count: int, bits: int) -> np.ndarray:
    """The `count` values that `golomb_encode` coded."""
    low = max(0, bits - count.bit_length())
    size = -(-low * count // 8)
    coded = np.frombuffer(data, np.uint8)
    high = np.diff(np.flatnonzero(np.unpackbits(coded[:len(coded) - size])), prepend=-1) - 1
    rest = np.zeros((count, 64), np.uint8)
    rest[:, :low] = np.unpackbits(coded[len(coded) - size:], count=low * count).reshape(count, low)
    gaps = np.packbits(rest, axis=1, bitorder="little").view("<u8").ravel() + (high.astype(np.uint64) << np.uint64(low))
    return np.cumsum(gaps, dtype=np.uint64)


def _lists(prints: DataFrame, owner_bits: int) -> DataFrame:
    """(list, owner, n, coded, again): each task's sorted fingerprints, cut by owner; `again` marks those met twice."""
    span = PRINT_BITS - owner_bits

    def code(values: np.ndarray, name: int) -> pa.RecordBatch:
        distinct, counts = np.unique(values.astype(np.uint64), return_counts=True)
        owners = (distinct >> np.uint64(span)).astype(np.int64)
        found, starts = np.unique(owners, return_index=True)
        cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(distinct)])]
        return pa.RecordBatch.from_pydict({
            "list": pa.array(np.full(len(found), name)), "owner": pa.array(found),
            "n": pa.array(np.array([c.stop - c.start for c in cuts], np.int32)),
            "coded": pa.array([golomb_encode(distinct[c] & np.uint64((1 << span) - 1), span) for c in cuts], pa.binary()),
            "again": pa.array([np.packbits(counts[c] > 1).tobytes() for c in cuts], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, name = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column("print").to_numpy())
                size, name = size + batch.num_rows, name or batch.column("task")[0].as_py() << 32
            if size >= LIST_PRINTS:
                yield code(np.concatenate(held), name)
                held, size, name = [], 0, name + 1
        if size:
            yield code(np.concatenate(held), name)

    # Tasks are numbered from 1, so that a list's name is never 0.
    numbered = prints.select("print", (F.spark_partition_id() + 1).cast("long").alias("task"))
    return numbered.mapInArrow(run, "list long, owner long, n int, coded binary, again binary")


def shared_prints(prints: DataFrame, owner_bits: int) -> DataFrame:
    """(print): every fingerprint of the column `print` that occurs more than once, at least once itself."""
    span = PRINT_BITS - owner_bits
    lists = cut_lineage(_lists(prints, owner_bits))

    def answer(table: pa.Table) -> pa.Table:
        counts = table.column("n").to_pylist()
        values = np.concatenate([golomb_decode(c, n, span) for c, n in zip(table.column("coded").to_pylist(), counts)])
        order = np.argsort(values, kind="stable")
        same = values[order[1:]] == values[order[:-1]]
        marked = np.zeros(len(values), bool)
        marked[order[1:][same]] = marked[order[:-1][same]] = True
        ends = np.cumsum(counts)
        return pa.table({"list": table.column("list"), "owner": table.column("owner"),
                         "elsewhere": pa.array([np.packbits(marked[e - n:e]).tobytes() for n, e in zip(counts, ends)], pa.binary())})

    answers = lists.select("list", "owner", "n", "coded").groupBy("owner").applyInArrow(answer, "list long, owner long, elsewhere binary")

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, n, coded, again, elsewhere in zip(*(batch.column(c).to_pylist() for c in ("owner", "n", "coded", "again", "elsewhere"))):
                marks = np.unpackbits(np.frombuffer(again, np.uint8) | np.frombuffer(elsewhere, np.uint8), count=n).astype(bool)
                yield pa.RecordBatch.from_pydict({"print": pa.array((golomb_decode(coded, n, span)[marks] | np.uint64(owner << span)).view(np.int64))})

    return lists.join(answers, ["list", "owner"]).select("owner", "n", "coded", "again", "elsewhere").mapInArrow(open_, "print long")


def normalised(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_name(norm: Column) -> Column:
    return F.sha2(norm, 256)


def copy_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row: the group of texts equal to its own.

    keep_id is the smallest key of the group, and `kept` is true for the one row
    that stays.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("norm"))
    code = F.shiftrightunsigned(F.xxhash64("norm"), 64 - PRINT_BITS)
    rows = cut_lineage(texts.select("key", code.alias("print"), text_name(F.col("norm")).alias("name")))
    n = rows.count()
    owner_bits = max(LEAST_OWNERS, n // OWNED_PRINTS).bit_length() - 1
    table_bits = min(MOST_TABLE_BITS, n.bit_length() + 4)
    place = lambda prints: F.shiftright(prints, PRINT_BITS - table_bits)
    marked = shared_prints(rows.select("print"), owner_bits).select(place("print").alias("code")).distinct()
    hit = bit_filter(spark, collect_bitmap(marked, table_bits))

    suspects = texts.where(hit(place(code)))
    # Text by text: the bytes decide.
    by_bytes = suspects.groupBy("norm").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
    groups = cut_lineage(by_bytes.select(text_name(F.col("norm")).alias("name"), "keep_id", "group_size"))
    members, match = rows.select("key", "name", hit(place("print")).alias("hit")), ["name"]
    alone = members.where(~F.col("hit"))
    members = members.where("hit")
    if not groups.groupBy("name").count().where("count > 1").isEmpty():
        # Two texts with one digest: let the texts themselves find their groups.
        groups, match = by_bytes, ["norm"]
        members = suspects.select("key", "norm", text_name(F.col("norm")).alias("name"))
    # Full repeats of a row travel as one, and become rows again at the end.
    repeated = members.groupBy("key", *dict.fromkeys([*match, "name"])).agg(F.count("*").alias("copies")).join(groups, match)
    found = repeated.select("key", "keep_id", "group_size", "name", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("nth"))
    kept = F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return (alone.select("key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "name")
            .unionByName(found.select("key", "keep_id", "group_size", kept.alias("kept"), "name"))
            .select(F.col("key").alias(key), "keep_id", "group_size", "kept", F.col("name").alias("text_sha256")))
