"""Removing passages that occur more than once, by a depth-limited radix sort of suffixes.

Only the first `length` bytes of each suffix matter here: suffixes that agree
in them are exactly the repeated windows.  The passes go from the most
significant digit down, and only groups with more than one member go on.

Sorting every suffix would move each byte of the corpus many times, so the
digits are chosen such that whole runs of suffixes share one.  The first digit
of a window is its anchor, the 72 bytes within it whose hash is lowest.  Equal
windows have equal anchors, and neighbouring windows mostly have the same one,
so a run of them is one row.  A group of runs that are equal as a whole is
settled, and so are equal runs within a group.  The windows of runs that differ
are ordered by their bytes, eight to a digit.  One task does so for an anchor;
if the group is wide, many tasks share its windows by hash.

Windows never cross texts.  Hashes of 64 bits stand for anchors, and together
with those for whole runs.  Null texts count like empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.arrays import chunks, flat_texts, ragged, row_identity
from adsight.session import scratch_path

LENGTH = 200
ANCHOR_BYTES = 72
# Groups with more runs than this are spread over tasks window by window.
WIDE_GROUP = 20_000


class RollingHash:
    """Hashes of any stretches of a text, from running sums of byte codes times powers of a base."""

    def __init__(self, text: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        codes = rng.integers(0, 2 ** 64, 256, np.uint64)
        base = int(rng.integers(0, 2 ** 62)) * 4 + 3
        powers = np.cumprod(np.full(len(text) + 1, base, np.uint64))
        self.back = np.cumprod(np.full(len(text) + 1, pow(base, -1, 2 ** 64), np.uint64))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        return mixed


def anchored_runs(text: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, anchor hash, run hash) of every run of windows that share an anchor."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = RollingHash(text, 1)
    grams = hashes.of(slice(0, len(text) - anchor + 1), slice(anchor, None))
    # The lowest hash of each window, the leftmost of equal ones: the position fills the lower half.
    lowest = grams & np.uint64(0xFFFFFFFF << 32) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - anchor + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    outside = np.zeros(len(text) + 1, np.int32)
    np.add.at(outside, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(outside, offsets[1:], -1)
    inside = np.cumsum(outside)[:len(at)] == 0
    change = np.ones(len(at), bool)
    change[1:] = at[1:] != at[:-1]
    starts = np.flatnonzero(inside & (change | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & np.concatenate([change[1:] | ~inside[1:], [True]])) + 1
    whole = RollingHash(text, 2).of(starts, ends + length - 1)
    place = (at[starts] - starts).astype(np.uint64) << np.uint64(32) | (ends - starts).astype(np.uint64)
    return starts, ends - starts, grams[at[starts]], whole ^ place * np.uint64(0xC2B2AE3D27D4EB4F)


def repeated_spans(docs: DataFrame, *, length: int = LENGTH, anchor: int = ANCHOR_BYTES, wide: int = WIDE_GROUP, text: str = "text") -> DataFrame:
    """(_row, spans array<struct<start, stop>>): windows of `docs` that start elsewhere too, joined where they follow each other.

    `docs` has a column `_row` that identifies a text; spans are in bytes and
    may overlap.  Texts without repeats have no row.
    """
    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat_texts(part.column("text"))
                starts, counts, grams, whole = anchored_runs(data, offsets, length, anchor)
                document = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(document)), pa.array((starts - offsets[document]).astype(np.int32)),
                                                  pa.array(counts.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(whole.view(np.int64))],
                                                 names=["_row", "first", "n", "anchor", "run"])

    texts = docs.select("_row", F.col(text).alias("text"))
    found = texts.mapInArrow(list_runs, "_row long, first int, n int, anchor long, run long")
    # Stored first: Spark can then split the join where very many runs share an anchor.
    groups = _stored(found.groupBy("anchor").agg(F.count("*").alias("members"), F.min("run").alias("least"), F.max("run").alias("most"))
              .where("members > 1").select("anchor", (F.col("least") == F.col("most")).alias("settled"), (F.col("members") > wide).alias("wide")))
    shared = _stored(found.join(groups, "anchor"))
    mixed = shared.where(~F.col("settled")).select("_row", "first", "n", "anchor", "run", "wide")
    # Equal runs within a mixed group are settled too, but for one that stands for them below.
    kinds = _stored(mixed.groupBy("anchor", "run").agg(F.count("*").alias("members"), F.min(F.struct("_row", "first", "n", "wide")).alias("one")))
    twice = kinds.where("members > 1").select("anchor", "run")
    open_ = kinds.select("one.*", "anchor", (F.col("members") > 1).alias("known"))
    contexts = _with_bytes(docs, open_, length, text)
    near = contexts.where(~F.col("wide")).repartition("anchor").sortWithinPartitions("anchor")
    windows = contexts.where("wide").mapInArrow(lambda batches: _windows(batches, length), "_row long, first int, known boolean, window long")
    # A key of another form than the grouping's is shuffled anew, so that Spark can split the join here too.
    again = windows.groupBy("window").agg(F.count("*").alias("members")).where("members > 1").select(F.struct("window").alias("key"))

    span = lambda n: F.struct(F.col("first").alias("start"), (F.col("first") + n + (length - 1)).alias("stop")).alias("span")
    spans = (shared.where("settled").select("_row", span(F.col("n")))
             .unionByName(mixed.join(twice, ["anchor", "run"]).select("_row", span(F.col("n"))))
             .unionByName(near.mapInArrow(lambda batches: _repeated_windows(batches, length), "_row long, first int, n int").select("_row", span(F.col("n"))))
             .unionByName(windows.where(~F.col("known")).withColumn("key", F.struct("window")).join(again, "key").select("_row", span(F.lit(1)))))
    return spans.groupBy("_row").agg(F.collect_set("span").alias("spans"))


def _stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared scratch folder and read again; packed more tightly than a checkpoint."""
    path = scratch_path(table.sparkSession, "repeats")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _with_bytes(docs: DataFrame, runs: DataFrame, length: int, text: str) -> DataFrame:
    """(_row, first, n, anchor, wide, known, data): the runs with the bytes that their windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                data, offsets = flat_texts(part.column(text))
                lists = part.column("runs")
                members = lists.flatten()
                document = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                starts = members.field("first").to_numpy() + offsets[document]
                sizes = members.field("n").to_numpy().astype(np.int64) + length - 1
                ends = np.concatenate([[0], np.cumsum(sizes)])
                pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[ragged(starts, sizes)])])
                yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(document)), *(members.field(c) for c in ("first", "n", "anchor", "wide", "known")), pieces],
                                                 names=["_row", "first", "n", "anchor", "wide", "known", "data"])

    listed = runs.groupBy("_row").agg(F.collect_list(F.struct("first", "n", "anchor", "wide", "known")).alias("runs"))
    # All columns go along, so that Spark moves the texts once for this join and the caller's.
    return (docs.join(listed, "_row")
            .mapInArrow(cut, "_row long, first int, n int, anchor long, wide boolean, known boolean, data binary"))


def _window_places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, row, place within its run) of every window of the runs."""
    data, offsets = flat_texts(batch.column("data"))
    counts = batch.column("n").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = ragged(offsets[:-1], counts)
    return data, starts, row, starts - offsets[row]


def equal_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows of `length` bytes, 8 at least, equal another one.

    A radix sort from the most significant digit, eight bytes, down.  After each
    pass only groups with more than one member go on, and a pass sorts only
    the groups whose members differ in its digit.
    """
    digits = np.zeros(max(0, len(data) - 7), np.uint64)
    for i in range(8):
        digits = digits << np.uint64(8) | data[i:i + len(digits)]
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = digits[starts[left] + depth]
        differ = np.zeros(group[-1] + 1 if len(group) else 0, bool)
        differ[group[1:][(digit[1:] != digit[:-1]) & (group[1:] == group[:-1])]] = True
        open_ = np.flatnonzero(differ[group])
        order = open_[np.lexsort((digit[open_], group[open_]))]
        left[open_], digit[open_] = left[order], digit[order]
        first = np.ones(len(left), bool)
        first[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        alone = first & np.append(first[1:], True)
        left, group = left[~alone], np.cumsum(first[~alone]) - 1
    again = np.zeros(len(starts), bool)
    again[left] = True
    return again


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for every window."""
    for batch in batches:
        data, starts, row, place = _window_places(batch)
        hashes = RollingHash(data, 3).of(starts, starts + length)
        take = pa.array(row)
        yield pa.RecordBatch.from_arrays([batch.column("_row").take(take), pa.array((batch.column("first").to_numpy()[row] + place).astype(np.int32)),
                                          batch.column("known").take(take), pa.array(hashes.view(np.int64))], names=["_row", "first", "known", "window"])


def _repeated_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of runs that come sorted by anchor, as (_row, first, n) for those that follow each other."""
    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, windows, row, place = _window_places(batch)
        again = equal_windows(data, windows, length)
        again &= ~batch.column("known").to_numpy(zero_copy_only=False)[row]
        at = np.flatnonzero(again)
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)])) if len(at) else at
        first, counts = at[starts], np.diff(np.append(starts, len(at)))
        return pa.RecordBatch.from_arrays([batch.column("_row").take(pa.array(row[first])), pa.array((batch.column("first").to_numpy()[row[first]] + place[first]).astype(np.int32)),
                                           pa.array(counts.astype(np.int32))], names=["_row", "first", "n"])

    left = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if left is None else pa.concat_batches([left, batch])
        # The last anchor's runs may go on in the next batch.
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        left = batch.slice(cut)
        if cut:
            yield settle(batch.slice(0, cut))
    if left is not None:
        yield settle(left)


def cut_repeats(docs: DataFrame, *, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, removed array<struct<start, stop>>, kept binary): every text without its repeated windows.

    A byte goes if a window of `length` bytes that covers it also starts
    anywhere else, in the same text or another; all copies go.  What is
    repeated is judged on the texts as given.  Rows with equal key and text
    repeat each other.
    """
    named = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"), row_identity(key, text)[0])
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat_texts(part.column("text"))
                spans = part.column("spans")
                spans = spans.fill_null([]) if spans.null_count else spans
                document = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
                members = spans.flatten()
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, members.field("start").to_numpy() + offsets[document], 1)
                np.add.at(depth, members.field("stop").to_numpy() + offsets[document], -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed, kept = [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = gone[a:b]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).view(np.int8))).reshape(-1, 2)
                    removed.append([{"start": x, "stop": y} for x, y in edges.tolist()])
                    kept.append(data[a:b][~own].tobytes())
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                                                 names=[key, "n_bytes", "removed", "kept"])

    spans = repeated_spans(named, length=length)
    return (named.join(spans, "_row", "left")
            .mapInArrow(cut, f"`{key}` {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"))
