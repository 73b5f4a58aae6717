"""Array helpers shared by the text and vector operators.

Text columns reach Python as Arrow batches.  `map_texts` cuts each batch into
chunks of bounded size and hands every chunk over as one flat byte array with
document offsets, so the operators work on whole arrays instead of rows.  A
chunk always holds whole documents; one longer than the bound is a chunk of
its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): the UTF-8 bytes of all texts on end; text i is bytes[offsets[i]:offsets[i + 1]].  Null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, text: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices of about `chunk_bytes` of text."""
    if batch.num_rows == 0:
        return
    ends = flat_texts(batch.column(text))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, work: Callable[[np.ndarray, np.ndarray], dict], schema: str, *,
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the `keep` columns, then what `work(bytes, offsets)` returns for each document.

    `schema` names the returned columns after the kept ones, as in DDL.
    """
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for k in keep for f in docs.schema if f.name == k]
    slots = [f"_keep{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                made = work(*flat_texts(part.column("_text")))
                columns = [part.column(s) for s in slots] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *made])

    picked = docs.select(*[docs[k].alias(s) for k, s in zip(keep, slots)], docs[text].alias("_text"))
    return picked.mapInArrow(run, ", ".join([*kept, schema]))


def text_function(work: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> Callable[[Column], Column]:
    """A column function over texts; `work(bytes, offsets)` returns one value of DDL type `kind` for each."""
    @F.arrow_udf(kind)
    def applied(texts: pa.Array) -> pa.Array:
        parts = [work(*flat_texts(part.column(0))) for part in chunks(pa.RecordBatch.from_arrays([texts], names=["t"]), "t")]
        return pa.concat_arrays(parts) if parts else work(*flat_texts(texts))

    return applied


def row_identity(key: str, text: str) -> list[Column]:
    """96 bits from a row's key and text: equal for rows that repeat, the same on every recomputation."""
    return [F.xxhash64(key, text).alias("_row"), F.hash(text, key).alias("_row2")]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of true values, cut where a text ends."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    changes = inside[1:] != inside[:-1]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= changes | cut[1:-1]
    ends[:-1] &= changes | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices starts[0], starts[0] + 1, ... (counts[0] of them), then those of starts[1], and so on."""
    if (counts == 1).all():
        return starts
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i; 0 where that is empty."""
    out = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64) if values.dtype.kind in "biu" else values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=out.dtype)
    return out


class HashTable:
    """Open-addressing map from uint64 keys to int64 values, looked up for whole arrays at once."""

    def __init__(self, expected: int):
        self.bits = max(8, int(2 * expected - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        self.size = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where it is absent."""
        slots = self._home(keys)
        found = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & (found >= 0))
        found[self.keys[slots] != keys] = -1
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.keys) - 1)
            values, same = self.values[slots], self.keys[slots] == keys[open_]
            found[open_[same]] = values[same]
            more = ~same & (values >= 0)
            open_, slots = open_[more], slots[more]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that are not in the table yet; values are 0 or more."""
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            raise ValueError("the hash table was made for fewer keys")
        slots = self._home(keys)
        left = np.arange(len(keys))
        while len(left):
            free = self.values[slots] < 0
            _, first = np.unique(slots[free], return_index=True)
            won = np.flatnonzero(free)[first]
            self.keys[slots[won]], self.values[slots[won]] = keys[left[won]], values[left[won]]
            more = np.ones(len(left), bool)
            more[won] = False
            left, slots = left[more], (slots[more] + 1) & (len(self.keys) - 1)
