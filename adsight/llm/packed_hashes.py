"""Counts of very many hashes in few bytes, for shuffles.

A task's hashes are dealt to parts by their leading bits, and each part is one row.
In a row the hashes are in order, so bits that neighbours share are not repeated: it holds
how many hashes begin alike, and the last whole bytes of each.  Rows of a part from all
tasks come together in one group, whose size shrinks with the number of parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from adsight.llm.arrays import flat_texts

PACKED = "part long, alike binary, low binary, counts binary, marks binary"


def pack(codes: np.ndarray, counts: np.ndarray, marks: np.ndarray | None, bits: int, part_bits: int) -> pa.RecordBatch:
    """Rows of PACKED for sorted hashes of `bits` bits, each with a count and, if given, a mark of 32 bits."""
    # A count takes one byte, so a larger one is several entries.
    times = (counts + 254) // 255
    left = counts - 255 * (times - 1)
    if len(times) and times.max() > 1:
        ends = np.cumsum(times)
        codes, marks = np.repeat(codes, times), None if marks is None else np.repeat(marks, times)
        counts = np.full(ends[-1], 255)
        counts[ends - 1] = left
    size, more = divmod(bits - part_bits, 8)
    alike = np.bincount(codes >> 8 * size, minlength=1 << part_bits + more).astype("<i4").reshape(-1, 1 << more)
    held = alike.sum(1)
    parts = np.flatnonzero(held)
    each = np.full(len(parts), 1)
    low = np.ascontiguousarray(codes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size])
    return pa.RecordBatch.from_arrays(
        [pa.array(parts), _binary(alike[parts], each * alike[0].nbytes), _binary(low, held[parts] * size), _binary(counts.astype(np.uint8), held[parts]),
         pa.nulls(len(parts), pa.binary()) if marks is None else _binary(marks.astype("<i4"), held[parts] * 4)],
        names=["part", "alike", "low", "counts", "marks"])


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def unpack(table: pa.Table, bits: int, part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, counts, marks) of the rows of one part; hashes may repeat, and there may be no marks."""
    alike, low, counts, marks = (np.concatenate([flat_texts(chunk)[0] for chunk in table.column(name).chunks]) for name in ("alike", "low", "counts", "marks"))
    size, more = divmod(bits - part_bits, 8)
    high = np.repeat(np.tile(np.arange(1 << more), table.num_rows), alike.view("<i4")) + (table.column("part")[0].as_py() << more)
    codes = np.zeros((len(counts), 8), np.uint8)
    codes[:, :size] = low.reshape(-1, size)
    return codes.view("<i8")[:, 0] | high << 8 * size, counts.astype(np.int64), marks.view("<i4")
