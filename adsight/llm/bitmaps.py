"""Bit tables of fixed size that tasks consult to pass over most rows.

A table has one bit for each value of a short code, so it takes the same memory
however many rows set its bits.  With more rows it lets more others through; it
never turns one away that set its bit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Codes that are packed together in one task.
PART_BITS = 16


def collect_bitmap(codes: DataFrame, bits: int) -> np.ndarray:
    """The packed bit table of distinct non-negative codes below 2 ** bits, in the only column of `codes`."""
    name = codes.columns[0]

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("code").to_numpy()
        bit = np.zeros(1 << min(bits, PART_BITS), np.uint8)
        bit[values & (len(bit) - 1)] = 1
        return pa.table({"part": pa.array([int(values[0]) >> PART_BITS], pa.int64()), "packed": pa.array([np.packbits(bit, bitorder="little").tobytes()], pa.binary())})

    parts = (codes.select(F.col(name).cast("long").alias("code")).groupBy(F.shiftright("code", PART_BITS))
             .applyInArrow(pack, "part long, packed binary"))
    out = np.zeros(max(1, 1 << bits >> 3), np.uint8)
    for row in parts.toLocalIterator():
        at = row["part"] << PART_BITS >> 3
        out[at:at + len(row["packed"])] = np.frombuffer(row["packed"], np.uint8)
    return out


def is_set(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each code is set."""
    codes = codes.astype(np.int64)
    return (bitmap[codes >> 3] >> (codes & 7).astype(np.uint8) & 1).astype(bool)


def bit_filter(spark: SparkSession, bitmap: np.ndarray) -> Callable[[Column], Column]:
    """A column function that looks codes up in the table, which is sent to all tasks."""
    shared = spark.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def found(values: pa.Array) -> pa.Array:
        return pa.array(is_set(shared.value, values.to_numpy(zero_copy_only=False)))

    return found
