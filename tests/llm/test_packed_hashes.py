"""Packed hashes come back with their counts and marks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adsight.llm.packed_hashes import pack, unpack


def test_packed_hashes_come_back():
    rng = np.random.default_rng(2)
    for bits, part_bits in ((30, 6), (63, 8), (16, 8)):
        codes = np.unique(np.append(rng.integers(0, 1 << bits, 5000), [0, (1 << bits) - 1]))
        counts = rng.choice([1, 2, 255, 256, 70_000], len(codes))
        marks = rng.integers(0, 1 << 31, len(codes)).astype(np.int32)
        for given in (marks, None):
            packed, found = pa.Table.from_batches([pack(codes, counts, given, bits, part_bits)] * 2), Counter()
            for part in set(packed.column("part").to_pylist()):
                some, n, mark = unpack(packed.filter(pc.equal(packed.column("part"), part)), bits, part_bits)
                assert (some >> bits - part_bits == part).all() and len(mark) == (0 if given is None else len(some))
                for key, count in zip(zip(some.tolist(), mark.tolist()) if len(mark) else some.tolist(), n.tolist()):
                    found[key] += count
            keys = codes.tolist() if given is None else zip(codes.tolist(), marks.tolist())
            assert found == dict(zip(keys, (2 * counts).tolist()))


def test_no_hashes():
    assert pack(np.zeros(0, np.int64), np.zeros(0, np.int64), None, 30, 10).num_rows == 0
