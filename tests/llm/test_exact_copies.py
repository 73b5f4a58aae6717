"""Groups of equal texts against a plain dictionary of texts."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from adsight.llm import exact_copies
from adsight.llm.exact_copies import copy_groups, golomb_decode, golomb_encode

# Texts made up for the test.  The table's own columns have names that the operator uses too.
ROWS = [(5, "a  b", "x"), (3, "a\tb", "x"), (3, "a\tb", "x"), (None, "a b", "y"), (9, "a b ", "y"), (1, None, None), (2, "", None), (7, "é", "z"),
        (8, "e", "z"), (None, "lonely", "z"), (None, "pair", "z"), (None, "pair", "z"), (20, "long " * 200_000, "w"), (21, "long\r\n" * 200_000, "w"),
        *[(100 + i, "common", "c") for i in range(300)], *[(500 + i, f"only {i}", "u") for i in range(300)]]


def plain(rows):
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    out = []
    for text, keys in groups.items():
        keep, free = min((k for k in keys if k is not None), default=None), True
        for key in keys:
            out.append((key, keep, len(keys), free and key == keep, sha256(text.encode()).hexdigest()))
            free = free and key != keep
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, name string").withColumn("print", F.lit("p")).repartition(5)


def test_groups_equal_a_plain_search(spark):
    assert sorted(map(tuple, copy_groups(table(spark, ROWS)).collect()), key=str) == plain(ROWS)
    assert copy_groups(table(spark, ROWS[:0])).collect() == []


def test_texts_decide_when_digests_agree(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "text_name", lambda norm: F.substring(F.sha2(norm, 256), 1, 1))
    found = copy_groups(table(spark, ROWS)).drop("text_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == sorted((r[:4] for r in plain(ROWS)), key=str)


def test_several_lists_for_each_task(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "LIST_PRINTS", 7)
    prints = spark.createDataFrame([(i * 1_000_003 % (1 << 48),) for i in [*range(200), *range(40), 5]], "print long").repartition(3)
    found = exact_copies.shared_prints(prints, 3).distinct().collect()
    assert sorted(r.print for r in found) == sorted(i * 1_000_003 % (1 << 48) for i in range(40))


@pytest.mark.parametrize("values", [[0], [2 ** 42 - 1], [0, 1, 2, 3], [0, 2 ** 42 - 1], np.random.default_rng(1).integers(0, 2 ** 42, 5000)])
def test_golomb_round_trip(values):
    values = np.unique(np.array(values, np.uint64))
    coded = golomb_encode(values, 42)
    assert golomb_decode(coded, len(values), 42).tolist() == values.tolist()
    assert len(values) < 1000 or len(coded) * 8 < 33 * len(values)
