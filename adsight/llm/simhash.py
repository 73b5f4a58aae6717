"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

A fingerprint has one bit for each of 64 votes over the hashes of a text's
word shingles, so texts that share most shingles differ in few bits.

Two fingerprints within `max_bits` of each other have a segment in which they
differ by at most max_bits / segments bits.  Each fingerprint is therefore
filed, for every segment, under all values within half of that radius of its
own; two that are close enough in a segment meet under at least one value.
Where they meet, the complete distance decides.  Equal fingerprints are one
node from the start, however many texts have them, and dense groups are linked
through single members, so that links grow with the number of fingerprints.

Lower-casing covers A to Z; words are separated by ASCII white space.  A text
with fewer words than a shingle has one shingle of all its words; a null text
or one without words has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.arrays import map_texts, row_identity, sums
from adsight.operators.components import connected_components
from adsight.session import cut_lineage, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def fingerprints_of(text: np.ndarray, offsets: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as uint64."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    raw = text.tobytes().lower()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        words = raw[a:b].split()
        n = max(1, len(words) - shingle_words + 1) if words else 0
        if n:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:n - 1]]).tolist()
            stops = (ends[-n:] - 1).tolist()
            hashes.append(np.fromiter([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)], np.uint64, n))
        counts.append(n)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return _majority(hashes, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))


def _majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits set in over half of them.

    Eight one-byte counters share a 64-bit word, so groups are counted in
    blocks of at most 255 hashes, which cannot overflow a counter.
    """
    counts = np.diff(offsets)
    blocks = -(-counts // 255)
    block_ends = np.concatenate([[0], np.cumsum(blocks)])
    within = np.arange(block_ends[-1]) - np.repeat(block_ends[:-1], blocks)
    starts = np.repeat(offsets[:-1], blocks) + 255 * within
    out = np.zeros(len(counts), np.uint64)
    if not len(starts):
        return out
    for low in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(low)) & np.uint64(0x0101010101010101), starts)
        for byte in range(8):
            votes = sums((lanes >> np.uint64(8 * byte)) & np.uint64(255), block_ends).astype(np.int64)
            out |= (2 * votes > counts).astype(np.uint64) << np.uint64(8 * byte + low)
    return out


def _segment(fingerprint: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _ball(value: Column, radius: int) -> Column:
    """All segment values within `radius` bits."""
    flips, layer = [0], [(0, -1)]
    for _ in range(radius):
        layer = [(mask | 1 << bit, bit) for mask, last in layer for bit in range(last + 1, SEGMENT_BITS)]
        flips += [mask for mask, _ in layer]
    return F.transform(F.array(*[F.lit(mask).cast("long") for mask in flips]), lambda mask: value.bitwiseXOR(mask))


def meeting_places(nodes: DataFrame) -> DataFrame:
    """(bucket, fingerprint): each distinct fingerprint under all segment values within one bit of its own, where others are too."""
    table = nodes.select("fingerprint", F.explode(F.concat(*[
        _ball(_segment(F.col("fingerprint"), s) + (s << SEGMENT_BITS), 1) for s in range(SEGMENTS)])).alias("bucket"))
    crowded = stored(table.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket"))
    # Spark's size estimate leaves out the explode, hence the hint against a broadcast.
    return stored(table.join(crowded.hint("merge"), "bucket"))


def _close(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def star_links(places: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links of each bucket's members to one of them, chosen by hash; at most one for each row of `places`."""
    chosen = stored(places.groupBy("bucket").agg(F.min_by("fingerprint", F.xxhash64("fingerprint", "bucket")).alias("b")))
    return (places.withColumnRenamed("fingerprint", "a").join(chosen, "bucket")
            .where((F.col("a") != F.col("b")) & _close("a", "b", max_bits)).select("a", "b").distinct())


def near_groups(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component): groups of distinct fingerprints by chains of links of at most `max_bits` bits.

    With at most five bits and two segments, some segment differs in two bits
    at most; filing both sides under all values within one bit makes them meet
    there.  Links to one member of each bucket come first.  They join dense
    groups without listing their pairs.  Then only members outside a bucket's
    largest group are compared with its other members, and whole groups linked.
    """
    if not 0 <= max_bits <= 2 * SEGMENTS + 1:
        raise ValueError("max_bits must be 0 to 5")
    places = meeting_places(nodes)
    first = stored(connected_components(nodes, star_links(places, max_bits), id_col="fingerprint", src="a", dst="b")
                   .select(F.col("id").alias("fingerprint"), F.col("component").alias("part")))
    parted = stored(places.join(first, "fingerprint"))
    mixed = stored(parted.groupBy("bucket", "part").agg(F.count("*").alias("members"))
                   .groupBy("bucket").agg(F.count("*").alias("parts"), F.max_by("part", "members").alias("main")).where("parts > 1").select("bucket", "main"))
    open_ = stored(parted.join(mixed, "bucket"))
    few = open_.where("part != main").select("bucket", F.col("fingerprint").alias("a"), F.col("part").alias("part_a"))
    every = open_.select("bucket", F.col("fingerprint").alias("b"), F.col("part").alias("part_b"))
    across = few.join(every, "bucket").where((F.col("part_a") != F.col("part_b")) & _close("a", "b", max_bits)).select("part_a", "part_b").distinct()
    whole = connected_components(first.select("part").distinct(), across, id_col="part", src="part_a", dst="part_b")
    return first.join(whole.withColumnRenamed("id", "part"), "part").select("fingerprint", "component")


def _grouped(docs: DataFrame, keep: list[str], least, shingle_words: int, max_bits: int, text: str) -> DataFrame:
    """The `keep` columns, fingerprint and `least`, the given minimum over each near-duplicate group."""
    prints = cut_lineage(map_texts(
        docs, lambda data, offsets: {"fingerprint": fingerprints_of(data, offsets, shingle_words).view(np.int64)},
        "fingerprint long", keep=keep, text=text))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min(least).alias("least")))
    groups = stored(near_groups(nodes, max_bits))
    labelled = nodes.join(groups, "fingerprint")
    # Stored first: Spark can then split the join where very many fingerprints are one group.
    best = cut_lineage(labelled.groupBy("component").agg(F.min("least").alias("least")))
    of_print = groups.join(best, "component").select("fingerprint", "least")
    return prints.join(of_print, "fingerprint").select(*keep, "fingerprint", "least")


def simhash_groups(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint long, component_id): near-duplicate groups by links of at most `max_bits` bits.

    component_id is the smallest key that a chain of links reaches, the own key
    included.  Rows without a key group by fingerprint like others, and have no
    part in the choice of the smallest key.
    """
    return (_grouped(docs, [key], F.col(key), shingle_words, max_bits, text)
            .select(key, "fingerprint", F.col("least").alias("component_id")))


def keep_one_of_each(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, all columns: the one with the smallest key, keyless rows last."""
    named = docs.select("*", *row_identity(key, text))
    least = F.struct(F.col(key).isNull(), F.col(key), F.col("_row"), F.col("_row2"))
    kept = (_grouped(named, [key, "_row", "_row2"], least, shingle_words, max_bits, text)
            .select("least._row", "least._row2").distinct())
    return named.join(kept, ["_row", "_row2"], "left_semi").dropDuplicates(["_row", "_row2"]).select(*docs.columns)
