"""Phrases whose words belong together, by exact counts of two to four words.

A phrase can only be frequent if all its parts are.  The texts are read three times:

1. count short hashes of all phrases of up to three words;
2. count long hashes of those whose short ones reached the least count, as did those of all
   their parts, and of the longer phrases of which that holds.  With each goes a mark of one text
   that holds the phrase.  The more text, the more pairs are frequent, but most phrases of three
   words made of such pairs stay rare, so they are left out by their own short hashes;
3. spell out the phrases whose hash reached the least count, each only in texts with its mark.
   So a frequent phrase is not handed on once for each part of the corpus.

The marks also hold a few bits of another hash, which tell if different phrases share a
hash.  Such phrases are counted as text, in one more reading: a task puts those of a stretch
of text into a double-array trie.  All word starts of the stretch walk through it at
once, byte by byte, and what they reach at the end of a word is summed up in one array.

What tasks look up is kept as bit tables of fixed size, and the tries are bounded,
so the work grows in proportion to the texts, however many phrases are frequent.
Most hashes belong to rare phrases, so tasks hand them on packed (`packed_hashes`).

A to Z are lower-cased.  Texts are cut at . , ; : ! ? and line ends into pieces, and
pieces at spaces and tabs into words; phrases never cross pieces.  Null texts are
empty, and a null language is `und`.  Repeated rows count again.  Without frequent phrases
there are no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.arrays import chunks
from adsight.llm.bitmaps import collect_bitmap, is_set
from adsight.llm.bpe import piece_keys
from adsight.llm.packed_hashes import PACKED, pack, unpack
from adsight.session import cut_lineage, unbroadcast

LEAST = 30
MOST_WORDS = 4
# Bits of a phrase's hash, and how many of them, the highest, bit tables use.
HASH_BITS = 63
CODE_BITS = 27
# Phrases of so many words are counted first by their highest bits: more than a bit table has, so that rare ones seldom add up.
SHORT_WORDS = 3
SHORT_BITS = 31
# Leading bits of the short and the long hashes that are counted together in one group.
SHORT_PART_BITS = 11
PART_BITS = 12
# Bits of a mark that tell texts apart; those above them are of a second hash of the phrase.
TEXT_BITS = 16
# Bytes of candidates in one trie, and of text that is counted with it.
TRIE_BYTES = 1 << 22
STRETCH = 1 << 23
CHUNK = 1 << 21
# Hashes that a task holds before it hands their counts on.
HELD = 1 << 21
SPACE, END = 0x20, 0x0A
FIRST = PACKED + ", lang string, n long"
FIRST_NAMES = [column.split()[0] for column in FIRST.split(", ")]
NO_LANGUAGE = "und"

_FOLD = bytes.maketrans(bytes(range(0x41, 0x5B)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(0x61, 0x7B)) + b" " + b"\n" * 9)


class Words:
    """The words of some pieces in one byte array, each followed by a space or, at the end of its piece, by a line end.

    Stretches of pieces and words that are not cut yet are cut at line ends and spaces.
    """

    def __init__(self, lang: str, pieces: list[list[bytes]]):
        texts = [b" ".join(those) for those in pieces]
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        gap = np.concatenate([[True], (raw == SPACE) | (raw == END)])
        begins, stops = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(gap[1:] & ~gap[:-1])
        lines = np.append(0, np.cumsum(raw == END, dtype=np.int32))
        self.goes_on = lines[stops] == lines[np.append(begins[1:], len(raw))[:len(stops)]]
        self.ends = (np.cumsum(stops - begins + 1) - 1).astype(np.int32)
        self.starts = self.ends - (stops - begins).astype(np.int32)
        # For each word a number below 2 ** TEXT_BITS that depends on its text only.
        before = np.searchsorted(begins, np.cumsum([0] + [len(text) + 1 for text in texts]))
        self.origin = np.repeat(np.array([crc32(text) >> 32 - TEXT_BITS for text in texts], np.int32), np.diff(before))
        # Of every gap only the first byte stays, and none before the first word.
        self.text = raw[~(gap[1:] & gap[:-1])]
        self.text[self.ends] = np.where(self.goes_on, SPACE, END)
        self.seed = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))

    def codes(self) -> np.ndarray:
        return piece_keys(self.text, self.starts, self.ends - self.starts)

    def phrase_codes(self, keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """A hash of HASH_BITS bits for the n words from each word number of `at`."""
        mixed = np.full(len(at), self.seed + np.uint64(n))
        for i in range(n):
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + keys[at + i]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def marks(self, keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """For the n words from each word number of `at`: 15 bits of a second hash, then the number of their text."""
        mixed = np.full(len(at), np.uint64(n))
        for i in range(n):
            mixed = (mixed + keys[at + i]) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        return (mixed & np.uint64(0x7FFF)).astype(np.int32) << TEXT_BITS | self.origin[at]

    def short_phrases(self) -> dict[int, np.ndarray]:
        """For each number of words up to SHORT_WORDS, the first words of all phrases."""
        found = {1: np.arange(len(self.starts))}
        for n in range(2, SHORT_WORDS + 1):
            at = found[n - 1]
            found[n] = at[self.goes_on[at + n - 2]]
        return found

    def phrases(self, keys: np.ndarray, short: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each number of words: (first words, hashes) of the phrases that may be frequent, as may all their parts."""
        found, at = {}, np.arange(len(self.starts))
        for n in range(1, MOST_WORDS + 1):
            codes = self.phrase_codes(keys, at, n)
            if n <= SHORT_WORDS:
                near = is_set(short, _slots(codes))
                at, codes = at[near], codes[near]
            found[n] = at, codes
            part = np.zeros(len(self.starts) + 1, bool)
            part[at] = True
            at = at[part[at + 1] & self.goes_on[at]]
        return found


def _slots(codes: np.ndarray) -> np.ndarray:
    return codes >> HASH_BITS - CODE_BITS


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for part in chunks(batch, "text", CHUNK):
            texts: dict[str, list[list[bytes]]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(lang, []).append([text.translate(_FOLD)])
            for lang, those in texts.items():
                if len((made := Words(lang, those)).starts):
                    yield lang, made


def _first_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed counts of the short hashes of phrases, and rows (lang, n) with the number of words."""
    totals, codes, held = Counter(), [], 0
    for lang, made in _by_language(batches):
        totals[lang] += len(made.starts)
        keys = made.codes()
        for n, at in made.short_phrases().items():
            codes.append((made.phrase_codes(keys, at, n) >> HASH_BITS - SHORT_BITS).astype(np.int32))
            held += len(at)
        if held > 2 * HELD:
            yield _short_counts(codes)
            codes, held = [], 0
    if codes:
        yield _short_counts(codes)
    empty = [pa.nulls(len(totals), pa.binary())] * 4
    yield pa.RecordBatch.from_arrays([pa.array([-1] * len(totals), pa.int64()), *empty, pa.array(totals, pa.string()), pa.array(totals.values(), pa.int64())], names=FIRST_NAMES)


def _short_counts(codes: list[np.ndarray]) -> pa.RecordBatch:
    packed = pack(*np.unique(np.concatenate(codes), return_counts=True), None, SHORT_BITS, SHORT_PART_BITS)
    return pa.RecordBatch.from_arrays([*packed.columns, pa.nulls(len(packed), pa.string()), pa.nulls(len(packed), pa.int64())], names=FIRST_NAMES)


def _merged(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, counts, marks): each hash once, with the mark of one place; phrases that share a hash are counted apart."""
    codes, counts, marks = (np.concatenate(those) for those in zip(*held))
    order = np.argsort(codes)
    codes, counts, marks = codes[order], counts[order], marks[order]
    other = (codes[1:] != codes[:-1]) | (marks[1:] >> TEXT_BITS != marks[:-1] >> TEXT_BITS)
    first = np.flatnonzero(np.append(True, other)[:len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts, marks[first]


class Trie:
    """A double-array trie over bytes: the child of state s for byte c is base[s] + c, if check says that it is a child of s."""

    def __init__(self, entries: list[bytes]):
        """`entries` are sorted and distinct."""
        data = np.frombuffer(b"".join(entries), np.uint8)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        starts = np.cumsum(sizes) - sizes
        # Nodes level by level: the children of a node follow each other, because entries are sorted.
        node, parents, labels, count, depth = np.zeros(len(entries), np.int32), [np.zeros(0, np.int32)], [np.zeros(0, np.uint8)], 1, 0
        active = np.arange(len(entries))
        while len(active := active[sizes[active] > depth]):
            letter = data[starts[active] + depth]
            new = np.ones(len(active), bool)
            new[1:] = (node[active[1:]] != node[active[:-1]]) | (letter[1:] != letter[:-1])
            parents.append(node[active[new]])
            labels.append(letter[new])
            node[active] = count + np.cumsum(new) - 1
            count, depth = count + int(new.sum()), depth + 1
        parent, label = np.concatenate(parents), np.concatenate(labels)
        del parents, labels
        base, slot = self._pack(parent, label, count)
        self.base, self.check, self.entry = np.zeros(len(self.used), np.int32), np.full(len(self.used), -1, np.int32), np.full(len(self.used), -1, np.int32)
        del self.used
        self.base[slot], self.check[slot[1:]], self.entry[slot[node]] = base, slot[parent], np.arange(len(entries))

    def _pack(self, parent: np.ndarray, label: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(base, slot) of every node; slot 0 is the root's, others begin at 256."""
        size = count + count // 2 + 1024
        self.used = np.zeros(size + 512, bool)
        self.used[:256] = True
        degree = np.bincount(parent, minlength=count).astype(np.int32)
        first = np.cumsum(degree, dtype=np.int32) - degree
        base, rng = np.zeros(count, np.int32), np.random.default_rng(0)
        # Nodes with several children try places at random, those with most children first.
        left = np.flatnonzero(degree > 1)
        left = left[np.argsort(-degree[left], kind="stable")]
        while len(left):
            some = left[:max(1, size // (16 * degree[left[0]]))]
            tried = rng.integers(256, size, len(some))
            counts = degree[some]
            ends = np.cumsum(counts)
            children = np.arange(ends[-1]) - np.repeat(ends - counts - first[some], counts)
            slots = np.repeat(tried, counts) + label[children]
            free = np.zeros(len(slots), bool)
            free[np.unique(slots, return_index=True)[1]] = True
            fits = np.logical_and.reduceat(free & ~self.used[slots], ends - counts)
            base[some[fits]] = tried[fits]
            self.used[slots[np.repeat(fits, counts)]] = True
            left = np.concatenate([some[~fits], left[len(some):]])
        # A single child goes to any free slot.
        single = np.flatnonzero(degree == 1)
        free = np.flatnonzero(~self.used)
        if len(free) < len(single):
            self.used = np.concatenate([self.used, np.zeros(len(single), bool)])
            free = np.flatnonzero(~self.used)
        base[single] = free[:len(single)] - label[first[single]]
        # Any byte may be tried from any state.
        self.used = np.concatenate([self.used, np.zeros(256, bool)])
        return base, np.concatenate([np.zeros(1, np.int32), base[parent] + label])

    def walk(self, prefix: bytes) -> int:
        """The state after `prefix`, -1 if no entry starts with it."""
        state = 0
        for letter in prefix:
            after = int(self.base[state]) + letter
            if self.check[after] != state:
                return -1
            state = after
        return state

    def count(self, words: Words, state: int, counts: np.ndarray) -> None:
        """Add up where the entries below `state` occur in the text, as whole words."""
        at, states = words.starts, np.full(len(words.starts), state, np.int32)
        while len(at):
            after = self.base[states] + words.text[at]
            live = self.check[after] == states
            at, states = at[live] + 1, after[live]
            found = self.entry[states]
            ended = np.flatnonzero(found >= 0)
            letter = words.text[at[ended]]
            ended = ended[(letter == SPACE) | (letter == END)]
            counts += np.bincount(found[ended], minlength=len(counts))
            # A line end has no child, so walks end there.


def _stretch_counts(held: list[tuple[bytes, Words]], listed: dict[bytes, int]) -> pa.RecordBatch:
    """(lang, phrase, code, n): how often the listed phrases, each behind its language, occur in the texts held."""
    entries = sorted(listed)
    trie, counts = Trie(entries), np.zeros(len(entries), np.int64)
    for prefix, words in held:
        state = trie.walk(prefix)
        if state >= 0:
            trie.count(words, state, counts)
    del trie
    langs = pa.array([entry[:entry.rindex(b"\n")].decode() for entry in entries], pa.string())
    phrases = pa.array([entry[entry.rindex(b"\n") + 1:] for entry in entries], pa.binary())
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array([listed[entry] for entry in entries], pa.int64()), pa.array(counts)], names=["lang", "phrase", "code", "n"])


def _counts_as_text(texts: DataFrame, short: Broadcast, shared: DataFrame, kept: int, trie_bytes: int) -> DataFrame:
    """(lang, phrase, n): counts of the phrases whose hash is one of `shared`."""
    slots = texts.sparkSession.sparkContext.broadcast(collect_bitmap(shared.select(F.shiftright("code", HASH_BITS - CODE_BITS).alias("code")), CODE_BITS))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, listed, size, length = [], {}, 0, 0
        for lang, made in _by_language(batches):
            prefix, raw = lang.encode() + b"\n", made.text.tobytes()
            for n, (at, codes) in made.phrases(made.codes(), short.value).items():
                near = is_set(slots.value, _slots(codes & kept))
                at, codes = at[near], codes[near] & kept
                new = {prefix + raw[a:b]: code for a, b, code in zip(made.starts[at].tolist(), made.ends[at + n - 1].tolist(), codes.tolist())}
                size += sum(len(entry) for entry in new if entry not in listed)
                listed |= new
            held.append((prefix, made))
            length += len(raw)
            if size > trie_bytes or length > STRETCH:
                yield _stretch_counts(held, listed)
                held, listed, size, length = [], {}, 0, 0
        yield _stretch_counts(held, listed)

    # Tables of bits let some other phrases through, which are counted already.
    return (texts.mapInArrow(candidates, "lang string, phrase binary, code long, n long").join(unbroadcast(shared), "code", "left_semi")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST, trie_bytes: int = TRIE_BYTES,
                  hash_bits: int = HASH_BITS) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, words, f), (lang, n)): all phrases of 1 to 4 words that occur `least` times or more, and each language's words.

    With fewer `hash_bits` more phrases share a hash and are counted as text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def frequent(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return pa.table({"lang": table.column("lang")[:1], "n": [sum(table.column("n").to_pylist())], "code": pa.nulls(1, pa.int64())})
        codes, counts, _ = unpack(table, SHORT_BITS, SHORT_PART_BITS)
        lowest = codes.min()
        codes = np.flatnonzero(np.bincount(codes - lowest, counts) >= least) + lowest
        return pa.table({"lang": pa.nulls(len(codes), pa.string()), "n": pa.nulls(len(codes), pa.int64()), "code": pa.array(codes)})

    first = cut_lineage(texts.mapInArrow(_first_counts, FIRST).groupBy("part", "lang").applyInArrow(frequent, "lang string, n long, code long"))
    short = spark.sparkContext.broadcast(collect_bitmap(first.where("code is not null").select(F.shiftright("code", SHORT_BITS - CODE_BITS).alias("code")), CODE_BITS))
    kept = -1 << HASH_BITS - hash_bits

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, made in _by_language(batches):
            keys = made.codes()
            # Common phrases repeat within a few texts, and short arrays sort faster than long ones.
            held.append(_merged([(codes & kept, np.ones(len(at), np.int32), made.marks(keys, at, n)) for n, (at, codes) in made.phrases(keys, short.value).items()]))
            if sum(len(codes) for codes, _, _ in held) > HELD:
                held = [_merged(held)]
                if len(held[0][0]) > HELD // 2:
                    yield pack(*held.pop(), HASH_BITS, PART_BITS)
        if held:
            yield pack(*_merged(held), HASH_BITS, PART_BITS)

    def summed(table: pa.Table) -> pa.Table:
        codes, counts, marks = unpack(table, HASH_BITS, PART_BITS)
        order = np.argsort(codes)
        codes, counts, marks = codes[order], counts[order], marks[order]
        start = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        n = np.add.reduceat(counts, start)
        enough = n >= least
        return pa.table({"code": codes[start][enough], "n": n[enough], "mark": np.minimum.reduceat(marks, start)[enough], "last": np.maximum.reduceat(marks, start)[enough]})

    hashed = unbroadcast(cut_lineage(texts.mapInArrow(hashes, PACKED).groupBy("part").applyInArrow(summed, "code long, n long, mark int, last int")))
    slot = F.shiftright("code", HASH_BITS - CODE_BITS)
    one_phrase = F.shiftright("mark", TEXT_BITS) == F.shiftright("last", TEXT_BITS)
    # A phrase's place in the table depends on the text that spells it out.
    place = slot.bitwiseXOR(F.shiftleft(F.col("mark").bitwiseAND(F.lit((1 << TEXT_BITS) - 1)), CODE_BITS - TEXT_BITS))
    places = spark.sparkContext.broadcast(collect_bitmap(hashed.where(one_phrase).select(place.alias("code")), CODE_BITS))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, made in _by_language(batches):
            raw, names = made.text.tobytes(), {}
            for n, (at, codes) in made.phrases(made.codes(), short.value).items():
                here = is_set(places.value, _slots(codes & kept) ^ made.origin[at].astype(np.int64) << CODE_BITS - TEXT_BITS)
                at, codes = at[here], codes[here] & kept
                names |= {raw[a:b]: code for a, b, code in zip(made.starts[at].tolist(), made.ends[at + n - 1].tolist(), codes.tolist())}
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()), pa.array(names.values(), pa.int64())], names=["lang", "phrase", "code"])

    counted = (texts.mapInArrow(spelled, "lang string, phrase binary, code long").distinct()
               .join(hashed.where(one_phrase).select("code", "n"), "code").select("lang", "phrase", "n"))
    shared = hashed.where(~one_phrase).select("code")
    if not shared.isEmpty():
        counted = counted.unionByName(_counts_as_text(texts, short, shared, kept, trie_bytes))
    phrase = F.col("phrase").cast("string")
    frequent_phrases = counted.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), F.split(phrase, " ").alias("words"), F.col("n").alias("f"))
    return frequent_phrases, first.where("code is null").select("lang", "n")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = 2000, within: int = 80,
                 trie_bytes: int = TRIE_BYTES, hash_bits: int = HASH_BITS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases.

    `a` is the phrase's count, l and r those of its two parts at the cut with the lowest
    score, 2,000,000 a / (l + r) rounded down.  A phrase inside a longer one that has
    `within` percent of its count or more is left out.
    """
    counts, totals = phrase_counts(docs, text=text, lang=lang, least=least, trie_bytes=trie_bytes, hash_bits=hash_bits)
    counts = cut_lineage(counts)
    phrases = counts.where(F.size("words") > 1)
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (phrases.select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "f", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    # Decimals of 38 digits: the product may pass 64 bits.
    score = F.expr("cast((cast(f as decimal(20,0)) * 2000000) div (l + r) as long)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "f", "l", "r")).alias("best")))
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inside = (phrases.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("f").alias("outer"))
              .groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    hidden = F.coalesce(F.col("outer").cast("decimal(20,0)") * 100 >= F.col("best.f").cast("decimal(20,0)") * within, F.lit(False))
    left = scored.join(inside, ["lang", "phrase"], "left").where(~hidden)
    order = [F.col("best.score").desc(), F.col("best.f").desc(), F.col("phrase")]
    # First within parts of a language, so that no task ranks all its phrases.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    few = left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("best.f").alias("a"), "best.l", "best.r", "n", "best.score")
