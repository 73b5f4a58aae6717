"""Byte-level BPE encoding and decoding of whole documents with a public rank file.

A text is cut into pieces (contractions, words, numbers, other characters,
white space), and each piece is merged on its own.  Pieces repeat all the
time, so a Python worker keeps the ids of those it has met in a hash table
and merges new ones only.  New pieces of like length form one padded matrix of
ids; in every round each row merges its leftmost pair of lowest rank, pairs
are looked up in a hash table, and the rows are compacted.  A piece that is a
vocabulary entry as a whole is that entry, without merging.  A very long piece, such as
a run of letters without a space, would take as many rounds as it has merges; its pairs
wait in a heap instead.

Null texts encode like empty ones, to no ids.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adsight.llm.arrays import HashTable, map_texts, ragged

# Character classes of the split pattern.
LETTER, NUMBER, SPACE, OTHER = range(4)
# Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Pieces met before are forgotten beyond this many, which bounds a worker's memory.
REMEMBERED_PIECES = 1 << 21
# Pieces of more bytes than this are merged one by one.
LONG_PIECE = 1000


@cache
def _class_of() -> np.ndarray:
    """The class of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def _classes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(class, first): the class of each byte's character, and whether the byte starts one."""
    classes, first = _class_of()[:256][text], np.ones(len(text), bool)
    high = np.flatnonzero(text >= 0x80)
    if len(high):
        first[high] = text[high] >= 0xC0
        lead = high[first[high]]
        byte = np.concatenate([text, np.zeros(3, np.uint8)]).astype(np.uint32)
        a, b, c, d = (byte[lead + i] for i in range(4))
        two, three = (a & 0x1F) << 6 | b & 0x3F, (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F
        four = (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F
        of_lead = _class_of()[np.where(a < 0xE0, two, np.where(a < 0xF0, three, four))]
        classes[high] = np.repeat(of_lead, np.diff(np.append(np.flatnonzero(first[high]), len(high))))
    return classes, first


def split_pieces(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every piece in the texts' bytes, as this pattern cuts each text:
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    if not len(text):
        return np.zeros(0, np.int64)
    classes, first = _classes(text)
    start = np.empty(len(text), bool)
    start[0], start[1:] = True, classes[1:] != classes[:-1]
    opens = np.zeros(len(text) + 1, bool)
    opens[offsets] = True
    start |= opens[:-1]
    # Before a word, the last white-space character stands apart, and joins the word if it is a plain space.
    word = np.flatnonzero(start[1:] & (classes[1:] != SPACE) & (classes[:-1] == SPACE) & ~opens[1:-1]) + 1
    last = word - 1
    while not first[last].all():
        last -= ~first[last]
    start[last] = True
    start[word[text[last] == 0x20]] = False
    # An apostrophe that starts a piece takes a contraction's letters with it.
    mark = np.flatnonzero((text == 0x27) & start)
    at = np.concatenate([text, np.zeros(3, np.uint8)])
    one, two = at[mark + 1], at[mark + 2]
    size = np.where(np.isin(one, list(b"stmd")), 2, np.where(np.isin(two, list(b"e")) & np.isin(one, list(b"rv")) | (one == 0x6C) & (two == 0x6C), 3, 0))
    text_end = offsets[np.searchsorted(offsets, mark, "right")]
    mark, size, text_end = (x[(size > 0) & (mark + size <= text_end)] for x in (mark, size, text_end))
    start[mark + 1] = False
    rest = (mark + size)[mark + size < text_end]
    start[rest] |= classes[rest] == LETTER
    return np.flatnonzero(start)


def piece_keys(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each piece: its own bytes up to seven of them, else a hash of all."""
    words = np.ndarray(len(text) + 1, "<u8", np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), 0, (1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    keys = words[starts] & masks[np.minimum(sizes, 8)]
    long = np.flatnonzero(sizes > 7)
    keys |= sizes.astype(np.uint64) << np.uint64(56) if not len(long) else np.where(sizes > 7, 0, sizes).astype(np.uint64) << np.uint64(56)
    mixed, at = (keys[long] ^ sizes[long].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15), 8
    left = np.flatnonzero(sizes[long] > at)
    while len(left):
        i = long[left]
        word = words[starts[i] + at] & masks[np.minimum(sizes[i] - at, 8)]
        x = mixed[left] ^ (mixed[left] >> np.uint64(29)) ^ word * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed[left] = (x ^ (x >> np.uint64(32))) * np.uint64(0x165667B19E3779F9)
        at += 8
        left = left[sizes[i] > at]
    keys[long] = mixed ^ (mixed >> np.uint64(31)) | np.uint64(1 << 63)
    return keys


class PieceMemory:
    """Ids of the pieces a worker has met; `encode` gives the ids of a list of new pieces."""

    def __init__(self, encode, most: int = REMEMBERED_PIECES):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.table, self.known, self.used = HashTable(self.most), 0, 0
        self.start, self.count, self.ids = np.zeros(self.most, np.int64), np.zeros(self.most, np.int64), np.zeros(self.most * 4, np.int32)

    def ids_of(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, id offsets) of the texts."""
        starts = split_pieces(text, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        sizes = np.diff(np.append(starts, len(text)))
        keys = piece_keys(text, starts, sizes)
        slots = self.table.get(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            if self.known + len(distinct) > self.most:
                self.most = max(self.most, 2 * len(distinct))
                self.forget()
                return self.ids_of(text, offsets)
            pick = new[first]
            raw = text.tobytes()
            ids, counts = self.encode([raw[a:a + n] for a, n in zip(starts[pick].tolist(), sizes[pick].tolist())])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.int32)])
            at = slice(self.known, self.known + len(distinct))
            self.ids[self.used:self.used + len(ids)] = ids
            self.start[at], self.count[at] = self.used + np.cumsum(counts) - counts, counts
            self.table.add(distinct, np.arange(at.start, at.stop))
            self.used, self.known = self.used + len(ids), at.stop
            slots[new] = self.table.get(keys[new])
        counts = self.count[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.start[slots], counts)], ends[np.searchsorted(starts, offsets)]


class RankedBpe:
    """Encoder and decoder for lines of `base64(token) rank`."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {(self.ranks[t[:i]] << 32 | self.ranks[t[i:]]): r for t, r in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.rank_of = merges
        self.merges = HashTable(len(merges))
        self.merges.add(np.fromiter(merges, np.uint64, len(merges)), np.fromiter(merges.values(), np.int64, len(merges)))
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_size = np.array([len(t) for t in tokens], np.int64)
        self.word_count = -(-self.token_size // 8)
        self.word_start = np.cumsum(self.word_count) - self.word_count
        self.words = np.frombuffer(b"".join(t.ljust(-(-len(t) // 8) * 8, b"\0") for t in tokens), "<u8")
        self.word_size = np.minimum(8, np.repeat(self.token_size, self.word_count) - 8 * (ragged(self.word_start, self.word_count) - np.repeat(self.word_start, self.word_count)))
        self.memory = PieceMemory(self.encode_pieces)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids on end, count of each piece)."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        todo = np.flatnonzero(whole < 0)
        todo = todo[np.argsort(sizes[todo], kind="stable")]
        merged: list[tuple[np.ndarray, np.ndarray]] = []
        at, short = 0, int(np.searchsorted(sizes[todo], LONG_PIECE, "right"))
        for i in todo[short:]:
            merged.append((np.array([i]), self._merge_long(pieces[i])))
            counts[i] = len(merged[-1][1])
        todo = todo[:short]
        while at < len(todo):
            # One bucket: lengths within a quarter of each other, and a bounded matrix.
            width = int(sizes[todo[at]] * 5 // 4)
            stop = min(int(np.searchsorted(sizes[todo], width, "right")), at + max(1, (1 << 21) // width))
            rows = todo[at:stop]
            ids, n = self._merge([pieces[i] for i in rows], sizes[rows])
            counts[rows] = n
            merged.append((rows, ids))
            at = stop
        starts = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int64)
        out[starts[whole >= 0]] = whole[whole >= 0]
        for rows, ids in merged:
            out[ragged(starts[rows], counts[rows])] = ids
        return out, counts

    def _merge(self, pieces: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all rows of one padded matrix; returns the ids row by row and the rows' counts."""
        n, width = len(pieces), int(sizes.max())
        none = np.int64(1 << 40)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width), -1, np.int64)
        ids[inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((n, width), none)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:], none)
        done, live = ids.copy(), np.arange(n)
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            ended = best == none
            if ended.any():
                done[live[ended], :ids.shape[1]] = ids[ended]
                done[live[ended], ids.shape[1]:] = -1
                live, ids, ranks, at, best = (x[~ended] for x in (live, ids, ranks, at, best))
                if not len(live):
                    break
            row, column = np.arange(len(live)), np.arange(ids.shape[1])
            ids[row, at] = best
            kept = column[None, :] != at[:, None] + 1
            ids, ranks = ids[kept].reshape(len(live), -1), ranks[kept].reshape(len(live), -1)
            right = np.minimum(at + 1, ids.shape[1] - 1)
            ranks[row, at] = np.where(at + 1 < ids.shape[1], self._rank(ids[row, at], ids[row, right], none), none)
            left = np.maximum(at - 1, 0)
            ranks[row, left] = np.where(at > 0, self._rank(ids[row, left], ids[row, left + 1 if ids.shape[1] > 1 else left], none), ranks[row, left])
        return done[done >= 0], (done >= 0).sum(1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one piece, in time that grows little faster than its length."""
        first = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self._rank(first[:-1], first[1:], np.int64(-1))
        at = np.flatnonzero(ranks >= 0)
        # A pair waits as its rank and its place, so the leftmost of equal ones comes first.
        heap = (ranks[at] << 32 | at).tolist()
        heapify(heap)
        ids, end = first.tolist(), len(first)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of = self.rank_of
        while heap:
            rank, i = divmod(heappop(heap), 1 << 32)
            j = after[i]
            # Passed over if a merge has changed the pair since.
            if ids[i] < 0 or j == end or rank_of.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end:
                    new = rank_of.get(ids[left] << 32 | ids[right])
                    if new is not None:
                        heappush(heap, new << 32 | left)
        merged = np.array(ids, np.int64)
        return merged[merged >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray, none: np.int64) -> np.ndarray:
        found = np.full(left.shape, none)
        real = (left >= 0) & (right >= 0)
        got = self.merges.get(left[real].astype(np.uint64) << np.uint64(32) | right[real].astype(np.uint64))
        found[real] = np.where(got < 0, none, got)
        return found

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, id offsets) of the texts."""
        return self.memory.ids_of(text, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, byte offsets) of the id lists."""
        ends = np.concatenate([[0], np.cumsum(self.token_size[ids])])
        at = ragged(self.word_start[ids], self.word_count[ids])
        return _packed(self.words[at], self.word_size[at]), ends[offsets]


def _packed(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first sizes[i] bytes of each 8-byte word, on end."""
    keep = np.arange(8) < np.arange(9)[:, None]
    return words.view(np.uint8)[keep.view("<u8").ravel()[sizes].view(bool)]


@cache
def _written(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(eight bytes, length) of each number below 2 ** bits in decimal with a comma."""
    written = [b"%d," % i for i in range(1 << bits)]
    return np.frombuffer(b"".join(w.ljust(8, b"\0") for w in written), "<u8"), np.fromiter(map(len, written), np.int64, len(written))


def decimal_lists(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, byte offsets): each id list in decimal with a comma after every id; ids below ten million."""
    words, sizes = _written(int(ids.max(initial=0)).bit_length())
    sizes = sizes[ids]
    return _packed(words[ids], sizes), np.concatenate([[0], np.cumsum(sizes)])[offsets]


@cache
def load_ranks(rank_file: bytes) -> RankedBpe:
    """The coder of a rank file's content, made once in each Python process."""
    return RankedBpe(rank_file)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_path: str, *, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The `keep` columns and ids array<int> for every document.  `rank_path` is read where the job is submitted."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(rank_path))

    def work(data: np.ndarray, offsets: np.ndarray) -> dict:
        ids, ends = load_ranks(ranks.value).encode(data, offsets)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))}

    return map_texts(docs, work, "ids array<int>", keep=keep, text=text)


def decode_documents(coded: DataFrame, rank_path: str, *, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, data binary): the bytes that each id list stands for; a null list gives none."""
    ranks = coded.sparkSession.sparkContext.broadcast(read_file(rank_path))
    kind = coded.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            lists = lists.fill_null([]) if lists.null_count else lists
            counts = np.diff(lists.offsets.to_numpy())
            data, ends = load_ranks(ranks.value).decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())], names=[key, "data"])

    return coded.select(coded[key].alias("key"), coded[ids].alias("ids")).mapInArrow(run, f"`{key}` {kind}, data binary")


def round_trips(docs: DataFrame, rank_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) of each document encoded and decoded again, in one pass.

    The first digest is of the decimal ids joined by commas, the second of the decoded bytes.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(rank_path))

    def digests(data: np.ndarray, ends: np.ndarray, less: int) -> list[str]:
        raw = memoryview(data.tobytes())
        return [sha256(raw[a:max(a, b - less)]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def work(data: np.ndarray, offsets: np.ndarray) -> dict:
        coder = load_ranks(ranks.value)
        ids, ends = coder.encode(data, offsets)
        return {"n_tokens": np.diff(ends), "ids_sha256": digests(*decimal_lists(ids, ends), 1),
                "decoded_sha256": digests(*coder.decode(ids, ends), 0)}

    return map_texts(docs, work, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=(key,), text=text)
