"""Token files: documents as vocabulary ids, bit-packed at fixed width, in ascending key order.

A token file is a Parquet folder, so it lives on any storage that Spark
reaches, and Spark's committer makes rewrites after a lost executor safe.  Its
rows are blocks of whole documents:

    shard    int         part of the file; shards follow each other in key order
    first    long        index, within the shard, of the block's first id
    width    int         bits of each id: as few as the vocabulary needs
    keys     array       the documents' keys, in order
    ends     array<long> where each document's ids end, within the block
    packed   binary      the ids; id i takes the bits from i * width on, lowest bit first

Since every id has the same width, `unpack` reads any range of ids without the
ones before it.

Null texts count like empty ones.  Documents with equal keys follow each other
in an order that depends on their texts alone.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsight.llm.arrays import chunks, flat_texts
from adsight.llm.bpe import WHITE_SPACE, PieceMemory, read_file

# Ids are packed in groups of 64, which fill whole 64-bit words at every width.
GROUP = 64
PIECES_PER_TEXT = 2000


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids at `width` bits each (1 to 32), lowest bit first, padded to whole groups."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.ravel()[:len(ids)] = ids
    words = np.zeros((len(groups), width), "<u8")
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop (exclusive) as uint32; only their groups are read."""
    first, last = start // GROUP, -(-stop // GROUP)
    words = np.frombuffer(packed, "<u8", (last - first) * width, first * width * 8).reshape(-1, width)
    groups = np.empty((len(words), GROUP), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        groups[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            groups[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    groups &= np.uint64((1 << width) - 1)
    return groups.ravel()[start - first * GROUP:stop - first * GROUP].astype("<u4")


class TextTokenizer:
    """A tokenizer file of the `tokenizers` library, applied to whole texts without special tokens.

    Byte-level tokenizers cut texts into pieces first and treat each piece
    alone, so pieces met before are not encoded again.
    """

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.encode_special_tokens = True
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        self.memory = PieceMemory(self._pieces)
        self.line_end = self._ids(["\n"])[0].tolist() if self.by_piece else []
        self.by_piece &= len(self.line_end) == 1

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids on end, count of each text)."""
        lists = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((i for x in lists for i in x), np.int32, int(counts.sum())), counts

    def _pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes many pieces as the lines of one text; white space goes alone."""
        blank_ends = {chr(c) for c in WHITE_SPACE}
        texts = [p.decode() for p in pieces]
        blank = np.fromiter((t[-1] in blank_ends for t in texts), bool, len(texts))
        words = [t for t, b in zip(texts, blank) if not b]
        lines, _ = self._ids(["\n".join(words[i:i + PIECES_PER_TEXT]) + "\n" for i in range(0, len(words), PIECES_PER_TEXT)])
        ends = np.flatnonzero(lines == self.line_end[0])
        spaces, space_counts = self._ids([t for t, b in zip(texts, blank) if b])
        counts = np.zeros(len(texts), np.int64)
        counts[~blank], counts[blank] = np.diff(ends, prepend=-1) - 1, space_counts
        of = np.repeat(blank, counts)
        ids = np.empty(len(of), np.int32)
        ids[of], ids[~of] = spaces, np.delete(lines, ends)
        return ids, counts

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, id offsets) of the texts."""
        if self.by_piece:
            return self.memory.ids_of(text, offsets)
        raw = text.tobytes()
        ids, counts = self._ids([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
        return ids, np.concatenate([[0], np.cumsum(counts)])


@cache
def load_tokenizer(content: bytes) -> TextTokenizer:
    """The tokenizer of a file's content, made once in each Python process."""
    return TextTokenizer(content)


def write_token_file(docs: DataFrame, tokenizer_path: str, out: str, *, end_id: int | None = None,
                     key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the ids as a token file at the new path `out`.

    `end_id`, if given, follows each document's ids.  Texts are sorted across
    the cluster by key and then text, so one key may have any number of rows.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))
    kind = docs.schema[key].dataType.simpleString()
    ordered = (docs.select(docs[key].alias("key"), docs[text].alias("text")).withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text"))

    def run(batches):
        shard, first, tokenizer = TaskContext.get().partitionId(), 0, load_tokenizer(content.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, offsets = tokenizer.encode(*flat_texts(part.column("text")))
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
                    "width": pa.array([tokenizer.width], pa.int32()),
                    "keys": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key")),
                    "ends": pa.array([offsets[1:]], pa.list_(pa.int64())), "packed": pa.array([pack(ids, tokenizer.width)], pa.binary())})
                first += len(ids)

    blocks = ordered.mapInArrow(run, f"shard int, first long, width int, keys array<{kind}>, ends array<long>, packed binary")
    blocks.write.option("compression", "zstd").parquet(out)


def read_token_file(spark: SparkSession, path: str, *, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids): every document of a token file.

    `start` counts the ids of all documents before it; `ids` holds the
    document's own as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    # One row for each task that wrote the file, whatever the number of documents.
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = np.asarray(at["ends"].values, np.int64)
                raw = unpack(at["packed"].as_buffer(), at["width"].as_py(), 0, int(ends[-1])).tobytes()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    at["keys"].values, pa.array(starts + at["first"].as_py() + at["before"].as_py()), pa.array(ends - starts),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], names=[key, "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(before), "shard").mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, ids binary")
