"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters count in lower case; everything else counts as a blank, so digits and
symbols say nothing about the language.  Learning counts n-grams per language
on the cluster; what comes back is one row for each language and bucket.  The
matrix of log probabilities goes to all tasks, and a document's score for a
language is the sum of its n-grams' entries.

A text without a letter, or null, is `und` with score 0.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.arrays import chunks, flat_texts, map_texts, sums

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
FIT_DOCUMENTS = 5_000
RANKED_PARTS = 64
SMOOTHING = 0.5


@cache
def _folded() -> np.ndarray:
    """The lower-case letter of every code point, 32 for what is no letter."""
    def fold(code: int) -> int:
        char = chr(code)
        return ord(char.lower()[0]) if char.isalpha() else 32
    return np.fromiter((fold(c) for c in range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def _letters(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(folded code points, offsets in them) of the texts."""
    points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), "<u4")
    if len(points) == len(text):
        return _folded()[points], offsets
    return _folded()[points], np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[offsets]


def _buckets(letters: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each letter; the blanks after the end count."""
    padded = np.concatenate([letters, np.full(order - 1, 32, np.uint32)]).astype(np.uint64)
    mixed = np.full(len(letters), order, np.uint64)
    for i in range(order):
        mixed = (mixed + padded[i:i + len(letters)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class LanguageModel:
    def __init__(self, languages: list[str], counts: np.ndarray):
        """`counts` has a row for each language and a column for each bucket."""
        self.languages = languages
        smooth = counts + SMOOTHING
        self.logs = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32)

    def predict(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language or -1, its probability) for each text."""
        letters, ends = _letters(text, offsets)
        known = sums(letters != 32, ends) > 0
        total = np.zeros((len(self.languages), len(ends) - 1))
        for order in ORDERS:
            buckets = _buckets(letters, order)
            for row, logs in enumerate(self.logs):
                total[row] += sums(logs[buckets], ends).astype(float)
        if not self.languages:
            return np.full(len(ends) - 1, -1), np.zeros(len(ends) - 1)
        total = np.exp(total - total.max(0))
        best = total.argmax(0)
        return np.where(known, best, -1), np.where(known, 1 / total.sum(0), 0.0)


def fit_languages(docs: DataFrame, *, fit_documents: int = FIT_DOCUMENTS, text: str = "text", lang: str = "lang",
                  key: str = "doc_id") -> LanguageModel:
    """Learn from up to `fit_documents` documents of each language, those whose keys hash lowest."""
    key_hash = F.xxhash64("_key")
    lowest = lambda *parts: F.row_number().over(Window.partitionBy("_lang", *parts).orderBy(key_hash, "_key")) <= fit_documents
    # First within parts of a language, so that no task ranks all its documents.
    chosen = docs.where(docs[lang].isNotNull() & docs[key].isNotNull()).select(docs[key].alias("_key"), docs[lang].alias("_lang")).distinct()
    for parts in ([F.pmod(key_hash, F.lit(RANKED_PARTS))], []):
        chosen = chosen.withColumn("_low", lowest(*parts)).where("_low").drop("_low")
    # At most `fit_documents` keys of each language, so the texts need not be shuffled to find theirs.
    texts = docs.select(docs[key].alias("_key"), docs[lang].alias("_lang"), docs[text].alias("_text")).join(F.broadcast(chosen), ["_key", "_lang"])

    def count(batches):
        for batch in batches:
            for part in chunks(batch, "_text"):
                data, offsets = flat_texts(part.column("_text"))
                letters, ends = _letters(data, offsets)
                names = part.column("_lang").dictionary_encode()
                of = np.repeat(names.indices.to_numpy(), np.diff(ends)).astype(np.int64)
                cells = np.zeros(len(names.dictionary) << BUCKET_BITS, np.int64)
                for order in ORDERS:
                    cells += np.bincount(of << BUCKET_BITS | _buckets(letters, order), minlength=len(cells))
                met = np.flatnonzero(cells)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(met >> BUCKET_BITS)), pa.array(met & (1 << BUCKET_BITS) - 1), pa.array(cells[met])], names=["lang", "bucket", "n"])

    rows = (texts.select("_lang", "_text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().combine_chunks())
    languages = sorted(rows.column("lang").unique().to_pylist())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy(), rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return LanguageModel(languages, counts)


def predict_languages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(data: np.ndarray, offsets: np.ndarray) -> dict:
        best, score = shared.value.predict(data, offsets)
        names = pa.array([*shared.value.languages, UNDETERMINED])
        return {"lang_pred": names.take(pa.array(best % len(names))), "score": score}

    return map_texts(docs, work, "lang_pred string, score double", keep=(key,), text=text)
