"""Quality scores for documents, learned from labelled ones.

The features describe the whole text: its length, the make-up of its
characters, words and lines, and how much of it repeats.  They are counted on
flat byte arrays and scored by an additive model of lookup tables.

Null texts score like empty ones.  The model is fitted on at most
`fit_documents` labelled documents, those whose keys hash lowest, so that a
rerun takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.additive import AdditiveModel, fit_additive
from adsight.llm.arrays import map_texts, runs, sums, text_function
from adsight.llm.bpe import piece_keys

FIT_DOCUMENTS = 20_000
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "space": b" \t\x0b\x0c\r", "line_end": b"\n", "stop": b".!?", "comma": b",;:'\"()-"}
FEATURES = ["log_bytes", *KINDS, "high", "symbol", "word_length", "distinct_words", "symbol_words", "shouted_words",
            "log_line_length", "repeated_lines"]


def features_of(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text."""
    size = np.diff(offsets)
    each = np.maximum(size, 1)
    kind = np.full(256, len(KINDS) + 1, np.uint8)
    kind[128:] = len(KINDS)
    for number, members in enumerate(KINDS.values()):
        kind[list(members)] = number
    kinds = kind[text]
    shares = [sums(kinds == k, offsets) / each for k in range(len(KINDS) + 2)]
    names = list(KINDS)

    def distinct(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, distinct count) of each text's pieces."""
        document = np.searchsorted(offsets, starts, "right") - 1
        keys = piece_keys(text, starts, ends - starts)
        order = np.lexsort((keys, document))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (document[order][1:] != document[order][:-1])
        return np.bincount(document, minlength=len(size)), np.bincount(document[order][new], minlength=len(size))

    blank = (kinds == names.index("space")) | (kinds == names.index("line_end"))
    starts, ends = runs(~blank, offsets)
    words, different = distinct(starts, ends)
    document = np.searchsorted(offsets, starts, "right") - 1
    symbol_word = kinds[ends - 1] == len(KINDS) + 1 if len(ends) else np.zeros(0, bool)
    upper = names.index("upper")
    shouted = (kinds[starts] == upper) & (kinds[np.minimum(starts + 1, ends - 1)] == upper) & (ends - starts > 1) if len(starts) else np.zeros(0, bool)
    lines, different_lines = distinct(*runs(kinds != names.index("line_end"), offsets))
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(size), *shares, size * (1 - shares[names.index("space")]) / some, different / some,
        np.bincount(document, symbol_word, len(size)) / some, np.bincount(document, shouted, len(size)) / some,
        np.log1p(size / np.maximum(lines, 1)), 1 - different_lines / np.maximum(lines, 1)])


def fit_quality(docs: DataFrame, labels: DataFrame, *, fit_documents: int = FIT_DOCUMENTS,
                key: str = "doc_id", text: str = "text", label: str = "quality") -> AdditiveModel:
    """Learn from the documents that `labels` (key, label 0 or 1) marks.

    A key labelled more than once takes its lowest label; a key with several
    texts counts once.
    """
    marked = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(fit_documents))
    chosen = docs.select(docs[key].alias("_key"), docs[text].alias("_text")).join(F.broadcast(marked), "_key")
    rows = (map_texts(chosen, lambda data, offsets: {"features": list(features_of(data, offsets))}, "features array<double>",
                      keep=("_key", "_label"), text="_text")
            .groupBy("_key").agg(F.min(F.struct("_label", "features")).alias("row")).select("row.*").toPandas())
    features = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort(features.T) if len(rows) else np.zeros(0, int)
    return fit_additive(features[order], rows["_label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): the probability, 0 to 1, that a document would be labelled 1."""
    return map_texts(docs, lambda data, offsets: {"score": model.scores(features_of(data, offsets))}, "score double",
                     keep=(key,), text=text)


def keep_good(docs: DataFrame, model: AdditiveModel, *, least_score: float, text: str = "text") -> DataFrame:
    """The documents, all columns, whose score is at least `least_score`."""
    score = text_function(lambda data, offsets: pa.array(model.scores(features_of(data, offsets))), "double")
    return docs.where(score(docs[text]) >= least_score)
