"""From raw documents to token ids: filter, deduplicate, clean, mix and encode a corpus.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

    quality          drops documents that score low, by a model fitted on the labelled ones
    near_duplicates  keeps one document of each near-duplicate group
    secrets          replaces secrets in the texts by a mark
    mixture          takes words from each source according to its target weight
    tokens           encodes the texts as vocabulary ids

All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import bpe, mixture, quality, secret_scan, simhash
from adsight.session import scratch_path

GOOD_SCORE = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.keep_good(docs, model, least_score=GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    network = secret_scan.fit_scanner(secret_scan.findings(docs))
    return secret_scan.redact_secrets(docs, network).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixture.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, ranks, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
