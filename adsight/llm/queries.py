"""Ready jobs of the form job(spark, data_dir) over the corpus tables.

Each applies one operator of this package to a whole table and returns digest
columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import bpe, collocations, exact_copies, language, mixture, multi_index, pivot_search, quality, repeats, secret_scan, simhash, token_files
from adsight.session import scratch_path

GOOD_SCORE = 0.3
END_OF_DOCUMENT = 0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fold number that depends on the key alone; keyless rows have none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.  The network learns from what the fixed patterns find in the same corpus."""
    docs = _table(spark, data_dir, "documents")
    network = secret_scan.fit_scanner(secret_scan.findings(docs))
    found = secret_scan.scan_secrets(docs, network)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in a token file that is written and read back."""
    path = scratch_path(spark, "token-file")
    token_files.write_token_file(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), path, end_id=END_OF_DOCUMENT)
    return token_files.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold("doc_id", 4) != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return bpe.round_trips(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector, by inner product."""
    return multi_index.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products for every 50th vector."""
    return pivot_search.top_products(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, 5)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixture.plan_mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.size(F.array_distinct(F.flatten("shards"))).alias("n_shards"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again anywhere."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return repeats.cut_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts and the row that stays, for every document."""
    return exact_copies.copy_groups(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together more than apart."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
