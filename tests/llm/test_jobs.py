"""The ready jobs and the pipeline over whole tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adsight.llm import queries

JOBS = {
    queries.document_quality: "doc_id held_out score predicted", queries.document_repeats: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.document_secrets: "doc_id n_assign n_access n_hex base_sha256 spans", queries.document_token_file: "doc_id start n_tokens ids_crc32",
    queries.document_languages: "doc_id held_out lang_pred score", queries.document_mix: "doc_id size source_size target taken n_shards",
    queries.document_near_duplicates: "doc_id fingerprint component_id", queries.document_token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.document_copies: "doc_id keep_id group_size kept text_sha256",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_returns_one_row_for_each_document(spark, data_root, job):
    data = os.path.join(data_root, "sf0.001")
    found = job(spark, data)
    assert found.columns == JOBS[job].split()
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert ids(found) == ids(spark.read.parquet(f"{data}/documents.parquet"))


def test_pipeline_stages_keep_the_columns_and_take_effect(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs, counts = spark.read.parquet(f"{data}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, data).cache()
        counts.append(made.count())
        if name != "tokens":
            assert made.columns == docs.columns
            docs = made
        if name == "near_duplicates":
            assert made.select(F.lower("text")).distinct().count() == counts[-1]
    assert counts[0] > counts[1] == counts[2] > 0 and counts[3] == counts[4] > 0
    assert corpus_pipeline.run(spark, data).count() == counts[4]
