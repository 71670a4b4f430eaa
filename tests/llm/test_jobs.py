"""Jobs over whole tables, missing values and repeated rows included."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import corpus_pipeline
from sentencepiece import SentencePieceProcessor

from panelfold.llm.token_counts import default_model, token_counts_job
from panelfold.llm.vector_codes import vector_codes_job


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    documents = {r.doc_id for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id").collect()}
    assert 0 < len({r.doc_id for r in rows}) < len(documents) and {r.doc_id for r in rows} <= documents
    sequences = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_token_counts_of_a_table(spark, odd):
    library = SentencePieceProcessor(model_file=default_model())
    source = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in source)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts_job(spark, odd).collect()) == expected


def test_vector_codes_of_a_table(spark, odd):
    source = {r.vec_id: r for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()}
    rows = vector_codes_job(spark, odd).collect()
    assert {r.vec_id for r in rows} == {i for i, r in source.items() if r.embedding is not None}
    by_label = defaultdict(int)
    for r in rows:
        by_label[source[r.vec_id].label] += r.error
    assert all(r.label_error == by_label[source[r.vec_id].label] and len(r.code) == 32 for r in rows)
    assert {len(r.codebooks_sha256) for r in rows} == {len(hashlib.sha256().hexdigest())}
