"""The corpus jobs and the pipeline run over the tables, and over the odd ones, with all rows."""

import hashlib

import pytest

import corpus_pipeline
from fleet_signals.llm import jobs, text


@pytest.mark.parametrize("job,table", [
    (jobs.personal_data, "documents"), (jobs.benchmark_leaks, "documents"), (jobs.token_counts_by_document, "documents"),
    (jobs.toxicity_scores, "documents"), (jobs.similar_documents, "documents"), (jobs.language_model_scores, "documents"),
    (jobs.document_quality, "documents"), (jobs.url_verdicts, "pages")])
def test_a_row_for_each_row(spark, odd, job, table):
    assert len(job(spark, odd).collect()) == text.read(spark, odd, table).count()


def test_personal_data_digest(spark, sf001):
    for r in jobs.personal_data(spark, sf001).collect():
        spans = r.spans.split(",") if r.spans else []
        assert r.n_email + r.n_ip + r.n_card + r.n_phone <= len(spans)
        if r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans):
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
            assert r.n_ip == sum(s.startswith("ip:") for s in spans)


def test_packing_and_search_on_odd_rows(spark, odd):
    assert jobs.packed_sequences(spark, odd).select("doc_id").distinct().count() == text.read(spark, odd, "documents").select("doc_id").distinct().count()
    assert jobs.nearest_vectors(spark, odd).where("rank > 5 OR vec_id = query_id").count() == 0


def test_stages_pass_on_documents(spark, sf001):
    docs = text.read(spark, sf001, "documents")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        assert 0.6 * n < (n := docs.count()) or name == "quality"
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() == n
