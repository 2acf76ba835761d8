"""Every corpus job and pipeline stage on empty tables and on rows of nulls, repeats and odd texts.

The rows are made up here.  Each table has extra columns whose names the jobs might use themselves.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petalflow.llm import (filter_audit, fingerprints, host_reputation, licence_texts, line_templates, metric_tree, personal_data,
                           phrase_index, similar_documents, source_mixture, text_quality, token_counts)

CLASHING = ["score", "text_hash", "leaves", "node", "row", "n", "id", "digest", "statistics", "tokens", "fold", "key",
            "weight", "topic", "kept", "host", "dropped_lines", "component_id", "c1", "value", "pos", "count", "text_2"]
TEXTS = [None, "", " ", "\n", "one", "0", "same words in two rows of this table here", "é" * 5000, "a b c d e f g h i j k " * 3000]
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
ROWS = {
    "documents": [(i, t, "en" if i % 2 else None, None if i % 3 else "web", None) for i, t in enumerate(TEXTS)]
                 + [(9, TEXTS[6], "en", "web", 3)] * 2 + [(None, TEXTS[6], None, None, None), (None, None, None, None, None)],
    "benchmark": [(0, None), (1, ""), (2, "c d e f g h i j k a b"), (2, "c d e f g h i j k a b"), (None, "one"), (None, None)],
    "labels": [(0, 1, None), (1, None, 0), (6, 0, 1), (6, 0, 1), (7, 1, 0), (None, 1, 1), (None, None, None)],
    "pages": [(0, None, None), (1, "", None), (2, "://", None), (2, "http://a.com/", ""), (None, "http://a.com", None)],
    "embeddings": [(0, None, None), (50, [1.0, None], 1), (100, [0.5, -0.5], 1), (100, [0.5, -0.5], 1),
                   (150, [float("nan"), 0.0], 1), (3, [0.5, -0.5], None), (None, [0.5, 0.5], 1)],
}
JOBS = {
    "personal data": (personal_data.document_personal_data, "documents"),
    "line templates": (line_templates.document_boilerplate, "documents"),
    "quality": (text_quality.document_quality, "documents"),
    "mixture": (source_mixture.document_mixture, "documents"),
    "hosts": (host_reputation.page_url_verdicts, "pages"),
    "neighbours": (metric_tree.embedding_neighbours, None),
    "phrases": (phrase_index.benchmark_leaks, "documents"),
    "tokens": (token_counts.document_token_counts, "documents"),
    "similar": (similar_documents.document_duplicates, "documents"),
    "licences": (licence_texts.document_licences, "documents"),
    "fingerprints": (fingerprints.document_fingerprints, "documents"),
    "filters": (filter_audit.document_filter_audit, None),
}


@pytest.fixture(scope="module", params=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    for name, schema in SCHEMAS.items():
        rows = spark.createDataFrame(ROWS[name] if request.param == "odd" else [], schema)
        rows.select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING))).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, request.param


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_odd_tables(spark, tables, name):
    job, table = JOBS[name]
    found = job(spark, tables[0]).collect()
    if tables[1] == "empty":
        assert found == []
    elif table:
        assert len(found) == len(ROWS[table])


def test_pipeline_stages_handle_odd_tables(spark, tables):
    documents = spark.read.parquet(f"{tables[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, documents, tables[0])
        assert kept.columns[:len(documents.columns)] == documents.columns or name == "mixture"
        assert kept.count() <= documents.count()
    corpus_pipeline.run(spark, tables[0]).collect()
