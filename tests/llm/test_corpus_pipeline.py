"""End-to-end pipeline tests: every stage's filter is applied and clean documents are retained."""

import pyarrow.parquet as pq

import corpus_pipeline
from broadsheet.llm import queries
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def predicted(predictions_df, label):
    return {
        row.doc_id for row in predictions_df.filter(f"predicted = {label}").collect()
    }


def test_packs_only_high_quality_non_toxic_deduplicated_documents(spark, corpus):
    high_quality_ids = predicted(queries.quality_scores(spark, corpus), 1)
    non_toxic_ids = predicted(queries.toxicity_scores(spark, corpus), 0)
    docs = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    filtered_docs = [
        row for row in docs if row["doc_id"] in high_quality_ids & non_toxic_ids
    ]
    dedup_results = brute_force_near_duplicates(
        [row["text"] for row in filtered_docs], 5
    )
    expected = {
        filtered_docs[i]["doc_id"] for i, _, _, is_kept in dedup_results if is_kept
    }

    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()
    } == expected
    assert (
        len(docs)
        > len(high_quality_ids)
        > len(filtered_docs)
        > len(expected)
        > len(docs) / 2
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
