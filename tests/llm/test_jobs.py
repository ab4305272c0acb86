"""Test the built-in jobs on the sample tables and on empty tables."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from linewise.llm import jobs, jobs_sql
from linewise.llm.__main__ import main
from linewise.llm.tables import read_corpus_table
from linewise.sources.tables import table_path
from tests.compare import assert_matches_sql, assert_rows, fetch

EXPECTED = {
    jobs.highest_inner_products: jobs_sql.HIGHEST_INNER_PRODUCTS_SQL,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return fetch(sample_dir, "SELECT doc_id, text FROM documents")


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, EXPECTED[job])


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts, library_ids):
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    expected = [(*row, row[2] > 512) for row in counts]
    assert_rows(jobs.document_token_counts(spark, sample_dir), expected)


def test_packing_manifest_covers_all_tokens_with_low_padding(
    spark, sample_dir, texts, library_ids
):
    manifest_df = jobs.packing_manifest(spark, sample_dir)
    expected = []
    for doc_id, text in texts:
        ids = np.array([*library_ids(text), 0], "<u4")
        pieces = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces
        ]
    assert_rows(manifest_df.drop("sequence_id", "offset"), expected)

    lengths_df = manifest_df.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    mean_length, max_length = lengths_df.agg(avg("n"), F.max("n")).first()
    assert 0.99 * 1024 < mean_length <= max_length == 1024


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, sample_dir, texts
):
    result = jobs.deduplicated_lines(spark, sample_dir).collect()
    lines = [
        line
        for row in result
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(result) == len(texts) and len(set(lines)) == len(lines)
    assert len(lines) > 0.95 * len(
        {line for _, text in texts for line in text.split("\n")}
    )


def test_low_quality_documents_are_less_similar_to_target(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scored_df = jobs.quality_resemblance(spark, sample_dir).join(labels_df, "doc_id")
    mean_scores = dict(scored_df.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]


def test_toxicity_recall_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scored_rows = (
        jobs.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label, min_recall in [(0, 0.95), (1, 0.6)]:
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and row.toxic == label
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize("job", jobs.JOBS)
def test_cli_runs_every_job_on_empty_tables(spark, sample_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        empty_table = pq.read_schema(table_path(sample_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(str(tmp_path), name))
    main([job, str(tmp_path), "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()
