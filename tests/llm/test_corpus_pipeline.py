"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from linewise.sources.tables import table_path
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    INSULTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, rows)
        ).withColumn("n_chars", length("text")),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, library_ids, monkeypatch
):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 500)

    def generate_text(n_words):
        return " ".join(rng.choices(vocabulary, k=n_words))

    benchmark_text = generate_text(15)
    footer = generate_text(12)
    story = generate_text(200)
    article = generate_text(40)
    toxic = {
        n: f"{generate_text(40)} {rng.choice(INSULTS)} {generate_text(9)}"
        for n in range(100, 180)
    }
    clean = {n: generate_text(50) for n in range(200, 400)} | {
        7: None,
        8: "",
        None: generate_text(30_000),
    }
    overlapping = {
        1: f"{story}\n{footer}",
        2: f"{article}\n{footer.upper()}",
        3: footer,
        4: story.replace(" ", "\n", 120).replace("\n", " ", 119),
        5: f"{generate_text(30)}. {benchmark_text}",
    }
    labels = [(n, int(n in toxic)) for n in [*range(100, 170), *range(200, 380)]]
    rows = [*(toxic | clean | overlapping).items(), (200, clean[200])]
    docs = write_tables(spark, str(tmp_path), rows, labels, [(1, benchmark_text)])
    output_dir = str(tmp_path / "out")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    def read_stage_texts(stage):
        stage_df = spark.read.parquet(f"{output_dir}/{stage}")
        assert stage_df.dtypes == docs.dtypes
        assert stage_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
        return dict(rows_of(stage_df.select("doc_id", "text")))

    assert read_stage_texts("toxicity") == (expected := clean | overlapping)
    del expected[3]
    assert read_stage_texts("line_dedup") == (expected := expected | {2: article})
    del expected[4]
    assert read_stage_texts("near_dedup") == expected
    expected[5] = overlapping[5].removesuffix(benchmark_text)
    assert read_stage_texts("decontamination") == expected
    token_counts = [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in expected.items()
    ]
    assert_rows(packed_df.groupBy("doc_id").sum("length"), token_counts)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path), output_dir), rows_of(packed_df)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no_rows", "no_texts"])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    write_tables(spark, str(tmp_path), rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
