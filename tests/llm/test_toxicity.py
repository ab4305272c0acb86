"""Test the recurrent network's gradients and the toxicity classifier on synthetic data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linewise.llm import toxicity
from linewise.llm.recurrent import forward, init_weights
from linewise.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)

WORDS = generate_words(random.Random(0), 300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: rng.normal(size=w.shape) for n, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 4))
    output_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = forward(weights, inputs, mask)[1](output_grads)

    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = forward(weights, inputs, mask)[0] @ output_grads
            values[index] += 1e-7
            after = forward(weights, inputs, mask)[0] @ output_grads
            assert gradient[index] == pytest.approx((after - before) / 1e-7, abs=1e-3)


def generate_text(rng, length, *extra_words):
    words = rng.choices(WORDS, k=length) + list(extra_words)
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    rows = [
        (n, generate_text(rng, rng.randint(5, 200), *rng.sample(INSULTS, label)))
        for n, label in labels
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0], (None, "x"), (400, None), (401, "x")])
    )
    edge_case_labels = [labels[0], (None, 1), (400, 1), (401, None), (999, 1)]
    return train_toxicity(
        docs_df,
        with_conflicting_columns(make_labels_df(spark, labels + edge_case_labels)),
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, scorer):
    rng = random.Random(2)
    long_text = generate_text(rng, 50_000)
    clean_texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(100)] + [
        long_text
    ]
    toxic_texts = [
        generate_text(rng, rng.randint(0, 300), rng.choice(INSULTS)) for _ in range(100)
    ]
    toxic_texts += [f"{long_text} Numbskull!", f"blockhead {long_text}"]
    scored_df = with_toxicity(
        make_documents_df(spark, enumerate(clean_texts + toxic_texts)), scorer
    )
    flagged_ids = {row.doc_id for row in scored_df.filter("score >= 0.5").collect()}
    assert flagged_ids == set(range(len(clean_texts), len(clean_texts + toxic_texts)))


def test_character_features_generalise_to_unseen_word_forms(spark, scorer):
    docs_df = make_documents_df(
        spark, enumerate(["nincompoops dunderheaded", "marmalade thunderstorm"])
    )
    toxic_row, clean_row = with_toxicity(docs_df, scorer).orderBy("doc_id").collect()
    assert clean_row.score < 0.5 < toxic_row.score


def test_scores_edge_case_rows_and_preserves_columns(spark, scorer):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, WORDS[0])] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (9, "numbskull")])
    )
    docs_df = docs_df.withColumn("score", lit("old"))
    scores = dict(rows_of(with_toxicity(docs_df, scorer).select("doc_id", "score")))
    assert [scores[n] for n in range(5)] == [0] * 5 and 0.5 < scores[9] <= 1
    assert_rows(
        drop_toxic(docs_df, scorer),
        rows_of(docs_df.filter(~col("doc_id").eqNullSafe(9))),
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "word"), (2, None)])
    scored_df = with_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert_rows(scored_df.drop("text"), [(1, score), (2, 0)])


@pytest.mark.parametrize(("max_documents", "max_bytes"), [(3, 1000), (1000, 12)])
def test_sample_size_is_capped_per_class(spark, max_documents, max_bytes):
    docs_df = make_documents_df(spark, [(n, "word") for n in range(50)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(50)])
    sample = toxicity._sample_by_class(docs_df, labels_df, max_documents, max_bytes)
    assert sorted(sample["toxic"].to_pylist()) == [0, 0, 0, 1, 1, 1]
