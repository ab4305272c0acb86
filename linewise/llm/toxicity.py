"""Toxicity scoring: train a recurrent network on a bounded sample, then score every document."""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, when, xxhash64

from linewise.llm.batches import map_texts, broadcast_by_value, text_or_empty
from linewise.llm.scratch import ScratchDir
from linewise.llm.window_model import TrainingConfig, WindowModel
from linewise.llm.words import HAS_WORD_PATTERN

DEFAULT_THRESHOLD = 0.5

#: Maps a text column to a toxicity score between 0 and 1.
ToxicityScorer = Callable[[Column], Column]

_MAX_BATCH_BYTES = 2 << 20
_SCORE_DIGITS = 6


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample in hash order, up to the per-class document and byte limits."""
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic") != 0).cast("int").alias("toxic"))
    non_toxic_df, toxic_df = (
        doc_labels.filter(col("toxic") == label).orderBy(sort_keys).limit(max_documents)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast(non_toxic_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .filter(col("text").rlike(HAS_WORD_PATTERN))
    )
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        texts = scratch.store(
            texts.withColumns({"size": octet_length("text"), "turn": sort_keys[0]})
        )
        bytes_by_label, sampled_ids = Counter(), []
        doc_sizes = texts.select("turn", "doc_id", "toxic", "size").collect()
        for _, doc_id, label, size in sorted(doc_sizes):
            if bytes_by_label[label] < max_bytes:
                bytes_by_label[label] += size
                sampled_ids.append(doc_id)
        ids_table = pa.table({"doc_id": pa.array(sampled_ids, pa.int64())})
        ids_df = docs.sparkSession.createDataFrame(ids_table)
        return (
            texts.join(broadcast(ids_df), "doc_id", "semi").toArrow().sort_by("doc_id")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
) -> ToxicityScorer:
    """Train a ``WindowModel`` on the driver, using a sample that is independent of partitioning.

    Rows with a null id or label and texts without words are excluded. Rows are deduplicated by id,
    and a document is toxic if any of its labels is. If only one class remains, every text with
    words gets that class as its score; with no labels, the score is 0. Other columns are ignored.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text``.
        labels: A DataFrame with ``doc_id`` and ``toxic`` (0 or 1) for the training documents.
        training: The model architecture and training schedule.
        max_documents: The maximum number of sampled documents per class.
        max_bytes: Sampling for a class stops once its texts total at least this many bytes.
    """
    sample = _sample_by_class(docs, labels, max_documents, max_bytes)
    targets = np.asarray(sample["toxic"], np.int64)
    if len(np.unique(targets)) < 2:
        constant_score = float(targets.max(initial=0))
        return lambda text: when(
            text.rlike(HAS_WORD_PATTERN), constant_score
        ).otherwise(0.0)

    model = broadcast_by_value(
        docs.sparkSession,
        WindowModel(sample["text"].combine_chunks(), targets, training),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.score(texts).round(_SCORE_DIGITS))

    return lambda text: map_texts(score_batch, "double", text, budget=_MAX_BATCH_BYTES)


def with_toxicity(
    docs: DataFrame,
    scorer: ToxicityScorer,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a toxicity score column, computed solely from each document's full, untruncated text.

    Null, empty and wordless texts score 0. Rows are scored independently, including duplicates,
    and empty input yields empty output. An existing ``score_column`` is overwritten; all other
    columns are unchanged.
    """
    return docs.withColumn(score_column, scorer(col(text_column)))


def drop_toxic(
    docs: DataFrame,
    scorer: ToxicityScorer,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``with_toxicity`` scores below the threshold, preserving the schema."""
    return docs.filter(scorer(col(text_column)) < threshold)
