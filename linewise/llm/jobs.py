"""Predefined jobs that run each operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from linewise.llm.cross_entropy import cross_entropy_difference
from linewise.llm.decontamination import find_contamination
from linewise.llm.line_dedup import dedup_lines
from linewise.llm.near_dedup import near_duplicate_components
from linewise.llm.packing import tokenize_into_pieces, place_pieces
from linewise.llm.tables import read_corpus_table, read_with_min_parallelism
from linewise.llm.token_counts import with_token_counts
from linewise.llm.top_k_search import quantise, top_k_products
from linewise.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityScorer,
    train_toxicity,
    with_toxicity,
)
from linewise.llm.vocabulary import Vocabulary

_NUM_FOLDS = 5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_with_min_parallelism(spark, data_dir, "documents").select("doc_id", "text")
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """List each document piece with its token id checksum and position in a packed sequence."""
    docs = read_with_min_parallelism(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, Vocabulary.load(tokenizer))
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_resemblance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled good as the target."""
    labels = read_corpus_table(spark, data_dir, "labels")
    good_ids = labels.filter(col("quality") == 1).select(
        "doc_id", lit(True).alias("is_good")
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_docs = docs.join(good_ids.distinct().hint("shuffle_hash"), "doc_id", "left")
    return cross_entropy_difference(flagged_docs, col("is_good"))


def highest_inner_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Run a top-k inner product search over all quantised embeddings.

    The queries are the vectors whose id is a multiple of ``query_every``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), scale).alias("vector")
    )
    return top_k_products(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_components(
        read_with_min_parallelism(spark, data_dir, "documents")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and hash the matched item ids."""
    docs = read_with_min_parallelism(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_corpus_toxicity_scorer(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    """Train a toxicity scorer on the labelled documents, holding out a fifth for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_with_min_parallelism(spark, data_dir, "documents")
    return with_toxicity(docs, train_corpus_toxicity_scorer(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than the limit."""
    docs = read_with_min_parallelism(spark, data_dir, "documents")
    return with_token_counts(docs, Vocabulary.load(tokenizer)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


JOBS = {
    job.__name__: job
    for job in (
        deduplicated_lines,
        packing_manifest,
        quality_resemblance,
        highest_inner_products,
        near_duplicate_groups,
        benchmark_overlap,
        toxicity_scores,
        document_token_counts,
    )
}
