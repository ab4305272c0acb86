"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names.

Null and empty texts pass every filter and are packed as a single EOS token. Documents with a null
id are never treated as near duplicates. Texts are never truncated, and ties are broken by the
smaller id. The third stage deduplicates rows with the same id and text. An empty input produces
no sequences.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linewise.folders import Folder
from linewise.llm.decontamination import decontaminate
from linewise.llm.jobs import train_corpus_toxicity_scorer
from linewise.llm.line_dedup import dedup_lines
from linewise.llm.near_dedup import drop_near_duplicates
from linewise.llm.packing import tokenize_into_pieces, place_pieces
from linewise.llm.tables import read_corpus_table, read_with_min_parallelism
from linewise.llm.toxicity import drop_toxic
from linewise.llm.vocabulary import Vocabulary
from linewise.session import build_session, new_folder


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_corpus_toxicity_scorer(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose all their words as a result."""
    return _refresh_n_chars(dedup_lines(docs, removed_column=None, drop_emptied=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    return _refresh_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return place_pieces(tokenize_into_pieces(docs, Vocabulary.load()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``<output>/<stage>``.

    Rerunning with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output = output or new_folder(spark, "corpus")
    docs = read_with_min_parallelism(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{output}/{name}")
        if not stage_dir.exists():
            temp_path = f"{output}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            Folder(spark, temp_path).publish_as(stage_dir)
        docs = spark.read.parquet(stage_dir.uri)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents, labels and benchmark tables"
    )
    parser.add_argument("--output", required=True, help="folder of the stages' results")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data_dir, args.output)


if __name__ == "__main__":
    main()
