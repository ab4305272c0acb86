"""Small test corpora. All texts are synthetic, including the insults."""

import random
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

INSULTS = ("blockhead", "nincompoop", "dunderhead", "numbskull")

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "\x00", "É😀 ǅ\u0085 x", "a" * 70_000]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row key content digest node root group removed copy surplus cut report known_spans piece"
    " rank ids first _block"
).split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        (words[index],) = generate_words(rng, 1)
    return words


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, spread across several partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in existing_columns
        }
    )


def label_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
