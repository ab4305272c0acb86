"""Detect and remove benchmark contamination using a suffix automaton of the test items.

The automaton is broadcast to avoid shuffling the documents. A benchmark too large for one
automaton is partitioned into shards of bounded size, each of which costs one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A *window*
is a span of an item just long enough to satisfy the ``MatchThresholds``. A word in a document is a
*hit* if it falls within an occurrence of a window.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    collect_list,
    flatten,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from linewise.llm.batches import map_texts, broadcast_by_value, text_or_empty
from linewise.llm.benchmark_index import (
    SPAN_REMOVAL_TYPE,
    REPORT_TYPE,
    SPANS_TYPE,
    BenchmarkIndex,
    MatchThresholds,
    cut_listed,
)
from linewise.llm.scratch import ScratchDir

SHARD_BYTES = 2 << 20


class _BenchmarkShards:
    """Distinct benchmark items, hash-partitioned into ``count`` shards of about ``shard_bytes``."""

    def __init__(
        self, benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
    ) -> None:
        columns = F.col("item_id").cast("string"), text_or_empty("text").alias("text")
        self._items = benchmark.select(*columns).distinct()
        self._limits = thresholds
        total_bytes = self._items.agg(F.sum(octet_length("text"))).first()[0] or 0
        self.count = max(-(-total_bytes // shard_bytes), 1)

    def index(self, shard: int) -> Broadcast[BenchmarkIndex]:
        """Build and broadcast the automaton for one shard."""
        in_shard = pmod(xxhash64("item_id", "text"), lit(self.count)) == shard
        columns = (
            col.combine_chunks()
            for col in self._items.filter(in_shard).toArrow().columns
        )
        return broadcast_by_value(
            self._items.sparkSession, BenchmarkIndex(*columns, self._limits)
        )


def _build_report_column(
    index: Broadcast[BenchmarkIndex], known_spans: Column | None = None
) -> Column:
    spans = lit(known_spans).cast(SPANS_TYPE)
    return map_texts(
        lambda *columns: index.value.report(*columns), REPORT_TYPE, "text", spans
    )


def _with_text_digest(docs: DataFrame, text_column: str) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``text`` and the text's ``digest``."""
    rows = docs.select(struct("*").alias("row"), F.col(text_column).alias("text"))
    return rows.withColumn("digest", sha2("text", 256))


def _find_hits(
    texts: DataFrame,
    key_columns: Sequence[str],
    indexes: Iterable[Broadcast],
    scratch: ScratchDir,
) -> DataFrame:
    """Search one index at a time and return ``spans`` and ``items`` for each text with hits."""
    shard_hits = []
    for index in indexes:
        reports = texts.select(
            *key_columns, _build_report_column(index).alias("report")
        )
        shard_hits.append(
            scratch.store(reports.filter(F.col("report.n_hit") > 0).distinct())
        )
        index.destroy()
    return (
        reduce(DataFrame.union, shard_hits)
        .groupBy(*key_columns)
        .agg(
            flatten(collect_list("report.spans")).alias("spans"),
            flatten(collect_list("report.item_ids")).alias("items"),
        )
    )


def _remove_spans_across_shards(
    texts: DataFrame, shards: _BenchmarkShards
) -> DataFrame:
    """Remove hit spans across all shards, with the same result as a single automaton.

    Returns the ``digest`` and ``cut`` (the removal result) of each text with hits. Each iteration
    rescans only the texts that the previous iteration shortened.
    """
    removal = map_texts(cut_listed, SPAN_REMOVAL_TYPE, "text", F.col("spans")).alias(
        "cut"
    )
    iterations = []
    with ScratchDir(texts.sparkSession, "decontamination") as scratch:
        while not (iterations and texts.isEmpty()):
            hits = _find_hits(
                texts,
                ["digest", "text"],
                map(shards.index, range(shards.count)),
                scratch,
            )
            texts = scratch.store(
                hits.select("digest", removal).select("digest", "cut.*")
            )
            iterations.append(texts)
        summary = struct(
            F.max("n_words").alias("n_words"),
            F.sum("n_hit").alias("n_hit"),
            min_by("text", "n_words").alias("text"),
        )
        removals = (
            reduce(DataFrame.union, iterations)
            .groupBy("digest")
            .agg(summary.alias("cut"))
        )
        return scratch.keep(removals)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report which words in each document match the benchmark, and which items they match.

    Text is never truncated. Null and empty texts have no words, in either table. Every document
    row produces one output row, including duplicates and rows with a null id. Duplicate items count
    once, and items with a null id produce hits but are not listed. Other columns are ignored. Empty
    ``docs`` produces no rows, and an empty ``benchmark`` produces no hits.

    Args:
        docs: The documents.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        thresholds: Criteria for a match to count.
        id_column: Name of the document id column.
        text_column: Name of the document text column.
        shard_bytes: Bytes of item text per automaton; building one takes about 100 times as much
            memory. Does not affect the result.

    Returns:
        The id column, ``n_words``, ``n_hit``, the ``spans`` of hit words (0-based start, length),
        and the ``item_ids`` as sorted strings.
    """
    rows = _with_text_digest(docs, text_column)
    shards = _BenchmarkShards(benchmark, thresholds, shard_bytes)
    if shards.count == 1:
        rows = rows.withColumns({"spans": lit(None), "items": lit(None)})
    else:
        with ScratchDir(docs.sparkSession, "decontamination") as scratch:
            hits = _find_hits(
                rows, ["digest"], map(shards.index, range(1, shards.count)), scratch
            )
            rows = rows.join(scratch.keep(hits), "digest", "left")
    item_ids = array_union("report.item_ids", coalesce("items", array()))
    return rows.withColumn(
        "report", _build_report_column(shards.index(0), F.col("spans"))
    ).select(
        F.col("row")[id_column].alias(id_column),
        "report.n_words",
        "report.n_hit",
        "report.spans",
        sort_array(array_compact(item_ids)).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    max_hit_share: float = 0.5,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove hit spans and drop documents whose fraction of hit words exceeds ``max_hit_share``.

    Documents without hits, including null and empty ones, pass through unchanged, as do all other
    columns regardless of their names. If removing a span creates a new match, that match is also
    removed, regardless of the number of shards. See ``find_contamination``.
    """
    rows = _with_text_digest(docs, text_column)
    shards = _BenchmarkShards(benchmark, thresholds, shard_bytes)
    if shards.count == 1:
        index = shards.index(0)
        rows = rows.withColumn(
            "cut",
            map_texts(lambda texts: index.value.cut(texts), SPAN_REMOVAL_TYPE, "text"),
        )
    else:
        removals = _remove_spans_across_shards(rows, shards)
        rows = rows.drop("text").join(removals, "digest", "left")
    cleaned_text = coalesce("cut.text", F.col("row")[text_column])
    return (
        rows.filter(
            zeroifnull("cut.n_hit") <= max_hit_share * zeroifnull("cut.n_words")
        )
        .select(F.col("row").withField(f"`{text_column}`", cleaned_text).alias("row"))
        .select("row.*")
    )
