"""Format multimodal conversations for training, using only column expressions.

Each turn is rendered as ``<turn>role<content>...</turn>`` followed by a newline. Text parts are
inlined, while image, audio and document parts become placeholders such as ``<image/>``. ``&`` and
``<`` are XML-escaped in roles and text, so content cannot be mistaken for a marker.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from linewise.functions.numbers import floor_div
from linewise.operators.blocks import preceding_frame, unbounded_frame

PART_TYPE = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double,"
    " pages: int>"
)
SEGMENT_TURNS = 256

_OPEN = "<turn>"
_CONTENT = "<content>"
_CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    """Escape ``&`` and ``<`` so the text cannot contain a marker. Null becomes an empty string."""
    amp_escaped = replace(coalesce(text, lit("")), lit("&"), lit("&amp;"))
    return replace(amp_escaped, lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


class PartVisitor(ABC):
    """Builds a column expression for a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null and unknown types are treated as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a part with ``uri`` and ``pages``."""


def _make_piece(
    kind: str, rendered: Column, uri: Column | None = None, tokens: Column | int = 0
) -> Column:
    return struct(
        lit(kind).alias("type"),
        rendered.alias("written"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("bigint").alias("tokens"),
    )


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to its rendered text, URI and attachment token count.

    An attachment with an unknown or zero size counts as one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    @staticmethod
    def _attachment(kind: str, part: Column, tokens: Column) -> Column:
        return _make_piece(kind, lit(f"<{kind}/>"), part["uri"], tokens)

    @staticmethod
    def _units(amount: Column) -> Column:
        return greatest(ceil(amount).try_cast("int"), lit(1)).cast("bigint")

    def text(self, part: Column) -> Column:
        """Render the escaped text."""
        return _make_piece("text", escape(part["text"]))

    def image(self, part: Column) -> Column:
        """Count one token per square patch."""
        n_cols, n_rows = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._attachment("image", part, n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        """Count tokens by duration."""
        tokens = self._units(part["seconds"] * self.tokens_per_second)
        return self._attachment("audio", part, tokens)

    def document(self, part: Column) -> Column:
        """Count tokens by page."""
        return self._attachment(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )


def _build_turn_pieces(visitor: PartVisitor) -> Column:
    header = concat(lit(_OPEN), escape(col("role")), lit(_CONTENT))
    content = coalesce(transform("parts", lambda part: visitor.visit(part)), array())
    return concat(
        array(_make_piece("open", header)),
        content,
        array(_make_piece("close", lit(_CLOSE))),
    )


def format_conversations(
    turns: DataFrame,
    *,
    visitor: PartFlattener = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render each conversation as text, along with its loss mask and attachments.

    Conversations are split into segments of ``segment_turns`` turn numbers so that very long ones
    are spread across tasks. Concatenating the segments in order yields the full text.

    Every row is a turn; duplicates are kept. Turns are ordered by number (nulls last), with ties
    broken by role and parts. Null roles, texts and part lists are treated as empty, and text is
    never truncated. Rows with a null ``conv_id`` form a single conversation. Other columns are
    ignored, and empty input produces no rows.

    Args:
        turns: ``conv_id``, an integer ``turn``, ``role``, and ``parts``, an array of ``PART_TYPE``.
        visitor: Flattens the parts.
        trained_roles: Roles whose text parts contribute to the loss.
        segment_turns: Size of the range of turn numbers in each segment.

    Returns:
        ``conv_id``, ``segment`` (0-based), ``n_segments``, ``n_turns``, ``formatted``,
        ``loss_spans`` (start, length), ``attachments`` (start, type, uri, tokens) in placeholder
        order, and ``attachment_tokens``. Start positions are 0-based code point offsets.
    """
    bucket = floor_div(col("turn").cast("bigint"), segment_turns).alias("bucket")
    # A struct key makes the join below null-safe and lets it reuse the same shuffle.
    turns = turns.select(
        struct("conv_id", bucket).alias("key"), "turn", "role", "parts"
    )
    conversation_window = Window.partitionBy("key.conv_id").orderBy(
        asc_nulls_last("key.bucket")
    )
    segments = turns.select("key").distinct()
    segments = segments.withColumns(
        {
            "segment": row_number().over(conversation_window) - 1,
            "n_segments": count("*").over(unbounded_frame(conversation_window)),
        }
    )

    segment_window = Window.partitionBy("key")
    rank = row_number().over(
        segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    start_offset = F.sum("length").over(
        preceding_frame(segment_window.orderBy("rank", "place"))
    )
    pieces = (
        turns.withColumn("rank", rank)
        .select(
            "key",
            "rank",
            "role",
            posexplode(_build_turn_pieces(visitor)).alias("place", "it"),
        )
        .select(
            "key", "rank", "role", "place", "it.*", length("it.written").alias("length")
        )
        .filter(col("length") > 0)
        .withColumn("start", zeroifnull(start_offset).cast("int"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_trained = (col("type") == "text") & col("role").isin(*trained_roles)
    return (
        pieces.groupBy("key")
        .agg(
            F.max("rank").cast("bigint").alias("n_turns"),
            array_join(collect_sorted(lit(True), "written")["written"], "").alias(
                "formatted"
            ),
            collect_sorted(is_trained, "length").alias("loss_spans"),
            collect_sorted(col("tokens") > 0, "type", "uri", "tokens").alias(
                "attachments"
            ),
            F.sum("tokens").alias("attachment_tokens"),
        )
        .join(segments.hint("shuffle_hash"), "key")
        .select(
            "key.conv_id",
            "segment",
            "n_segments",
            "n_turns",
            "formatted",
            "loss_spans",
            "attachments",
            "attachment_tokens",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text), leaving placeholders in the text."""
    raw_turns = F.filter(split(formatted, _CLOSE), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _CONTENT, 1), lit(len(_OPEN) + 1))
        text = split_part(turn, lit(_CONTENT), lit(2))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(raw_turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text in the loss spans, unescaped and concatenated without a separator."""
    texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(array_join(texts, ""))


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and compute checksums for reconciliation with the source turns.

    A checksum needs the full text in one row, so this is the only step that reassembles
    multi-segment conversations. Single-segment conversations are not shuffled.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
        ``loss_chars`` and ``loss_sha256`` (of the text in the loss spans), and ``formatted_chars``.
    """
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    parsed = segments.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        "n_segments",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("dialogue"),
        extract_loss_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    is_single_segment = col("n_segments") == 1
    sorted_segments = sort_array(collect_list(struct("segment", "dialogue", "trained")))
    merged = (
        parsed.filter(~is_single_segment)
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *[
                array_join(sorted_segments[name], "").alias(name)
                for name in ("dialogue", "trained")
            ],
        )
    )
    return merged.union(parsed.filter(is_single_segment).select(merged.columns)).select(
        "conv_id",
        "n_turns",
        sha2("dialogue", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
