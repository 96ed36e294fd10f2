"""Chat formatting for conversations whose turns are lists of typed content parts.

A turn is rendered as ``<turn>role``, a line feed, its parts in order, ``</turn>`` and another line
feed. Text is unchanged except that ``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;``. Every
control token starts with ``<``, so text cannot inject one, and the escaping is reversible. An
image, audio or document part becomes a placeholder such as ``<image/>``, with its URI and expanded
token count listed alongside the text. Only DataFrame functions are used.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import word_count

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TURN_START, TURN_END = "<turn>", "</turn>\n"

_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "&#10;"}


class PartVisitor(ABC):
    """Visitor that builds a column expression for a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type, treating null or unknown types as text."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Visitor that renders a content part and counts the tokens a model will see for it.

    Attachments with a missing or non-positive size default to ``unknown_tokens``. Text uses its
    word count unless ``text_tokens`` supplies a more accurate expression.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    unknown_tokens: int = 256
    text_tokens: Callable[[Column], Column] = word_count

    def text(self, part: Column) -> Column:
        return _make_piece(
            _escape(part["text"], _TEXT_ESCAPES), self.text_tokens(part["text"]), "text"
        )

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _positive_int_or_null(part[dim]) / self.patch_pixels
            for dim in ("width", "height")
        )
        return self._placeholder("image", part, F.ceil(patches_x) * F.ceil(patches_y))

    def audio(self, part: Column) -> Column:
        num_tokens = F.ceil(
            _positive_int_or_null(part["seconds"]) * self.tokens_per_second
        )
        return self._placeholder("audio", part, num_tokens)

    def document(self, part: Column) -> Column:
        num_tokens = (
            _positive_int_or_null(part["pages"]).cast("long") * self.tokens_per_page
        )
        return self._placeholder("document", part, num_tokens)

    def _placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        num_tokens = F.coalesce(num_tokens, F.lit(self.unknown_tokens))
        return _make_piece(F.lit(f"<{part_type}/>"), num_tokens, part_type, part["uri"])


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each plain-text turn's ``text`` in a single part."""
    part = F.struct(F.lit("text"), F.col("text"), *(F.lit(None) for _ in range(5)))
    return turns.withColumn("parts", F.array(part.cast(PART_SCHEMA)))


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    loss_role: str = "assistant",
    chunk_turns: int = 64,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Returns one row per ``conv_id`` and ``chunk`` of ``chunk_turns`` turn numbers, so that no task
    has to hold an arbitrarily long conversation. Concatenating the chunks in order, nulls last,
    gives the full text. Output columns:

    * ``formatted``: the rendered text, with no parts truncated;
    * ``loss_spans``: ``start`` and ``end`` of each text part from ``loss_role``;
    * ``attachments``: ``type``, ``uri``, ``start`` and ``tokens`` of each placeholder, in order;
    * ``expanded_tokens``: the token count of all parts, plus one per turn marker.

    Offsets are zero-based code point positions in ``formatted``. Turns are sorted by number, nulls
    last, then by role and content; duplicate rows become duplicate turns. Null roles, texts and
    part lists are treated as empty, and null IDs form one conversation. Other columns are ignored.
    Empty input produces an empty result.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(TURN_START), _escape(role, _ROLE_ESCAPES), F.lit("\n"))
    content = F.transform(
        F.coalesce("parts", F.array()), lambda part: flattener.visit(part)
    )
    flattened = turns.select(
        "conv_id",
        F.expr(f"turn div {chunk_turns}").alias("chunk"),
        "turn",
        role.alias("role"),
        F.concat_ws("", F.col("parts.text")).alias("said"),
        F.concat(_make_marker(header), content, _make_marker(F.lit(TURN_END))).alias(
            "pieces"
        ),
    )

    chunk_window = Window.partitionBy("conv_id", "chunk")
    turn_rank = F.row_number().over(
        chunk_window.orderBy(F.asc_nulls_last("turn"), "role", "said", "pieces")
    )
    length = F.length("piece.written")
    end = F.sum(length).over(chunk_window.orderBy("place", "piece_no"))
    pieces_with_offsets = (
        flattened.withColumn("place", turn_rank)
        .select("*", F.posexplode("pieces").alias("piece_no", "piece"))
        .select("*", "piece.*", (end - length).alias("start"), end.alias("end"))
    )

    def collect_ordered(value: Column, condition: Column) -> Column:
        entry = F.when(condition, F.struct("place", "piece_no", value.alias("value")))
        return F.sort_array(F.collect_list(entry))["value"]

    is_loss_span = (F.col("role") == loss_role) & (F.col("type") == "text")
    is_attachment = ~F.col("type").isin("text", "marker")
    return pieces_with_offsets.groupBy("conv_id", "chunk").agg(
        F.array_join(collect_ordered(F.col("written"), F.lit(True)), "").alias(
            "formatted"
        ),
        collect_ordered(F.struct("start", "end"), is_loss_span).alias("loss_spans"),
        collect_ordered(
            F.struct("type", "uri", "start", "tokens"), is_attachment
        ).alias("attachments"),
        F.sum("tokens").alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(header_and_body: Column) -> Column:
        role = F.substr(header_and_body[0], F.lit(len(TURN_START) + 1))
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(header_and_body[1], _TEXT_ESCAPES).alias("text"),
        )

    raw_turns = F.array_remove(F.split(formatted, TURN_END), "")
    return F.transform(
        F.transform(raw_turns, lambda turn: F.split(turn, "\n", 2)), parse_turn
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the text covered by the loss spans, without separators, and unescape it."""
    span_texts = F.transform(
        spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return _unescape(F.array_join(span_texts, ""), _TEXT_ESCAPES)


def audit_conversations(chunks: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from chunks to verify formatting is lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed; ``loss_chars``
    and ``loss_sha256`` cover the text in the loss spans. Partial SHA-256 digests can't be merged,
    so unlike formatting, this audit requires each conversation's text to fit in a single value.
    """
    parsed_chunks = chunks.select(
        "conv_id",
        "chunk",
        F.length("formatted").alias("chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("masked"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )

    def compute_digest(text: Column) -> Column:
        entries = F.collect_list(
            F.struct(F.isnull("chunk"), "chunk", text.alias("text"))
        )
        return F.sha2(F.array_join(F.sort_array(entries)["text"], ""), 256)

    return parsed_chunks.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        compute_digest(F.col("masked")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _make_piece(
    text: Column, num_tokens: Column, part_type: str, uri: Column | None = None
) -> Column:
    return F.struct(
        text.alias("written"),
        num_tokens.cast("long").alias("tokens"),
        F.lit(part_type).alias("type"),
        F.lit(uri).cast("string").alias("uri"),
    )


def _make_marker(text: Column) -> Column:
    return F.array(_make_piece(text, F.lit(1), "marker"))


def _positive_int_or_null(value: Column) -> Column:
    """Return the value if it is positive and within the int32 range, otherwise null."""
    return F.when((value > 0) & (value < 2**31), value)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text
