"""Format conversations with typed content parts for training, using only built-in Spark functions.

Each message has ``parts``, an array of structs with a ``type`` and any of the `PART_FIELDS`. A visitor
converts each part into output pieces: escaped text, or a numbered placeholder for an attachment.

    <turn user>What is this? <image 1></turn>
    <turn assistant>A cat &amp; a dog.</turn>

``&``, ``<`` and ``>`` are escaped in roles and text so that they cannot be mistaken for markers.
`unescape` restores the original values exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators import joins
from reelkin.operators.joins import SkewAwareLayout, lookup_join, spread
from reelkin.sources.scratch import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_START = "<turn "
TURN_END = "</turn>\n"

# Maximum number of messages per output row.
SEGMENT_TURNS = 256

# Conversations that exceed this text size or the hot-key row threshold are split across tasks.
LONG_CONVERSATION_BYTES = 16 << 20

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    """Escape the characters in `text` that are reserved for markup."""
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), _ESCAPES, text)


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair[::-1])), _ESCAPES[::-1], text
    )


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only message."""
    return F.array(F.named_struct(F.lit("type"), F.lit("text"), F.lit("text"), text))


def _build_piece(
    kind: str, n_tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    """Build an output piece. Null text marks a placeholder that is numbered later."""
    null_string = F.lit(None).cast("string")
    return F.struct(
        F.lit(kind).alias("kind"),
        (null_string if text is None else text).alias("text"),
        (null_string if uri is None else uri).alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each part type into output pieces with estimated token counts.

    A null or non-positive size counts as one unit (an image patch, audio token or page). Text tokens are
    estimated from byte length. To support another type, subclass and add a ``visit_TYPE`` method.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1_024
    bytes_per_token: int = 4

    def visit(self, part: Column) -> Column:
        """Return the array of pieces for a part. Null or unknown types are treated as text."""
        kinds = [
            name.removeprefix("visit_")
            for name in dir(self)
            if name.startswith("visit_")
        ]
        pieces = self.visit_text(part)
        for kind in kinds:
            if kind != "text":
                pieces = F.when(
                    part["type"] == kind, getattr(self, f"visit_{kind}")(part)
                ).otherwise(pieces)
        return pieces

    def visit_text(self, part: Column) -> Column:
        return F.array(self.text_piece("text", part["text"]))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, self._units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        """Return a placeholder followed by the part's text (a caption, transcript or excerpt)."""
        return F.array(
            _build_piece(kind, n_tokens, uri=part["uri"]),
            self.text_piece("caption", part["text"]),
        )

    def text_piece(self, kind: str, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        return _build_piece(
            kind, F.ceil(F.octet_length(text) / self.bytes_per_token), escape(text)
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def _normalize_parts(messages: DataFrame) -> Column:
    """Conform ``parts`` to the `PART_FIELDS` schema, replacing a null array with an empty one."""
    input_fields = messages.schema["parts"].dataType.elementType.names

    def normalize_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else F.lit(None)
            for name in PART_FIELDS
        }
        return F.struct(
            *(
                fields[name].try_cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    return F.coalesce(F.transform("parts", normalize_part), F.array())


def _partition_by_conversation(messages: DataFrame) -> SkewAwareLayout:
    """Repartition regular conversations by ``conv_id``; oversized ones are not repartitioned by key."""
    n_bytes = F.aggregate(
        "parts.text",
        F.lit(0),
        lambda acc, text: acc + F.zeroifnull(F.octet_length(text)),
    )
    # Wrap the id in a struct to get a null-safe join key.
    keyed = messages.withColumn("key", F.struct("conv_id"))
    sizes = keyed.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum(n_bytes).alias("n_bytes")
    )
    is_oversized = (
        f"n_rows > {joins.HOT_KEY_ROWS} OR n_bytes > {LONG_CONVERSATION_BYTES}"
    )
    hot_keys = materialize(sizes.filter(is_oversized).select("key"))
    if hot_keys.isEmpty():
        return SkewAwareLayout("conv_id", spread(messages, "conv_id"), None)
    regular, hot = (
        lookup_join(keyed, hot_keys, "key", how).drop("key")
        for how in ("left_anti", "left_semi")
    )
    return SkewAwareLayout("conv_id", spread(regular, "conv_id"), hot)


def _message_sort_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("parts")]


def _add_positions(
    visitor: PartVisitor, messages: DataFrame, *within: str
) -> DataFrame:
    """Add each message's ``pieces``, 1-based ``position`` and count of preceding ``placeholders``."""
    pieces = F.concat(
        F.array(
            _build_piece(
                "start",
                F.lit(1),
                F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(">")),
            )
        ),
        F.flatten(F.transform("parts", lambda part: visitor.visit(part))),
        F.array(_build_piece("end", F.lit(1), F.lit(TURN_END))),
    )
    window = Window.partitionBy("conv_id", *within).orderBy(*_message_sort_order())
    running_total = F.sum("n_own").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        messages.withColumn("pieces", pieces)
        .withColumn(
            "n_own", F.expr("size(filter(pieces, piece -> piece.text IS NULL))")
        )
        .withColumns(
            {
                "position": F.row_number().over(window),
                "placeholders": running_total - F.col("n_own"),
            }
        )
    )


def _add_positions_by_range(visitor: PartVisitor, messages: DataFrame) -> DataFrame:
    """Apply `_add_positions` per range partition, then offset by the totals of preceding ranges.

    A unique row id breaks ties so that duplicate messages can also be split across ranges.
    """
    with_ids = materialize(
        messages.withColumn("serial", F.monotonically_increasing_id())
    )
    ranges = with_ids.repartitionByRange("conv_id", *_message_sort_order(), "serial")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))
    numbered = materialize(
        _add_positions(visitor, spread(ranges, "range"), "range").drop("parts")
    )

    totals = {"position": F.count("*"), "placeholders": F.sum("n_own")}
    window = Window.partitionBy("conv_id").orderBy("range")
    key = F.struct("conv_id", "range").alias("key")
    preceding = F.struct(
        *(
            (F.sum(total).over(window) - total).alias(name)
            for name, total in totals.items()
        )
    )
    offsets = (
        numbered.groupBy("conv_id", "range")
        .agg(preceding.alias("earlier"))
        .select(key, "earlier")
    )
    joined = lookup_join(numbered.select("*", key), materialize(offsets), "key")
    return joined.withColumns(
        {name: F.col(name) + F.col("earlier")[name] for name in totals}
    )


def _build_segments(trained_role: str, numbered: DataFrame) -> DataFrame:
    message_cols = ["conv_id", "position", "placeholders", "role"]
    window = Window.partitionBy("conv_id", "segment").orderBy("position", "pos")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_placeholder = F.col("text").isNull()
    placeholder_number = F.first("placeholders").over(window) + F.count_if(
        is_placeholder
    ).over(window)
    pieces = (
        numbered.select(*message_cols, F.posexplode_outer("pieces"))
        .selectExpr(
            *message_cols,
            f"(position - 1) DIV {SEGMENT_TURNS} AS segment",
            "pos",
            "col.*",
        )
        .withColumn("number", F.when(is_placeholder, placeholder_number))
        .withColumn(
            "text", F.coalesce("text", F.format_string("<%s %d>", "kind", "number"))
        )
        .withColumn("length", F.length("text"))
        .withColumn(
            "start", (F.sum("length").over(window) - F.col("length")).cast("int")
        )
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    is_nonempty = F.col("length") > 0
    in_loss_mask = (
        is_nonempty & (F.col("kind") == "text") & (F.col("role") == trained_role)
    )
    return pieces.groupBy("conv_id", "segment").agg(
        F.count_if(F.col("pos") == 0).alias("n_turns"),
        F.array_join(collect_sorted(is_nonempty, "text")["text"], "").alias(
            "formatted"
        ),
        collect_sorted(in_loss_mask, "length").alias("loss_spans"),
        collect_sorted(
            F.isnotnull("number"), "length", "number", "kind", "uri", "n_tokens"
        ).alias("attachments"),
        F.try_sum("n_tokens").alias("n_tokens"),
    )


def build_formatted_layout(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> SkewAwareLayout:
    """Return the `format_conversations` rows as a layout that keeps each regular conversation co-located."""
    role = F.coalesce("role", F.lit(""))
    parts = _normalize_parts(messages)
    layout = _partition_by_conversation(
        messages.select("conv_id", "turn", role.alias("role"), parts.alias("parts"))
    )
    numbered = layout.map(
        partial(_add_positions, visitor), partial(_add_positions_by_range, visitor)
    )
    return numbered.map(partial(_build_segments, trained_role))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format materialized ``conv_id, turn, role, parts`` rows for training. Other columns are ignored.

    Returns ``conv_id, segment, n_turns, formatted, loss_spans, attachments, n_tokens``. A segment holds up
    to `SEGMENT_TURNS` messages regardless of turn numbers, so most conversations produce one row. Longer
    ones span several rows ordered by ``segment``, with placeholder numbering continuing across them.
    ``loss_spans`` locates the text parts of `trained_role`. ``attachments`` locates the placeholders and
    includes their ``uri`` and expanded ``n_tokens``. Offsets are 0-based code points within each row.

    Null roles, texts and parts arrays are treated as empty. Rows with a null ``conv_id`` form one
    conversation, and null turns sort last. Rows with the same turn are all kept, ordered by role and
    content. Regular conversations are shuffled once; oversized ones are split across tasks.
    """
    return build_formatted_layout(messages, visitor, trained_role).rows


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse a formatted string into unescaped ``role, text`` structs, one per turn, dropping placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ">", 1)
        body = F.regexp_replace(F.substr(turn, F.length(header) + 2), "<[^>]*>", "")
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text(
    formatted: str = "formatted", spans: str = "loss_spans"
) -> Column:
    """Concatenate and unescape the text covered by the loss mask, without separators."""
    span_texts = F.transform(
        spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(F.array_join(span_texts, ""))


def parse_segments(segments: DataFrame) -> DataFrame:
    """Parse each formatted segment into its counts, ``trained`` text and ``transcript``.

    The transcript contains each turn's role and text, each followed by a newline.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return segments.withColumns(
        {"turns": parse_turns(), "trained": extract_trained_text()}
    ).select(
        *("conv_id", "segment", "trained", "n_tokens"),
        F.array_join(lines, "").alias("transcript"),
        F.array_size("turns").alias("n_turns"),
        F.length("trained").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        F.array_size("attachments").alias("n_attachments"),
    )


def aggregate_by_conversation(
    parsed: DataFrame, turns_digest: Column, loss_digest: Column
) -> DataFrame:
    """Sum the `parse_segments` counts and evaluate the two digest aggregates for each conversation."""
    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        turns_digest.alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        loss_digest.alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_attachments").alias("n_attachments"),
        F.try_sum("n_tokens").alias("n_tokens"),
    )


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute digests from formatted segments to validate each conversation against its source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_attachments,
    n_tokens``. The digests cover the transcript and the trained text. Unlike formatting, this requires
    each conversation to fit in one row; use `chat_audit.round_trip_digests` for larger ones.
    """
    ordered = F.sort_array(F.collect_list(F.struct("segment", "transcript", "trained")))
    digests = (
        F.sha2(F.array_join(ordered[field], ""), 256)
        for field in ("transcript", "trained")
    )
    return aggregate_by_conversation(parse_segments(segments), *digests)
