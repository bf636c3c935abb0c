"""Build chat transcripts from event logs using only built-in DataFrame functions.

An event log has ``conv_id``, ``turn`` (the position of the message the event applies to), ``seq`` (the event
order), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message`` starts a message, with partial or complete text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the text and restarts it;
- ``delete`` removes the message, unless a later edit or regeneration restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    floor,
    length,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from stayscore.functions.structs import let
from stayscore.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
KINDS = ("message", "delta", "edit", "regenerate", "delete")

_TRANSCRIPT = ("conv_id", "part")
_MESSAGE = (*_TRANSCRIPT, "turn", "opened")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    return turns.select(
        "conv_id",
        "turn",
        col("turn").alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def format_chats(events: DataFrame, turns_per_part: int | None = 1024) -> DataFrame:
    """Render an event log's final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles are percent-encoded and texts pass
    through ``escape``, so neither can inject a turn delimiter. Loss spans cover only assistant text, in code
    points (``start``, ``end``) and in UTF-8 bytes (``byte_start``, ``byte_end``), with exclusive end offsets.

    The log is shuffled once. Superseded events are dropped using a sort that can spill to disk, so a task
    collects only the text it returns. Conversations are split at multiples of ``turns_per_part`` into parts
    rendered by separate tasks, which bounds row size regardless of conversation length. Concatenating the
    parts in order gives the full transcript. With None, each conversation has a single part, numbered 0.

    Null texts and roles are treated as empty. Null ids form one conversation; null turns and sequence numbers
    sort first. Ties are broken by kind (in ``KINDS`` order), role and text. Events are not deduplicated: a
    duplicate ``message`` adds another message, so call ``distinct`` first on logs with at-least-once delivery.
    Unknown event kinds and extra columns are ignored. A conversation with no messages produces no row.
    """
    return _render_transcripts(
        _resolve_messages(_partition_by_conversation(events, turns_per_part))
    )


def escape(text: Column) -> Column:
    """Add a backslash between each ``<`` and ``|`` separated by zero or more backslashes. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(segment: Column) -> Column:
        role, text = (
            split(substr(segment, lit(len(TURN_START) + 1)), "\n", 2)[i] for i in (0, 1)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span in a transcript, in order."""

    def extract_span(encoded: Column, span: Column) -> Column:
        return unescape(
            substr(encoded, span.byte_start + 1, span.byte_end - span.byte_start).cast(
                "string"
            )
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def _partition_by_conversation(
    events: DataFrame, turns_per_part: int | None
) -> DataFrame:
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    role = coalesce(col("role").cast("string"), lit(""))
    valid_events = events.filter(col("kind").isin(*KINDS))
    normalized = valid_events.withColumns(
        {"part": part, "role": role, "text": text_or_empty()}
    )
    event_log = normalized.select(*_TRANSCRIPT, "turn", "seq", "kind", "role", "text")
    return (
        event_log.repartition(*_TRANSCRIPT)
        if turns_per_part
        else event_log.repartition("conv_id")
    )


def _resolve_messages(events: DataFrame) -> DataFrame:
    """Return one row per non-deleted message, with its first non-empty role and the latest version of its text."""
    kind = col("kind")
    order = ("seq", array_position(lit(list(KINDS)), col("kind")), "role", "text")
    running_window = (
        Window.partitionBy(*_TRANSCRIPT, "turn")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    message_index = count_if(kind == "message").over(running_window)
    numbered = events.withColumns(
        {"step": row_number().over(running_window), "opened": message_index}
    )
    message_window = Window.partitionBy(*_MESSAGE)
    current_events = numbered.withColumns(
        {
            "restart": F.max(when(kind != "delta", col("step")).otherwise(0)).over(
                message_window
            ),
            "role": min_by("role", when(col("role") != "", col("step"))).over(
                message_window
            ),
        }
    ).filter(col("step") >= col("restart"))
    messages = current_events.groupBy(*_MESSAGE).agg(
        coalesce(first("role"), lit("")).alias("role"),
        array_join(sort_array(collect_list(struct("step", "text")))["text"], "").alias(
            "text"
        ),
        bool_or(kind == "delete").alias("deleted"),
    )
    return messages.filter(~col("deleted"))


def _render_transcripts(messages: DataFrame) -> DataFrame:
    escaped = messages.withColumn("text", escape(col("text")))
    formatted_turn = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "text", lit(TURN_END)
    )
    turns = escaped.withColumn("piece", formatted_turn)
    window = (
        Window.partitionBy(*_TRANSCRIPT)
        .orderBy("turn", "opened")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        end = (F.sum(length_fn("piece")).over(window) - len(TURN_END)).cast("int")
        offsets += [
            (end - length_fn("text")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    with_spans = turns.withColumn("span", struct(*offsets))
    return with_spans.groupBy(*_TRANSCRIPT).agg(
        array_join(
            sort_array(collect_list(struct("span", "piece")))["piece"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("role") == "assistant", col("span")))).alias(
            "loss_spans"
        ),
    )
