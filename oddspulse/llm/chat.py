"""Build training text from chat event logs: resolve events into final messages, then render them with a loss mask.

An event log has the columns conv_id, seq (the event order), message (the position of the target message
in the conversation), kind, role and text. The event kinds are:

    message      starts a message, with its role and optional text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the text and restarts the message, with optional text
    delete       removes the message until it is started, edited or regenerated again

Conversation length is unbounded, so each one is processed and stored in parts with a bounded number of
messages. Its text is the concatenation of its parts in order. Nearly all conversations have a single part.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.llm.corpus import text_or_empty
from oddspulse.operators.ordered import with_running_columns, row_number

# Tie-break order for events with the same sequence number.
KINDS = ("message", "regenerate", "edit", "delta", "delete")
MESSAGES_PER_PART = 1_024
PREFIX_LENGTH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as start, role, separator, text, end.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash is inserted
    after the first character of each marker and each `reserved` control string.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )
        markers = self.controls[:3]
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        if len(set(markers)) < 3 or any(
            a.startswith(b) or b.startswith(a) for a in markers for b in suffixes
        ):
            raise ValueError(
                "the three markers must differ and must not be able to overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)\\|(?={'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (role, text) structs, one per turn."""

        def split_turn(turn: Column) -> Column:
            return F.split(
                F.substr(turn, F.lit(len(self.start) + 1)), re.escape(self.separator)
            )

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.transform(
                F.array_remove(F.split(formatted, re.escape(self.end)), ""), split_turn
            ),
            parse_turn,
        )

    def text_under(self, spans: Column, formatted: Column) -> Column:
        """Extract, unescape and concatenate the given spans of rendered text."""
        span_texts = F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["length"])
            ),
        )
        return F.concat_ws("", span_texts)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render the output of `resolve_messages` as (conv_id, part, formatted, loss_spans) rows, using one shuffle.

    Each loss span (start, length) covers the text of one message with a role in `loss_roles`, in zero-based code points.
    Conversations with no resolved messages produce no rows.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.separator)
    )
    messages = resolve_messages(events, messages_per_part).withColumn(
        "body", template.escape(F.col("text"))
    )
    messages = messages.withColumn(
        "turn", F.concat(header, "body", F.lit(template.end))
    )
    end_offset = F.sum(F.length("turn")).over(
        Window.partitionBy("conv_id", "part").orderBy("message")
    )
    start = (end_offset - len(template.end) - F.length("body")).cast("int")
    span = F.when(
        F.col("role").isin(*loss_roles),
        F.struct(start.alias("start"), F.length("body").alias("length")),
    )
    return (
        messages.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            F.concat_ws(
                "", F.sort_array(F.collect_list(F.struct("message", "turn")))["turn"]
            ).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def resolve_messages(
    events: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return the final state of each message as (conv_id, part, message, role, text) rows.

    Events are deduplicated, and unknown kinds and other columns are ignored. Sequence number ties are broken
    by `KINDS` order and then by text. Null sequence and message numbers sort first. A null kind defaults to
    `message` and a null text to empty. The role is the first non-null one, or empty if there is none. Events
    with a null conv_id form a single conversation. Empty input returns no rows.
    """
    event_log = events.select(
        "conv_id",
        F.floor(F.col("message") / messages_per_part).alias("part"),
        "message",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        "role",
        text_or_empty().alias("text"),
    )
    event = F.struct(
        "seq", F.array_position(F.lit(list(KINDS)), F.col("kind")), "text", "role"
    )
    event_log = _deduplicate_events(
        event_log.filter(F.col("kind").isin(*KINDS)).withColumn("event", event)
    )
    # Events before the last non-delta event are superseded, so they are never collected.
    newest_first = Window.partitionBy("conv_id", "part", "message").orderBy(
        F.desc("event")
    )
    later_resets = F.count_if(F.col("kind") != "delta").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_role = F.min_by("role", F.when(F.col("role").isNotNull(), F.col("event")))
    return (
        event_log.withColumn("live", later_resets == 0)
        .groupBy("conv_id", "part", "message")
        .agg(
            F.coalesce(first_role, F.lit("")).alias("role"),
            F.concat_ws(
                "",
                F.sort_array(F.collect_list(F.when(F.col("live"), F.col("event"))))[
                    "text"
                ],
            ).alias("text"),
            F.bool_or(F.col("live") & (F.col("kind") == "delete")).alias("deleted"),
        )
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one `message` event per row.

    Rows are ordered by turn (nulls last), then by role, text prefix and text hash.
    Duplicate rows are kept as separate messages.
    """
    sort_keys = [
        F.col("turn").isNull(),
        "turn",
        "role",
        F.left("text", F.lit(PREFIX_LENGTH)),
        F.xxhash64("text"),
    ]
    turns = turns.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    numbered_df = with_running_columns(
        turns, ["conv_id"], sort_keys, {"seq": row_number()}
    )
    message = (F.col("seq") - 1).alias("message")
    return numbered_df.select(
        "conv_id", "seq", message, F.lit("message").alias("kind"), "role", "text"
    )


def _deduplicate_events(event_log: DataFrame) -> DataFrame:
    """Drop duplicate events, leaving the log partitioned and sorted as `resolve_messages` requires.

    The window only requires each part's events to be co-located, so a log that is already partitioned by
    conversation is not shuffled again.
    """
    window = Window.partitionBy("conv_id", "part").orderBy("message", F.desc("event"))
    same_message, same_event = (
        F.col(name).eqNullSafe(F.lag(name).over(window))
        for name in ("message", "event")
    )
    return event_log.withColumn("repeated", same_message & same_event).filter(
        ~F.col("repeated")
    )
