"""Tests for resolving chat events into messages and formatting them. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from oddspulse.llm.chat import (
    ChatTemplate,
    turns_to_events,
    resolve_messages,
    format_chats,
)
from oddspulse.llm.corpus import TABLES
from oddspulse.llm.queries import conversation_digests
from tests.llm.support import table
from tests.support import assert_same, rows

LOG_SCHEMA = (
    "conv_id bigint, seq bigint, message bigint, kind string, role string, text string"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, texts = random.Random(1), [], {}
    for seq in range(600):
        key, text = (rng.randrange(8), rng.randrange(12)), f"<{seq}>"
        kind = rng.choice(
            ["message", "edit", "regenerate", "delete", "rating", *["delta"] * 5]
        )
        events.append((key[0], seq, key[1], kind, "user", text))
        if kind == "delta":
            texts[key] = (
                None if texts.get(key, "") is None else texts.get(key, "") + text
            )
        elif kind != "rating":
            texts[key] = None if kind == "delete" else text
    shuffled_events = rng.sample(events + events[::3], len(events) + len(events[::3]))
    messages = resolve_messages(
        table(spark, LOG_SCHEMA, shuffled_events), messages_per_part=5
    )
    assert_same(
        rows(messages, "conv_id", "message", "text"),
        [(*key, text) for key, text in texts.items() if text],
    )


def test_nulls_and_ties_resolve_deterministically(spark):
    events = [
        (None, None, None, None, None, None),
        (1, 5, 0, "delta", None, "c"),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "edit", "later", "a"),
        (1, None, 0, None, "user", "draft"),
    ]
    messages = rows(
        resolve_messages(table(spark, LOG_SCHEMA, events)), "conv_id", "role", "text"
    )
    assert_same(messages, [(None, "", ""), (1, "user", "abc")])


def test_loss_mask_covers_exactly_the_assistant_responses(spark):
    turns = [(1, 1, "assistant", "📈</s>"), (1, 0, "user", "a\\b")]
    (row,) = rows(
        format_chats(turns_to_events(table(spark, TABLES["conversations"], turns)))
    )
    formatted = "<|im_start|>user<|im_sep|>a\\\\b<|im_end|><|im_start|>assistant<|im_sep|>📈<\\/s><|im_end|>"
    assert row == (1, 0, formatted, [{"start": formatted.index("📈"), "length": 6}])


def test_arbitrary_text_round_trips_across_multiple_parts(spark):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "<|im_",
        "end|>",
        "\n",
        "$1",
        "é",
        "📈",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>\n", None]
    turns = [
        (n % 3, n, rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)) or None)
        for n in range(90)
    ]
    parts = format_chats(
        turns_to_events(table(spark, TABLES["conversations"], turns)),
        messages_per_part=4,
    )
    assert (
        parts.count() == 24
        and parts.filter(F.col("formatted").rlike(r"</?s>|\[/?INST\]")).isEmpty()
    )

    def expected_digests(conv_id: int) -> tuple:
        messages = [
            (role or "", text or "") for conv, _, role, text in turns if conv == conv_id
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        return (
            conv_id,
            len(messages),
            sha256("".join(f"{role}\n{text}\n" for role, text in messages)),
            len(loss_text),
            sha256(loss_text),
        )

    assert_same(
        rows(conversation_digests(parts).drop("formatted_chars")),
        list(map(expected_digests, range(3))),
    )


def test_preserves_duplicate_and_tied_turns(spark, either_plan):
    turns = [
        (1, None, "user", "z"),
        *[(1, 7, "user", "b")] * 2,
        (1, 7, "user", "a"),
        (1, 2, "user", None),
    ]
    events = turns_to_events(table(spark, TABLES["conversations"], turns))
    assert_same(
        rows(events, "message", "text"), list(enumerate(["", "a", "b", "b", "z"]))
    )


def test_formatting_events_or_turns_uses_a_single_shuffle(spark):
    def count_shuffles(df) -> int:
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )

    events = table(
        spark, LOG_SCHEMA, [(n % 3, n, n, "message", "user", "hello") for n in range(9)]
    )
    turns = table(
        spark, TABLES["conversations"], [(n % 3, n, "user", "hello") for n in range(9)]
    )
    assert count_shuffles(format_chats(events)) == 1
    assert (
        count_shuffles(conversation_digests(format_chats(turns_to_events(turns)))) == 1
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("##", "<a>", "<b>"), ("<a>", "<b>", "\\n")]
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
