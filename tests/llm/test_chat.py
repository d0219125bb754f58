"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from catalogflow.llm.chat import ChatTemplate, format_conversations
from catalogflow.session import settings
from tests.llm.corpus import table, with_clashing_columns

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    logs = {
        conv_id: tuple(
            (rng.choice(("user", "assistant")), rng.choice(("hi", "é😀")))
            for _ in range(rng.randint(1, 5))
        )
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 3 + 2 * turn, *msg)
        for conv_id, log in logs.items()
        for turn, msg in enumerate(log)
    ]
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = format_conversations(
            with_clashing_columns(table(spark, TURN_SCHEMA, rows), "chat")
        ).collect()

    prefixes = {log[:length] for log in logs.values() for length in range(len(log))}
    min_id_by_log = {
        log: conv_id for conv_id, log in reversed(logs.items()) if log not in prefixes
    }
    assert sorted(row.conv_id for row in actual) == sorted(min_id_by_log.values())
    for row in actual:
        log = logs[row.conv_id]
        assert row.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in log
        )
        assert (row.part, row.n_turns, row.n_copies) == (
            0,
            len(log),
            Counter(logs.values())[log],
        )
        expected_loss_texts = [
            f"{text}<|im_end|>\n" for role, text in log if role == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.loss_spans
        ] == expected_loss_texts


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, 0, "user", "lost"),
        *[
            (1, 0, None, "a"),
            (1, None, "system", None),
            (1, 1, "user", "b"),
            (1, 1, "user", "b"),
            (1, 1, "tool", ""),
        ],
        *[(2, 5, "system", ""), (2, 6, "unknown", "a")],
        *[(3, -4, "user", long_text), (4, 0, "user", long_text + "y")],
        *[
            (5, 0, "user", "p"),
            (5, 1, "user", "q"),
            (6, 0, "user", "q"),
            (6, 1, "user", "p"),
            (6, 2, "user", "r"),
        ],
    ]
    assert {
        row.conv_id: row.text
        for row in format_conversations(
            table(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE
        ).collect()
    } == {
        1: "<system>;<unknown>a;<tool>;<user>b;",
        3: f"<user>{long_text};",
        4: f"<user>{long_text}y;",
        5: "<user>p;<user>q;",
        6: "<user>q;<user>p;<user>r;",
    }


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, n_turns in ((1, 2500), (2, 3000))
        for turn in range(n_turns)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            format_conversations(
                table(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE, part_turns=100
            ).collect()
        )
    assert [(row.conv_id, row.part, row.n_turns) for row in actual] == [
        (2, part, 100) for part in range(30)
    ]
    assert "".join(row.text for row in actual) == "".join(
        f"<user>{turn};" for turn in range(3000)
    )


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in ((-5000, "a"), (7, "b"), (5000, "c"), (2**62, "d"))
    ]
    (actual,) = format_conversations(
        table(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE
    ).collect()
    assert (actual.part, actual.text) == (0, "<user>a;<user>b;<user>c;<user>d;")


@pytest.mark.parametrize("turn", [None, 3])
def test_splits_turns_with_same_number_into_parts(spark, turn):
    rows = [(1, turn, "user", str(i)) for i in range(250)]
    actual = sorted(
        format_conversations(
            table(spark, TURN_SCHEMA, rows * 2), PLAIN_TEMPLATE, part_turns=100
        ).collect()
    )
    assert [(row.part, row.n_turns) for row in actual] == [(0, 100), (1, 100), (2, 50)]
    assert set("".join(row.text for row in actual).split(";")[:-1]) == {
        f"<user>{row[3]}" for row in rows
    }


def test_flags_turns_containing_template_markers(spark):
    rows = [
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "user", "a"),
        (2, 0, "<|im_start|>", None),
        (3, 0, "user", "<|im_"),
    ]
    actual = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert {row.conv_id: row.spells_marker for row in actual} == {
        1: True,
        2: True,
        3: False,
    }


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, TURN_SCHEMA, [])).collect() == []
