"""Tests for expanding conversations into training examples. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from starmart.llm.chat import audit_examples, expand_conversations, parse_turns
from tests.comparison import assert_rows
from tests.llm.corpora import digest, with_conflicting_columns


def turns(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def expected_audit(conversations):
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hello 😀"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    turns_df = turns(spark, ((1, i, *turn) for i, turn in enumerate(messages)))
    first, second = expand_conversations(turns_df).orderBy("example").collect()
    assert (
        first.text
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello 😀</turn>\n"
    )
    assert second.text.startswith(first.text)
    loss_targets = [
        (row.text[row.loss_start : row.loss_end], row.is_last)
        for row in (first, second)
    ]
    assert loss_targets == [("Hello 😀", False), ("Ciao", True)]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "\n",
        "$1",
        "😀",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 25))
        ]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    rng.shuffle(rows)
    examples_df = expand_conversations(turns(spark, rows), examples_per_task=3)
    assert_rows(
        audit_examples(examples_df).drop("formatted_chars", "n_examples"),
        expected_audit(conversations),
    )
    for conv_id, parsed_turns in examples_df.select(
        "conv_id", parse_turns(col("text"))
    ).collect():
        assert [tuple(turn) for turn in parsed_turns] == conversations[conv_id][
            : len(parsed_turns)
        ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "z" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", None),
    ]
    rows += [
        (1, 0, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "assistant", "lost"),
    ]
    examples_df = expand_conversations(
        with_conflicting_columns(turns(spark, rows), "turns", "example", "targets")
    )
    expected_conversations = {
        1: [
            ("", ""),
            ("assistant", ""),
            ("assistant", "b"),
            ("assistant", "b"),
            ("user", "last"),
        ],
        2: [("assistant", long_text)],
    }
    assert_rows(
        audit_examples(examples_df).drop("formatted_chars", "n_examples"),
        expected_audit(expected_conversations),
    )


def test_unanswered_turns_can_be_excluded(spark):
    turns_df = turns(
        spark, [(1, 0, "user", "a"), (2, 0, "assistant", "b"), (2, 1, "user", "c")]
    )
    loss_lengths_df = expand_conversations(turns_df).select(
        "conv_id", "example", col("loss_end") - col("loss_start")
    )
    assert_rows(loss_lengths_df, [(1, 0, 0), (2, 0, 1), (2, 1, 0)])
    assert_rows(
        expand_conversations(turns_df, keep_unanswered=False).select(
            "conv_id", "example"
        ),
        [(2, 0)],
    )


def test_handles_empty_input(spark):
    assert_rows(audit_examples(expand_conversations(turns(spark, []))), [])
