"""Tests for building training examples from conversations. All turns are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_replies,
    extract_loss_text,
)
from tests.llm.support import collect_sorted, create_df
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = create_df(
        spark,
        [(1, n, role, f"😀{n}") for n, role in enumerate(roles)][::-1],
        TURN_SCHEMA,
    )
    first, second = collect_sorted(expand_replies(turns_df), "n_turns")
    assert (
        first.text == "<|system|>\n😀0</s>\n<|user|>\n😀1</s>\n<|assistant|>\n😀2</s>\n"
    )
    assert second.text == first.text + "<|user|>\n😀3</s>\n<|assistant|>\n😀4</s>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "😀2",
        "😀4",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[ROLE]", "[INST]", "[/INST]", ("</s>",))]
)
def test_conversations_with_control_strings_round_trip(spark, template):
    rng = Random(1)
    fragments = [
        "</s>",
        "\n",
        "<|",
        "|>",
        "[INST]",
        "[/INST]",
        "\\",
        "<",
        ">",
        "/s",
        "$1",
        "é😀",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n_turns)
        ]
        for n_turns in [300, 2000, *(rng.randint(1, 5) for _ in range(150))]
    ]
    conversations.append(
        [("user", "long </s>" * 100_000), ("assistant", "\\" * 100_000)]
    )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples_df = expand_replies(
        create_df(spark, rows, TURN_SCHEMA), template, keep_unanswered=True
    )

    def expected_audit(turns):
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return len(turns), sha256_hex(transcript), len(replies), sha256_hex(replies)

    audit_rows = collect_sorted(audit_examples(examples_df, template), "conv_id")
    assert [row[1:5] for row in audit_rows] == list(map(expected_audit, conversations))
    assert all(
        row.text.count(template.turn_end.strip()) == row.n_turns
        for row in examples_df.collect()
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, "who"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", "lost"),
        (2, 0, "user", "unanswered"),
    ]
    colliding_columns = dict.fromkeys(["key", "end", "n_turns", "body"], F.lit("own"))
    examples_df = expand_replies(
        create_df(spark, rows, TURN_SCHEMA).withColumns(colliding_columns)
    )
    parsed = ChatTemplate().parse(F.col("text"))
    assert collect_tuples(
        examples_df.select("conv_id", "n_turns", extract_loss_text(), parsed["text"])
    ) == [
        (1, 5, "", ["a", "a", "b", "who", ""]),
        (1, 6, "last", ["a", "a", "b", "who", "", "last"]),
    ]
    assert (
        audit_examples(expand_replies(create_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )


def test_only_long_conversations_are_repartitioned(spark):
    replies = [f"reply {n} " * 1500 for n in range(40)]
    turn_counts = {1: 3, 2: 40}
    rows = [
        (conv_id, n, "assistant", replies[n])
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    examples_df = expand_replies(create_df(spark, rows, TURN_SCHEMA))
    last_examples_df = examples_df.filter("is_last")
    assert collect_tuples(last_examples_df, "conv_id", "n_turns", "is_spread") == [
        (1, 3, False),
        (2, 40, True),
    ]
    audit_rows = collect_tuples(
        audit_examples(examples_df), "conv_id", "n_turns", "loss_sha256"
    )
    assert audit_rows == [
        (1, 3, sha256_hex("".join(replies[:3]))),
        (2, 40, sha256_hex("".join(replies))),
    ]
    counts_df = examples_df.filter("NOT is_spread").groupBy("conv_id").count()
    assert (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("turn_end", ["\n", "\\end", "###"])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
