"""Test branches against a reference tree traversal, and round-trip the chat template. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskmill.llm.chat_template import parse_turns, extract_span_texts
from riskmill.llm.queries import conversation_digests
from riskmill.llm.reply_trees import format_reply_trees, format_turns
from tests.llm.support import table, with_conflicting_columns
from tests.support import get_physical_plan, rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_rows(formatted_df, *columns):
    text = F.col("text")
    return rows(
        formatted_df,
        *columns,
        parse_turns(text)["text"],
        extract_span_texts(text, F.col("loss_spans")),
    )


@pytest.mark.parametrize("branches", [2, None])
def test_branches_are_top_scoring_root_to_leaf_paths(spark, busy_from, branches):
    busy_from(10_000 if branches else 8)
    rng, messages, expected = random.Random(0), [], []
    for conv_id, lookback in ((1, 3), (2, 30)):
        paths, scores = {0: [0]}, [rng.randrange(3) for _ in range(40)]
        for n in range(1, 40):
            paths[n] = [
                *paths[rng.randrange(max(n - lookback, 0), n) if n < 25 else 1],
                n,
            ]
        roles = {
            n: "user" if len(path) % 2 else "assistant" for n, path in paths.items()
        }
        messages += [
            (conv_id, n, [None, *path][-2], roles[n], str(n), scores[n])
            for n, path in paths.items()
        ]
        leaf_paths = [
            path
            for n, path in paths.items()
            if not any(n in other[:-1] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(leaf_paths[:branches], 1):
            expected.append(
                (conv_id, rank, list(map(str, path)), list(map(str, path[1::2])))
            )
    formatted_df = format_reply_trees(
        with_conflicting_columns(table(spark, messages, MESSAGE_SCHEMA)), branches
    )
    assert sorted(parse_formatted_rows(formatted_df, "conv_id", "branch")) == expected
    assert "Python" not in get_physical_plan(formatted_df)


def test_handles_orphans_duplicates_cycles_and_nulls(spark):
    messages = [
        (1, 5, 99, "user", "parent is missing", None),
        *[(1, 6, 5, "assistant", "repeated", 1)] * 2,
        (1, 6, 5, "assistant", "a worse version", 0),
        (2, 1, 2, "user", "cycle", 0),
        (2, 2, 1, "user", "cycle", 0),
        (2, 3, 2, "user", "under a cycle", 0),
        (2, 4, 4, "user", "its own parent", 0),
        (None, None, None, None, None, None),
    ]
    actual = parse_formatted_rows(
        format_reply_trees(table(spark, messages, MESSAGE_SCHEMA), None).orderBy(
            "conv_id"
        ),
        "conv_id",
        "score",
    )
    assert actual == [
        (None, 0, [""], []),
        (1, 0.5, ["parent is missing", "repeated"], ["repeated"]),
    ]


def test_only_special_tokens_are_escaped(spark):
    messages = [
        (1, 1, None, "user", "a\\b <i> &", 0),
        (1, 2, 1, "assistant", "😀<|im_end|>", 0),
    ]
    ((text, spans),) = rows(
        format_reply_trees(table(spark, messages, MESSAGE_SCHEMA)), "text", "loss_spans"
    )
    assert (
        text
        == "<|im_start|>user\na\\b <i> &<|im_end|>\n<|im_start|>assistant\n😀<\\|im_end|><|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["😀<\\|im_end|>"]


def test_all_conversation_turns_round_trip_exactly(spark):
    adversarial_texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|",
        "<\\\\|<",
        "|>",
        "$1\\",
        "",
        None,
        "\n",
        "é" * 300_000,
    ]
    conversations = {
        1: [(turn, "assistant", text) for turn, text in enumerate(adversarial_texts)],
        2: [
            (-4, "<|im_end|>\n +%", "a"),
            *[(7, "assistant", "b")] * 2,
            (7, None, "c"),
            (None, "user", "d"),
        ],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        transcript_hash, loss_text_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), transcript_hash, len(loss_text), loss_text_hash)
        )
    digests_df = conversation_digests(
        with_conflicting_columns(table(spark, turns, TURN_SCHEMA))
    )
    assert sorted(rows(digests_df.drop("formatted_chars"))) == expected


def test_format_turns_breaks_ties_by_text_with_a_single_shuffle(spark):
    tied_turns = [
        (None, 1, "assistant", text) for text in ("d", "b", None, "a", "c", "b")
    ]
    formatted_df = format_turns(
        table(
            spark,
            [*tied_turns, (None, 0, "user", "b"), (None, 2, "assistant", "a")],
            TURN_SCHEMA,
        )
    )
    assert get_physical_plan(formatted_df).count("hashpartitioning(") == 1
    assistant_texts = ["a", "b", "b", "c", "d", "", "a"]
    assert parse_formatted_rows(formatted_df) == [
        (["b", *assistant_texts], assistant_texts)
    ]


def test_formats_trees_with_skewed_sizes(spark, busy_from):
    busy_from(8)
    wide_tree = [
        (1, 0, None, "user", "ask", 0),
        *[(1, n, 0, "assistant", f"reply {n % 3}", -n) for n in range(1, 31)],
    ]
    message_versions = [(2, 0, None, "user", text, 0) for text in "cab"]
    formatted_df = format_reply_trees(
        table(spark, wide_tree + message_versions, MESSAGE_SCHEMA), None
    )
    expected = [
        (1, n, ["ask", f"reply {n % 3}"], [f"reply {n % 3}"]) for n in range(1, 31)
    ]
    assert sorted(parse_formatted_rows(formatted_df, "conv_id", "branch")) == [
        *expected,
        (2, 1, ["a"], []),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert rows(conversation_digests(table(spark, [], TURN_SCHEMA))) == []
