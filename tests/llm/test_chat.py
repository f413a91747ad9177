"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from funnelyard.llm import chat
from funnelyard.llm.chat_audit import compute_chat_digests
from funnelyard.llm.queries import read_table
from tests.llm.texts import sha256_hex, generate_text, sample
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    sorted_rows = sort_rows(
        (conv_id, turn is None, turn, role, text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted_rows:
        conversations[conv_id].append((role or "", text))
    for conv_id, messages in conversations.items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256_hex(transcript), len(
            loss_text
        ), sha256_hex(loss_text)


def test_merges_consecutive_same_role_messages_and_limits_loss_spans_to_text(table):
    rows = [
        (1, 3, "assistant", "B<|end|>"),
        (1, 1, "user", "😀"),
        (1, 2, "assistant", "A"),
    ]
    ((_, _, formatted, spans),) = chat.format_conversations(
        table(rows, SCHEMA)
    ).collect()
    assert (
        formatted
        == "<|turn|>user<|text|>😀<|end|>\n<|turn|>assistant<|text|>A<|next|>B<\\|end|><|end|>\n"
    )
    assert [formatted[start:end] for start, end in spans] == ["A", "B<\\|end|>"]


def test_arbitrary_text_and_roles_round_trip(table, clashing):
    rng = random.Random(0)
    fragments = [
        chat.TURN,
        chat.TEXT,
        chat.NEXT,
        chat.END,
        chat.NO_ROLE,
        "<",
        "|",
        "\\",
        "$1",
        "\n",
        "\ufeff",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "", None, chat.NO_ROLE, "<"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=size % 7)) for size in range(300)),
    ]
    rows = [
        (*map(rng.choice, ([None, *range(40)], [None, 1, 2, 3], roles)), text)
        for text in texts
    ]
    rows += [
        *rows[:30],
        (50, 0, "assistant", generate_text(0, 50_000)),
        *((51, n, roles[n % 3], "é") for n in range(5_000)),
    ]
    assert collect_sorted_rows(
        compute_chat_digests(clashing(table(rows, SCHEMA))).drop("formatted_chars")
    ) == list(compute_expected_digests(rows))

    formatted_df = chat.format_conversations(
        table([(1, turn, role, None) for turn, role in enumerate(roles)], SCHEMA)
    )
    assert (
        formatted_df.select(chat.parse_messages(col("formatted"))["role"]).first()[0]
        == roles
    )


def test_splits_long_conversation_into_parts(table):
    rows = [(1, turn, "assistant", str(turn)) for turn in [*range(7), None]]
    parts_df = chat.format_conversations(table(rows, SCHEMA), turns_per_part=3)
    loss_text_df = parts_df.select(
        "part", chat.extract_loss_text(col("formatted"), col("loss_spans"))
    )
    assert collect_sorted_rows(loss_text_df) == [
        (None, "None"),
        (0, "012"),
        (1, "345"),
        (2, "6"),
    ]


def test_handles_empty_input(table):
    assert collect_sorted_rows(compute_chat_digests(table([], SCHEMA))) == []


def test_sample_data_round_trips_with_one_shuffle_and_no_python_udfs(spark, medium_dir):
    digests_df = compute_chat_digests(read_table(spark, medium_dir, "conversations"))
    assert get_physical_plan(digests_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(digests_df)
    rows = sample(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == list(
        compute_expected_digests(rows)
    )
