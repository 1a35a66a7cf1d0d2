"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from areajoin.llm.chat import ROLE_HEADERS, format_chats
from tests.comparing import collect_rows
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize(
    ("session", "turns_per_part"), [("spark", 1024), ("spark", 3), ("cramped", 2)]
)
def test_prefix_deduplication_matches_brute_force(request, session, turns_per_part):
    rng = random.Random(3)
    chats = {
        conv_id: tuple(
            (("user", "assistant")[i % 2], rng.choice("ab"))
            for i in range(rng.randint(1, 7))
        )
        for conv_id in range(120)
    }
    rows = [
        (conv_id, i * (conv_id % 3 + 1) + conv_id, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    min_id_by_chat = {
        chat: conv_id
        for conv_id, chat in reversed(chats.items())
        if chat not in prefixes
    }
    copy_counts = Counter(chats.values())

    turns_df = table(
        request.getfixturevalue(session),
        rng.sample(rows, len(rows)) + rows[:50],
        TURNS_SCHEMA,
    )
    texts, counts = defaultdict(str), {}
    for conv_id, _, n_turns, n_copies, text, _ in sorted(
        collect_rows(format_chats(turns_df, turns_per_part=turns_per_part))
    ):
        assert text.count("<|im_start|>") <= turns_per_part
        texts[conv_id] += text
        counts[conv_id] = n_turns, n_copies
    assert texts == {
        conv_id: format_chatml(chat) for chat, conv_id in min_id_by_chat.items()
    }
    assert counts == {
        conv_id: (len(chat), copy_counts[chat])
        for chat, conv_id in min_id_by_chat.items()
    }


def test_formats_null_tied_and_long_turns_deterministically(spark):
    long_text = "é😀 " * 100_000
    rows = [
        (1, 5, "assistant", long_text),
        (1, 5, "user", None),
        (1, None, None, "first"),
        (None, 0, "user", "stray"),
    ]
    turns_df = table(spark, rows * 2, TURNS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("part", "digest", "turns")}
    )
    [(*counts, text, spans)] = collect_rows(format_chats(turns_df))
    assert counts == [1, 0, 3, 1] and text == format_chatml(
        [("unknown", "first"), ("user", ""), ("assistant", long_text)]
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        long_text + "<|im_end|>"
    ]


def test_prefix_matching_respects_turn_boundaries_roles_and_order(spark):
    chats = [
        [("user", "a")],
        [("user", "ab")],
        [("usera", "")],
        [("user", "x"), ("user", "y")],
    ]
    chats += [[("user", "y"), ("user", "x"), ("user", "z")]]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    actual = dict(
        collect_rows(
            format_chats(table(spark, rows, TURNS_SCHEMA), ROLE_HEADERS).select(
                "conv_id", "text"
            )
        )
    )
    assert (
        len(actual) == 5
        and actual[0] == "<|start_header_id|>user<|end_header_id|>\n\na<|eot_id|>"
    )


def test_splits_skewed_conversation_with_tied_turn_numbers(spark):
    turns_df = spark.range(3000).selectExpr(
        "7 AS conv_id", "0 AS turn", "'user' AS role", "string(id) AS text"
    )
    parts = collect_rows(
        format_chats(turns_df, turns_per_part=500).select("n_turns", "text")
    )
    assert [(n_turns, text.count("<|im_end|>")) for n_turns, text in parts] == [
        (3000, 500)
    ] * 6


def test_empty_input_returns_no_chats(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).isEmpty()
