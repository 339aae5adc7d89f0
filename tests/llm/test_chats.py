"""Tests for quote parsing, quote removal and reply linking. All emails and posts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from raillake.llm.chats import format_chats, link_replies
from raillake.llm.queries import reply_ordered_chats
from raillake.llm.quotes import split_quotes
from tests.llm.support import generate_text
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize(
    ("text", "own", "quotes"),
    [
        (" a > b\r\n\r\nc ", "a > b\n\nc", []),
        (
            "Kim wrote:\n\n> Lee wrote:\n> > one\n>> two\n> three\n\nfour",
            "four",
            [(2, "one\ntwo"), (1, "three")],
        ),
        ("> one\nyes\n> two\nno", "yes\nno", [(1, "one"), (1, "two")]),
        (
            "[quote=Kim][QUOTE]a[/QUOTE]b\n> c[/quote]\nd [/quote]",
            "d",
            [(2, "a"), (1, "b"), (2, "c")],
        ),
        ("```\n>>> 1 + 1\n```\n> one", "```\n>>> 1 + 1\n```", [(1, "one")]),
        ("This is what I wrote:\n[1] a note", "This is what I wrote:\n[1] a note", []),
        (">", "", []),
    ],
)
def test_split_quotes_separates_content_from_quotes(text, own, quotes):
    assert split_quotes(text) == (own, quotes)


def test_links_replies_by_quotes_instead_of_arrival_order(spark):
    question = "Which train leaves first? I need to be in town by nine."
    rows = [
        (1, 0, "user", question),
        (1, 1, "user", "Is there a dining car on board?"),
        (
            1,
            2,
            "assistant",
            "Kim wrote:\n> WHICH train\n> leaves first? I need to be\n> in town by nine.\nThe 6:05.",
        ),
        (1, 3, "assistant", "[quote]Is there a dining car on board?[/quote]No."),
        (1, 4, None, f">> {question}\n> The 6:05.\nThanks!"),
        (
            1,
            5,
            "assistant",
            f">> {question}\n> Something that nobody here ever said.\nTake the bus.",
        ),
        (1, None, "user", None),
        (None, 0, "user", f"> {question}\nAnother thread."),
    ]
    messages = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn(
        "message", F.lit("clash")
    )
    linked = link_replies(messages)
    assert collect_sorted_tuples(
        linked,
        "conv_id",
        "conversation",
        "position",
        "turn",
        "reply_to",
        "quote_level",
        "content",
    ) == [
        (None, 1, 0, 0, None, None, "Another thread."),
        (1, 2, 0, 0, None, None, question),
        (1, 2, 1, 1, 0, 0, "Is there a dining car on board?"),
        (1, 2, 2, 3, 1, 1, "No."),
        (1, 4, 0, 2, 0, 1, "The 6:05."),
        (1, 4, 1, 4, 2, 1, "Thanks!"),
        (1, 7, 0, 5, 0, 2, "Take the bus."),
        (1, 7, 1, None, 5, 0, ""),
    ]
    chats = format_chats(linked, max_messages=2, template="%s: %s;").filter(
        "conversation in (2, 4)"
    )
    assert collect_sorted_tuples(chats, "conversation", "part", "text") == [
        (2, 0, f"user: {question};user: Is there a dining car on board?;"),
        (2, 1, "assistant: No.;"),
        (4, 0, "assistant: The 6:05.;unknown: Thanks!;"),
    ]


def test_reconstructs_interleaved_threads_across_blocks(spark):
    rng = random.Random(3)
    texts = []
    rows = []
    expected = []
    last_by_topic = {}
    for turn in range(90):
        topic = rng.randrange(4)
        parent, position = last_by_topic.get(topic, (None, -1))
        texts.append(
            f"{generate_text(turn, 100_000 if turn == 5 else 12)}.\nBest wishes to everyone on this list."
        )
        quoted = (
            ""
            if parent is None
            else "".join(f"> {line}\n" for line in texts[parent].split("\n"))
        )
        rows.append((0, turn, "user", quoted + texts[turn]))
        expected.append((turn, parent, position + 1, texts[turn]))
        last_by_topic[topic] = turn, position + 1
    linked = link_replies(
        spark.createDataFrame(rows, SCHEMA), unquoted_follow=False, block_messages=4
    )
    assert (
        collect_sorted_tuples(linked, "turn", "reply_to", "position", "content")
        == expected
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(spark.createDataFrame([], SCHEMA))).isEmpty()


def test_preserves_order_of_threads_without_quotes(spark, sample_dir):
    rows = read_raw_rows(sample_dir, "conversations")
    turns = sorted(
        (row["conv_id"], row["turn"], row["role"], row["text"].strip()) for row in rows
    )
    chats = sorted(
        collect_dicts(reply_ordered_chats(spark, sample_dir)),
        key=lambda chat: chat["conv_id"],
    )
    assert [
        (chat["conv_id"], m["turn"], m["role"], m["content"])
        for chat in chats
        for m in chat["messages"]
    ] == turns
