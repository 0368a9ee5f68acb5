"""Tests for reconstructing threads from quoted text. All messages are synthetic."""

import random
import textwrap

from citegraph.llm.quotations import group_conversations, link_replies
from tests.comparison import assert_rows
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.sessions import table

QUESTION = (
    "How do I keep the basil alive in winter?\nIt drops its leaves every single year."
)
ANSWER = "Give it far more light than you think it needs."
UNARCHIVED_ANSWER = "This answer never reached the archive, sadly."


def make_messages_df(spark, rows):
    """Build a messages DataFrame from ``(message_id, sent_at, text)`` tuples."""
    messages = [
        (message_id, sent_at, message_id and f"{message_id}'s author", text)
        for message_id, sent_at, text in rows
    ]
    return with_conflicting_columns(
        table(
            spark,
            "message_id string, sent_at int, author string, text string",
            messages,
        )
    )


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda _: True)


def test_handles_nested_rewrapped_trimmed_and_unmatched_quotes(spark):
    rewrapped = quote_text(textwrap.fill(QUESTION.upper(), 23))
    rows = [
        ("early", 0, f"{quote_text(QUESTION)}\nSent before the question."),
        ("question", 1, QUESTION),
        ("answer", 2, f"On Monday, Kim wrote:\r\n\r\n{rewrapped}\r\n{ANSWER}"),
        (
            "inline",
            3,
            "First part.\n>It drops its leaves every single year.\nSecond part.",
        ),
        (
            "thanks",
            4,
            f"Thanks!\n\nLee wrote:\n> Kim wrote:\n{quote_text(rewrapped)}\n{quote_text(ANSWER)}",
        ),
        (
            "orphan",
            5,
            f"{quote_text(quote_text(QUESTION))}\n{quote_text(UNARCHIVED_ANSWER)}\nAgreed.",
        ),
        (
            "stranger",
            6,
            f"> Thanks!\n{quote_text(UNARCHIVED_ANSWER)}\nShares one word only.",
        ),
    ]
    expected = [
        (0, 0, 0, "early", None, "Sent before the question."),
        (1, 0, 0, "question", None, QUESTION),
        (1, 1, 1, "answer", "question", ANSWER),
        (1, 2, 2, "thanks", "answer", "Thanks!"),
        (1, 3, 1, "inline", "question", "First part.\nSecond part."),
        (1, 4, 1, "orphan", "question", "Agreed."),
        (6, 0, 0, "stranger", None, "Shares one word only."),
    ]
    linked_df = link_replies(make_messages_df(spark, rows[::-1]))
    assert_rows(
        linked_df.select("thread", "turn", "depth", "message_id", "reply_to", "text"),
        expected,
    )
    parts_df = (
        group_conversations(linked_df, turns_per_part=3)
        .where("thread = 1")
        .select("part", "messages.message_id")
    )
    assert_rows(
        parts_df, [(0, ["question", "answer", "thanks"]), (1, ["inline", "orphan"])]
    )


def test_deep_and_wide_threads_are_ordered_depth_first(narrow_lanes):
    rng = random.Random(0)
    parents = [
        None,
        *range(60),
        *(rng.choice([None, 0, 0, rng.randrange(n)]) for n in range(61, 250)),
    ]

    def traverse_preorder(message_id: int, depth: int = 0):
        yield message_id, depth
        for reply_id in (n for n, parent in enumerate(parents) if parent == message_id):
            yield from traverse_preorder(reply_id, depth + 1)

    quotes = [
        "" if parent is None else quote_text(generate_text(parent, 30))
        for parent in parents
    ]
    rows = [
        (str(n), n, f"{quote}\n{generate_text(n, 30)}")
        for n, quote in enumerate(quotes)
    ]
    roots = [n for n, parent in enumerate(parents) if parent is None]
    expected = [
        (root, turn, n, depth)
        for root in roots
        for turn, (n, depth) in enumerate(traverse_preorder(root))
    ]
    assert_rows(
        link_replies(make_messages_df(narrow_lanes, rows)).select(
            "thread", "turn", "sent_at", "depth"
        ),
        expected,
    )


def test_handles_nulls_ties_duplicates_and_long_messages(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (None, None, None),
        ("a", 1, ANSWER),
        ("b", 1, ANSWER),
        ("c", 1, quote_text(ANSWER)),
        ("c", 1, quote_text(ANSWER)),
    ]
    rows += [
        ("d", None, long_text),
        ("e", 2, f"{'>' * 5000}\n{quote_text(long_text)}\nToo long."),
        ("f", 3, ""),
    ]
    expected = [
        (None, 0, None, ""),
        ("a", 0, None, ANSWER),
        ("b", 0, None, ANSWER),
        ("c", 1, "b", ""),
    ]
    expected += [
        ("c", 2, "b", ""),
        ("d", 0, None, long_text),
        ("e", 1, "d", "Too long."),
        ("f", 0, None, ""),
    ]
    assert_rows(
        link_replies(make_messages_df(spark, rows)).select(
            "message_id", "turn", "reply_to", "text"
        ),
        expected,
    )


def test_empty_table(spark):
    assert_rows(group_conversations(link_replies(make_messages_df(spark, []))), [])
