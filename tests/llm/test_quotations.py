"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

from annals.llm.quotations import format_chats, link_replies
from annals.operators.frames import create_local_df
from tests.llm.corpus import generate_text, uses_python_udf, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    rows = [
        (
            1,
            0,
            "ann",
            "Shall we meet on Friday? The usual\nplace is closed.\nAgenda attached",
        ),
        (
            1,
            1,
            "bo",
            "Ann wrote:\r\n\r\n> shall we  meet on FRIDAY?\r\nYes.\r\n> Agenda attached\r\nGot it.",
        ),
        (1, 2, "cy", "> The usual place\n> is closed.\n\nTry the library."),
        (
            1,
            3,
            "ann",
            "> Ann wrote:\n> > Agenda attached\n> Got it.\nGood. As I wrote:",
        ),
        (1, 4, "bo", "> from a lost message\n>> Try the library.\nBooked."),
        (1, 5, "cy", "Thanks, 2 > 1."),
        (2, 0, "di", "> Try the library.\nAnother thread."),
    ]
    linked_df = link_replies(
        with_conflicting_columns(create_local_df(spark, rows, MESSAGE_SCHEMA))
    )
    actual = (
        linked_df.orderBy("message_id")
        .select("parent_id", "quotes", "dialogue_id", "position", "text")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (None, [], 1, 0, rows[0][3]),
        (1, [(1, 1)], 1, 1, "Yes.\nGot it."),
        (1, [(1, 1)], 3, 0, "Try the library."),
        (2, [(1, 2), (2, 1)], 1, 2, "Good. As I wrote:"),
        (3, [(2, 3)], 3, 1, "Booked."),
        (5, [], 3, 2, "Thanks, 2 > 1."),
        (None, [], 7, 0, "Another thread."),
    ]
    chats_df = format_chats(linked_df, template="%s: %s")
    assert not uses_python_udf(chats_df)
    assert chats_df.filter("dialogue_id = 3").select(
        "turns", "n_traced", "chat"
    ).collect() == [
        ([2, 4, 5], 2, "cy: Try the library.\nbo: Booked.\ncy: Thanks, 2 > 1.")
    ]


def test_matches_rewrapped_paragraph_without_terminal_punctuation(spark):
    rows = [
        (1, 0, "a", "one two\n\nthree four"),
        (1, 1, "b", "aside"),
        (1, 2, "c", "> one\n> two\n>\n> three\n> four"),
    ]
    assert (
        link_replies(create_local_df(spark, rows, MESSAGE_SCHEMA))
        .filter("turn = 2")
        .first()
        .parent_id
        == 1
    )


def test_prefers_message_containing_the_full_quote(spark):
    # The messages and signature are synthetic.
    signature = "Sent from the help desk of the town library, open on all weekdays"
    texts = [
        f"No.\n{signature}",
        f"Yes.\n{signature}",
        f"Maybe.\n{signature}",
        "Yes.",
        f"> Yes.\n> {signature}\nGood.",
    ]
    rows = [
        (conv_id, turn, "a", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(texts, 1)
    ]
    linked_rows = link_replies(
        create_local_df(spark, [*rows, (2, 0, "a", "Yes.")], MESSAGE_SCHEMA)
    ).collect()
    turn_by_id = {row.message_id: row.turn for row in linked_rows}
    assert {
        row.conv_id: turn_by_id[row.parent_id] for row in linked_rows if row.turn == 5
    } == {1: 2, 2: 2}


def test_scores_all_earlier_candidate_messages(spark):
    rng = random.Random(10)
    common_lines = [f"line{'s' * rng.randrange(200)}{index}" for index in range(25)]
    authored_lines = [
        {*rng.sample(common_lines, 3), f"note{rng.randrange(600)}"} for _ in range(600)
    ]
    quoted_lines = [
        {
            *rng.sample(sorted(rng.choice(authored_lines)), rng.randint(1, 4)),
            rng.choice(common_lines),
        }
        for _ in authored_lines
    ]
    line_counts = Counter(line for lines in authored_lines for line in lines)

    def expected_quotes(turn: int) -> list[tuple[int, int]]:
        scores = [
            (
                sum(math.ceil(len(line) / line_counts[line]) for line in lines),
                candidate + 1,
            )
            for candidate in range(turn)
            if (lines := authored_lines[candidate] & quoted_lines[turn])
        ]
        return [(1, max(scores)[1])] if scores else []

    rows = [
        (
            1,
            turn,
            "a",
            "\n\n".join(
                [*(f"> {line}" for line in quoted_lines[turn]), *authored_lines[turn]]
            ),
        )
        for turn in range(600)
    ]
    linked_rows = (
        link_replies(create_local_df(spark, rows, MESSAGE_SCHEMA))
        .orderBy("message_id")
        .collect()
    )
    assert [row.quotes for row in linked_rows] == [
        expected_quotes(turn) for turn in range(600)
    ]


def test_reconstructs_long_branching_thread_in_size_limited_parts(spark):
    rng = random.Random(8)
    texts = [f"{generate_text(rng, 6)} {turn}.\nBest regards" for turn in range(90)]
    parent_by_turn = {
        turn: turn - 1 if turn % 40 else rng.randrange(turn - 1)
        for turn in range(1, 90)
    }
    quotes = {
        turn: "> " + texts[parent].replace("\n", "\n> ") + "\n"
        for turn, parent in parent_by_turn.items()
    }
    rows = [
        (1, turn, "user", quotes.get(turn, "") + text)
        for turn, text in enumerate(texts)
    ]
    chats_df = format_chats(
        link_replies(create_local_df(spark, rng.sample(rows, 90), MESSAGE_SCHEMA)),
        part_size=32,
    )
    expected_parts = [
        list(range(*bounds))
        for bounds in [(0, 32), (32, 40), (40, 72), (72, 80), (80, 90)]
    ]
    assert [
        row.turns for row in chats_df.orderBy("dialogue_id", "part").collect()
    ] == expected_parts


def test_handles_nulls_ties_duplicates_and_very_long_texts(spark):
    long_text = "word " * 100_000
    rows = [
        (None, None, None, None),
        (None, 1, "b", ""),
        (None, 1, "a", long_text),
        (None, 1, "a", long_text),
        (3, 0, "a", ">" * 50_000 + " deep\n> written later"),
        (3, 1, "b", "written later"),
    ]
    chats_df = format_chats(
        link_replies(create_local_df(spark, rows, MESSAGE_SCHEMA)), template="%s:%s"
    ).orderBy("dialogue_id")
    assert chats_df.select("conv_id", "turns", "n_traced", "chat").collect() == [
        (None, [1, 1, None], 0, f"a:{long_text}\nb:\nunknown:"),
        (3, [0, 1], 0, "a:\nb:written later"),
    ]


def test_empty_input_returns_no_chats(spark):
    assert (
        format_chats(link_replies(create_local_df(spark, [], MESSAGE_SCHEMA))).collect()
        == []
    )
