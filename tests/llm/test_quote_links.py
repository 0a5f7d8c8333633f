"""Quotation linking on made-up messages."""

import random

from drivescope.llm.quote_links import link_quotes

SCHEMA = "message_id long, role string, text string, depth string, key long"


def linked(spark, rows):
    found = link_quotes(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    return {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in found}, len(found)


def test_levels_wrapping_and_lost_messages(spark):
    rows = [
        (1, "user", "Shall we meet\non Monday?"),
        (2, "assistant", "> Shall we  meet on monday?\n\nYes.\n\nAt ten."),
        (3, "user", "> > Shall we meet on\n> > Monday?\n>\n> Yes.\n>\n> At ten.\n\nFine."),
        (4, "user", ">> Yes.\n> a message that is lost\n\nI see."),
        (5, "user", "> nobody wrote this\nNew topic"),
        (6, "user", None),
        (7, "user", ""),
        (8, "user", "Shall we meet on Monday?"),
        (9, "assistant", "> Shall we meet on Monday?\nAgain, yes."),
        (10, None, "> At ten.\r\n> Fine.\r\nboth"),
        (None, "user", "> Yes.\nwithout an id"),
        (5, "user", "> nobody wrote this\nNew topic"),
    ]
    got, n = linked(spark, rows)
    assert n == len(rows)
    assert got == {
        1: (1, None, 0, "Shall we meet\non Monday?"),
        2: (1, 1, 1, "Yes.\n\nAt ten."),
        3: (1, 2, 2, "Fine."),
        4: (1, 2, 2, "I see."),
        5: (5, None, 0, "New topic"),
        6: (6, None, 0, ""),
        7: (7, None, 0, ""),
        8: (8, None, 0, "Shall we meet on Monday?"),
        9: (8, 8, 1, "Again, yes."),
        10: (10, None, 0, "both"),  # quoted lines that run on are one passage, which nobody wrote
        None: (None, None, 0, "without an id"),
    }


def test_long_threads_and_a_first_message_that_many_share(spark):
    """Threads of made-up words, most of which open with the same line."""
    rng, rows, expected = random.Random(4), [], {}
    say = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(5))
    for thread in range(60):
        texts, ids = ["Hello."] if thread % 5 else [say()], [thread * 1000]
        for k in range(1, 40 if thread == 7 else rng.randrange(1, 6)):
            parent = k - 1 if thread == 7 else rng.randrange(k)
            texts.append(say())
            ids.append(thread * 1000 + k)
            rows.append((ids[-1], "user", "\n".join("> " + x for x in texts[parent].split("\n")) + "\n\n" + texts[-1]))
            expected[ids[-1]] = (ids[parent], texts[-1])
        rows.append((ids[0], "user", texts[0]))
        expected[ids[0]] = (None, texts[0])
    got, _ = linked(spark, rng.sample(rows, len(rows)))
    assert {i: (p, t) for i, (_, p, _, t) in got.items()} == expected
    for i, (conversation, parent, depth, _) in got.items():
        assert conversation == i // 1000 * 1000
        assert depth == (got[parent][2] + 1 if parent is not None else 0)


def test_empty_table(spark):
    assert link_quotes(spark.createDataFrame([], SCHEMA)).count() == 0
