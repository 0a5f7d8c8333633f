"""Conversation repair against a search over all edits, with made-up conversations."""

import heapq
import random
import re

from drivescope.llm.conversation_repair import repair, transcripts

SCHEMA = "conv_id long, turn long, role string, text string, cost int, row int"
MOVES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Edits in order of cost, then of their initials: the first complete one is the answer."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(kept)
        follow = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, follow, (*kept, NAMES[follow] + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, kept))
            extra = 5 if found[at] == "truncated" else 0
            if found[at] not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, follow, (*kept, f"{NAMES[follow]}:{text}")))
                if (last, role[:1]) in MOVES:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, MOVES[last, role[:1]], (*kept, f"{role}:{text}")))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    found = faults(rows)
    numbers = [r[0] for r in rows if r[0] is not None]
    initials = "".join(r[1][:1] or "?" for r in rows)
    illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, audit, text = cheapest(rows, found)
    return (gaps, *[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, text)


def made_up(draw, size):
    numbers = [None] * draw.choice([0, 0, 0, 1]) + sorted(draw.sample(range(3 * size), size))
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "u"]
    return [(n, draw.choice(roles), draw.choice(["Yes.", "No!", "Why?", "so", " ", "", f"{n}.", f"{n}.\n "])) for n in numbers]


def found(spark, talks, extra=()):
    rows = [(i, *row, 7, 7) for i, talk in talks.items() for row in talk]
    df = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in [*talks, *extra]], "conv_id long")
    return {r["conv_id"]: tuple(r)[1:] for r in transcripts(*repair(df), everyone).collect()}


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(11)
    talks = {i: made_up(draw, draw.randrange(1, 7)) for i in range(300)}
    talks |= {1000 + i: talks[i] for i in range(50)}
    got = found(spark, talks, extra=[5000])
    assert got.pop(5000) == (0, 0, 0, 0, 0, 0, "", "")
    assert got == {i: expected(talk) for i, talk in talks.items()}
    for *_, text in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in text.split("\n") if re.match("[a-z]+:", line)))


def test_a_long_conversation_over_many_partitions(spark):
    talk = [(n // 2, "user" if n % 2 else "assistant", f"{n % 1990}.") for n in range(2000)]
    talk = sorted(talk, key=lambda r: (r[0], r[1]))
    gaps, blank, duplicate, truncated, illegal, cost, audit, text = found(spark, {1: talk, 2: talk[:3], None: talk[:2]})[1]
    assert (gaps, blank, duplicate, truncated) == (0, 0, 10, 0)
    assert audit.count("D") >= 10 and len(text.split("\n")) % 2 == 0


def test_no_turns_nulls_and_copies(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert [d.count() for d in repair(nothing)] == [0, 0]
    got = found(spark, {1: [(None, None, None)], 2: [(1, "user", "Yes.")] * 3 + [(2, "assistant", "No.")], None: [(1, "user", "Yes.")]})
    assert got[1] == (0, 1, 0, 0, 0, 2, "D", "")
    assert got[2] == (0, 0, 2, 0, 2, 4, "KDDK", "user:Yes.\nassistant:No.")
    assert got[None] == (0, 0, 0, 0, 0, 2, "D", "")
