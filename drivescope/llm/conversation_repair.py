"""Repair of damaged conversations at the lowest cost.

A sound conversation has an optional system turn, then user and assistant in turn, ending
with the assistant; an empty one is sound too.  Turns may be kept, given the other role,
deleted, or inserted without text.

What is best for the rest of a conversation depends only on the roles and faults to come
and on the last role kept.  So every turn becomes one letter, and each conversation a
signature.  Signatures are read from the end and sorted that way: those that end alike
then share the nodes of one automaton, and each node holds the cost to go and the next
edit for every state of the grammar, worked out once for all conversations through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescope.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# The last role kept: none, system, user or assistant; and where a user or assistant turn leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [USER, USER, ASSISTANT, USER]
#: Roles by initial; a turn with any other can't stay as it is.
INITIALS = "sua"
ALLOWED = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_PAIRS = {"su", "ua", "au"}
FAULTS = ["blank", "duplicate", "truncated"]
SOUND, TRUNCATED, UNFIT = range(3)
#: A turn's letter: four roles, the last for any other, by three conditions.
LETTERS = "abcdefghijkl"

# One letter for each turn of a plan: what goes in before it, then what happens to it.
INSERTED = ["", "u", "a", "ua", "au"]
EDITS = ["keep", "delete", "user", "assistant"]
PLAN = "ABCDEFGHIJKLMNOPQRST"


class Node(NamedTuple):
    """An ending that conversations share: the role it begins with, its unsound pairs of roles, and
    for each state the cost to go, the next edit's initial and the state after that edit."""

    role: str
    illegal: int
    cost: tuple[int, ...]
    edit: tuple[str, ...]
    then: tuple[int, ...]


END = Node("", 0, (0, 2 * INSERT_COST, INSERT_COST, 0), ("", "I", "I", ""), (START, USER, ASSISTANT, ASSISTANT))


def before(letter: str, rest: Node) -> Node:
    """The node for a turn and an ending.  Of equal costs, the edit first in the alphabet wins."""
    role, condition = divmod(LETTERS.index(letter), 3)
    role = (INITIALS + "?")[role]
    extra = TRUNCATED_COST if condition == TRUNCATED else 0
    best = []
    for state, follows in enumerate(FOLLOWS):
        options = [(DELETE_COST + rest.cost[state], "D", state)]
        if condition != UNFIT:
            options.append((RELABEL_COST + extra + rest.cost[follows], "R", follows))
            if (kept := ALLOWED.get((state, role))) is not None:
                options.append((extra + rest.cost[kept], "K", kept))
        best.append(min(options))
    # Inserting twice comes back to the same state, so the turns themselves settle these two first.
    alone = list(best)
    for state in (USER, ASSISTANT, START, SYSTEM):
        after = alone if state in (USER, ASSISTANT) else best
        best[state] = min(best[state], (INSERT_COST + after[FOLLOWS[state]][0], "I", FOLLOWS[state]))
    pair = role + rest.role
    return Node(role, rest.illegal + (len(pair) == 2 and pair not in SOUND_PAIRS), *zip(*best))


def walk(path: list[Node]) -> tuple[str, str, str]:
    """The edits' initials from the first turn on, the plan by turn, and what goes in at the end."""
    state, audit, plan, inserted = START, [], [], ""
    at = len(path) - 1
    while at or path[0].edit[state]:
        edit, then = path[at].edit[state], path[at].then[state]
        audit.append(edit)
        if edit == "I":
            inserted += "ua"[then - USER]
        else:
            what = {"K": 0, "D": 1, "R": then}[edit]
            plan.append(PLAN[INSERTED.index(inserted) * len(EDITS) + what])
            inserted = ""
            at -= 1
        state = then
    return "".join(audit), "".join(plan), inserted


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, last, found = [END], "", (0, 0, "", "", "")
    for batch in batches:
        rows = []
        for ending in batch.column("ending").to_pylist():
            if ending != last:
                shared = 0
                while shared < min(len(last), len(ending)) and last[shared] == ending[shared]:
                    shared += 1
                del path[shared + 1 :]
                for letter in ending[shared:]:
                    path.append(before(letter, path[-1]))
                found, last = (path[-1].illegal, path[-1].cost[START], *walk(path)), ending
            rows.append(found)
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("about"), *columns], names=["about", "illegal", "cost", "audit", "plan", "at_end"])


def _joined(parts: Column, field: str, by: str = "") -> Column:
    """One field of an array of structs as one string, in the order of the structs."""
    return F.array_join(F.transform(F.sort_array(parts), lambda p: p[field]), by)


def _in_order(rows: DataFrame) -> DataFrame:
    """Number all turns by conversation and turn.  One conversation may fill many partitions."""
    order = ["conv_id", "turn", "role", "text_hash", "copy"]
    keyed = rows.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("copy"),
    )
    dealt = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.select(F.monotonically_increasing_id().alias("row"), "conv_id", "turn", "role", "text"), "turns")


def _fragments(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition: how many, their letters, faults and numbers."""
    trimmed = F.rtrim("text", F.lit(BLANKS))
    first = turns.groupBy("conv_id", "role", F.md5("text")).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    initial = F.when(F.col("role") != "", F.position(F.substring("role", 1, 1), F.lit(INITIALS)))
    marked = turns.select(
        "row",
        "conv_id",
        "turn",
        F.pmod(F.coalesce(initial, F.lit(0)) - 1, F.lit(4)).alias("role"),
        (trimmed == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    ).join(first, "row", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    condition = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), UNFIT).otherwise(SOUND)
    letter = F.substring(F.lit(LETTERS), (F.col("role") * 3 + condition + 1).cast("int"), F.lit(1))
    return marked.withColumn("fault", fault).groupBy("conv_id", F.shiftright("row", 33).alias("part")).agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
        F.min("turn").alias("from_turn"),
        F.max("turn").alias("to_turn"),
        F.size(F.collect_set("turn")).alias("numbers"),
        _joined(F.collect_list(F.struct("row", letter.alias("letter"))), "letter").alias("letters"),
    )


def _plans(fragments: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation."""
    parts = F.sort_array(F.collect_list(F.struct("first_row", "turns", "letters", "from_turn", "to_turn")))
    whole = fragments.groupBy("conv_id").agg(
        parts.alias("parts"),
        *[F.sum(f).alias(f) for f in FAULTS],
        (F.max("to_turn") - F.min("from_turn") + 1 - F.sum("numbers")).alias("gaps"),
    )
    # A number on both sides of a cut was counted twice.
    cut = F.expr("size(filter(parts, (p, i) -> i > 0 and p.from_turn = parts[i - 1].to_turn))")
    about = F.struct(
        "conv_id", (F.coalesce("gaps", F.lit(0)) + cut).alias("gaps"), *FAULTS, F.expr("transform(parts, p -> struct(p.first_row, p.turns))").alias("parts")
    )
    endings = whole.select(about.alias("about"), F.reverse(F.array_join("parts.letters", "")).alias("ending"))
    dealt = endings.repartitionByRange(F.substring("ending", 1, 64), F.col("about.parts")[0]["first_row"]).sortWithinPartitions("ending")
    kind = endings.schema["about"].dataType.simpleString()
    return stored(
        dealt.mapInArrow(_solve, f"about {kind}, illegal long, cost long, audit string, plan string, at_end string"), "repairs"
    ).select("about.*", "illegal", "cost", "audit", "plan", "at_end")


def _without_text(roles: Column) -> Column:
    """Inserted turns for a string of initials."""
    name = lambda c: F.when(c == "u", F.lit("user")).otherwise(F.lit("assistant"))
    return F.transform(F.filter(F.split(roles, ""), lambda c: c != ""), lambda c: F.struct(name(c).alias("role"), F.lit("").alias("text")))


def _repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """All turns after the repair, in the order of ``row`` and ``place``."""
    parts = plans.select("plan", "at_end", "parts", F.posexplode("parts").alias("i", "part")).select(
        "part.first_row",
        F.expr("substring(plan, int(aggregate(slice(parts, 1, i), 0L, (n, p) -> n + p.turns)) + 1, int(part.turns))").alias("plan"),
        F.when(F.col("i") == F.size("parts") - 1, F.col("at_end")).otherwise("").alias("at_end"),
    )
    letters = parts.repartition("first_row").select("first_row", "at_end", F.length("plan").alias("n"), F.posexplode(F.split("plan", "")).alias("i", "letter"))
    steps = letters.where("letter <> ''").select(
        (F.col("first_row") + F.col("i")).alias("row"),
        (F.ascii("letter") - ord(PLAN[0])).alias("step"),
        F.when(F.col("i") == F.col("n") - 1, F.col("at_end")).otherwise("").alias("after"),
    )
    what = F.col("step") % len(EDITS)
    role = F.when(what == 0, F.col("role")).otherwise(F.element_at(F.array(*map(F.lit, EDITS)), what + 1))
    own = F.filter(F.array(F.struct(role.alias("role"), F.col("text"))), lambda _: what != 1)
    inserted = F.element_at(F.array(*map(F.lit, INSERTED)), (F.col("step") / len(EDITS)).cast("int") + 1)
    new = F.concat(_without_text(inserted), own, _without_text(F.col("after")))
    return turns.join(steps, "row").select("conv_id", "row", F.posexplode(new).alias("place", "turn")).select("conv_id", "row", "place", "turn.*")


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    ``rows`` has ``conv_id, turn, role, text``; other columns are not read.  Turns go by
    number, nulls first, then by role and a hash of the text.  Rows without ``conv_id`` are one
    conversation; a null role or text counts as empty.  A turn's first fault counts: ``blank``,
    ``duplicate`` of an earlier role and text, or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end).  Blank and duplicate turns are deleted.

    The first table has ``conv_id``, the missing turn numbers (``gaps``), the count of each fault
    and of neighbours with ``illegal`` roles, the ``cost`` and the ``audit``: the initials of keep,
    relabel, delete and insert in order, the first in the alphabet of equally cheap ones.  The
    second has ``conv_id, row, place, role, text``, in the order of ``row`` and ``place``.
    """
    turns = _in_order(rows)
    plans = _plans(_fragments(turns))
    reports = plans.select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")
    return reports, _repaired(turns, plans)


def transcripts(reports: DataFrame, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The reports with each conversation's repaired turns as one text, ``role:text`` by line.

    ``conversations`` has the ``conv_id`` of all that are to be returned, also those without turns.
    """
    report = F.struct(*[c for c in reports.columns if c != "conv_id"])
    line = F.struct("row", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = turns.groupBy("conv_id", F.shiftright("row", 33).alias("part")).agg(_joined(F.collect_list(line), "line", "\n").alias("lines"))
    return (
        reports.select("conv_id", report.alias("report"))
        .unionByName(texts.select("conv_id", F.struct("part", "lines").alias("text")), allowMissingColumns=True)
        .unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(F.max("report").alias("report"), _joined(F.collect_list("text"), "lines", "\n").alias("repaired"))
        .select(
            "conv_id",
            *[F.coalesce(f"report.{c}", F.lit(0)).alias(c) for c in reports.columns if c not in ("conv_id", "audit")],
            F.coalesce("report.audit", F.lit("")).alias("audit"),
            "repaired",
        )
    )
