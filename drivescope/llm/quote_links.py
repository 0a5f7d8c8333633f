"""Conversations from messages that quote each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm.tables import stored

QUOTE_MARKS = r"^([ \t]*>)+[ \t]?"
RANGES = 256


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(F.regexp_replace(marks, r"[^>]", ""))


def _line(line: Column) -> Column:
    words = F.regexp_replace(line, QUOTE_MARKS, "")
    return F.struct(F.when(F.trim(words) == "", -1).otherwise(_level(line)).alias("level"), words.alias("words"))


def _runs(lines: Column) -> Column:
    """Neighbouring lines of equal level as one passage."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (F.get(lines, i)["level"] != F.get(lines, i - 1)["level"])
    )

    def run(starts: Column, start: Column, n: Column) -> Column:
        length = F.coalesce(F.get(starts, n + 1), F.size(lines)) - start
        words = F.array_join(F.slice(lines, start + 1, length)["words"], "\n")
        return F.struct(F.get(lines, start)["level"].alias("level"), words.alias("passage"))

    return _let(starts, lambda starts: F.transform(starts, lambda start, n: run(starts, start, n)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def passages(text: Column) -> Column:
    """The runs of lines of equal quote level: ``level, passage, key``.

    Blank lines end a passage.  Keys are digests of the words in lower case, so that
    another line width or spacing in a quotation changes nothing.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), _line)
    found = F.filter(_let(lines, _runs), lambda x: x["level"] >= 0)

    def keyed(x: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(x["passage"]), r"\s+", " "))
        return F.struct(x["level"].alias("level"), x["passage"].alias("passage"), F.md5(words.cast("binary")).alias("key"))

    return F.transform(found, keyed)


def _latest_before(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Add to ``quotes(key, message_id, ...)`` the last message before that has the passage as its own.

    Messages are dealt to ranges of ids, so that one passage in a great part of all
    messages is many small searches; each range hands its last message on to the next.
    """
    cuts = originals.agg(F.percentile_approx("message_id", [k / RANGES for k in range(1, RANGES)], 10_000)).first()[0] or []
    span = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c < F.col("message_id")))
    both = quotes.withColumn("own", F.lit(None).cast("long")).unionByName(
        originals.select("key", "message_id", F.col("message_id").alias("own")), allowMissingColumns=True
    )
    both = stored(both.withColumn("span", span), "passages")
    before = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    here = both.withColumn("found", F.max("own").over(before)).where("own is null").drop("own")
    by_span = both.groupBy("key", "span").agg(F.max("own").alias("last"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    by_span = by_span.withColumn("carried", F.max("last").over(earlier)).select("key", "span", "carried")
    return here.join(by_span, ["key", "span"]).withColumn("found", F.coalesce("found", "carried")).drop("span", "carried")


def _places(parents: DataFrame) -> DataFrame:
    """``message_id, conversation_id, depth`` from ``parents(message_id, parent_id)``.

    Every turn doubles how far up each message has looked, until it meets one without a parent.
    """
    places = parents.select("message_id", F.col("parent_id").alias("up"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    while not places.where("not done").isEmpty():
        above = places.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        looked = places.where("not done").join(above, "up", "left").select(
            "message_id",
            F.coalesce("next", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("done"),
        )
        places = stored(places.where("done").union(looked), "places")
    return places.select("message_id", F.col("up").alias("conversation_id"), "depth")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Put ``messages(message_id, role, text)`` into the conversations that their quotations show.

    Returns for each row ``conversation_id, depth, message_id, parent_id, role, text``:
    the first message of the conversation, the number of messages replied to
    before this one, the message it answers, and its own words without quotations.
    Ordered by conversation, depth and id, every message comes after what it answers.

    Ids grow with time.  Quoted passages, marked by ``>`` once for each level, are
    linked to the latest earlier message that has the passage as its own words.  If
    several are quoted, the least nested passages decide, then the longest, then the
    latest message; so an answer to a lost message hangs under what that one quoted.
    A message that quotes nothing known starts a conversation.  Repeated rows are
    repeated; rows without an id stand alone, with a null conversation.  A null text
    gives an empty one.  Other columns are not read.
    """
    parsed = stored(messages.select("message_id", "role", passages(F.col("text")).alias("passages")), "parsed")
    each = parsed.where("message_id is not null").select("message_id", F.explode("passages").alias("p")).select("message_id", "p.*")
    originals = each.where("level = 0").select("key", "message_id").distinct()
    quotes = each.where("level > 0").groupBy("key", "message_id").agg(F.min("level").alias("level"), F.max(F.length("passage")).alias("length"))
    met = _latest_before(quotes, originals).where("found is not null").groupBy("message_id", "level", "found").agg(F.sum("length").alias("length"))
    best = F.max(F.struct(-F.col("level"), "length", "found"))["found"]
    parents = stored(met.groupBy("message_id").agg(best.alias("parent_id")), "parents")
    own = F.array_join(F.filter("passages", lambda p: p["level"] == 0)["passage"], "\n\n")
    return (
        parsed.select("message_id", "role", own.alias("text"))
        .join(parents, "message_id", "left")
        .join(_places(parents), "message_id", "left")
        .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "role", "text")
    )
