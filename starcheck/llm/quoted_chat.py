"""Build conversations from messages that quote one another.

Messages such as mail replies say what they answer only by quoting it.  Each
line's leading ``>`` marks give its quote level.  What a message quotes at its
first level, freed of one mark, is the message it answers: with that one's own
quotes, or without them, or only some of its lines.  All three are normalised and
hashed, and looked up among the hashes of earlier messages; the fullest match wins,
and of equal messages the latest before the reply.  Following these links to their start gives each
message its conversation and place, and the quotes are taken out.

Messages may say in which exchange they were sent: a mailbox, channel or ticket.
A message then answers only messages of its own exchange, so conversations that
open with the same greeting stay apart.  Without it only time tells equal messages
apart.

Only Spark functions are used.  The lookup sorts all hashes by value and time over
even ranges, so a greeting that opens a third of all conversations is no hot spot.
Null texts are empty; a message without a time is never an original and answers
nothing.  Message ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcheck.session import cut_lineage

MARKS = r"^(\s*>)+"
# An introduction such as "On Monday, Ann wrote:" belongs to the quote that follows.
INTRODUCTION = r"(?i)\b(wrote|writes|said)\s*:\s*$"
LEAST_LINE = 20


def quote_level(line: F.Column) -> F.Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _unmarked(line: F.Column) -> F.Column:
    return F.regexp_replace(line, r"^\s*> ?", "")


def _normal(text: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add ``lines`` (text and level), ``own`` (text without quotes) and ``quoted`` (first-level quote, freed of one mark)."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n", -1),
        lambda line: F.struct(line.alias("text"), quote_level(line).alias("level")),
    )
    leads = lambda i: F.coalesce(F.get("lines", i + 1)["level"] > 0, F.lit(False))
    own = F.filter("lines", lambda line, i: (line["level"] == 0) & ~(line["text"].rlike(INTRODUCTION) & leads(i)))
    quoted = F.transform(F.filter("lines", lambda line: line["level"] > 0), lambda line: _unmarked(line["text"]))
    return (
        messages.withColumn("lines", lines)
        .withColumn("own", F.trim(F.array_join(F.transform(own, lambda line: line["text"]), "\n")))
        .withColumn("quoted", quoted)
    )


def _forms(whole: F.Column, own: F.Column, lines: F.Column) -> F.Column:
    """Hashes by which a message can be known in its exchange: all of it, without quotes, and line by line."""
    exchange = F.coalesce(F.concat(F.lit("="), F.col("exchange").cast("string")), F.lit(""))
    key = lambda kind, text: F.unhex(F.md5(F.concat_ws("\n", F.lit(str(kind)), _normal(text), exchange).cast("binary")))
    form = lambda kind, text: F.struct(F.lit(kind).alias("kind"), key(kind, text).alias("key"), (_normal(text) != "").alias("full"))
    single = F.transform(F.filter(lines, lambda line: F.length(line) >= LEAST_LINE), lambda line: form(2, line))
    return F.filter(F.array_union(F.array(form(0, whole), form(1, own)), single), lambda x: x["full"])


def latest_before(originals: DataFrame, quotes: DataFrame) -> DataFrame:
    """``quotes`` (key, kind, sent, message_id) with ``original``, the latest of ``originals`` of the same key sent earlier.

    Both are sorted together, in ranges of even size whatever the keys.  The original
    sought is the nearest one above a quote: in its own range, or else the last one of
    the ranges before.
    """
    rows = originals.select("key", F.lit(None).cast("int").alias("kind"), "sent", "message_id").unionByName(quotes)
    order = [F.col("key"), F.col("sent"), F.col("kind").desc_nulls_last(), F.col("message_id")]  # what is sent at once is not earlier
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    original = F.when(F.col("kind").isNull(), F.struct("key", "sent", "message_id"))
    above = Window.partitionBy("range").orderBy(*order)
    ends = ranged.groupBy("range").agg(F.max(original).alias("end"))  # one row a range
    carried = ends.select(
        F.col("range").alias("_range"), F.max("end").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    seen = ranged.withColumn("seen", F.last(original, ignorenulls=True).over(above.rowsBetween(Window.unboundedPreceding, 0)))
    found = seen.where("kind IS NOT NULL").join(F.broadcast(carried), F.col("range") == F.col("_range"))
    return found.withColumn("original", F.coalesce("seen", "carried")).where("original.key = key").select(*quotes.columns, "original")


def answered(parsed: DataFrame) -> DataFrame:
    """message_id and parent_id for each message that quotes an earlier one of its exchange."""
    top = F.filter("quoted", lambda line: quote_level(line) == 0)
    longest = F.array_max(F.transform(top, lambda line: F.struct(F.length(line).alias("n"), line.alias("line"))))["line"]
    known = _forms(F.coalesce("text", F.lit("")), F.col("own"), F.split("own", "\n", -1))
    asked = _forms(F.array_join("quoted", "\n"), F.array_join(top, "\n"), F.array_compact(F.array(longest)))
    timed = parsed.where("sent IS NOT NULL")
    spread = lambda frame, forms: frame.select("message_id", "sent", F.explode(forms).alias("form")).select("form.key", "form.kind", "sent", "message_id")
    found = latest_before(spread(timed, known), spread(timed.where(F.size("quoted") > 0), asked))
    return found.groupBy("message_id").agg(F.min_by(F.col("original.message_id"), "kind").alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages (message_id, sent, role, text, and exchange if known) as conversations in reply order.

    Returns conversation_id (its first message), position (0 for the first message,
    then one more than the message answered), message_id, parent_id, sent, role,
    text without quotes, and the deepest quote level found.
    """
    exchange = F.col("exchange") if "exchange" in messages.columns else F.lit(None).cast("string").alias("exchange")
    parsed = parse_quotes(messages.select("message_id", exchange, "sent", "role", "text"))
    links = answered(parsed).withColumnRenamed("message_id", "_id")
    level = F.coalesce(F.array_max(F.transform("lines", lambda line: line["level"])), F.lit(0))
    found = cut_lineage(
        parsed.join(links, F.col("message_id") == F.col("_id"), "left").select(
            "message_id", "parent_id", "sent", "role", F.col("own").alias("text"), level.alias("quote_level")
        )
    )
    # Each round doubles how far a message sees back, until all see their first message.
    place = found.select(
        "message_id",
        F.coalesce("parent_id", "message_id").alias("seen"),
        F.col("parent_id").isNotNull().cast("int").alias("position"),
    )
    while True:
        place = cut_lineage(place)
        behind = place.where("position > 0").select(
            F.col("message_id").alias("_id"), F.col("seen").alias("_seen"), F.col("position").alias("_position")
        )
        if place.join(behind, F.col("seen") == F.col("_id"), "left_semi").isEmpty():
            break
        place = place.join(behind, F.col("seen") == F.col("_id"), "left").select(
            "message_id",
            F.coalesce("_seen", "seen").alias("seen"),
            (F.col("position") + F.coalesce("_position", F.lit(0))).alias("position"),
        )
    place = place.select(F.col("message_id").alias("_id"), F.col("seen").alias("conversation_id"), "position")
    return found.join(place, F.col("message_id") == F.col("_id")).select(
        "conversation_id", "position", "message_id", "parent_id", "sent", "role", "text", "quote_level"
    )
