"""Conversations from messages that quote each other, as in mail and forum archives.

Quoted lines begin with one ``>`` per level.  A run of quoted lines of one level is a passage.
Passages are normalised and hashed, and joined to the same lines, one after the other, in
earlier messages of the thread.  The latest message that wrote a passage is a candidate; for
a passage that nobody wrote as a whole, the latest writer of each of its lines is.  A message
replies to the candidate that wrote most of its least nested quoted lines.  Following replies
back to a message that quotes nothing known gives the conversation, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_MARKS = r"^((?:[ \t]*>)*)[ \t]?"


def quote_lines(text: Column) -> Column:
    """The lines of a text as structs ``(level, line)``, without their quote marks."""
    line = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    return F.transform(line, lambda x: F.struct(F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), "[^>]", "")).alias("level"), F.when(F.regexp_like(x, F.lit(r"^[ \t]*>")), F.regexp_replace(x, _MARKS, "")).otherwise(x).alias("line")))


def _named(line: Column) -> Column:
    """Hash of a line without regard to case and white space; null for a blank one."""
    plain = F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def _passages(lines: Column) -> Column:
    """The runs of lines of one level as structs ``(level, names)``, without blank lines."""
    begins = F.filter(F.transform(lines, lambda x, i: F.when((i == 0) | (x["level"] != F.get(lines, i - 1)["level"]), i)), lambda i: i.isNotNull())
    ends = F.concat(F.slice(begins, 2, F.size(lines)), F.array(F.size(lines)))
    runs = F.transform(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda r: F.slice(lines, r["begin"] + 1, r["end"] - r["begin"]))
    return F.transform(runs, lambda r: F.struct(F.get(r, F.lit(0))["level"].alias("level"), _names(r).alias("names")))


def _names(lines: Column) -> Column:
    return F.filter(F.transform(lines, lambda x: x["name"]), lambda x: x.isNotNull())


def _passage_name(names: Column) -> Column:
    return F.when(F.size(names) == 1, F.get(names, F.lit(0))).otherwise(F.xxhash64(names))


def _written(sent: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(thread, message, name)`` of every line that a message wrote, and of every run of lines that may be quoted."""
    starts = quotes.where("size(names) > 1").select("thread", F.get("names", F.lit(0)).alias("name"), F.size("names").alias("n")).distinct()
    lines = sent.select("thread", "message", F.posexplode("own").alias("at", "name"))
    # Only runs that begin and end like a quoted passage are hashed, not all runs of a message.
    spans = lines.join(starts, ["thread", "name"]).groupBy("thread", "message").agg(F.collect_set(F.struct("at", "n")).alias("spans"))
    whole = F.filter("spans", lambda x: x["at"] + x["n"] <= F.size("own"))
    runs = sent.join(spans, ["thread", "message"]).select("thread", "message", F.explode(F.array_distinct(F.transform(whole, lambda x: _passage_name(F.slice("own", x["at"] + 1, x["n"]))))).alias("name"))
    return runs.union(sent.select("thread", "message", F.explode(F.array_distinct("own"))))


def _parents(sent: DataFrame) -> DataFrame:
    """``(thread, message, parent)`` of every message that quotes an earlier one."""
    quotes = sent.select("thread", "message", F.posexplode("passages").alias("place", "p")).select("thread", "message", "place", "p.level", "p.names").where("level > 0 and size(names) > 0")
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), _passage_name(F.col("names")).alias("name"))), F.transform(F.array_distinct("names"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("name"))))
    asked = quotes.select("thread", "message", "level", "place", F.explode(parts).alias("part")).select("thread", "message", "part.name", "level", "place", "part.whole")
    # A message's quotes stand before its own lines, so they only find earlier messages.
    before = Window.partitionBy("thread", "name").orderBy("message", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(_written(sent, quotes), allowMissingColumns=True).withColumn("parent", F.last(F.when(F.col("level").isNull(), F.col("message")), ignorenulls=True).over(before))
    found = found.where("level is not null and parent is not null").groupBy("thread", "message", "level", "place").agg(F.max(F.when(F.col("whole"), F.col("parent"))).alias("writer"), F.collect_set("parent").alias("writers"))
    found = found.groupBy("thread", "message", "level").agg(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("writer").isNull(), F.col("writers")).otherwise(F.array("writer"))))).alias("candidates"))
    found = materialize(found.groupBy("thread", "message").agg(F.min("level").alias("level"), F.min_by("candidates", "level").alias("candidates")), "reply-candidates")
    quoted = quotes.groupBy("thread", "message", "level").agg(F.flatten(F.collect_list("names")).alias("names"))
    several = found.where("size(candidates) > 1").join(quoted, ["thread", "message", "level"]).select("thread", "message", "names", F.explode("candidates").alias("parent"))
    shared = several.join(sent.select("thread", F.col("message").alias("parent"), "own"), ["thread", "parent"]).select("thread", "message", F.struct(F.size(F.array_intersect("names", "own")).alias("n"), "parent").alias("vote"))
    best = shared.groupBy("thread", "message").agg(F.max("vote")["parent"].alias("parent"))
    return found.where("size(candidates) = 1").select("thread", "message", F.get("candidates", F.lit(0)).alias("parent")).union(best)


def link_quotes(messages: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message, with the message it replies to and its conversation.

    Returns ``thread``, ``message`` (``order_col``), ``parent``, ``conversation`` (its first
    message), ``depth`` (replies from there), ``role`` and ``text`` without quoted lines.
    Sorted by ``message`` a conversation is in reply order, since a reply only quotes earlier
    messages.  A message that quotes nothing known begins a conversation.  Rows with a null
    thread or order do too, and link to nothing.  Repeated rows stay.
    """
    rows = messages.select(F.col(thread_col).alias("thread"), F.col(order_col).alias("message"), F.col(role_col).alias("role"), F.col(text_col).isNull().alias("empty"), quote_lines(F.col(text_col)).alias("lines"))
    own = F.filter("lines", lambda x: x["level"] == 0)
    text = F.when(~F.col("empty"), F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \n")))
    rows = rows.select("thread", "message", "role", text.alias("text"), F.transform("lines", lambda x: F.struct(x["level"].alias("level"), _named(x["line"]).alias("name"))).alias("lines"))
    lines = materialize(rows, "message-lines")
    sent = lines.where("thread is not null and message is not null").select("thread", "message", _names(own).alias("own"), _passages(F.col("lines")).alias("passages"))
    parents = _parents(sent)
    # ``up`` jumps twice as far in each round, until it stands on a message without a parent.
    paths = materialize(parents.select("thread", "message", "parent", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")), "reply-paths")
    complete = paths.where("ended")
    while paths.limit(1).count():
        further = complete.union(paths).select("thread", F.col("message").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("ended").alias("_ended"))
        moved = paths.drop("ended").join(further, ["thread", "up"], "left")
        moved = materialize(moved.select("thread", "message", "parent", F.coalesce("_up", "up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_ended", F.lit(True)).alias("ended")), "reply-paths")
        # Only paths that have not ended go on.
        complete, paths = complete.union(moved.where("ended")), moved.where("not ended")
    return lines.join(complete.drop("ended"), ["thread", "message"], "left").select("thread", "message", "parent", F.coalesce("up", "message").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "role", "text")
