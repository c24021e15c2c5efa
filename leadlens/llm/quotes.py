"""Conversations from messages that quote each other, made of DataFrame functions only.

Quote marks at the start of a line give its level.  Every quoted line is looked up by the
hash of its normalised text among the lines that earlier messages of the same conversation
wrote themselves.  The message that wrote most of them is the one replied to, and only the
lines that were found are taken out of the reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

MARKS = r"^[ \t]*(?:>[ \t]?)+"
ATTRIBUTION = r"^[ \t]*(?:On|Am|Le|El) .{1,200}(?:wrote|schrieb|écrit|escribió)[^:]{0,40}:[ \t\r]*$"
SPAN = 256  # turns whose lines are compared in one task
PART = 1_000  # turns in one row of conversations


def quoted_lines(text: Column) -> Column:
    """Array of (level, hash, line) per line; level 0 is what the author wrote.

    The hash leaves out quote marks, case and white space; it is null for blank lines.
    """

    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, MARKS, 0)
        plain = F.trim(F.regexp_replace(F.lower(F.substr(x, F.length(marks) + 1)), r"\s+", " "))
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        return F.struct(level.alias("level"), F.when(plain != "", F.xxhash64(plain)).alias("hash"), x.alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def _sources(lines: DataFrame) -> DataFrame:
    """The quoted lines, each with the latest earlier turn that wrote it (``source``).

    A line that very many messages share is compared in spans of turns, each of which
    starts from the last writer before it.
    """
    lines = lines.withColumn("span", F.floor(F.col("turn") / SPAN))
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    same = Window.partitionBy("conv_id", "hash")
    last = lines.where("level = 0").groupBy("conv_id", "hash", "span").agg(F.max("turn").alias("last"))
    quoted = lines.where("level > 0").select("conv_id", "hash", "span").distinct().withColumn("last", F.lit(None).cast("long"))
    spans = last.union(quoted).groupBy("conv_id", "hash", "span").agg(F.max("last").alias("last"))
    before = F.max("last").over(same.orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    within = F.max(wrote).over(Window.partitionBy("conv_id", "hash", "span").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1))
    found = lines.withColumn("within", within).where("level > 0").join(spans.withColumn("before", before), ["conv_id", "hash", "span"])
    return found.select("conv_id", "turn", "level", "hash", F.coalesce("within", "before").alias("source")).where("source IS NOT NULL")


def link_replies(
    messages: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The messages without what they quote, each with the message that it answers.

    One row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``reply_to`` (the turn
    that its first-level quotes come from, null if it quotes no earlier message) and
    ``quoted_turns`` (the source of each quote level, outermost reply first).  A reply has a
    later turn than what it answers, so turns give the reply order.  Where several messages
    wrote a line, the latest earlier one counts; where several have as many of the quoted
    lines, the latest.  Lines with quote marks that no earlier message wrote are the
    author's own and stay, as does a line like "On Monday, Ann wrote:" before them.
    Messages that share a conversation and a turn share their links.  Rows without
    conversation or turn stay whole, unlinked.
    """
    split = messages.select(
        F.col(conversation).alias("conv_id"), F.col(order).cast("long").alias("turn"), F.col(role).alias("role"), quoted_lines(F.col(text)).alias("lines")
    )
    lines = split.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", F.inline("lines")).where("hash IS NOT NULL")
    found = _sources(cut_lineage(lines.select("conv_id", "turn", "level", "hash")))
    votes = found.groupBy("conv_id", "turn", "level", "source").agg(F.count("*").alias("n"), F.collect_set("hash").alias("hashes"))
    sources = votes.groupBy("conv_id", "turn", "level").agg(
        F.max(F.struct("n", "source"))["source"].alias("source"), F.flatten(F.collect_list("hashes")).alias("hashes")
    )
    links = sources.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("level") == 1, F.col("source"))).alias("reply_to"),
        F.sort_array(F.collect_list(F.struct("level", "source")))["source"].alias("quoted_turns"),
        F.flatten(F.collect_list("hashes")).alias("hashes"),
    )
    known = lambda x: F.coalesce((x["level"] > 0) & F.array_contains("hashes", x["hash"]), F.lit(False))

    def own(x: Column, i: Column) -> Column:
        following = F.get("lines", i + 1)
        following = F.when(following["hash"].isNull(), F.get("lines", i + 2)).otherwise(following)  # past a blank line
        return ~known(x) & ~((x["level"] == 0) & x["line"].rlike(ATTRIBUTION) & known(following))

    plain = F.array_join(F.transform(F.filter("lines", own), lambda x: x["line"]), "\n")
    linked = split.join(links, ["conv_id", "turn"], "left")
    return linked.select("conv_id", "turn", "role", F.trim(plain, F.lit(" \t\r\n")).alias("text"), "reply_to", "quoted_turns")


def conversations(linked: DataFrame) -> DataFrame:
    """Whole conversations in reply order: ``conv_id``, ``part`` and ``messages``.

    ``linked`` comes from :func:`link_replies`.  A message in ``messages`` has its turn,
    role, text and ``reply_to``.  Long conversations take several rows, a ``part`` for each
    1,000 turns; messages without a conversation or turn are left out.
    """
    rows = linked.where("conv_id IS NOT NULL AND turn IS NOT NULL").withColumn("part", F.floor(F.col("turn") / PART))
    message = F.struct("turn", "role", "text", "reply_to")
    return rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(message)).alias("messages"))
