"""Conversations rebuilt from messages that quote each other.

Messages quote what they answer in lines that begin with ``>``, one mark per
level. Every quoted passage is hashed in normalised form and joined to the
message that first said it. The closest quotation tells what a message
answers, and the messages come back in reply order without their quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.words import bind

QUOTE_MARKS = r"^(?:[ \t]*>)+"
#: The line by which mail programs introduce a quotation, in four languages.
ATTRIBUTION = r"(?:^|\n)[ \t]*(?:On|Am|Le|El) [^\n]{1,200}(?:wrote|schrieb[^\n]*|a écrit|escribió)[ \t]?:\s*$"


def passages(text: Column) -> Column:
    """Array of (level, text): the maximal runs of lines with equally many quote marks, in order."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, QUOTE_MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(x, QUOTE_MARKS + r"[ \t]?", "").alias("text")))

    def runs(all_lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(all_lines) - 1), lambda i: (i == 0) | (
            F.get(all_lines, i)["level"] != F.get(all_lines, F.greatest(i - 1, F.lit(0)))["level"]))
        return bind(starts, lambda s: F.transform(s, lambda at, k: F.struct(
            F.get(all_lines, at)["level"].alias("level"),
            F.array_join(F.transform(F.slice(all_lines, at + 1, F.coalesce(F.get(s, k + 1), F.size(all_lines)) - at),
                                     lambda x: x["text"]), "\n").alias("text"))))

    return bind(lines, runs)


def own_text(parts: Column) -> Column:
    """What the message itself says: its unquoted passages without the lines that introduce quotations."""
    own = F.transform(parts, lambda p, k: F.when(p["level"] == 0, F.when(
        F.get(parts, k + 1).isNotNull(), F.regexp_replace(p["text"], ATTRIBUTION, "")).otherwise(p["text"])))
    said = F.filter(F.transform(F.array_compact(own), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")), lambda x: x != "")
    return F.array_join(said, "\n")


def passage_key(text: Column) -> Column:
    """Hash of a passage without regard to case, white space and line breaks; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def link_replies(messages: DataFrame) -> DataFrame:
    """``messages`` (thread, position, text, ...) in reply order, their text without quotes.

    Adds ``reply_to`` (the position of the message that it answers, NULL if it
    quotes none), ``root`` (the position of the first message of its exchange),
    ``level`` (its distance from there) and ``n_quotes``. A quotation may
    repeat a whole message or single lines of it; the earliest message of the
    thread with that text is its source. Of several quotations the one with
    the fewest marks counts, then the latest source. Sorted by thread, root and
    position, every message comes after the one that it answers.

    NULL and empty texts quote nothing. Messages without a thread or position
    stay on their own, and rows that repeat thread and position share their
    links. An empty table stays empty. Columns of ``messages`` that are called
    like the added ones are replaced; all others stay.
    """
    messages = messages.drop("reply_to", "root", "level", "n_quotes")
    parsed = messages.withColumn("_parts", passages(F.col("text"))).withColumn("text", own_text(F.col("_parts")))
    parsed = stored(parsed.withColumn("_quoted", F.filter("_parts", lambda p: p["level"] > 0)).drop("_parts"), "messages")
    texts = F.array_union(F.array("text"), F.split("text", "\n"))
    sources = (parsed.select("thread", "position", F.explode(texts).alias("said"))
               .select("thread", "position", passage_key(F.col("said")).alias("key")).where("key is not null")
               .groupBy("thread", "key").agg(F.min("position").alias("source")))
    quoted = (parsed.select("thread", "position", F.explode("_quoted").alias("quote"))
              .select("thread", "position", "quote.level",
                      F.explode(F.array_union(F.array("quote.text"), F.split("quote.text", "\n"))).alias("said"))
              .select("thread", "position", "level", passage_key(F.col("said")).alias("key")))
    answered = (quoted.join(sources, ["thread", "key"]).where("source < position").groupBy("thread", "position")
                .agg(F.max(F.struct(-F.col("level"), "source"))["source"].alias("reply_to")))
    links = _roots(stored(answered, "replies"))
    return (parsed.join(links, ["thread", "position"], "left")
            .withColumns({"root": F.coalesce("root", "position"), "level": F.coalesce("level", F.lit(0)),
                          "n_quotes": F.size("_quoted")})
            .drop("_quoted").orderBy("thread", "root", "position"))


def _roots(answered: DataFrame) -> DataFrame:
    """(thread, position, reply_to, root, level) of every answer.

    Each pass doubles the distance that messages look back; those that have
    reached the first message of their exchange take no part in later passes.
    """
    links = answered.withColumns({"root": F.col("reply_to"), "level": F.lit(1), "_open": F.lit(True)})
    while True:
        above = links.select("thread", F.col("position").alias("root"), F.col("root").alias("_above"), F.col("level").alias("_more"))
        moved = links.where("_open").join(above, ["thread", "root"], "left").select(
            "thread", "position", "reply_to", F.coalesce("_above", "root").alias("root"),
            (F.col("level") + F.coalesce("_more", F.lit(0))).alias("level"), F.col("_above").isNotNull().alias("_open"))
        links = stored(moved.union(links.where("not _open")), "reply-roots")
        if links.where("_open").isEmpty():
            return links.drop("_open")
