"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` quote another message, with ``> >`` one that was quoted there, and
so on.  Sentences of quoted passages are hashed in a normal form, however they were wrapped, and
joined to the message that wrote them.  Where several messages wrote a sentence, the deeper
quotes below it tell which one is meant; if they do not, the sentence says nothing.  A message
answers the one from which it quotes most.  Without the quotes, its own words are left, in reply
order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.output import write_result

MARKS = re.compile(r"[ \t]*((?:>[ \t]*)*)")
SENTENCE = re.compile(r"[^.!?]+")
WORD = re.compile(r"\w+")
# How mail programs announce a quotation, in English, German, French and Spanish.
ANNOUNCED = re.compile(r"^(?:On|Am|Le|El)\b.*\b(?:wrote|schrieb|a écrit|escribió)\b.*:$")


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """The passages of a message with their quote level, 0 for its own words, in order."""
    passages: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        marks = MARKS.match(line)
        level, rest = marks[1].count(">"), line[marks.end() :] if marks[1] else line
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(rest.rstrip())
    for (level, lines), (following, _) in zip(passages, passages[1:], strict=False):
        while lines and not lines[-1]:
            lines.pop()
        if lines and following > level and ANNOUNCED.match(lines[-1]):
            lines.pop()
    return [(level, joined) for level, lines in passages if (joined := "\n".join(lines).strip("\n"))]


def _sentences(passage: str) -> Iterator[tuple[int, int]]:
    """The hash and number of words of each sentence, without regard to case, punctuation and line breaks."""
    for sentence in SENTENCE.findall(passage.lower()):
        found = WORD.findall(sentence)
        if found:
            yield xxhash.xxh64_intdigest(" ".join(found)) - (1 << 63), len(found)


def _read_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sentence = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32()), ("level", pa.int32()), ("below", pa.int64())]))
    for batch in batches:
        own, sentences = [], []
        for text in batch.column("text"):
            passages = quote_levels(text.as_py())
            own.append("\n".join(p for level, p in passages if not level))
            found = [(level, h, n) for level, p in passages if level <= 2 for h, n in _sentences(p)]
            below = [xxhash.xxh64_intdigest(str(hs)) - (1 << 63) if (hs := [h for at, h, _ in found if at == level]) else None for level in (1, 2)]
            sentences.append([{"hash": h, "words": n, "level": level, "below": below[level]} for level, h, n in found if level < 2])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(own, pa.string()), pa.array(sentences, sentence)], names=["thread", "id", "at", "text", "sentences"])


def replies(read: DataFrame) -> DataFrame:
    """``thread``, ``id`` and ``parent`` of the messages that quote an earlier one directly.

    A sentence counts if one earlier message alone wrote it, or wrote it above the same quotes.
    """
    each = read.select("thread", "id", "at", F.inline("sentences"))
    place = F.struct("at", "id")
    written = each.where("level = 0").select("thread", "hash", "below", place.alias("writer")).distinct()
    quoted = each.where("level = 1").groupBy("thread", "hash", "below", "id", "at").agg(F.sum("words").alias("words"))

    def only_writer(*keys: str) -> DataFrame:
        turn = F.row_number().over(Window.partitionBy(*keys).orderBy("writer"))
        first_two = written.withColumn("turn", turn).where("turn <= 2").groupBy(*keys)
        writers = first_two.agg(F.min("writer").alias("writer"), F.max(F.when(F.col("turn") == 2, F.col("writer"))).alias("next"))
        alone = (F.col("writer") < place) & (F.col("next").isNull() | (F.col("next") >= place))
        return quoted.join(writers, list(keys)).where(alone).select("thread", "id", "hash", "below", "words", "writer")

    links = only_writer("thread", "hash").unionByName(only_writer("thread", "hash", "below")).distinct()
    weighed = links.groupBy("thread", "id", "writer").agg(F.sum("words").alias("words"))
    best = weighed.groupBy("thread", "id").agg(F.max(F.struct("words", "writer")).alias("best"))
    return best.select("thread", "id", F.col("best.writer.id").alias("parent"))


def _roots(links: DataFrame) -> DataFrame:
    """``thread``, ``id``, ``root`` and ``depth`` of every message with a parent.  Each round doubles the steps taken."""
    spark = links.sparkSession
    ways = write_result(spark, links.select("thread", "id", F.col("parent").alias("root"), F.lit(1).alias("depth")), "reply-paths")
    while True:
        on = ways.select("thread", F.col("id").alias("root"), F.col("root").alias("_up"), F.col("depth").alias("_more"))
        longer = write_result(spark, ways.join(on, ["thread", "root"], "left"), "reply-paths")
        done = longer.where("_up is not null").isEmpty()
        ways = longer.select("thread", "id", F.coalesce("_up", "root").alias("root"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"))
        if done:
            return ways


def link_quotes(messages: DataFrame, id_col: str, at_col: str, text_col: str = "text", thread_col: str | None = None) -> DataFrame:
    """The conversation of each message: ``thread``, ``id``, ``at``, ``root``, ``parent``, ``depth`` and its own ``text``.

    Sorted by ``root``, ``depth`` and ``at``, every message follows the one it answers.  Quotes
    are only looked up within one ``thread_col`` (a mailing list or a subject), if given.  A
    message that quotes none, or whose quotes no earlier message or several wrote, starts a conversation of
    its own, as does one with a null or empty text.  Rows with a null id are left out; of rows
    with one thread and id, the first by time and text counts.  Other columns are not read.
    """
    spark = messages.sparkSession
    thread = F.col(thread_col).cast("string") if thread_col else F.lit("")
    rows = messages.select(F.coalesce(thread, F.lit("")).alias("thread"), F.col(id_col).alias("id"), F.col(at_col).alias("at"), F.col(text_col).cast("string").alias("text"))
    first = rows.where("id is not null").groupBy("thread", "id").agg(F.min(F.struct("at", "text")).alias("first")).select("thread", "id", "first.*")
    schema = ", ".join(f"{name} {kind}" for name, kind in first.dtypes) + ", sentences array<struct<hash: bigint, words: int, level: int, below: bigint>>"
    read = write_result(spark, first.mapInArrow(_read_messages, schema), "messages")
    parents = write_result(spark, replies(read), "replies")
    found = read.drop("sentences").join(parents, ["thread", "id"], "left").join(_roots(parents), ["thread", "id"], "left")
    return found.select("thread", "id", "at", F.coalesce("root", "id").alias("root"), "parent", F.coalesce("depth", F.lit(0)).alias("depth"), "text")
