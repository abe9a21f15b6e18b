"""Benchmark items that reappear in documents, exactly or with a few edits.

An item that occurs with at most ``e`` edits keeps at least one of any ``e + 1`` pieces intact.
So all pieces of all items are searched in one pass over a text, and around each hit the
item's true edit distance decides, computed by Myers' bit-parallel method.  Short items must
occur exactly, as whole words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import free_name, read
from tablelens.output import write_result

#: Edits allowed for each character of an item.
EDIT_RATE = 0.06
#: Items with fewer characters count only where they occur exactly and as whole words.
LEAST_CHARS = 30
#: Such a short item in over this share of the documents, and in over so many, is an ordinary phrase and no leak.
COMMON_SHARE = 0.001
COMMON_DOCS = 10
#: Characters of benchmark items that are searched in one pass; more items take more passes.
BLOCK_CHARS = 4_000_000
LEAKS = "array<struct<item_id: bigint, edits: int, ends_at: bigint, item_chars: int>>"


def plain(text: str | None) -> str:
    """A text in lower case with single blanks between its words."""
    return " ".join((text or "").lower().split())


def nearest_occurrence(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn some part of ``text`` into ``item``, and where the first such part ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    more, less, edits, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & more) + more) ^ more) | same
        rises, falls = less | (full & ~(diagonal | more)), more & diagonal
        if rises & top:
            edits += 1
        elif falls & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, end)
        rises, falls = rises << 1, falls << 1
        keeps = same | less
        more, less = (falls | ~(keeps | rises)) & full, rises & keeps & full
    return best


def _within_word(text: str, at: int) -> bool:
    """True if a word goes on across position ``at``.  East Asian scripts write words without blanks."""
    return 0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1 : at + 1])


class Finder:
    """Finds a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items, self.budgets = items, [int(len(text) * edit_rate) if len(text) >= LEAST_CHARS else 0 for _, text in items]
        pieces = defaultdict(list)
        for i, (_, text) in enumerate(items):
            parts = self.budgets[i] + 1
            cuts = [len(text) * k // parts for k in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces[text[start:end]].append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Each item that occurs in ``text``, with its nearest occurrence's edits and end (in the plain text)."""
        text = plain(text)
        starts = defaultdict(set)
        for last, where in self.pieces.iter(text) if self.items else ():
            for i, end in where:
                starts[i].add(last + 1 - end)
        found = []
        for i, own in sorted(starts.items()):
            (item_id, item), budget = self.items[i], self.budgets[i]
            if len(item) < LEAST_CHARS:
                whole = [s + len(item) for s in own if not _within_word(text, s) and not _within_word(text, s + len(item))]
                if whole:
                    found.append({"item_id": item_id, "edits": 0, "ends_at": min(whole), "item_chars": len(item)})
                continue
            best = (budget + 1, 0)
            for low, high in _joined(sorted(own), budget, len(item)):
                edits, end = nearest_occurrence(item, text[low:high])
                best = min(best, (edits, low + end))
            if best[0] <= budget:
                found.append({"item_id": item_id, "edits": best[0], "ends_at": best[1], "item_chars": len(item)})
        return found


def _joined(starts: list[int], budget: int, size: int) -> Iterator[tuple[int, int]]:
    """The stretches of text around the given starts of an item, joined where they overlap."""
    low, high = None, None
    for start in starts:
        a, b = max(0, start - budget), start + size + budget
        if high is None or a > high:
            if high is not None:
                yield low, high
            low = a
        high = b
    if high is not None:
        yield low, high


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_rate: float = EDIT_RATE,
    block_chars: int = BLOCK_CHARS,
    into: str = "leaks",
) -> DataFrame:
    """``docs`` with the column ``into``, which replaces any of that name: the items in each text.

    A null or empty text has no leaks.  Items that are null or empty are not searched; equal
    items are each reported.  The benchmark is taken in blocks of about ``block_chars``
    characters, one pass over the documents each.  A pass is written before the next begins, so
    no task holds more than one block, however large the benchmark is.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars)
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept), F.array().cast(LEAKS).alias(into))
    schema, text_at = docs.schema, docs.columns.index(text_col)
    leak_type = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int64()), ("item_chars", pa.int32())]))

    def search(block: list[tuple[int, str]]):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(block, edit_rate)
            for batch in batches:
                found = [
                    [*before, *finder.find(text.as_py())]
                    for before, text in zip(batch.columns[-1].to_pylist(), batch.column(text_at), strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, leak_type)], names=[*kept, into])

        return of

    for k in range(blocks):
        if k:
            docs = write_result(docs.sparkSession, docs, "searched-texts")
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        block = sorted(((r.id, plain(r.text)) for r in block), key=lambda x: (x[0] is None, x[0] or 0, x[1]))
        docs = docs.mapInArrow(search([x for x in block if x[1]]), schema)
    return docs


def ordinary_phrases(marked: DataFrame, leaks: str = "leaks") -> list[int | None]:
    """The ids of short items that occur in too many of the documents to tell of a leak.

    Each is in over ``COMMON_SHARE`` of the documents, so there are at most as many as
    documents hold short items on average, divided by that share.
    """
    most = max(COMMON_DOCS, COMMON_SHARE * marked.count())
    short = marked.select(F.array_distinct(F.transform(F.filter(leaks, lambda x: x.item_chars < LEAST_CHARS), lambda x: x.item_id)).alias("ids"))
    return [r.item for r in short.select(F.explode("ids").alias("item")).groupBy("item").count().where(F.col("count") > most).collect()]


def without_leaks(docs: DataFrame, benchmark: DataFrame, item_text: str = "text", **how) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged.

    Short items that are ordinary phrases remove none; ``ordinary_phrases`` names them.
    """
    leaks = free_name(docs, "leaks")
    marked = mark_leaks(docs, benchmark, item_text=item_text, into=leaks, **how)
    held = F.col(leaks)
    chars = F.length(F.trim(F.regexp_replace(F.col(item_text).cast("string"), r"\s+", " ")))
    if not benchmark.where((chars > 0) & (chars < LEAST_CHARS)).isEmpty():
        marked = write_result(docs.sparkSession, marked, "searched-texts")
        phrases = ordinary_phrases(marked, leaks)
        known = F.array(*map(F.lit, (i for i in phrases if i is not None))).cast("array<bigint>")
        ordinary = lambda x: F.coalesce(F.array_contains(known, x.item_id), F.lit(None in phrases))
        held = F.filter(leaks, lambda x: (x.item_chars >= LEAST_CHARS) | ~ordinary(x))
    return marked.where(F.size(held) == 0).select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item it holds, with the edits between them."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id", F.inline("leaks"))
