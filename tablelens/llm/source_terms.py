"""How the sources of a language differ in the terms they use.

Counts are gathered under fixed-width digests of the terms, so no text moves between tasks with
them.  Text returns late: once for each digest that is frequent enough to stay, as its smallest and
largest term, and with the terms that a report names.  Where the two differ, terms share the
digest, and these few are counted again, each by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.common import read
from tablelens.output import write_result

#: Documents of a language that a term has to be in.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
REPORTED = 200
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000
#: A to Z in lower case, and a blank for every other ASCII character that is no letter.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters and non-ASCII characters in a UTF-8 text, A to Z in lower case."""
    return text.translate(LETTERS).split() if text else []


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count``, ``docs`` and ``first`` for each part of the documents.

    A source's term comes once from each part that has it, so sums over ``count`` and ``docs`` are
    its occurrences and documents.  ``first`` holds for one of a part's rows with the same term.
    """
    kinds = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64()), ("first", pa.bool_())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            seen: set[bytes] = set()
            for (lang, source), (count, in_docs) in held.items():
                found = list(count)
                first = [t not in seen for t in found]
                seen.update(found)
                for start in range(0, len(found), 50_000):
                    part = found[start : start + 50_000]
                    columns = [pa.array([name], pa.string()).take(pa.array(np.zeros(len(part), dtype=np.int32))) for name in (lang, source)]
                    numbers = [pa.array(list(map(c.__getitem__, part)), pa.int64()) for c in (count, in_docs)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(part, pa.string()), *numbers, pa.array(first[start : start + 50_000])], schema=kinds)
            held.clear()

        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for lang, source, text in zip(langs, sources, batch.column(2), strict=True):
                count, in_docs = held.setdefault((lang, source), (Counter(), Counter()))
                found = terms(text.as_py())
                count.update(found)
                in_docs.update(set(found))
            if sum(len(count) for count, _ in held.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    slim = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col)), F.col(text_col).cast("string").cast("binary"))
    return slim.mapInArrow(of, "lang string, source string, term string, count long, docs long, first boolean")


def _frequent(parts: DataFrame, least: int, *key: str) -> DataFrame:
    """Each language's keys in at least so many documents, with their occurrences in all and by source."""
    # All rows of a key meet in one task, where they are summed by source first.
    by_source = parts.repartition("lang", "digest").groupBy("lang", *key, "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    sums = [F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("by_source")]
    return by_source.groupBy("lang", *key).agg(*sums).where(F.col("docs") >= least).drop("docs")


def frequent_terms(parts: DataFrame, least: int = LEAST_DOCUMENTS, digest: Callable[[str], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """The terms in at least ``least`` documents of a language, and the text of their digests.

    The first table has ``lang``, ``digest``, ``total``, ``by_source`` (source and count) and ``term``,
    which is null unless other terms share the digest; the second ``digest`` and ``text``.
    """
    spark = parts.sparkSession
    parts = write_result(spark, parts.withColumn("digest", digest("term")), "term-counts")
    merged = write_result(spark, _frequent(parts, least, "digest"), "frequent-digests")
    texts = parts.where("first").groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last"))
    texts = write_result(spark, texts.join(merged.select("digest").hint("merge"), "digest", "left_semi"), "digest-texts")
    # Hardly any: two of a billion terms share a digest of 64 bits less than once in ten tables.
    shared = F.broadcast(texts.where("text < last").select("digest"))
    apart = _frequent(parts.join(shared, "digest", "left_semi"), least, "digest", "term")
    alone = merged.join(shared, "digest", "left_anti").withColumn("term", F.lit(None).cast("string"))
    return write_result(spark, alone.unionByName(apart), "frequent-terms"), texts.select("digest", "text")


def smoothed(count: str, total: str, kept: str) -> str:
    """A term's share of ``total`` in billionths, rounded down, after one more occurrence of each kept term, plus one."""
    return f"(1 + cast(1000000000 as decimal(10, 0)) * cast({count} + 1 as decimal(19, 0)) div nullif({total} + {kept}, 0))"


def excess(p: str, q: str) -> str:
    """The squared difference of two shares relative to the second, rounded down."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _groups(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Each language's sources: occurrences of kept terms there and in the language, kept terms, and the share of an absent term."""
    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    used = found.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = found.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_n"))
    groups = names.join(used, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["n", "kept", "lang_n"])
    return groups.withColumn("absent", F.expr(smoothed("0L", "n", "kept")))


def source_pairs(found: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, the excess summed over all kept terms.

    Most terms are in few sources.  The sum starts from terms that neither source has, then
    corrects it for those in the one, in the other and in both.  Terms with equal counts in the
    same sources are worked out once.  Only ``groups``, one row a source, is sent to every task;
    tables that grow with the terms are not, however small their files are.
    """
    columns = {"a": ("source", "n", "absent", "kept"), "b": ("source", "n", "absent")}
    side = {name: F.broadcast(groups.select("lang", *(F.col(c).alias("kept" if c == "kept" else f"{name}_{c}") for c in cs))) for name, cs in columns.items()}
    pairs = side["a"].join(side["b"], "lang").where("a_source <> b_source")
    share = {name: smoothed(f"{name}_count", f"{name}_n", "kept") for name in "ab"}
    neither, only_a, only_b, both = excess("a_absent", "b_absent"), excess("a_p", "b_absent"), excess("a_absent", "b_p"), excess("a_p", "b_p")

    def part(rows: DataFrame, times: str, value: str) -> DataFrame:
        return rows.select("lang", "a_source", "b_source", F.expr(f"cast({times} as decimal(17, 0)) * cast({value} as decimal(20, 0))").alias("value"))

    alike = write_result(found.sparkSession, found.groupBy("lang", "by_source").agg(F.count("*").alias("times")), "terms-with-equal-counts")
    single = alike.select("lang", "times", F.inline("by_source")).groupBy("lang", "source", "count").agg(F.sum("times").alias("times"))
    single = write_result(found.sparkSession, single, "terms-by-count")
    of = lambda name: single.select("lang", "times", F.col("source").alias(f"{name}_source"), F.col("count").alias(f"{name}_count"))
    with_one = [
        of(name).join(side[name], ["lang", f"{name}_source"]).join(side[other], "lang").where("a_source <> b_source").withColumn(f"{name}_p", F.expr(share[name]))
        for name, other in ("ab", "ba")
    ]
    # Sources lie in order, so each two meet once, and once more the other way round after their equal counts are added up.
    met = alike.where(F.size("by_source") > 1).select("lang", "times", "by_source", F.posexplode("by_source").alias("at", "a"))
    met = met.select("lang", "times", "a", F.explode(F.expr("slice(by_source, at + 2, size(by_source))")).alias("b"))
    met = met.groupBy("lang", *(F.col(f"{x}.{c}").alias(f"{x}_{c}") for x in "ab" for c in ("source", "count"))).agg(F.sum("times").alias("times"))
    ways = [F.struct(*(F.col(f"{x}_{c}").alias(f"{y}_{c}") for y, x in zip("ab", order, strict=True) for c in ("source", "count"))) for order in ("ab", "ba")]
    met = met.select("lang", "times", F.inline(F.array(*ways)))
    met = met.join(side["a"], ["lang", "a_source"]).join(side["b"], ["lang", "b_source"]).withColumns({f"{name}_p": F.expr(share[name]) for name in "ab"})
    parts = [
        part(pairs, "kept", neither),
        part(with_one[0], "times", f"{only_a} - {neither}"),
        part(with_one[1], "times", f"{only_b} - {neither}"),
        part(met, "times", f"{both} - {only_a} - {only_b} + {neither}"),
    ]
    summed = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value"))
    return summed.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"), F.coalesce(F.col("value").cast("long"), F.lit(0)).alias("value"))


def telling_terms(found: DataFrame, texts: DataFrame, groups: DataFrame, most: int = REPORTED) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term) and ``value`` of the ``most`` terms that a source uses more than its language, by excess."""
    used = found.select("lang", "digest", "term", "total", F.inline("by_source")).join(F.broadcast(groups), ["lang", "source"])
    used = used.withColumns({"p": F.expr(smoothed("count", "n", "kept")), "q": F.expr(smoothed("total", "lang_n", "kept"))}).where("p > q")
    used = used.select("lang", "source", "digest", "term", F.expr(excess("p", "q")).alias("value"))
    # Ties at the limit stay until their text decides.
    near = used.withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("place") <= most)
    near = write_result(found.sparkSession, near.drop("place"), "telling-digests")
    named = near.join(texts.hint("merge"), "digest").select("lang", "source", F.coalesce("term", "text").alias("item"), "value")
    return named.withColumn("place", _place()).where(F.col("place") <= most).drop("place")


def _place() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = REPORTED, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms from the language.

    ``docs`` has ``text``, ``lang`` and ``source``, where a null counts as an empty string; other
    columns are not read, and every row is a document.  Rows with ``part`` ``pair`` have another
    source of the language as ``item``, those with ``term`` a term; ``value`` is larger the more they
    differ, and ``rank`` counts from the largest, ties by ``item``.  A source without terms has
    pairs too; an empty table gives an empty result.
    """
    found, texts = frequent_terms(term_counts(docs), least, digest)
    groups = write_result(docs.sparkSession, _groups(docs, found), "sources")
    parts = {"pair": source_pairs(found, groups), "term": telling_terms(found, texts, groups, most)}
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", _place().alias("rank")) for part, rows in parts.items()]
    return ranked[0].union(ranked[1])


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return source_divergence(read(spark, sf_dir, "documents"))
