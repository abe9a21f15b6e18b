"""The language of a document, from the ranks of its most frequent n-grams.

A profile lists the most frequent n-grams of a language, or of one document, in order.  The
out-of-place distance between a document and a language adds up how far each of the document's
n-grams stands from its place in the language's profile; one that is missing there counts as
far as the profile is long.  The language with the smallest distance wins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import fold, free_name, in_fold, read
from tablelens.output import write_result

LONGEST_GRAM = 3
PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Below this share of agreement with its best profile, a text is in none of the known languages.
#: It holds where too few labelled texts are there to learn limits from (see ``least_scores``).
LEAST_SCORE = 0.05
LEAST_TEXTS = 50
#: A limit is so many times as far below the median score as the lowest twentieth of the scores begins.
SPREADS = 4
_BITS = 21  # of one code point; three fit into 64 bits


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str | None) -> np.ndarray:
    """The n-grams of one to three characters in a text's words, each packed into one integer.

    Words are runs of letters in lower case, with a blank at either end.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = (pairs[:-1] << _BITS) | codes[2:]
    return np.concatenate((codes[codes != 0], pairs, triples[codes[1:-1] != 0]))


def ranked(found: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go to the smaller one."""
    distinct, counts = np.unique(found, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:size]]


def profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language in ``docs``, counted over all rows that have a text and a language.

    Only the profiles themselves, ``size`` n-grams for each language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                texts[lang].append(text)
            for lang, own in texts.items():
                for start in range(0, len(own), 500):
                    distinct, counts = np.unique(np.concatenate([grams(t) for t in own[start : start + 500]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct), pa.array(counts)], names=["lang", "gram", "n"]
                    )

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = write_result(docs.sparkSession, counts, "gram-counts")
    langs = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    if not langs:
        return {}
    tops = [counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(size) for lang in langs]
    found = defaultdict(list)
    for r in reduce(DataFrame.union, tops).collect():
        found[r.lang].append((-r.n, r.gram))
    return {lang: np.array([g for _, g in sorted(found[lang])], dtype=np.int64) for lang in langs}


class Places:
    """Where each known n-gram stands in the profile of each language."""

    def __init__(self, known: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(known), size
        self.grams = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *known.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)  # the last row: in no profile
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, known[lang]), i] = np.arange(len(known[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and 1 less that distance's share of the largest."""
        own = ranked(grams(text), self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[np.append(self.grams, -1)[at] != own] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(own)))


def identify(docs: DataFrame, known: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score`` (0 to 1), which replace any of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every text when no
    language is known.  Equally near languages: the first by name.
    """
    places = Places(known)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [places.nearest(t.as_py()) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*kept, "lang_pred", "lang_score"],
            )

    slim = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text_col).cast("string").alias(free_name(docs, "text")))
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("lang_pred", "string").add("lang_score", "double")
    return slim.mapInArrow(of, schema)


def _letter_count(text: str) -> int:
    return int(_letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")].sum())


def least_scores(docs: DataFrame, known: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang") -> list[float]:
    """The least score of a text in a known language, by the number of binary digits of its count of letters.

    Learnt from the scores of all texts that have a language, and of their beginnings of many
    lengths.  Lengths of which there are too few take the limit of the next shorter one.
    """
    places = Places(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for part in (*(text[: 3 << i] for i in range(len(text).bit_length()) if 3 << i < len(text)), text):
                    if letters := _letter_count(part):
                        counts[letters.bit_length(), round(1000 * places.nearest(part)[1])] += 1
        sizes, scores = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (sizes, scores, list(counts.values()))], names=["size", "score", "n"])

    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).dropna().select("text")
    counts = labelled.mapInArrow(count, "size long, score long, n long").groupBy("size", "score").agg(F.sum("n").alias("n")).orderBy("size", "score").collect()
    limits = [LEAST_SCORE]
    for size in range(1, max([0, *(r["size"] for r in counts)]) + 1):
        scores, n = np.array([(r.score, r.n) for r in counts if r["size"] == size]).reshape(-1, 2).T
        if n.sum() < LEAST_TEXTS:
            limits.append(limits[-1])
            continue
        low, median = (scores[np.searchsorted(n.cumsum(), share * n.sum())] / 1000 for share in (0.05, 0.5))
        limits.append(max(LEAST_SCORE, float(median - SPREADS * (median - low))))
    return limits


def least_score(text: Column, limits: list[float]) -> Column:
    """The limit for a text, from those that ``least_scores`` has learnt."""
    size = F.length(F.bin(F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long")))
    return F.get(F.array(*map(F.lit, limits)), F.least(size, F.lit(len(limits) - 1)))


def recognised(score: str = "lang_score", lang: str = "lang_pred", least: float | Column = LEAST_SCORE) -> Column:
    """True where a text is in one of the known languages."""
    return (F.col(lang) != UNDETERMINED) & (F.col(score) >= least)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by profiles of those outside the held-out quarter."""
    docs = read(spark, sf_dir, "documents")
    known = profiles(docs.where(fold("doc_id", 4) != 2))
    found = identify(docs.select("doc_id", "text"), known)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
