"""Toxic documents, and the sentences that make them so.

Labels exist for whole documents only, yet most sentences of a toxic document are harmless.
So the model scores sentences: a document is toxic if at least one sentence is (noisy-or), and
the labels of documents teach it which words make a sentence toxic.  Sentences with the same
signs, most often none, count once, so a long document is not toxic for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import fold, free_name, in_fold, read

BETWEEN_MARKS = re.compile(r"[^.!?\n]+")
LETTER = re.compile(r"[^\W\d_]")
WORD = re.compile(r"[^\W\d_]+")
#: At most so many labelled documents are used for training, those with the smallest hash of their id.
TRAINING_DOCS = 8_000
#: Features in a smaller share of the toxic training documents have no weight.
LEAST_SHARE = 0.003
SCHEMA = "score double, sentence_start long, sentence_length long, sentence_score double"


def sentences(text: str | None) -> Iterator[re.Match]:
    """The parts of a text between end marks and line breaks that hold a letter."""
    return (part for part in BETWEEN_MARKS.finditer(text or "") if LETTER.search(part[0]))


def features(sentence: str) -> set[str]:
    """The words of a sentence, and their beginnings, which inflected forms of a word share."""
    words = set(WORD.findall(sentence.lower()))
    return words.union([w[:4] + "-" for w in words], [w[:5] + "-" for w in words])


@dataclass
class Model:
    """A sentence's log odds are ``bias`` plus the weight of each of its features."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> tuple[float, int | None, int | None, float | None]:
        """The text's probability to be toxic; its worst sentence's start, length and probability."""
        get, signs, worst = self.weights.get, set(), (-math.inf, None, None)
        for sentence in sentences(text):
            odds = self.bias + sum(get(f, 0.0) for f in features(sentence[0]))
            signs.add(round(odds, 9))
            if odds > worst[0]:
                worst = (odds, sentence.start(), sentence.end() - sentence.start())
        if worst[1] is None:
            return 0.0, None, None, None
        clean = -sum(math.log1p(math.exp(min(odds, 30.0))) for odds in sorted(signs))
        return -math.expm1(clean), worst[1], worst[2], 1 / (1 + math.exp(-max(worst[0], -700.0)))


def train(texts: list[str], toxic: list[int], steps: int = 200, rate: float = 1.0, least_share: float = LEAST_SHARE) -> Model:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    Each step also moves every weight towards zero (an L1 penalty), by as much as a feature in
    ``least_share`` of the toxic documents can at best gain.  Rarer ones would stay at zero,
    so they are left out from the start, as are those that clean documents hold about as often.
    """
    positives = sum(toxic)
    if not 0 < positives < len(toxic):
        return Model(30.0 if positives else -30.0, {})  # nothing to tell apart
    in_toxic = Counter(f for t, y in zip(texts, toxic, strict=True) if y for f in set().union(*(features(s[0]) for s in sentences(t))))
    names = sorted(f for f, n in in_toxic.items() if n >= max(2, least_share * positives))
    numbers = {f: i for i, f in enumerate(names)}
    # Only the numbers of these features are kept of each sentence, which is little of all texts.
    split = [{tuple(sorted(numbers[f] for f in features(s[0]) if f in numbers)) for s in sentences(t)} for t in texts]
    in_clean = Counter(i for doc, y in zip(split, toxic, strict=True) if not y for i in set().union(*doc))
    clean_docs = len(toxic) - positives
    telling = [i for i, f in enumerate(names) if in_toxic[f] / positives > 1.25 * in_clean[i] / clean_docs]
    place = {i: k for k, i in enumerate(telling)}
    ids = {names[i]: k for i, k in place.items()}
    rows = [(d, own) for d, doc in enumerate(split) for own in sorted({tuple(place[i] for i in s if i in place) for s in doc})]
    of_doc = np.array([d for d, _ in rows], dtype=np.int64)
    of_row = np.repeat(np.arange(len(rows)), [len(own) for _, own in rows])
    feature = np.array([f for _, own in rows for f in own], dtype=np.int64)
    label = np.array(toxic)[of_doc]
    bias, weights, bias_speed, speed = -6.0, np.zeros(len(ids)), 0.0, np.zeros(len(ids))
    for _ in range(steps):
        odds = np.clip(bias + np.bincount(of_row, weights[feature], len(rows)), -30, 30)
        clean = np.exp(-np.bincount(of_doc, np.logaddexp(0, odds), len(texts)))[of_doc]
        slope = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-4), 1.0) / (1 + np.exp(-odds)) / positives
        speed = 0.9 * speed + np.bincount(feature, slope[of_row], len(ids))
        bias_speed = 0.9 * bias_speed + slope.sum()
        weights -= rate * speed
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * least_share, 0)
        bias -= 0.05 * rate * bias_speed
    return Model(float(bias), {w: float(weights[i]) for w, i in ids.items() if weights[i]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TRAINING_DOCS) -> Model:
    """A model of the labelled documents, of ``most`` of them if there are more.

    Rows without id, text or label teach nothing; a document with several labels is toxic if one says so.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = sorted(texts.join(known, "id").dropDuplicates(["id"]).collect(), key=lambda r: r.id)
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and the place and score of the worst sentence; these replace columns of their names.

    A text that is null or has no word scores 0 and has no worst sentence.  Of equally bad
    sentences the first is named.
    """
    added = [c.split()[0] for c in SCHEMA.split(", ")]
    kept = [c for c in docs.columns if c.lower() not in added]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = zip(*(model.score(t.as_py()) for t in batch.columns[-1]), strict=True)
            columns = [pa.array(c, t) for c, t in zip(scored, (pa.float64(), pa.int64(), pa.int64(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*kept, *added])

    slim = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema), SCHEMA])
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text_col).cast("string").alias(free_name(docs, "text"))).mapInArrow(of, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled ones outside the held-out fifth."""
    docs, labels = (read(spark, sf_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentence_start",
        "sentence_length",
        "sentence_score",
    )
