"""Log probabilities of texts under a log-bilinear neural language model.

The model predicts a token's vector from those of the two tokens before it, by one matrix for
each place.  Noise-contrastive estimation trains it without ever normalising: it learns to tell
real next tokens from noise.  For scoring, every pair of preceding classes is normalised at once
by one product of two matrices, so each token then costs a few look-ups.

The most frequent words are classes of their own.  All other words share one class, in which
a word's probability follows its count.  Together, the probabilities of all tokens add up to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import fold, free_name, in_fold, read, words
from tablelens.output import write_result

END = b""  # counts as a word of its own at the end of each text
CLASSES = 1024
WIDTH = 32
SMOOTHING = 0.1
#: Words with at least this share of all tokens, so at most a million, are looked up inside each task; others by a join.
HEAD_SHARE = 1e-6
NOISE = 64
BATCH = 4096
_OTHER, _END = 0, 1


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (UTF-8) and ``n`` of all words and text ends in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words(text.as_py()))
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield counted()
                counts.clear()
        yield counted()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Counts:
    """Word counts of the training texts: the frequent ones at hand, the others as a table."""

    head: dict[bytes, int]
    tail: DataFrame
    tokens: int
    distinct: int

    def log10(self, n: float) -> float:
        return math.log10((n + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))


def learn_counts(docs: DataFrame, text_col: str = "text") -> Counts:
    """The counts of every word in ``docs``."""
    counts = write_result(docs.sparkSession, count_words(docs, text_col), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    head = counts.where((F.col("n") >= HEAD_SHARE * tokens) & (F.col("n") > 0)).toArrow()
    return Counts(dict(zip(*(head.column(c).to_pylist() for c in ("word", "n")), strict=True)), counts.where(F.col("n") < HEAD_SHARE * tokens), tokens, distinct)


@dataclass
class LogBilinear:
    """Vectors of the classes as context and as target, a matrix for each place before a token, and biases."""

    classes: dict[bytes, int]
    context: np.ndarray
    target: np.ndarray
    places: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.target, self.places, self.bias]


def start_model(counts: Counts, classes: int = CLASSES, width: int = WIDTH) -> LogBilinear:
    """An untrained model whose biases are the classes' log frequencies."""
    frequent = sorted((w for w in counts.head if w != END), key=lambda w: (-counts.head[w], w))[: classes - 2]
    shares = np.array([0.0, counts.head.get(END, 0), *(counts.head[w] for w in frequent)]) + SMOOTHING
    shares /= counts.tokens + SMOOTHING * (counts.distinct + 1)
    shares[_OTHER] = max(1 - shares[1:].sum(), 1e-9)
    draw = np.random.default_rng(0).standard_normal
    vectors = [(0.1 * draw((len(shares), width))).astype(np.float32) for _ in range(2)]
    places = np.stack([np.eye(width), 0.5 * np.eye(width)]).astype(np.float32)
    return LogBilinear({END: _END} | {w: i + 2 for i, w in enumerate(frequent)}, *vectors, places, np.log(shares).astype(np.float32))


def _ids(texts: list[list[bytes]], classes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token's class and the two before it, texts one after the other, and where each text starts."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    get = classes.get
    ids = np.fromiter((get(w, _OTHER) for w in chain.from_iterable(chain(t, (END,)) for t in texts)), dtype=np.int64, count=ends[-1])
    before = np.concatenate(([_END], ids[:-1]))
    before[starts] = _END
    earlier = np.concatenate(([_END], before[:-1]))
    earlier[starts] = _END
    return ids, before, earlier, starts


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sums of the rows of ``values`` that belong to each of ``size`` numbers."""
    order = np.argsort(rows, kind="stable")
    sorted_rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], sorted_rows[1:] != sorted_rows[:-1])))
    out = np.zeros((size, values.shape[1]), dtype=values.dtype)
    out[sorted_rows[first]] = np.add.reduceat(values[order], first, axis=0)
    return out


def contrast(model: LogBilinear, noise: np.ndarray, ids: np.ndarray, before: np.ndarray, earlier: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """The gradient that makes real tokens likelier than noise, which all tokens of a batch share."""
    r1, r2 = model.context[before], model.context[earlier]
    predicted = r1 @ model.places[0] + r2 @ model.places[1]
    drawn = np.searchsorted(noise.cumsum()[:-1], random.random(NOISE))
    own = (predicted * model.target[ids]).sum(axis=1) + model.bias[ids] - np.log(NOISE * noise[ids])
    false = predicted @ model.target[drawn].T + model.bias[drawn] - np.log(NOISE * noise[drawn])
    up = (1 / (1 + np.exp(np.clip(own, -30, 30)))).astype(np.float32)[:, None]
    down = (1 / (1 + np.exp(-np.clip(false, -30, 30)))).astype(np.float32)
    towards = up * model.target[ids] - down @ model.target[drawn]
    size = len(model.bias)
    target = _summed(ids, np.hstack([up * predicted, up]), size)
    np.subtract.at(target, drawn, np.hstack([down.T @ predicted, down.sum(axis=0)[:, None]]))
    context = _summed(before, towards @ model.places[0].T, size) + _summed(earlier, towards @ model.places[1].T, size)
    return [context, target[:, :-1], np.stack([r1.T @ towards, r2.T @ towards]), target[:, -1]]


def train_model(docs: DataFrame, counts: Counts, text_col: str = "text", rate: float = 0.1) -> LogBilinear:
    """A model of all texts in ``docs``: each task trains on its own, and their weighted mean is the model."""
    model = start_model(counts)
    sizes = [p.size for p in model.parts()]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        noise = np.exp(model.bias.astype(np.float64))
        noise /= noise.sum()
        parts, squares = model.parts(), [np.full_like(p, 1.0) for p in model.parts()]
        random, seen = np.random.default_rng(1), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, before, earlier, _ = _ids([words(t.as_py()) for t in batch.column("text")[at : at + 500]], model.classes)
                order = random.permutation(len(ids))
                for start in range(0, len(ids), BATCH):
                    some = order[start : start + BATCH]
                    gradients = contrast(model, noise, ids[some], before[some], earlier[some], random)
                    for part, square, gradient in zip(parts, squares, gradients, strict=True):
                        square += gradient * gradient
                        part += rate * gradient / np.sqrt(square)
                seen += len(ids)
        if seen:
            flat = np.concatenate([p.ravel() for p in parts]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], names=["i", "value", "seen"])

    learnt = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(learn, "i long, value double, seen long")
    mean = learnt.groupBy("i").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
    if mean.num_rows:
        flat = np.empty(sum(sizes), dtype=np.float32)
        flat[mean.column("i").to_numpy()] = mean.column("value").to_numpy()
        pieces = np.split(flat, np.cumsum(sizes)[:-1])
        model = LogBilinear(model.classes, *(piece.reshape(part.shape) for piece, part in zip(pieces, model.parts(), strict=True)))
    return model


class Normalised:
    """Log probabilities of every class after any two classes."""

    def __init__(self, model: LogBilinear):
        self.near, self.far = (model.context @ place @ model.target.T for place in model.places)
        self.near = self.near + model.bias
        tops = [s.max(axis=1, keepdims=True) for s in (self.near, self.far)]
        sums = np.exp(self.near - tops[0]).astype(np.float64) @ np.exp(self.far - tops[1]).astype(np.float64).T
        self.norm = np.log(np.maximum(sums, 1e-300)) + tops[0] + tops[1].T

    def __call__(self, ids: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return self.near[before, ids] + self.far[earlier, ids] - self.norm[before, earlier]


def score_texts(docs: DataFrame, counts: Counts, model: LogBilinear, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10), which replace any of these names.

    ``base_score`` is the text's probability by word counts alone.  A text that is null or has
    no word is scored as one that ends at once.  Repeated rows are scored alike.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c != text_col and c.lower() not in added]
    log_head = {w: counts.log10(n) for w, n in counts.head.items()}
    log_others = math.log10(max(1 - sum(10 ** log_head[w] for w in model.classes if w in log_head), 1e-12))
    classes, unseen = model.classes, counts.log10(0)
    tail, row, rare_log, rare_known = (free_name(docs, c) for c in ("tail", "row", "log", "known"))
    tail_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Normalised(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [words(t.as_py()) for t in rows.columns[-1]]
                ids, before, earlier, starts = _ids(texts, classes)
                logs = np.add.reduceat(table(ids, before, earlier) / math.log(10) - np.where(ids == _OTHER, log_others, 0), starts)
                flat = np.fromiter((log_head.get(w, np.nan) for w in chain.from_iterable(chain(t, (END,)) for t in texts)), dtype=float, count=len(ids))
                known = np.add.reduceat(~np.isnan(flat), starts, dtype=np.int64)
                flat = np.nan_to_num(flat)
                base, others = np.add.reduceat(flat, starts), np.add.reduceat(np.where(ids == _OTHER, flat, 0), starts)
                tails = [[{"word": w, "n": n} for w, n in Counter(w for w in t if w not in log_head).items()] for t in texts]
                made = [pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(known), pa.array(base), pa.array(logs + others), pa.array(tails, tail_type)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *made], names=[*kept, *added, tail])

    slim = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema), f"n_tokens long, n_known long, base_score double, score double, `{tail}` array<struct<word: binary, n: bigint>>"]
    )
    scored = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text_col).cast("string").alias(free_name(docs, "text"))).mapInArrow(score, schema)
    # Once written, a row keeps its number, whatever becomes of the tasks that made it.
    scored = write_result(docs.sparkSession, scored.withColumn(row, F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select(row, F.explode(tail).alias("t")).select(row, "t.word", F.col("t.n").alias("times"))
    zeros = counts.tokens + SMOOTHING * (counts.distinct + 1)
    log = F.coalesce(F.log10((F.col("n") + SMOOTHING) / zeros), F.lit(unseen))
    rare = rare.join(counts.tail, "word", "left").groupBy(row).agg(
        F.sum(log * F.col("times")).alias(rare_log), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias(rare_known)
    )
    more = lambda c, by: (F.col(c) + F.coalesce(F.col(by), F.lit(0))).alias(c)
    return scored.drop(tail).join(rare, row, "left").select(
        *(F.col(f"`{c}`") for c in kept), "n_tokens", more("n_known", rare_known), more("base_score", rare_log), more("score", rare_log)
    )


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability, by a model of those outside the held-out tenth."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    training = docs.where(fold("doc_id", 10) != 0)
    counts = learn_counts(training)
    scored = score_texts(docs, counts, train_model(training, counts))
    return scored.select(
        "doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
