"""Token ids of texts under a SentencePiece byte-pair model, and texts from token ids.

No piece of such a vocabulary runs on past a word into the next blank, so words are encoded apart
and each distinct word once.  All new words of a batch lie in one flat array of symbols.  A round
finds the best-ranked pair of neighbours in every word, merges its leftmost occurrences in all
words at once, and closes the gaps; words without a pair in the vocabulary leave the array.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from tablelens.llm.common import read

BLANK = "▁"
NEVER = np.iinfo(np.int32).max
#: Words whose ids a task remembers.
REMEMBERED = 400_000
#: Words that are merged together: their arrays fit in a processor's cache.
ROUND_WORDS = 8_000
#: Characters of the texts that are encoded together, but for a single longer text.
BATCH_CHARS = 2_000_000
#: Words with more symbols than this, and a pair that has to be merged one by one, leave the common rounds.
LONG_WORD = 2000

codecs.register_error("mark-each-byte", lambda error: ("\ufffd", error.start + 1))


class PieceModel:
    """The vocabulary of a byte-pair model with byte fallback, as tables for whole arrays of symbols.

    A symbol is a piece's id, or the number of pieces plus its code point for a character that is
    no piece.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = range(self.processor.get_piece_size())
        special = {i for i in pieces if self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)}
        self.size, self.end = len(pieces), self.processor.eos_id()
        text = [self.processor.id_to_piece(i) for i in pieces]
        self.bytes = {int(text[i][3:-1], 16): i for i in special if self.processor.is_byte(i)}
        ids = {text[i]: i for i in pieces if i not in special}
        if len(self.bytes) != 256 or any(BLANK in t.lstrip(BLANK) for t in ids):
            raise ValueError("the model needs a piece for every byte, and no piece with a blank after other characters")
        symbols = {c: self.size + ord(c) for t in ids for c in t} | ids
        self.symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for c, i in symbols.items():
            if len(c) == 1:
                self.symbol_of[ord(c)] = i
        by_score = {s: r for r, s in enumerate(sorted({self.processor.get_score(i) for i in ids.values()}, reverse=True))}
        rank = {t: by_score[self.processor.get_score(i)] for t, i in ids.items()}
        pairs = sorted((symbols[t[:k]] << 32 | symbols[t[k:]], rank[t], i, t[:k], t[k:]) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in symbols and t[k:] in symbols)
        self.keys = np.array([p[0] for p in pairs] or [-1], dtype=np.int64)
        self.ranks = np.array([p[1] for p in pairs] or [NEVER], dtype=np.int32)
        self.merged = np.array([p[2] for p in pairs] or [0], dtype=np.int64)
        #: Pieces that may at once be part of a pair ranked no worse: their other occurrences have to wait.
        self.hasty = np.zeros(self.size, dtype=bool)
        self.hasty[[ids[part] for _, r, _, *parts in pairs for part in parts if part in ids and r <= rank[part]]] = True
        alone = {chr(c) for c in range(128)} - {c for t in ids if len(t) > 1 for c in t} - {BLANK}
        alone = "".join(map(re.escape, sorted(alone)))
        self.words = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|[{alone}]" if alone else "")).findall
        self.opens_blank = [t.startswith(BLANK) for t in text]
        self.spelt = [b"" if self.processor.is_control(i) else t.replace(BLANK, " ").encode() for i, t in enumerate(text)]
        for byte, i in self.bytes.items():
            self.spelt[i] = bytes([byte])
        self.spelt[self.processor.unk_id()] = " ⁇ ".encode()

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the merged piece of each pair; ``NEVER`` for pairs that are no piece."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), self.merged[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left when no pair of neighbours is a piece, and the number of the word each belongs to."""
        symbol = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        rank, piece = np.full(len(symbol), NEVER, dtype=np.int32), np.zeros(len(symbol), dtype=np.int64)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside], piece[inside] = self.pair(symbol[inside], symbol[inside + 1])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(starts, append=len(symbol))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            at = np.flatnonzero((rank == best) & (rank != NEVER))
            first = np.concatenate((np.ones(min(len(at), 1), dtype=bool), word[at[1:]] != word[at[:-1]]))
            hasty = np.zeros(len(words), dtype=bool)
            hasty[word[at[self.hasty[piece[at]]]]] = True
            # In a row of overlapping occurrences, every other one is merged.
            row = np.flatnonzero(first | np.concatenate((first[:1], at[1:] != at[:-1] + 1)))
            turn = np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at)))
            at = at[first | (~hasty[word[at]] & (turn % 2 == 0))]
            stays = best != NEVER
            for i in np.flatnonzero((lengths > LONG_WORD) & hasty[word[starts]]):
                own = slice(starts[i], starts[i] + lengths[i])
                left = self.merge_one_by_one(symbol[own])
                done.append((np.full(len(left), word[starts[i]], dtype=np.int32), left))
                stays[own], best[own] = False, 0
                at = at[word[at] != word[starts[i]]]
            finished = best == NEVER
            if finished.any():
                done.append((word[finished], symbol[finished]))
            symbol[at] = piece[at]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            symbol, word, rank, piece = symbol[stays], word[stays], rank[stays], piece[stays]
            rank[at] = NEVER
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(symbol)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], piece[changed] = self.pair(symbol[changed], symbol[changed + 1])
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = word.argsort(kind="stable")
        return word[order], symbol[order]

    def merge_one_by_one(self, symbols: np.ndarray) -> np.ndarray:
        """What ``merge`` leaves of one word, in time that hardly grows faster than its length."""
        symbol, size = symbols.tolist(), len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        table = self.pair_table
        heap = [(*found, i, i + 1) for i in range(size - 1) if (found := table.get((symbol[i], symbol[i + 1])))]
        heap = [(rank, i, j, piece, symbol[i], symbol[j]) for rank, piece, i, j in heap]
        heapq.heapify(heap)
        while heap:
            _, i, j, piece, left, right = heapq.heappop(heap)
            if symbol[i] != left or symbol[j] != right or after[i] != j:
                continue
            symbol[i], symbol[j], after[i] = piece, -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (found := table.get((symbol[a], symbol[b]))):
                    heapq.heappush(heap, (found[0], a, b, found[1], symbol[a], symbol[b]))
        return np.array([s for s in symbol if s >= 0], dtype=np.int64)

    @cached_property
    def pair_table(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self.keys.tolist(), self.ranks.tolist(), self.merged.tolist(), strict=True)
        return {(k >> 32, k & 0xFFFFFFFF): (rank, piece) for k, rank, piece in pairs}

    def word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as little-endian integers; characters that are no piece become the pieces of their bytes."""
        word, symbol = self.merge(words)
        strange = np.flatnonzero(symbol >= self.size)
        if len(strange):
            spelt = [[self.bytes[b] for b in chr(s - self.size).encode("utf-8", "replace")] for s in symbol[strange].tolist()]
            times = np.ones(len(symbol), dtype=np.int64)
            times[strange] = [len(s) for s in spelt]
            strange = np.repeat(symbol >= self.size, times)
            word, symbol = np.repeat(word, times), np.repeat(symbol, times)
            symbol[strange] = [i for s in spelt for i in s]
        flat = symbol.astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends, strict=False))

    def encode(self, texts: list[str], known: dict[str, bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian integers, the end id last; ``known`` remembers words."""
        split = [self.words(self.processor.normalize(t)) if t else [] for t in texts]
        new = list({w for words in split for w in words if w not in known})
        for start in range(0, len(new), ROUND_WORDS):
            part = new[start : start + ROUND_WORDS]
            known.update(zip(part, self.word_ids(part), strict=True))
        end = np.array([self.end], dtype="<i4").tobytes()
        for words in split:
            yield b"".join(map(known.__getitem__, words)) + end

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without the blank that encoding puts first, and with a replacement mark for each stray byte."""
        out = b"".join(map(self.spelt.__getitem__, ids))
        first = next((i for i in ids if self.spelt[i]), self.end)
        return out[self.opens_blank[first] :].decode("utf-8", "mark-each-byte")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The tables of a model, made once in each Python process."""
    return PieceModel(model)


@lru_cache(maxsize=2)
def remembered(model: bytes) -> dict[str, bytes]:
    """The words that this Python process has encoded, with their ids."""
    return {}


def model_bytes(path: str | None = None) -> bytes:
    """A model file, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _with_column(rows: DataFrame, source: str, into: str, kind: DataType, made: Callable[[pa.RecordBatch], Iterator[pa.Array]]) -> DataFrame:
    """``rows`` with a column that ``made`` gives piece by piece, in order, for ``source`` of a batch."""
    rest = rows.drop(into) if into != source else rows
    source_at = rest.columns.index(source)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for column in made(batch.column(source_at)):
                columns = [*batch.slice(start, len(column)).columns, column]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                start += len(column)

    schema = StructType([*rest.schema.fields]).add(into, kind)
    return rest.mapInArrow(of, schema)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, the end id last.

    A null or empty text has the end id only.  Repeated rows stay.  A column that is already named
    ``into`` is replaced; all others stay as they are.
    """

    def ids(column: pa.Array) -> Iterator[pa.Array]:
        pieces, known, start = piece_model(model), remembered(model), 0
        lengths = pc.fill_null(pc.utf8_length(column), 0).to_numpy()
        while start < len(column):
            size = max(int(np.searchsorted(np.cumsum(lengths[start:]), BATCH_CHARS, side="right")), 1)
            if len(known) > REMEMBERED:
                known.clear()
            found = list(pieces.encode(column.slice(start, size).to_pylist(), known))
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype="<i4"))
            start += size

    return _with_column(docs, text_col, into, ArrayType(IntegerType()), ids)


def decode(rows: DataFrame, model: bytes, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of each list of token ids.

    A null or empty list gives an empty text, null ids in a list are passed over.  A column that is
    already named ``into`` is replaced; all others stay as they are.
    """

    def texts(column: pa.Array) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for start in range(0, len(column), 500):
            yield pa.array([pieces.decode([i for i in ids or () if i is not None]) for ids in column.slice(start, 500).to_pylist()], pa.string())

    return _with_column(rows, ids_col, into, StringType(), texts)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    model = model_bytes()
    tokens = decode(encode(read(spark, sf_dir, "documents").select("doc_id", "text"), model).drop("text"), model)
    digest = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
