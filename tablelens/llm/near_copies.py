"""Near copies of documents, found by SimHash fingerprints that differ in a few bits.

A fingerprint holds one bit per bit of its shingles' hashes: the value that most of them have.
Two fingerprints within ``max_distance`` bits agree entirely on some blocks of bits, so only
fingerprints that share such blocks are compared.  There, a table of distances to many fixed
reference fingerprints (pivots) discards most pairs: by the triangle inequality, two
fingerprints are at least as far apart as their distances to any one pivot differ.  The
survivors' own distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import free_name, read, whole_groups, words
from tablelens.llm.components import connected_components
from tablelens.output import write_result

HASH_SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i, HASH_SEED) for i in range(16)], dtype=np.uint64)
#: Fingerprints that are compared with each other in one go; a larger bucket is split.
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``width`` words; zero without a word."""
    found = words(text)
    if not found:
        return 0
    width = min(width, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):  # bounded memory for texts of any length
        part = hashes[start : start + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id``, ``text_hash`` and ``print`` (the fingerprint as a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                names=["id", "text_hash", "print"],
            )

    slim = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text")
    )
    return slim.mapInArrow(of, "id long, text_hash long, print long")


def close_links(prints: np.ndarray, max_distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints which a chain of close pairs connects, one less than their number."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest = np.arange(len(prints))
    from_, to = [], []
    while len(rest) > 1:
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            survives = np.abs(table[rest] - table[at]).max(axis=1) <= max_distance
            survives[survives] = np.bitwise_count(prints[rest[survives]] ^ prints[at]) <= max_distance
            if survives.any():
                near, rest = rest[survives], rest[~survives]
                reached.extend(near)
                from_.append(np.full(len(near), prints[root]))
                to.append(prints[near])
    return from_, to


def _linked(max_distance: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "bucket"):
            prints = table.column("print").to_numpy().view(np.uint64)
            from_, to = [], []
            for i in np.flatnonzero(np.diff(starts) > 1):
                a, b = close_links(np.unique(prints[starts[i] : starts[i + 1]]), max_distance)
                from_ += a
                to += b
            if from_:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (from_, to)], names=["a", "b"])

    return of


def _masks(max_distance: int, intact: int) -> list[int]:
    """Bit masks of every choice of ``intact`` among so many blocks that a close pair agrees on one choice."""
    edges = np.linspace(0, 64, max_distance + intact + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, intact)]


def link_prints(prints: DataFrame, max_distance: int = 3, intact: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (``a``, ``b``) of close fingerprints that connect all close ones in ``prints.print``.

    ``prints`` holds distinct fingerprints.  A bucket of over ``bucket_rows`` of them is cut into
    parts, and every two parts are compared in a task of their own.
    """
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks(max_distance, intact))))
    banded = prints.select("print", F.explode(bands).alias("band")).select("print", F.xxhash64("band.band", "band.bits").alias("bucket"))
    parts = banded.groupBy("bucket").count().where(F.col("count") > 1)
    parts = parts.select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(F.lit("part"), "print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("own")) | (F.col("parts") == 1))
    placed = (
        banded.join(parts, "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print")
    )
    return (
        placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked(max_distance), "a long, b long").distinct()
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_distance: int = 3
) -> DataFrame:
    """``id``, ``text_hash``, ``print``, ``root`` and ``component`` of every row.

    Rows of one component share ``root``, one of their fingerprints; ``component`` is the
    smallest id that close links reach.

    A null text counts as an empty one; texts without a word share the fingerprint zero and so
    are copies of each other.  Repeated rows stay, in one component.  Null ids are never a
    component's smallest id; a component of such rows alone has a null.  Other columns of
    ``docs`` are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = write_result(spark, fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(link_prints(distinct, max_distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return rows.join(rooted.join(smallest, "root").select("print", "root", "component"), "print").select(
        "id", "text_hash", "print", "root", "component"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one row of each component of near copies: that with the smallest id.

    Columns stay as they are; a row with a null id is kept only where its component has no other.
    """
    copies = near_copies(docs, id_col, text_col, **how)
    own_id, own_hash = free_name(docs, "id"), free_name(docs, "hash")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first")
    kept = copies.groupBy("root").agg(first)
    kept = kept.select(F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias(own_id), F.col("first.text_hash").alias(own_hash))
    keyed = docs.withColumns({own_id: F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("")), own_hash: F.xxhash64(text_col)})
    return keyed.join(kept, [own_id, own_hash], "left_semi").dropDuplicates([own_id, own_hash]).drop(own_id, own_hash)


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and its component of near copies."""
    found = near_copies(read(spark, sf_dir, "documents"), width=3, max_distance=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
