import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.near_copies import close_links, fingerprint, keep_one_of_each, link_prints, near_copies

SCHEMA = "doc_id long, text string, print string, root string"


def test_fingerprint_is_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d e")]
    majority = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert fingerprint("A b\tC  d\ne") == majority
    assert fingerprint("one Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("bucket_rows", [20_000, 40])
def test_links_connect_what_brute_force_connects(spark, bucket_rows):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:20]:  # chains of near fingerprints
        for _ in range(6):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(start)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    signed = lambda p: int(np.uint64(p).astype(np.int64))
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = dict(connected_components(link_prints(table, 3, bucket_rows=bucket_rows)).collect())
    same = lambda a, b: found.get(signed(a), signed(a)) == found.get(signed(b), signed(b))
    assert all(same(a, b) == (find(a) == find(b)) for a in prints for b in prints)
    ends = close_links(np.array(prints, dtype=np.uint64), 3)
    assert sum(map(len, ends[0])) == len(prints) - len({find(p) for p in prints})


def test_odd_rows(spark):
    text = "some words that stand here for a document of no great length at all"
    rows = [(3, text, "x", "y"), (3, text, "x", "y"), (2, text.upper(), None, None), (None, text, "x", None), (7, None, "", ""), (8, "", None, None), (9, "another text altogether", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_copies(docs)
    assert sorted((r.id is None, r.id or 0, r.component) for r in found.collect()) == [(False, 2, 2), (False, 3, 2), (False, 3, 2), (False, 7, 7), (False, 8, 7), (False, 9, 9), (True, 0, 2)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
    assert near_copies(docs.where("false")).count() == 0
    twice = docs.where("doc_id = 9").union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(9).cast("long")))
    assert keep_one_of_each(twice).count() == 2  # one id for two different texts


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id"), (F.col("id") - 1).alias("before"))
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 200)}
