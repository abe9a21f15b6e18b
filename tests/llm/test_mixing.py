import math

import pytest
from pyspark.sql import functions as F

from tablelens.llm.mixing import exponent, mix, source_tokens


def shares(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, n long")
    return source_tokens(table, F.col("source"), F.col("n"))


def test_exponent_meets_entropy_or_repeats(spark):
    sizes = {"a": 900, "b": 90, "c": 10}
    table = shares(spark, sizes)
    mixture = lambda a: [(n / 1000) ** a / sum((m / 1000) ** a for m in sizes.values()) for n in sizes.values()]
    power = exponent(table, entropy=0.8)
    assert -sum(w * math.log(w) for w in mixture(power)) == pytest.approx(0.8 * math.log(3), abs=1e-6)
    power = exponent(table, repeats=5)
    assert max(w / (n / 1000) for w, n in zip(mixture(power), sizes.values(), strict=True)) == pytest.approx(5, abs=1e-5)
    assert exponent(table, entropy=0.1) == 1.0 and exponent(shares(spark, {"a": 5}), entropy=0.5, repeats=2) == 1.0
    with pytest.raises(ValueError):
        exponent(table)


def test_budgets_are_met_in_whole_and_partial_passes(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit("four words are here").alias("text"))
    found = mix(docs, entropy=0.9).groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("weight"), F.max("pass").alias("passes"), F.count_distinct("doc_id").alias("docs"))
    for r in found.collect():
        assert r.n == pytest.approx(12000 * r.weight, abs=4)
        assert r.docs == 300 if r.source == "small" else r.passes == 1


def test_odd_rows(spark):
    rows = [(1, None, "one two", 1), (1, None, "one two", 1), (2, "a", None, 2), (3, "a", " ", 3), (None, "a", "word " * 1000, 4), (4, "b", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, weight int")
    found = mix(docs, repeats=1)
    assert found.columns == ["doc_id", "source", "text", "pass", "place", "n_tokens", "weight"]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found.collect()) == [(0, 1000), (1, 2), (1, 2), (4, 1)]
    assert mix(docs.where("false"), repeats=1).count() == 0
