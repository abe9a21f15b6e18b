import random

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablelens.operators.distribution import (
    box_stats,
    histogram,
    histogram_long,
    outlier_fences,
    outliers,
)
from tablelens.operators.quantiles import exact_quantiles, value_frequencies
from tablelens.operators.table import drop_missing

from sample_tables import rows


def test_houses_histogram(houses):
    got = rows(histogram(drop_missing(houses, "SalePrice"), "SalePrice"), "bin", "lower", "upper", "n")
    assert len(got) == 60
    assert got[0][1] == 100000.0 and got[-1][2] == 1300000.0
    assert [b for b, _, _, n in got if n] == [0, 5, 10, 15, 25, 30, 35, 59]
    assert sum(n for *_, n in got) == 8


def test_constant_and_empty_histograms(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    got = rows(histogram(df, "x"), "bin", "lower", "upper", "n")
    assert got[0][1] == 4.5 and got[-1][2] == 5.5
    assert [(b, n) for b, _, _, n in got if n] == [(30, 3)]
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = rows(histogram(empty, "x"), "lower", "upper", "n")
    assert len(got) == 60 and got[0][0] == 0.0 and got[-1][1] == 1.0 and sum(g[2] for g in got) == 0


def test_infinite_value_is_an_error(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    # Spark may report the failure of several stages at once, as a plain Java error.
    with pytest.raises((PySparkException, Py4JJavaError), match="infinite value"):
        histogram(df, "x").collect()


def test_bins_agree_with_edges(spark):
    values = [i / 10 for i in range(61)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = rows(histogram(df, "x"), "bin", "lower", "upper", "n")
    for b, lo, hi, n in got:
        inside = [v for v in values if lo <= v < hi or (b == 59 and v == hi)]
        assert n == len(inside)


def test_histogram_long_covers_every_column(spark):
    df = spark.createDataFrame([(1, 2.0, True), (3, None, False)], "a long, b double, c boolean")
    got = histogram_long(df, ["a", "b", "c"])
    assert got.count() == 180
    sums = {r[0]: r[1] for r in got.groupBy("column_name").sum("n").collect()}
    assert sums == {"a": 2, "b": 1, "c": 2}


def _numpy_box(values, whis=1.5):
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    lo, hi = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    return (len(values), q1, med, q3, min(min(inside), q1), max(max(inside), q3),
            sum(1 for v in values if v < lo or v > hi))


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4)], "k string, v double")
    assert rows(box_stats(df, "v", "k"), "q1", "median", "q3") == [(1.75, 2.5, 3.25)]


def test_whisker_never_inside_the_box(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 1, 1, 100)], "k string, v double")
    got = rows(box_stats(df, "v", "k"), "q3", "whisker_high", "n_outliers")
    assert got == [(25.75, 25.75, 1)]


def test_houses_box_stats_and_outliers(houses):
    priced = drop_missing(houses, "SalePrice")
    got = {r["CentralAir"]: r for r in box_stats(priced, "SalePrice", "CentralAir").collect()}
    assert set(got) == {"Y", "N"}
    y = got["Y"]
    assert (y.n, y.q1, y.median, y.q3, y.whisker_low, y.whisker_high, y.n_outliers) == (
        6, 225000.0, 350000.0, 550000.0, 100000.0, 600000.0, 1)
    n = got["N"]
    assert (n.n, n.q1, n.q3, n.whisker_low, n.whisker_high, n.n_outliers) == (1, 700000.0, 700000.0, 700000.0, 700000.0, 0)
    assert rows(outliers(priced, "SalePrice", "CentralAir"), "Id") == [(6,)]


def test_exact_box_stats_match_numpy_with_a_hot_group(spark):
    """One group holds most rows and is cut into many chunks; results match a full sort."""
    rng = random.Random(11)
    data = [("hot", float(rng.randint(0, 500))) for _ in range(4000)]
    data += [(g, float(rng.gauss(50, 20))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(data, "k string, v double").repartition(6)
    got = {r[0]: r[1:] for r in rows(box_stats(df, "v", "k"), "k", "n", "q1", "median", "q3",
                                     "whisker_low", "whisker_high", "n_outliers")}
    for group in {g for g, _ in data}:
        expected = _numpy_box([v for g, v in data if g == group])
        assert got[group][0] == expected[0]
        assert got[group][-1] == expected[-1]
        assert np.allclose(got[group][1:-1], expected[1:-1])


def test_exact_quantiles_with_weights_and_many_chunks(spark):
    freq = spark.createDataFrame([("g", float(v), w) for v, w in [(1, 3), (2, 1), (5, 2), (9, 4)]],
                                 "k string, _v double, _w long")
    got = rows(exact_quantiles(freq, ["k"], "_v", [0.0, 0.25, 0.5, 0.9, 1.0], num_chunks=3))
    expanded = [1] * 3 + [2] + [5] * 2 + [9] * 4
    assert got[0][1] == 10
    assert np.allclose(got[0][2:], np.quantile(expanded, [0.0, 0.25, 0.5, 0.9, 1.0]))


def test_approx_quartiles_stay_within_rank_error(spark):
    rng = random.Random(5)
    data = [("g", float(rng.randint(0, 10000))) for _ in range(5000)]
    df = spark.createDataFrame(data, "k string, v double")
    got = rows(box_stats(df, "v", "k", approx=True), "n", "q1", "median", "q3")[0]
    values = sorted(v for _, v in data)
    n = len(values)
    for p, q in zip((0.25, 0.5, 0.75), got[1:]):
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_outliers_count_matches_box_stats(houses):
    priced = drop_missing(houses, "SalePrice")
    stats = box_stats(priced, "SalePrice", "CentralAir")
    assert sum(r["n_outliers"] for r in stats.collect()) == outliers(priced, "SalePrice", "CentralAir").count()


def test_outlier_fences_per_column(spark):
    df = spark.createDataFrame([(float(v), None) for v in (1, 1, 1, 100)], "a double, b double")
    got = {r[0]: r[1:] for r in rows(outlier_fences(df, ["a", "b"]))}
    assert got["a"] == (4, 1.0, 25.75, 1.0 - 1.5 * 24.75, 25.75 + 1.5 * 24.75, 1)
    assert got["b"] == (0, None, None, None, None, None)
