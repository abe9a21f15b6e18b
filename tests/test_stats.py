import random

import numpy as np

from tablelens.operators.stats import corr_matrix, corr_with, group_mean, sort_correlations
from tablelens.operators.table import drop_missing

from sample_tables import rows


def test_houses_correlation_with_price(houses):
    priced = drop_missing(houses, "SalePrice")
    got = {c: r for c, r in rows(sort_correlations(corr_with(priced, "SalePrice")))}
    assert round(got["Id"], 6) == 0.794325
    assert round(got["Frontage"], 6) == 0.914335
    assert round(got["Area"], 6) == 0.989932
    assert got["SalePrice"] == 1.0
    assert got["Floors"] is None
    order = [c for c, _ in rows(sort_correlations(corr_with(priced, "SalePrice")))]
    assert order == ["Id", "Frontage", "Area", "SalePrice", "Floors"]


def test_pairwise_rules(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0, None), (2.0, 2.0, 5.0, None), (3.0, None, 5.0, 7.0), (4.0, 4.0, 5.0, None)],
        "x double, y double, c double, one double",
    )
    got = dict(rows(corr_with(df, "x", ["y", "c", "one"])))
    assert round(got["y"], 12) == 1.0 and got["c"] is None and got["one"] is None


def test_matrix_is_symmetric_and_matches_numpy(spark):
    rng = random.Random(2)
    data = []
    for _ in range(300):
        a = rng.gauss(0, 1)
        data.append((a, None if rng.random() < 0.2 else a * 2 + rng.gauss(0, 1),
                     float("nan") if rng.random() < 0.1 else rng.gauss(5, 3), rng.random() < 0.5))
    df = spark.createDataFrame(data, "a double, b double, c double, d boolean")
    got = {(r[0], r[1]): r[2] for r in rows(corr_matrix(df))}
    assert len(got) == 16
    cols = {"a": 0, "b": 1, "c": 2, "d": 3}
    for (x, y), r in got.items():
        assert r == got[(y, x)]
        xs, ys = [], []
        for row in data:
            vx = float(row[cols[x]]) if row[cols[x]] is not None else None
            vy = float(row[cols[y]]) if row[cols[y]] is not None else None
            if vx is not None and vy is not None and vx == vx and vy == vy:
                xs.append(vx)
                ys.append(vy)
        assert np.isclose(r, np.corrcoef(xs, ys)[0, 1])


def test_group_mean_rules(spark):
    df = spark.createDataFrame(
        [("a", 1, True, 2.0), ("a", 3, False, float("nan")), (None, 5, True, 1.0), ("b", 7, True, None)],
        "k string, n long, f boolean, x double",
    )
    got = rows(group_mean(df, "k"))
    assert got == [("a", 2.0, 0.5, 2.0), ("b", 7.0, 1.0, None)]
    numeric_key = spark.createDataFrame([(1, 2.0), (1, 4.0)], "k long, v double")
    assert group_mean(numeric_key, "k").columns == ["k", "v"]


def test_houses_group_means(houses):
    got = rows(group_mean(drop_missing(houses, "SalePrice"), "MSZoning"))
    assert got == [
        ("FV", 8.0, 300.0, None, 1.0, 800000.0),
        ("RL", 3.0, 190.0, 30.0, 1.0, 475000.0),
        ("RM", 4.5, 180.0, 20.0, 1.0, 500000.0),
    ]


def test_constant_column_is_null_over_many_partitions(spark):
    """Merged partial variances of a constant column are not exactly zero; the result must still be null."""
    rng = random.Random(9)
    data = [(float(rng.randint(0, 9)), 3, rng.gauss(0, 1)) for _ in range(5000)]
    df = spark.createDataFrame(data, "x double, c long, z double").repartition(13)
    got = dict(rows(corr_with(df, "x", ["c", "z"])))
    assert got["c"] is None and got["z"] is not None
    matrix = {(a, b): r for a, b, r in rows(corr_matrix(df))}
    assert matrix[("x", "c")] is None and matrix[("c", "c")] is None and matrix[("c", "x")] is None


def test_group_without_a_usable_target_still_appears(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 4.5), ("a", 3.0, 5.0), ("b", float("nan"), 1.0), ("b", float("nan"), 2.0)],
        "k string, y double, x double",
    )
    got = {(r[0], r[1]): r[2] for r in rows(corr_with(df, "y", ["y", "x"], by=["k"]))}
    assert set(got) == {("a", "y"), ("a", "x"), ("b", "y"), ("b", "x")}
    assert got[("b", "y")] is None and got[("b", "x")] is None and got[("a", "y")] == 1.0
