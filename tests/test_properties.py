"""Property tests: exact quantiles and global positions against brute force on random inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.operators.distribution import box_stats
from tablelens.operators.quantiles import exact_quantiles, value_frequencies
from tablelens.operators.table import with_position

groups = st.sampled_from(["a", "b", "c"])
values = st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
rows_strategy = st.lists(st.tuples(groups, values), min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows_strategy, chunks=st.integers(1, 7))
def test_exact_quantiles_equal_numpy(spark, data, chunks):
    df = spark.createDataFrame(data, "k string, v double")
    freq = value_frequencies(df, ["k"], "v")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r[0]: r[1:] for r in exact_quantiles(freq, ["k"], "v", probs, num_chunks=chunks).collect()}
    for g in {g for g, _ in data}:
        vs = [v for k, v in data if k == g]
        assert got[g][0] == len(vs)
        assert np.allclose(got[g][1:], np.quantile(vs, probs), rtol=1e-12, atol=1e-9)


@SETTINGS
@given(data=rows_strategy)
def test_box_stats_count_every_value(spark, data):
    df = spark.createDataFrame(data, "k string, v double")
    stats = {r["k"]: r for r in box_stats(df, "v", "k").collect()}
    for g in {g for g, _ in data}:
        vs = np.array([v for k, v in data if k == g])
        q1, q3 = np.quantile(vs, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert stats[g]["n_outliers"] == int(((vs < lo) | (vs > hi)).sum())
        assert stats[g]["whisker_low"] <= stats[g]["q1"] <= stats[g]["median"] <= stats[g]["q3"] <= stats[g]["whisker_high"]


@SETTINGS
@given(data=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 30)), min_size=1, max_size=80),
       parts=st.integers(1, 5))
def test_positions_are_a_permutation_in_sort_order(spark, data, parts):
    df = spark.createDataFrame(data, "p long, i long")
    out = with_position(df, [F.col("p").desc_nulls_last(), F.col("i").asc()], num_partitions=parts).collect()
    got = [(r["p"], r["i"]) for r in sorted(out, key=lambda r: r["position"])]
    assert sorted(r["position"] for r in out) == list(range(1, len(data) + 1))
    assert got == sorted(data, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
