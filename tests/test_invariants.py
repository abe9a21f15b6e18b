"""Invariants that hold on any input: counts add up, and partitioning does not change results."""

import math
import os

import pytest

from tablelens.functions.columns import percent_of_total
from tablelens.operators.distribution import box_stats, histogram, outliers
from tablelens.operators.missing import missing_count
from tablelens.operators.stats import corr_with, group_mean
from tablelens.operators.table import drop_missing
from tablelens.sources.csv_folder import read_csv
from tablelens.sources.tables import read_table
from pyspark.sql import functions as F

from sample_tables import rows


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "house_sales")


def _canon(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r)
                   for r in df.collect()), key=repr)


def test_rows_before_equal_rows_after_plus_missing(sales):
    before = sales.count()
    after = drop_missing(sales, "sale_price").count()
    assert before == after + rows(missing_count(sales, "sale_price"))[0][0]


def test_bins_sum_to_present_values_and_outliers_match_counts(sales):
    priced = drop_missing(sales, "sale_price")
    assert sum(r["n"] for r in histogram(priced, "sale_price").collect()) == priced.count()
    stats = box_stats(priced, "sale_price", "central_air")
    assert sum(r["n_outliers"] for r in stats.collect()) == outliers(priced, "sale_price", "central_air").count()
    assert sum(r["n"] for r in stats.collect()) == priced.where(F.col("central_air").isNotNull()).count()


def test_repartitioning_changes_nothing(sales):
    priced = drop_missing(sales, "sale_price")
    shuffled = priced.repartition(11, "sale_id")
    for op in (
        lambda d: box_stats(d, "sale_price", "neighborhood"),
        lambda d: histogram(d, "sale_price"),
        lambda d: corr_with(d, "sale_price"),
        lambda d: group_mean(d, "ms_zoning"),
    ):
        assert _canon(op(priced)) == _canon(op(shuffled))


def test_percent_of_total_is_null_for_an_empty_total(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "n long, t long")
    assert [r[0] for r in df.select(percent_of_total(F.col("n"), F.col("t"))).collect()] == [25.0, None]


def test_read_csv_of_explicit_files(spark, houses_folder):
    df = read_csv(spark, [os.path.join(houses_folder, "b.csv"), os.path.join(houses_folder, "a.csv")])
    assert df.count() == 10 and df.columns[0] == "Id"
