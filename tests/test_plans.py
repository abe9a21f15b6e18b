"""The physical plans: no Python in the data path, one scan for reports, pruned and filtered scans."""

import os

import pytest

from tablelens.operators.quantiles import exact_quantiles, value_frequencies
from tablelens.plans import house_sales as hs
from tablelens.sources.tables import read_table


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [hs.missing_report_job, hs.price_histogram, hs.correlation_with_price, hs.group_means_by_zoning,
     hs.price_box_stats_by_central_air, hs.price_outliers_by_central_air, hs.correlation_matrix],
)
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_missing_report_scans_once(spark, folder):
    plan = _plan(hs.missing_report_job(spark, folder))
    assert plan.count("FileScan parquet") == 1


def test_histogram_reads_only_the_target(spark, folder):
    plan = _plan(hs.price_histogram(spark, folder))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<sale_price:bigint>" in s for s in scans)
    assert all("IsNotNull(sale_price)" in s for s in scans)


def test_filter_reaches_the_scan(spark, folder):
    plan = _plan(hs.high_price_central_air_sales(spark, folder))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "GreaterThan(sale_price,600000)" in scan
    assert "EqualTo(central_air,Y)" in scan


def test_group_means_read_only_numeric_columns_and_key(spark, folder):
    plan = _plan(hs.group_means_by_zoning(spark, folder))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    for text_column in ("remarks", "sale_type", "neighborhood", "sold_at"):
        assert text_column not in scan.split("ReadSchema")[-1]


def test_exact_quantiles_sort_only_needed_chunks(spark, folder):
    """The window that ranks values sits behind a join with the chunks that hold needed ranks."""
    sales = read_table(spark, folder, "house_sales").select("central_air", "sale_price").dropna()
    freq = value_frequencies(sales, ["central_air"], "sale_price")
    plan = _plan(exact_quantiles(freq, ["central_air"], "sale_price", [0.25, 0.5, 0.75]))
    lines = plan.split("\n")
    window_rows = [i for i, line in enumerate(lines) if "Window [sum(_w" in line]
    assert window_rows
    below = "\n".join(lines[window_rows[0]:])
    first_join = below.find("Join")
    first_scan = below.find("FileScan parquet")
    assert 0 <= first_join < first_scan
