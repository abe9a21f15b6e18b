"""Column names with dots, and values that are easily changed on the way: small and large doubles, NaN, inner quotes."""

import os

import pytest
from pyspark.sql import functions as F
from sample_tables import rows, write_files

from tablelens.operators.distribution import box_stats, outliers
from tablelens.operators.stats import corr_with, group_mean
from tablelens.operators.table import concat_by_name, sort_values, value_counts
from tablelens.operators.types import infer_types
from tablelens.sources.csv_folder import load_csv_folder, read_csv_as_text
from tablelens.streaming.jobs import streaming_clean_house_sales, streaming_missing_report
from tablelens.streaming.sales import committed_batches, current_state, write_batch_once


@pytest.fixture()
def dotted(spark):
    values = [("y", float(v), float(2 * v)) for v in (1, 2, 3, 4, 100)] + [("n", 5.0, 1.0), ("n", 6.0, 0.0), (None, 7.0, 7.0)]
    return spark.createDataFrame(values, "`a.1` string, v double, w double")


def test_grouped_operators_take_dotted_keys(dotted):
    assert rows(group_mean(dotted, "a.1")) == [("n", 5.5, 0.5), ("y", 22.0, 44.0)]
    assert [tuple(r)[:5] for r in box_stats(dotted, "v", "a.1").where("n = 5").collect()] == [("y", 5, 2.0, 3.0, 4.0)]
    assert rows(outliers(dotted, "v", "a.1")) == [("y", 100.0, 200.0)]
    assert rows(value_counts(dotted, "a.1"))[0][:2] == ("y", 5)
    assert sorted(r.column_name for r in corr_with(dotted, "v", by=["a.1"]).collect()) == ["v", "v", "w", "w"]


def test_outliers_do_not_move_the_table(spark, dotted):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        large = spark.range(200_000).select((F.col("id") % 2).cast("string").alias("k"), F.col("id").cast("double").alias("v"))
        plan = outliers(large, "v", "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_doubles_keep_their_digits_as_text(spark):
    values = [1e-12, 1.23456789012345e-05, 1e30, -2.5e-4, 12345678.5, 1e7, 0.5, float("nan")]
    numbers = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in concat_by_name([numbers, spark.createDataFrame([("a",)], "x string")]).collect()]
    assert texts == ["0.000000000001", "0.0000123456789012345", "1" + "0" * 30, "-0.00025", "12345678.5", "10000000", "0.5", None, "a"]


def test_nan_is_missing_in_sorts_and_group_keys(spark):
    table = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double").withColumn("y", F.lit(1.0))
    assert [r.x for r in sort_values(table, "x", ascending=False).collect()][:2] == [3.0, 1.0]
    assert [r.x for r in group_mean(table, "x").collect()] == [1.0, 3.0]


def test_types_need_whole_cells(spark):
    table = spark.createDataFrame([("5\n", "inf", "+7"), ("5", "1e3", "8")], "a string, b string, c string")
    assert infer_types(table) == {"a": "string", "b": "string", "c": "bigint"}


def test_inner_quotes_do_not_hide_commas(spark, tmp_folder):
    folder = write_files(os.path.join(tmp_folder, "quotes"), {"a.csv": 'Id,A,B\n1,6" pipe,7" pipe\n2,"x, y",z\n'})
    assert sorted(rows(load_csv_folder(spark, folder), "Id", "A", "B")) == [(1, '6" pipe', '7" pipe'), (2, "x, y", "z")]


def test_streams_read_tables_of_one_or_many_files(spark, data_dir, tmp_folder):
    sales = spark.read.parquet(f"{data_dir}/sf0.001/house_sales.parquet")
    sales.repartition(3).write.parquet(f"{tmp_folder}/house_sales.parquet")
    for folder in (f"{data_dir}/sf0.001", tmp_folder):
        assert streaming_clean_house_sales(spark, folder).count() == sales.where("sale_price is not null").count()
        assert streaming_missing_report(spark, folder).count() > 0


def test_a_half_written_batch_is_written_again(spark, tmp_folder):
    state = spark.range(100)
    # What a broken attempt leaves: some of its files and no commit.
    state.limit(25).write.parquet(f"{tmp_folder}/stream-batch-0-broken")
    assert current_state(spark, tmp_folder, state.schema).count() == 0
    for _ in range(2):
        write_batch_once(state, tmp_folder, 0)
    assert current_state(spark, tmp_folder, state.schema).count() == 100
    assert committed_batches(spark, tmp_folder).count() == 1


def test_names_that_differ_only_in_case_are_columns_of_their_own(spark, tmp_folder):
    folder = write_files(os.path.join(tmp_folder, "case"), {"a.csv": "Id,A\n1,x\n", "b.csv": "id,A\n2,y\n", "c.csv": "A,Id\nz,3\n"})
    loaded = load_csv_folder(spark, folder)
    assert loaded.columns == ["Id", "A", "id.1"]
    assert sorted(rows(loaded), key=lambda r: r[1]) == [(1, "x", None), (None, "y", 2), (3, "z", None)]
    both = concat_by_name([spark.createDataFrame([(1,)], "Id int"), spark.createDataFrame([(2,)], "id int")])
    assert rows(both) == [(1, None), (None, 2)]


def test_headers_over_two_lines_and_lines_of_white_space(spark, tmp_folder):
    bodies = {"a.csv": '   \nId,"Central\nAir",N\n1,Y,\n  \t\n\n2,"  ",5\n   \n', "b c.csv": '\r\n"Central\r\nAir",Id\r\nN,3\r\n  \r\nCentral,4\r\n', "d.csv": " \nId\n5\n"}
    loaded = load_csv_folder(spark, write_files(os.path.join(tmp_folder, "lines"), bodies))
    assert loaded.columns == ["Id", "Central\nAir", "N"]
    assert sorted(rows(loaded)) == [(1, "Y", None), (2, "  ", 5), (3, "N", None), (4, "Central", None), (5, None, None)]


@pytest.mark.parametrize("multiline", [True, False])
def test_records_can_be_counted_without_their_cells(spark, tmp_folder, multiline):
    folder = write_files(os.path.join(tmp_folder, "count"), {"a.csv": "a,b,c\n1,2,3\n4\n   \n", "b!.csv": "c\n5\n", "b .csv": "c\n6\n"})
    text = read_csv_as_text(spark, folder, multiline=multiline)
    assert text.count() == 4
    assert sorted(r.c or "" for r in text.select("c").collect()) == ["", "3", "5", "6"]
