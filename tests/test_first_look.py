"""Operators for a first look at a table, against results written out by hand."""

import datetime
import re

from sample_tables import rows

from tablelens.operators.distribution import describe
from tablelens.operators.table import compare_columns, repeated_rows
from tablelens.operators.types import apply_declared_types

NAN = float("nan")


def test_describe_takes_each_column_for_itself(spark):
    table = spark.createDataFrame([(1, 5.0, None), (2, NAN, None), (3, None, None), (4, None, None)], "a int, b double, c double")
    found = {r[0]: tuple(r)[1:] for r in describe(table, ["a", "b", "c"]).collect()}
    assert found["a"] == (4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert found["b"] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
    assert found["c"] == (0,) + (None,) * 7


def test_repeated_rows_match_nulls_and_nan(spark):
    table = spark.createDataFrame([(1, NAN), (None, NAN), (1, NAN), (1, None), (None, NAN), (1, NAN)], "`a.b` int, x double")
    assert sorted((r[0] or 0, r[2]) for r in repeated_rows(table).collect()) == [(0, 2), (1, 3)]


def test_declared_types_set_unreadable_cells_aside(spark):
    # Cells made up to fit their type only nearly.
    cells = [("7", "1e3", "2024-02-29", "TRUE"), ("7\n", "1e999", "2023-02-29", "yes"), (None, ".5", "2023-2-1", None), ("9" * 30, "inf", None, "false")]
    table = spark.createDataFrame(cells, "i string, d string, day string, b string")
    read = apply_declared_types(table, {"i": "bigint", "d": "double", "day": "date", "b": "boolean"}).collect()
    assert [tuple(r)[:4] for r in read] == [
        (7, 1000.0, datetime.date(2024, 2, 29), True), (None, None, None, None), (None, 0.5, None, None), (None, None, None, False)
    ]
    assert [[tuple(c) for c in r.unreadable] for r in read] == [
        [], [("i", "7\n"), ("d", "1e999"), ("day", "2023-02-29"), ("b", "yes")], [("day", "2023-2-1")], [("i", "9" * 30), ("d", "inf")]
    ]


def test_compared_columns_share_values_across_types(spark):
    left = spark.createDataFrame([(5, "9500", 0.0), (5, "", -0.0), (6, None, NAN), (7, "x", None)], "a int, b string, c double")
    right = spark.createDataFrame([(5.0, 9500, "n"), (NAN, 1, None)], "a double, b bigint, d string")
    assert rows(compare_columns(left, right)) == [
        ("a", "int", "double", 0.0, 50.0, 3, 1, 1),
        ("b", "string", "bigint", 25.0, 0.0, 3, 2, 1),
        ("c", "double", None, 50.0, None, 1, None, None),
        ("d", None, "string", None, 50.0, None, 1, None),
    ]
    none = compare_columns(left.limit(0), right).where("column_name = 'a'")
    assert rows(none) == [("a", "int", "double", None, 50.0, 0, 1, 0)]


def test_compared_columns_are_read_one_by_one(spark, tmp_folder):
    spark.createDataFrame([(1, "x", 0.5)], "a int, b string, c double").write.parquet(f"{tmp_folder}/t")
    table = spark.read.parquet(f"{tmp_folder}/t")
    plan = compare_columns(table, table)._jdf.queryExecution().executedPlan().toString()
    # So the values that a task holds are those of a single column.
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == sorted(["a:int", "b:string", "c:double"] * 2)
