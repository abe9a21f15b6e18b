import math

import pytest

from tablelens.functions.columns import MISSING_TOKENS, equals, greater_than
from tablelens.operators.missing import (
    missing_count,
    missing_counts,
    missing_report,
    missing_report_by,
    normalize_missing,
    token_census,
)
from tablelens.operators.table import filter_rows
from tablelens.operators.types import apply_types, infer_types

from sample_tables import rows


def test_houses_missing_report(houses):
    got = rows(missing_report(houses))
    assert got == [
        ("Note", 7, 70.0),
        ("Frontage", 4, 40.0),
        ("SalePrice", 2, 20.0),
        ("CentralAir", 1, 10.0),
        ("MSZoning", 1, 10.0),
    ]


def test_missing_counts_include_zeros_in_schema_order(houses):
    got = rows(missing_counts(houses))
    assert [r[1] for r in got] == houses.columns
    assert [r[0] for r in got] == list(range(len(houses.columns)))
    assert dict((r[1], r[2]) for r in got)["Id"] == 0


def test_nan_counts_as_missing_and_empty_text_does_not(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), " "), (None, None)], "x double, t string")
    assert rows(missing_counts(df), "column_name", "n_missing") == [("x", 2), ("t", 1)]
    assert rows(missing_count(df, "x")) == [(2,)]


def test_empty_table_gives_empty_report(spark):
    df = spark.createDataFrame([], "x double, t string")
    assert rows(missing_report(df)) == []
    assert rows(missing_counts(df), "n_missing") == [(0,), (0,)]


def test_every_spelling_is_missing_and_lookalikes_are_not(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "none", "?", "   "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    cleaned = normalize_missing(df)
    kept = sorted(r[0] for r in cleaned.collect() if r[0] is not None)
    assert kept == sorted([" NA", "na", "none", "?", "   "])
    census = dict(((r["token"]), r["n"]) for r in token_census(df).collect())
    assert census == {t: 1 for t in MISSING_TOKENS}
    assert rows(missing_report(df, tokens=MISSING_TOKENS), "n_missing") == [(len(MISSING_TOKENS),)]


def test_missing_report_by_group(spark):
    df = spark.createDataFrame([("f1", None), ("f1", 1), ("f2", 2)], "f string, v long")
    assert rows(missing_report_by(df, "f")) == [("f1", "v", 1, 50.0)]


def test_comparisons_are_false_for_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (600000.0,), (600001.0,)], "x double")
    assert rows(filter_rows(df, greater_than(df, "x", 600000))) == [(600001.0,)]
    assert rows(filter_rows(df, ~greater_than(df, "x", 600000)), "x")[0][0] != 600001.0
    t = spark.createDataFrame([("Y",), ("y",), (" Y",), (None,)], "f string")
    assert rows(filter_rows(t, equals(t, "f", "Y"))) == [("Y",)]


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", None], "bigint"),
        (["1", "1.5"], "double"),
        (["1", "1d"], "string"),
        (["True", "false"], "boolean"),
        (["2020-01-01"], "string"),
        (["99999999999999999999"], "double"),
        (["6.530e+01", "-3"], "double"),
        ([None, None], "double"),
        (["1", "?"], "string"),
        (["+7", "-0"], "bigint"),
        (["0x1p3"], "string"),
    ],
)
def test_type_inference(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert infer_types(df)["c"] == expected


def test_apply_types_casts_exactly(spark):
    df = spark.createDataFrame([("6.530e+01", "TRUE", "007"), (None, "false", "-1")], "a string, b string, c string")
    typed = apply_types(df, infer_types(df))
    assert typed.schema.simpleString() == "struct<a:double,b:boolean,c:bigint>"
    got = rows(typed)
    assert math.isclose(got[0][0], 65.3) and got[0][1] is True and got[0][2] == 7
    assert got[1] == (None, False, -1)
