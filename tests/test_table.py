import random

from pyspark.sql import functions as F

from tablelens.operators.table import (
    concat_by_name,
    first_rows,
    merge_types,
    shape,
    shape_before_after,
    sort_values,
    value_counts,
    with_position,
    with_stored_order,
)
from pyspark.sql import types as T

from sample_tables import rows


def test_shape_of_houses(houses):
    assert rows(shape(houses)) == [(10, 8)]
    assert rows(shape_before_after(houses, "SalePrice")) == [(10, 8, 2, 8)]


def test_merge_types():
    assert merge_types(T.IntegerType(), T.LongType()) == T.LongType()
    assert merge_types(T.LongType(), T.DoubleType()) == T.DoubleType()
    assert merge_types(T.LongType(), T.StringType()) == T.StringType()
    assert merge_types(T.BooleanType(), T.LongType()) == T.StringType()


def test_concat_by_name_aligns_and_reconciles(spark):
    a = spark.createDataFrame([(1, 2.5, 10)], "id int, x double, n long")
    b = spark.createDataFrame([("7", 3, float("nan"), "extra")], "n string, id long, x double, e string")
    u = concat_by_name([a, b])
    assert u.columns == ["id", "x", "n", "e"]
    assert u.schema.simpleString() == "struct<id:bigint,x:double,n:string,e:string>"
    assert sorted(rows(u), key=repr) == sorted([(1, 2.5, "10", None), (3, None, "7", "extra")], key=repr)


def test_concat_writes_large_doubles_as_plain_digits(spark):
    a = spark.createDataFrame([(12345678912.0,)], "v double")
    b = spark.createDataFrame([("x",)], "v string")
    assert sorted(r[0] for r in concat_by_name([a, b]).collect()) == ["12345678912", "x"]


def test_sort_puts_missing_last_both_ways(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v long")
    assert [r[0] for r in sort_values(df, "v").collect()] == [1, 2, None]
    assert [r[0] for r in sort_values(df, "v", ascending=False).collect()] == [2, 1, None]


def test_with_position_matches_a_full_sort(spark):
    rng = random.Random(3)
    data = [(rng.choice([None] + list(range(30))), i % 997) for i in range(3000)]
    df = spark.createDataFrame(data, "price long, id long").repartition(5)
    order = [F.col("price").desc_nulls_last(), F.col("id").asc()]
    got = sorted(rows(with_position(df, order, num_partitions=7), "position", "price", "id"))
    expected = sorted(data, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [g[0] for g in got] == list(range(1, len(data) + 1))
    assert [(g[1], g[2]) for g in got] == expected


def test_first_rows_follow_stored_order(spark, tmp_folder):
    df = spark.createDataFrame([(i,) for i in range(50)], "v long").coalesce(1)
    path = f"{tmp_folder}/t"
    df.write.parquet(path)
    stored = with_stored_order(spark.read.parquet(path))
    top = first_rows(stored, [F.col("_file"), F.col("_row")], 5)
    assert rows(top, "position", "v") == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_spread_leaves_wide_inputs_alone(spark):
    from tablelens.operators.table import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(cores + 3)
    assert spread(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_value_counts_keeps_spellings_apart_and_orders_by_frequency(spark):
    codes = ["RL", "RL", "RL", " RL", "rl", None, None, "RM", "RM", ""]
    df = spark.createDataFrame([(c,) for c in codes], "zone string")
    got = [tuple(r) for r in value_counts(df, "zone").collect()]
    counted = [c for c in codes if c is not None]
    brute = {c: counted.count(c) for c in set(counted)}
    expected = sorted(
        ((c, n, n * 100.0 / len(counted)) for c, n in brute.items()), key=lambda t: (-t[1], t[0])
    )
    assert [(c, n) for c, n, _ in got] == [(c, n) for c, n, _ in expected]
    assert [round(p, 9) for _, _, p in got] == [round(p, 9) for _, _, p in expected]

    with_nulls = [tuple(r)[:2] for r in value_counts(df, "zone", dropna=False).collect()]
    assert with_nulls[:2] == [("RL", 3), (None, 2)]
    assert sum(n for _, n in with_nulls) == len(codes)


def test_value_counts_of_empty_table(spark):
    df = spark.createDataFrame([], "zone string")
    assert value_counts(df, "zone").collect() == []
