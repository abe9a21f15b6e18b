"""Table-level operators: shape, union by name, row filters, sorts and heads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tablelens.functions.columns import (
    FRACTIONAL_TYPES,
    INTEGRAL_TYPES,
    col,
    dedupe_names,
    is_missing,
    is_present,
    percent_of_total,
)
from tablelens.output import write_result

_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row, repeats included) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_columns")
    )


def shape_before_after(df: DataFrame, target: str) -> DataFrame:
    """Row and column counts before and after dropping rows missing ``target``.

    One pass: ``n_rows``, ``n_columns``, ``n_unpriced`` (rows missing the
    target) and ``n_priced``.
    """
    miss = is_missing(df, target)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(miss).alias("n_unpriced"),
        F.count_if(~miss).alias("n_priced"),
    ).select(
        "n_rows",
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
        "n_unpriced",
        "n_priced",
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over all cores before an operator that expands each row.

    A scan of one small file (or one Parquet row group) is a single task,
    and an operator that turns each row into many (every column, every
    pair of columns) would then run on one core.  When the input has fewer
    partitions than the cluster has cores, it is repartitioned round-robin
    to that many; a large input already has more partitions and is left as
    it is, so at scale this adds no shuffle.

    Counting the partitions plans the input; under adaptive execution an
    input that contains a shuffle would run that shuffle to find out, so
    apply this to scans (and filters or projections of them) only.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the context (Spark Connect).
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is present; gaps in other columns stay."""
    return df.where(is_present(df, column))


def keep_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is missing."""
    return df.where(is_missing(df, column))


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Rows per exact value of ``column``: ``(column, n_rows, pct_rows)``.

    Values are compared as stored, so ``'R1'``, ``' R1'`` and ``'r1'`` count
    apart.  With ``dropna`` (the default) missing values are left out and
    ``pct_rows`` is the share of the counted rows, in percent; without it they
    form a group of their own.  Most frequent first, ties by value.

    The counts are a grouped aggregate with map-side partial counts, so a value
    held by most rows costs no more than any other.  The total is a one-row
    aggregate of those counts, used as a scalar subquery: no join, and no
    window gathers every distinct value into one task.
    """
    rows = df.where(is_present(df, column)) if dropna else df
    counts = rows.groupBy(col(column).alias(column)).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.select(
        col(column),
        "n_rows",
        percent_of_total(F.col("n_rows"), total).alias("pct_rows"),
    ).orderBy(F.desc("n_rows"), col(column).asc_nulls_first())


def repeated_rows(df: DataFrame, count: str = "n_copies") -> DataFrame:
    """Each row that occurs at least twice, once, with how often it occurs.

    Rows are copies if every column is equal; null equals null and NaN equals NaN.  Copies are
    counted within each task first, so any number of them is one row in the shuffle.
    """
    counted = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count))
    return counted.where(F.col(count) > 1)


def filter_rows(df: DataFrame, *masks: Column) -> DataFrame:
    """Rows where every mask holds; all columns kept."""
    if not masks:
        return df
    return df.where(reduce(lambda a, b: a & b, masks))


def sort_values(df: DataFrame, column: str, ascending: bool = True, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort by one column with missing values last in both directions."""
    key = col(column).asc_nulls_last() if ascending else col(column).desc_nulls_last()
    return df.orderBy(is_missing(df, column).asc(), key, *[col(t).asc_nulls_last() for t in tie_breakers])


def head(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows, by ``order_by`` when given (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Attach ``_file`` and ``_row``, the place of each row in a Parquet scan.

    ``_row`` is the row's index within its file, read from the file's
    metadata, so ordering by ``(_file, _row)`` reproduces the stored order
    regardless of how the scan was split.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    The top-k runs as ``TakeOrderedAndProject``: each task keeps its best
    ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("position", pos)


def first_stored_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a Parquet table as stored, with a 1-based ``position``.

    Where they are is found from file metadata, without reading a column.  Only the
    files that hold them are then read.
    """
    place = [F.col("_file"), F.col("_row")]
    ordered = with_stored_order(df)
    files = {r["_file"] for r in ordered.select(*place).orderBy(*place).limit(n).collect()}
    kept = with_stored_order(df.where(F.col("_metadata.file_path").isin(*files) if files else F.lit(False)))
    return first_rows(kept, place, n).select("position", *[col(c) for c in df.columns])


def with_position(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` to every row, fully distributed.

    A window ``row_number()`` without partitions would move the whole table
    into one task.  Instead the table is range-partitioned on the sort key,
    each partition is sorted, and a row's position is the number of rows in
    earlier partitions plus its place in its own.  The sorted rows are
    written once with their partition and place, so every later step sees
    the same partitioning (a recomputed range exchange may sample other
    bounds); the per-partition counts are then one row per partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    ranged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (mid - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_local"),
    )
    fixed = write_result(spark, ranged, "sorted_positions")
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition of the sort: a bound set by the partition count.
    joined = fixed.join(F.broadcast(offsets), "_part")
    position = (F.col("_before") + F.col("_local") + F.lit(1)).alias("position")
    return joined.select(position, *[col(c) for c in df.columns])


# ---------------------------------------------------------------------------
# Union by name with type reconciliation


def merge_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of one column across two tables.

    Integers widen to the wider integer; an integer or decimal with a float
    gives double; the same type stays; any other conflict gives text.
    """
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, INTEGRAL_TYPES) and isinstance(b, INTEGRAL_TYPES):
        ia = next(i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(a, t))
        ib = next(i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(b, t))
        return a if ia >= ib else b
    numeric = INTEGRAL_TYPES + FRACTIONAL_TYPES + (T.DecimalType,)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    return T.StringType()


def _as_text(c: Column, dt: T.DataType) -> Column:
    """Text for a value of ``dt``; numbers in plain decimal digits, all that the value has."""
    if not isinstance(dt, FRACTIONAL_TYPES):
        return c.cast("string")
    text = c.cast("string")
    # "-1.25E-7": the digits stay and the exponent says where the point goes.
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), r"(?<=.)0+$", "")
    point = F.regexp_extract(text, r"E(-?\d+)", 1).cast("int") + 1
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), plain)
    return F.when(F.isnan(c), F.lit(None)).when(text.rlike(r"\dE"), plain).otherwise(text)


def _convert(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    if src == dst:
        return c
    if isinstance(dst, T.StringType):
        return _as_text(c, src)
    return c.cast(dst)


def concat_by_name(dfs: Sequence[DataFrame], nan_as_null: bool = True) -> DataFrame:
    """UNION ALL of tables aligned by column name.

    Columns are ordered by first appearance; a column a table lacks is null in
    its rows; types are reconciled with :func:`merge_types` before the union,
    so no implicit string-to-number cast can fail at run time.  Repeated rows
    are kept.  Names that differ only in case are columns of their own, with a
    suffix.  With ``nan_as_null``, NaN in float columns becomes null.
    """
    if not dfs:
        raise ValueError("concat_by_name needs at least one table")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    dfs = list(dfs)
    for i, df in enumerate(dfs):
        names = dedupe_names(df.columns, order)
        df = dfs[i] = df.toDF(*names) if names != df.columns else df
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = merge_types(types[f.name], f.dataType)
    aligned = []
    for df in dfs:
        present = {f.name: f.dataType for f in df.schema.fields}
        cols = []
        for name in order:
            dst = types[name]
            if name in present:
                c = _convert(col(name), present[name], dst)
                if nan_as_null and isinstance(dst, FRACTIONAL_TYPES):
                    c = F.when(~F.isnan(c), c)
            else:
                c = F.lit(None).cast(dst)
            cols.append(c.alias(name))
        aligned.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def _values(df: DataFrame, name: str, common: T.DataType) -> DataFrame:
    """``value`` of every row in one column; equal values have equal texts, a missing one is null."""
    c = col(name)
    if isinstance(common, T.TimestampType):
        text = F.unix_micros(c).cast("string")  # a local time can occur twice
    elif isinstance(common, FRACTIONAL_TYPES):
        number = c.cast(common) + F.lit(0.0).cast(common)  # makes -0.0 the same as 0.0
        text = F.when(~F.isnan(number), number.cast("string"))
    else:
        text = _convert(c, df.schema[name].dataType, common).cast("string")
    return df.select(text.alias("value"))


def compare_columns(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Each column of two tables: its type, percent missing and distinct values in either, and the values they share.

    Values are compared in the type that :func:`concat_by_name` would give the column.  What
    a table without the column would say is null, as is the percentage for a table without rows.
    Each column is read and counted by itself, so a task holds distinct values of one column
    only; write a table first if it is costly to derive.
    """
    held = [{f.name: f.dataType for f in df.schema.fields} for df in (left, right)]
    present = F.col("value").isNotNull()
    compared = []
    for at, name in enumerate(held[0] | held[1]):
        own = [types.get(name) for types in held]
        common = merge_types(*(t or T.NullType() for t in own))
        sides = [_values(df, name, common).withColumn("side", F.lit(i)) for i, df in enumerate((left, right)) if own[i]]
        times = [F.count_if(F.col("side") == i).alias(f"_t{i}") for i in (0, 1)]
        values = reduce(DataFrame.union, sides).groupBy("value").agg(*times)
        kinds, missing, counts = [], [], []
        for i, n in enumerate(names):
            t = F.col(f"_t{i}")
            rows, gaps = F.sum(t), F.sum(F.when(~present, t).otherwise(0))
            kinds.append(F.lit(own[i] and own[i].simpleString()).cast("string").alias(f"{n}_type"))
            missing.append(F.when(rows > 0, percent_of_total(gaps, rows)).alias(f"{n}_pct_missing"))
            counts.append(F.when(F.lit(bool(own[i])), F.count_if(present & (t > 0))).alias(f"{n}_values"))
        shared = F.when(F.lit(all(own)), F.count_if(present & (F.col("_t0") > 0) & (F.col("_t1") > 0))).alias("shared_values")
        compared.append(values.agg(*missing, *counts, shared).select(F.lit(at).alias("_at"), F.lit(name).alias("column_name"), *kinds, "*"))
    return reduce(DataFrame.union, compared).orderBy("_at").drop("_at")
