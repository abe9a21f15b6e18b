"""Pearson correlations and group means.

Correlations use the *long form*: each row is unpivoted in the pipeline into
``(column_name, x)`` cells next to the target ``y``, and one grouped aggregate
of ``regr_sxy``/``regr_sxx``/``regr_syy`` gives every pair at once.  A pair
only sees the rows where both of its values are present, which is what a
pairwise-complete correlation needs and what ``DataFrame.stat.corr`` gets
wrong when nulls are present.  ``try_divide`` turns a constant column or fewer
than two rows into null instead of a division error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col, is_present, numeric_columns, numeric_value, plain_names


def _moments(y: str, x: str) -> list[Column]:
    """The mergeable moments of one pair, plus the exact facts that decide a null result.

    Merging partial variances is not exact in floating point: a constant
    column can come out with a variance of 1e-28 instead of 0, and the
    ratio of two such crumbs is noise.  Whether a column is constant over
    the pair's rows is therefore decided exactly, from its min and max.
    """
    return [
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.count(F.lit(1)).alias("_n"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
    ]


def _pearson_from() -> Column:
    """Pearson's r from the columns of :func:`_moments`; null with fewer than two rows or a constant side."""
    defined = (F.col("_n") >= 2) & (F.col("_xmin") < F.col("_xmax")) & (F.col("_ymin") < F.col("_ymax"))
    r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx")) * F.sqrt(F.col("_syy")))
    return F.when(defined & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_moments(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """``(*by, column_name, _sxy, _sxx, _syy)``: the pairwise moments behind each correlation.

    One grouped aggregate over the unpivoted cells; the moments merge across
    tasks (and across the batches of a stream) without losing precision.
    """
    by = list(by)
    y = numeric_value(df, target, finite=True)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), numeric_value(df, c, finite=True).alias("_x")) for c in columns])
    )
    long = (
        df.select(*[col(b).alias(b) for b in by], y.alias("_y"), cells.alias("_cell"))
        .select(*by, "_y", "_cell.column_name", "_cell._x")
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    )
    return long.groupBy(*by, "column_name").agg(*_moments("_y", "_x"))


def correlations_from_moments(moments: DataFrame, columns: Sequence[str], groups: DataFrame | None = None,
                              by: Sequence[str] = (), target: str | None = None) -> DataFrame:
    """``(*by, column_name, corr)`` with a row for every column (and group), null without data.

    The target's correlation with itself is exactly 1.0 wherever it is defined.
    """
    by = list(by)
    r = _pearson_from()
    if target is not None:
        r = F.when((F.col("column_name") == F.lit(target)) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    corr = moments.select(*by, "column_name", r.alias("corr"))
    name_array = F.array(*[F.lit(c) for c in columns])
    if by:
        grid = groups.select(*by, F.explode(name_array).alias("column_name"))
    else:
        grid = moments.sparkSession.range(1).select(F.explode(name_array).alias("column_name"))
    return grid.join(corr, [*by, "column_name"], "left").select(*by, "column_name", "corr")


def corr_with(
    df: DataFrame, target: str, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Correlation of each numeric column with ``target``.

    Returns ``(*by, column_name, corr)`` with one row per group and column,
    the target itself included.  Values that are null, NaN or infinite are
    skipped pairwise.  The aggregate is partial per task, so a group that
    holds most rows is no slower than others.
    """
    by = list(by)
    names = list(columns) if columns is not None else numeric_columns(df, exclude=by)
    if plain := plain_names(by):
        found = corr_with(df.withColumnsRenamed(plain), target, names, [plain.get(b, b) for b in by])
        return found.withColumnsRenamed({new: old for old, new in plain.items()})
    moments = correlation_moments(df, target, names, by)
    groups = None
    if by:
        keys_present = reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by])
        groups = df.select(*[col(b).alias(b) for b in by]).where(keys_present).distinct()
    return correlations_from_moments(moments, names, groups, by, target)


def sort_correlations(corr: DataFrame) -> DataFrame:
    """Weakest first: ``corr`` ascending, nulls last, ties by column name."""
    return corr.orderBy(F.col("corr").asc_nulls_last(), F.col("column_name").asc())


def corr_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_a, column_b, corr)`` for every ordered pair of numeric columns.

    Each row is exploded into its ``k (k + 1) / 2`` unordered pairs with
    ``i <= j`` and a grouped aggregate computes the pairwise moments; the
    triangle is then mirrored, so the plan stays small for wide tables and
    the result is symmetric by construction.  Pairs without data still appear,
    with a null ``corr``.
    """
    names = list(columns) if columns is not None else numeric_columns(df)
    k = len(names)
    values = F.array(*[numeric_value(df, c, finite=True) for c in names])
    pairs = []
    for i in range(k):
        for j in range(i, k):
            pairs.append(F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j")))
    exploded = (
        df.select(values.alias("_v"))
        .select("_v", F.explode(F.array(*pairs)).alias("_p"))
        .select(
            F.col("_p._i").alias("_i"),
            F.col("_p._j").alias("_j"),
            F.element_at("_v", F.col("_p._i") + 1).alias("_x"),
            F.element_at("_v", F.col("_p._j") + 1).alias("_y"),
        )
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    )
    moments = exploded.groupBy("_i", "_j").agg(*_moments("_y", "_x"))
    r = _pearson_from()
    # A column's correlation with itself is exactly 1.0 wherever it is defined.
    r = F.when((F.col("_i") == F.col("_j")) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    tri = moments.select("_i", "_j", r.alias("corr"))
    spark = df.sparkSession
    name_array = F.array(*[F.lit(c) for c in names])
    grid = (
        spark.range(1)
        .select(F.posexplode(name_array).alias("_a", "column_a"))
        .select("_a", "column_a", F.posexplode(name_array).alias("_b", "column_b"))
    )
    lo = F.least(F.col("_a"), F.col("_b"))
    hi = F.greatest(F.col("_a"), F.col("_b"))
    keyed = grid.select("column_a", "column_b", lo.alias("_i"), hi.alias("_j"))
    return keyed.join(tri, ["_i", "_j"], "left").select("column_a", "column_b", "corr")


def group_mean(df: DataFrame, by: str, columns: Sequence[str] | None = None, order: bool = True) -> DataFrame:
    """Mean of each numeric column per value of ``by``, keys ascending.

    Rows with a missing key are dropped (a null group is not a group).  NaN
    is skipped like null; booleans average as the share of true.  Output
    columns keep their input names, as double; a group with no value in a
    column gets null.  The key itself is not averaged.
    """
    names = list(columns) if columns is not None else numeric_columns(df, exclude=[by])
    keyed = df.where(is_present(df, by))
    aggs = [F.avg(numeric_value(keyed, c)).alias(c) for c in names]
    out = keyed.groupBy(col(by).alias(by)).agg(*aggs)
    return out.orderBy(col(by).asc()) if order else out
