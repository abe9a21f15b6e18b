"""Distributions: equal-width histograms, box-plot numbers and outliers.

A chart is a single-machine artefact; what a cluster can return is the table
behind it.  ``histogram`` gives the bars, ``box_stats`` the quartiles,
whiskers and outlier counts per group, and ``outliers`` the rows a box plot
would draw as single points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col, name_table, numeric_value, plain_names
from tablelens.operators.quantiles import (
    WEIGHT,
    approx_quantiles,
    chunked_frequencies,
    exact_quantiles,
    value_frequencies,
)
from tablelens.output import write_result

_INF = float("inf")


# ---------------------------------------------------------------------------
# Histograms


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, _v)`` for the present (not null, not NaN) values."""
    if len(columns) == 1:
        c = columns[0]
        long = df.select(F.lit(c).alias("column_name"), numeric_value(df, c).alias("_v"))
    else:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), numeric_value(df, c).alias("_v")) for c in columns]))
        long = df.select(cells.alias("_c")).select("_c.column_name", "_c._v")
    return long.where(F.col("_v").isNotNull())


def _ranges(spark, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """Histogram range per column: min to max, ``v ± 0.5`` if constant, 0 to 1 if empty."""
    joined = name_table(spark, columns).join(stats, "column_name", "left")
    mn, mx = F.col("_min"), F.col("_max")
    bad = (F.abs(mn) == F.lit(_INF)) | (F.abs(mx) == F.lit(_INF))
    lo = (
        F.when(bad, F.raise_error(F.lit("histogram: infinite value")).cast("double"))
        .when(mn.isNull(), F.lit(0.0))
        .when(mn == mx, mn - 0.5)
        .otherwise(mn)
    )
    hi = F.when(mx.isNull(), F.lit(1.0)).when(mn == mx, mx + 0.5).otherwise(mx)
    return joined.select("column_name", lo.alias("_lo"), hi.alias("_hi"))


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``v`` for ``bins`` equal bins on ``[lo, hi]``.

    Bin ``i`` spans ``lo + i * w`` to ``lo + (i + 1) * w`` with ``w = (hi - lo)
    / bins`` and the last bin is closed at ``hi``.  The first guess comes from
    the scaled offset; it is then moved by one where floating point put it
    outside the edges, so the assignment always agrees with the edges that
    are reported.
    """
    w = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((v - lo) / (hi - lo) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1))
    lower = lo + guess.cast("double") * w
    upper = F.when(guess == bins - 1, hi).otherwise(lo + (guess + 1).cast("double") * w)
    adjusted = (
        F.when(v < lower, guess - 1)
        .when((v >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return adjusted.cast("int")


def _bins_grid(ranges: DataFrame, bins: int) -> DataFrame:
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / F.lit(float(bins))
    grid = ranges.select("column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lower = lo + F.col("bin").cast("double") * w
    upper = F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1).cast("double") * w)
    return grid.select("column_name", F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"))


def histogram_long(df: DataFrame, columns: Sequence[str], bins: int = 60, weight: str | None = None) -> DataFrame:
    """``(column_name, bin, lower, upper, n)`` for each column's present values.

    Two passes over the data: one aggregate for the per-column ranges, and
    one for the bin counts, with partial counts per task.  The ranges table
    has one row per column, so broadcasting it is bounded by the schema, not
    the data.  All bins appear; empty ones have ``n = 0``.  With ``weight``,
    each row counts ``weight`` times (for value-frequency tables).
    """
    spark = df.sparkSession
    if weight is None:
        long = _long_values(df, columns)
        w = F.lit(1).cast("bigint")
    else:
        long = df.select(F.col("column_name"), F.col("_v"), F.col(weight).alias("_wt")).where(F.col("_v").isNotNull())
        w = F.col("_wt")
    long = long.withColumn("_wt", w)
    stats = long.groupBy("column_name").agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    ranges = _ranges(spark, columns, stats)
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name", bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"), "_wt"
    )
    counts = binned.groupBy("column_name", "bin").agg(F.sum("_wt").alias("n"))
    grid = _bins_grid(ranges, bins)
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("column_name", "bin")
    )


def histogram(df: DataFrame, column: str, bins: int = 60) -> DataFrame:
    """``(bin, lower, upper, n)``: equal-width counts of one column's present values."""
    return histogram_long(df, [column], bins).drop("column_name")


def histogram_from_frequencies(freq: DataFrame, value: str, weight: str = WEIGHT, bins: int = 60) -> DataFrame:
    """The histogram of a ``(value, weight)`` table, as if each value occurred ``weight`` times."""
    long = freq.select(F.lit(value).alias("column_name"), F.col(value).cast("double").alias("_v"), F.col(weight))
    return histogram_long(long, [value], bins, weight=weight).drop("column_name")


# ---------------------------------------------------------------------------
# Box plots


def _present_pairs(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    v = numeric_value(df, column)
    keep = F.col("_v").isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    return df.select(*[col(b).alias(b) for b in by], v.alias("_v")).where(keep)


def _fences(stats: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return stats.withColumn("_lo_f", F.col("q1") - F.lit(whis) * iqr).withColumn("_hi_f", F.col("q3") + F.lit(whis) * iqr)


def _whiskers(values: DataFrame, fenced: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    """Whiskers and outlier counts given per-group fences.

    The fences are written first: once their size is known, Spark need not move the values to them.
    """
    by = list(by)
    fenced = write_result(values.sparkSession, fenced, "fences")
    v = F.col("_v")
    joined = values.join(fenced, by)
    outside = (v < F.col("_lo_f")) | (v > F.col("_hi_f"))
    agg = joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo_f"), v)).alias("_min_in"),
        F.max(F.when(v <= F.col("_hi_f"), v)).alias("_max_in"),
        F.sum(F.when(outside, weight).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
    )
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.least(F.col("q1"), F.col("_min_in")).cast("double").alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_max_in")).cast("double").alias("whisker_high"),
        "n_outliers",
    )


def box_stats_from_frequencies(freq: DataFrame, by: Sequence[str], whis: float = 1.5, weight: str = WEIGHT) -> DataFrame:
    """Box-plot numbers from a ``(*by, _v, weight)`` value-frequency table.

    The frequency table is written once (range-chunked); the quartile and
    whisker passes both read it.
    """
    by = list(by)
    chunked = chunked_frequencies(freq, by, "_v")
    stats = exact_quantiles(freq, by, "_v", [0.25, 0.5, 0.75], weight=weight, names=["q1", "median", "q3"],
                            chunked=chunked)
    return _whiskers(chunked.drop("_chunk"), _fences(stats, whis), by, F.col(weight))


def box_stats(df: DataFrame, column: str, by: str | Sequence[str], whis: float = 1.5, approx: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """``(by, n, q1, median, q3, whisker_low, whisker_high, n_outliers)``.

    Rows with a missing value or key are dropped; groups are exact key
    values.  Quartiles are exact and interpolated (``approx=False``) or taken
    from ``percentile_approx`` with a rank error of at most ``n / accuracy``.
    Fences are ``q1 - whis * iqr`` and ``q3 + whis * iqr``; a whisker is the
    furthest value inside its fence but never inside the box; outliers lie
    strictly outside.
    """
    by = [by] if isinstance(by, str) else list(by)
    if plain := plain_names(by):
        keys = [plain.get(b, b) for b in by]
        stats = box_stats(df.withColumnsRenamed(plain), plain.get(column, column), keys, whis, approx, accuracy)
        return stats.withColumnsRenamed({new: old for old, new in plain.items()})
    values = _present_pairs(df, column, by)
    if approx:
        stats = approx_quantiles(values, by, "_v", [0.25, 0.5, 0.75], names=["q1", "median", "q3"], accuracy=accuracy)
        return _whiskers(values, _fences(stats, whis), by, F.lit(1))
    freq = value_frequencies(values, by, "_v")
    return box_stats_from_frequencies(freq, by, whis)


def quartile_fences(df: DataFrame, column: str, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """``(*by, q1, q3, _lo_f, _hi_f)``: exact quartiles and fences per group."""
    values = _present_pairs(df, column, by)
    freq = value_frequencies(values, by, "_v")
    stats = exact_quantiles(freq, by, "_v", [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return stats.select(*by, "n", "q1", "q3", (F.col("q1") - F.lit(whis) * iqr).alias("_lo_f"),
                        (F.col("q3") + F.lit(whis) * iqr).alias("_hi_f"))


def outliers(df: DataFrame, column: str, by: str | Sequence[str], whis: float = 1.5,
             stats: DataFrame | None = None) -> DataFrame:
    """Rows whose value lies strictly outside its group's fences; every column kept.

    ``stats`` may hold the groups' ``q1`` and ``q3`` already (for instance a
    written :func:`box_stats` result); otherwise the exact quartiles are
    computed.  The fences, one row per group, are written first.  Spark then
    knows their size: it broadcasts them when they are small, which leaves
    the full rows where they are, and otherwise joins by sorting and splits
    skewed partitions.
    """
    by = [by] if isinstance(by, str) else list(by)
    if plain := plain_names(by):
        stats = stats.withColumnsRenamed(plain) if stats is not None else None
        found = outliers(df.withColumnsRenamed(plain), plain.get(column, column), [plain.get(b, b) for b in by], whis, stats)
        return found.withColumnsRenamed({new: old for old, new in plain.items()})
    if stats is None:
        fences = quartile_fences(df, column, by, whis)
    else:
        iqr = F.col("q3") - F.col("q1")
        fences = stats.select(*by, (F.col("q1") - F.lit(whis) * iqr).alias("_lo_f"),
                              (F.col("q3") + F.lit(whis) * iqr).alias("_hi_f"))
    fences = fences.select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)], "_lo_f", "_hi_f")
    fences = write_result(df.sparkSession, fences, "fences")
    v = numeric_value(df, column)
    cond = None
    for i, b in enumerate(by):
        eq = col(b) == F.col(f"_k{i}")
        cond = eq if cond is None else cond & eq
    joined = df.join(fences, cond)
    return joined.where((v < F.col("_lo_f")) | (v > F.col("_hi_f"))).select(*[col(c) for c in df.columns])


def outlier_fences(df: DataFrame, columns: Sequence[str], whis: float = 1.5) -> DataFrame:
    """``(column_name, n, q1, q3, lower_fence, upper_fence, n_outliers)`` per column, ungrouped.

    The columns are unpivoted into one long ``(column_name, value)`` table and
    treated as groups, so all columns share one exact-quantile job.  The
    fences, one row per column, are written before the values meet them, so
    the values stay where they are.  A column without values has ``n = 0`` and nulls elsewhere.
    """
    spark = df.sparkSession
    long = _long_values(df, columns)
    freq = value_frequencies(long, ["column_name"], "_v")
    chunked = chunked_frequencies(freq, ["column_name"], "_v")
    stats = exact_quantiles(freq, ["column_name"], "_v", [0.25, 0.75], names=["q1", "q3"], chunked=chunked)
    freq = chunked.drop("_chunk")
    iqr = F.col("q3") - F.col("q1")
    fenced = stats.select("column_name", "n", "q1", "q3",
                          (F.col("q1") - F.lit(whis) * iqr).alias("lower_fence"),
                          (F.col("q3") + F.lit(whis) * iqr).alias("upper_fence"))
    fenced = write_result(spark, fenced, "column_fences")
    v = F.col("_v")
    counted = freq.join(fenced, "column_name").groupBy("column_name", "n", "q1", "q3", "lower_fence", "upper_fence").agg(
        F.sum(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.col(WEIGHT)).otherwise(0))
        .cast("bigint").alias("n_outliers")
    )
    out = name_table(spark, columns).join(counted, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        F.col("lower_fence").cast("double").alias("lower_fence"),
        F.col("upper_fence").cast("double").alias("upper_fence"),
        F.when(F.col("n").isNotNull(), F.col("n_outliers")).cast("bigint").alias("n_outliers"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, n, mean, std, min, q1, median, q3, max)`` of each column's present values.

    Quartiles are exact and interpolated; ``std`` has the divisor ``n - 1``.  A column without
    values has ``n = 0`` and nulls elsewhere.
    """
    long = _long_values(df, columns)
    v = F.col("_v")
    moments = long.groupBy("column_name").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    freq = value_frequencies(long, ["column_name"], "_v")
    quartiles = exact_quantiles(freq, ["column_name"], "_v", [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    out = name_table(df.sparkSession, columns).join(quartiles, "column_name", "left").join(moments, "column_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    return out.select("column_name", n, "mean", "std", "min", "q1", "median", "q3", "max")
