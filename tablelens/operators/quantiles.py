"""Exact and approximate quantiles per group, built to survive a hot group.

Spark's exact ``percentile`` aggregate merges all distinct values of a group
in one task, so a key that holds a third of a large table (a yes/no flag,
say) would pin that table's distinct values to one executor.  The exact path
here never does that:

1. ``value_frequencies`` folds the values into ``(group, value, weight)``
   with a map-side partial count, so repeated values cost nothing.
2. The frequency table is range-partitioned on ``(group, value)``.  The
   partitioner samples the composite key, so a large group is cut into many
   value ranges ("chunks"), each in its own task.
3. Per-chunk totals (one row per chunk and group, small by construction)
   give each chunk the range of ranks it holds, so the chunk that holds each
   needed order statistic is known without looking at a single value.
4. Only those chunks (at most two per quantile and group) are sorted: a
   running sum of weights inside the chunk, plus the totals of the group's
   earlier chunks, gives each value its rank, and the values at the needed
   ranks are interpolated.

Quantiles are linearly interpolated between order statistics, as in pandas
and NumPy's default: with ``h = (n - 1) p``, the result is
``x[floor h] + (x[ceil h] - x[floor h]) (h - floor h)`` over the sorted
values of the group (0-based).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelens.output import write_result

WEIGHT = "_w"


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str, weight: str = WEIGHT) -> DataFrame:
    """``(*keys, value, weight)``: how often each value occurs in each group."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(weight))


def _chunks(spark) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def chunked_frequencies(freq: DataFrame, keys: Sequence[str], value: str, num_chunks: int | None = None) -> DataFrame:
    """Write the frequency table once, range-partitioned, with each row's ``_chunk``.

    Every later use reads these files, so all steps see the same chunks (a
    recomputed range exchange may sample other bounds) and the scan and
    fold behind ``freq`` run once.
    """
    chunks = num_chunks or _chunks(freq.sparkSession)
    ranged = freq.repartitionByRange(chunks, *keys, value).withColumn("_chunk", F.spark_partition_id())
    return write_result(freq.sparkSession, ranged, "quantile_chunks")


def exact_quantiles(
    freq: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    weight: str = WEIGHT,
    names: Sequence[str] | None = None,
    num_chunks: int | None = None,
    chunked: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group from a value-frequency table.

    Returns ``(*keys, n, <name per prob>)`` where ``n`` is the summed weight
    of the group.  ``value`` must be numeric and non-null.  ``chunked`` may
    be the result of :func:`chunked_frequencies` for ``freq``.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    ranged = chunked if chunked is not None else chunked_frequencies(freq, keys, value, num_chunks)

    totals = ranged.groupBy("_chunk", *keys).agg(F.sum(weight).alias("_cw"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        "_chunk",
        *keys,
        "_cw",
        F.coalesce(F.sum("_cw").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cw").over(whole).alias("_n"),
    )

    # 1-based ranks of the two order statistics around each quantile, and the
    # interpolation weight between them.
    def bounds(p: float):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        return F.floor(h) + 1, F.ceil(h) + 1, h - F.floor(h)

    ranks = []
    for p in probs:
        lo, hi, _ = bounds(p)
        ranks += [lo, hi]
    # The chunk that holds each needed rank: a table of at most two rows per
    # quantile and group, written so that Spark knows its size and leaves the
    # values where they are.
    targets = (
        offsets.select("_chunk", *keys, "_cw", "_before", "_n", F.explode(F.array(*ranks)).alias("_t"))
        .where((F.col("_t") > F.col("_before")) & (F.col("_t") <= F.col("_before") + F.col("_cw")))
        .select("_chunk", *keys, "_before", "_n", "_t")
    )
    targets = write_result(freq.sparkSession, targets, "needed_ranks")
    # Only those chunks are sorted: a running sum of weights gives each value
    # its rank interval within the chunk.
    needed = targets.select("_chunk", *keys).distinct()
    running = Window.partitionBy("_chunk", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.join(needed, ["_chunk", *keys]).withColumn("_cum", F.sum(weight).over(running))
    picked = within.join(targets, ["_chunk", *keys]).where(
        (F.col("_t") > F.col("_before") + F.col("_cum") - F.col(weight))
        & (F.col("_t") <= F.col("_before") + F.col("_cum"))
    )
    aggs = [F.max("_n").alias("n")]
    for i, p in enumerate(probs):
        lo, hi, frac = bounds(p)
        aggs += [
            F.max(F.when(F.col("_t") == lo, F.col(value).cast("double"))).alias(f"_lo{i}"),
            F.max(F.when(F.col("_t") == hi, F.col(value).cast("double"))).alias(f"_hi{i}"),
            F.max(frac).alias(f"_f{i}"),
        ]
    per_group = picked.groupBy(*keys).agg(*aggs)
    quantiles = [
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(names[i])
        for i in range(len(probs))
    ]
    return per_group.select(*keys, "n", *quantiles)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles per group with a rank error of at most ``n / accuracy``.

    ``percentile_approx`` keeps a bounded sketch per group and task, so this
    is one aggregate with partial merging whatever the group sizes.  Each
    result is a value of the group.  Returns ``(*keys, n, <name per prob>)``.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    qs = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(names[i]) for i in range(len(probs))])
