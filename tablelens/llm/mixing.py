"""A training mixture of sources, flattened by a temperature and realised in shuffled passes.

Each source's share of the tokens is raised to an exponent between 1 (as the corpus is) and 0
(all sources alike).  The exponent is bisected until the mixture has a wished-for entropy or no
source repeats too often.  Each source's budget then becomes whole passes over its documents
and a last, partial one.  Every pass is a permutation of its own: a keyed hash places each
document in a block and the blocks in order, and the last pass takes blocks until its budget
is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelens.llm.common import free_name, read
from tablelens.output import write_result

#: The wished-for part of the largest possible entropy, and how often a source may repeat.
ENTROPY = 0.97
REPEATS = 4
#: Each refinement of a source's last pass splits a block into so many.
SPLIT_BITS = 12
SPLITS = 2
#: Exponents tried at once: each round narrows the interval as four halvings do.
TRIED = 15


def source_tokens(docs: DataFrame, source: Column, tokens: Column) -> DataFrame:
    """``source`` (null is a source of its own), ``tokens`` and ``share`` of each source that has a token."""
    sums = docs.groupBy(source.cast("string").alias("source")).agg(F.sum(tokens.cast("long")).alias("tokens")).where("tokens > 0")
    sums = write_result(docs.sparkSession, sums, "source-tokens")
    total = sums.agg(F.sum("tokens").alias("total"))
    return sums.join(F.broadcast(total)).select("source", "tokens", (F.col("tokens") / F.col("total")).alias("share"))


def exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None, rounds: int = 8) -> float:
    """The largest exponent in [0, 1] whose mixture has at least ``entropy``, or the smallest that keeps ``repeats``.

    ``entropy`` is a part of the largest possible one (all sources alike).  ``repeats`` is how
    often a mixture as large as the corpus may at most repeat a source.  With both, the limit on
    repeats wins.  Every round is one aggregation over the sources, however many there are.
    """

    def bisect(wanted, rising: bool) -> float:
        low, high = 0.0, 1.0
        for _ in range(rounds):
            tried = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
            found = shares.agg(*(wanted(a).alias(f"a{i}") for i, a in enumerate(tried))).first()
            # Holds up to some exponent if not rising, from some exponent on if rising.
            edge = sum(bool(ok) != rising for ok in found)
            low, high = ([low, *tried][edge], [*tried, high][edge])
        return high if rising else low

    power = lambda a: F.exp(a * F.log("share"))
    sum_of = lambda a: F.sum(power(a))
    best = 1.0 if entropy is not None else 0.0
    if entropy is not None:
        spread = lambda a: F.log(sum_of(a)) - a * F.sum(power(a) * F.log("share")) / sum_of(a)
        enough = lambda a: spread(a) >= entropy * F.log(F.count(F.lit(1)))
        if not shares.agg(enough(1.0)).first()[0]:
            best = bisect(enough, rising=False)
    if repeats is not None:
        within = lambda a: F.max(power(a) / F.col("share")) <= repeats * sum_of(a)
        if not shares.agg(within(best)).first()[0]:
            best = bisect(within, rising=True)
    elif entropy is None:
        raise ValueError("state an entropy or a limit on repeats")
    return best


def budgets(shares: DataFrame, power: float, tokens: float | None = None) -> DataFrame:
    """Each source's ``weight`` in the mixture and its number of ``passes``, whole and partial, in a mixture of ``tokens`` (default: as many as there are)."""
    sums = shares.agg(F.sum(F.exp(power * F.log("share"))).alias("_all"), F.sum("tokens").alias("_tokens"))
    weight = F.exp(power * F.log("share")) / F.col("_all")
    budget = weight * (F.lit(float(tokens)) if tokens is not None else F.col("_tokens"))
    return shares.join(F.broadcast(sums)).select("source", "tokens", "share", weight.alias("weight"), (budget / F.col("tokens")).alias("passes"))


def _place(seed: int, turn: Column, *row: Column) -> Column:
    """Where a row stands in a pass over its source: evenly spread over 48 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, *row), 16)


def last_places(docs: DataFrame, plan: DataFrame, place: Column, tokens: Column, source: Column) -> DataFrame:
    """``plan`` with ``before``: the last pass over a source takes the documents placed before it.

    The tokens of each source's blocks are summed up to the one where the budget ends, and that
    block is split again, so no task ever sorts a whole source.
    """
    spark = docs.sparkSession
    keyed = docs.select(source.cast("string").alias("source"), place.alias("place"), tokens.cast("long").alias("n"))
    ends = plan.withColumn("_left", F.round((F.col("passes") - F.floor("passes")) * F.col("tokens"))).withColumn("_from", F.lit(0).cast("long"))
    bits = 48
    for _ in range(SPLITS):
        bits -= SPLIT_BITS
        inside = keyed.alias("k").join(ends.alias("e"), F.col("k.source").eqNullSafe(F.col("e.source")))
        inside = inside.where(F.shiftright("k.place", bits + SPLIT_BITS) == F.shiftright("e._from", bits + SPLIT_BITS))
        blocks = inside.groupBy("k.source", F.shiftright("k.place", bits).alias("block")).agg(F.sum("k.n").alias("n"))
        ahead = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
        found = blocks.select("source", "block", ahead.alias("ahead")).alias("b")
        found = found.join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source"))).where(F.col("ahead") < F.col("e._left"))
        found = found.groupBy("b.source").agg(F.max(F.struct("b.block", "b.ahead")).alias("at")).alias("f")
        ends = ends.alias("e").join(found, F.col("f.source").eqNullSafe(F.col("e.source")), "left").select(
            *(F.col(f"e.{c}") for c in plan.columns),
            (F.col("e._left") - F.coalesce(F.col("f.at.ahead"), F.lit(0))).alias("_left"),
            F.coalesce(F.shiftleft("f.at.block", bits), F.col("e._from")).alias("_from"),
        )
        ends = write_result(spark, ends, "pass-ends")
    # The block where the budget ends belongs to the pass, unless nothing is left for it.
    return ends.select(*plan.columns, F.when(F.col("_left") > 0, F.col("_from") + (1 << bits)).otherwise(F.col("_from")).alias("before"))


def mix(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    entropy: float | None = None,
    repeats: float | None = None,
    tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with ``pass``, ``place``, ``n_tokens`` and ``weight``.

    Sorted by ``place`` within ``pass``, the rows are in training order, sources mixed evenly.
    Tokens are words between white space.  A text that is null or has none adds nothing and is
    left out; a null source is a source of its own.  Repeated rows count and go together.  The
    last pass may exceed its budget by one of 16 million blocks of its source, mostly a single
    document.  New columns replace any of their names.
    """
    added = ("pass", "place", "n_tokens", "weight")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))
    row = (F.col(id_col).cast("string"), F.xxhash64(text_col))
    slim = docs.select(F.col(source_col).cast("string").alias("source"), F.regexp_count(text_col, F.lit(r"\S+")).alias("n"), F.struct(*row).alias("row"))
    slim = write_result(docs.sparkSession, slim, "token-counts").where("n > 0")
    shares = source_tokens(slim, F.col("source"), F.col("n"))
    plan = budgets(shares, exponent(shares, entropy, repeats), tokens)
    last = _place(seed, F.lit(-1), F.col("row"))
    plan = last_places(slim, plan, last, F.col("n"), F.col("source"))
    source, whole, before, own = (free_name(docs, c) for c in ("source", "whole", "before", "row"))
    plan = plan.select(F.col("source").alias(source), F.floor("passes").cast("int").alias(whole), F.col("before").alias(before), "weight")
    counted = docs.where(F.col(text_col).rlike(r"\S")).withColumns({"n_tokens": F.regexp_count(text_col, F.lit(r"\S+")), own: F.struct(*row)})
    joined = counted.join(plan, F.col(f"`{source_col}`").cast("string").eqNullSafe(F.col(source)))
    taken = F.col(whole) + (_place(seed, F.lit(-1), F.col(own)) < F.col(before)).cast("int")
    passes = F.filter(F.sequence(F.lit(0), taken), lambda i: i > 0)
    return (
        joined.withColumn("pass", F.explode(passes))
        .withColumn("place", _place(seed, F.when(F.col("pass") > F.col(whole), -1).otherwise(F.col("pass")), F.col(own)))
        .select(*(F.col(f"`{c}`") for c in docs.columns), *added)
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a mixture of the sources takes, how often and in which order.

    As many tokens as the corpus has, with sources evened out to ``ENTROPY`` and none repeated
    over ``REPEATS`` times.
    """
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, entropy=ENTROPY, repeats=REPEATS).drop("text")
