"""Missing-value profiling.

Every report here is one aggregate over the table: each column contributes a
``count_if`` and the row count rides in the same pass, so a table of any width
is scanned once and the shuffle carries one partial row per task.  The single
result row is then turned into a long ``(column_name, value)`` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import MISSING_TOKENS, col, is_missing, percent_of_total, string_columns


def missing_count_row(df: DataFrame, tokens: Sequence[str] | None = None) -> DataFrame:
    """One row: ``_total`` rows and ``_m<i>`` missing cells of the i-th column.

    This is the only aggregate of every missing-value report; a streaming job
    keeps it as its state.
    """
    aggs = [F.count_if(is_missing(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("_total"), *aggs)


def _long(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    cells = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.col(f"_m{i}").alias("n_missing"),
        )
        for i, name in enumerate(names)
    ]
    return one_row.select(F.col("_total"), F.inline(F.array(*cells)))


def report_from_counts(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """The missing report from the row of :func:`missing_count_row`."""
    long = _long(one_row, names)
    return (
        long.where(F.col("n_missing") > 0)
        .select(
            "column_name",
            "n_missing",
            percent_of_total(F.col("n_missing"), F.col("_total")).alias("pct_missing"),
        )
        .orderBy(F.desc("n_missing"), F.asc("column_name"))
    )


def missing_counts(df: DataFrame, tokens: Sequence[str] | None = None) -> DataFrame:
    """``(position, column_name, n_missing)`` for every column, zeros included.

    ``position`` is the 0-based place of the column in the schema.  With
    ``tokens``, text cells equal to one of them count as missing too.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "position int, column_name string, n_missing bigint")
    return _long(missing_count_row(df, tokens), df.columns).select("position", "column_name", "n_missing")


def missing_count(df: DataFrame, column: str, tokens: Sequence[str] | None = None) -> DataFrame:
    """One row, ``n_missing``: the missing cells of one column."""
    return df.agg(F.count_if(is_missing(df, column, tokens)).alias("n_missing"))


def missing_report(df: DataFrame, tokens: Sequence[str] | None = None) -> DataFrame:
    """Columns with at least one gap, most gaps first, with percentages.

    ``pct_missing`` is ``n_missing / rows * 100`` over all rows of ``df``,
    unrounded; ties are broken by column name.  An empty table gives an empty
    report.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, n_missing bigint, pct_missing double")
    return report_from_counts(missing_count_row(df, tokens), df.columns)


def missing_report_by(
    df: DataFrame, by: str, columns: Sequence[str] | None = None, tokens: Sequence[str] | None = None
) -> DataFrame:
    """Missing report per value of ``by``: ``(by, column_name, n_missing, pct_missing)``.

    The aggregate is grouped by ``by`` with map-side partial counts, so a key
    that holds most rows costs no more than any other.
    """
    names = [c for c in (columns or df.columns) if c != by]
    aggs = [F.count_if(is_missing(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(names)]
    per_key = df.groupBy(col(by).alias(by)).agg(F.count(F.lit(1)).alias("_total"), *aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(names)]
    long = per_key.select(col(by), "_total", F.inline(F.array(*cells)))
    return long.where(F.col("n_missing") > 0).select(
        col(by),
        "column_name",
        "n_missing",
        percent_of_total(F.col("n_missing"), F.col("_total")).alias("pct_missing"),
    )


def normalize_missing(
    df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Turn every cell spelled like a missing value into null.

    Applies to ``columns`` (default: every text column).  Matching is exact:
    ``" NA"`` or ``"na"`` stay as they are.  Other columns, the column order
    and the row count are unchanged.
    """
    targets = set(string_columns(df) if columns is None else columns)
    token_list = list(tokens)
    out = []
    for name in df.columns:
        c = col(name)
        out.append(F.when(~c.isin(token_list), c).alias(name) if name in targets else c)
    return df.select(*out)


def token_census(
    df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """``(column_name, token, n)``: how often each missing spelling occurs.

    Each row is unpivoted in the pipeline into its text cells, cells that are
    not a spelling are dropped before the shuffle, and the count is partial
    per task.  Only pairs with ``n > 0`` appear.
    """
    names = string_columns(df) if columns is None else list(columns)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, token string, n bigint")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("token")) for c in names]))
    return (
        df.select(cells.alias("_cell"))
        .select("_cell.*")
        .where(F.col("token").isin(list(tokens)))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
