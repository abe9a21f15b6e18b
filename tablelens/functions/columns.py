"""Column-level rules shared by every operator.

Three questions come up everywhere in exploratory profiling, and each has a
place where Spark's obvious answer differs from what an analyst expects:

* *Is this cell missing?*  Spark treats ``NaN`` as a value (``count`` counts
  it, ``avg`` returns ``NaN``), while a profile treats it as a gap.  Text
  columns loaded from CSV may also hold missing-value spellings such as
  ``"N/A"``.
* *Does a comparison hold?*  ``NULL > x`` is ``NULL`` and ``NaN > x`` is
  ``true`` in Spark; a row filter must treat both as ``false``.
* *Which columns are numeric?*  Integers, floats, decimals and booleans
  (counted as 0/1) take part in statistics; timestamps and text do not.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The cell spellings that pandas' CSV reader (2.x) reads as missing by default,
# in the order of its documentation; the empty string comes first.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)

_INF = float("inf")


def col(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def plain_names(names: Sequence[str]) -> dict[str, str]:
    """Names without dots or backticks for those of ``names`` that have some, which grouping by name would misread."""
    return {name: f"_key{i}" for i, name in enumerate(names) if "." in name or "`" in name}


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, float, decimal and boolean columns take part in statistics."""
    return isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES + (T.DecimalType, T.BooleanType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.name not in skip and is_numeric_type(f.dataType)]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, T.StringType)
    ]


def is_missing(df: DataFrame, name: str, tokens: Sequence[str] | None = None) -> Column:
    """True where the cell is missing; never null itself.

    Missing means null, or NaN in a float column.  When ``tokens`` is given, a
    text cell exactly equal to one of them (case-sensitive, untrimmed) is
    missing too.
    """
    dt = column_type(df, name)
    c = col(name)
    cond = c.isNull()
    if isinstance(dt, FRACTIONAL_TYPES):
        cond = cond | F.isnan(c)
    if tokens is not None and isinstance(dt, T.StringType):
        cond = cond | c.isin(list(tokens))
    return cond


def is_present(df: DataFrame, name: str, tokens: Sequence[str] | None = None) -> Column:
    """Negation of :func:`is_missing`; never null."""
    return ~is_missing(df, name, tokens)


def numeric_value(df: DataFrame, name: str, finite: bool = False) -> Column:
    """The column as a double with NaN as null; booleans become 0.0 and 1.0.

    With ``finite=True`` infinite values become null as well, which is what a
    correlation needs.
    """
    dt = column_type(df, name)
    c = col(name)
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double")
    v = c.cast("double")
    if isinstance(dt, FRACTIONAL_TYPES):
        bad = F.isnan(v)
        if finite:
            bad = bad | (F.abs(v) == F.lit(_INF))
        return F.when(~bad, v)
    return v


def greater_than(df: DataFrame, name: str, value) -> Column:
    """``column > value``, false (not null) where the cell is missing."""
    return is_present(df, name) & (col(name) > F.lit(value))


def equals(df: DataFrame, name: str, value) -> Column:
    """Exact equality, false where the cell is missing."""
    return is_present(df, name) & (col(name) == F.lit(value))


def percent_of_total(count: Column, total: Column) -> Column:
    """``count / total * 100`` as a double, null (not an error) when ``total`` is 0."""
    return F.try_divide(count, total) * F.lit(100)


def name_table(spark, names: Sequence[str], column: str = "column_name") -> DataFrame:
    """A one-column table of ``names``, built in the JVM from a literal array."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias(column))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float column; other columns are untouched."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, FRACTIONAL_TYPES):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def dedupe_names(names: Sequence[str], known: Sequence[str] = ()) -> list[str]:
    """Make header names usable as columns, beside the columns that are ``known`` already.

    A blank name becomes ``Unnamed: <position>``; a repeated name gets a
    ``.1``, ``.2`` ... suffix.  So does a name that differs from another only
    in case, because Spark resolves columns case-insensitively.  Names equal
    to a known one stand for that column.
    """
    out: list[str] = []
    taken = {name.lower(): name for name in known}
    for i, name in enumerate(names):
        base = name if name != "" else f"Unnamed: {i}"
        candidate, k = base, 0
        while candidate in out or taken.get(candidate.lower(), candidate) != candidate:
            k += 1
            candidate = f"{base}.{k}"
        taken[candidate.lower()] = candidate
        out.append(candidate)
    return out
