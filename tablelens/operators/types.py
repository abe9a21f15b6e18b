"""Type inference for text columns, from every value rather than a sample.

Spark's ``inferSchema`` is not used: one ``N/A`` would make a numeric column
text, ISO dates would become dates, and ``try_cast`` alone accepts forms such
as ``1d`` or ``0x1p3``.  Each text column instead gets three counters of
cells that fail a pattern (integer that fits 64 bits, decimal number,
boolean word), all in one aggregate, and the first type with no failure wins.
Only that one row of counters reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col, string_columns

# Optionally signed decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The words read as booleans.
BOOLEAN_WORDS = ("True", "TRUE", "true", "False", "FALSE", "false")
# A day as YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _fails(c: Column) -> tuple[Column, Column, Column]:
    present = c.isNotNull()
    not_int = present & ~(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull())
    not_dec = present & ~c.rlike(DECIMAL_PATTERN)
    not_bool = present & ~c.isin(list(BOOLEAN_WORDS))
    return not_int, not_dec, not_bool


def type_votes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of counters: per column, values and cells failing each type."""
    aggs = []
    for i, name in enumerate(columns):
        c = col(name)
        not_int, not_dec, not_bool = _fails(c)
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.count_if(not_int).alias(f"_i{i}"),
            F.count_if(not_dec).alias(f"_d{i}"),
            F.count_if(not_bool).alias(f"_b{i}"),
        ]
    return df.agg(*aggs)


def decide_type(n_values: int, bad_int: int, bad_double: int, bad_bool: int) -> str:
    """bigint, else double, else boolean, else string; no values gives double."""
    if n_values == 0:
        return "double"
    if bad_int == 0:
        return "bigint"
    if bad_double == 0:
        return "double"
    if bad_bool == 0:
        return "boolean"
    return "string"


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Map each text column (default: all) to ``bigint``, ``double``, ``boolean`` or ``string``.

    Null cells are ignored, so missing spellings should be normalised first.
    Non-text columns keep their own type.
    """
    names = string_columns(df) if columns is None else list(columns)
    result = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if not names:
        return result
    row = type_votes(df, names).first()
    for i, name in enumerate(names):
        result[name] = decide_type(row[f"_n{i}"], row[f"_i{i}"], row[f"_d{i}"], row[f"_b{i}"])
    return result


def infer_types_by(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``by`` and column, the type its cells alone imply.

    Returns ``(by, column_name, inferred_type)``; the counters are a grouped
    aggregate with partial counts per task.
    """
    aggs = []
    for i, name in enumerate(columns):
        c = col(name)
        not_int, not_dec, not_bool = _fails(c)
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.count_if(not_int).alias(f"_i{i}"),
            F.count_if(not_dec).alias(f"_d{i}"),
            F.count_if(not_bool).alias(f"_b{i}"),
        ]
    votes = df.groupBy(col(by).alias(by)).agg(*aggs)
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_i{i}").alias("i"),
            F.col(f"_d{i}").alias("d"),
            F.col(f"_b{i}").alias("b"),
        )
        for i, name in enumerate(columns)
    ]
    long = votes.select(col(by), F.inline(F.array(*cells)))
    inferred = (
        F.when(F.col("n") == 0, "double")
        .when(F.col("i") == 0, "bigint")
        .when(F.col("d") == 0, "double")
        .when(F.col("b") == 0, "boolean")
        .otherwise("string")
    )
    return long.select(col(by), "column_name", inferred.alias("inferred_type"))


def read_as(c: Column, kind: str) -> Column:
    """A text cell as ``bigint``, ``double``, ``boolean``, ``date`` or ``string``; null where it does not fit."""
    if kind == "string":
        return c
    fits = {
        "bigint": c.rlike(INTEGER_PATTERN),
        "double": c.rlike(DECIMAL_PATTERN) & (F.abs(c.try_cast("double")) < float("inf")),
        "boolean": c.isin(list(BOOLEAN_WORDS)),
        "date": c.rlike(DATE_PATTERN),
    }[kind]
    return F.when(fits, c.try_cast(kind))


def apply_declared_types(df: DataFrame, types: Mapping[str, str], unreadable: str = "unreadable") -> DataFrame:
    """Read text columns as declared; a cell that does not fit becomes null and is listed.

    ``unreadable`` holds such cells of a row as ``(column_name, cell)`` in column order, with
    their text as it was.  No cell changes another one or makes the job fail.
    """
    read = {name: read_as(col(name), types[name]) for name in df.columns if name in types}
    cells = [
        F.when(col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), col(name).alias("cell")))
        for name, value in read.items()
    ]
    listed = F.filter(F.array(*cells), lambda cell: cell.isNotNull()).alias(unreadable)
    return df.select(*[read[c].alias(c) if c in read else col(c) for c in df.columns], listed)


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to the given types; text stays exactly as written."""
    out = []
    for f in df.schema.fields:
        target = types.get(f.name)
        c = col(f.name)
        if target is None or target == f.dataType.simpleString():
            out.append(c)
        elif target == "string":
            out.append(c.cast("string").alias(f.name))
        else:
            out.append(c.cast(target).alias(f.name))
    return df.select(*out)
