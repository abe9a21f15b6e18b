"""Load a folder of CSV files whose headers differ into one typed table.

Spark's CSV scan matches the columns of its files *by position*: a file headed
``y,x`` is silently read under another file's ``x,y``.  The loader therefore
works in four steps, each a distributed job, and only metadata (file names,
header lines and one row of type counters) reaches the driver:

1. ``list_sources``: the files of the folder matching a name pattern.
2. ``read_headers``: one scan that reads every file once, in pieces, into a table
   of its lines, and finds the records in it.  The first record of each file
   is its header; only the distinct headers are split into names on the driver.
3. ``read_csv_as_text``: each record is parsed from that table and joined to its
   file's header positions (one small row per file), and every output column
   picks the field at *its* position in *its* file.  The record's text gives
   the exact field count: that is how a present-but-empty field (``""``) is told
   apart from one missing from a short row (null), and how a row longer than its
   header raises an error.
4. ``load_csv_folder``: missing spellings become null, one aggregate infers
   a type per column over all files, and the columns are cast.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import MISSING_TOKENS, col, dedupe_names
from tablelens.operators.missing import normalize_missing
from tablelens.operators.types import apply_types, infer_types
from tablelens.output import write_result
from tablelens.sources.csv_records import (
    BLOCK_COLUMN,
    FILE_COLUMN,
    FILE_NAME_COLUMN,
    QUOTED_FIELD,
    RECORD_COLUMN,
    ROW_COLUMN,
    csv_records,
    file_name_of,
)

# Rows (files, or distinct header layouts) up to which a header table is
# joined by broadcast; beyond it the join is a regular shuffle join.
BROADCAST_FILE_LIMIT = 200_000

Source = Union[str, Sequence[str]]


def list_sources(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """``(path, file_name)`` of the files directly in ``path`` whose name matches ``pattern``.

    The listing is not recursive and the pattern is case-sensitive, so
    ``*.csv`` leaves out ``.CSV``, ``.csv.bak`` and ``.txt``.  Only file
    metadata is read.  Raises ``ValueError`` when nothing matches.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(path)
        .select("path", file_name_of(F.col("_metadata.file_name")).alias(FILE_NAME_COLUMN))
    )
    if listed.limit(1).count() == 0:
        raise ValueError(f"no file in {path!r} matches {pattern!r}")
    return listed


def source_paths(listed: DataFrame) -> list[str]:
    """The listed paths, sorted (file order is the order of their paths)."""
    return sorted(r["path"] for r in listed.select("path").collect())


def split_header(line: str) -> list[str]:
    """Split one header line into its fields (CSV quoting applies).

    A UTF-8 byte-order mark at the start of the file is not part of the
    first name.
    """
    line = line.rstrip("\r").replace("\r\n", "\n")
    if line.startswith("\ufeff"):
        line = line[1:]
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))


@dataclass(frozen=True)
class Headers:
    """The headers of a set of files.

    ``files`` is a Spark table of one row per file (``path``, ``file_name``,
    ``header`` and the header's ``_source_row``), written once.  Only the distinct header lines reach the
    driver: ``names`` maps each to its column names (made unique), ``raw``
    to its fields as written.  ``columns`` is the global column order: first
    appearance, files taken in order of their names.  ``records`` has all
    records of the files, headers included.
    """

    files: DataFrame
    names: Mapping[str, list[str]]
    raw: Mapping[str, list[str]]
    columns: list[str]
    n_files: int
    records: DataFrame

    @property
    def width(self) -> int:
        return max((len(v) for v in self.names.values()), default=0)

    def fields(self, spark: SparkSession, raw: bool = True) -> DataFrame:
        """``(file_name, position, column_name)`` for every header field of every file."""
        source = self.raw if raw else self.names
        rows = [(line, i, name) for line, names in source.items() for i, name in enumerate(names)]
        layout = spark.createDataFrame(rows, "header string, position int, column_name string")
        if len(source) <= BROADCAST_FILE_LIMIT:
            layout = F.broadcast(layout)
        return self.files.join(layout, "header").select(FILE_NAME_COLUMN, "position", "column_name")


def read_headers(spark: SparkSession, source: Source, pattern: str | None = "*.csv", multiline: bool = True) -> Headers:
    """The header of each file: its first record that is not blank.

    The files are read once, into the records that :func:`read_csv_as_text`
    takes from the result.  The table of one row per file is written; only its
    distinct headers, with the first file that uses each, are collected.  With
    ``multiline``, a quoted name may run over several lines.
    """
    records = csv_records(spark, [source], pattern, multiline) if isinstance(source, str) else csv_records(spark, sorted(source), None, multiline)
    # Within the first block of a file, rows are numbered in its order.
    tops = records.where(F.col(BLOCK_COLUMN) == 0).groupBy(FILE_COLUMN).agg(F.min(ROW_COLUMN).alias(ROW_COLUMN))
    firsts = records.join(tops, [FILE_COLUMN, ROW_COLUMN]).select(F.col(FILE_COLUMN).alias("path"), FILE_NAME_COLUMN, F.col(RECORD_COLUMN).alias("header"), ROW_COLUMN)
    files = write_result(spark, firsts, "csv_headers")
    layouts = (
        files.groupBy("header")
        .agg(F.min(F.struct(FILE_NAME_COLUMN, "path")).alias("_first"), F.count(F.lit(1)).alias("_files"))
        .collect()
    )
    raw: dict[str, list[str]] = {}
    names: dict[str, list[str]] = {}
    columns: list[str] = []
    known: set[str] = set()
    for row in sorted(layouts, key=lambda r: r["_first"]):
        fields = split_header(row["header"])
        raw[row["header"]] = fields
        names[row["header"]] = dedupe_names(fields, columns)
        for name in names[row["header"]]:
            if name not in known:
                known.add(name)
                columns.append(name)
    n_files = sum(r["_files"] for r in layouts)
    return Headers(files, names, raw, columns, n_files, records)


def _header_table(spark: SparkSession, headers: Headers, columns: Sequence[str]) -> DataFrame:
    """One row per file: its header width and the 1-based position of each column (or null).

    Built from the distinct header layouts joined to the per-file table.
    """
    rows = []
    for line, names in headers.names.items():
        index = {n: i + 1 for i, n in enumerate(names)}
        rows.append((line, len(names), [index.get(c) for c in columns]))
    schema = T.StructType(
        [
            T.StructField("header", T.StringType()),
            T.StructField("_hwidth", T.IntegerType()),
            T.StructField("_hpos", T.ArrayType(T.IntegerType())),
        ]
    )
    layouts = spark.createDataFrame(rows, schema)
    if len(rows) <= BROADCAST_FILE_LIMIT:
        layouts = F.broadcast(layouts)
    return headers.files.join(layouts, "header").select(F.col("path").alias("_hpath"), F.col(ROW_COLUMN).alias("_hrow"), "_hwidth", "_hpos")


def _field_count(record: Column) -> Column:
    """Fields in a record: commas outside quoted fields, plus one."""
    return F.size(F.split(F.regexp_replace(record, QUOTED_FIELD, ""), ",", -1))


def read_csv_as_text(
    spark: SparkSession,
    source: Source,
    headers: Headers | None = None,
    multiline: bool = True,
    pattern: str | None = "*.csv",
) -> DataFrame:
    """Every record under its own file's header, all cells as exact text.

    Returns ``file_name``, one string column per header name (global order),
    and the order columns ``_source_file``, ``_source_block`` and
    ``_source_row``: records are in file order when sorted by the three
    (the scan position follows the file only within one block).  A field
    present but empty is ``""``; a field missing from a short row, or a
    column the file lacks, is null.  Quoted fields are unquoted (a doubled
    quote becomes one).  Lines that are empty or hold only white space are
    not records; a row of only commas is.  A row longer than its header raises an error when the rows are
    computed.

    ``source`` is a folder (files matching ``pattern``) or a list of files.
    Large files are read in pieces.  ``multiline=True`` lets quoted fields span
    lines; without it every line is a record, which saves finding out.
    """
    headers = headers or read_headers(spark, source, pattern, multiline)
    columns = headers.columns
    width = max(headers.width, 1)
    table = _header_table(spark, headers, columns)
    if headers.n_files <= BROADCAST_FILE_LIMIT:
        table = F.broadcast(table)
    joined = headers.records.join(table, (F.col(FILE_COLUMN) == F.col("_hpath")) & (F.col(ROW_COLUMN) != F.col("_hrow")))
    options = {"escape": '"', "quote": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    joined = joined.withColumn("_fields", F.from_csv(RECORD_COLUMN, ", ".join(f"_f{i} string" for i in range(width)), options))
    n_fields = _field_count(F.col(RECORD_COLUMN))
    too_long = n_fields > F.col("_hwidth")
    error = F.raise_error(
        F.concat(
            F.lit("row longer than its header in "),
            F.col(FILE_NAME_COLUMN),
            F.lit(": "),
            F.col(RECORD_COLUMN),
        )
    )
    fields = F.array(*[F.col(f"_fields._f{i}") for i in range(width)])
    out = [F.col(FILE_NAME_COLUMN)]
    for j, name in enumerate(columns):
        pos = F.element_at(F.col("_hpos"), j + 1)
        cell = F.element_at(fields, pos)
        value = F.when(pos.isNull() | (pos > n_fields), F.lit(None).cast("string")).otherwise(F.coalesce(cell, F.lit("")))
        out.append(value.alias(name))
    checked = joined.select(
        F.when(too_long, error.cast("string")).alias("_check"),
        *out,
        F.col(FILE_COLUMN),
        F.col(BLOCK_COLUMN),
        F.col(ROW_COLUMN),
    )
    # Filtering on the check forces it to be evaluated for every record.
    return checked.where(F.col("_check").isNull()).drop("_check")


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    tokens: Sequence[str] = MISSING_TOKENS,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """The given CSV files as one typed table, each read under its own header.

    Like :func:`load_csv_folder` for an explicit list of files.
    """
    text = materialize_text(spark, read_csv_as_text(spark, list(paths), multiline=multiline))
    return type_text_table(text, tokens=tokens, types=types)


def load_csv_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*.csv",
    tokens: Sequence[str] = MISSING_TOKENS,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
    keep_source: bool = False,
) -> DataFrame:
    """All matching files of a folder as one typed table, columns matched by name.

    Missing spellings become null, then each column gets one type from its
    values over all files: bigint, else double, else boolean, else string
    (no values gives double).  Pass ``types`` to skip inference, which saves
    a pass.  With ``keep_source`` the table keeps ``file_name`` and the order
    columns ``_source_file``, ``_source_block`` and ``_source_row``.
    """
    list_sources(spark, path, pattern)
    text = materialize_text(spark, read_csv_as_text(spark, path, multiline=multiline, pattern=pattern))
    return type_text_table(text, tokens=tokens, types=types, keep_source=keep_source)


def materialize_text(spark: SparkSession, text: DataFrame) -> DataFrame:
    """Write the text table once so that typing reads Parquet instead of parsing CSV again.

    Inference and casting are two passes; without this each would parse
    every file again.  A row longer than its header fails this write.
    """
    return write_result(spark, text, "csv_text")


def type_text_table(
    text: DataFrame,
    tokens: Sequence[str] = MISSING_TOKENS,
    types: Mapping[str, str] | None = None,
    keep_source: bool = False,
) -> DataFrame:
    """Normalise missing spellings and type the data columns of a text table."""
    source = [FILE_NAME_COLUMN, FILE_COLUMN, BLOCK_COLUMN, ROW_COLUMN]
    data_columns = [c for c in text.columns if c not in source]
    cleaned = normalize_missing(text, data_columns, tokens)
    chosen = dict(types) if types is not None else infer_types(cleaned.select(*[col(c) for c in data_columns]))
    typed = apply_types(cleaned, {c: chosen.get(c, "string") for c in data_columns})
    if keep_source:
        return typed
    return typed.select(*[col(c) for c in data_columns])
