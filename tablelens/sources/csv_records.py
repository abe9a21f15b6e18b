"""The records of CSV files as text, each file read once and in as many pieces as Spark likes.

A quoted field may run over several lines, so where a record ends depends on all quotes before it.
Each line turns the state "inside a quoted field" into another in one of four ways, whatever came
before: it keeps it, turns it round, or leaves it inside or outside.  These ways add up, first over
the lines of a piece of a file and then over the pieces, which gives the state at every line.  Only
the lines of records that have several are then brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablelens.output import write_result

FILE_COLUMN = "_source_file"
BLOCK_COLUMN = "_source_block"
ROW_COLUMN = "_source_row"
FILE_NAME_COLUMN = "file_name"
RECORD_COLUMN = "_record"

# A quoted CSV field: quote, text without quotes or with doubled quotes, quote.  A quote
# opens a field only at its start; anywhere else it is text.
# Possessive runs keep the regex engine from recursing once per character.
_QUOTED_REST = r'[^"]*+(?:""[^"]*+)*+"'
QUOTED_FIELD = rf'(?<![^,])"{_QUOTED_REST}'
_BLANK = r"^[ \t\r\n]*\z"


def file_name_of(metadata_name: Column) -> Column:
    """The file's name as written: Spark's metadata keeps it URL-encoded (a space is ``%20``).

    A ``+`` is protected first, since URL decoding would read it as a space.
    """
    return F.url_decode(F.regexp_replace(metadata_name, r"\+", "%2B"))


def _opens(text: Column) -> Column:
    """True where a quoted field begins in ``text`` and does not end."""
    return F.regexp_replace(text, QUOTED_FIELD, "").rlike('(?<![^,])"')


def _read_lines(spark: SparkSession, paths: list[str], pattern: str | None) -> DataFrame:
    """All lines, written once so that every later step numbers them alike.

    ``_opens`` says that a quoted field is open after the line if none was before it, ``_stays``
    that one is if one was.
    """
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    line = F.regexp_replace("value", "^﻿|\r\\z", "")
    lines = reader.text(paths).select(
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        file_name_of(F.col("_metadata.file_name")).alias(FILE_NAME_COLUMN),
        F.col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        F.monotonically_increasing_id().alias(ROW_COLUMN),
        line.alias(RECORD_COLUMN),
    )
    quoted = F.contains(RECORD_COLUMN, F.lit('"'))
    # What follows a closing quote is text up to the next comma.
    rest = F.regexp_replace(RECORD_COLUMN, f"^{_QUOTED_REST}", "x")
    closes = F.col(RECORD_COLUMN).rlike(f"^{_QUOTED_REST}")
    ways = {"_opens": quoted & _opens(F.col(RECORD_COLUMN)), "_stays": ~quoted | ~closes | _opens(rest)}
    return write_result(spark, lines.withColumns(ways), "csv_lines")


def _state(fixed: Column, turned: Column, before: Column) -> Column:
    """1 inside a quoted field, 0 outside, from the last fixed state or the one before, and the turns since."""
    return (F.coalesce(fixed, before) + turned) % 2


def _pieces() -> WindowSpec:
    """The order of a file's pieces, for tables with one row for each."""
    return Window.partitionBy(FILE_COLUMN).orderBy(BLOCK_COLUMN)


def _entries(ways: DataFrame) -> DataFrame:
    """The state in which each piece of a file begins."""
    ends = ways.groupBy(FILE_COLUMN, BLOCK_COLUMN).agg(F.max_by(F.struct("_turned", "_fixed"), ROW_COLUMN).alias("_end"))
    turned = F.col("_end._turned")
    return (
        ends.withColumn("_turns", F.sum(F.when(F.col("_end._fixed").isNull(), turned).otherwise(0)).over(_pieces()) % 2)
        .withColumn("_last", F.last(F.when(F.col("_end._fixed").isNotNull(), (F.col("_end._fixed") + turned + F.col("_turns")) % 2), True).over(_pieces()))
        .withColumn("_after", _state(F.col("_last"), F.col("_turns"), F.lit(0)))
        .select(FILE_COLUMN, BLOCK_COLUMN, F.lag("_after", 1, 0).over(_pieces()).alias("_entry"))
    )


def _spans(lines: DataFrame) -> DataFrame:
    """``_source_row`` and ``_start`` (the row of the first line) for each line of a record with several."""
    spark = lines.sparkSession
    piece = Window.partitionBy(FILE_COLUMN, BLOCK_COLUMN).orderBy(ROW_COLUMN)
    opens, stays = F.col("_opens").cast("int"), F.col("_stays").cast("int")
    ways = (
        lines.select(FILE_COLUMN, BLOCK_COLUMN, ROW_COLUMN, "_opens", "_stays")
        .withColumn("_turned", F.sum(F.when(opens > stays, 1).otherwise(0)).over(piece) % 2)
        .withColumn("_fixed", F.last(F.when(opens == stays, (opens + F.col("_turned")) % 2), True).over(piece))
    )
    one_piece = lines.where(F.col(BLOCK_COLUMN) > 0).isEmpty()
    entered = ways.withColumn("_entry", F.lit(0)) if one_piece else ways.join(_entries(ways), [FILE_COLUMN, BLOCK_COLUMN])
    states = (
        entered.withColumn("_after", _state(F.col("_fixed"), F.col("_turned"), F.col("_entry")))
        .withColumn("_before", F.coalesce(F.lag("_after").over(piece), "_entry"))
        .withColumn("_start", F.last(F.when(F.col("_before") == 0, F.col(ROW_COLUMN)), True).over(piece))
        .where("_before + _after > 0")
    )
    spans = write_result(spark, states.select(FILE_COLUMN, BLOCK_COLUMN, ROW_COLUMN, "_start"), "csv_spans")
    if one_piece:
        return spans.select(ROW_COLUMN, "_start")
    # A piece may begin inside a record of an earlier one.
    starts = spans.groupBy(FILE_COLUMN, BLOCK_COLUMN).agg(F.max("_start").alias("_latest"))
    earlier = F.last("_latest", True).over(_pieces().rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select(FILE_COLUMN, BLOCK_COLUMN, earlier.alias("_earlier"))
    whole = spans.join(starts, [FILE_COLUMN, BLOCK_COLUMN]).select(ROW_COLUMN, F.coalesce("_start", "_earlier").alias("_start"))
    return write_result(spark, whole, "csv_spans")


def csv_records(spark: SparkSession, paths: list[str], pattern: str | None = None, multiline: bool = True) -> DataFrame:
    """Every record that is not blank: its file, ``file_name``, place in the file, and text.

    Records are in file order when sorted by ``_source_block`` and ``_source_row``.  Line breaks
    inside a quoted field become ``\\n``.  Without ``multiline`` every line is a record.
    """
    lines = _read_lines(spark, paths, pattern)
    columns = [FILE_COLUMN, FILE_NAME_COLUMN, BLOCK_COLUMN, ROW_COLUMN, RECORD_COLUMN]
    records = lines.select(columns)
    if multiline:
        spans = _spans(lines)
        parts = F.array_sort(F.collect_list(F.struct(BLOCK_COLUMN, ROW_COLUMN, RECORD_COLUMN)))
        joined = records.join(spans, ROW_COLUMN).groupBy(FILE_COLUMN, FILE_NAME_COLUMN, "_start").agg(parts.alias("_parts"))
        joined = joined.select(
            FILE_COLUMN,
            FILE_NAME_COLUMN,
            F.col("_parts")[0][BLOCK_COLUMN].alias(BLOCK_COLUMN),
            F.col("_start").alias(ROW_COLUMN),
            F.array_join(F.col("_parts")[RECORD_COLUMN], "\n").alias(RECORD_COLUMN),
        )
        records = records.join(spans, ROW_COLUMN, "left_anti").select(columns).union(joined)
    return records.where(~F.col(RECORD_COLUMN).rlike(_BLANK))
