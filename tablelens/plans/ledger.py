"""Jobs over the register's CSV ledger lines (``raw_sale_rows``).

The ledger keeps every cell as text, exactly as written, so it carries
missing-value spellings (``N/A``, ``-1.#QNAN`` ...) and numbers in mixed
notation.  These jobs count the spellings, replace them by null, infer one
type per column from all its values and write the typed table, which then
goes through the same exploration as the recorded sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import MISSING_TOKENS, string_columns
from tablelens.operators.missing import missing_report, normalize_missing, token_census
from tablelens.operators.types import apply_declared_types, apply_types, infer_types
from tablelens.output import new_location, write_result, write_table
from tablelens.plans.explore import Exploration, write_exploration
from tablelens.plans.house_sales import exploration_sizes_sql
from tablelens.sources.tables import read_table

TABLE = "raw_sale_rows"
# Columns that describe where a line came from rather than what it says.
PROVENANCE = ("line_id", "file_name", "line_number")

# What each cell of a ledger line should hold.
DECLARED_TYPES = {
    "id": "bigint", "ms_zoning": "string", "central_air": "string", "lot_area": "bigint", "lot_frontage": "double",
    "year_built": "bigint", "living_area": "bigint", "garage_cars": "bigint", "paved_drive": "boolean",
    "sold_on": "date", "remarks": "string", "sale_price": "bigint",
}

LEDGER_EXPLORATION = Exploration(target="sale_price", box_by="central_air", mean_by="ms_zoning")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def cell_columns(df: DataFrame) -> list[str]:
    """The text columns that hold ledger cells (provenance excluded)."""
    return string_columns(df, exclude=PROVENANCE)


def missing_report_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ranked by missing cells, missing spellings counted as missing."""
    return missing_report(ledger(spark, folder), tokens=MISSING_TOKENS)


def normalize_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with every missing spelling in its cells replaced by null."""
    raw = ledger(spark, folder)
    return normalize_missing(raw, cell_columns(raw), MISSING_TOKENS)


def missing_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """How often each missing spelling occurs in each cell column."""
    raw = ledger(spark, folder)
    return token_census(raw, cell_columns(raw), MISSING_TOKENS)


def ledger_types(raw: DataFrame) -> dict[str, str]:
    """The inferred type of every ledger column (provenance keeps its own)."""
    cells = cell_columns(raw)
    return infer_types(normalize_missing(raw, cells, MISSING_TOKENS), cells)


def infer_raw_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """``(column_name, inferred_type)`` for every ledger column, in table order."""
    raw = ledger(spark, folder)
    types = ledger_types(raw)
    rows = [(i, name, types[name]) for i, name in enumerate(raw.columns)]
    out = spark.createDataFrame(rows, "_pos int, column_name string, inferred_type string")
    return out.orderBy("_pos").select("column_name", "inferred_type")


def typed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger typed column by column (lazy; two passes: inference, then cast)."""
    raw = ledger(spark, folder)
    cells = cell_columns(raw)
    cleaned = normalize_missing(raw, cells, MISSING_TOKENS)
    types = infer_types(cleaned, cells)
    return apply_types(cleaned, {c: types[c] for c in cells})


def type_raw_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed ledger and return the written table."""
    return write_result(spark, typed_ledger(spark, folder), "typed_ledger")


def load_ledger_with_declared_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger typed by ``DECLARED_TYPES`` and return it, with the names of each line's unreadable columns.

    One stray cell so does not turn its whole column into text.  The unreadable cells are
    written with their text to the folder ``unreadable`` beside the typed table.
    """
    typed = apply_declared_types(normalize_missing_tokens(spark, folder), DECLARED_TYPES)
    place = new_location(spark, "declared_ledger")
    write_table(typed.select("line_id", F.inline("unreadable")), f"{place}/unreadable")
    named = typed.withColumn("unreadable_columns", F.col("unreadable.column_name")).drop("unreadable")
    return write_table(named, f"{place}/ledger")


def explore_raw_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Type the ledger, then run and write the whole exploration on it."""
    typed = type_raw_sale_rows(spark, folder)
    return write_exploration(spark, typed, LEDGER_EXPLORATION)


# The 19 spellings as a DuckDB list.
_TOKENS_SQL = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + "]"

LEDGER_COLUMNS = (
    "line_id", "file_name", "line_number", "id", "ms_zoning", "central_air", "lot_area", "lot_frontage",
    "year_built", "living_area", "garage_cars", "paved_drive", "sold_on", "remarks", "sale_price",
)
LEDGER_CELLS = tuple(c for c in LEDGER_COLUMNS if c not in PROVENANCE)

MISSING_REPORT_RAW_ROWS_SQL = (
    "SELECT column_name, n_missing, n_missing / total * 100 AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
        + (f" OR list_contains({_TOKENS_SQL}, {c})" if c not in ("line_id", "line_number") else "")
        + f")::BIGINT AS n_missing, count(*) AS total FROM raw_sale_rows"
        for c in LEDGER_COLUMNS
    )
    + "\n) WHERE n_missing > 0"
)

MISSING_TOKEN_CENSUS_SQL = (
    "SELECT column_name, token, count(*)::BIGINT AS n FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS token FROM raw_sale_rows" for c in LEDGER_CELLS)
    + f"\n) WHERE list_contains({_TOKENS_SQL}, token) GROUP BY column_name, token"
)

NORMALIZE_MISSING_TOKENS_SQL = (
    "SELECT line_id, file_name, line_number, "
    + ", ".join(f"CASE WHEN list_contains({_TOKENS_SQL}, {c}) THEN NULL ELSE {c} END AS {c}" for c in LEDGER_CELLS)
    + " FROM raw_sale_rows"
)

# The typed ledger in DuckDB, with the types inference gives on these columns.
_LEDGER_TYPES = {
    "id": "BIGINT", "ms_zoning": "VARCHAR", "central_air": "VARCHAR", "lot_area": "BIGINT", "lot_frontage": "DOUBLE",
    "year_built": "BIGINT", "living_area": "BIGINT", "garage_cars": "VARCHAR", "paved_drive": "BOOLEAN",
    "sold_on": "VARCHAR", "remarks": "VARCHAR", "sale_price": "BIGINT",
}

TYPE_RAW_SALE_ROWS_SQL = (
    "SELECT line_id, file_name, line_number, "
    + ", ".join(
        f"(CASE WHEN list_contains({_TOKENS_SQL}, {c}) THEN NULL ELSE {c} END)::{_LEDGER_TYPES[c]} AS {c}"
        for c in LEDGER_CELLS
    )
    + " FROM raw_sale_rows"
)


def _declared_types_sql() -> str:
    cell = lambda c: f"(CASE WHEN list_contains({_TOKENS_SQL}, {c}) THEN NULL ELSE {c} END)"
    fits = {
        "bigint": "regexp_full_match({0}, '[+-]?[0-9]+')",
        "double": "regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({0} AS DOUBLE))",
        "boolean": "{0} IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')",
        "date": "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')",
        "string": "true",
    }
    names = {"string": "VARCHAR"}
    read = {c: f"CASE WHEN {fits[t].format(cell(c))} THEN TRY_CAST({cell(c)} AS {names.get(t, t)}) END" for c, t in DECLARED_TYPES.items()}
    bad = ", ".join(f"CASE WHEN {cell(c)} IS NOT NULL AND ({r}) IS NULL THEN '{c}' END" for c, r in read.items())
    typed = ", ".join(f"{r} AS {c}" for c, r in read.items())
    return f"SELECT line_id, file_name, line_number, {typed}, list_filter([{bad}], lambda x: x IS NOT NULL) AS unreadable_columns FROM raw_sale_rows"


LOAD_LEDGER_WITH_DECLARED_TYPES_SQL = _declared_types_sql()


def _typed_missing_report_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS n_missing, count(*) AS total FROM t"
        for c in LEDGER_COLUMNS
    ]
    return (
        f"WITH t AS ({TYPE_RAW_SALE_ROWS_SQL})\nSELECT column_name, n_missing, n_missing / total * 100 AS pct_missing "
        "FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_missing > 0"
    )


def _explore_sql() -> str:
    # line_id and line_number, plus the cells typed as numbers or booleans.
    numeric = 2 + sum(1 for t in _LEDGER_TYPES.values() if t in ("BIGINT", "DOUBLE", "BOOLEAN"))
    return exploration_sizes_sql(f"({TYPE_RAW_SALE_ROWS_SQL})", _typed_missing_report_sql(), numeric)


EXPLORE_RAW_SALE_ROWS_SQL = _explore_sql()
