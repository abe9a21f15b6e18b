"""Column expressions: missing-value rules, safe comparisons, numeric selection."""

from tablelens.functions.columns import (
    MISSING_TOKENS,
    col,
    equals,
    greater_than,
    is_missing,
    is_numeric_type,
    is_present,
    nan_to_null,
    numeric_columns,
    numeric_value,
    percent_of_total,
    string_columns,
)

__all__ = [
    "MISSING_TOKENS",
    "col",
    "equals",
    "greater_than",
    "is_missing",
    "is_numeric_type",
    "is_present",
    "nan_to_null",
    "numeric_columns",
    "numeric_value",
    "percent_of_total",
    "string_columns",
]
