"""tablelens: profiling and exploratory analysis of large tables on Spark.

Every analysis is a function from DataFrame to DataFrame built from Spark's
own expressions, so it runs on a cluster, composes with other Spark code and
can be written anywhere Spark writes.  See the README for the operators.
"""

from tablelens.functions import (
    MISSING_TOKENS,
    equals,
    greater_than,
    is_missing,
    is_present,
    numeric_columns,
    percent_of_total,
)
from tablelens.operators.distribution import box_stats, histogram, histogram_long, outlier_fences, outliers
from tablelens.operators.missing import (
    missing_count,
    missing_counts,
    missing_report,
    normalize_missing,
    token_census,
)
from tablelens.operators.stats import corr_matrix, corr_with, group_mean, sort_correlations
from tablelens.operators.table import (
    concat_by_name,
    drop_missing,
    filter_rows,
    head,
    shape,
    sort_values,
    with_position,
)
from tablelens.operators.types import apply_types, infer_types
from tablelens.plans.explore import Exploration, explore_sections, write_exploration
from tablelens.sources.csv_folder import list_sources, load_csv_folder, read_csv, read_csv_as_text, read_headers

__all__ = [
    "MISSING_TOKENS",
    "Exploration",
    "apply_types",
    "box_stats",
    "concat_by_name",
    "corr_matrix",
    "corr_with",
    "drop_missing",
    "equals",
    "explore_sections",
    "filter_rows",
    "greater_than",
    "group_mean",
    "head",
    "histogram",
    "histogram_long",
    "infer_types",
    "is_missing",
    "is_present",
    "list_sources",
    "load_csv_folder",
    "missing_count",
    "missing_counts",
    "missing_report",
    "normalize_missing",
    "numeric_columns",
    "outlier_fences",
    "outliers",
    "read_csv",
    "read_csv_as_text",
    "read_headers",
    "shape",
    "sort_correlations",
    "percent_of_total",
    "sort_values",
    "token_census",
    "with_position",
    "write_exploration",
]
