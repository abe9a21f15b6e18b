"""The whole exploration of a table, section by section.

The sections follow the usual first look at a sales table: the data as
loaded, its missing-value report, the rows without and with a target value,
then, on the rows with a target only, a histogram of the target, each
numeric column's correlation with it, box-plot numbers and outliers per
group, a drill-down filter, and group means.  The missing report and the
unpriced count see every row; everything after the cleaning step sees only
rows whose target is present.

``write_exploration`` writes every section as its own Parquet table.  The
cleaned rows are written first and every later section reads them back, so
the sections after cleaning share one materialised input instead of
re-running the scan and filter each time, and lineage is cut at that point.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from tablelens.functions.columns import equals, greater_than, numeric_columns
from tablelens.operators.distribution import box_stats, histogram, outliers
from tablelens.operators.missing import missing_report
from tablelens.operators.stats import corr_with, group_mean, sort_correlations
from tablelens.operators.table import drop_missing, filter_rows, keep_missing
from tablelens.output import new_location, write_table

SECTIONS = (
    "loaded",
    "missing_report",
    "unpriced",
    "priced",
    "histogram",
    "correlation",
    "box_stats",
    "outliers",
    "filtered",
    "group_means",
)


@dataclass(frozen=True)
class Exploration:
    """What to explore: the target column, the grouping keys and the drill-down filter."""

    target: str
    box_by: str
    mean_by: str
    threshold: float = 600_000
    flag_value: str = "Y"
    bins: int = 60
    whis: float = 1.5
    masks: Callable[[DataFrame], list[Column]] | None = field(default=None, compare=False)

    def filter_masks(self, df: DataFrame) -> list[Column]:
        if self.masks is not None:
            return self.masks(df)
        return [greater_than(df, self.target, self.threshold), equals(df, self.box_by, self.flag_value)]


def _builders(df: DataFrame, plan: Exploration, priced: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """How to build each section; nothing runs until a builder is called.

    The exact quartiles write their chunk table when built, so sections are
    built only when they are wanted.
    """
    cleaned = priced if priced is not None else drop_missing(df, plan.target)
    numeric = numeric_columns(cleaned)
    return {
        "loaded": lambda: df,
        "missing_report": lambda: missing_report(df),
        "unpriced": lambda: keep_missing(df, plan.target),
        "priced": lambda: cleaned,
        "histogram": lambda: histogram(cleaned, plan.target, plan.bins),
        "correlation": lambda: sort_correlations(corr_with(cleaned, plan.target, numeric)),
        "box_stats": lambda: box_stats(cleaned, plan.target, plan.box_by, plan.whis),
        "outliers": lambda: outliers(cleaned, plan.target, plan.box_by, plan.whis),
        "filtered": lambda: filter_rows(cleaned, *plan.filter_masks(cleaned)),
        "group_means": lambda: group_mean(cleaned, plan.mean_by, numeric),
    }


def explore_sections(df: DataFrame, plan: Exploration, priced: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every section as a DataFrame, keyed by section name, in order.

    ``priced`` may be a materialised copy of the rows with a target; without
    it the cleaning filter is part of each later plan.
    """
    return {name: build() for name, build in _builders(df, plan, priced).items()}


def write_exploration(spark: SparkSession, df: DataFrame, plan: Exploration, folder: str | None = None,
                      parallel: int = 4, written_already: bool = False) -> DataFrame:
    """Write every section under ``folder`` and return ``(result_name, n_rows)``.

    ``folder`` defaults to a new folder under the shared folder.  A ``df`` that
    is ``written_already`` is itself the section ``loaded`` and not copied.  Each
    section's row count is read from its written table.  The outliers take
    their fences from the written box-plot quartiles, so the exact quantile
    job runs once.  Independent sections are written as concurrent Spark
    jobs (up to ``parallel`` at a time), in three waves: the sections read
    from the input, those read from the written priced rows, and the
    outliers, which need the written box-plot numbers.
    """
    folder = folder or new_location(spark, "exploration")
    written: dict[str, DataFrame] = {}

    def run(jobs: dict[str, Callable[[], DataFrame]]) -> None:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(lambda b=build, n=name: write_table(b(), f"{folder}/{n}"))
                       for name, build in jobs.items()}
            for name, future in futures.items():
                written[name] = future.result()

    if written_already:
        written["loaded"] = df
    run(({} if written_already else {"loaded": lambda: df}) | {
        "missing_report": lambda: missing_report(df),
        "unpriced": lambda: keep_missing(df, plan.target),
        "priced": lambda: drop_missing(df, plan.target),
    })
    builders = _builders(written["loaded"], plan, priced=written["priced"])
    run({name: builders[name] for name in ("histogram", "correlation", "box_stats", "filtered", "group_means")})
    run({"outliers": lambda: outliers(written["priced"], plan.target, plan.box_by, plan.whis,
                                       stats=written["box_stats"])})
    rows = [(name, written[name].count()) for name in SECTIONS]
    return spark.createDataFrame(rows, "result_name string, n_rows bigint")
