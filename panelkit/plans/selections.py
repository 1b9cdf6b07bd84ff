"""Every report page on one selection of years, quarters, state, areas and measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import filters, growth, reports, trends
from panelkit.operators.filters import Selection
from panelkit.operators.ordering import with_position
from panelkit.plans import common
from panelkit.plans.growth import export_growth
from panelkit.plans.trends import export_series
from panelkit.sources import fresh_dir, write_csv, write_table

# The selection used unless another is given: second and fourth quarters of 2018 to 2023 in one state.
DEFAULT_SELECTION = Selection(years=(2018, 2023), quarters=(2, 4), state=common.DEFAULT_STATE)


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(rows.schema).parquet(write_table(rows, path))


def selection_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    metric: str = "mid",
    buckets: Sequence[str] | None = None,
    rank: str = "gap_debt_minus_pop",
    out: str | None = None,
) -> DataFrame:
    """Write every page's output for one selection and return its ranked growth table.

    The panel is scanned once; all pages read the stored selection.  `buckets`
    limits only the returned rows, not the exports.
    """
    out = out or fresh_dir(spark, "selection_report")
    rows = _stored(spark, selection.of(common.view(spark, data_dir)), f"{out}/rows")
    write_csv(reports.overview(rows).select("rows", "areas"), f"{out}/counts")
    export_series(trends.trend_series(rows, metric).select(*trends.TREND_COLUMNS), f"{out}/trends")
    write_csv(reports.explorer_rows(rows), f"{out}/explorer", order_by=["row_id"], drop=["row_id"])
    table = _stored(spark, growth.growth_table(rows, metric), f"{out}/growth")
    export_growth(table, f"{out}/growth_csv")
    write_csv(growth.bucket_counts(table), f"{out}/bucket_counts", order_by=["position"])
    return with_position(filters.filter_buckets(table, buckets), growth.rank_order(rank), dtype="int")


def selection_trend_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    metrics: Sequence[str] = ("low", "high"),
    out: str | None = None,
) -> DataFrame:
    """Indexed trends of both bounds beside population for one selection, exported without population."""
    out = out or fresh_dir(spark, "selection_trends")
    rows = _stored(spark, selection.of(common.view(spark, data_dir)), f"{out}/rows")
    series = _stored(spark, trends.metric_trends(rows, metrics), f"{out}/series")
    order = ["cbsa_label", "time_order", "row_id", "metric"]
    write_csv(series, f"{out}/trends", order_by=order, drop=["population", "population_index"])
    return series


# Reference SQL (DuckDB) for the reports above, on the default selection.
_SELECTED = f"""{common.NORMALIZED_PANEL_SQL},
selected AS (SELECT * FROM v WHERE year BETWEEN 2018 AND 2023 AND qtr IN (2, 4) AND STATE = 'BA')"""

SELECTION_REPORT_SQL = f"""WITH {_SELECTED}, {common.growth_sql('selected')}
SELECT CAST(row_number() OVER (ORDER BY gap_debt_minus_pop DESC NULLS LAST, cbsa) AS INTEGER) AS position,
       {common.GROWTH_SELECT_SQL}
FROM growth"""

SELECTION_TREND_REPORT_SQL = f"""WITH {_SELECTED},
long AS (
  SELECT 'low' AS metric, low AS value, * FROM selected WHERE low IS NOT NULL
  UNION ALL SELECT 'high', high, * FROM selected WHERE high IS NOT NULL
),
series AS (
  SELECT metric, value, row_id, {common.LABEL_SQL} AS cbsa_label, year * 10 + qtr AS time_order,
         CASE year WHEN 2020 THEN POPESTIMATE2020 WHEN 2021 THEN POPESTIMATE2021
                   WHEN 2022 THEN POPESTIMATE2022 END AS population
  FROM long
),
based AS (
  SELECT *, first_value(value) OVER w AS _base, first_value(population IGNORE NULLS) OVER w AS _pop_base
  FROM series
  WINDOW w AS (PARTITION BY metric, cbsa_label ORDER BY time_order, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT metric, row_id, cbsa_label, time_order,
       CASE WHEN _base <> 0 THEN value / _base * 100 ELSE value END AS value, population,
       CASE WHEN _pop_base <> 0 THEN population / _pop_base * 100 ELSE population END AS population_index
FROM based"""
