"""Reports on the shape of quarterly series: state indices, seasons and turning points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import common_path, forecast, series
from panelkit.plans import common
from panelkit.sources import fresh_dir, write_table


def state_debt_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly debt index per state that areas joining or leaving the panel do not move."""
    return series.state_debt_index(common.view(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's quarterly midpoints with their trend, seasonal factor and adjusted value."""
    return series.seasonal_adjustment(common.view(spark, data_dir))


def growth_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter in which each area's debt growth changed most, with the rates before and after."""
    return series.growth_turning_points(common.view(spark, data_dir))


def state_forecast(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every state's debt midpoint for the next quarter, as the sum of its areas' forecasts.

    The area forecasts are written under `out/areas`.
    """
    known = common.view(spark, data_dir).where("cbsa is not null and STATE is not null")
    areas = forecast.area_forecasts(series.quarterly_values(known, "STATE", "cbsa"))
    path = write_table(areas, f"{out or fresh_dir(spark, 'state_forecast')}/areas")
    return forecast.state_forecast(spark.read.schema(areas.schema).parquet(path))


def common_debt_path(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How strongly each area follows the debt path that all areas share; the path is written under `out/path`."""
    known = common.view(spark, data_dir).where("cbsa is not null")
    areas, path = common_path.common_path(series.quarterly_values(known, "cbsa"))
    quarter = path.selectExpr("(q - 1) div 4 as year", "(q - 1) % 4 + 1 as qtr", "path")
    write_table(quarter, f"{out or fresh_dir(spark, 'common_debt_path')}/path")
    return areas


# Reference SQL (DuckDB) for the reports above, with joins on calendar quarters instead of windows.
_N = common.NORMALIZED_PANEL_SQL
_USABLE = "qtr BETWEEN 1 AND 4 AND isfinite(mid) AND mid > 0"

STATE_DEBT_INDEX_SQL = f"""WITH RECURSIVE {_N},
areas AS (
  SELECT STATE, cbsa, year, qtr, year * 4 + qtr AS q, avg(mid) AS x
  FROM v WHERE cbsa IS NOT NULL AND STATE IS NOT NULL AND {_USABLE} GROUP BY ALL
),
quarters AS (
  SELECT a.STATE, a.year, a.qtr, a.q, count(*) AS areas, count(b.x) AS linked, exp(avg(ln(a.x / b.x))) AS link
  FROM areas a LEFT JOIN areas b ON a.STATE = b.STATE AND a.cbsa = b.cbsa AND b.q = a.q - 1
  GROUP BY a.STATE, a.year, a.qtr, a.q
),
chain AS (
  SELECT *, CAST(100 AS DOUBLE) AS debt_index FROM quarters WHERE link IS NULL
  UNION ALL
  SELECT n.*, c.debt_index * n.link FROM chain c JOIN quarters n ON n.STATE = c.STATE AND n.q = c.q + 1
  WHERE n.link IS NOT NULL
)
SELECT STATE, year, qtr, areas, linked, link, debt_index FROM chain"""

_VALUES = f"""{_N},
x AS (
  SELECT {common.LABEL_SQL} AS cbsa_label, year, qtr, year * 4 + qtr AS q, avg(mid) AS value
  FROM v WHERE {_USABLE} GROUP BY ALL
)"""

SEASONAL_ADJUSTMENT_SQL = f"""WITH {_VALUES},
trends AS (
  SELECT x.*, (a.value / 2 + b.value + x.value + c.value + d.value / 2) / 4 AS trend
  FROM x LEFT JOIN x a ON a.cbsa_label = x.cbsa_label AND a.q = x.q - 2
         LEFT JOIN x b ON b.cbsa_label = x.cbsa_label AND b.q = x.q - 1
         LEFT JOIN x c ON c.cbsa_label = x.cbsa_label AND c.q = x.q + 1
         LEFT JOIN x d ON d.cbsa_label = x.cbsa_label AND d.q = x.q + 2
),
raw AS (SELECT cbsa_label, qtr, avg(value / trend) AS raw FROM trends WHERE trend IS NOT NULL GROUP BY ALL),
whole AS (SELECT cbsa_label, avg(raw) AS mean FROM raw GROUP BY ALL HAVING count(*) = 4)
SELECT t.cbsa_label, year, t.qtr, value, trend, raw / mean AS factor, value / (raw / mean) AS adjusted
FROM trends t LEFT JOIN whole w ON w.cbsa_label = t.cbsa_label
              LEFT JOIN raw r ON r.cbsa_label = w.cbsa_label AND r.qtr = t.qtr"""

GROWTH_TURNING_POINTS_SQL = f"""WITH {_VALUES},
splits AS (
  SELECT s.cbsa_label, s.year, s.qtr, s.q, count(*) AS quarters,
         count(*) FILTER (WHERE p.q < s.q) AS n1, count(*) FILTER (WHERE p.q >= s.q) AS n2,
         regr_slope(ln(p.value), p.q - s.q) FILTER (WHERE p.q < s.q) AS b1,
         regr_slope(ln(p.value), p.q - s.q) FILTER (WHERE p.q >= s.q) AS b2,
         regr_syy(ln(p.value), p.q - s.q) FILTER (WHERE p.q < s.q) AS y1,
         regr_syy(ln(p.value), p.q - s.q) FILTER (WHERE p.q >= s.q) AS y2,
         regr_sxy(ln(p.value), p.q - s.q) FILTER (WHERE p.q < s.q) AS c1,
         regr_sxy(ln(p.value), p.q - s.q) FILTER (WHERE p.q >= s.q) AS c2
  FROM x s JOIN x p ON p.cbsa_label = s.cbsa_label GROUP BY s.cbsa_label, s.year, s.qtr, s.q
),
errors AS (SELECT *, y1 - b1 * c1 + y2 - b2 * c2 AS error FROM splits WHERE n1 >= 4 AND n2 >= 4),
near AS (SELECT *, min(error) OVER (PARTITION BY cbsa_label) AS least FROM errors)
SELECT cbsa_label, CAST(year AS VARCHAR) || '-Q' || CAST(qtr AS VARCHAR) AS turn_period,
       exp(4 * b1) - 1 AS growth_before, exp(4 * b2) - 1 AS growth_after, quarters
FROM near WHERE error <= least + 1e-9
QUALIFY row_number() OVER (PARTITION BY cbsa_label ORDER BY q) = 1"""
