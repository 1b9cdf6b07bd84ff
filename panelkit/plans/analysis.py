"""Analyses beyond the dashboard's fixed views: code/name clusters, forecasts, profiles, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import anomalies, clusters, components, forecast, growth
from panelkit.plans import common


def name_key_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and names linked through shared rows, grouped into components."""
    return components.name_key_components(common.view(spark, data_dir))


def debt_forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's next-quarter midpoint from a least-squares trend over its own quarters."""
    return forecast.forecast_next_quarter(common.view(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's last quarter forecast from its earlier quarters, against the naive last value."""
    return forecast.forecast_backtest(common.view(spark, data_dir))


def growth_profile_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Areas clustered by debt growth, population growth and their gap."""
    return clusters.growth_profile_clusters(growth.growth_table(common.view(spark, data_dir)), k)


def range_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-view rows with flags for swapped, non-positive, infinite, extreme or jumping ranges."""
    return anomalies.range_anomaly_flags(common.view(spark, data_dir))


# Reference SQL (DuckDB) for the exact analysis: reachability between codes
# through shared names, by a recursive query (UNION de-duplicates, so it ends).
NAME_KEY_COMPONENTS_SQL = f"""WITH RECURSIVE {common.NORMALIZED_PANEL_SQL},
edges AS (SELECT DISTINCT cbsa, {common.NAME_SQL} AS name FROM v WHERE cbsa IS NOT NULL),
links AS (SELECT DISTINCT a.cbsa AS src, b.cbsa AS dst FROM edges a JOIN edges b ON a.name = b.name),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
labels AS (SELECT src AS cbsa, min(dst) AS component FROM reach GROUP BY src),
sizes AS (
  SELECT l.component, count(DISTINCT e.cbsa) AS keys, count(DISTINCT e.name) AS names
  FROM labels l JOIN edges e ON e.cbsa = l.cbsa GROUP BY l.component
)
SELECT l.cbsa, l.component, s.keys, s.names FROM labels l JOIN sizes s ON s.component = l.component"""

FORECAST_BACKTEST_SQL = f"""WITH {common.NORMALIZED_PANEL_SQL},
series AS (
  SELECT cbsa, STATE, year, qtr, avg(mid) AS y, CAST(year * 4 + qtr - 8001 AS DOUBLE) AS x
  FROM v WHERE cbsa IS NOT NULL AND isfinite(mid) AND qtr BETWEEN 1 AND 4
  GROUP BY cbsa, STATE, year, qtr
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cbsa, STATE ORDER BY x DESC) AS r FROM series),
held AS (SELECT * FROM ranked WHERE r = 1),
fit AS (
  SELECT cbsa, STATE, count(*) AS n, avg(x) AS mx, avg(y) AS my, arg_max(y, x) AS naive,
         CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS slope
  FROM ranked WHERE r > 1 GROUP BY cbsa, STATE
)
SELECT h.cbsa, h.STATE, CAST(h.year AS VARCHAR) || '-Q' || CAST(h.qtr AS VARCHAR) AS held_out_period,
       f.n AS history_quarters, h.y AS actual_mid, f.my + f.slope * (h.x - f.mx) AS forecast_mid,
       f.naive AS naive_mid, abs(f.my + f.slope * (h.x - f.mx) - h.y) AS abs_error,
       abs(f.naive - h.y) AS naive_abs_error
FROM held h JOIN fit f ON h.cbsa = f.cbsa AND h.STATE IS NOT DISTINCT FROM f.STATE"""
