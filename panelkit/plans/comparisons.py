"""Reports that compare areas with each other: peers, growth drivers, certainty and inequality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import drivers, growth, peers, series, spread
from panelkit.plans import common


def peer_areas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every area, the areas with the most similar debt and population growth."""
    points = growth.growth_points(growth.growth_table(common.view(spark, data_dir)))
    placed = points.select("cbsa", F.col("pop_cagr_pct").alias("x"), F.col("debt_cagr_pct").alias("y"))
    return peers.nearest_areas(placed, k)


def debt_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How debt growth goes along with population growth, given an area's size and kind."""
    return drivers.debt_growth_drivers(growth.growth_with_attributes(common.view(spark, data_dir)))


def state_growth_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How certain each state's average gap between debt and population growth is."""
    return spread.growth_intervals(growth.growth_with_attributes(common.view(spark, data_dir)), seed)


def debt_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether areas' debt levels drift apart, and whether between states or within them."""
    known = common.view(spark, data_dir).where(F.col("cbsa").isNotNull())
    return spread.debt_inequality(series.quarterly_values(known, "STATE", "cbsa"))


# Reference SQL (DuckDB) for the reports above: all pairs of areas, and each part of the inequality by its definition.
_N = common.NORMALIZED_PANEL_SQL

PEER_AREAS_SQL = f"""WITH {_N}, {common.growth_sql('v')},
p AS (
  SELECT cbsa, pop_cagr * 100 AS x, debt_cagr * 100 AS y FROM growth
  WHERE debt_cagr IS NOT NULL AND pop_cagr IS NOT NULL
),
d AS (SELECT a.cbsa, b.cbsa AS peer, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance FROM p a JOIN p b ON a.cbsa <> b.cbsa)
SELECT cbsa, CAST(row_number() OVER (PARTITION BY cbsa ORDER BY round(distance, 9), peer) AS INTEGER) AS position, peer, distance
FROM d QUALIFY position <= 5"""

DEBT_INEQUALITY_SQL = f"""WITH {_N},
x AS (
  SELECT STATE, cbsa, year, qtr, avg(mid) AS value FROM v
  WHERE cbsa IS NOT NULL AND qtr BETWEEN 1 AND 4 AND isfinite(mid) AND mid > 0 GROUP BY ALL
),
r AS (
  SELECT *, value / avg(value) OVER (PARTITION BY year, qtr) AS own,
         avg(value) OVER (PARTITION BY year, qtr, STATE) / avg(value) OVER (PARTITION BY year, qtr) AS states_own
  FROM x
),
parts AS (
  SELECT year, qtr, count(*) AS areas, count(DISTINCT coalesce('=' || STATE, 'null')) AS states,
         avg(own * ln(own)) AS total, avg(states_own * ln(states_own)) AS between_states
  FROM r GROUP BY year, qtr
)
SELECT year, qtr, areas, states, CASE WHEN abs(total) < 1e-12 THEN 0 ELSE total END AS total,
       CASE WHEN abs(between_states) < 1e-12 THEN 0 ELSE between_states END AS between,
       CASE WHEN abs(total - between_states) < 1e-12 THEN 0 ELSE total - between_states END AS within
FROM parts"""
