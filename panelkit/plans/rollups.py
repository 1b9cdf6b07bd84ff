"""Geographic, yearly and approximate rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import growth, rollups
from panelkit.plans import common


def _growth_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_with_attributes(common.view(spark, data_dir), "mid")


def state_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, areas, mean midpoint and extreme bounds per state and quarter."""
    return rollups.state_quarter_rollup(common.view(spark, data_dir))


def yearly_mid_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean midpoint per area and its change from the previous year."""
    return rollups.yearly_mid_change(common.view(spark, data_dir))


def state_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth quadrant counts per state."""
    return rollups.state_bucket_counts(_growth_with_attributes(spark, data_dir))


def lsad_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth quadrant counts per area kind."""
    return rollups.lsad_bucket_counts(_growth_with_attributes(spark, data_dir))


def state_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean growth rates and diverging areas per state."""
    return rollups.state_growth_summary(_growth_with_attributes(spark, data_dir))


def state_divergence_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k areas per state where debt growth most exceeds population growth."""
    return rollups.state_divergence_leaders(_growth_with_attributes(spark, data_dir), k)


def quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, areas, states, mean midpoint and extreme bounds per quarter across the panel."""
    return rollups.quarter_rollup(common.view(spark, data_dir))


def approx_distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct areas per state."""
    return rollups.approx_distinct_areas(common.view(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the debt-minus-population growth gap."""
    return rollups.approx_gap_quantiles(growth.growth_table(common.view(spark, data_dir), "mid"))


def approx_state_median_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median midpoint per state and year."""
    return rollups.approx_state_median_mid(common.view(spark, data_dir))


# Reference SQL (DuckDB) for the exact reports above.
_N = common.NORMALIZED_PANEL_SQL
_GROWTH = f"{_N}, {common.growth_sql('v', 'mid')}"

STATE_QUARTER_ROLLUP_SQL = f"""WITH {_N}
SELECT STATE, year, qtr, count(*) AS rows, count(DISTINCT cbsa) AS areas,
       avg(mid) FILTER (WHERE isfinite(mid)) AS mid_mean, min(low) AS low_min, max(high) AS high_max
FROM v GROUP BY STATE, year, qtr"""

YEARLY_MID_CHANGE_SQL = f"""WITH {_N},
yearly AS (
  SELECT cbsa, year, avg(mid) AS mid_mean, count(DISTINCT qtr) AS quarters
  FROM v WHERE cbsa IS NOT NULL AND isfinite(mid) GROUP BY cbsa, year
)
SELECT y.cbsa, y.year, y.mid_mean, y.quarters,
       CASE WHEN p.mid_mean > 0 THEN y.mid_mean / p.mid_mean - 1 END AS change
FROM yearly y LEFT JOIN yearly p ON p.cbsa = y.cbsa AND p.year = y.year - 1"""

STATE_BUCKET_COUNTS_SQL = f"""WITH {_GROWTH}
SELECT _state AS state, bucket, count(*) AS areas FROM growth GROUP BY _state, bucket"""

LSAD_BUCKET_COUNTS_SQL = f"""WITH {_GROWTH}
SELECT _lsad AS lsad, bucket, count(*) AS areas FROM growth GROUP BY _lsad, bucket"""

STATE_GROWTH_SUMMARY_SQL = f"""WITH {_GROWTH}
SELECT _state AS state, count(*) AS areas, avg(debt_cagr) AS debt_rate_mean,
       avg(pop_cagr) AS pop_rate_mean, count(*) FILTER (WHERE gap_debt_minus_pop > 0) AS diverging
FROM growth GROUP BY _state"""

STATE_DIVERGENCE_LEADERS_SQL = f"""WITH {_GROWTH},
ranked AS (
  SELECT _state AS state, cbsa, gap_debt_minus_pop,
         row_number() OVER (PARTITION BY _state ORDER BY gap_debt_minus_pop DESC, cbsa) AS position
  FROM growth WHERE gap_debt_minus_pop IS NOT NULL
)
SELECT state, CAST(position AS INTEGER) AS position, cbsa, gap_debt_minus_pop
FROM ranked WHERE position <= 5"""

QUARTER_ROLLUP_SQL = f"""WITH {_N}
SELECT year, qtr, count(*) AS rows, count(DISTINCT cbsa) AS areas, count(DISTINCT STATE) AS states,
       avg(mid) FILTER (WHERE isfinite(mid)) AS mid_mean, min(low) AS low_min, max(high) AS high_max
FROM v GROUP BY year, qtr"""
