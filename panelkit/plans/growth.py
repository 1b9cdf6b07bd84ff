"""Growth and divergence reports: where debt outgrows population."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions import DEBT_UP_ONLY
from panelkit.operators import filters, growth, rollups
from panelkit.plans import common
from panelkit.sources import fresh_dir, write_csv, write_table


def _growth(spark: SparkSession, data_dir: str, metric: str = "mid") -> DataFrame:
    return growth.growth_table(common.view(spark, data_dir), metric)


def growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area: debt growth over its observed window, population growth 2020-2022."""
    return _growth(spark, data_dir, "mid")


def growth_table_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth table on the lower bound of the debt range."""
    return _growth(spark, data_dir, "low")


def growth_table_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth table on the upper bound of the debt range."""
    return _growth(spark, data_dir, "high")


def export_growth(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write the unrounded growth table as headed CSV ordered by area code."""
    return write_csv(df.select(*growth.GROWTH_COLUMNS), path, order_by=["cbsa"], single_file=single_file)


def growth_table_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the whole unrounded growth table for download; returns the exported table."""
    table = _growth(spark, data_dir)
    export_growth(table, out or fresh_dir(spark, "growth_table_export"))
    return table


@dataclass
class DivergenceReport:
    """The outputs of the growth and divergence page and where they were written."""

    growth: DataFrame
    ranked: DataFrame
    bucket_counts: DataFrame
    out: str


def divergence_report(
    spark: SparkSession,
    view: DataFrame,
    out: str,
    metric: str = "mid",
    buckets: Sequence[str] | None = None,
    by: str = "gap",
) -> DivergenceReport:
    """Growth table, quadrant counts, the ranked percent table and the CSV export.

    The growth table feeds every output, so it is computed once and stored as
    Parquet under `out/growth`; the CSV export (`out/growth_csv`) and the
    quadrant counts (`out/bucket_counts`) are written from the stored table,
    which also cuts the lineage back to the panel scan.
    """
    computed = growth.growth_table(view, metric)
    table_path = write_table(computed, f"{out}/growth")
    table = spark.read.schema(computed.schema).parquet(table_path)
    export_growth(table, f"{out}/growth_csv")
    counts = growth.bucket_counts(table)
    write_csv(counts, f"{out}/bucket_counts", order_by=["position"])
    ranked = growth.percent_table(filters.filter_buckets(table, buckets), by)
    return DivergenceReport(table, ranked, counts, out)


def growth_divergence_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: areas ranked by how far debt growth exceeds population growth, in percent.

    Also writes the unrounded growth table as CSV and derives the quadrant
    counts; returns the ranked table.
    """
    target = out or fresh_dir(spark, "growth_report")
    report = divergence_report(spark, common.view(spark, data_dir), target)
    return report.ranked


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas per growth quadrant, largest first."""
    return growth.bucket_counts(_growth(spark, data_dir))


def bucket_filtered_growth(
    spark: SparkSession, data_dir: str, buckets: Sequence[str] | None = (DEBT_UP_ONLY,)
) -> DataFrame:
    """The ranked percent table restricted to chosen quadrants."""
    kept = filters.filter_buckets(_growth(spark, data_dir), None if buckets is None else list(buckets))
    return growth.percent_table(kept, "gap")


def rank_by_debt_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area ranked by debt growth."""
    return growth.rank_growth(_growth(spark, data_dir), "debt")


def rank_by_pop_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area ranked by population growth."""
    return growth.rank_growth(_growth(spark, data_dir), "pop")


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observation of every area's midpoint series."""
    return growth.series_endpoints(common.view(spark, data_dir), "mid")


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population growth 2020-2022 read from each area's first observed row."""
    return growth.population_growth(_growth(spark, data_dir))


def growth_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of areas with both growth rates, in percent."""
    return growth.growth_points(_growth(spark, data_dir))


def focus_entity(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Scatter points of one area name (default: the most common name), one highlighted."""
    return growth.focus_entity(growth.growth_points(_growth(spark, data_dir)), name)


def growth_in_window(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2020, 2022)
) -> DataFrame:
    """Debt growth measured inside a year window only."""
    rows = filters.filter_period(common.view(spark, data_dir), years=years)
    return growth.growth_table(rows, "mid")


def growth_quarter_subset(
    spark: SparkSession, data_dir: str, quarters: Sequence[int] = (4,)
) -> DataFrame:
    """Debt growth from chosen quarters only (default: year end to year end)."""
    rows = filters.filter_period(common.view(spark, data_dir), quarters=quarters)
    return growth.growth_table(rows, "mid")


def growth_for_state(spark: SparkSession, data_dir: str, state: str = common.DEFAULT_STATE) -> DataFrame:
    """The growth table of one state's rows."""
    rows = filters.filter_state(common.view(spark, data_dir), state)
    return growth.growth_table(rows, "mid")


def growth_between_periods(
    spark: SparkSession,
    data_dir: str,
    start: tuple[int, int] = (2020, 1),
    end: tuple[int, int] = (2022, 4),
) -> DataFrame:
    """Debt growth of every area between the same two quarters."""
    return growth.growth_between(common.view(spark, data_dir), start, end, "mid")


def quadrant_moves(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each area's growth quadrant in 2020-2021 and 2021-2022; also writes how many areas moved between which."""
    moves = growth.quadrant_moves(common.view(spark, data_dir))
    out = out or fresh_dir(spark, "quadrant_moves")
    stored = spark.read.schema(moves.schema).parquet(write_table(moves, f"{out}/areas"))
    write_csv(stored.groupBy("bucket_before", "bucket_after").count(), f"{out}/counts", ["bucket_before", "bucket_after"])
    return stored


def range_growth_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the low and high bounds side by side and their spread."""
    return rollups.range_growth_spread(common.view(spark, data_dir))


# Reference SQL (DuckDB) for the reports above; see `common.growth_sql`.
_N = common.NORMALIZED_PANEL_SQL
_G = common.GROWTH_SELECT_SQL


def _pct(column: str) -> str:
    return f"round_even({column} * 100 * 100, 0) / 100"


GROWTH_TABLE_SQL = f"WITH {_N}, {common.growth_sql('v', 'mid')} SELECT {_G} FROM growth"

GROWTH_TABLE_LOW_SQL = f"WITH {_N}, {common.growth_sql('v', 'low')} SELECT {_G} FROM growth"

GROWTH_TABLE_HIGH_SQL = f"WITH {_N}, {common.growth_sql('v', 'high')} SELECT {_G} FROM growth"

_PERCENT_TABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gap_debt_minus_pop DESC NULLS LAST, cbsa) AS INTEGER) AS position,
       CBSA_NAME, cbsa, bucket,
       {_pct('debt_cagr')} AS debt_cagr_pct,
       {_pct('pop_cagr')} AS pop_cagr_pct,
       {_pct('gap_debt_minus_pop')} AS debt_minus_pop_pp,
       debt_years, pop_2020, pop_2022
FROM growth"""

GROWTH_DIVERGENCE_REPORT_SQL = f"WITH {_N}, {common.growth_sql('v', 'mid')} {_PERCENT_TABLE_SQL}"

BUCKET_FILTERED_GROWTH_SQL = (
    f"WITH {_N}, {common.growth_sql('v', 'mid')} {_PERCENT_TABLE_SQL} "
    "WHERE bucket IN ('Debt ↑ | Pop ↓/flat')"
)

BUCKET_COUNTS_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')},
counts AS (SELECT bucket, count(*) AS count FROM growth GROUP BY bucket)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bucket) AS INTEGER) AS position, bucket, count
FROM counts"""

RANK_BY_DEBT_CAGR_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')}
SELECT row_number() OVER (ORDER BY debt_cagr DESC NULLS LAST, cbsa) AS position, cbsa, bucket, debt_cagr
FROM growth"""

RANK_BY_POP_CAGR_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')}
SELECT row_number() OVER (ORDER BY pop_cagr DESC NULLS LAST, cbsa) AS position, cbsa, bucket, pop_cagr
FROM growth"""

SERIES_ENDPOINTS_SQL = f"""WITH {_N},
rows AS (SELECT *, year * 10 + qtr AS _t FROM v WHERE cbsa IS NOT NULL AND mid IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY _t, row_id) AS _rs,
            row_number() OVER (PARTITION BY cbsa ORDER BY _t DESC, row_id DESC) AS _re,
            count(*) OVER (PARTITION BY cbsa) AS observations
  FROM rows
)
SELECT s.cbsa, s.row_id AS start_row_id, e.row_id AS end_row_id,
       s.period AS start_period, e.period AS end_period,
       s.mid AS debt_start, e.mid AS debt_end,
       (e.year + (e.qtr - 1) / 4.0) - (s.year + (s.qtr - 1) / 4.0) AS debt_years,
       s.observations
FROM ranked s JOIN ranked e ON s.cbsa = e.cbsa AND s._rs = 1 AND e._re = 1"""

POPULATION_GROWTH_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')}
SELECT cbsa, pop_2020, pop_2022, pop_cagr FROM growth"""

GROWTH_POINTS_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')}
SELECT cbsa, CBSA_NAME, bucket, debt_cagr * 100 AS debt_cagr_pct, pop_cagr * 100 AS pop_cagr_pct,
       gap_debt_minus_pop * 100 AS gap_pp
FROM growth WHERE debt_cagr IS NOT NULL AND pop_cagr IS NOT NULL"""

FOCUS_ENTITY_SQL = f"""WITH {_N}, {common.growth_sql('v', 'mid')},
points AS (
  SELECT cbsa, CBSA_NAME, bucket, debt_cagr * 100 AS debt_cagr_pct, pop_cagr * 100 AS pop_cagr_pct,
         gap_debt_minus_pop * 100 AS gap_pp
  FROM growth WHERE debt_cagr IS NOT NULL AND pop_cagr IS NOT NULL
),
chosen AS (
  SELECT CBSA_NAME FROM points GROUP BY CBSA_NAME ORDER BY count(*) DESC, CBSA_NAME LIMIT 1
)
SELECT p.*, p.cbsa = min(p.cbsa) OVER () AS highlighted
FROM points p JOIN chosen c ON p.CBSA_NAME = c.CBSA_NAME"""

GROWTH_IN_WINDOW_SQL = f"""WITH {_N}, w AS (SELECT * FROM v WHERE year BETWEEN 2020 AND 2022),
{common.growth_sql('w', 'mid')} SELECT {_G} FROM growth"""

GROWTH_QUARTER_SUBSET_SQL = f"""WITH {_N}, w AS (SELECT * FROM v WHERE qtr = 4),
{common.growth_sql('w', 'mid')} SELECT {_G} FROM growth"""

GROWTH_FOR_STATE_SQL = f"""WITH {_N}, w AS (SELECT * FROM v WHERE STATE = 'BA'),
{common.growth_sql('w', 'mid')} SELECT {_G} FROM growth"""

RANGE_GROWTH_SPREAD_SQL = f"""WITH {_N}, {common.growth_sql('v', 'low', 'gl')}, {common.growth_sql('v', 'high', 'gh')}
SELECT coalesce(gl.cbsa, gh.cbsa) AS cbsa, gl.debt_cagr AS low_cagr, gh.debt_cagr AS high_cagr,
       gh.debt_cagr - gl.debt_cagr AS spread
FROM gl FULL OUTER JOIN gh ON gl.cbsa = gh.cbsa"""

GROWTH_BETWEEN_PERIODS_SQL = f"""WITH {_N},
points AS (
  SELECT cbsa, year, qtr, row_id, mid FROM v
  WHERE cbsa IS NOT NULL AND mid IS NOT NULL AND ((year = 2020 AND qtr = 1) OR (year = 2022 AND qtr = 4))
),
s AS (SELECT cbsa, arg_min(mid, row_id) AS debt_start FROM points WHERE year = 2020 GROUP BY cbsa),
e AS (SELECT cbsa, arg_max(mid, row_id) AS debt_end FROM points WHERE year = 2022 GROUP BY cbsa)
SELECT s.cbsa, '2020-Q1' AS start_period, '2022-Q4' AS end_period, debt_start, debt_end,
       2.75 AS debt_years, {common.cagr_sql('debt_start', 'debt_end', '2.75')} AS debt_cagr
FROM s JOIN e ON s.cbsa = e.cbsa"""


QUADRANT_MOVES_SQL = f"""WITH {_N},
early AS (
  SELECT * REPLACE (POPESTIMATE2021 AS POPESTIMATE2022) FROM v WHERE year IN (2020, 2021)
),
late AS (
  SELECT * REPLACE (POPESTIMATE2021 AS POPESTIMATE2020) FROM v WHERE year IN (2021, 2022)
),
{common.growth_sql('early', name='g1')}, {common.growth_sql('late', name='g2')}
SELECT g1.cbsa, g1.bucket AS bucket_before, g2.bucket AS bucket_after, g1.bucket <> g2.bucket AS moved
FROM g1 JOIN g2 ON g1.cbsa = g2.cbsa"""
