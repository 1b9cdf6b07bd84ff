"""Locating the input tables of a data folder and building the shared starting points.

A data folder holds `debt_panel`, `debt_updates` and `population_estimates`
as Parquet.  Every plan re-derives what it needs from those tables lazily,
so Spark prunes columns and pushes filters down to each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.filters import default_view
from panelkit.sources import read_population_estimates, read_updates
from panelkit.sources.panel import stored_delivery, stored_panel

PANEL_TABLE = "debt_panel"
UPDATES_TABLE = "debt_updates"
ESTIMATES_TABLE = "population_estimates"

# The state code used by the single-state reports unless another is given.
DEFAULT_STATE = "BA"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def panel_with_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised panel plus the delivered code, year and quarter text."""
    return stored_delivery(spark, table_path(data_dir, PANEL_TABLE))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised panel (every delivered row, typed), stored once per delivery."""
    return stored_panel(spark, table_path(data_dir, PANEL_TABLE))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default view of the normalised panel."""
    return default_view(panel(spark, data_dir))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_updates(spark, table_path(data_dir, UPDATES_TABLE))


def estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_population_estimates(spark, table_path(data_dir, ESTIMATES_TABLE))


# Reference SQL (DuckDB dialect) used by the tests to check the plans.  The
# tables are registered as views under their own names.

# A whole field holding one plain number (same rule as the Spark parser).
_NUMBER_FIELD_SQL = (
    r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf(?:inity)?)))\s*$"
)


def _number_sql(column: str) -> str:
    return f"TRY_CAST(regexp_extract(CAST({column} AS VARCHAR), '{_NUMBER_FIELD_SQL}', 1) AS DOUBLE)"


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


# CTEs `n` (the normalised panel) and `v` (its default view).
NORMALIZED_PANEL_SQL = f"""
n_parsed AS (
  SELECT CAST(row_id AS BIGINT) AS row_id,
         {_number_sql('year')} AS _year,
         {_number_sql('qtr')} AS _qtr,
         {_number_sql('cbsa')} AS _key,
         {_number_sql('low')} AS low,
         {_number_sql('high')} AS high,
         NAME, LSAD,
         {_number_sql('POPESTIMATE2020')} AS POPESTIMATE2020,
         {_number_sql('POPESTIMATE2021')} AS POPESTIMATE2021,
         {_number_sql('POPESTIMATE2022')} AS POPESTIMATE2022,
         CASE WHEN strpos(NAME, ',') > 0 THEN substr(NAME, 1, strpos(NAME, ',') - 1) ELSE NAME END
           AS _county,
         CASE WHEN strpos(NAME, ',') > 0 THEN substr(NAME, strpos(NAME, ',') + 1) END AS _state
  FROM debt_panel
),
n_typed AS (
  SELECT row_id,
         CASE WHEN _year % 1 = 0 AND abs(_year) < 1e18 THEN CAST(_year AS BIGINT) END AS year,
         CASE WHEN _qtr % 1 = 0 AND abs(_qtr) < 1e18 THEN CAST(_qtr AS BIGINT) END AS qtr,
         CASE WHEN _key % 1 = 0 AND abs(_key) < 1e18 THEN printf('%05d', CAST(_key AS BIGINT)) END
           AS cbsa,
         low, high, NAME, LSAD, POPESTIMATE2020, POPESTIMATE2021, POPESTIMATE2022,
         {_trim_sql('_county')} AS COUNTY,
         {_trim_sql('_state')} AS STATE,
         CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN (low + high) / 2 ELSE coalesce(low, high) END
           AS _mid
  FROM n_parsed
),
n AS (
  SELECT row_id, year, qtr, cbsa, low, high, NAME, LSAD,
         POPESTIMATE2020, POPESTIMATE2021, POPESTIMATE2022, COUNTY, STATE,
         CASE WHEN isnan(_mid) THEN NULL ELSE _mid END AS mid,
         CAST(year AS VARCHAR) || '-Q' || CAST(qtr AS VARCHAR) AS period
  FROM n_typed
),
v AS (
  SELECT * FROM n
  WHERE (low IS NOT NULL OR high IS NOT NULL) AND year IS NOT NULL AND qtr IS NOT NULL
)"""

# Area label and name with missing parts printed as '<NA>'.
LABEL_SQL = "coalesce(COUNTY, '<NA>') || ' (' || coalesce(STATE, '<NA>') || ') — ' || coalesce(cbsa, '<NA>')"
NAME_SQL = "coalesce(COUNTY, '<NA>') || ', ' || coalesce(STATE, '<NA>')"


def cagr_sql(start: str, end: str, years: str) -> str:
    return (
        f"CASE WHEN isfinite({start}) AND isfinite({end}) AND isfinite({years}) "
        f"AND {start} > 0 AND {end} > 0 AND {years} > 0 "
        f"THEN pow({end} / {start}, 1.0 / {years}) - 1 END"
    )


def bucket_sql(debt: str, pop: str) -> str:
    up_d, up_p = f"coalesce({debt} > 0, false)", f"coalesce({pop} > 0, false)"
    return (
        f"CASE WHEN {up_d} AND {up_p} THEN 'Debt ↑ | Pop ↑' "
        f"WHEN {up_d} THEN 'Debt ↑ | Pop ↓/flat' "
        f"WHEN {up_p} THEN 'Debt ↓/flat | Pop ↑' "
        f"ELSE 'Debt ↓/flat | Pop ↓/flat' END"
    )


def growth_sql(source: str, metric: str = "mid", name: str = "growth") -> str:
    """CTEs ending in `name`: the growth table of `source` on `metric`.

    `name` also carries the first row's state and area kind as `_state` and `_lsad`.
    """
    return f"""
{name}_rows AS (
  SELECT *, year * 10 + qtr AS _t FROM {source} WHERE cbsa IS NOT NULL AND {metric} IS NOT NULL
),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY _t, row_id) AS _rs,
            row_number() OVER (PARTITION BY cbsa ORDER BY _t DESC, row_id DESC) AS _re
  FROM {name}_rows
),
{name}_ends AS (
  SELECT s.cbsa, s.COUNTY, s.STATE, s.LSAD,
         s.{metric} AS debt_start, e.{metric} AS debt_end,
         (e.year + (e.qtr - 1) / 4.0) - (s.year + (s.qtr - 1) / 4.0) AS debt_years,
         s.POPESTIMATE2020 AS pop_2020, s.POPESTIMATE2022 AS pop_2022
  FROM {name}_ranked s JOIN {name}_ranked e ON s.cbsa = e.cbsa AND s._rs = 1 AND e._re = 1
),
{name}_rates AS (
  SELECT *, {cagr_sql('debt_start', 'debt_end', 'debt_years')} AS debt_cagr,
            {cagr_sql('pop_2020', 'pop_2022', '2.0')} AS pop_cagr
  FROM {name}_ends
),
{name} AS (
  SELECT {NAME_SQL} AS CBSA_NAME, cbsa, debt_start, debt_end, debt_years, debt_cagr,
         pop_2020, pop_2022, pop_cagr, {bucket_sql('debt_cagr', 'pop_cagr')} AS bucket,
         debt_cagr - pop_cagr AS gap_debt_minus_pop,
         coalesce(STATE, '<NA>') AS _state, coalesce(LSAD, '<NA>') AS _lsad
  FROM {name}_rates
)"""


GROWTH_SELECT_SQL = (
    "CBSA_NAME, cbsa, debt_start, debt_end, debt_years, debt_cagr, pop_2020, pop_2022, "
    "pop_cagr, bucket, gap_debt_minus_pop"
)


def key_sql(column: str) -> str:
    """Area code text normalised the way the panel's codes are."""
    value = _number_sql(column)
    return (
        f"CASE WHEN {value} % 1 = 0 AND abs({value}) < 1e18 "
        f"THEN printf('%05d', CAST({value} AS BIGINT)) END"
    )


def winners_sql(received_by: str | None = None) -> str:
    """CTE `winners`: the latest issued message per normalised (cbsa, year, qtr)."""
    cutoff = f"WHERE received_at <= TIMESTAMPTZ '{received_by}'" if received_by else ""
    return f"""
feed AS (
  SELECT *, {key_sql('cbsa')} AS _key FROM debt_updates {cutoff}
),
ranked_feed AS (
  SELECT *, row_number() OVER (PARTITION BY _key, year, qtr ORDER BY reported_at DESC, update_id DESC) AS _r
  FROM feed WHERE _key IS NOT NULL
),
winners AS (
  SELECT _key AS cbsa, year, qtr, update_id, op,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         reported_at
  FROM ranked_feed WHERE _r = 1
)"""


def merged_sql(winners: str = "winners") -> str:
    """CTE `merged`: the panel `n` with the winning messages applied."""
    return f"""
merged AS (
  SELECT row_id, CAST(NULL AS BIGINT) AS update_id, cbsa, year, qtr, low, high, mid,
         COUNTY, STATE, POPESTIMATE2020, POPESTIMATE2022
  FROM n
  WHERE NOT EXISTS (
    SELECT 1 FROM {winners} w WHERE w.cbsa = n.cbsa AND w.year = n.year AND w.qtr = n.qtr
  )
  UNION ALL
  SELECT CAST(NULL AS BIGINT), update_id, cbsa, year, qtr, low, high,
         CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN (low + high) / 2 ELSE coalesce(low, high) END,
         NULL, NULL, NULL, NULL
  FROM {winners} WHERE op = 'upsert'
)"""
