"""Loading, overview, filters, explorer, top areas and per-capita reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import filters, reports
from panelkit.plans import common
from panelkit.sources import fresh_dir, write_csv


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the delivered panel and store it as a typed Parquet table.

    Fails naming every missing required column before anything is written.
    Returns the stored table, which every other report of the delivery reads.
    """
    return common.panel(spark, data_dir)


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct areas of the default view, and the year range on offer."""
    return reports.overview(common.panel(spark, data_dir))


def overview_for_state(spark: SparkSession, data_dir: str, state: str = common.DEFAULT_STATE) -> DataFrame:
    """Rows and areas of one state; the year range stays that of the whole panel."""
    return reports.overview(common.panel(spark, data_dir), state=state)


def panel_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first n rows of the default view in file order."""
    return reports.preview(common.view(spark, data_dir), n)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years, quarters and states on offer, and the year bounds."""
    return reports.filter_domains(common.panel(spark, data_dir))


def _labelled_view(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return filters.with_labels(filters.filter_state(common.view(spark, data_dir), state))


def entity_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area label of the default view, numbered in code-point order."""
    return reports.entity_options(_labelled_view(spark, data_dir))


def entity_options_for_state(
    spark: SparkSession, data_dir: str, state: str = common.DEFAULT_STATE
) -> DataFrame:
    """The area labels left once a state is chosen."""
    return reports.entity_options(_labelled_view(spark, data_dir, state))


def filter_state(spark: SparkSession, data_dir: str, state: str = common.DEFAULT_STATE) -> DataFrame:
    """Default-view rows of one state (exact match on the whole state text)."""
    rows = filters.filter_state(common.view(spark, data_dir), state)
    return rows.select("row_id", "cbsa", "STATE")


def selected_rows(
    spark: SparkSession, data_dir: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Labelled default-view rows of the chosen labels (default: the first three on offer)."""
    labelled = _labelled_view(spark, data_dir)
    chosen = reports.first_labels(labelled, 3) if labels is None else labels
    return filters.filter_entities(labelled, chosen)


def filter_entities(
    spark: SparkSession, data_dir: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Default-view rows of chosen area labels; an empty choice keeps every row."""
    return selected_rows(spark, data_dir, labels).select("row_id", "cbsa", "cbsa_label")


def filter_period_window(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (2020, 2022),
    quarters: Sequence[int] = (1, 4),
) -> DataFrame:
    """Rows with a bound inside an inclusive year range and a quarter set."""
    rows = filters.drop_empty_ranges(common.panel(spark, data_dir))
    return filters.filter_period(rows, years, quarters).select("row_id", "year", "qtr")


def explorer_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the explorer columns of the default view as CSV in file order (no row id).

    Returns the exported rows with their row id.
    """
    rows = reports.explorer_rows(common.view(spark, data_dir))
    write_csv(rows, out or fresh_dir(spark, "explorer_export"), order_by=["row_id"], drop=["row_id"])
    return rows


def explorer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer rows numbered by year, quarter and area."""
    numbered = reports.explorer_view(common.view(spark, data_dir))
    return numbered.select("position", "row_id", "year", "qtr", "cbsa", "mid")


def per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and midpoint per resident of the 2022 estimate."""
    return reports.per_capita(common.view(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n areas with the highest latest midpoint."""
    return reports.top_entities(common.view(spark, data_dir), n)


def per_capita_top_entities(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n areas with the highest latest midpoint per resident."""
    return reports.per_capita_top_entities(common.view(spark, data_dir), n)


# Reference SQL (DuckDB) for the reports above; see `common.NORMALIZED_PANEL_SQL`.
_N = common.NORMALIZED_PANEL_SQL
_LABEL = common.LABEL_SQL
_WITH_BOUNDS = "(low IS NOT NULL OR high IS NOT NULL)"

LOAD_PANEL_SQL = f"WITH {_N} SELECT * FROM n"

OVERVIEW_REPORT_SQL = f"""WITH {_N}
SELECT (SELECT count(*) FROM v) AS rows,
       (SELECT count(DISTINCT cbsa) FROM v) AS areas,
       (SELECT min(year) FROM n WHERE {_WITH_BOUNDS}) AS year_min,
       (SELECT max(year) FROM n WHERE {_WITH_BOUNDS}) AS year_max"""

OVERVIEW_FOR_STATE_SQL = f"""WITH {_N}
SELECT (SELECT count(*) FROM v WHERE STATE = 'BA') AS rows,
       (SELECT count(DISTINCT cbsa) FROM v WHERE STATE = 'BA') AS areas,
       (SELECT min(year) FROM n WHERE {_WITH_BOUNDS}) AS year_min,
       (SELECT max(year) FROM n WHERE {_WITH_BOUNDS}) AS year_max"""

PANEL_PREVIEW_SQL = f"""WITH {_N},
first_rows AS (
  SELECT row_id, year, qtr, cbsa, COUNTY, STATE, low, high, mid, POPESTIMATE2022
  FROM v ORDER BY row_id LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, * FROM first_rows"""

FILTER_DOMAINS_SQL = f"""WITH {_N}
SELECT list_sort(list_distinct(list(year))) AS years,
       list_sort(list_distinct(list(qtr))) AS quarters,
       list_sort(list_distinct(list(STATE))) AS states,
       min(year) AS year_min, max(year) AS year_max
FROM n WHERE {_WITH_BOUNDS}"""

ENTITY_OPTIONS_SQL = f"""WITH {_N},
labels AS (SELECT DISTINCT {_LABEL} AS cbsa_label FROM v)
SELECT CAST(row_number() OVER (ORDER BY cbsa_label) AS INTEGER) AS position, cbsa_label FROM labels"""

ENTITY_OPTIONS_FOR_STATE_SQL = f"""WITH {_N},
labels AS (SELECT DISTINCT {_LABEL} AS cbsa_label FROM v WHERE STATE = 'BA')
SELECT CAST(row_number() OVER (ORDER BY cbsa_label) AS INTEGER) AS position, cbsa_label FROM labels"""

FILTER_STATE_SQL = f"WITH {_N} SELECT row_id, cbsa, STATE FROM v WHERE STATE = 'BA'"

FILTER_ENTITIES_SQL = f"""WITH {_N},
labelled AS (SELECT *, {_LABEL} AS cbsa_label FROM v),
chosen AS (SELECT DISTINCT cbsa_label FROM labelled ORDER BY cbsa_label LIMIT 3)
SELECT row_id, cbsa, cbsa_label FROM labelled WHERE cbsa_label IN (SELECT cbsa_label FROM chosen)"""

FILTER_PERIOD_WINDOW_SQL = f"""WITH {_N}
SELECT row_id, year, qtr FROM n
WHERE {_WITH_BOUNDS} AND year BETWEEN 2020 AND 2022 AND qtr IN (1, 4)"""

EXPLORER_EXPORT_SQL = f"""WITH {_N}
SELECT row_id, year, qtr, cbsa, COUNTY, STATE, low, high, mid, LSAD,
       POPESTIMATE2020, POPESTIMATE2021, POPESTIMATE2022
FROM v"""

EXPLORER_VIEW_SQL = f"""WITH {_N}
SELECT row_number() OVER (ORDER BY year, qtr, cbsa NULLS LAST, row_id) AS position,
       row_id, year, qtr, cbsa, mid
FROM v"""

PER_CAPITA_SQL = f"""WITH {_N}
SELECT row_id, cbsa,
       CASE WHEN isfinite(POPESTIMATE2022) AND POPESTIMATE2022 > 0 THEN low / POPESTIMATE2022 END
         AS low_per_capita,
       CASE WHEN isfinite(POPESTIMATE2022) AND POPESTIMATE2022 > 0 THEN high / POPESTIMATE2022 END
         AS high_per_capita,
       CASE WHEN isfinite(POPESTIMATE2022) AND POPESTIMATE2022 > 0 THEN mid / POPESTIMATE2022 END
         AS mid_per_capita
FROM v"""

_LATEST_SQL = f"""{_N},
latest AS (
  SELECT cbsa, period AS latest_period, mid AS latest_mid,
         CASE WHEN isfinite(POPESTIMATE2022) AND POPESTIMATE2022 > 0 THEN mid / POPESTIMATE2022 END
           AS latest_mid_per_capita,
         row_number() OVER (PARTITION BY cbsa ORDER BY year * 10 + qtr DESC, row_id DESC) AS _r
  FROM v WHERE cbsa IS NOT NULL AND mid IS NOT NULL
)"""

TOP_ENTITIES_SQL = f"""WITH {_LATEST_SQL},
best AS (SELECT * FROM latest WHERE _r = 1 ORDER BY latest_mid DESC, cbsa LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY latest_mid DESC, cbsa) AS INTEGER) AS position,
       cbsa, latest_period, latest_mid
FROM best"""

PER_CAPITA_TOP_ENTITIES_SQL = f"""WITH {_LATEST_SQL},
best AS (
  SELECT * FROM latest WHERE _r = 1 AND latest_mid_per_capita IS NOT NULL
  ORDER BY latest_mid_per_capita DESC, cbsa LIMIT 15
)
SELECT CAST(row_number() OVER (ORDER BY latest_mid_per_capita DESC, cbsa) AS INTEGER) AS position,
       cbsa, latest_period, latest_mid_per_capita
FROM best"""
