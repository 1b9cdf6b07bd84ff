"""Data-quality reports of a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import name_typos, quality
from panelkit.plans import common
from panelkit.sources import fresh_dir, write_table


def quarantine_unusable_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the usable panel and the quarantined rows with their reasons; return the quarantine.

    Both tables come from one normalisation; they are written under
    `out/clean` and `out/quarantine`.
    """
    clean, quarantined = quality.split_usable(common.panel_with_raw_text(spark, data_dir))
    target = out or fresh_dir(spark, "quarantine")
    write_table(clean, f"{target}/clean")
    stored = write_table(quarantined, f"{target}/quarantine")
    return spark.read.schema(quarantined.schema).parquet(stored)


def panel_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check."""
    return quality.validation_summary(common.panel_with_raw_text(spark, data_dir))


def duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-quarters reported on more than one row."""
    return quality.duplicate_periods(common.view(spark, data_dir))


def keys_with_several_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that appear under more than one name."""
    return quality.keys_with_several_names(common.view(spark, data_dir))


def names_with_several_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by more than one code."""
    return quality.names_with_several_keys(common.view(spark, data_dir))


def repeated_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows behind repeated area-quarters, one by one."""
    return quality.repeated_period_rows(common.view(spark, data_dir))


def shared_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes behind names that several codes carry, one by one."""
    return quality.shared_name_keys(common.view(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and missing quarters of every area's series."""
    return quality.series_coverage(common.view(spark, data_dir))


def recover_area_codes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows without a usable code and the code that their name points to.

    Also stores the whole panel with the recovered codes filled in, under `panel` in `out`.
    """
    out = out or fresh_dir(spark, "recovered_codes")
    found = quality.recover_codes(common.panel_with_raw_text(spark, data_dir))
    stored = spark.read.schema(found.schema).parquet(write_table(found, f"{out}/found"))
    filled = stored.withColumn("cbsa", F.coalesce("cbsa", "recovered_cbsa"))
    write_table(filled.select(*common.panel(spark, data_dir).columns), f"{out}/panel")
    lost = stored.where(F.col("cbsa").isNull())
    return lost.select("row_id", "raw_cbsa", "COUNTY", "STATE", "candidates", "recovered_cbsa")


def misspelled_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names of one state that a single typing error separates, which splits an area's trend in two."""
    return name_typos.misspelled_names(common.panel(spark, data_dir))


# Reference SQL (DuckDB) for the reports above.
_N = common.NORMALIZED_PANEL_SQL

QUARANTINE_UNUSABLE_ROWS_SQL = f"""WITH {_N},
reasoned AS (
  SELECT row_id,
         CASE WHEN cbsa IS NULL THEN 'no_key'
              WHEN year IS NULL OR qtr IS NULL THEN 'no_period'
              WHEN low IS NULL AND high IS NULL THEN 'no_bounds' END AS reason
  FROM n
)
SELECT r.row_id, r.reason, p.cbsa AS raw_cbsa, p.year AS raw_year, p.qtr AS raw_qtr
FROM reasoned r JOIN debt_panel p ON r.row_id = p.row_id
WHERE r.reason IS NOT NULL"""

PANEL_VALIDATION_SUMMARY_SQL = f"""WITH {_N},
checked AS (
  SELECT n.*, p.cbsa AS raw_cbsa FROM n JOIN debt_panel p ON n.row_id = p.row_id
),
repeated AS (
  SELECT coalesce(sum(c), 0) AS rows FROM (
    SELECT count(*) AS c FROM n
    WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL
    GROUP BY cbsa, year, qtr HAVING count(*) > 1
  )
)
SELECT 'missing_key' AS "check", count(*) FILTER (WHERE raw_cbsa IS NULL) AS rows FROM checked
UNION ALL SELECT 'bad_key', count(*) FILTER (WHERE raw_cbsa IS NOT NULL AND cbsa IS NULL) FROM checked
UNION ALL SELECT 'bad_year', count(*) FILTER (WHERE year IS NULL) FROM checked
UNION ALL SELECT 'bad_qtr', count(*) FILTER (WHERE qtr IS NULL) FROM checked
UNION ALL SELECT 'no_bounds', count(*) FILTER (WHERE low IS NULL AND high IS NULL) FROM checked
UNION ALL SELECT 'one_bound', count(*) FILTER (WHERE (low IS NULL) <> (high IS NULL)) FROM checked
UNION ALL SELECT 'low_above_high', count(*) FILTER (WHERE low > high) FROM checked
UNION ALL SELECT 'nonfinite_bound', count(*) FILTER (WHERE isinf(low) OR isinf(high)) FROM checked
UNION ALL SELECT 'no_comma_name', count(*) FILTER (WHERE NAME IS NOT NULL AND strpos(NAME, ',') = 0)
  FROM checked
UNION ALL SELECT 'duplicate_period', CAST(rows AS BIGINT) FROM repeated"""

DUPLICATE_PERIODS_SQL = f"""WITH {_N}
SELECT cbsa, year, qtr, count(*) AS rows, list_sort(list(row_id)) AS row_ids,
       min(mid) AS mid_min, max(mid) AS mid_max, (list(mid ORDER BY row_id))[1] AS first_mid
FROM v WHERE cbsa IS NOT NULL
GROUP BY cbsa, year, qtr HAVING count(*) >= 2"""

KEYS_WITH_SEVERAL_NAMES_SQL = f"""WITH {_N},
named AS (SELECT cbsa, {common.NAME_SQL} AS name FROM v WHERE cbsa IS NOT NULL)
SELECT cbsa, list_sort(list(DISTINCT name)) AS names, count(*) AS rows
FROM named GROUP BY cbsa HAVING count(DISTINCT name) >= 2"""

NAMES_WITH_SEVERAL_KEYS_SQL = f"""WITH {_N},
named AS (SELECT cbsa, {common.NAME_SQL} AS name FROM v WHERE cbsa IS NOT NULL)
SELECT name, list_sort(list(DISTINCT cbsa)) AS keys
FROM named GROUP BY name HAVING count(DISTINCT cbsa) >= 2"""

SERIES_COVERAGE_SQL = f"""WITH {_N},
rows AS (SELECT *, year * 4 + qtr AS q FROM v WHERE cbsa IS NOT NULL AND mid IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY q, year, qtr) AS _rf,
            row_number() OVER (PARTITION BY cbsa ORDER BY q DESC, year DESC, qtr DESC) AS _rl
  FROM rows
),
stats AS (
  SELECT cbsa, count(DISTINCT (year, qtr)) AS observed, max(q) - min(q) + 1 AS span
  FROM rows GROUP BY cbsa
)
SELECT s.cbsa, f.period AS first_period, l.period AS last_period, s.observed, s.span,
       s.span - s.observed AS missing
FROM stats s JOIN ranked f ON f.cbsa = s.cbsa AND f._rf = 1 JOIN ranked l ON l.cbsa = s.cbsa AND l._rl = 1"""

REPEATED_PERIOD_ROWS_SQL = f"""WITH {_N},
counted AS (SELECT *, count(*) OVER (PARTITION BY cbsa, year, qtr) AS rows FROM v WHERE cbsa IS NOT NULL)
SELECT cbsa, year, qtr, row_id, low, high, mid, rows FROM counted WHERE rows >= 2"""

SHARED_NAME_KEYS_SQL = f"""WITH {_N},
pairs AS (
  SELECT {common.NAME_SQL} AS name, cbsa, count(*) AS rows FROM v WHERE cbsa IS NOT NULL GROUP BY ALL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS keys FROM pairs)
SELECT name, cbsa, rows, keys FROM counted WHERE keys >= 2"""

RECOVER_AREA_CODES_SQL = f"""WITH {_N}
SELECT l.row_id, p.cbsa AS raw_cbsa, l.COUNTY, l.STATE, count(DISTINCT k.cbsa) AS candidates,
       CASE WHEN count(DISTINCT k.cbsa) = 1 THEN min(k.cbsa) END AS recovered_cbsa
FROM n l JOIN debt_panel p ON p.row_id = l.row_id
LEFT JOIN n k ON k.cbsa IS NOT NULL AND k.COUNTY = l.COUNTY AND k.STATE IS NOT DISTINCT FROM l.STATE
WHERE l.cbsa IS NULL GROUP BY l.row_id, p.cbsa, l.COUNTY, l.STATE"""
