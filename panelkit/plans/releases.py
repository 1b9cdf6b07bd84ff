"""Publishing: the next release of the panel, and one document per area for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import factsheets, growth, quality, releases, updates
from panelkit.plans import common
from panelkit.plans.growth import export_growth
from panelkit.sources import fresh_dir, write_csv, write_table


def area_factsheets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Everything the dashboard shows about an area in one row per area; also written as JSON documents."""
    sheets = factsheets.area_factsheets(common.view(spark, data_dir))
    out = out or fresh_dir(spark, "area_factsheets")
    stored = spark.read.schema(sheets.schema).parquet(write_table(sheets, f"{out}/table"))
    stored.write.option("ignoreNullFields", False).json(f"{out}/documents")
    return stored


def quarterly_release(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the next release of the panel and return what it changes in every area's growth.

    The release takes the delivered panel, fills in codes that names point to, takes the newest
    population estimates and merges the revision feed.  Under `out` it writes the new
    `panel`, the `unusable` rows with their reason, the `growth` table (also as `growth_csv`)
    and the quadrant `bucket_counts`.  Missing columns fail before anything is written.
    """
    panel, feed, estimates = (read(spark, data_dir) for read in (common.panel, common.updates, common.estimates))
    out = out or fresh_dir(spark, "quarterly_release")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}"))

    corrected = stored(releases.corrected_panel(panel, estimates), "corrected")
    released = stored(releases.released_panel(corrected, updates.latest_updates(feed)), "panel")
    reasoned = released.withColumn("reason", quality.quarantine_reason()).where(F.col("reason").isNotNull())
    write_table(reasoned.select("row_id", "update_id", "reason"), f"{out}/unusable")
    after = stored(releases.released_growth(released, corrected), "growth")
    export_growth(after, f"{out}/growth_csv")
    write_csv(growth.bucket_counts(after), f"{out}/bucket_counts", order_by=["position"])
    before = growth.growth_table(common.view(spark, data_dir))
    return releases.growth_changes(before, after)


# Reference SQL (DuckDB) for the release: each correction as a table of its own, then the merged panel's growth.
_SIDES = ", ".join(
    f"b.{c} AS {c}_before, a.{c} AS {c}_after" for c in ("debt_cagr", "pop_cagr", "gap_debt_minus_pop", "bucket")
)

QUARTERLY_RELEASE_SQL = f"""WITH {common.NORMALIZED_PANEL_SQL}, {common.growth_sql('v', name='before_growth')},
codes AS (SELECT COUNTY, STATE, min(cbsa) AS code FROM n WHERE cbsa IS NOT NULL GROUP BY ALL HAVING count(DISTINCT cbsa) = 1),
estimate AS (SELECT * FROM population_estimates QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY vintage DESC) = 1),
found AS (
  SELECT n.* REPLACE (coalesce(n.cbsa, c.code) AS cbsa)
  FROM n LEFT JOIN codes c ON n.cbsa IS NULL AND c.COUNTY = n.COUNTY AND c.STATE IS NOT DISTINCT FROM n.STATE
),
r AS (
  SELECT f.* REPLACE (coalesce(e.POPESTIMATE2020, f.POPESTIMATE2020) AS POPESTIMATE2020,
                      coalesce(e.POPESTIMATE2022, f.POPESTIMATE2022) AS POPESTIMATE2022)
  FROM found f LEFT JOIN estimate e ON e.cbsa = f.cbsa
),
source AS (
  SELECT * FROM r WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY year * 10 + qtr, row_id) = 1
),
{common.winners_sql()},
released AS (
  SELECT cbsa, year, qtr, row_id, mid FROM r
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.cbsa = r.cbsa AND w.year = r.year AND w.qtr = r.qtr)
  UNION ALL
  SELECT cbsa, year, qtr, NULL, CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN (low + high) / 2 ELSE coalesce(low, high) END
  FROM winners WHERE op = 'upsert'
),
last_first AS (
  SELECT *, year + (qtr - 1) / 4.0 AS t,
         row_number() OVER (PARTITION BY cbsa ORDER BY year * 10 + qtr, row_id NULLS LAST) AS up,
         row_number() OVER (PARTITION BY cbsa ORDER BY year * 10 + qtr DESC, row_id DESC NULLS FIRST) AS down
  FROM released WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL AND mid IS NOT NULL
),
rates AS (
  SELECT s.cbsa, CASE WHEN o.cbsa IS NOT NULL THEN coalesce(o.COUNTY, '<NA>') || ', ' || coalesce(o.STATE, '<NA>') END AS CBSA_NAME,
         {common.cagr_sql('s.mid', 'e.mid', '(e.t - s.t)')} AS debt_cagr,
         {common.cagr_sql('o.POPESTIMATE2020', 'o.POPESTIMATE2022', '2.0')} AS pop_cagr
  FROM last_first s JOIN last_first e ON e.cbsa = s.cbsa AND e.down = 1 LEFT JOIN source o ON o.cbsa = s.cbsa WHERE s.up = 1
),
after_growth AS (
  SELECT *, debt_cagr - pop_cagr AS gap_debt_minus_pop, {common.bucket_sql('debt_cagr', 'pop_cagr')} AS bucket FROM rates
)
SELECT coalesce(a.cbsa, b.cbsa) AS cbsa, CASE WHEN a.cbsa IS NULL THEN b.CBSA_NAME ELSE a.CBSA_NAME END AS CBSA_NAME,
       CASE WHEN b.cbsa IS NULL THEN 'added' WHEN a.cbsa IS NULL THEN 'dropped' ELSE 'kept' END AS status, {_SIDES}
FROM before_growth b FULL JOIN after_growth a ON a.cbsa = b.cbsa"""
