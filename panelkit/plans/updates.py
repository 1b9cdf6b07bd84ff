"""Applying the revision feed and the population estimate file to the panel."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import completeness, population, updates
from panelkit.operators.filters import default_view
from panelkit.operators.growth import GROWTH_COLUMNS
from panelkit.plans import common
from panelkit.sources import fresh_dir, shared_dir, write_table
from panelkit.sources.snapshots import commit_version, fingerprint, latest_version

# The cut-off used by the as-of report unless another is given.
DEFAULT_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
# The next cut-off, one quarter later, up to which the growth table is refreshed.
NEXT_CUTOFF = datetime(2023, 4, 1, tzinfo=timezone.utc)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def dedupe_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed with each message once."""
    return updates.dedupe_updates(common.updates(spark, data_dir))


def latest_update_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message in force per area and quarter: latest issued wins, whenever it arrived."""
    return updates.latest_updates(common.updates(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area-quarter of the feed: messages, distinct values, and whether arrival order agrees."""
    return updates.revision_history(common.updates(spark, data_dir))


def update_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which message was in force from when to when, for looking up any past reporting date."""
    return updates.validity_history(common.updates(spark, data_dir))


def _merged(spark: SparkSession, data_dir: str, received_by=None) -> DataFrame:
    winners = updates.latest_updates(common.updates(spark, data_dir), received_by)
    return updates.apply_updates(common.panel(spark, data_dir), winners)


def panel_upsert_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the winning messages into the panel and store it as the next version of the merged table.

    `current_merged_panel` reads the newest version from then on; earlier ones
    stay as they were.  Merging is idempotent: applying the same winners to the
    merged table again gives the same rows.
    """
    root = out or merged_table(spark, data_dir)
    previous = latest_version(spark, root)
    merged = _merged(spark, data_dir)
    path = commit_version(spark, root, previous[0] + 1 if previous else 0, merged)
    return spark.read.schema(merged.schema).parquet(path)


def merged_table(spark: SparkSession, data_dir: str) -> str:
    """Where the merged panel of a data folder is kept, version by version."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/panelkit/merged_panel/{name}"


def current_merged_panel(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The newest merged panel of a data folder, as last stored by `panel_upsert_updates`."""
    found = latest_version(spark, table or merged_table(spark, data_dir))
    if found is None:
        raise FileNotFoundError(f"no merged panel has been stored for {data_dir}")
    return spark.read.parquet(found[1])


def panel_as_of(spark: SparkSession, data_dir: str, cutoff: datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """The merged panel using only messages received at or before `cutoff`.

    A timezone-aware cut-off is an exact instant; a naive one or a string is
    read in the session time zone.
    """
    return _merged(spark, data_dir, received_by=cutoff)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each winning message moves the midpoint of a period already in the panel."""
    winners = updates.latest_updates(common.updates(spark, data_dir))
    return updates.revision_impact(common.panel(spark, data_dir), winners)


def growth_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth table of the panel after the feed's revisions are merged in."""
    winners = updates.latest_updates(common.updates(spark, data_dir))
    return updates.growth_after_updates(common.panel(spark, data_dir), winners)


def growth_refresh(
    spark: SparkSession,
    data_dir: str,
    until: datetime = NEXT_CUTOFF,
    since: datetime = DEFAULT_CUTOFF,
    table: str | None = None,
) -> DataFrame:
    """The merged panel's growth table with all messages received by `until`, without computing every area again.

    The table is kept in versions, one per cut-off.  The newest one up to
    `until` is taken and the areas revised since then are replaced; only where
    there is none yet is the table built whole, as of `since`.  A new delivery
    of the panel starts a new table.  The feed may grow between calls by
    messages received after the last cut-off.  Cut-offs carry a time zone.
    """
    if since > until:
        raise ValueError(f"the first cut-off {since} is later than {until}")
    panel, feed = common.panel(spark, data_dir), common.updates(spark, data_dir)
    if table is None:
        delivery, _ = fingerprint(spark, common.table_path(data_dir, common.PANEL_TABLE))
        table = f"{shared_dir(spark)}/panelkit/growth_versions/{delivery}"

    def number(cutoff: datetime) -> int:
        return (cutoff - _EPOCH) // timedelta(microseconds=1)

    found = latest_version(spark, table, number(until))
    if found is None:
        whole = updates.growth_after_updates(panel, updates.latest_updates(feed, since))
        found = number(since), commit_version(spark, table, number(since), whole)
    version, path = found
    if version < number(until):
        done = _EPOCH + timedelta(microseconds=version)
        newer = updates.refreshed_growth(spark.read.parquet(path), panel, feed, done, until)
        path = commit_version(spark, table, number(until), newer.select(*GROWTH_COLUMNS))
    return spark.read.parquet(path)


def refresh_population_estimates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the panel with population columns from the newest estimate vintage."""
    refreshed = population.refresh_population(
        common.panel(spark, data_dir), common.estimates(spark, data_dir)
    )
    path = write_table(refreshed, out or fresh_dir(spark, "refreshed_panel"))
    stored = spark.read.schema(refreshed.schema).parquet(path)
    return stored.select(
        "row_id", "cbsa", "vintage", "POPESTIMATE2020", "POPESTIMATE2021", "POPESTIMATE2022"
    )


def population_vintage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas and years where the two estimate vintages disagree."""
    return population.vintage_conflicts(common.estimates(spark, data_dir))


def population_refreshed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth table with population growth from the newest estimates."""
    view = default_view(common.panel(spark, data_dir))
    return population.refreshed_growth(view, common.estimates(spark, data_dir))


def quarter_completeness(spark: SparkSession, data_dir: str, as_of: tuple[int, int] = (2023, 4)) -> DataFrame:
    """How much of the feed for each quarter had arrived by the end of quarter `as_of`."""
    return completeness.quarter_completeness(common.updates(spark, data_dir), as_of)


# Reference SQL (DuckDB) for the reports above.
_N = common.NORMALIZED_PANEL_SQL
_MERGED_COLUMNS = "row_id, update_id, cbsa, year, qtr, low, high, mid"

DEDUPE_UPDATE_FEED_SQL = """
SELECT update_id, cbsa, year, qtr, low, high, op, reported_at, received_at
FROM debt_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1"""

LATEST_UPDATE_PER_PERIOD_SQL = f"WITH {common.winners_sql()} SELECT * FROM winners"

PANEL_UPSERT_UPDATES_SQL = f"""WITH {_N}, {common.winners_sql()}, {common.merged_sql()}
SELECT {_MERGED_COLUMNS} FROM merged"""

PANEL_AS_OF_SQL = f"""WITH {_N}, {common.winners_sql('2023-01-01 00:00:00+00')}, {common.merged_sql()}
SELECT {_MERGED_COLUMNS} FROM merged"""

REVISION_IMPACT_SQL = f"""WITH {_N}, {common.winners_sql()},
first_rows AS (
  SELECT cbsa, year, qtr, (list(mid ORDER BY row_id))[1] AS panel_mid
  FROM n WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL
  GROUP BY cbsa, year, qtr
),
impact AS (
  SELECT w.cbsa, w.year, w.qtr, w.op, f.panel_mid,
         CASE WHEN w.op <> 'delete' THEN
           CASE WHEN w.low IS NOT NULL AND w.high IS NOT NULL THEN (w.low + w.high) / 2
                ELSE coalesce(w.low, w.high) END
         END AS update_mid
  FROM winners w JOIN first_rows f ON w.cbsa = f.cbsa AND w.year = f.year AND w.qtr = f.qtr
)
SELECT *, update_mid - panel_mid AS change FROM impact"""

_MERGED_GROWTH_SQL = f"""{common.merged_sql()},
rows AS (
  SELECT *, year * 10 + qtr AS _t FROM merged
  WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL AND mid IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cbsa ORDER BY _t, row_id NULLS LAST) AS _rs,
            row_number() OVER (PARTITION BY cbsa ORDER BY _t DESC, row_id DESC NULLS FIRST) AS _re,
            row_number() OVER (PARTITION BY cbsa ORDER BY row_id IS NULL, _t, row_id) AS _src
  FROM rows
),
ends AS (
  SELECT s.cbsa, s.mid AS debt_start, e.mid AS debt_end,
         (e.year + (e.qtr - 1) / 4.0) - (s.year + (s.qtr - 1) / 4.0) AS debt_years,
         CASE WHEN o.row_id IS NOT NULL THEN
           coalesce(o.COUNTY, '<NA>') || ', ' || coalesce(o.STATE, '<NA>') END AS CBSA_NAME,
         CASE WHEN o.row_id IS NOT NULL THEN o.POPESTIMATE2020 END AS pop_2020,
         CASE WHEN o.row_id IS NOT NULL THEN o.POPESTIMATE2022 END AS pop_2022
  FROM ranked s
  JOIN ranked e ON e.cbsa = s.cbsa AND e._re = 1
  JOIN ranked o ON o.cbsa = s.cbsa AND o._src = 1
  WHERE s._rs = 1
),
rates AS (
  SELECT *, {common.cagr_sql('debt_start', 'debt_end', 'debt_years')} AS debt_cagr,
            {common.cagr_sql('pop_2020', 'pop_2022', '2.0')} AS pop_cagr
  FROM ends
)
SELECT CBSA_NAME, cbsa, debt_start, debt_end, debt_years, debt_cagr, pop_2020, pop_2022, pop_cagr,
       {common.bucket_sql('debt_cagr', 'pop_cagr')} AS bucket, debt_cagr - pop_cagr AS gap_debt_minus_pop
FROM rates"""

GROWTH_AFTER_UPDATES_SQL = f"WITH {_N}, {common.winners_sql()}, {_MERGED_GROWTH_SQL}"

GROWTH_REFRESH_SQL = f"WITH {_N}, {common.winners_sql('2023-04-01 00:00:00+00')}, {_MERGED_GROWTH_SQL}"

_NEWEST_SQL = """
newest AS (
  SELECT cbsa, vintage, CAST(POPESTIMATE2020 AS DOUBLE) AS p20, CAST(POPESTIMATE2021 AS DOUBLE) AS p21,
         CAST(POPESTIMATE2022 AS DOUBLE) AS p22
  FROM population_estimates
  QUALIFY row_number() OVER (PARTITION BY cbsa ORDER BY vintage DESC) = 1
)"""

REFRESH_POPULATION_ESTIMATES_SQL = f"""WITH {_N}, {_NEWEST_SQL}
SELECT n.row_id, n.cbsa, s.vintage,
       coalesce(s.p20, n.POPESTIMATE2020) AS POPESTIMATE2020,
       coalesce(s.p21, n.POPESTIMATE2021) AS POPESTIMATE2021,
       coalesce(s.p22, n.POPESTIMATE2022) AS POPESTIMATE2022
FROM n LEFT JOIN newest s ON n.cbsa = s.cbsa"""

POPULATION_VINTAGE_CONFLICTS_SQL = """
WITH est AS (SELECT DISTINCT * FROM population_estimates),
old AS (SELECT * FROM est WHERE vintage = 2022),
new AS (SELECT * FROM est WHERE vintage = 2023),
pairs AS (
  SELECT o.cbsa, 2020 AS year, o.POPESTIMATE2020 AS v2022, w.POPESTIMATE2020 AS v2023
  FROM old o JOIN new w ON o.cbsa = w.cbsa
  UNION ALL
  SELECT o.cbsa, 2021, o.POPESTIMATE2021, w.POPESTIMATE2021 FROM old o JOIN new w ON o.cbsa = w.cbsa
  UNION ALL
  SELECT o.cbsa, 2022, o.POPESTIMATE2022, w.POPESTIMATE2022 FROM old o JOIN new w ON o.cbsa = w.cbsa
)
SELECT cbsa, CAST(year AS BIGINT) AS year, v2022, v2023, v2023 - v2022 AS change
FROM pairs WHERE v2022 IS NOT NULL AND v2023 IS NOT NULL AND v2022 <> v2023"""

POPULATION_REFRESHED_GROWTH_SQL = f"""WITH {_N}, {_NEWEST_SQL},
rv AS (
  SELECT v.* REPLACE (coalesce(s.p20, v.POPESTIMATE2020) AS POPESTIMATE2020,
                      coalesce(s.p22, v.POPESTIMATE2022) AS POPESTIMATE2022)
  FROM v LEFT JOIN newest s ON v.cbsa = s.cbsa
),
{common.growth_sql('rv', 'mid')}
SELECT {common.GROWTH_SELECT_SQL} FROM growth"""

REVISION_HISTORY_SQL = f"""WITH feed AS (
  SELECT *, {common.key_sql('cbsa')} AS _key,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS _low,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS _high
  FROM debt_updates
),
keyed AS (SELECT * FROM feed WHERE _key IS NOT NULL),
stats AS (
  SELECT _key AS cbsa, year, qtr, count(DISTINCT update_id) AS messages,
         count(DISTINCT (_low, _high)) AS distinct_values,
         min(reported_at) AS first_reported, max(reported_at) AS last_reported,
         arg_max(update_id, (reported_at, update_id)) AS winner_update_id,
         arg_max(op, (reported_at, update_id)) AS winner_op,
         arg_max(update_id, (received_at, update_id)) AS arrived_last
  FROM keyed GROUP BY _key, year, qtr
)
SELECT cbsa, year, qtr, messages, distinct_values, first_reported, last_reported,
       winner_update_id, winner_op, arrived_last = winner_update_id AS arrival_order_agrees
FROM stats"""

UPDATE_VALIDITY_HISTORY_SQL = f"""WITH feed AS (
  SELECT DISTINCT * REPLACE ({common.key_sql('cbsa')} AS cbsa) FROM debt_updates
),
in_force AS (
  SELECT * FROM feed f WHERE cbsa IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM feed o
    WHERE o.cbsa = f.cbsa AND o.year = f.year AND o.qtr = f.qtr AND o.received_at <= f.received_at
      AND (o.reported_at, o.update_id) > (f.reported_at, f.update_id)
  )
)
SELECT update_id, cbsa, year, qtr, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY cbsa, year, qtr ORDER BY received_at) AS valid_to, op, low, high
FROM in_force"""

QUARTER_COMPLETENESS_SQL = """WITH m AS (
  SELECT DISTINCT update_id, year, qtr, year * 4 + qtr AS q,
         date_part('year', received_at) * 4 + date_part('quarter', received_at) AS r FROM debt_updates
),
used AS (SELECT * FROM m WHERE r > q),
quarters AS (
  SELECT year, qtr, q, 2023 * 4 + 4 - q AS age, count(*) FILTER (WHERE r <= 2023 * 4 + 4) AS received,
         count(*) FILTER (WHERE r > 2023 * 4 + 4) AS arrived_later
  FROM used GROUP BY year, qtr, q HAVING received > 0
),
steps AS (
  SELECT a.age, count(*) FILTER (WHERE u.r - u.q <= a.age + 1) AS later, count(*) FILTER (WHERE u.r - u.q <= a.age) AS earlier
  FROM (SELECT unnest(generate_series(1, (SELECT max(age) - 1 FROM quarters))) AS age) a
  JOIN quarters o ON o.age >= a.age + 1 JOIN used u ON u.q = o.q GROUP BY a.age
),
totals AS (
  SELECT k.year, k.qtr, k.received, k.arrived_later,
         CASE WHEN count(s.age) FILTER (WHERE s.earlier = 0) > 0 THEN NULL
              ELSE k.received * coalesce(product(CAST(s.later AS DOUBLE) / nullif(s.earlier, 0)), 1) END AS expected
  FROM quarters k LEFT JOIN steps s ON s.age >= k.age GROUP BY k.year, k.qtr, k.received, k.arrived_later
)
SELECT year, qtr, received, CAST(expected AS DOUBLE) AS expected, received / expected AS completeness, arrived_later FROM totals"""
