"""The streaming jobs run over a folder of input tables, draining what is there.

Each file table is streamed through a one-file glob; a landing folder of many
files streams file by file.  Outputs and checkpoints go to a fresh folder
under the shared folder unless `out` is given (reuse an `out` to resume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import common
from panelkit.sources import fresh_dir
from panelkit.sources.snapshots import single_file_glob
from panelkit.streaming.feed import update_counts, updates_to_panel
from panelkit.streaming.growth import growth_stream
from panelkit.streaming.ingest import ingest_stream


def _source(data_dir: str, table: str) -> str:
    return single_file_glob(common.table_path(data_dir, table))


def stream_panel_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the delivered panel as a stream into clean and quarantine tables; return the clean table."""
    target = out or fresh_dir(spark, "panel_ingest")
    return ingest_stream(spark, _source(data_dir, common.PANEL_TABLE), target).read("clean")


def stream_updates_to_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the update feed as a stream to the stored panel; return the panel after the feed."""
    target = out or fresh_dir(spark, "panel_updates")
    panel = common.panel(spark, data_dir)
    return updates_to_panel(spark, _source(data_dir, common.UPDATES_TABLE), panel, target).read("panel")


def stream_update_counts_by_quarter(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running message and area counts of the feed per described quarter and operation."""
    target = out or fresh_dir(spark, "feed_counts")
    return update_counts(spark, _source(data_dir, common.UPDATES_TABLE), target).read("counts")


def stream_growth_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The growth table kept current while the panel streams in."""
    target = out or fresh_dir(spark, "growth_stream")
    return growth_stream(spark, _source(data_dir, common.PANEL_TABLE), target).read("growth")


# Reference SQL (DuckDB): after the whole input is consumed, each stream's
# table equals the batch result stated here.
STREAM_PANEL_INGEST_SQL = f"""WITH {common.NORMALIZED_PANEL_SQL}
SELECT * FROM n
WHERE cbsa IS NOT NULL AND year IS NOT NULL AND qtr IS NOT NULL AND (low IS NOT NULL OR high IS NOT NULL)"""

STREAM_GROWTH_TABLE_SQL = f"""WITH {common.NORMALIZED_PANEL_SQL}, {common.growth_sql('v', 'mid')}
SELECT {common.GROWTH_SELECT_SQL} FROM growth"""

STREAM_UPDATES_TO_PANEL_SQL = f"""WITH {common.NORMALIZED_PANEL_SQL}, {common.winners_sql()}, {common.merged_sql()}
SELECT row_id, update_id, cbsa, year, qtr, low, high, mid FROM merged"""

STREAM_UPDATE_COUNTS_BY_QUARTER_SQL = f"""WITH messages AS (SELECT DISTINCT * FROM debt_updates),
coded AS (SELECT *, {common.key_sql('cbsa')} AS _key FROM messages)
SELECT year, qtr, op, count(DISTINCT update_id) AS messages, count(DISTINCT _key) AS areas,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM coded GROUP BY year, qtr, op"""
