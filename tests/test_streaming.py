"""Streaming jobs fed in chunks, stopped and restarted, end equal to their batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.functions import normalize_key
from panelkit.operators import filters, growth, quality, updates
from panelkit.sources import load_panel, shared_dir
from panelkit.sources.panel import normalize_panel, with_raw_text, RAW_TEXT
from panelkit.sources.snapshots import committed_versions
from panelkit.streaming.feed import update_counts, updates_to_panel
from panelkit.streaming.growth import growth_stream
from panelkit.streaming.ingest import ingest_stream
from tests.conftest import table_dir
from tests.frames import assert_same_rows

SCALE = "sf0.001"


def land_in_chunks(table: str, chunks: int) -> tuple[str, list[str]]:
    """Split a table, in file order, into `chunks` Parquet files; return (landing folder, files)."""
    data = pq.read_table(os.path.join(table_dir(SCALE), f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="panelkit-stage-")
    size = -(-data.num_rows // chunks)
    files = []
    for i in range(chunks):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="panelkit-landing-"), files


def arrive(landing: str, files: list[str]) -> None:
    for path in files:
        os.link(path, os.path.join(landing, os.path.basename(path)))


@pytest.fixture(scope="module")
def panel_input(spark):
    raw_path = os.path.join(table_dir(SCALE), "debt_panel.parquet")
    return spark.read.parquet(raw_path)


def test_ingest_survives_restart(spark, panel_input):
    landing, files = land_in_chunks("debt_panel", 4)
    out = tempfile.mkdtemp(prefix="panelkit-ingest-")
    arrive(landing, files[:2])
    first = ingest_stream(spark, landing, out, max_files_per_trigger=1)
    assert first.read("clean").count() + first.read("quarantine").count() < panel_input.count()
    arrive(landing, files[2:])
    result = ingest_stream(spark, landing, out, max_files_per_trigger=1)
    clean, quarantined = quality.split_usable(normalize_panel(with_raw_text(panel_input), keep=RAW_TEXT))
    assert_same_rows(result.read("clean").toPandas(), clean.toPandas(), "clean")
    assert_same_rows(result.read("quarantine").toPandas(), quarantined.toPandas(), "quarantine")


def test_ingest_holds_no_batch_in_memory(spark, monkeypatch):
    landing, files = land_in_chunks("debt_panel", 1)
    arrive(landing, files)

    def refuse(self, *level):
        raise RuntimeError("a batch was to be kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    job = ingest_stream(spark, landing, tempfile.mkdtemp(prefix="panelkit-ingest-"))
    assert job.read("clean").count() > 0
    assert not os.listdir(shared_dir(spark).removeprefix("file:") + "/panelkit/ingest_batch")


def test_growth_stream_takes_late_rows(spark, panel_input):
    landing, files = land_in_chunks("debt_panel", 5)
    out = tempfile.mkdtemp(prefix="panelkit-growth-")
    arrive(landing, files[:3])
    growth_stream(spark, landing, out, max_files_per_trigger=2)
    arrive(landing, files[3:])
    current = growth_stream(spark, landing, out, max_files_per_trigger=1).read("growth")
    expected = growth.growth_table(filters.default_view(normalize_panel(panel_input)))
    assert_same_rows(current.toPandas(), expected.toPandas(), "growth")


def test_feed_applies_once_across_restarts(spark):
    landing, files = land_in_chunks("debt_updates", 3)
    out = tempfile.mkdtemp(prefix="panelkit-feed-")
    panel = load_panel(spark, os.path.join(table_dir(SCALE), "debt_panel.parquet"))
    arrive(landing, files[:1])
    updates_to_panel(spark, landing, panel, out)
    arrive(landing, files[1:])
    current = updates_to_panel(spark, landing, panel, out).read("panel")
    feed = spark.read.parquet(os.path.join(table_dir(SCALE), "debt_updates.parquet"))
    expected = updates.apply_updates(panel, updates.latest_updates(feed))
    assert_same_rows(current.toPandas(), expected.toPandas(), "merged")
    again = updates.apply_updates(current, updates.latest_updates(feed))
    assert_same_rows(again.toPandas(), expected.toPandas(), "idempotent")


def test_feed_is_merged_once_per_drain(spark):
    landing, files = land_in_chunks("debt_updates", 3)
    out = tempfile.mkdtemp(prefix="panelkit-feed-")
    panel = load_panel(spark, os.path.join(table_dir(SCALE), "debt_panel.parquet"))
    arrive(landing, files)
    updates_to_panel(spark, landing, panel, out, max_files_per_trigger=1)
    assert len(committed_versions(spark, f"{out}/winners")) == 3
    assert len(committed_versions(spark, f"{out}/panel")) == 1
    updates_to_panel(spark, landing, panel, out, max_files_per_trigger=1)
    assert len(committed_versions(spark, f"{out}/panel")) == 1


def test_feed_counts_ignore_the_order_of_arrival(spark):
    landing, files = land_in_chunks("debt_updates", 3)
    out = tempfile.mkdtemp(prefix="panelkit-counts-")
    arrive(landing, files[2:])
    update_counts(spark, landing, out)
    arrive(landing, files[:2])
    table = update_counts(spark, landing, out, max_files_per_trigger=1).read("counts")
    feed = spark.read.parquet(os.path.join(table_dir(SCALE), "debt_updates.parquet")).dropDuplicates(["update_id"])
    expected = feed.withColumn("cbsa", normalize_key("cbsa")).groupBy("year", "qtr", "op").agg(
        F.count("*").alias("messages"),
        F.count_distinct("cbsa").alias("areas"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    assert_same_rows(table.toPandas(), expected.toPandas(), "counts")


def test_continuous_job_can_be_stopped(spark):
    landing, files = land_in_chunks("debt_panel", 2)
    out = tempfile.mkdtemp(prefix="panelkit-continuous-")
    arrive(landing, files[:1])
    job = growth_stream(spark, landing, out, continuous_every="1 second")
    try:
        job.wait()
        first = job.read("growth").count()
        arrive(landing, files[1:])
        job.wait()
        assert job.read("growth").count() >= first > 0
    finally:
        job.stop()
    assert not any(q.isActive for q in job.queries)
