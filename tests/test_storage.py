"""Shared-folder outputs: fresh folders, no overwrites, versioned commits, reuse of the stored panel."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from panelkit.operators import filters, growth, updates
from panelkit.plans import common
from panelkit.plans import growth as growth_plans
from panelkit.functions import normalize_key
from panelkit.plans.updates import current_merged_panel, growth_refresh, panel_upsert_updates
from panelkit.sources import fresh_dir, load_panel, read_csv, shared_dir, write_csv
from panelkit.sources.snapshots import clustered, fingerprint, latest_version, materialized
from panelkit.sources.panel import stored_panel
from panelkit.sources.snapshots import commit_version, committed_versions, latest_version, read_versions
from tests.conftest import table_dir
from tests.frames import assert_same_rows


def test_fresh_folders_are_distinct_and_under_the_shared_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_exports_never_overwrite(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-nooverwrite-"), "t")
    df = spark.createDataFrame([(1,)], "a int")
    write_csv(df, out)
    with pytest.raises(AnalysisException):
        write_csv(df, out)


def test_versions_keep_the_first_complete_attempt(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="panelkit-versions-"), "table")
    first = spark.createDataFrame([(1,)], "a int")
    commit_version(spark, root, 0, first)
    commit_version(spark, root, 1, spark.createDataFrame([(2,)], "a int"))
    commit_version(spark, root, 1, spark.createDataFrame([(2,)], "a int"))
    assert latest_version(spark, root)[0] == 1
    assert len(committed_versions(spark, root)) == 2
    assert sorted(r.a for r in read_versions(spark, root, first.schema).collect()) == [1, 2]


def test_stored_panel_is_reused_until_the_delivery_changes(spark):
    folder = tempfile.mkdtemp(prefix="panelkit-delivery-")
    path = os.path.join(folder, "panel.csv")
    # Made-up delivery of two lines.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('row_id,year,qtr,cbsa,low,high,NAME,POPESTIMATE2022\n1,2020,1,7,1,3,"A, B",10\n')
    first = stored_panel(spark, path, fmt="csv").inputFiles()
    again = stored_panel(spark, path, fmt="csv").inputFiles()
    assert first == again
    with open(path, "a", encoding="utf-8") as handle:
        handle.write('2,2021,1,7,2,4,"A, B",10\n')
    os.utime(path, (1_900_000_000, 1_900_000_000))
    changed = stored_panel(spark, path, fmt="csv")
    assert changed.inputFiles() != first and changed.count() == 2


def test_empty_view_gives_empty_report_with_schema(spark):
    panel = load_panel(spark, os.path.join(table_dir("sf0.001"), "debt_panel.parquet"))
    empty = filters.filter_state(filters.default_view(panel), "no such state")
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-empty-"), "report")
    report = growth_plans.divergence_report(spark, empty, out)
    assert report.ranked.count() == 0
    assert report.ranked.columns == list(growth.PERCENT_COLUMNS)
    assert report.bucket_counts.count() == 0


@pytest.mark.parametrize("folder", ["with space", "accent é", "plain"])
def test_deliveries_are_recognised_at_any_path(spark, tmp_path, folder):
    path = tmp_path / folder / "panel.parquet"
    files = spark.range(20).repartition(10)
    files.write.parquet(str(path))
    before = fingerprint(spark, str(path))
    assert before == fingerprint(spark, str(path)) and before[1] > 0
    files.write.mode("append").parquet(str(path))
    assert fingerprint(spark, str(path)) != before
    parts = tmp_path / folder / "parts"
    spark.range(20).selectExpr("id", "id % 3 AS k").write.partitionBy("k").parquet(str(parts))
    assert fingerprint(spark, str(parts))[1] > 0


def test_long_codes_and_padded_names_survive(spark, tmp_path):
    rows = [("12345678901234567", " Padded , AA "), ("12345678901234568", "x"), ("420.0", "y"), ("4.2e2", "z"), ("1.5", "")]
    table = spark.createDataFrame(rows, "code string, name string")
    codes = [r[0] for r in table.select(normalize_key("code")).collect()]
    assert codes == ["12345678901234567", "12345678901234568", "00420", "00420", None]
    out = write_csv(table, str(tmp_path / "out"))
    assert {r[1] for r in read_csv(spark, out).collect()} >= {" Padded , AA "}


def test_merged_panel_gets_a_new_version(spark, tmp_path):
    data, table = table_dir("sf0.001"), str(tmp_path / "merged")
    first = panel_upsert_updates(spark, data, table).count()
    panel_upsert_updates(spark, data, table)
    assert latest_version(spark, table)[0] == 1
    assert current_merged_panel(spark, data, table).count() == first


@pytest.mark.parametrize("named_codes", [1_000, 3])
def test_refreshed_growth_equals_a_full_rebuild(spark, tmp_path, monkeypatch, named_codes):
    monkeypatch.setattr(updates, "NAMED_CODES", named_codes)
    data, table = table_dir("odd"), str(tmp_path / "growth")
    feed, panel = common.updates(spark, data), common.panel(spark, data)
    cutoffs = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2018, 2019, 2022, 2030)]
    tables = []
    for cutoff in cutoffs[1:]:
        got = growth_refresh(spark, data, cutoff, cutoffs[0], table).toPandas()
        whole = updates.growth_after_updates(panel, updates.latest_updates(feed, cutoff)).toPandas()
        assert_same_rows(got, whole)
        tables.append(got)
    assert not tables[0].equals(tables[-1])
    # An earlier cut-off is still there and nothing is computed for it.
    assert_same_rows(growth_refresh(spark, data, cutoffs[1], cutoffs[0], table).toPandas(), tables[0])
    assert latest_version(spark, table, up_to=0) is None
    with pytest.raises(ValueError):
        growth_refresh(spark, data, cutoffs[0], cutoffs[1], table)


def test_a_large_delivery_is_stored_in_many_small_ranges(spark):
    rows = spark.range(4000)
    stored = materialized(spark, "layout", fresh_dir(spark, "x")[-32:], rows, lambda df: df.withColumn("twice", df.id * 2), ["id"], 400 << 20)
    assert len(stored.inputFiles()) == 25
    ranges = stored.selectExpr("input_file_name() as f", "id").groupBy("f").agg({"id": "count"}).collect()
    assert max(r[1] for r in ranges) < 1000
    assert stored.selectExpr("sum(id)", "sum(twice)").head()[:] == (7998000, 15996000)


def test_ranges_are_sorted_by_keys_computed_once(spark):
    # Made-up codes, written in different ways.
    rows = spark.createDataFrame([("7.0", 2), ("00003", 9), (" 7", 1)], "cbsa string, row_id long")
    laid = clustered(rows, 1, [normalize_key("cbsa"), "row_id"])
    assert [tuple(r) for r in laid.collect()] == [("00003", 9), (" 7", 1), ("7.0", 2)]
    plan = laid._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (sort,) = [line for line in plan if "Sort [" in line]
    assert "regexp" not in sort
