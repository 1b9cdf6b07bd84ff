"""The published outputs: fact sheets and the quarterly release."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pytest

from panelkit.operators import factsheets, growth
from panelkit.operators.filters import default_view
from panelkit.plans import common, releases
from panelkit.sources.panel import normalize_panel
from tests.conftest import table_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_factsheets_match_a_walk_over_the_rows(spark, scale, tmp_path):
    data = table_dir(scale)
    sheets = {r.cbsa: r for r in releases.area_factsheets(spark, data, out=str(tmp_path / "f")).collect()}
    view = common.view(spark, data)
    table = {r.cbsa: r for r in growth.growth_with_attributes(view).collect()}
    assert set(sheets) == set(table)
    quarters: dict = {code: {} for code in table}
    for r in view.where("cbsa is not null").orderBy("row_id").collect():
        if r.mid is not None and math.isfinite(r.mid):
            quarters[r.cbsa][(r.year, r.qtr)] = r
    latest = {code: rows[max(rows)].mid if rows else None for code, rows in quarters.items()}
    for code, sheet in sheets.items():
        rows = [row for _, row in sorted(quarters[code].items())]
        assert [e.period for e in sheet.series] == [r.period for r in rows]
        index = [r.mid / rows[0].mid * 100 if rows[0].mid else r.mid for r in rows]
        assert np.allclose([e.mid_index for e in sheet.series], index)
        estimates = [r[f"POPESTIMATE{r.year}"] if 2020 <= r.year <= 2022 else None for r in rows]
        assert [e.population for e in sheet.series] == estimates
        others = [c for c in table if table[c].state == table[code].state]
        assert sheet.state_areas == len(others) and sheet.latest_mid == latest[code] and sheet.bucket == table[code].bucket
        larger = sum(latest[c] is not None and latest[c] > (latest[code] or 0) for c in others)
        assert sheet.state_rank == (None if latest[code] is None else larger + 1)
    lines = [line for part in Path(tmp_path / "f" / "documents").glob("*.json") for line in part.read_text("utf-8").splitlines()]
    assert len(lines) == len(sheets) and {json.loads(x)["bucket"] for x in lines} == {r.bucket for r in sheets.values()}


def test_areas_are_ranked_without_their_series(spark, monkeypatch):
    ranked = []
    rank = factsheets.ranked_in_state
    monkeypatch.setattr(factsheets, "ranked_in_state", lambda areas, value: ranked.append(areas) or rank(areas, value))
    names = "row_id long, year string, qtr string, cbsa string, low string, high string, NAME string, POPESTIMATE2022 string"
    rows = [(10 * area + q, "2021", str(q), f"{area}", "1", f"{area + q}", "Aford, AB", "9") for area in (1, 2, 3) for q in (1, 2)]
    sheets = factsheets.area_factsheets(default_view(normalize_panel(spark.createDataFrame(rows, names))))
    (areas,) = ranked
    assert "array" in dict(sheets.dtypes)["series"]
    assert areas.count() == 3 and not any("array" in kind for _, kind in areas.dtypes)
    assert {r.cbsa: (r.latest_mid, r.state_rank, len(r.series)) for r in sheets.collect()} == {
        "00001": (2.0, 3, 2), "00002": (2.5, 2, 2), "00003": (3.0, 1, 2)
    }


def test_release_writes_everything_and_repeats(spark, tmp_path):
    data = table_dir("odd")
    first = releases.quarterly_release(spark, data, out=str(tmp_path / "a")).orderBy("cbsa").collect()
    assert {r.status for r in first} >= {"kept"}
    assert releases.quarterly_release(spark, data, out=str(tmp_path / "b")).orderBy("cbsa").collect() == first
    panel = spark.read.parquet(str(tmp_path / "a" / "panel"))
    known = panel.where("row_id is not null and cbsa is not null").select("cbsa").distinct()
    added = panel.where("row_id is null").join(known, "cbsa", "left_semi")
    assert added.count() > 0 and added.where("NAME is null and POPESTIMATE2022 is null").count() < added.count() / 2
    unusable = spark.read.parquet(str(tmp_path / "a" / "unusable"))
    assert unusable.count() == panel.where("cbsa is null or year is null or qtr is null or (low is null and high is null)").count()
    after = spark.read.option("header", True).csv(str(tmp_path / "a" / "growth_csv"))
    counts = spark.read.option("header", True).csv(str(tmp_path / "a" / "bucket_counts")).collect()
    assert after.count() == sum(int(r["count"]) for r in counts) == sum(r.status != "dropped" for r in first)
