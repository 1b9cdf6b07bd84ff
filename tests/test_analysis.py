"""Analyses without a fixed answer, checked against brute force, exact values or error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelkit.operators import anomalies, clusters, components, forecast, growth, rollups
from panelkit.plans import common
from tests.conftest import table_dir

SCALE = "odd"


@pytest.fixture(scope="module")
def view(spark):
    return common.view(spark, table_dir(SCALE))


@pytest.fixture(scope="module")
def view_rows(view):
    return view.toPandas()


def name_of(frame: pd.DataFrame) -> pd.Series:
    return frame["COUNTY"].fillna("<NA>") + ", " + frame["STATE"].fillna("<NA>")


def test_components_match_union_find(view, view_rows):
    keyed = view_rows[view_rows["cbsa"].notna()].copy()
    keyed["name"] = name_of(keyed)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, name in zip(keyed["cbsa"], keyed["name"]):
        a, b = find("k" + key), find("n" + name)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        keys = sorted(n[1:] for n in nodes if n.startswith("k"))
        names = [n for n in nodes if n.startswith("n")]
        for key in keys:
            expected[key] = (keys[0], len(keys), len(names))
    got = {r.cbsa: (r.component, r.keys, r.names) for r in components.name_key_components(view).collect()}
    assert got == expected


def test_forecast_matches_least_squares(view, view_rows):
    got = {(r.cbsa, r.STATE): r for r in forecast.forecast_next_quarter(view).collect()}
    rows = view_rows[view_rows["cbsa"].notna() & np.isfinite(view_rows["mid"].astype(float))]
    rows = rows[rows["qtr"].between(1, 4)]
    series = rows.groupby(["cbsa", "STATE", "year", "qtr"], dropna=False)["mid"].mean().reset_index()
    checked = 0
    for (key, state), part in series.groupby(["cbsa", "STATE"], dropna=False):
        part = part.sort_values(["year", "qtr"])
        x = (part["year"] * 4 + part["qtr"]).to_numpy(float)
        y = part["mid"].to_numpy(float)
        row = got.pop((key, state if isinstance(state, str) else None))
        assert row.quarters == len(part)
        slope, intercept = np.polyfit(x - x[0], y, 1) if len(part) > 1 else (0.0, y[0])
        assert math.isclose(row.slope_per_quarter, slope, rel_tol=1e-6, abs_tol=1e-9)
        forecast_value = intercept + slope * (x[-1] + 1 - x[0])
        assert math.isclose(row.forecast_mid, forecast_value, rel_tol=1e-6, abs_tol=1e-6)
        checked += 1
    assert checked > 100 and not got


def test_forecast_beats_naive_on_held_out_quarter(view):
    table = forecast.forecast_backtest(view).toPandas()
    areas = forecast.quarterly_series(view).groupBy("cbsa", "STATE").count().where("count > 1")
    assert len(table) == areas.count() > 100
    assert table["abs_error"].median() < table["naive_abs_error"].median()


def test_states_under_one_code_are_separate_series(spark):
    # Made-up balance-of-state rows: two states at very different levels, both steady.
    rows = [
        (i, "999999", state, 2020 + i // 4, i % 4 + 1, mid - 0.5, mid + 0.5, mid)
        for i in range(8)
        for state, mid in (("AA", 2.0), ("BB", 40.0))
    ]
    table = spark.createDataFrame(
        rows, "row_id bigint, cbsa string, STATE string, year bigint, qtr bigint, low double, high double, mid double"
    )
    assert anomalies.range_anomaly_flags(table).where("flagged").count() == 0
    assert {round(r.forecast_mid, 6) for r in forecast.forecast_next_quarter(table).collect()} == {2.0, 40.0}


def test_clusters_assign_each_area_to_its_nearest_centre(view):
    table = growth.growth_table(view)
    result = clusters.growth_profile_clusters(table, k=5).toPandas()
    assert result["cbsa"].is_unique
    rated = table.where("debt_cagr IS NOT NULL AND pop_cagr IS NOT NULL").count()
    assert len(result) == rated
    sizes = result.groupby("cluster")["cbsa"].count()
    assert (result.groupby("cluster")["cluster_size"].first() == sizes).all()
    features = result[list(clusters.PROFILE)].to_numpy(float)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    centres = np.vstack([scaled[result["cluster"] == c].mean(axis=0) for c in sorted(sizes.index)])
    nearest = np.argmin(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    agreement = (np.array(sorted(sizes.index))[nearest] == result["cluster"].to_numpy()).mean()
    assert agreement > 0.97


def test_anomaly_flags_match_row_rules(view, view_rows):
    flags = anomalies.range_anomaly_flags(view).toPandas().set_index("row_id")
    rows = view_rows[view_rows["cbsa"].notna()].set_index("row_id")
    assert set(flags.index) == set(rows.index)
    low, high = rows["low"], rows["high"]
    swapped = (low > high).fillna(False)
    assert (flags.loc[rows.index, "swapped"] == swapped).all()
    nonpositive = ((low <= 0) | (high <= 0)).fillna(False)
    assert (flags.loc[rows.index, "nonpositive"] == nonpositive).all()
    jump_expected = (
        flags["previous_mid"].gt(0)
        & np.isfinite(flags["mid"].astype(float))
        & ((flags["mid"] / flags["previous_mid"] - 1).abs() > anomalies.JUMP_FRACTION)
    )
    assert (flags["jump"] == jump_expected.fillna(False)).all()
    assert flags["flagged"].sum() >= flags["swapped"].sum()


def test_approx_distinct_within_five_percent(spark, view, view_rows):
    got = {r.STATE: r.areas_approx for r in rollups.approx_distinct_areas(view).collect()}
    exact: dict = {}
    for state, key in zip(view_rows["STATE"], view_rows["cbsa"]):
        bucket = exact.setdefault(state if isinstance(state, str) else None, set())
        if isinstance(key, str):
            bucket.add(key)
    assert set(got) == set(exact)
    for state, keys in exact.items():
        assert abs(got[state] - len(keys)) <= 0.05 * len(keys), (state, got[state], len(keys))


def test_approx_quantiles_within_rank_error(view):
    table = growth.growth_table(view)
    gaps = np.sort(np.array([r[0] for r in table.select("gap_debt_minus_pop").collect() if r[0] is not None]))
    n = len(gaps)
    for row in rollups.approx_gap_quantiles(table).collect():
        at_most = np.searchsorted(gaps, row.value, side="right")
        below = np.searchsorted(gaps, row.value, side="left")
        assert at_most >= (row.q - 0.01) * n and below <= (row.q + 0.01) * n, row


def test_approx_median_within_rank_error(view, view_rows):
    got = rollups.approx_state_median_mid(view).toPandas()
    rows = view_rows[np.isfinite(view_rows["mid"].astype(float))]
    collected: dict = {}
    for state, year, mid in zip(rows["STATE"], rows["year"], rows["mid"]):
        collected.setdefault((state if isinstance(state, str) else None, int(year)), []).append(mid)
    grouped = {k: np.sort(np.array(v, dtype=float)) for k, v in collected.items()}
    assert len(got) == len(grouped)
    for r in got.itertuples():
        values = grouped[(r.STATE if isinstance(r.STATE, str) else None, int(r.year))]
        assert r.rows == len(values)
        n = len(values)
        assert np.searchsorted(values, r.median_mid, side="right") >= 0.49 * n
        assert np.searchsorted(values, r.median_mid, side="left") <= 0.51 * n


def test_long_chains_converge_in_few_rounds(spark):
    # Made-up codes and names forming one chain: code i shares a name with code i + 1.
    n = 32
    edges = [(f"{n - i:05d}", f"name{i}") for i in range(n)] + [(f"{n - i - 1:05d}", f"name{i}") for i in range(n - 1)]
    df = spark.createDataFrame(edges, "cbsa string, name string")
    labels = components.propagate_labels(df, max_rounds=12).collect()
    assert {r.component for r in labels} == {"00001"} and len(labels) == n
