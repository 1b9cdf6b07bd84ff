"""Peers, growth drivers, intervals, forecasts and misspelled names against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from panelkit.operators import drivers, growth, name_typos, peers, series, spread
from panelkit.plans import common, comparisons
from panelkit.plans.series import common_debt_path, state_forecast
from tests.conftest import table_dir


@pytest.mark.parametrize("tile_points", [2, 64])
def test_peers_equal_all_pairs(spark, tile_points):
    chance = random.Random(4)
    # Made-up areas: many at one point, some almost there, a crowd on a grid with ties, and far outliers.
    points = [(0.5, 0.5)] * 30 + [(0.5 + 1e-11, 0.5)] * 3 + [(chance.randint(0, 9), chance.randint(0, 9)) for _ in range(150)]
    points += [(chance.gauss(0, 1), chance.gauss(0, 1)) for _ in range(100)] + [(1e6, -1e5), (1e6, 1e5), (-3e8, 0.0)]
    chance.shuffle(points)
    rows = [(f"{i:05d}", float(x), float(y)) for i, (x, y) in enumerate(points)]
    table = spark.createDataFrame(rows, "cbsa string, x double, y double")
    got: dict = {}
    for r in sorted(peers.nearest_areas(table, 5, tile_points).collect()):
        got.setdefault(r.cbsa, []).append((r.peer, r.position))
    for code, x, y in rows:
        order = sorted((round(math.sqrt((x - a) ** 2 + (y - b) ** 2), 9), peer) for peer, a, b in rows if peer != code)
        assert got[code] == [(peer, i + 1) for i, (_, peer) in enumerate(order[:5])], code
    assert len(peers.nearest_areas(table.limit(3)).collect()) == 6
    assert peers.nearest_areas(table.limit(1)).count() == peers.nearest_areas(table.limit(0)).count() == 0


def test_drivers_equal_a_full_least_squares_fit(spark):
    table = growth.growth_with_attributes(common.view(spark, table_dir("sf0.01")))
    rows = table.where("debt_cagr is not null and pop_cagr is not null").toPandas()
    kinds = rows["lsad"].value_counts()
    base = min(kinds[kinds == kinds.max()].index)
    columns = {"intercept": np.ones(len(rows)), "pop_cagr_pct": rows["pop_cagr"] * 100, "log_pop_2022": np.log(rows["pop_2022"])}
    columns |= {f"lsad={k}": (rows["lsad"] == k).astype(float) for k in kinds.index if k != base}
    x, y = np.column_stack(list(columns.values())), rows["debt_cagr"].to_numpy() * 100
    solution, *_ = np.linalg.lstsq(x, y, rcond=None)
    variance = ((y - x @ solution) ** 2).sum() / (len(y) - x.shape[1])
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    got = {r.term: r for r in drivers.debt_growth_drivers(table).collect()}
    assert set(got) == set(columns)
    for name, value, error in zip(columns, solution, errors):
        assert math.isclose(got[name].coefficient, value, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(got[name].std_error, error, rel_tol=1e-7) and got[name].areas == len(y)
    # Areas of one size, or too few of them, leave no unique answer.
    assert drivers.debt_growth_drivers(table.selectExpr("* except (pop_2022)", "5e4D as pop_2022")).count() == 0
    assert drivers.debt_growth_drivers(table.where("pop_cagr is not null").limit(3)).count() == 0


@pytest.mark.parametrize("block", [1024, 4])
def test_intervals_match_plain_resampling(spark, block):
    chance = np.random.default_rng(1)
    # Made-up gaps, one of them far from the others.
    gaps = {"AA": [*chance.normal(size=40), 30.0], "BB": [0.1, 0.4], "CC": [0.7], "DD": [0.2] * 5}
    rows = [(s, f"{s}{i}", float(g)) for s, values in gaps.items() for i, g in enumerate(values)] + [("AA", "x", None)]
    table = spark.createDataFrame(rows, "state string, cbsa string, gap_debt_minus_pop double")
    found = {r.state: r for r in spread.growth_intervals(table, seed=3, block=block).collect()}
    again = spread.growth_intervals(table.repartition(5), seed=3, block=block).collect()
    assert set(found) == set(gaps) and len(again) == len(found)
    assert all(r[:2] == found[r.state][:2] and r[2:] == pytest.approx(found[r.state][2:], rel=1e-12) for r in again)
    for state, values in gaps.items():
        row = found[state]
        assert row.areas == len(values) and math.isclose(row.gap_mean, np.mean(values))
        means = chance.choice(values, size=(40_000, len(values))).mean(axis=1)
        assert (means < row.lower - 1e-9).mean() <= 0.05 and (means <= row.lower + 1e-9).mean() >= 0.005
        assert (means > row.upper + 1e-9).mean() <= 0.05 and (means >= row.upper - 1e-9).mean() >= 0.005
    assert found["CC"].lower == found["CC"].upper == found["CC"].gap_mean


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_forecasts_add_up_and_beat_the_last_value(spark, scale, tmp_path):
    data = table_dir(scale)
    states = state_forecast(spark, data, out=str(tmp_path / "f")).toPandas()
    areas = spark.read.parquet(str(tmp_path / "f" / "areas")).toPandas()
    assert np.isfinite(areas["forecast"]).all() and (areas["forecast"] > 0).all()
    assert np.allclose(states.set_index("STATE")["forecast"].sort_index(), areas.groupby("STATE")["forecast"].sum().sort_index())
    known = common.view(spark, data).where("cbsa is not null and STATE is not null")
    values = series.quarterly_values(known, "STATE", "cbsa").toPandas()
    latest = values[values["q"] == values["q"].max()]
    assert states["areas"].sum() == len(latest) and math.isclose(states["last_sum"].sum(), latest["value"].sum())
    held = areas["held_last"].notna()
    assert held.sum() > 300 and math.isclose(states["held_actual"].sum(), areas["last"][held].sum())
    error = (states["held_forecast"] - states["held_actual"]).abs().sum()
    assert error < (states["held_last"] - states["held_actual"]).abs().sum()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_common_path_equals_alternating_regressions(spark, scale, tmp_path):
    data = table_dir(scale)
    found = common_debt_path(spark, data, out=str(tmp_path / "p")).toPandas().set_index("cbsa").sort_index()
    known = series.quarterly_values(common.view(spark, data).where("cbsa is not null"), "cbsa").toPandas()
    logs = np.log(known.pivot(index="cbsa", columns="q", values="value").sort_index())
    logs = logs[logs.notna().sum(axis=1) >= 8]
    assert list(found.index) == list(logs.index) and (found["quarters"] == logs.notna().sum(axis=1)).all()
    y, seen = logs.fillna(0.0).to_numpy(), logs.notna().to_numpy()
    path = np.linspace(0, 1, y.shape[1])
    n = seen.sum(axis=1)
    for _ in range(6000):  # fit the areas to the path, then the path to the areas
        mean, level = (seen @ path) / n, y.sum(axis=1) / n
        slope = ((y @ path) - n * mean * level) / (seen @ path**2 - n * mean**2)
        free = np.where(seen, y - (level - slope * mean)[:, None], 0.0)
        path = (slope @ free) / (slope**2 @ seen)
    assert found["sensitivity"].to_numpy() == pytest.approx(slope / slope.mean(), abs=1e-6)
    error = np.where(seen, y - (level - slope * mean)[:, None] - slope[:, None] * path, 0.0)
    own = np.where(seen, y - level[:, None], 0.0)
    assert found["explained"].to_numpy() == pytest.approx(1 - (error**2).sum(axis=1) / (own**2).sum(axis=1), abs=1e-6)
    written = spark.read.parquet(str(tmp_path / "p" / "path")).orderBy("year", "qtr").toPandas()["path"].to_numpy()
    assert written == pytest.approx((path - path[0]) * slope.mean(), abs=1e-6) and written[0] == 0


def one_error(a: str, b: str) -> bool:
    letters = set(a + b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    near |= {a[:i] + x + a[i + 1 :] for i in range(len(a)) for x in letters}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in near


def test_misspelled_names_equal_all_pairs(spark):
    chance = random.Random(2)
    # Made-up names over few letters, so that many are one typing error apart.
    names = ["".join(chance.choices("abé ", k=chance.randint(0, 5))) for _ in range(400)]
    rows = [(n + ", X", n, chance.choice(["AA", "BB", "", None]), chance.choice([None, "1", "2", "3"])) for n in names]
    rows += [(None, "aaaa", "AA", "1")]
    found = name_typos.misspelled_names(spark.createDataFrame(rows, "NAME string, COUNTY string, STATE string, cbsa string")).collect()
    held: dict = {}
    for name, county, state, code in rows:
        if name is not None:
            held.setdefault((state, county), []).append(code)
    expected = set()
    for (state, a), codes in held.items():
        for (other_state, b), more in held.items():
            if state == other_state and a < b and one_error(a, b):
                (n, suspect), (m, suggestion) = ((len(codes), a), (len(more), b)) if len(codes) < len(more) else ((len(more), b), (len(codes), a))
                expected.add((state, suspect, suggestion, n, m, len((set(codes) & set(more)) - {None})))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_comparisons_run_on_odd_tables(spark):
    data = table_dir("odd")
    assert comparisons.debt_growth_drivers(spark, data).count() >= 3
    intervals = comparisons.state_growth_intervals(spark, data).toPandas()
    assert (intervals["lower"] <= intervals["gap_mean"] + 1e-9).all() and (intervals["upper"] >= intervals["gap_mean"] - 1e-9).all()
