"""One selection for all report pages: combinations, order of restrictions, pushed filters."""

from __future__ import annotations

import itertools

import pytest

from panelkit.operators.filters import Selection, filter_entities, filter_period, filter_state, with_labels
from panelkit.plans import common, selections
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def view(spark):
    return common.view(spark, table_dir("sf0.001"))


@pytest.fixture(scope="module")
def rows(view):
    return with_labels(view).toPandas()


def test_every_combination_of_restrictions(view, rows):
    labels = rows["cbsa_label"].drop_duplicates().sort_values().tolist()[::40]
    for years, quarters, state, picked in itertools.product(
        (None, (2019, 2021)), (None, (1, 3)), (None, common.DEFAULT_STATE), (None, labels)
    ):
        expected = rows
        if years:
            expected = expected[expected["year"].between(*years)]
        if quarters:
            expected = expected[expected["qtr"].isin(quarters)]
        if state:
            expected = expected[expected["STATE"] == state]
        if picked:
            expected = expected[expected["cbsa_label"].isin(picked)]
        found = Selection(years, quarters, state, picked).of(view).select("row_id").collect()
        assert sorted(r[0] for r in found) == sorted(expected["row_id"])
    assert Selection(quarters=()).of(view).count() == 0


def test_order_of_restrictions_does_not_matter(view):
    chosen = Selection((2018, 2023), (2, 4), common.DEFAULT_STATE)
    turned = filter_period(filter_state(with_labels(view), chosen.state), chosen.years, chosen.quarters)
    assert turned.exceptAll(chosen.of(view)).count() == 0 == chosen.of(view).exceptAll(turned).count()


def test_chosen_labels_reach_the_scan(view, rows):
    labels = rows.loc[rows["cbsa"].notna(), "cbsa_label"].unique()[:3].tolist()
    plan = filter_entities(with_labels(view), labels)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("In(cbsa" in line for line in pushed)


def test_metrics_do_not_depend_on_each_other(spark):
    data = table_dir("sf0.001")
    both = selections.selection_trend_report(spark, data, metrics=("mid", "high")).where("metric = 'high'")
    alone = selections.selection_trend_report(spark, data, metrics=("high",))
    assert alone.count() > 0 and both.exceptAll(alone).count() == 0 == alone.exceptAll(both).count()


def test_buckets_limit_the_returned_rows_only(spark, tmp_path):
    out = str(tmp_path / "report")
    assert selections.selection_report(spark, table_dir("sf0.001"), buckets=(), out=out).count() == 0
    growth = spark.read.option("header", True).csv(f"{out}/growth_csv").count()
    counts = spark.read.option("header", True).csv(f"{out}/bucket_counts")
    assert growth == sum(int(r["count"]) for r in counts.collect()) > 0
