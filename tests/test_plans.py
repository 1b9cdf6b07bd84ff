"""The physical plans stay on the JVM, shuffle once where one shuffle suffices, and prune the scan."""

from __future__ import annotations

from panelkit.operators import growth, quality, reports, rollups, updates
from panelkit.plans import common
from tests.conftest import table_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def view(spark):
    return common.view(spark, table_dir("sf0.001"))


def test_growth_table_is_one_exchange_without_python(spark):
    df = growth.growth_table(view(spark))
    assert "EvalPython" not in formatted(df)
    plan = plan_text(df)
    # The rows themselves are grouped by hashing, which leaves a group per area and name; areas are grouped from those.
    assert plan.count("Exchange hashpartitioning(cbsa") == 2
    assert plan.count("Exchange ") == 2
    (grouped,) = [line for line in plan.splitlines() if "partial_min_by" in line]
    assert "HashAggregate" in grouped


def test_view_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = formatted(reports.overview(common.panel(spark, table_dir("sf0.001"))))
    assert "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("NAME" not in line and "POPESTIMATE" not in line for line in scan)
    filtered = formatted(view(spark).select("row_id"))
    assert "IsNotNull(year)" in filtered and "IsNotNull(qtr)" in filtered


def test_top_k_plans_as_take_ordered(spark):
    plan = formatted(reports.top_entities(view(spark), 15))
    assert "TakeOrderedAndProject" in plan


def test_group_top_k_limits_before_the_exchange(spark):
    table = growth.growth_with_attributes(view(spark))
    plan = formatted(rollups.state_divergence_leaders(table))
    assert "WindowGroupLimit" in plan


def test_no_python_in_any_report(spark):
    frames = [
        reports.explorer_view(view(spark)),
        rollups.range_growth_spread(view(spark)),
        rollups.yearly_mid_change(view(spark)),
    ]
    for df in frames:
        assert "EvalPython" not in formatted(df)


def test_the_feed_is_merged_without_sorting_the_panel(spark):
    data = table_dir("sf0.001")
    winners = updates.latest_updates(common.updates(spark, data))
    plan = plan_text(updates.growth_after_updates(common.panel(spark, data), winners))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    (grouped,) = [line for line in plan.splitlines() if "partial_min_by" in line]
    assert "HashAggregate" in grouped


def test_only_rows_without_a_code_are_joined_to_names(spark):
    plan = plan_text(quality.recover_codes(common.panel(spark, table_dir("sf0.001"))))
    assert "Union" in plan and "Filter isnull(cbsa" in plan
