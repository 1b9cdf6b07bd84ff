"""Laws the reports must obey whatever the data or its partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.operators import growth, population
from panelkit.operators.ordering import top_k_per_group, with_position
from panelkit.plans import common
from tests.conftest import table_dir
from tests.frames import assert_same_rows


def view_of(spark, scale="sf0.001"):
    return common.view(spark, table_dir(scale))


def test_partitioning_changes_nothing(spark):
    view = view_of(spark)
    base = growth.growth_table(view).toPandas()
    for parts in (1, 3, 13):
        again = growth.growth_table(view.repartition(parts)).toPandas()
        assert_same_rows(again, base, f"{parts} partitions")


def test_bucket_counts_sum_to_growth_rows(spark):
    table = growth.growth_table(view_of(spark, "odd"))
    total = growth.bucket_counts(table).agg(F.sum("count")).collect()[0][0]
    assert total == table.count()


def test_rate_reproduces_the_end_value(spark):
    for row in growth.growth_table(view_of(spark)).where("debt_cagr IS NOT NULL").collect():
        assert math.isclose(row.debt_start * (1 + row.debt_cagr) ** row.debt_years, row.debt_end, rel_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(
    values=st.lists(st.integers(min_value=-5, max_value=5), min_size=0, max_size=60),
    parts=st.integers(min_value=1, max_value=9),
)
def test_positions_are_dense_and_ordered(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(parts)
    numbered = with_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    got = [r.id for r in sorted(numbered, key=lambda r: r.position)]
    want = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert got == want
    assert sorted(r.position for r in numbered) == list(range(1, len(rows) + 1))


def test_top_k_per_group_matches_sorting(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "c") for i in range(20 if g == "a" else 3)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5).collect()
    for g in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        theirs = sorted((r for r in got if r.g == g), key=lambda r: r.position)
        assert [r[1] for r in mine] == [r.id for r in theirs]


def test_positions_over_shuffled_input_are_consistent(spark):
    # Input that comes out of an aggregation exchange, spread over many partitions.
    base = spark.range(0, 120000).select((F.col("id") % 40000).alias("k"), (F.col("id") * 7 % 13).alias("v"))
    grouped = base.groupBy("k").agg(F.sum("v").alias("s")).repartition(37)
    numbered = with_position(grouped, [F.col("s").desc(), F.col("k").asc()])
    rows = numbered.select("position", "k", "s").toPandas().sort_values("position")
    assert rows["position"].tolist() == list(range(1, 40001))
    expected = rows.sort_values(["s", "k"], ascending=[False, True])["k"].tolist()
    assert rows["k"].tolist() == expected


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_growth_endpoints_need_no_sort_of_the_panel_rows(spark):
    # Made-up rows: a renamed area, a repeated quarter, and a later row filed before an earlier one.
    rows = [(3, 2020, 1, 4.0, "A", 9.0), (2, 2020, 1, 2.0, "B", 8.0), (9, 2021, 2, 5.0, "B", 8.0), (8, 2021, 2, 7.0, "A", 9.0), (10, 2020, 4, 1.0, None, None)]
    view = spark.createDataFrame(
        [("00007", *r) for r in rows],
        "cbsa string, row_id long, year long, qtr long, mid double, COUNTY string, POPESTIMATE2020 double",
    )
    ends = growth.endpoints(view)
    first_step = [line for line in plan_of(ends) if "Aggregate" in line or "Sort " in line][-1]
    assert "HashAggregate" in first_step
    found = ends.head()
    assert (found.s.row_id, found.s.value, found.s.COUNTY, found.s.POPESTIMATE2020, found.s.period) == (2, 2.0, "B", 8.0, "2020-Q1")
    assert (found.e.row_id, found.e.value, found.e.period, found.observations) == (9, 5.0, "2021-Q2", 5)


def test_estimates_are_joined_without_sorting_the_panel(spark):
    # Made-up rows; the second area has no estimate.
    panel = spark.createDataFrame([(1, "00007", 1.0), (2, "00007", None), (3, "00008", 5.0), (4, None, 6.0)], "row_id long, cbsa string, POPESTIMATE2022 double")
    estimates = spark.createDataFrame(
        [("00007", 2022, 1, 1, 2), ("00007", 2023, 1, 1, 3)],
        "cbsa string, vintage int, POPESTIMATE2020 long, POPESTIMATE2021 long, POPESTIMATE2022 long",
    )
    refreshed = population.refresh_population(panel, estimates)
    assert any("ShuffledHashJoin" in line for line in plan_of(refreshed))
    got = {r.row_id: (r.vintage, r.POPESTIMATE2022) for r in refreshed.collect()}
    assert got == {1: (2023, 3.0), 2: (2023, 3.0), 3: (None, 5.0), 4: (None, 6.0)}
