"""Golden values on a fifteen-line delivery that exercises every edge of the load and the reports."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from panelkit.functions import BOTH_UP, DEBT_UP_ONLY, NEITHER_UP, POP_UP_ONLY
from panelkit.operators import filters, growth, reports
from panelkit.sources import MissingColumnsError, load_panel

# Made-up delivery: places, codes and values are invented for this test.
EDGE_CSV = """row_id,year,qtr,cbsa,low,high,NAME,LSAD,POPESTIMATE2020,POPESTIMATE2021,POPESTIMATE2022
1,2022,1,10100,3,5,"Alder, AA",Metro,100,110,121
2,2020,1,10100,0.5,1.5,"Alder, AA",Metro,100,110,121
3,2019,1,420.0,1,,"Birch, AA-BB",Micro,400,200,100
4,2021,1,420,,9,"Birch, AA-BB",Micro,400,200,100
5,2020,1,30300,4,4,"Cedar, East, CC",Metro,100,120,144
6,2020,3,30300,2,2,"Cedar, East, CC",Metro,100,120,144
7,2021,2,40400,1,3,Dogwood,Micro,50,50,50
8,2020,1,50500,0,0,"Elm, AA",Metro,,90,99
9,2021,1,50500,2,4,"Elm, AA",Metro,80,90,99
10,2020,1,123456,1,1,"Fir, BB",Metro,100,100,100
11,2020,1,123456,7,7,"Fir, BB",Metro,100,100,100
12,2021,1,123456,2,2,"Fir, BB",Metro,100,100,100
13,2021,1,60600,,oops,"Gum, CC",Micro,10,10,10
14,bad,1,10100,9,9,"Alder, AA",Metro,100,110,121
15,2021,4,bad,1,2,"Hazel, BB",Micro,10,10,10
"""


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="panelkit-edge-")
    path = os.path.join(folder, "panel.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


@pytest.fixture(scope="module")
def panel(spark):
    return load_panel(spark, write_csv(EDGE_CSV), fmt="csv")


@pytest.fixture(scope="module")
def view(panel):
    return filters.default_view(panel)


def by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def test_row_counts(panel, view):
    assert panel.count() == 15
    assert filters.drop_empty_ranges(panel).count() == 14
    assert view.count() == 13
    row = reports.overview(panel).collect()[0]
    assert (row.rows, row.areas, row.year_min, row.year_max) == (13, 6, 2019, 2022)


def test_filter_domains(panel):
    row = reports.filter_domains(panel).collect()[0]
    assert row.years == [2019, 2020, 2021, 2022]
    assert row.quarters == [1, 2, 3, 4]
    assert row.states == ["AA", "AA-BB", "BB", "East, CC"]


def test_state_filter_matches_whole_text(view):
    ids = sorted(r.row_id for r in filters.filter_state(view, "AA").collect())
    assert ids == [1, 2, 8, 9]


def test_labels(view):
    labels = {r.row_id: r.cbsa_label for r in filters.with_labels(view).collect()}
    assert labels[3] == "Birch (AA-BB) — 00420"
    assert labels[7] == "Dogwood (<NA>) — 40400"
    assert labels[15] == "Hazel (BB) — <NA>"


EXPECTED_GROWTH = {
    "00420": (1, 9, 2, 2, -0.5, 2.5, DEBT_UP_ONLY),
    "10100": (1, 4, 2, 1, 0.1, 0.9, BOTH_UP),
    "123456": (1, 2, 1, 1, 0, 1, DEBT_UP_ONLY),
    "30300": (4, 2, 0.5, -0.75, 0.2, -0.95, POP_UP_ONLY),
    "40400": (2, 2, 0, None, 0, None, NEITHER_UP),
    "50500": (0, 3, 1, None, None, None, NEITHER_UP),
}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_growth_table_on_midpoint(view):
    rows = by_key(growth.growth_table(view), "cbsa")
    assert set(rows) == set(EXPECTED_GROWTH)
    for key, (start, end, years, rate, pop, gap, bucket) in EXPECTED_GROWTH.items():
        row = rows[key]
        assert close(row["debt_start"], start) and close(row["debt_end"], end), key
        assert close(row["debt_years"], years), key
        assert close(row["debt_cagr"], rate) and close(row["pop_cagr"], pop), key
        assert close(row["gap_debt_minus_pop"], gap), key
        assert row["bucket"] == bucket, key
    assert rows["30300"]["CBSA_NAME"] == "Cedar, East, CC"
    assert rows["40400"]["CBSA_NAME"] == "Dogwood, <NA>"


def test_ranking_and_points(view):
    table = growth.growth_table(view)
    ranked = [r.cbsa for r in growth.percent_table(table).orderBy("position").collect()]
    assert ranked == ["00420", "123456", "10100", "30300", "40400", "50500"]
    points = {r.cbsa for r in growth.growth_points(table).collect()}
    assert points == {"00420", "10100", "123456", "30300"}


def test_growth_on_low_bound(view):
    rows = by_key(growth.growth_table(view, "low"), "cbsa")
    assert rows["00420"]["debt_years"] == 0 and rows["00420"]["debt_cagr"] is None
    assert close(rows["10100"]["debt_cagr"], 6 ** 0.5 - 1)


def test_top_entities(view):
    top = [r.cbsa for r in reports.top_entities(view, 3).orderBy("position").collect()]
    assert top == ["00420", "10100", "50500"]


def test_missing_columns_are_all_named(spark):
    header_only = "row_id,year,qtr,low,NAME\n"
    with pytest.raises(MissingColumnsError) as error:
        load_panel(spark, write_csv(header_only), fmt="csv")
    assert error.value.missing == ["cbsa", "high", "POPESTIMATE2022"]


def test_optional_columns_may_be_absent(spark):
    text = "row_id,year,qtr,cbsa,low,high,NAME,POPESTIMATE2022\n1,2020,1,7,1,3,\"A, B\",10\n"
    panel = load_panel(spark, write_csv(text), fmt="csv")
    assert "LSAD" not in panel.columns and "POPESTIMATE2020" not in panel.columns
    row = growth.growth_table(filters.default_view(panel)).collect()[0]
    assert row.cbsa == "00007" and row.pop_2020 is None and row.pop_cagr is None


def test_empty_delivery_gives_empty_typed_reports(spark):
    text = "row_id,year,qtr,cbsa,low,high,NAME,LSAD,POPESTIMATE2020,POPESTIMATE2021,POPESTIMATE2022\n"
    panel = load_panel(spark, write_csv(text), fmt="csv")
    table = growth.growth_table(filters.default_view(panel))
    assert table.count() == 0
    assert table.columns == list(growth.GROWTH_COLUMNS)
    assert growth.percent_table(table).count() == 0
    row = reports.overview(panel).collect()[0]
    assert (row.rows, row.areas) == (0, 0)


def test_empty_choices(view):
    assert filters.filter_period(view, quarters=[]).count() == 0
    labelled = filters.with_labels(view)
    assert filters.filter_entities(labelled, []).count() == labelled.count()
    table = growth.growth_table(view)
    assert filters.filter_buckets(table, []).count() == 0
    assert filters.filter_buckets(table, None).count() == table.count()


def test_doubled_quotes_and_one_code_under_two_names(spark):
    # Made-up names: a quoted comma, doubled quotes and a renamed area.
    text = (
        "row_id,year,qtr,cbsa,low,high,NAME,POPESTIMATE2022\n"
        '1,2020,1,11,1,1,"Oak ""North"", DD",5\n'
        '2,2021,1,11,2,2,"Oak Town, DD",5\n'
    )
    panel = load_panel(spark, write_csv(text), fmt="csv")
    names = [r.COUNTY for r in panel.orderBy("row_id").collect()]
    assert names == ['Oak "North"', "Oak Town"]
    labelled = filters.with_labels(filters.default_view(panel))
    assert labelled.select("cbsa_label").distinct().count() == 2
    assert growth.growth_table(filters.default_view(panel)).count() == 1


def test_selection_as_a_table_matches_a_list(spark, view):
    labelled = filters.with_labels(view)
    chosen = ["Alder (AA) — 10100", "Fir (BB) — 123456"]
    as_list = sorted(r.row_id for r in filters.filter_entities(labelled, chosen).collect())
    table = spark.createDataFrame([(label,) for label in chosen], "label string")
    as_table = sorted(r.row_id for r in filters.filter_entities(labelled, table).collect())
    assert as_list == as_table == [1, 2, 10, 11, 12]


def test_period_filters_one_side_at_a_time(view):
    years_only = sorted(r.row_id for r in filters.filter_period(view, years=(2021, 2022)).collect())
    assert years_only == [1, 4, 7, 9, 12, 15]
    quarters_only = sorted(r.row_id for r in filters.filter_period(view, quarters=[3, 4]).collect())
    assert quarters_only == [6, 15]


def test_growth_between_fixed_quarters(view):
    rows = by_key(growth.growth_between(view, (2020, 1), (2021, 1)), "cbsa")
    assert set(rows) == {"50500", "123456"}
    assert rows["123456"]["debt_start"] == 1 and rows["123456"]["debt_end"] == 2
    assert close(rows["123456"]["debt_cagr"], 1.0) and rows["123456"]["debt_years"] == 1.0
    assert rows["50500"]["debt_start"] == 0 and rows["50500"]["debt_cagr"] is None


def test_quoted_line_break_with_multiline(spark):
    # Made-up delivery whose name field holds a quoted line break.
    text = 'row_id,year,qtr,cbsa,low,high,NAME,POPESTIMATE2022\n1,2020,1,5,1,3,"Two\nLines, EE",10\n'
    panel = load_panel(spark, write_csv(text), fmt="csv", multiline=True)
    row = panel.collect()[0]
    assert panel.count() == 1 and row.COUNTY == "Two\nLines" and row.STATE == "EE"
