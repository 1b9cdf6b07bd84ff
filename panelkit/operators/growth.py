"""Per-area growth: series endpoints, compound annual rates, quadrants and rankings.

An area's first and last observations are found by a number that packs time order
and row id.  Rows are grouped in a hash table first, in every task before the
exchange, so an area that holds a large share of all rows still sends only a few
groups per task.  These are then reduced to the smallest and largest struct per
area, which carry the fields needed downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import (
    MISSING_TEXT,
    cagr,
    entity_name,
    fractional_year,
    growth_bucket,
    growth_gap,
    percent,
    period_label,
    population_column,
    round_half_even,
    time_order,
)
from panelkit.operators.ordering import with_position

GROWTH_COLUMNS = (
    "CBSA_NAME",
    "cbsa",
    "debt_start",
    "debt_end",
    "debt_years",
    "debt_cagr",
    "pop_2020",
    "pop_2022",
    "pop_cagr",
    "bucket",
    "gap_debt_minus_pop",
)

# Fields carried by the endpoint structs besides the sort key and the value.
_NAME_FIELDS = ("COUNTY", "STATE", "LSAD", "POPESTIMATE2020", "POPESTIMATE2022")
_START_FIELDS = ("period", *_NAME_FIELDS)
_END_FIELDS = ("period",)

# More than any row id, so that an earlier quarter always comes first.
_ROW_IDS = Decimal(10**19)

_DOUBLE_FIELDS = ("POPESTIMATE2020", "POPESTIMATE2021", "POPESTIMATE2022")


def _field(panel: DataFrame, name: str) -> Column:
    if name in panel.columns:
        return F.col(name)
    kind = "double" if name in _DOUBLE_FIELDS else "string"
    return F.lit(None).cast(kind)


def endpoint_struct(panel: DataFrame, metric: str, fields: Sequence[str]) -> Column:
    """Struct ordered by (time order, row id) that carries the value and `fields`."""
    return F.struct(
        time_order("year", "qtr").alias("t"),
        F.col("row_id").alias("row_id"),
        F.col("year").alias("year"),
        F.col("qtr").alias("qtr"),
        F.col(metric).cast("double").alias("value"),
        *[_field(panel, f).alias(f) for f in fields],
    )


def series_rows(view: DataFrame, metric: str = "mid") -> DataFrame:
    """Rows that enter a growth series: a known area and a present measure."""
    return view.where(F.col("cbsa").isNotNull() & F.col(metric).isNotNull())


def endpoints(view: DataFrame, metric: str = "mid", keep: Column | None = None) -> DataFrame:
    """Per area: first row `s`, last row `e` and the number of observations.

    Expects the default view (or a narrower one): rows carry a year and a
    quarter.  Repeated periods are broken by row id, the smaller one first.

    With `keep`, rows are not filtered before grouping; the condition (plus
    a present code and measure) is folded into the aggregates and areas
    without a kept row are dropped afterwards.  Use this when the input is
    an expensive projection that a pushed-down filter would evaluate twice,
    as in a stream of raw text.
    """
    if keep is None:
        return hashed_endpoints(series_rows(view, metric), metric)
    kept = keep & F.col("cbsa").isNotNull() & F.col(metric).isNotNull()
    grouped = view.groupBy("cbsa").agg(
        F.min(F.when(kept, endpoint_struct(view, metric, _START_FIELDS))).alias("s"),
        F.max(F.when(kept, endpoint_struct(view, metric, _END_FIELDS))).alias("e"),
        F.count(F.when(kept, F.lit(1))).alias("observations"),
    )
    return grouped.where(F.col("s").isNotNull())


def hashed_endpoints(
    rows: DataFrame, metric: str, names: Sequence[str] = _NAME_FIELDS, added: bool = False
) -> DataFrame:
    """The endpoints of `rows` without sorting them; `s` carries the fields in `names`.

    Spark aggregates structs and text by sorting all rows of a task, but numbers
    in a hash table.  So time order and row id are packed into one number, and
    rows are first grouped with their names and estimates, which hardly change
    within an area.  Only those few groups per area are compared as structs.

    With `added`, rows without a row id come last within their quarter instead of
    first, and `source` holds the `names` of the area's first row that has one
    (null if no row has).
    """
    unnumbered = F.lit(_ROW_IDS - 1 if added else -1)
    order = time_order("year", "qtr").cast("decimal(19,0)") * F.lit(_ROW_IDS) + F.coalesce("row_id", unnumbered)
    numbers = {"row_id": F.col("row_id"), "year": F.col("year"), "qtr": F.col("qtr"), "value": F.col(metric).cast("double")}
    slim = rows.select("cbsa", *[_field(rows, f).alias(f) for f in names], order.alias("_order"), *[c.alias(f"_{n}") for n, c in numbers.items()])
    numbered = [F.min(F.when(F.col("_row_id").isNotNull(), F.col("_order"))).alias("_first")] if added else []
    groups = slim.groupBy("cbsa", *names).agg(
        F.min("_order").alias("_s"),
        F.max("_order").alias("_e"),
        *[F.min_by(f"_{n}", "_order").alias(f"_s_{n}") for n in numbers],
        *[F.max_by(f"_{n}", "_order").alias(f"_e_{n}") for n in numbers],
        F.count(F.lit(1)).alias("_rows"),
        *numbered,
    )

    def end(side: str, fields: Sequence[str]) -> Column:
        year, qtr = F.col(f"_{side}_year"), F.col(f"_{side}_qtr")
        return F.struct(
            F.col(f"_{side}").alias("order"),
            *[F.col(f"_{side}_{n}").alias(n) for n in numbers],
            period_label(year, qtr).alias("period"),
            *[F.col(f) for f in fields],
        )

    source = [F.min(F.when(F.col("_first").isNotNull(), F.struct("_first", *names))).alias("source")] if added else []
    return groups.groupBy("cbsa").agg(
        F.min(end("s", names)).alias("s"), F.max(end("e", ())).alias("e"), F.sum("_rows").alias("observations"), *source
    )


def years_between(s: str = "s", e: str = "e") -> Column:
    return fractional_year(f"{e}.year", f"{e}.qtr") - fractional_year(f"{s}.year", f"{s}.qtr")


def growth_from_endpoints(ends: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Project the growth table from per-area endpoint structs `s` and `e`.

    `extra` columns (expressions over `s`, `e` or the key) follow the growth columns.
    """
    debt_years = years_between()
    debt_cagr = cagr("s.value", "e.value", debt_years)
    pop_cagr = cagr("s.POPESTIMATE2020", "s.POPESTIMATE2022", F.lit(2.0))
    staged = ends.select(
        entity_name("s.COUNTY", "s.STATE").alias("CBSA_NAME"),
        F.col("cbsa"),
        F.col("s.value").alias("debt_start"),
        F.col("e.value").alias("debt_end"),
        debt_years.alias("debt_years"),
        debt_cagr.alias("debt_cagr"),
        F.col("s.POPESTIMATE2020").alias("pop_2020"),
        F.col("s.POPESTIMATE2022").alias("pop_2022"),
        pop_cagr.alias("pop_cagr"),
        *extra,
    )
    extra_names = staged.columns[len(GROWTH_COLUMNS) - 2 :]
    return staged.select(
        *GROWTH_COLUMNS[:-2],
        growth_bucket("debt_cagr", "pop_cagr").alias("bucket"),
        growth_gap("debt_cagr", "pop_cagr").alias("gap_debt_minus_pop"),
        *extra_names,
    )


def growth_table(view: DataFrame, metric: str = "mid") -> DataFrame:
    """One row per area: debt and population growth, their gap and quadrant.

    Debt growth runs from the area's first to its last observed quarter of
    `metric`; population growth from the first row's 2020 to 2022 estimates
    over a fixed two years.  A single observation keeps its row with 0 years
    and a null rate.
    """
    return growth_from_endpoints(endpoints(view, metric))


def growth_with_attributes(view: DataFrame, metric: str = "mid") -> DataFrame:
    """The growth table plus the first row's state and area kind (`state`, `lsad`)."""
    return growth_from_endpoints(
        endpoints(view, metric),
        extra=[
            F.coalesce(F.col("s.STATE"), F.lit(MISSING_TEXT)).alias("state"),
            F.coalesce(F.col("s.LSAD"), F.lit(MISSING_TEXT)).alias("lsad"),
        ],
    )


def series_endpoints(view: DataFrame, metric: str = "mid") -> DataFrame:
    """Per area: first and last observed row ids and periods, values and years between."""
    ends = endpoints(view, metric)
    return ends.select(
        "cbsa",
        F.col("s.row_id").alias("start_row_id"),
        F.col("e.row_id").alias("end_row_id"),
        F.col("s.period").alias("start_period"),
        F.col("e.period").alias("end_period"),
        F.col("s.value").alias("debt_start"),
        F.col("e.value").alias("debt_end"),
        years_between().alias("debt_years"),
        F.col("observations"),
    )


def population_growth(growth: DataFrame) -> DataFrame:
    return growth.select("cbsa", "pop_2020", "pop_2022", "pop_cagr")


def bucket_counts(growth: DataFrame) -> DataFrame:
    """Areas per quadrant, largest first; empty quadrants are omitted.

    The grouped result has at most one row per quadrant label, so numbering
    it in a single task is bounded.
    """
    counts = growth.groupBy("bucket").agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("bucket").asc())
    return counts.select(
        F.row_number().over(order).cast("int").alias("position"), "bucket", "count"
    )


RANK_COLUMNS = {"gap": "gap_debt_minus_pop", "debt": "debt_cagr", "pop": "pop_cagr"}


def rank_order(by: str = "gap") -> list[Column]:
    """Descending by the chosen rate with nulls last, ties by area code."""
    column = RANK_COLUMNS.get(by, by)
    return [F.col(column).desc_nulls_last(), F.col("cbsa").asc()]


def rank_growth(growth: DataFrame, by: str = "debt") -> DataFrame:
    """Every growth row with its rank by the chosen rate; no limit."""
    column = RANK_COLUMNS.get(by, by)
    ranked = with_position(growth, rank_order(by), dtype="bigint")
    return ranked.select("position", "cbsa", "bucket", column)


PERCENT_COLUMNS = (
    "position",
    "CBSA_NAME",
    "cbsa",
    "bucket",
    "debt_cagr_pct",
    "pop_cagr_pct",
    "debt_minus_pop_pp",
    "debt_years",
    "pop_2020",
    "pop_2022",
)


def percent_table(growth: DataFrame, by: str = "gap") -> DataFrame:
    """The displayed growth table: ranked on unrounded rates, shown in percent to 2 places."""
    ranked = with_position(growth, rank_order(by), dtype="int")
    shown = ranked.withColumns(
        {
            "debt_cagr_pct": round_half_even(percent("debt_cagr")),
            "pop_cagr_pct": round_half_even(percent("pop_cagr")),
            "debt_minus_pop_pp": round_half_even(percent("gap_debt_minus_pop")),
        }
    )
    return shown.select(*PERCENT_COLUMNS)


def growth_points(growth: DataFrame) -> DataFrame:
    """Scatter points: areas with both rates, rates in percent, unrounded."""
    both = growth.where(F.col("debt_cagr").isNotNull() & F.col("pop_cagr").isNotNull())
    return both.select(
        "cbsa",
        "CBSA_NAME",
        "bucket",
        percent("debt_cagr").alias("debt_cagr_pct"),
        percent("pop_cagr").alias("pop_cagr_pct"),
        percent("gap_debt_minus_pop").alias("gap_pp"),
    )


def focus_entity(points: DataFrame, name: str | None = None) -> DataFrame:
    """Points whose name matches exactly; the one with the smallest code is highlighted.

    Without a name, the name carried by the most points is used (ties by the
    smallest name).  One aggregate per name gives both the counts and each
    name's smallest code; the single chosen row is broadcast onto the points.
    """
    per_name = points.groupBy("CBSA_NAME").agg(
        F.count(F.lit(1)).alias("_points"), F.min("cbsa").alias("_first")
    )
    if name is None:
        chosen = per_name.orderBy(F.col("_points").desc(), F.col("CBSA_NAME").asc()).limit(1)
    else:
        chosen = per_name.where(F.col("CBSA_NAME") == F.lit(name))
    marked = points.join(F.broadcast(chosen.select("CBSA_NAME", "_first")), "CBSA_NAME")
    return marked.select(
        "cbsa",
        "CBSA_NAME",
        "bucket",
        "debt_cagr_pct",
        "pop_cagr_pct",
        "gap_pp",
        (F.col("cbsa") == F.col("_first")).alias("highlighted"),
    )


def growth_between(
    view: DataFrame,
    start: tuple[int, int],
    end: tuple[int, int],
    metric: str = "mid",
) -> DataFrame:
    """Per area present in both quarters: growth of the measure from `start` to `end`.

    Unlike the growth table, whose endpoints are each area's own first and
    last observations, every area is measured over the same two quarters, so
    rates compare like with like.  A repeated start quarter uses its smallest
    row id and a repeated end quarter its largest, as in the growth table.
    """
    (y0, q0), (y1, q1) = start, end
    rows = series_rows(view, metric)
    at_start = (F.col("year") == y0) & (F.col("qtr") == q0)
    at_end = (F.col("year") == y1) & (F.col("qtr") == q1)
    point = F.struct(F.col("row_id"), F.col(metric).cast("double").alias("value"))
    ends = rows.where(at_start | at_end).groupBy("cbsa").agg(
        F.min(F.when(at_start, point)).alias("s"), F.max(F.when(at_end, point)).alias("e")
    )
    years = F.lit(float(y1 + (q1 - 1) / 4 - (y0 + (q0 - 1) / 4)))
    both = ends.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    return both.select(
        "cbsa",
        F.lit(f"{y0}-Q{q0}").alias("start_period"),
        F.lit(f"{y1}-Q{q1}").alias("end_period"),
        F.col("s.value").alias("debt_start"),
        F.col("e.value").alias("debt_end"),
        years.alias("debt_years"),
        cagr("s.value", "e.value", years).alias("debt_cagr"),
    )


def quadrant_moves(view: DataFrame, before: tuple[int, int] = (2020, 2021), after: tuple[int, int] = (2021, 2022)) -> DataFrame:
    """Areas observed in both windows, with their growth quadrant in each.

    A window's population growth runs between the estimates of its two years.
    Only its direction counts here, so the number of years does not matter.
    """

    def quadrants(window: tuple[int, int], name: str) -> DataFrame:
        start, end = (F.col(population_column(year)) for year in window)
        rows = view.where(F.col("year").between(*window))
        shifted = rows.withColumns({"POPESTIMATE2020": start, "POPESTIMATE2022": end})
        return growth_table(shifted).select("cbsa", F.col("bucket").alias(name))

    both = quadrants(before, "bucket_before").join(quadrants(after, "bucket_after"), "cbsa")
    return both.withColumn("moved", F.col("bucket_before") != F.col("bucket_after"))
