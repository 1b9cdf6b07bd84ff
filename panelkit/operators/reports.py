"""Overview, filter choices, preview, explorer, top areas and per-capita views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import period_label, ratio_to_positive
from panelkit.operators.filters import drop_empty_ranges
from panelkit.operators.growth import endpoint_struct, series_rows
from panelkit.operators.ordering import top_k, with_position

# The nine display columns of the preview and trend tables.
DISPLAY_COLUMNS = ("year", "qtr", "cbsa", "COUNTY", "STATE", "low", "high", "mid", "POPESTIMATE2022")

# The twelve explorer columns, used when present.
EXPLORER_COLUMNS = (
    "year",
    "qtr",
    "cbsa",
    "COUNTY",
    "STATE",
    "low",
    "high",
    "mid",
    "LSAD",
    "POPESTIMATE2020",
    "POPESTIMATE2021",
    "POPESTIMATE2022",
)


def overview(panel: DataFrame, state: str | None = None) -> DataFrame:
    """Headline counts of the default view and the year range offered by the filters.

    `rows` and `areas` count the default view (optionally one state only);
    `year_min` and `year_max` span every row with a bound, whatever the state.
    One aggregate over one scan computes all four.
    """
    rows = drop_empty_ranges(panel)
    in_view = F.col("year").isNotNull() & F.col("qtr").isNotNull()
    if state is not None:
        in_view = in_view & (F.col("STATE") == F.lit(state))
    return rows.agg(
        F.count(F.when(in_view, F.lit(1))).cast("bigint").alias("rows"),
        F.count_distinct(F.when(in_view, F.col("cbsa"))).cast("bigint").alias("areas"),
        F.min("year").cast("bigint").alias("year_min"),
        F.max("year").cast("bigint").alias("year_max"),
    )


def filter_domains(panel: DataFrame) -> DataFrame:
    """The values the filters offer: sorted distinct years, quarters and states, year bounds.

    Values are de-duplicated by partial aggregation in every task before the
    final merge, so the merge only sees distinct values.
    """
    rows = drop_empty_ranges(panel)
    return rows.agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.sort_array(F.collect_set("qtr")).alias("quarters"),
        F.sort_array(F.collect_set("STATE")).alias("states"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )


def entity_options(labelled_view: DataFrame) -> DataFrame:
    """Distinct area labels in code-point order with their position."""
    labels = labelled_view.select("cbsa_label").distinct()
    return with_position(labels, [F.col("cbsa_label").asc()], dtype="int")


def first_labels(labelled_view: DataFrame, n: int = 3) -> list[str]:
    """The first n labels in code-point order (the default selection)."""
    labels = labelled_view.select("cbsa_label").distinct()
    return [row[0] for row in labels.orderBy("cbsa_label").limit(int(n)).collect()]


def preview(view: DataFrame, n: int = 50) -> DataFrame:
    """The first n rows in file order with the nine display columns."""
    cols = ["row_id"] + [c for c in DISPLAY_COLUMNS if c in view.columns]
    return top_k(view.select(*cols), [F.col("row_id").asc()], n, dtype="int")


def explorer_columns(view: DataFrame) -> list[str]:
    return [c for c in EXPLORER_COLUMNS if c in view.columns]


def explorer_rows(view: DataFrame) -> DataFrame:
    """Row id plus whichever explorer columns the panel carries."""
    return view.select("row_id", *explorer_columns(view))


def explorer_view(view: DataFrame) -> DataFrame:
    """Explorer rows numbered by year, quarter and area (text order, nulls last), then row id."""
    order = [
        F.col("year").asc_nulls_last(),
        F.col("qtr").asc_nulls_last(),
        F.col("cbsa").asc_nulls_last(),
        F.col("row_id").asc(),
    ]
    return with_position(explorer_rows(view), order, dtype="bigint")


def latest_rows(view: DataFrame, metric: str = "mid") -> DataFrame:
    """Per area, its last row by (time order, row id) among rows with the measure present."""
    rows = series_rows(view, metric)
    last = rows.groupBy("cbsa").agg(
        F.max(endpoint_struct(rows, metric, ("POPESTIMATE2022",))).alias("e")
    )
    return last.select(
        "cbsa",
        period_label("e.year", "e.qtr").alias("latest_period"),
        F.col("e.value").alias("latest_value"),
        F.col("e.POPESTIMATE2022").alias("latest_population"),
    )


def top_entities(view: DataFrame, n: int = 15, metric: str = "mid") -> DataFrame:
    """The n areas with the largest latest value, ties by code."""
    latest = latest_rows(view, metric).select(
        "cbsa", "latest_period", F.col("latest_value").alias(f"latest_{metric}")
    )
    order = [F.col(f"latest_{metric}").desc_nulls_last(), F.col("cbsa").asc()]
    return top_k(latest, order, n, dtype="int")


def per_capita(view: DataFrame) -> DataFrame:
    """Each bound and the midpoint divided by the 2022 population (null unless it is above 0)."""
    pop = "POPESTIMATE2022"
    return view.select(
        "row_id",
        "cbsa",
        ratio_to_positive("low", pop).alias("low_per_capita"),
        ratio_to_positive("high", pop).alias("high_per_capita"),
        ratio_to_positive("mid", pop).alias("mid_per_capita"),
    )


def per_capita_top_entities(view: DataFrame, n: int = 15) -> DataFrame:
    """The n areas with the largest latest midpoint per resident; null ratios are not ranked."""
    latest = latest_rows(view, "mid").select(
        "cbsa",
        "latest_period",
        ratio_to_positive("latest_value", "latest_population").alias("latest_mid_per_capita"),
    )
    ranked = latest.where(F.col("latest_mid_per_capita").isNotNull())
    order = [F.col("latest_mid_per_capita").desc(), F.col("cbsa").asc()]
    return top_k(ranked, order, n, dtype="int")
