"""Refreshing the panel's population columns from the population estimate file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import population_column
from panelkit.operators.growth import growth_from_endpoints, endpoints

REFRESHED_YEARS = (2020, 2021, 2022)
VINTAGES = (2022, 2023)


def newest_estimates(estimates: DataFrame) -> DataFrame:
    """Per area, the estimates of its highest vintage (repeated rows are copies)."""
    newest = F.struct(
        F.col("vintage"),
        *[F.col(population_column(y)).cast("double").alias(population_column(y)) for y in REFRESHED_YEARS],
    )
    per_key = estimates.groupBy("cbsa").agg(F.max(newest).alias("_src"))
    return per_key.select(
        "cbsa",
        F.col("_src.vintage").alias("vintage"),
        *[F.col(f"_src.{population_column(y)}").alias(f"_src_{y}") for y in REFRESHED_YEARS],
    )


def refresh_population(panel: DataFrame, estimates: DataFrame) -> DataFrame:
    """Panel rows with their 2020-2022 estimates taken from the newest vintage where present.

    The estimate side holds one row per area, so each task keeps its part of it
    in a hash table and the panel rows pass by unsorted; the rows of a very
    frequent code would not fit into memory for a sort.  Adaptive execution
    splits very large areas.
    """
    newest = newest_estimates(estimates).hint("shuffle_hash")
    joined = panel.join(newest, "cbsa", "left")
    replaced = {
        population_column(y): F.coalesce(F.col(f"_src_{y}"), F.col(population_column(y)))
        for y in REFRESHED_YEARS
        if population_column(y) in panel.columns
    }
    return joined.withColumns(replaced).drop(*[f"_src_{y}" for y in REFRESHED_YEARS])


def refreshed_growth(view: DataFrame, estimates: DataFrame, metric: str = "mid") -> DataFrame:
    """The growth table with population growth from the newest estimates.

    Only the first row's estimates enter population growth, and the newest
    vintage is the same for every row of an area, so the refresh is applied
    to one row per area after the aggregation instead of to every panel row.
    """
    ends = endpoints(view, metric)
    newest = newest_estimates(estimates).select("cbsa", "_src_2020", "_src_2022")
    joined = ends.join(newest, "cbsa", "left")
    s = F.col("s")
    refreshed = joined.withColumn(
        "s",
        s.withField("POPESTIMATE2020", F.coalesce(F.col("_src_2020"), s.getField("POPESTIMATE2020")))
        .withField("POPESTIMATE2022", F.coalesce(F.col("_src_2022"), s.getField("POPESTIMATE2022"))),
    )
    return growth_from_endpoints(refreshed.select("cbsa", "s", "e"))


def vintage_conflicts(estimates: DataFrame) -> DataFrame:
    """Areas and years where the 2022 and 2023 vintages give different non-null estimates."""
    def value(vintage: int, year: int):
        return F.max(F.when(F.col("vintage") == vintage, F.col(population_column(year))))

    per_key = estimates.groupBy("cbsa").agg(
        F.max(F.col("vintage") == VINTAGES[0]).alias("_has_old"),
        F.max(F.col("vintage") == VINTAGES[1]).alias("_has_new"),
        *[value(v, y).alias(f"v{v}_{y}") for v in VINTAGES for y in REFRESHED_YEARS],
    )
    both = per_key.where(F.col("_has_old") & F.col("_has_new"))
    pairs = ", ".join(
        f"{y}L, `v{VINTAGES[0]}_{y}`, `v{VINTAGES[1]}_{y}`" for y in REFRESHED_YEARS
    )
    stacked = both.selectExpr(
        "cbsa", f"stack({len(REFRESHED_YEARS)}, {pairs}) AS (year, v{VINTAGES[0]}, v{VINTAGES[1]})"
    )
    old, new = F.col(f"v{VINTAGES[0]}"), F.col(f"v{VINTAGES[1]}")
    differ = stacked.where(old.isNotNull() & new.isNotNull() & (old != new))
    return differ.select(
        "cbsa",
        F.col("year").cast("bigint"),
        old.cast("bigint").alias(f"v{VINTAGES[0]}"),
        new.cast("bigint").alias(f"v{VINTAGES[1]}"),
        (new - old).cast("bigint").alias("change"),
    )
