"""One document per area with everything the dashboard shows about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import finite, population_for_year, rebased
from panelkit.operators.growth import growth_with_attributes
from panelkit.operators.ordering import with_position


def ranked_in_state(areas: DataFrame, value: str) -> DataFrame:
    """Add `state_rank`, 1 + how many areas of the state have a larger `value`, and `state_areas`.

    All areas are put in one order by state and value, in ranges, so that a very
    large state is not ranked in one task.  Equal values share the place of their first.
    """
    placed = with_position(areas, ["state", F.col(value).desc_nulls_last(), "cbsa"], name="_at")
    states = placed.groupBy("state").agg(F.min("_at").alias("_begin"), F.count("*").alias("state_areas"))
    firsts = placed.groupBy("state", value).agg(F.min("_at").alias("_first")).where(F.col(value).isNotNull())
    ranked = placed.join(states, "state").join(firsts, ["state", value], "left")
    return ranked.withColumn("state_rank", F.col("_first") - F.col("_begin") + 1).drop("_at", "_begin", "_first")


def area_factsheets(view: DataFrame) -> DataFrame:
    """Growth, latest value, rank within the state and the indexed series of every area of the growth table.

    Of several rows of a quarter the one with the largest row id counts.  An area
    without a finite midpoint has an empty series and no latest value or rank.
    """
    known = view.where(F.col("cbsa").isNotNull() & finite("mid"))
    newest = F.max(F.struct("year", "qtr", "row_id", "period", "low", "high", "mid")).alias("newest")
    latest = known.groupBy("cbsa").agg(newest).select(
        "cbsa", F.col("newest.period").alias("latest_period"), F.col("newest.mid").alias("latest_mid")
    )
    population = population_for_year("year", view.columns).alias("population")
    quarters = known.groupBy("cbsa", "year", "qtr").agg(
        F.max(F.struct("row_id", "period", "low", "high", "mid", population)).alias("row")
    )
    entries = quarters.groupBy("cbsa").agg(F.sort_array(F.collect_list(F.struct("year", "qtr", "row"))).alias("entries"))
    first = F.get("entries", F.lit(0))["row"]["mid"]

    def shown(entry):
        row = entry["row"]
        index = rebased(row["mid"], first).alias("mid_index")
        return F.struct(*[row[c].alias(c) for c in ("period", "low", "high", "mid")], index, row["population"].alias("population"))

    series = entries.select("cbsa", F.transform("entries", shown).alias("series"))
    growth = growth_with_attributes(view).select(
        "cbsa", "CBSA_NAME", "state", "bucket", "debt_cagr", "pop_cagr", "gap_debt_minus_pop"
    )
    # Areas are ranked before their series are joined, so that these long arrays are neither sorted nor stored for it.
    ranked = ranked_in_state(growth.join(latest, "cbsa", "left"), "latest_mid")
    empty = F.array().cast(series.schema["series"].dataType)
    return ranked.join(series, "cbsa", "left").select(
        *growth.columns,
        "latest_period",
        "latest_mid",
        F.col("state_rank").cast("bigint"),
        F.col("state_areas").cast("bigint"),
        F.coalesce("series", empty).alias("series"),
    )
