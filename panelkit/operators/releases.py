"""Building a new release of the panel and showing what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import entity_name
from panelkit.operators.growth import growth_from_endpoints, hashed_endpoints
from panelkit.operators.population import refresh_population
from panelkit.operators.quality import recover_codes
from panelkit.operators.updates import apply_updates

ATTRIBUTES = ("NAME", "LSAD", "COUNTY", "STATE", "POPESTIMATE2020", "POPESTIMATE2021", "POPESTIMATE2022")
_COMPARED = ("debt_cagr", "pop_cagr", "gap_debt_minus_pop", "bucket")


def corrected_panel(panel: DataFrame, estimates: DataFrame) -> DataFrame:
    """The panel with the codes that names point to filled in and the newest population estimates."""
    found = recover_codes(panel).withColumn("cbsa", F.coalesce("cbsa", "recovered_cbsa"))
    return refresh_population(found.select(panel.columns), estimates).select(panel.columns)


def released_panel(corrected: DataFrame, winners: DataFrame) -> DataFrame:
    """The corrected panel with the feed's winners merged in.

    Name, kind and population of an added row are those of the area's first row with a
    period in the corrected panel, and null for areas new to it.
    """
    carried = [c for c in ATTRIBUTES if c in corrected.columns]
    return apply_updates(corrected, winners, carry=carried, sources=area_sources(corrected))


def area_sources(panel: DataFrame) -> DataFrame:
    """(cbsa, source): each area's first row with a period, whose name and population stand for the area."""
    dated = panel.where("cbsa is not null and year is not null and qtr is not null")
    carried = [c for c in ATTRIBUTES if c in panel.columns]
    return hashed_endpoints(dated, "mid", carried).select("cbsa", F.col("s").alias("source"))


def released_growth(released: DataFrame, corrected: DataFrame) -> DataFrame:
    """The growth table of a released panel; names and population come from `area_sources` of the corrected one."""
    rows = released.where("cbsa is not null and year is not null and qtr is not null and mid is not null")
    ends = hashed_endpoints(rows, "mid", (), added=True).drop("source")
    ends = ends.join(area_sources(corrected), "cbsa", "left")
    start = F.col("s")
    for field in ("COUNTY", "STATE", "POPESTIMATE2020", "POPESTIMATE2022"):
        start = start.withField(field, F.col(f"source.{field}"))
    named = F.when(F.col("source").isNotNull(), entity_name("source.COUNTY", "source.STATE")).alias("name")
    growth = growth_from_endpoints(ends.withColumn("s", start), extra=[named])
    return growth.withColumn("CBSA_NAME", F.col("name")).drop("name")


def growth_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each area's growth in two growth tables side by side, and whether it was added, dropped or kept."""

    def side(growth: DataFrame, name: str) -> DataFrame:
        renamed = [F.col(c).alias(f"{c}_{name}") for c in _COMPARED]
        return growth.select("cbsa", F.col("CBSA_NAME").alias(f"name_{name}"), F.lit(True).alias(f"in_{name}"), *renamed)

    both = side(before, "before").join(side(after, "after"), "cbsa", "full")
    dropped, added = F.col("in_after").isNull(), F.col("in_before").isNull()
    return both.select(
        "cbsa",
        F.when(dropped, F.col("name_before")).otherwise(F.col("name_after")).alias("CBSA_NAME"),
        F.when(added, "added").when(dropped, "dropped").otherwise("kept").alias("status"),
        *[f"{c}_{name}" for c in _COMPARED for name in ("before", "after")],
    )
