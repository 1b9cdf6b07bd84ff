"""Area names that are one typing error apart.

Two such names become equal once the right character is left out of one or both.
Every name is listed under all texts it can become that way, and names that meet
under one of them are compared in full, so no name is compared with a whole state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, at: Column, skip: int = 1) -> Column:
    """The text without `skip` characters from place `at` on, counted from 1."""
    return F.concat(F.left(text, at - 1), F.substring(text, at + skip, F.length(text)))


def _one_error(a: Column, b: Column) -> Column:
    """Whether one inserted, removed, replaced or swapped character turns `a` into `b`."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))

    def swapped(at: Column) -> Column:
        return F.concat(F.left(a, at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a))) == b

    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & F.exists(places, swapped))


def misspelled_names(panel: DataFrame) -> DataFrame:
    """Pairs of names within a state that one typing error separates.

    `suspect` is the name on fewer rows, on a tie the later one in code-point order.
    `shared_codes` counts the area codes found under both names: above 0 speaks for a
    misspelling, 0 for two places.
    """
    named = panel.where(F.col("NAME").isNotNull()).select(
        F.struct(F.col("STATE").isNull().alias("none"), F.coalesce("STATE", F.lit("")).alias("name")).alias("state"), "COUNTY", "cbsa"
    )
    codes = named.groupBy("state", "COUNTY", "cbsa").agg(F.count("*").alias("rows"))
    names = codes.groupBy("state", "COUNTY").agg(F.sum("rows").alias("rows"))
    county = F.col("COUNTY")
    shorter = F.when(
        F.length(county) > 0, F.transform(F.sequence(F.lit(1), F.length(county)), lambda at: F.xxhash64(_without(county, at)))
    )
    forms = F.array_distinct(F.concat(F.array(F.xxhash64(county)), F.coalesce(shorter, F.array().cast("array<bigint>"))))
    listed = names.select("state", "COUNTY", "rows", F.explode(forms).alias("form"))
    a, b = listed.alias("a"), listed.alias("b")
    met = a.join(b, (F.col("a.state") == F.col("b.state")) & (F.col("a.form") == F.col("b.form")) & (F.col("a.COUNTY") < F.col("b.COUNTY")))
    pairs = met.select(
        F.col("a.state").alias("state"),
        F.struct(F.col("a.rows").alias("rows"), F.col("a.COUNTY").alias("name")).alias("one"),
        F.struct(F.col("b.rows").alias("rows"), F.col("b.COUNTY").alias("name")).alias("other"),
    ).distinct()
    found = pairs.where(_one_error(F.col("one.name"), F.col("other.name")))
    fewer = F.col("one.rows") < F.col("other.rows")
    ordered = found.select(
        "state",
        F.when(fewer, F.col("one")).otherwise(F.col("other")).alias("suspect"),
        F.when(fewer, F.col("other")).otherwise(F.col("one")).alias("suggestion"),
    )
    known = codes.where("cbsa is not null").select("state", "COUNTY", "cbsa")
    left = known.withColumnsRenamed({"state": "_state", "COUNTY": "_county"})
    right = known.withColumnsRenamed({"state": "_state", "COUNTY": "_county", "cbsa": "_cbsa"})
    of_suspect = (F.col("state") == F.col("_state")) & (F.col("suspect.name") == F.col("_county"))
    of_suggestion = (F.col("state") == F.col("_state")) & (F.col("suggestion.name") == F.col("_county")) & (F.col("cbsa") == F.col("_cbsa"))
    with_codes = ordered.join(left, of_suspect, "left").drop("_state", "_county")
    shared = with_codes.join(right, of_suggestion, "left").groupBy("state", "suspect", "suggestion").agg(F.count("_cbsa").alias("shared_codes"))
    return shared.select(
        F.when(~F.col("state.none"), F.col("state.name")).alias("STATE"),
        F.col("suspect.name").alias("suspect"),
        F.col("suggestion.name").alias("suggestion"),
        F.col("suspect.rows").alias("suspect_rows"),
        F.col("suggestion.rows").alias("suggestion_rows"),
        "shared_codes",
    )
