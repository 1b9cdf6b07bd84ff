"""What goes along with debt growth: least squares over all areas, with one level per area kind.

The levels are taken out first: within a kind, deviations from its means give the
two slopes, and the means then give each kind's level.  All of it follows from sums per
kind that every task adds up on its own, so neither the number of areas nor that of
kinds matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slopes are not unique if the terms move together up to this share of their own spread.
_DEPENDENT = 1e-10


def debt_growth_drivers(growth: DataFrame) -> DataFrame:
    """Terms that explain debt growth in percent, from a growth table with `lsad`.

    Terms: intercept, pop_cagr_pct, log_pop_2022 and one `lsad=` term per area
    kind but the most common one.  Columns: term, coefficient, std_error and
    areas.  Without a unique solution, or without more areas than terms, there are no rows.
    """
    rows = growth.where("debt_cagr is not null and pop_cagr is not null").select(
        "lsad",
        (F.col("debt_cagr") * 100).alias("y"),
        (F.col("pop_cagr") * 100).alias("a"),
        F.log("pop_2022").alias("b"),
    )
    pairs = ("aa", "ab", "bb", "ay", "by", "yy")
    kinds = rows.groupBy("lsad").agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in "aby"],
        *[(F.covar_pop(left, right) * F.count("*")).alias(f"{left}{right}") for left, right in pairs],
        *[(F.var_pop(c) + F.avg(c) * F.avg(c)).alias(f"size_{c}") for c in "ab"],
    )
    # One row per kind of area from here on.
    everything = Window.partitionBy(F.lit(0))
    first = Window.partitionBy(F.lit(0)).orderBy(F.col("n").desc(), "lsad").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = kinds.select(
        "lsad",
        "n",
        *[f"mean_{c}" for c in "aby"],
        *[F.sum(p).over(everything).alias(p) for p in pairs],
        *[F.sum(F.col(f"size_{c}") * F.col("n")).over(everything).alias(f"size_{c}") for c in "ab"],
        F.sum("n").over(everything).alias("areas"),
        (F.count("*").over(everything) + 2).alias("terms"),
        F.first(F.struct("lsad", "n", "mean_a", "mean_b", "mean_y")).over(first).alias("base"),
    )
    aa, ab, bb, ay, by, yy = (F.col(p) for p in pairs)
    spread = aa * bb - ab * ab
    unique = (
        (aa > _DEPENDENT * F.col("size_a")) & (bb > _DEPENDENT * F.col("size_b")) & (spread > _DEPENDENT * aa * bb)
    )
    solved = sums.where(unique & (F.col("areas") > F.col("terms"))).withColumns(
        {"slope_a": (bb * ay - ab * by) / spread, "slope_b": (aa * by - ab * ay) / spread, "spread": spread}
    )
    left_over = F.greatest(yy - F.col("slope_a") * ay - F.col("slope_b") * by, F.lit(0.0))
    solved = solved.withColumn("variance", left_over / (F.col("areas") - F.col("terms")))

    def term(name: Column, value: Column, spread_of: Column) -> Column:
        return F.struct(name.alias("term"), value.alias("coefficient"), F.sqrt(F.col("variance") * spread_of).alias("std_error"))

    def moved(a: Column, b: Column) -> Column:
        """Variance, in units of the residual one, of the slopes' effect at (a, b)."""
        return (a * a * bb - 2 * a * b * ab + b * b * aa) / F.col("spread")

    def level(a: Column, b: Column, y: Column) -> Column:
        return y - F.col("slope_a") * a - F.col("slope_b") * b

    base = F.col("base")
    general = F.array(
        term(F.lit("intercept"), level(base["mean_a"], base["mean_b"], base["mean_y"]), 1 / base["n"] + moved(base["mean_a"], base["mean_b"])),
        term(F.lit("pop_cagr_pct"), F.col("slope_a"), bb / F.col("spread")),
        term(F.lit("log_pop_2022"), F.col("slope_b"), aa / F.col("spread")),
    )
    a, b, y = (F.col(f"mean_{c}") - base[f"mean_{c}"] for c in "aby")
    own = F.array(term(F.concat(F.lit("lsad="), "lsad"), level(a, b, y), 1 / F.col("n") + 1 / base["n"] + moved(a, b)))
    terms = F.when(F.col("lsad") == base["lsad"], general).otherwise(own)
    return solved.select(F.inline(terms), "areas").select("term", "coefficient", "std_error", "areas")
