"""Geographic and yearly rollups of the panel and of the growth table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import cagr, finite
from panelkit.operators.growth import endpoint_struct, years_between
from panelkit.operators.ordering import top_k_per_group


def state_quarter_rollup(view: DataFrame) -> DataFrame:
    """Per (STATE, year, qtr): rows, distinct areas, mean finite midpoint, extreme bounds.

    A null state forms its own group.
    """
    mid_ok = finite("mid")
    return view.groupBy("STATE", "year", "qtr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cbsa").alias("areas"),
        F.avg(F.when(mid_ok, F.col("mid"))).alias("mid_mean"),
        F.min("low").alias("low_min"),
        F.max("high").alias("high_max"),
    )


def yearly_mid_change(view: DataFrame) -> DataFrame:
    """Per (cbsa, year): mean midpoint, distinct quarters, change from the previous calendar year.

    Rows are first reduced to one per area and year (partially in every task),
    so the look-back runs over a handful of yearly rows per area.
    """
    rows = view.where(F.col("cbsa").isNotNull() & finite("mid"))
    yearly = rows.groupBy("cbsa", "year").agg(
        F.avg("mid").alias("mid_mean"), F.count_distinct("qtr").alias("quarters")
    )
    w = Window.partitionBy("cbsa").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_mean = F.lag("mid_mean").over(w)
    usable = (prev_year == F.col("year") - 1) & (prev_mean > 0)
    return yearly.select(
        "cbsa",
        "year",
        "mid_mean",
        F.col("quarters").cast("bigint"),
        F.when(usable, F.col("mid_mean") / prev_mean - F.lit(1.0)).alias("change"),
    )


def state_bucket_counts(growth: DataFrame) -> DataFrame:
    """Areas per (first-row state, quadrant); expects `growth_with_attributes` output."""
    return growth.groupBy("state", "bucket").agg(F.count(F.lit(1)).alias("areas"))


def lsad_bucket_counts(growth: DataFrame) -> DataFrame:
    """Areas per (first-row area kind, quadrant); expects `growth_with_attributes` output."""
    return growth.groupBy("lsad", "bucket").agg(F.count(F.lit(1)).alias("areas"))


def state_growth_summary(growth: DataFrame) -> DataFrame:
    """Per state: areas, mean debt and population rates, areas where debt outgrows population."""
    return growth.groupBy("state").agg(
        F.count(F.lit(1)).alias("areas"),
        F.avg("debt_cagr").alias("debt_rate_mean"),
        F.avg("pop_cagr").alias("pop_rate_mean"),
        F.count(F.when(F.col("gap_debt_minus_pop") > 0, F.lit(1))).alias("diverging"),
    )


def state_divergence_leaders(growth: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k areas with the largest debt-minus-population gap, ties by code."""
    rated = growth.where(F.col("gap_debt_minus_pop").isNotNull())
    order = [F.col("gap_debt_minus_pop").desc(), F.col("cbsa").asc()]
    leaders = top_k_per_group(rated, ["state"], order, k)
    return leaders.select("state", "position", "cbsa", "gap_debt_minus_pop")


def range_growth_spread(view: DataFrame) -> DataFrame:
    """Per area: growth of the low and of the high bound and their difference.

    Both series' endpoints come out of one grouped aggregation: each endpoint
    struct only sees rows where its own bound is present.  An area appears
    when either series exists.
    """
    rows = view.where(F.col("cbsa").isNotNull())

    def ends(metric: str):
        present = F.col(metric).isNotNull()
        struct = endpoint_struct(rows, metric, ())
        return (
            F.min(F.when(present, struct)).alias(f"s_{metric}"),
            F.max(F.when(present, struct)).alias(f"e_{metric}"),
        )

    per_key = rows.groupBy("cbsa").agg(*ends("low"), *ends("high"))

    def rate(metric: str):
        s, e = f"s_{metric}", f"e_{metric}"
        return cagr(f"{s}.value", f"{e}.value", years_between(s, e))

    rates = per_key.where(F.col("s_low").isNotNull() | F.col("s_high").isNotNull()).select(
        "cbsa", rate("low").alias("low_cagr"), rate("high").alias("high_cagr")
    )
    return rates.withColumn("spread", F.col("high_cagr") - F.col("low_cagr"))


def approx_distinct_areas(view: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct areas per state, within a few percent of the exact count.

    One HyperLogLog sketch per state, of at most 2**`log_size` buckets; a state
    without codes has 0.  A null state is its own group.
    """
    sketch = F.hll_sketch_agg("cbsa", log_size)
    estimate = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return view.groupBy("STATE").agg(estimate.alias("areas_approx"))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_gap_quantiles(growth: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the growth gap (rank error about 1/accuracy)."""
    rated = growth.where(F.col("gap_debt_minus_pop").isNotNull())
    quantiles = rated.agg(
        F.percentile_approx("gap_debt_minus_pop", list(DECILES), accuracy).alias("values")
    )
    paired = quantiles.where(F.col("values").isNotNull()).select(
        F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]), F.col("values")).alias("pairs")
    )
    return paired.select(F.inline("pairs")).toDF("q", "value")


def approx_state_median_mid(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (STATE, year): finite midpoints counted and their approximate median."""
    rows = view.where(finite("mid"))
    return rows.groupBy("STATE", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("mid", 0.5, accuracy).alias("median_mid"),
    )


def quarter_rollup(view: DataFrame) -> DataFrame:
    """Per (year, qtr) across the whole panel: rows, areas, states, mean finite midpoint, extreme bounds."""
    return view.groupBy("year", "qtr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cbsa").alias("areas"),
        F.count_distinct("STATE").alias("states"),
        F.avg(F.when(finite("mid"), F.col("mid"))).alias("mid_mean"),
        F.min("low").alias("low_min"),
        F.max("high").alias("high_max"),
    )
