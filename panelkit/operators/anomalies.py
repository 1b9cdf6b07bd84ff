"""Flags for quarterly debt ranges that look implausible for their area.

Row-level checks (swapped, non-positive or infinite bounds) are plain column
expressions.  Context checks compare a row with its area: the range width
relative to the midpoint against the area's approximate median width, and
the midpoint against the area's previous observed quarter.  Both contexts are
computed at area or area-quarter grain first (partial aggregation, so a very
large area is reduced inside every task) and then joined back on the key.
An area is a code within a state, since the balance-of-state code stands for a
different area in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import finite, series_key

# A width this many times the area's median width counts as extreme.
WIDTH_FACTOR = 3.0

# A midpoint moving by more than this fraction from the previous quarter is a jump.
JUMP_FRACTION = 0.5


def range_anomaly_flags(
    view: DataFrame,
    width_factor: float = WIDTH_FACTOR,
    jump_fraction: float = JUMP_FRACTION,
    accuracy: int = 10000,
) -> DataFrame:
    """Every default-view row with a code, its context values and its flags."""
    rows = view.where(F.col("cbsa").isNotNull()).withColumn("series", series_key())
    low, high, mid = F.col("low"), F.col("high"), F.col("mid")
    width_ratio = F.when(
        finite(low) & finite(high) & finite(mid) & (mid > 0), (high - low) / mid
    )
    rows = rows.withColumn("width_ratio", width_ratio)

    per_area = rows.groupBy("series").agg(
        F.percentile_approx(F.abs("width_ratio"), 0.5, accuracy).alias("area_width_ratio")
    )
    per_period = rows.where(finite(mid)).groupBy("series", "year", "qtr").agg(
        F.avg("mid").alias("period_mid")
    )
    ordered = Window.partitionBy("series").orderBy("year", "qtr")
    previous = per_period.select(
        "series", "year", "qtr", F.lag("period_mid").over(ordered).alias("previous_mid")
    )
    joined = rows.join(per_area, "series", "left").join(previous, ["series", "year", "qtr"], "left")

    swapped = low.isNotNull() & high.isNotNull() & (low > high)
    nonpositive = (low <= 0) | (high <= 0)
    nonfinite = (F.abs(low) == float("inf")) | (F.abs(high) == float("inf"))
    extreme = (F.col("area_width_ratio") > 0) & (
        F.abs(F.col("width_ratio")) > F.col("area_width_ratio") * F.lit(width_factor)
    )
    prev = F.col("previous_mid")
    jump = finite(mid) & (prev > 0) & (F.abs(mid / prev - F.lit(1.0)) > F.lit(jump_fraction))
    flags = {
        "swapped": F.coalesce(swapped, F.lit(False)),
        "nonpositive": F.coalesce(nonpositive, F.lit(False)),
        "nonfinite": F.coalesce(nonfinite, F.lit(False)),
        "extreme_width": F.coalesce(extreme, F.lit(False)),
        "jump": F.coalesce(jump, F.lit(False)),
    }
    flagged = joined.withColumns(flags)
    any_flag = F.col("swapped")
    for name in ("nonpositive", "nonfinite", "extreme_width", "jump"):
        any_flag = any_flag | F.col(name)
    return flagged.select(
        "row_id",
        "cbsa",
        "year",
        "qtr",
        "low",
        "high",
        "mid",
        "width_ratio",
        "area_width_ratio",
        "previous_mid",
        *flags.keys(),
        any_flag.alias("flagged"),
    )
