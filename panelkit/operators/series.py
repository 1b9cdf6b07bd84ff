"""Shape of quarterly series: chained state indices, seasonal patterns and turning points.

Rows are first averaged per quarter, with partial aggregation in every task.
What is left is one short row per series and quarter, so the windows below see
a few dozen rows per series however many rows an area has in the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import finite, period_label, quarter_number
from panelkit.operators.filters import with_labels

# Two ways to split a series count as equally good when their errors differ by less than this.
SPLIT_TOLERANCE = 1e-9


def quarterly_values(view: DataFrame, *keys: str) -> DataFrame:
    """Mean midpoint `value` per `keys`, year and quarter, of rows with a finite midpoint above 0; `q` counts quarters."""
    rows = view.where(F.col("qtr").between(1, 4) & finite("mid") & (F.col("mid") > 0))
    means = rows.groupBy(*keys, "year", "qtr").agg(F.avg("mid").alias("value"))
    return means.withColumn("q", quarter_number("year", "qtr"))


def _at(distance: int, order) -> Column:
    """The value `distance` calendar quarters away, null if that quarter is missing."""
    return F.when(F.lag("q", -distance).over(order) == F.col("q") + distance, F.lag("value", -distance).over(order))


def state_debt_index(view: DataFrame) -> DataFrame:
    """Per state and quarter: a chained index of areas observed in this quarter and the one before.

    The link is the geometric mean of the areas' changes.  A quarter without
    any linked area starts a new chain at 100.
    """
    known = view.where(F.col("cbsa").isNotNull() & F.col("STATE").isNotNull())
    values = quarterly_values(known, "STATE", "cbsa")
    change = F.log(F.col("value") / _at(-1, Window.partitionBy("STATE", "cbsa").orderBy("q")))
    quarters = (
        values.withColumn("change", change)
        .groupBy("STATE", "year", "qtr", "q")
        .agg(F.count("*").alias("areas"), F.count("change").alias("linked"), F.avg("change").alias("step"))
    )
    so_far = Window.partitionBy("STATE").orderBy("q")
    chained = quarters.withColumn("chain", F.sum(F.col("step").isNull().cast("int")).over(so_far))
    within = Window.partitionBy("STATE", "chain").orderBy("q")
    level = F.exp(F.coalesce(F.sum("step").over(within), F.lit(0.0))) * F.lit(100.0)
    return chained.select(
        "STATE", "year", "qtr", "areas", "linked", F.exp("step").alias("link"), level.alias("debt_index")
    )


def seasonal_adjustment(view: DataFrame) -> DataFrame:
    """Per area label and quarter: the value, its centred yearly trend, the quarter's factor and the adjusted value.

    Factors need a ratio to the trend in each of the four quarters; they average 1.
    """
    values = quarterly_values(with_labels(view), "cbsa_label")
    order = Window.partitionBy("cbsa_label").orderBy("q")
    around = _at(-2, order) / 2 + _at(-1, order) + F.col("value") + _at(1, order) + _at(2, order) / 2
    ratios = values.withColumn("trend", around / 4).withColumn("ratio", F.col("value") / F.col("trend"))
    label = Window.partitionBy("cbsa_label")
    raw = [F.avg(F.when(F.col("qtr") == qtr, F.col("ratio"))).over(label) for qtr in (1, 2, 3, 4)]
    factors = ratios.withColumn("raw", F.array(*raw))
    mean = (F.col("raw")[0] + F.col("raw")[1] + F.col("raw")[2] + F.col("raw")[3]) / 4
    factor = F.get("raw", (F.col("qtr") - 1).cast("int")) / mean
    shown = factors.withColumn("factor", factor)
    return shown.select(
        "cbsa_label", "year", "qtr", "value", "trend", "factor", (F.col("value") / F.col("factor")).alias("adjusted")
    )


def growth_turning_points(view: DataFrame, least: int = 4) -> DataFrame:
    """Per area label: the quarter that best splits its series into two steady growth rates.

    Each part has at least `least` observed quarters and its own least-squares
    line through the logarithms; labels with fewer than twice as many quarters
    are left out.  Of equally good splits the earliest counts.
    """
    values = quarterly_values(with_labels(view), "cbsa_label")
    label = Window.partitionBy("cbsa_label")
    order = label.orderBy("q")
    numbered = values.select(
        "cbsa_label",
        "year",
        "qtr",
        "q",
        F.log("value").alias("y"),
        (F.col("q") - F.min("q").over(label)).cast("double").alias("x"),
        F.row_number().over(order).alias("n"),
        F.count("*").over(label).alias("quarters"),
    )
    parts = {
        "before": order.rowsBetween(Window.unboundedPreceding, -1),
        "after": order.rowsBetween(0, Window.unboundedFollowing),
    }
    fits = {f"{name}_{f.__name__}": f("y", "x").over(part) for name, part in parts.items() for f in _FIT}
    split = numbered.withColumns(fits).where((F.col("n") > least) & (F.col("quarters") - F.col("n") + 1 >= least))
    errors, growth = [], []
    for name in parts:
        sxx, sxy, syy = (F.col(f"{name}_{f.__name__}") for f in _FIT)
        errors.append(syy - sxy * sxy / sxx)
        growth.append((F.exp(4 * sxy / sxx) - 1).alias(f"growth_{name}"))
    tried = split.select("cbsa_label", "year", "qtr", "q", "quarters", *growth, (errors[0] + errors[1]).alias("error"))
    best = tried.where(F.col("quarters") >= 2 * least).withColumn("least_error", F.min("error").over(label))
    near = best.where(F.col("error") <= F.col("least_error") + SPLIT_TOLERANCE)
    turn = near.groupBy("cbsa_label").agg(
        F.min(F.struct("q", "year", "qtr", "growth_before", "growth_after", "quarters")).alias("t")
    )
    return turn.select(
        "cbsa_label",
        period_label("t.year", "t.qtr").alias("turn_period"),
        "t.growth_before",
        "t.growth_after",
        F.col("t.quarters").cast("bigint").alias("quarters"),
    )


_FIT = (F.regr_sxx, F.regr_sxy, F.regr_syy)
