"""Next-quarter forecast of each area's debt midpoint from its own history.

Each area's quarterly series (repeated periods averaged) is fitted with an
ordinary least-squares line over the quarter number, whatever its length: the
forecast is the mean value plus the slope times the distance from the mean
quarter, and a history without a slope (a single quarter) stays flat.  The
fit needs only sums, which are combined partially in every task, so an area
with a very large share of the rows never gathers its rows in one place.

An area is a code within a state, since the balance-of-state code stands for
a different area in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import finite, period_label, quarter_number

# Quarter numbers are centred on the first quarter of 2000 to keep sums small.
_ORIGIN = 2000 * 4 + 1

AREA = ("cbsa", "STATE")


def quarterly_series(view: DataFrame, metric: str = "mid") -> DataFrame:
    """One row per (cbsa, STATE, year, qtr) with the mean of the measure, quarters 1-4 only."""
    rows = view.where(
        F.col("cbsa").isNotNull() & finite(metric) & F.col("qtr").between(1, 4)
    )
    return rows.groupBy(*AREA, "year", "qtr").agg(F.avg(metric).alias("y")).withColumn(
        "x", (quarter_number("year", "qtr") - F.lit(_ORIGIN)).cast("double")
    )


def _line(x: Column | str) -> Column:
    """The fitted line at `x`, from the aggregates of `_fit`."""
    return F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))


def _fit() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.max(F.struct("x", "year", "qtr", "y")).alias("last"),
    ]


def forecast_next_quarter(view: DataFrame, metric: str = "mid") -> DataFrame:
    """Per area: last observed quarter and value, fitted slope, forecast for the next quarter."""
    fitted = quarterly_series(view, metric).groupBy(*AREA).agg(*_fit())
    # year*4 + qtr of the last quarter; the next quarter is (last // 4, last % 4 + 1).
    last_q = F.col("last.x").cast("bigint") + F.lit(_ORIGIN)
    residual = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return fitted.select(
        *AREA,
        period_label("last.year", "last.qtr").alias("last_period"),
        period_label(F.floor(last_q / 4), last_q % 4 + 1).alias("next_period"),
        F.col("n").alias("quarters"),
        F.col("last.y").alias("last_mid"),
        F.col("slope").alias("slope_per_quarter"),
        _line(F.col("last.x") + F.lit(1.0)).alias("forecast_mid"),
        F.when(F.col("n") > 2, F.sqrt(residual / (F.col("n") - F.lit(2.0)))).alias("fit_rmse"),
    )


def forecast_backtest(view: DataFrame, metric: str = "mid") -> DataFrame:
    """Per area: its last observed quarter held out and forecast from the earlier quarters.

    The line is the one of `forecast_next_quarter`, fitted on every quarter but
    the last and evaluated at the held-out quarter (which may lie several
    quarters after the history when the series has gaps).  Every area with an
    earlier quarter is included.  The naive forecast is the last earlier value;
    both absolute errors are given.
    """
    series = quarterly_series(view, metric)
    last = series.groupBy(*AREA).agg(F.max(F.struct("x", "year", "qtr", "y")).alias("held"))
    last = last.withColumnsRenamed({"cbsa": "_cbsa", "STATE": "_state"})
    same = (F.col("cbsa") == F.col("_cbsa")) & F.col("STATE").eqNullSafe(F.col("_state"))
    history = series.join(last, same).where(F.col("x") < F.col("held.x"))
    fitted = history.groupBy(*AREA).agg(*_fit(), F.first("held").alias("held"))
    forecast = _line(F.col("held.x"))
    return fitted.select(
        *AREA,
        period_label("held.year", "held.qtr").alias("held_out_period"),
        F.col("n").alias("history_quarters"),
        F.col("held.y").alias("actual_mid"),
        forecast.alias("forecast_mid"),
        F.col("last.y").alias("naive_mid"),
        F.abs(forecast - F.col("held.y")).alias("abs_error"),
        F.abs(F.col("last.y") - F.col("held.y")).alias("naive_abs_error"),
    )


# Quarters of history at which the fitted line and the last value count alike.
_EVEN_QUARTERS = 4


def _damped_line(target: Column, known: Column) -> Column:
    """Forecast for quarter `target` from the rows where `known`, between the line through the logarithms and the last value.

    A short history hardly tells its slope, so the line's weight grows with the number of quarters.
    """
    x, y = F.when(known, F.col("q").cast("double")), F.when(known, F.log("value"))
    n = F.count(y)
    line = F.avg(y) + F.coalesce(F.regr_slope(y, x), F.lit(0.0)) * (target - F.avg(x))
    last = F.log(F.max(F.when(known, F.struct("q", "value")))["value"])
    return F.exp((n * line + _EVEN_QUARTERS * last) / (n + _EVEN_QUARTERS))


def area_forecasts(values: DataFrame) -> DataFrame:
    """Next-quarter forecast of every area (STATE, cbsa) that has a value in the latest quarter of `values`.

    `values` has a positive value per area and quarter number `q`.  `held_forecast` forecasts the latest quarter
    itself from the earlier ones, for areas that also have the quarter before; `held_last` is that quarter's
    value.  Both are null for other areas.
    """
    latest = F.lit(values.agg(F.max("q")).head()[0]).cast("bigint")
    q = F.col("q")
    found = values.groupBy("STATE", "cbsa").agg(
        _damped_line(latest + 1, F.lit(True)).alias("forecast"),
        _damped_line(latest, q < latest).alias("held_forecast"),
        F.max(F.when(q == latest - 1, F.col("value"))).alias("held_last"),
        F.max(F.when(q == latest, F.col("value"))).alias("last"),
    )
    return found.where("last is not null").select(
        "STATE",
        "cbsa",
        period_label(F.floor(latest / 4).cast("bigint"), latest % 4 + 1).alias("period"),
        "last",
        "forecast",
        F.when(F.col("held_last").isNotNull(), F.col("held_forecast")).alias("held_forecast"),
        "held_last",
    )


def state_forecast(areas: DataFrame) -> DataFrame:
    """The area forecasts summed up per state, beside the same sums for the held-out quarter."""
    held = F.when(F.col("held_last").isNotNull(), F.col("last"))
    return areas.groupBy("STATE", "period").agg(
        F.count("*").alias("areas"),
        F.sum("last").alias("last_sum"),
        F.sum("forecast").alias("forecast"),
        F.sum("held_forecast").alias("held_forecast"),
        F.sum("held_last").alias("held_last"),
        F.sum(held).alias("held_actual"),
    )
