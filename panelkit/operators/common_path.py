"""The movement that all areas share, and how strongly each area follows it.

Every area's logarithm is modelled as a level plus a sensitivity times one path that
all areas have in common.  For a given path, levels and sensitivities are plain
regressions, so only the path itself is searched for, by Newton's method.  What a step
needs are sums over areas for every two quarters; tasks add them up, and their size depends on
the number of quarters alone, never on that of areas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.store import store_table

MOST_STEPS = 100
PRECISION = 1e-12


def _centred(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rows less their mean over the quarters seen; 0 elsewhere."""
    mean = np.where(seen, values, 0.0).sum(axis=1) / seen.sum(axis=1)
    return np.where(seen, values - mean[:, None], 0.0)


def _products(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    own = _centred(values, seen)
    return own.T @ own


def _newton_terms(path: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Squared errors, their slope and their curvature along the path, in one row after another."""

    def terms(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
        own, shared = _centred(values, seen), _centred(np.broadcast_to(path, values.shape), seen)
        size = np.maximum((shared**2).sum(axis=1), np.finfo(float).tiny)
        strength = (shared * own).sum(axis=1) / size
        error = own - strength[:, None] * shared
        turn = (error - strength[:, None] * shared) / np.sqrt(size)[:, None]
        weight = strength**2
        curvature = np.diag(weight @ seen) - (seen * (weight / seen.sum(axis=1))[:, None]).T @ seen - turn.T @ turn
        first = np.zeros(len(path))
        first[0] = (error**2).sum()
        return np.vstack([first, strength @ error, curvature])

    return terms


def _summed(areas: DataFrame, begin: int, width: int, work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The matrices that `work` makes of many areas (rows) and quarters (columns), added up."""

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                values = np.full((len(frame), width), np.nan)
                rows = np.repeat(np.arange(len(frame)), frame["quarters"].map(len))
                values[rows, np.concatenate(frame["quarters"].to_list()) - begin] = np.concatenate(frame["logs"].to_list())
                part = work(values, ~np.isnan(values))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = areas.select("quarters", "logs").mapInPandas(add_up, "place int, value double")
    found = sums.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r["value"] for r in found]).reshape(-1, width)


def _find_path(areas: DataFrame, begin: int, width: int) -> np.ndarray:
    """The path with the smallest sum of squared errors, of length 1 and mean 0."""

    def unit(path: np.ndarray) -> np.ndarray:
        path = path - path.mean()
        return path / np.linalg.norm(path)

    # Without gaps in any series this would be the answer already.
    path = unit(np.linalg.eigh(_summed(areas, begin, width, _products))[1][:, -1])
    errors, slope, *curvature = _summed(areas, begin, width, _newton_terms(path))
    for _ in range(MOST_STEPS):
        # Moving the whole path or stretching it changes nothing, so steps leave both out.
        free = np.eye(width) - np.full((width, width), 1 / width) - np.outer(path, path)
        values, vectors = np.linalg.eigh(free @ np.array(curvature) @ free)
        used = np.abs(values) > 1e-12 * np.abs(values).max()
        step = vectors[:, used] @ ((vectors[:, used].T @ (free @ slope)) / np.abs(values[used]))
        if np.linalg.norm(step) < PRECISION:
            return path
        while True:
            tried = unit(path + step)
            found = _summed(areas, begin, width, _newton_terms(tried))
            if found[0][0] <= errors[0] * (1 + 1e-13) or np.linalg.norm(step) < PRECISION:
                break
            step = step / 4
        path, (errors, slope, *curvature) = tried, found
    raise RuntimeError(f"no common path found in {MOST_STEPS} steps")


def common_path(values: DataFrame, least_quarters: int = 8) -> tuple[DataFrame, DataFrame]:
    """(areas, path) from a positive `value` per cbsa and quarter number `q`.

    `areas` has cbsa, quarters, sensitivity and explained, the share of the area's own
    movement that follows the path; `path` has q and path, 0 in the first quarter.
    Sensitivities average 1.  Areas with fewer than `least_quarters` quarters are left out.
    """
    spark = values.sparkSession
    series = values.groupBy("cbsa").agg(F.sort_array(F.collect_list(F.struct("q", F.log("value").alias("log")))).alias("series"))
    series = series.where(F.size("series") >= least_quarters)
    areas = store_table(spark, series.select("cbsa", F.col("series.q").alias("quarters"), F.col("series.log").alias("logs")), "log_series")
    begin, end = areas.agg(F.min(F.array_min("quarters")), F.max(F.array_max("quarters"))).head()
    found = []
    if begin is not None:
        path = _find_path(areas, begin, end - begin + 1)
        found = [(begin + i, float(x)) for i, x in enumerate(path)]
    steps = spark.createDataFrame(found, "q bigint, path double")
    points = areas.select("cbsa", F.inline(F.arrays_zip(F.col("quarters"), F.col("logs")))).toDF("cbsa", "q", "log")
    # One row per quarter of the panel.
    fitted = points.join(F.broadcast(steps), "q").groupBy("cbsa").agg(
        F.count("*").alias("quarters"),
        F.regr_slope("log", "path").alias("slope"),
        F.regr_sxx("log", "path").alias("sxx"),
        F.regr_sxy("log", "path").alias("sxy"),
        F.regr_syy("log", "path").alias("syy"),
    )
    fitted = store_table(spark, fitted, "path_sensitivities")
    scale = fitted.agg(F.avg("slope")).head()[0] or 1.0
    explained = F.when(F.col("syy") >= 1e-12, F.col("sxy") * F.col("sxy") / F.col("sxx") / F.col("syy"))
    shown = fitted.select("cbsa", "quarters", (F.col("slope") / scale).alias("sensitivity"), explained.alias("explained"))
    observed = points.select("q").distinct()
    first = found[0][1] if found else 0.0
    return shown, steps.join(observed, "q").select("q", ((F.col("path") - first) * scale).alias("path"))
