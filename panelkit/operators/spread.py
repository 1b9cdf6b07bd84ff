"""How areas differ: resampled intervals of state averages, and inequality split into parts."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
RESAMPLES = 2000


def growth_intervals(growth: DataFrame, seed: int = 0, resamples: int = RESAMPLES, block: int = BLOCK) -> DataFrame:
    """Per state: the mean gap between debt and population growth with a 95% interval from resampling its areas.

    `growth` is a growth table with `state`.  Every resample draws as many areas as the
    state has, each from all of them.  A large state is dealt into blocks: one draw
    settles how many areas come from each block, and each block then draws its own, so
    no task holds a whole state.  The draws depend on the seed, the state and the areas'
    codes alone.
    """
    gaps = growth.where(F.col("gap_debt_minus_pop").isNotNull()).select("state", "cbsa", F.col("gap_debt_minus_pop").alias("gap"))
    states = gaps.groupBy("state").agg(F.count("*").alias("areas"), F.avg("gap").alias("gap_mean"))
    dealt = gaps.join(states.select("state", "areas"), "state").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "cbsa"), F.ceil(F.col("areas") / block))
    )
    sizes = dealt.groupBy("state", "block").agg(F.count("*").alias("size")).groupBy("state").agg(
        F.sort_array(F.collect_list(F.struct("block", "size"))).alias("sizes")
    )
    blocks = dealt.join(sizes.select("state", F.col("sizes.block").alias("blocks"), F.col("sizes.size").alias("sizes")), "state")

    def draw(areas: pd.DataFrame) -> pd.DataFrame:
        areas = areas.sort_values("cbsa")
        state, this = areas["state"].iloc[0], int(areas["block"].iloc[0])
        sizes, total = np.asarray(areas["sizes"].iloc[0]), int(areas["areas"].iloc[0])
        source = [seed, crc32(state.encode())]
        place = list(areas["blocks"].iloc[0]).index(this)
        from_here = np.random.default_rng(source).multinomial(total, sizes / total, size=resamples)[:, place]
        taken = np.random.default_rng([*source, this]).multinomial(from_here, np.full(len(areas), 1 / len(areas)))
        return pd.DataFrame({"state": state, "resample": np.arange(resamples), "total": taken @ areas["gap"].to_numpy()})

    sums = blocks.groupBy("state", "block").applyInPandas(draw, "state string, resample int, total double")
    means = sums.groupBy("state", "resample").agg(F.sum("total").alias("total")).join(states, "state")
    # The mean of the draws' distances from the mean keeps a state whose areas agree exact.
    drawn = means.groupBy("state", "areas", "gap_mean").agg(
        F.percentile(F.col("total") / F.col("areas"), F.lit([0.025, 0.975])).alias("interval")
    )
    alone = F.col("areas") == 1
    bounds = [F.when(alone, F.col("gap_mean")).otherwise(F.get("interval", F.lit(i))).alias(n) for i, n in enumerate(("lower", "upper"))]
    return drawn.select("state", "areas", "gap_mean", *bounds)


def debt_inequality(values: DataFrame) -> DataFrame:
    """Theil's inequality of the areas' values per quarter, split into between and within states.

    `values` has a positive `value` per area (STATE, cbsa), year and quarter; a null
    state is a state of its own.
    """
    x = F.col("value")
    states = values.groupBy("year", "qtr", "STATE").agg(
        F.count("*").alias("areas"), F.sum(x).alias("sum"), F.sum(x * F.log(x)).alias("weighted")
    )
    overall = F.sum("sum") / F.sum("areas")
    parts = states.groupBy("year", "qtr").agg(
        F.sum("areas").alias("areas"),
        F.count("*").alias("states"),
        (F.sum("weighted") / F.sum("sum") - F.log(overall)).alias("total"),
        (F.sum(F.col("sum") * F.log(F.col("sum") / F.col("areas"))) / F.sum("sum") - F.log(overall)).alias("between"),
    )

    def clean(part: str):
        return F.when(F.abs(part) < 1e-12, F.lit(0.0)).otherwise(F.col(part)).alias(part)

    split = parts.withColumn("within", F.col("total") - F.col("between"))
    return split.select("year", "qtr", "areas", "states", *map(clean, ("total", "between", "within")))
