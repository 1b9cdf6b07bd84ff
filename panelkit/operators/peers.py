"""Nearest areas by growth, exactly and without comparing all pairs.

Growth rates crowd together in the middle and thin out far away, so an even grid
would hold most areas in one cell.  The points are cut into strips of equal count by
their first coordinate and every strip into tiles of equal count by the second.  A
point's own tile bounds how far its nearest neighbours can be; then only tiles that
reach into that distance are searched.

Areas at the very same point are searched for once, and of those only the first few by code can be anyone's peer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ordering import top_k_per_group, with_position
from panelkit.sources.store import store_table

TILE_POINTS = 64
# Distances that agree to so many decimals count as equal.
DECIMALS = 9
_SLACK = 10.0**-DECIMALS


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def _outside(value: Column, low: Column, high: Column) -> Column:
    """How far `value` lies outside low..high; 0 inside."""
    return F.greatest(low - value, value - high, F.lit(0.0))


def _tiles(places: DataFrame, tile_points: int) -> DataFrame:
    """Add `strip` and `tile`: tiles hold about `tile_points` places each."""
    n = places.count()
    side = max(1, math.isqrt(-(-n // tile_points)))
    placed = with_position(places, ["x", "y"], name="at")
    striped = placed.withColumn("strip", F.floor((F.col("at") - 1) * side / F.lit(max(n, 1))).cast("int")).drop("at")
    return striped.withColumn("tile", F.ntile(side).over(Window.partitionBy("strip").orderBy("y", "x")))


def nearest_areas(points: DataFrame, k: int = 5, tile_points: int = TILE_POINTS) -> DataFrame:
    """The `k` nearest other areas of every area in `points` (cbsa, x, y).

    Columns: cbsa, position from 1, peer and distance, the straight line between the
    points.  Of equally near areas the first code comes first.  Areas have fewer
    peers only if there are fewer others.
    """
    spark = points.sparkSession
    points = points.select("cbsa", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
    # Whoever looks from elsewhere sees the same distance to all areas of a place, so its first k + 1 codes are enough.
    first = top_k_per_group(points, ["x", "y"], ["cbsa"], k + 1, name="_order")
    places = first.groupBy("x", "y").agg(F.sort_array(F.collect_list("cbsa")).alias("codes"))
    places = store_table(spark, _tiles(places, tile_points), "peer_places")

    place = F.struct("x", "y", "codes")
    tiles = places.groupBy("strip", "tile").agg(
        F.collect_list(place).alias("places"),
        *[f(c).alias(f"{c}_{f.__name__}") for c in ("x", "y") for f in (F.min, F.max)],
    )
    tiles = store_table(spark, tiles, "peer_tiles")

    def far(of: Column) -> Column:
        return _distance(of["x"] - F.col("x"), of["y"] - F.col("y"))

    # A place of the same tile has at least one area, so the (k + 1)th nearest place bounds the search.
    within = F.get(F.sort_array(F.transform("places", far)), k)
    own = places.join(tiles.select("strip", "tile", "places"), ["strip", "tile"])
    searched = own.select("x", "y", (F.coalesce(within, F.lit(float("inf"))) + _SLACK).alias("reach"))

    # Strips are few (the square root of the number of tiles) and in order, so those in reach follow each other.
    strips = tiles.groupBy("strip").agg(F.min("x_min").alias("low"), F.max("x_max").alias("high")).orderBy("strip").collect()
    low, high = (F.lit([float(s[side]) for s in strips] or [0.0]) for side in ("low", "high"))
    begin = F.size(F.filter(high, lambda x: x < F.col("x") - F.col("reach")))
    end = F.size(F.filter(low, lambda x: x <= F.col("x") + F.col("reach")))
    visits = searched.withColumn("strip", F.explode(F.sequence(begin, F.greatest(begin, end - 1))))
    boxes = tiles.groupBy("strip").agg(F.collect_list(F.struct("tile", "x_min", "x_max", "y_min", "y_max")).alias("boxes"))

    def in_reach(box: Column) -> Column:
        gap = _distance(_outside(F.col("x"), box["x_min"], box["x_max"]), _outside(F.col("y"), box["y_min"], box["y_max"]))
        return gap <= F.col("reach")

    met = visits.join(boxes, "strip").select(
        "x", "y", "reach", "strip", F.explode(F.transform(F.filter("boxes", in_reach), lambda b: b["tile"])).alias("tile")
    )

    def candidates(of: Column) -> Column:
        return F.transform(
            of["codes"], lambda code: F.struct(F.round(far(of), DECIMALS).alias("rounded"), code.alias("peer"), far(of).alias("distance"))
        )

    near = F.filter("places", lambda p: far(p) <= F.col("reach"))
    best = F.slice(F.array_sort(F.flatten(F.transform(near, candidates))), 1, k + 1)
    found = met.join(tiles.select("strip", "tile", "places"), ["strip", "tile"]).select("x", "y", best.alias("best"))
    merged = found.groupBy("x", "y").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k + 1).alias("best"))

    others = F.slice(F.filter("best", lambda b: b["peer"] != F.col("cbsa")), 1, k)
    peers = points.join(merged, ["x", "y"]).select("cbsa", F.posexplode(others).alias("place", "found"))
    return peers.select("cbsa", (F.col("place") + 1).cast("int").alias("position"), "found.peer", "found.distance")
