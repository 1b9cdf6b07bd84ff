"""How much of the feed for each recent quarter has arrived yet.

Older quarters show how the number of messages about a quarter grows with its age.
These steps carry a recent quarter's messages on to the number to be expected in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import quarter_number
from panelkit.operators.updates import dedupe_updates


def quarter_completeness(updates: DataFrame, as_of: tuple[int, int]) -> DataFrame:
    """Per described quarter: messages received by the end of quarter `as_of`, and those expected in the end.

    Redelivered copies count once.  Messages received before the quarter after the
    one they describe are left out.  `expected` is null if no older quarter shows a
    step that is needed.  `arrived_later` counts what came after `as_of`.
    """
    now = as_of[0] * 4 + as_of[1]
    messages = dedupe_updates(updates).select("year", "qtr", quarter_number("year", "qtr").alias("q"), "received_at")
    at = F.to_utc_timestamp("received_at", F.current_timezone())
    messages = messages.withColumn("age", quarter_number(F.year(at), F.quarter(at)) - F.col("q")).where("age >= 1")
    known = F.col("q") + F.col("age") <= now
    # From here on there is one row per quarter and age.
    counts = messages.groupBy("year", "qtr", "q", "age").agg(F.count("*").alias("n"))
    quarters = counts.groupBy("year", "qtr", "q").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("received"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("arrived_later"),
    ).where("received > 0")
    ages = quarters.select("q", F.explode(F.sequence(F.lit(1).cast("bigint"), now - F.col("q"))).alias("age"))
    grown = ages.join(counts.select("q", "age", "n"), ["q", "age"], "left")
    by_age = Window.partitionBy("q").orderBy("age")
    grown = grown.withColumn("so_far", F.coalesce(F.sum("n").over(by_age), F.lit(0)))
    grown = grown.withColumn("next", F.lead("so_far").over(by_age)).where("next is not null")
    steps = grown.groupBy("age").agg((F.sum("next") / F.nullif(F.sum("so_far"), F.lit(0))).alias("step"))
    onward = Window.orderBy(F.col("age").desc())
    missing = F.max(F.col("step").isNull()).over(onward)
    factors = steps.select("age", F.when(~missing, F.exp(F.sum(F.log("step")).over(onward))).alias("factor"), F.lit(True).alias("stepped"))
    placed = quarters.withColumn("age", now - F.col("q")).join(factors, "age", "left")
    # The oldest quarter has no step left and is complete.
    expected = F.when(F.col("stepped").isNull(), F.col("received").cast("double")).otherwise(F.col("received") * F.col("factor"))
    return placed.select(
        "year", "qtr", "received", expected.alias("expected"), (F.col("received") / expected).alias("completeness"), "arrived_later"
    )
