"""The revision feed: de-duplication, the value in force per area-quarter, and merging.

Messages can arrive late and twice.  The value in force for an area-quarter
is the message issued last (`reported_at`, ties to the larger id), whatever
its arrival, so winners are a grouped maximum of a struct led by those two
fields; copies of a message cannot change a maximum.  Merging drops the panel
rows of revised periods and adds the winners, which makes re-applying the same
winners a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import cagr, entity_name, growth_bucket, growth_gap, midpoint, nan_to_null
from panelkit.functions import normalize_key
from panelkit.operators.growth import GROWTH_COLUMNS, hashed_endpoints, years_between

PERIOD_KEY = ("cbsa", "year", "qtr")

# Up to this many codes are named in the scan's own filter, so files without them are skipped.
NAMED_CODES = 1_000

MERGED_COLUMNS = ("row_id", "update_id", "cbsa", "year", "qtr", "low", "high", "mid")


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per message id; redelivered copies are identical, so any copy is kept."""
    return updates.dropDuplicates(["update_id"])


def latest_updates(updates: DataFrame, received_by: datetime | str | None = None) -> DataFrame:
    """The winning message per (normalised code, year, quarter).

    Messages whose code does not normalise are ignored.  With `received_by`,
    only messages received at or before that instant compete, which
    reproduces the feed as it stood then.
    """
    rows = updates
    if received_by is not None:
        rows = rows.where(F.col("received_at") <= F.lit(received_by).cast("timestamp"))
    keyed = rows.withColumn("cbsa", normalize_key("cbsa")).where(F.col("cbsa").isNotNull())
    return newest(keyed)


def newest(messages: DataFrame) -> DataFrame:
    """The message issued last per (code, year, quarter), from messages or earlier winners."""
    candidate = F.struct(
        F.col("reported_at"),
        F.col("update_id"),
        F.col("op"),
        nan_to_null("low").alias("low"),
        nan_to_null("high").alias("high"),
    )
    winners = messages.groupBy(*PERIOD_KEY).agg(F.max(candidate).alias("w"))
    return winners.select(
        *PERIOD_KEY,
        F.col("w.update_id").alias("update_id"),
        F.col("w.op").alias("op"),
        F.col("w.low").alias("low"),
        F.col("w.high").alias("high"),
        F.col("w.reported_at").alias("reported_at"),
    )


def apply_updates(
    panel: DataFrame, winners: DataFrame, carry: Sequence[str] = (), sources: DataFrame | None = None
) -> DataFrame:
    """Merge winning messages into the panel.

    Every panel row of a period with a winner is dropped; an 'upsert' winner
    adds one row with its bounds, a recomputed midpoint, a null row id and its
    update id, and a 'delete' adds nothing.  Periods new to the panel are added
    the same way.  Other rows, including rows without a key or period, stay
    unchanged with a null update id (or the id they already carry, when the
    panel is itself a merged panel).  `carry` names further panel columns to
    keep; on added rows they come from `sources` (cbsa, source), one row per area,
    and are null without it.

    Panel rows meet the revised quarters of their area and year in a hash table,
    unsorted.  An area's rows of a year stay together, so that grouping the result
    by area moves few rows, and a very frequent code is still spread by year.
    """
    keys = list(PERIOD_KEY)
    previous_id = F.col("update_id") if "update_id" in panel.columns else F.lit(None).cast("bigint")
    revised = winners.groupBy("cbsa", "year").agg(F.collect_set("qtr").alias("_revised")).hint("shuffle_hash")
    is_revised = F.coalesce(F.array_contains("_revised", F.col("qtr")), F.lit(False))
    kept = panel.join(revised, ["cbsa", "year"], "left").where(~is_revised).select(
        "row_id",
        previous_id.alias("update_id"),
        *keys,
        "low",
        "high",
        "mid",
        *carry,
    )
    types = dict(panel.dtypes)
    upserts = winners.where(F.col("op") == "upsert")
    if sources is not None:
        upserts = upserts.join(sources, "cbsa", "left")
    added = upserts.select(
        F.lit(None).cast("bigint").alias("row_id"),
        F.col("update_id").cast("bigint"),
        *keys,
        "low",
        "high",
        midpoint("low", "high").alias("mid"),
        *[(F.lit(None).cast(types[c]) if sources is None else F.col(f"source.{c}")).alias(c) for c in carry],
    )
    return kept.unionByName(added)


def revision_impact(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """For winners of periods present in the panel: panel midpoint, update midpoint, change.

    The panel is reduced to one row per period (its first row's midpoint)
    before the join, so both join sides hold one row per period.
    """
    keys = list(PERIOD_KEY)
    present = panel.where(F.col("cbsa").isNotNull() & F.col("year").isNotNull() & F.col("qtr").isNotNull())
    first_mid = present.groupBy(*keys).agg(
        F.min(F.struct(F.col("row_id"), F.col("mid"))).alias("_first")
    )
    joined = winners.join(first_mid, keys)
    update_mid = F.when(F.col("op") != "delete", midpoint("low", "high"))
    return joined.select(
        *keys,
        "op",
        F.col("_first.mid").alias("panel_mid"),
        update_mid.alias("update_mid"),
    ).withColumn("change", F.col("update_mid") - F.col("panel_mid"))


_ATTRIBUTES = ("COUNTY", "STATE", "POPESTIMATE2020", "POPESTIMATE2022")


def growth_after_updates(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """The growth table of the merged panel.

    Debt endpoints order rows by (time order, row id) with added rows (null
    row id) last within a quarter.  Name and population come from the area's
    first original row, and are null when every row of the area was added.
    """
    merged = apply_updates(panel, winners, carry=_ATTRIBUTES)
    rows = merged.where(
        F.col("cbsa").isNotNull()
        & F.col("year").isNotNull()
        & F.col("qtr").isNotNull()
        & F.col("mid").isNotNull()
    )
    per_key = hashed_endpoints(rows, "mid", _ATTRIBUTES, added=True)
    debt_years = years_between()
    debt_cagr = cagr("s.value", "e.value", debt_years)
    pop_cagr = cagr("source.POPESTIMATE2020", "source.POPESTIMATE2022", F.lit(2.0))
    name = F.when(F.col("source").isNotNull(), entity_name("source.COUNTY", "source.STATE"))
    staged = per_key.select(
        name.alias("CBSA_NAME"),
        "cbsa",
        F.col("s.value").alias("debt_start"),
        F.col("e.value").alias("debt_end"),
        debt_years.alias("debt_years"),
        debt_cagr.alias("debt_cagr"),
        F.col("source.POPESTIMATE2020").alias("pop_2020"),
        F.col("source.POPESTIMATE2022").alias("pop_2022"),
        pop_cagr.alias("pop_cagr"),
    )
    return staged.select(
        *GROWTH_COLUMNS[:-2],
        growth_bucket("debt_cagr", "pop_cagr").alias("bucket"),
        growth_gap("debt_cagr", "pop_cagr").alias("gap_debt_minus_pop"),
    )


def refreshed_growth(
    previous: DataFrame, panel: DataFrame, updates: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """`previous`, the merged panel's growth table as of `since`, brought up to `until`.

    Only areas with a message received in between are computed again, from
    their panel rows and all their messages; the other rows are taken over.
    An area whose last observation is withdrawn leaves the table.
    """
    arrived = (F.col("received_at") > F.lit(since)) & (F.col("received_at") <= F.lit(until))
    touched = updates.where(arrived).select(normalize_key("cbsa").alias("cbsa")).where("cbsa is not null").distinct()
    codes = [r["cbsa"] for r in touched.limit(NAMED_CODES + 1).collect()]
    if len(codes) <= NAMED_CODES:
        panel = panel.where(F.col("cbsa").isin(codes))
    else:
        panel = panel.join(touched, "cbsa", "left_semi")
    winners = latest_updates(updates, until).join(touched, "cbsa", "left_semi")
    return previous.join(touched, "cbsa", "left_anti").unionByName(growth_after_updates(panel, winners))


def revision_history(updates: DataFrame) -> DataFrame:
    """Per normalised area-quarter of the feed: how often and how it was revised.

    `messages` counts distinct messages, `distinct_values` distinct (low, high)
    pairs issued, and `arrival_order_agrees` tells whether the message that
    arrived last is also the winner (the last issued), i.e. whether processing
    in arrival order would have given the same value.  One grouped
    aggregation; copies do not change any of the results.
    """
    keyed = updates.withColumn("cbsa", normalize_key("cbsa")).where(F.col("cbsa").isNotNull())
    low, high = nan_to_null("low"), nan_to_null("high")
    per_period = keyed.groupBy(*PERIOD_KEY).agg(
        F.count_distinct("update_id").alias("messages"),
        F.count_distinct(F.struct(low.alias("low"), high.alias("high"))).alias("distinct_values"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
        F.max(F.struct("reported_at", "update_id", "op")).alias("_winner"),
        F.max(F.struct("received_at", "update_id")).alias("_arrived_last"),
    )
    return per_period.select(
        *PERIOD_KEY,
        F.col("messages").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        "first_reported",
        "last_reported",
        F.col("_winner.update_id").alias("winner_update_id"),
        F.col("_winner.op").alias("winner_op"),
        (F.col("_arrived_last.update_id") == F.col("_winner.update_id")).alias("arrival_order_agrees"),
    )


def validity_history(updates: DataFrame) -> DataFrame:
    """From when to when each message was in force for its area-quarter; others have no row.

    A message takes force on arrival if none issued later has arrived by then,
    and keeps it until the next one that does.  Messages that arrive together
    take effect together.
    """
    keyed = updates.withColumn("cbsa", normalize_key("cbsa")).where(F.col("cbsa").isNotNull())
    message = F.struct("reported_at", "update_id", "op", "low", "high")
    arrivals = keyed.groupBy(*PERIOD_KEY, "received_at").agg(F.max(message).alias("m"))
    arrived = Window.partitionBy(*PERIOD_KEY).orderBy("received_at")
    rank = F.struct("m.reported_at", "m.update_id")
    in_force = arrivals.withColumn("_best", F.max(rank).over(arrived)).where(F.col("_best") == rank)
    return in_force.select(
        "m.update_id",
        *PERIOD_KEY,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrived).alias("valid_to"),
        "m.op",
        "m.low",
        "m.high",
    )
