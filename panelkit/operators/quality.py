"""Data-quality views of a delivery: quarantine, check counts, repeated and ambiguous keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import entity_name, quarter_number
from panelkit.sources.panel import RAW_TEXT

# Data-quality checks, in report order.
CHECKS = (
    "missing_key",
    "bad_key",
    "bad_year",
    "bad_qtr",
    "no_bounds",
    "one_bound",
    "low_above_high",
    "nonfinite_bound",
    "no_comma_name",
    "duplicate_period",
)


def quarantine_reason():
    """The first reason a normalised row is unusable, or null for a usable row."""
    return (
        F.when(F.col("cbsa").isNull(), F.lit("no_key"))
        .when(F.col("year").isNull() | F.col("qtr").isNull(), F.lit("no_period"))
        .when(F.col("low").isNull() & F.col("high").isNull(), F.lit("no_bounds"))
    )


def split_usable(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean panel rows, quarantined rows) of a normalised delivery with raw text.

    Expects the normalised panel plus the `raw_cbsa`, `raw_year` and `raw_qtr`
    text (see `sources.panel.stored_delivery`).  A row is quarantined without
    a key, else without a full period, else without any bound; it keeps its
    raw text.  Every row id lands in exactly one of the two outputs.
    """
    reasoned = normalized.withColumn("reason", quarantine_reason())
    clean = reasoned.where(F.col("reason").isNull()).drop("reason", *RAW_TEXT)
    quarantined = reasoned.where(F.col("reason").isNotNull()).select(
        "row_id", "reason", *RAW_TEXT
    )
    return clean, quarantined


def validation_summary(n: DataFrame) -> DataFrame:
    """Rows failing each of the ten checks; every check is present, 0 when none fail.

    Expects the normalised panel plus the raw code text (`raw_cbsa`).  The
    per-row checks are one aggregate over one scan.  Repeated periods need a
    count per (code, year, quarter), which partial aggregation keeps small
    before its exchange.  The two single-row results are unpivoted and
    stacked, with no join.
    """
    low, high = F.col("low"), F.col("high")
    inf = F.lit(float("inf"))

    def failing(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_row = n.agg(
        failing(F.col("raw_cbsa").isNull()).alias("missing_key"),
        failing(F.col("raw_cbsa").isNotNull() & F.col("cbsa").isNull()).alias("bad_key"),
        failing(F.col("year").isNull()).alias("bad_year"),
        failing(F.col("qtr").isNull()).alias("bad_qtr"),
        failing(low.isNull() & high.isNull()).alias("no_bounds"),
        failing(low.isNull() != high.isNull()).alias("one_bound"),
        failing(low.isNotNull() & high.isNotNull() & (low > high)).alias("low_above_high"),
        failing((F.abs(low) == inf) | (F.abs(high) == inf)).alias("nonfinite_bound"),
        failing(F.col("NAME").isNotNull() & ~F.col("NAME").contains(",")).alias("no_comma_name"),
    )
    keyed = n.where(F.col("cbsa").isNotNull() & F.col("year").isNotNull() & F.col("qtr").isNotNull())
    per_period = keyed.groupBy("cbsa", "year", "qtr").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_period.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_period")
    )
    return _unpivot(per_row, CHECKS[:-1]).unionByName(_unpivot(repeated, CHECKS[-1:]))


def _unpivot(one_row: DataFrame, names: tuple[str, ...]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (check, rows)")


def duplicate_periods(view: DataFrame) -> DataFrame:
    """Area-quarters on two or more rows: count, row ids, midpoint spread and first midpoint."""
    keyed = view.where(F.col("cbsa").isNotNull())
    grouped = keyed.groupBy("cbsa", "year", "qtr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        F.min("mid").alias("mid_min"),
        F.max("mid").alias("mid_max"),
        F.min_by("mid", "row_id").alias("first_mid"),
    )
    return grouped.where(F.col("rows") >= 2)


def repeated_period_rows(view: DataFrame) -> DataFrame:
    """Every row of an area-quarter that has several, with their number.

    The long form of `duplicate_periods`: no value grows with the number of rows.
    """
    keyed = view.where(F.col("cbsa").isNotNull())
    keys = ["cbsa", "year", "qtr"]
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return keyed.join(repeated, keys).select(*keys, "row_id", "low", "high", "mid", "rows")


def shared_name_keys(view: DataFrame) -> DataFrame:
    """Every code of a name that several codes carry, with their number and the code's rows.

    The long form of `names_with_several_keys`: no value grows with the number of codes.
    """
    pairs = named_keys(view)
    shared = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") >= 2)
    return pairs.join(shared, "name").select("name", "cbsa", "rows", "keys")


def named_keys(view: DataFrame) -> DataFrame:
    """Distinct (cbsa, name) pairs with their row counts; name is 'COUNTY, STATE'."""
    keyed = view.where(F.col("cbsa").isNotNull())
    return keyed.groupBy("cbsa", entity_name("COUNTY", "STATE").alias("name")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def keys_with_several_names(view: DataFrame) -> DataFrame:
    """Codes carried under two or more names, the names in code-point order."""
    pairs = named_keys(view)
    per_key = pairs.groupBy("cbsa").agg(
        F.count(F.lit(1)).alias("_names"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return per_key.where(F.col("_names") >= 2).select("cbsa", "names", "rows")


def names_with_several_keys(view: DataFrame) -> DataFrame:
    """Names shared by two or more codes, the codes in text order."""
    pairs = named_keys(view)
    per_name = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("_keys"), F.sort_array(F.collect_list("cbsa")).alias("keys")
    )
    return per_name.where(F.col("_keys") >= 2).select("name", "keys")


def series_coverage(view: DataFrame) -> DataFrame:
    """Per area: first and last period, distinct quarters observed, span and missing quarters."""
    rows = view.where(F.col("cbsa").isNotNull() & F.col("mid").isNotNull())
    qn = quarter_number("year", "qtr")
    per_period = rows.groupBy("cbsa", "year", "qtr").agg(F.first("period").alias("period"))
    ordered = F.struct(qn.alias("q"), F.col("year"), F.col("qtr"), F.col("period"))
    per_key = per_period.groupBy("cbsa").agg(
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        F.count(F.lit(1)).alias("observed"),
    )
    span = F.col("_last.q") - F.col("_first.q") + F.lit(1)
    return per_key.select(
        "cbsa",
        F.col("_first.period").alias("first_period"),
        F.col("_last.period").alias("last_period"),
        F.col("observed").cast("bigint"),
        span.cast("bigint").alias("span"),
        (span - F.col("observed")).cast("bigint").alias("missing"),
    )


def recover_codes(panel: DataFrame) -> DataFrame:
    """The panel with `candidates` and `recovered_cbsa` for rows without a code (null for the others).

    A row's name points to a code if exactly one code occurs with the same
    COUNTY and STATE anywhere in the panel.  A missing name points nowhere.
    Only rows without a code are joined to the names; the others stay where they are.
    """
    known = panel.where(F.col("cbsa").isNotNull() & F.col("COUNTY").isNotNull())
    names = known.groupBy(F.col("COUNTY").alias("_county"), F.col("STATE").alias("_state")).agg(
        F.count_distinct("cbsa").alias("_codes"), F.min("cbsa").alias("_code")
    )
    same = (F.col("COUNTY") == F.col("_county")) & F.col("STATE").eqNullSafe(F.col("_state"))
    found = panel.where(F.col("cbsa").isNull()).join(names, same, "left").select(
        *panel.columns,
        F.coalesce("_codes", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_codes") == 1, F.col("_code")).alias("recovered_cbsa"),
    )
    coded = panel.where(F.col("cbsa").isNotNull()).withColumns(
        {"candidates": F.lit(None).cast("bigint"), "recovered_cbsa": F.lit(None).cast("string")}
    )
    return coded.unionByName(found)
