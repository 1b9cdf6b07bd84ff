"""Reading a delivered panel and normalising it into a typed table.

A delivery is a headed table whose every field is text: a CSV file as sent, or
the same lines landed as a Parquet table of strings.  `normalize_panel` checks
the columns and derives the typed panel in a single narrow projection, so the
scan keeps its column pruning and no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import (
    county_part,
    midpoint,
    normalize_key,
    period_label,
    population_column,
    state_part,
    to_number,
)
from panelkit.functions.parsing import key_text, number_text, whole_value

# Columns a delivery must carry, in the order they are reported when missing.
REQUIRED_COLUMNS = ("year", "qtr", "cbsa", "low", "high", "NAME", "POPESTIMATE2022")

# Columns used when present and left out when not.
OPTIONAL_COLUMNS = ("LSAD", "POPESTIMATE2020", "POPESTIMATE2021")

# Column order of the normalised panel; absent optional columns are skipped.
PANEL_COLUMNS = (
    "row_id",
    "year",
    "qtr",
    "cbsa",
    "low",
    "high",
    "NAME",
    "LSAD",
    "POPESTIMATE2020",
    "POPESTIMATE2021",
    "POPESTIMATE2022",
    "COUNTY",
    "STATE",
    "mid",
    "period",
)

ROW_ID = "row_id"


class MissingColumnsError(ValueError):
    """A delivery lacks required columns; the message names every one of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"panel is missing required columns: {', '.join(missing)}")


def check_columns(columns: list[str], required: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def read_delivery(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Read a delivered panel as text.

    CSV is read with a header, doubled quotes as escapes and no type
    inference, so every field stays exactly as written.  `multiline` allows
    quoted line breaks at the price of reading each file in one task.
    """
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("multiLine", multiline)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def _parse(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """First pass: every regular expression runs once per field."""
    present = set(raw.columns)
    cols = [F.col(c) for c in keep] + [
        F.col(ROW_ID).cast("bigint").alias(ROW_ID),
        to_number("year").alias("_year"),
        to_number("qtr").alias("_qtr"),
        number_text("cbsa").alias("_key"),
        to_number("low").alias("low"),
        to_number("high").alias("high"),
        F.col("NAME").cast("string").alias("NAME"),
    ]
    if "LSAD" in present:
        cols.append(F.col("LSAD").cast("string").alias("LSAD"))
    for year in (2020, 2021, 2022):
        name = population_column(year)
        if name in present:
            cols.append(to_number(name).alias(name))
    cols.append(county_part("NAME").alias("COUNTY"))
    cols.append(state_part("NAME").alias("STATE"))
    return raw.select(*cols)


def _derive(parsed: DataFrame, key_width: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Second pass: typed key and period, midpoint, final column order."""
    typed = parsed.withColumns(
        {
            "year": whole_value(F.col("_year")),
            "qtr": whole_value(F.col("_qtr")),
            "cbsa": key_text(F.col("_key"), key_width),
        }
    )
    derived = typed.withColumns(
        {"mid": midpoint("low", "high"), "period": period_label("year", "qtr")}
    )
    return derived.select(*[c for c in PANEL_COLUMNS if c in derived.columns], *keep)


def normalize_panel(
    raw: DataFrame, key_width: int = 5, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Check the delivery's columns and coerce every field leniently.

    Fails up front naming every missing required column.  Without a `row_id`
    column one is assigned with monotonically_increasing_id, which follows file
    order only within a single file.  Columns named in `keep` (for instance
    copies of raw fields) are passed through after the panel columns.
    """
    check_columns(raw.columns)
    if ROW_ID not in raw.columns:
        raw = raw.withColumn(ROW_ID, F.monotonically_increasing_id())
    return _derive(_parse(raw, keep), key_width, keep)


def load_panel(
    spark: SparkSession, path: str, fmt: str = "parquet", key_width: int = 5, multiline: bool = False
) -> DataFrame:
    """Read a delivery and return the normalised panel (lazily).

    `multiline` lets quoted CSV fields span lines (each file is then read by one task).
    """
    return normalize_panel(read_delivery(spark, path, fmt, multiline), key_width)


# Untouched copies of the delivered code, year and quarter text.
RAW_TEXT = ("raw_cbsa", "raw_year", "raw_qtr")


def with_raw_text(raw: DataFrame) -> DataFrame:
    """The delivery plus untouched copies of its code, year and quarter text."""
    return raw.withColumns(
        {
            "raw_cbsa": F.col("cbsa").cast("string"),
            "raw_year": F.col("year").cast("string"),
            "raw_qtr": F.col("qtr").cast("string"),
        }
    )


def stored_delivery(
    spark: SparkSession, path: str, fmt: str = "parquet", key_width: int = 5
) -> DataFrame:
    """The normalised panel plus the raw code, year and quarter text, stored once per delivery.

    Missing columns fail before anything is written.  A changed delivery (or
    a new library version) gets a new stored table; an unchanged one is reused.
    """
    from panelkit import __version__
    from panelkit.sources.snapshots import fingerprint, materialized

    raw = read_delivery(spark, path, fmt)
    check_columns(raw.columns)
    digest, size = fingerprint(spark, path)
    key = f"{digest}-w{key_width}-v{__version__}"
    if ROW_ID not in raw.columns:
        raw = raw.withColumn(ROW_ID, F.monotonically_increasing_id())

    def normalized(rows: DataFrame) -> DataFrame:
        return normalize_panel(with_raw_text(rows), key_width, keep=RAW_TEXT)

    order = [normalize_key("cbsa", key_width), F.col(ROW_ID).cast("bigint")]
    return materialized(spark, "normalized_panel", key, raw, normalized, order, size)


def stored_panel(
    spark: SparkSession, path: str, fmt: str = "parquet", key_width: int = 5
) -> DataFrame:
    """The normalised panel of a delivery, read from its stored table."""
    return stored_delivery(spark, path, fmt, key_width).drop(*RAW_TEXT)
