"""Companion inputs of the panel: the revision feed and the population estimate file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UPDATE_COLUMNS = (
    "update_id",
    "cbsa",
    "year",
    "qtr",
    "low",
    "high",
    "op",
    "reported_at",
    "received_at",
)


def read_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The revision feed, one row per delivered message (copies included)."""
    return spark.read.format(fmt).load(path).select(*UPDATE_COLUMNS)


def read_population_estimates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The population estimate file, one row per area and vintage (copies possible)."""
    return spark.read.format(fmt).load(path)
