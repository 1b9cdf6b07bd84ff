"""Continuous application of the revision feed, and running counts of its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import normalize_key
from panelkit.operators.updates import MERGED_COLUMNS, apply_updates, latest_updates, newest
from panelkit.sources.snapshots import (
    commit_version,
    committed_versions,
    is_committed,
    latest_version,
    read_versions,
)
from panelkit.streaming.runner import StreamingJob, launch, start


def _feed_stream(
    spark: SparkSession, source: str, fmt: str, schema: T.StructType | None, max_files: int | None
) -> DataFrame:
    schema = schema or spark.read.format(fmt).load(source).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(source)


def _read_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    found = latest_version(spark, root)
    return None if found is None else spark.read.schema(schema).parquet(found[1])


def updates_to_panel(
    spark: SparkSession,
    source: str,
    panel: DataFrame,
    out: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    continuous_every: str | None = None,
) -> StreamingJob:
    """Apply feed messages to the stored panel as they arrive (reader `panel`).

    A streaming aggregation keeps the winning message per area-quarter in its
    state store: copies and messages that lose to an earlier-applied one leave
    the maximum unchanged, and late winners still replace it.  A batch only
    appends the winners it changed, under `out/winners`; a replayed batch that is
    already there is skipped.  The panel is merged once, when everything
    available has been read, and committed under `out/panel`.  A job that keeps
    running merges when it is read.
    """
    root, log = f"{out}/panel", f"{out}/winners"
    starting = panel.select(
        "row_id",
        F.lit(None).cast("bigint").alias("update_id"),
        "cbsa",
        "year",
        "qtr",
        "low",
        "high",
        "mid",
    )
    winners = latest_updates(_feed_stream(spark, source, fmt, schema, max_files_per_trigger))

    def publish(changed: DataFrame, batch_id: int) -> None:
        if not is_committed(spark, log, batch_id):
            commit_version(spark, log, batch_id, changed)

    query = start(
        winners.writeStream.outputMode("update").foreachBatch(publish),
        f"{out}/_checkpoints/panel",
        continuous_every,
    )

    def merged() -> DataFrame:
        changed = read_versions(spark, log, winners.schema)
        return apply_updates(starting, newest(changed)).select(*MERGED_COLUMNS)

    def stored() -> DataFrame:
        return _read_version(spark, root, starting.schema)

    job = launch([query], {"panel": stored if continuous_every is None else merged}, continuous_every)
    if continuous_every is None:
        batches = len(committed_versions(spark, log))
        if not is_committed(spark, root, batches):
            commit_version(spark, root, batches, merged())
    return job


def counts_table(messages: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (year, qtr, op): messages, areas, first and last issue time.

    Both inputs hold one row per described quarter and operation, so the
    join is between two small, bounded tables.
    """
    keys = ["year", "qtr", "op"]
    joined = messages.join(areas, keys, "left")
    return joined.select(
        *keys,
        "messages",
        F.coalesce(F.col("areas"), F.lit(0)).cast("bigint").alias("areas"),
        "first_reported",
        "last_reported",
    )


_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("qtr", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("first_reported", T.TimestampType()),
        T.StructField("last_reported", T.TimestampType()),
    ]
)
_AREA_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("qtr", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("areas", T.LongType()),
    ]
)


def update_counts(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    continuous_every: str | None = None,
) -> StreamingJob:
    """Running counts of feed messages per described quarter and operation (reader `counts`).

    Every message counts once, however late it or a copy of it arrives, so the
    state store keeps all message ids; use the RocksDB state store for a long
    feed.  Distinct areas come from a second de-duplication on
    (year, qtr, op, code).  Both results have one row per quarter and
    operation — a bounded table — so each batch commits them whole as version
    `batch_id`; a replay is skipped.
    """
    feed = _feed_stream(spark, source, fmt, schema, max_files_per_trigger)
    messages = (
        feed.dropDuplicates(["update_id"])
        .groupBy("year", "qtr", "op")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
    )
    coded = feed.withColumn("cbsa", normalize_key("cbsa")).where(F.col("cbsa").isNotNull())
    areas = (
        coded.dropDuplicates(["year", "qtr", "op", "cbsa"])
        .groupBy("year", "qtr", "op")
        .agg(F.count(F.lit(1)).alias("areas"))
    )

    def committer(root: str):
        def publish(batch: DataFrame, batch_id: int) -> None:
            found = latest_version(spark, root)
            if found is None or found[0] < batch_id:
                commit_version(spark, root, batch_id, batch)

        return publish

    queries = []
    for name, frame in (("messages", messages), ("areas", areas)):
        root = f"{out}/{name}"
        writer = frame.writeStream.outputMode("complete").foreachBatch(committer(root))
        queries.append(start(writer, f"{out}/_checkpoints/{name}", continuous_every))

    def current() -> DataFrame:
        messages_now = _read_version(spark, f"{out}/messages", _COUNT_SCHEMA)
        areas_now = _read_version(spark, f"{out}/areas", _AREA_SCHEMA)
        return counts_table(
            messages_now or spark.createDataFrame([], _COUNT_SCHEMA),
            areas_now or spark.createDataFrame([], _AREA_SCHEMA),
        )

    return launch(queries, {"counts": current}, continuous_every)
