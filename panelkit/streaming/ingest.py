"""Continuous ingest of panel deliveries into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.operators.quality import split_usable
from panelkit.sources.panel import (
    RAW_TEXT,
    REQUIRED_COLUMNS,
    ROW_ID,
    check_columns,
    normalize_panel,
    with_raw_text,
)
from panelkit.sources.snapshots import commit_version, is_committed, read_versions, remove_own
from panelkit.sources.store import fresh_dir, write_table
from panelkit.streaming.runner import StreamingJob, launch, start


def delivery_schema(spark: SparkSession, source: str, fmt: str = "parquet") -> T.StructType:
    """The schema of the files already landed; CSV fields stay text."""
    if fmt == "csv":
        header = spark.read.option("header", True).option("inferSchema", False).csv(source)
        return T.StructType([T.StructField(c, T.StringType(), True) for c in header.columns])
    return spark.read.format(fmt).load(source).schema


def ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    continuous_every: str | None = None,
) -> StreamingJob:
    """Normalise delivered lines as files land; append them to `out/clean` or `out/quarantine`.

    Required columns (and `row_id`, which identifies a line across restarts)
    are checked before the first batch.  Each micro-batch is normalised once
    and kept in a file of its own while both outputs are written, so parsing is
    never repeated for the split and no task holds its rows in memory.  Every batch is committed as version `batch_id`
    of each output; a replayed batch finds its versions committed and skips
    them, so a restart neither loses nor repeats a row.  Without
    `continuous_every` the job drains what has landed and returns; the job's
    readers `clean` and `quarantine` give the committed tables.
    """
    schema = schema or delivery_schema(spark, source, fmt)
    check_columns(schema.fieldNames(), (ROW_ID, *REQUIRED_COLUMNS))
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(source)
    clean_root, quarantine_root = f"{out}/clean", f"{out}/quarantine"

    def publish(batch: DataFrame, batch_id: int) -> None:
        targets = [r for r in (clean_root, quarantine_root) if not is_committed(spark, r, batch_id)]
        if not targets:
            return
        normalized = normalize_panel(with_raw_text(batch), keep=RAW_TEXT)
        held = fresh_dir(spark, "ingest_batch")
        try:
            write_table(normalized, held)
            clean, quarantined = split_usable(spark.read.schema(normalized.schema).parquet(held))
            outputs = {clean_root: clean, quarantine_root: quarantined}
            for root in targets:
                commit_version(spark, root, batch_id, outputs[root])
        finally:
            remove_own(spark, held)

    query = start(lines.writeStream.foreachBatch(publish), f"{out}/_checkpoints/ingest", continuous_every)
    clean_schema, quarantine_schema = output_schemas(spark, schema)
    readers = {
        "clean": lambda: read_versions(spark, clean_root, clean_schema),
        "quarantine": lambda: read_versions(spark, quarantine_root, quarantine_schema),
    }
    return launch([query], readers, continuous_every)


def output_schemas(spark: SparkSession, schema: T.StructType) -> tuple[T.StructType, T.StructType]:
    """Schemas of the clean and quarantine tables for a delivery schema."""
    empty = spark.createDataFrame([], schema)
    clean, quarantined = split_usable(normalize_panel(with_raw_text(empty), keep=RAW_TEXT))
    return clean.schema, quarantined.schema
