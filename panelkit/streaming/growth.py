"""Keeping the per-area growth table current while panel rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.growth import GROWTH_COLUMNS, endpoints, growth_from_endpoints
from panelkit.sources.panel import REQUIRED_COLUMNS, ROW_ID, check_columns, normalize_panel
from panelkit.sources.snapshots import commit_version, latest_version
from panelkit.streaming.ingest import delivery_schema
from panelkit.streaming.runner import StreamingJob, launch, start


def growth_stream(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    metric: str = "mid",
    max_files_per_trigger: int | None = None,
    continuous_every: str | None = None,
) -> StreamingJob:
    """Maintain the growth table of a streamed panel (reader `growth`).

    Each area's first and last rows are kept by a streaming aggregation, so a
    late row for an early quarter moves the area's start exactly as if it had
    arrived in order; nothing is dropped for lateness.  Each batch merges the
    areas it changed into the previous table and commits version `batch_id`
    under `out/growth`; a replayed batch whose version exists is skipped.
    """
    schema = schema or delivery_schema(spark, source, fmt)
    check_columns(schema.fieldNames(), (ROW_ID, *REQUIRED_COLUMNS))
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = normalize_panel(reader.load(source))
    has_bound = F.col("low").isNotNull() | F.col("high").isNotNull()
    in_view = has_bound & F.col("year").isNotNull() & F.col("qtr").isNotNull()
    table = growth_from_endpoints(endpoints(rows, metric, keep=in_view))
    root = f"{out}/growth"

    def publish(changed: DataFrame, batch_id: int) -> None:
        found = latest_version(spark, root)
        if found is not None and found[0] >= batch_id:
            return
        changed = changed.persist()
        try:
            if found is None:
                current = changed
            else:
                previous = spark.read.schema(changed.schema).parquet(found[1])
                current = previous.join(changed.select("cbsa"), "cbsa", "left_anti").unionByName(changed)
            commit_version(spark, root, batch_id, current.select(*GROWTH_COLUMNS))
        finally:
            changed.unpersist()

    query = start(
        table.writeStream.outputMode("update").foreachBatch(publish),
        f"{out}/_checkpoints/growth",
        continuous_every,
    )

    def current() -> DataFrame:
        found = latest_version(spark, root)
        if found is None:
            return spark.createDataFrame([], table.schema)
        return spark.read.schema(table.schema).parquet(found[1])

    return launch([query], {"growth": current}, continuous_every)
