"""Where results are written: CSV exports and stored Parquet tables.

Outputs go under the cluster's shared folder, the one named by
`spark.checkpoint.dir`, never a machine-local temporary folder.  Every run
writes into a fresh sub-folder, so nothing existing is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (`spark.checkpoint.dir`)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one output of one run."""
    return f"{shared_dir(spark)}/panelkit/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def write_csv(
    df: DataFrame,
    path: str,
    order_by: list[Column | str] | None = None,
    single_file: bool = False,
    drop: list[str] | None = None,
) -> str:
    """Write a headed UTF-8 CSV with RFC 4180 quoting and no index column.

    With `order_by` the rows are range-sorted first, so the part files read in
    name order give the rows in that order.  `drop` removes columns after the
    sort (a sort key that is not exported).  `single_file` funnels the sorted
    rows through one task into one file; keep it for small downloads.
    """
    out = df.orderBy(*order_by) if order_by else df
    if drop:
        out = out.drop(*drop)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read an export back; without a schema every field stays text, leading zeros kept."""
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store a typed table as Parquet in a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh shared folder and return the stored table."""
    path = write_table(df, fresh_dir(spark, name))
    return spark.read.schema(df.schema).parquet(path)
