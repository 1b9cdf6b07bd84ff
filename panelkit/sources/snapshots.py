"""Normalise a delivery once and let every report read the typed table.

Parsing text fields is the most expensive step of every report, and a filter
on a parsed field would otherwise be evaluated over the raw text again.  The
normalised panel is therefore written once per delivery to the shared folder
and read back as typed Parquet, where filters reach the scan and columns are
pruned.

A delivery is identified by the path, size and modification time of each of
its files, so a changed or
re-delivered file produces a new table instead of a stale one.  Each writer
uses its own folder and marks it complete only after the write succeeded;
readers take a completed folder, so a failed or concurrent write is never
read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.parsing import as_column
from panelkit.sources.store import shared_dir

_DONE = "_COMMITTED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _completed(spark: SparkSession, root: str) -> str | None:
    """The first completed version folder under `root`, if any."""
    hroot, fs = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return None
    versions = sorted(str(status.getPath().toString()) for status in fs.listStatus(hroot) if status.isDirectory())
    for version in versions:
        marker, vfs = _hadoop_path(spark, f"{version}/{_DONE}")
        if vfs.exists(marker):
            return version
    return None


def _mark_completed(spark: SparkSession, folder: str) -> None:
    marker, fs = _hadoop_path(spark, f"{folder}/{_DONE}")
    fs.create(marker, False).close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made with `fresh_dir` and that nothing else refers to."""
    made, fs = _hadoop_path(spark, folder)
    fs.delete(made, True)


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int]:
    """(digest, total bytes) of the files at `path`, a file or a folder of any depth.

    The digest covers every file's path, size and modification time.  Spark
    lists and summarises the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.sum(mark.cast("decimal(38,0)")).alias("total"),
        F.bit_xor(mark).alias("mixed"),
    ).head()
    if not found["files"]:
        raise FileNotFoundError(f"no files at {path}")
    return hashlib.sha256(repr(tuple(found)).encode("utf-8")).hexdigest()[:32], int(found["bytes"])


# Aim for stored files of about this many bytes of input.  Delivered text packs so well that
# these are about a million rows, which one task can sort in a few hundred megabytes.
TARGET_FILE_BYTES = 16 * 1024 * 1024


def clustered(source: DataFrame, partitions: int, cluster_by: list[Column | str]) -> DataFrame:
    """`source` in `partitions` ranges of `cluster_by`, each sorted.

    The keys are computed once per row and kept as columns until the rows are sorted.
    A sort by an expression evaluates it again for every comparison of two rows.
    """
    keys = {f"_by_{i}": as_column(c) for i, c in enumerate(cluster_by)}
    keyed = source.withColumns(keys)
    return keyed.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).drop(*keys)


def materialized(
    spark: SparkSession,
    name: str,
    key: str,
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    cluster_by: list[Column | str],
    source_bytes: int | None = None,
) -> DataFrame:
    """Return the stored copy of `build(source)` for `key`, writing it first if there is none.

    The source rows are range-partitioned on `cluster_by` before writing, which
    keeps file sizes even when one value of the leading column is very frequent
    and clusters each value's rows together for data skipping.  `build` must
    keep rows apart and runs after that, since Spark reads the source twice to
    find the ranges.  The file count follows the input size (`source_bytes`,
    `TARGET_FILE_BYTES` per file) with the cluster's default parallelism as the
    floor, so small deliveries still scan in parallel.
    """
    root = f"{shared_dir(spark)}/panelkit/{name}/{key}"
    done = _completed(spark, root)
    if done is None:
        folder = f"{root}/{uuid.uuid4().hex}"
        floor = spark.sparkContext.defaultParallelism
        if source_bytes is None:
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        else:
            partitions = max(floor, -(-int(source_bytes) // TARGET_FILE_BYTES))
        build(clustered(source, partitions, cluster_by)).write.mode("errorifexists").parquet(folder)
        _mark_completed(spark, folder)
        done = folder
    return spark.read.schema(build(source).schema).parquet(done)


def _version_of(folder: str) -> int | None:
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    if not name.startswith("v="):
        return None
    try:
        return int(name[2:])
    except ValueError:
        return None


def commit_version(spark: SparkSession, root: str, version: int, df: DataFrame) -> str:
    """Write `df` as version `version` of the table at `root` and mark it complete.

    A version written again (a replayed micro-batch) lands in a new attempt
    folder; readers take the first complete attempt, so nothing is removed.
    """
    folder = f"{root}/v={version:012d}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    _mark_completed(spark, folder)
    return folder


def latest_version(spark: SparkSession, root: str, up_to: int | None = None) -> tuple[int, str] | None:
    """(version, folder) of the newest completed version under `root`, if any, or of the newest `up_to` a number."""
    hroot, fs = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return None
    folders = [str(s.getPath().toString()) for s in fs.listStatus(hroot) if s.isDirectory()]
    numbered = sorted(((_version_of(f), f) for f in folders if _version_of(f) is not None), reverse=True)
    for version, folder in numbered:
        if up_to is not None and version > up_to:
            continue
        done = _completed(spark, folder)
        if done is not None:
            return version, done
    return None


def single_file_glob(path: str) -> str:
    """A glob matching exactly `path`, so a file source can stream a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """The first completed attempt folder of every version under `root`, in version order."""
    hroot, fs = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    folders = [str(s.getPath().toString()) for s in fs.listStatus(hroot) if s.isDirectory()]
    numbered = sorted((_version_of(f), f) for f in folders if _version_of(f) is not None)
    done = [_completed(spark, folder) for _, folder in numbered]
    return [d for d in done if d is not None]


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return _completed(spark, f"{root}/v={version:012d}") is not None


def read_versions(spark: SparkSession, root: str, schema) -> DataFrame:
    """All completed versions under `root` as one table (an append-only log of batches)."""
    folders = committed_versions(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
