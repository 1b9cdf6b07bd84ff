"""Token archives: documents as compressed token ids that can be read one at a time.

An archive is a folder with two Parquet tables.  `segments` holds the ids of
consecutive documents in ascending id order: every document is one zstandard
frame of its own, compressed with a dictionary that all documents share, so
short documents compress well yet need no neighbour to be read.  A segment
carries the byte offset and the token count of each of its documents and the
hash of the dictionary.  `dictionary` holds that dictionary once.

One document is read by finding its segment (ids are sorted, so Parquet
statistics skip the others), slicing its frame by offset and decompressing
those bytes alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tokens import encoder, tokenizer_path
from panelkit.plans.common import table_path
from panelkit.sources.store import fresh_dir

SEGMENT_BYTES = 4 << 20
_SEGMENTS = (
    "part int, dictionary string, width int, first_id bigint, last_id bigint, place bigint, tokens bigint, "
    "doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, frames binary"
)
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_NUMBERS = {2: "<u2", 4: "<u4"}


def train_dictionary(
    docs: DataFrame, tokenizer: str, end_id: int, width: int, sample: int = 2000, size: int = 64 << 10
) -> bytes:
    """A zstandard dictionary from the serialized ids of about `sample` documents.

    Only this bounded sample, and at most 8,192 characters of each of its texts,
    reaches the Spark driver; every document is compressed in full later.
    """
    total = docs.count()
    if not total:
        return b""
    chosen = docs.sample(min(1.0, 1.2 * sample / total), seed=7).limit(sample)
    texts = [r[0] for r in chosen.select(F.substring("text", 1, 8192)).collect()]
    read = encoder(tokenizer, end_id)
    parts = [np.frombuffer(read.encode(t), "<u4").astype(_NUMBERS[width]).tobytes() for t in texts]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform texts to train on: use their ids as they are
        return b"".join(parts)[:size]


@lru_cache(maxsize=2)
def _coders(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> str:
    """Write `docs` (doc_id, text) as an archive in the new folder `path`.

    A null text counts as empty and gets the end id alone; rows that share an
    id keep one frame each; an empty table gives an archive without segments.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    width = 2 if max(encoder(tokenizer, end_id)._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    table = spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, bytes binary")
    table.coalesce(1).write.parquet(f"{path}/dictionary")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        read, (compressor, _) = encoder(tokenizer, end_id), _coders(dictionary)
        schema = pa.schema(
            [("part", pa.int32()), ("dictionary", pa.string()), ("width", pa.int32())]
            + [(n, pa.int64()) for n in ("first_id", "last_id", "place", "tokens")]
            + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "counts", "offsets")]
            + [("frames", pa.binary())]
        )
        ids, counts, frames, size, place = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            row = [part, digest, width, ids[0], ids[-1], place, sum(counts), ids, counts, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                numbers = np.frombuffer(read.encode(text.as_py()), "<u4")
                ids.append(doc_id.as_py())
                counts.append(len(numbers))
                frames.append(compressor.compress(numbers.astype(_NUMBERS[width]).tobytes()))
                size += len(frames[-1])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    place += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield segment()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENTS).write.parquet(f"{path}/segments")
    return path


def read_archive(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, or of the documents with one id.

    `ids` are little-endian unsigned 32-bit integers; `start` counts the ids of
    all documents before this one.
    """
    stored = spark.read.parquet(f"{path}/segments")
    found = spark.read.parquet(f"{path}/dictionary").head()
    dictionary, digest = bytes(found["bytes"]), found["hash"]
    # One row per file of the archive, so the running sum is over a short table.
    files = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("skipped"))
    segments = stored.join(F.broadcast(files), "part").withColumn("start", F.col("skipped") + F.col("place"))
    if doc_id is not None:
        segments = segments.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decompressor = _coders(dictionary)
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            if row["dictionary"] != digest:
                raise ValueError(f"segment needs dictionary {row['dictionary']}, the archive has {digest}")
            start, offsets, frames = row["start"], row["offsets"], memoryview(row["frames"])
            found, size = [], 0
            for i, (this, n) in enumerate(zip(row["doc_ids"], row["counts"])):
                if doc_id is None or this == doc_id:
                    raw = decompressor.decompress(frames[offsets[i] : offsets[i + 1]])
                    ids = np.frombuffer(raw, _NUMBERS[row["width"]]).astype("<u4").tobytes()
                    found.append((this, start, n, ids))
                    size += len(ids)
                start += n
                if size > SEGMENT_BYTES:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)

    needed = segments.select("dictionary", "width", "start", "doc_ids", "counts", "offsets", "frames")
    return needed.mapInArrow(documents, _DOCUMENTS)


def token_archive(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Archive every document of the folder and return a digest of what the archive holds."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    path = write_archive(docs, fresh_dir(spark, "token_archive"), tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
