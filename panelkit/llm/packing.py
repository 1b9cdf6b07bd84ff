"""Packing documents into training sequences of a fixed length.

Texts are tokenized once where they are read; only piece lengths travel.
Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are dealt at random into groups of bounded size, and each group is packed on
its own by first-fit decreasing: pieces in order of falling length, each into
the first sequence that has room.  A tournament tree over the sequences' free
room finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import encoder, tokenizer_path
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

LENGTH = 2048
GROUP = 4096
_PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"
_BIN_BITS = 24


def first_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece, packed in order of falling length; ties keep their order.

    `free` is a tournament tree: its leaves are the free room of the bins and
    every inner node holds the larger of its two children.
    """
    leaves = 1
    while leaves < len(lengths):
        leaves *= 2
    free = [room] * (2 * leaves)
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[i], 1
        if need > room:
            raise ValueError(f"a piece of {need} does not fit into {room}")
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        placed[i] = (node - leaves, room - free[node])
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return placed


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): every token of every row in one piece."""

    @F.pandas_udf(_PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = encoder(tokenizer, end_id)
        for texts in batches:
            out = []
            for text in texts:
                ids, step = read.encode(text), 4 * length
                out.append(
                    [
                        (at // 4, len(part) // 4, crc32(part), len(ids) // 4)
                        for at in range(0, len(ids), step)
                        for part in (ids[at : at + step],)
                    ]
                )
            yield pd.Series(out)

    cut = docs.select("doc_id", pieces("text").alias("pieces"))
    # Every row has a piece; `inline` would tokenize twice, once to filter rows without any.
    return cut.select("doc_id", F.inline_outer("pieces"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH, seed: int = 0) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `length` tokens.

    One row per piece: doc_id, start and length in the document, ids_crc32,
    doc_tokens, sequence_id and offset in the sequence.  A null or empty text is
    one piece with the end id alone; repeated rows are packed as often as they
    occur; an empty table gives no pieces.  Other columns are ignored.
    """
    spark = docs.sparkSession
    stored = store_table(spark, cut_into_pieces(docs, tokenizer, end_id, length), "pieces")
    groups = -(-stored.count() // GROUP) or 1
    # The row's place keeps equal rows apart, so that many copies of one row spread over all groups.
    dealt = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        placed = first_fit_decreasing(group["length"].tolist(), length)
        first = int(group["bunch"].iloc[0]) << _BIN_BITS
        group["sequence_id"] = [first + b for b, _ in placed]
        group["offset"] = [at for _, at in placed]
        return group.drop(columns="bunch")

    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    packed = stored.withColumn("doc_id", F.col("doc_id").cast("bigint")).withColumn("bunch", dealt)
    return packed.groupBy("bunch").applyInPandas(fill, columns + ", sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Every document of the folder packed into sequences of 2,048 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
