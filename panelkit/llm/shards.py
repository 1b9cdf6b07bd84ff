"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of arcs and every shard owns many virtual
nodes on it.  A document belongs to the arc its id hashes to, and to the next
virtual node clockwise.  No shard takes more than its even share of the bytes
plus a small slack: what overflows a full shard continues clockwise to the next
node whose shard has room.  So balance is guaranteed.  Adding a shard moves what
it takes over and, since nearly every shard is full, some of the overflow between
the others as well; how much is not bounded.

Which bytes of which arc go where is settled on the sums per arc.  Their number
is a property of the ring, not of the data, so that one short table is the only
thing collected.  Documents are only ever sorted within their arc.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

ARC_BITS = 14
NODES = 128
SLACK = 0.001


def virtual_nodes(shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, clockwise; a shard's nodes do not depend on how many shards there are."""
    places = []
    for shard in range(shards):
        for node in range(nodes):
            digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            places.append((int.from_bytes(digest, "big"), shard))
    return [(place >> (64 - ARC_BITS), shard) for place, shard in sorted(places)]


def fill_ring(loads: dict[int, int], shards: int, slack: float = SLACK) -> list[tuple[int, int, int, int]]:
    """(arc, shard, first, end): the bytes from `first` up to `end` of an arc go to the shard."""
    ring = virtual_nodes(shards)
    starts = [arc for arc, _ in ring]
    room = [int(sum(loads.values()) * (1 + slack) / shards) + 1] * shards
    waiting = [(bisect_left(starts, arc), arc, 0) for arc in sorted(loads)]
    pieces = []
    while waiting:
        overflow = []
        for node, arc, first in waiting:
            shard = ring[node % len(ring)][1]
            taken = min(room[shard], loads[arc] - first)
            if taken:
                pieces.append((arc, shard, first, first + taken))
                room[shard] -= taken
            if first + taken < loads[arc]:
                overflow.append((node + 1, arc, first + taken))
        waiting = overflow
    return pieces


def shard(docs: DataFrame, shards: int = 24, slack: float = SLACK) -> DataFrame:
    """Put `docs` (doc_id, text) into `shards` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot, the row's place in its shard counted from 0.  A null text has no
    bytes; repeated rows are placed one by one; an empty table stays empty.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64("doc_id")
    keyed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(place, 64 - ARC_BITS).cast("int").alias("arc"),
        place.alias("place"),
    )
    along = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")
    numbered = keyed.select(
        "doc_id",
        "size",
        "text_crc32",
        "arc",
        (F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("first_byte"),
        (F.row_number().over(along) - 1).cast("bigint").alias("number"),
    )
    numbered = store_table(spark, numbered, "ring")
    loads = {r[0]: r[1] for r in numbered.groupBy("arc").agg(F.sum("size")).collect()}
    columns = "arc int, shard int, first bigint, end bigint"
    pieces = spark.createDataFrame(fill_ring(loads, shards, slack), columns).coalesce(1)
    # A document on the border of two pieces goes to the one that holds its middle byte.
    middle = F.col("first_byte") + F.floor(F.col("size") / 2)
    inside = (middle >= F.col("first")) & (middle < F.col("end"))
    placed = numbered.join(F.broadcast(pieces), "arc").where(inside)
    # Slots: documents keep their order within an arc, and arcs follow one another in the shard.
    runs = placed.groupBy("shard", "arc", "first").agg(F.count("*").alias("rows"), F.min("number").alias("from_number"))
    before = Window.partitionBy("shard").orderBy("arc", "first").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("from_number")
    offsets = runs.select("shard", "arc", "first", offset.alias("offset"))
    slot = (F.col("number") + F.col("offset")).alias("slot")
    return placed.join(F.broadcast(offsets), ["shard", "arc", "first"]).select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder in one of 24 shards of nearly equal bytes."""
    placed = shard(spark.read.parquet(table_path(data_dir, "documents")))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)
