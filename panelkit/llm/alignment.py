"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into runs of bytes.  For every token of one side,
an as-of join on the byte position, keyed by document, finds the token of the other
side that covers its start; the two directions together give every pair of
overlapping tokens.  Places where both sides begin a token cut a text into the
smallest groups that stand for the same bytes.

A pair of ids is then rated by the number of documents that hold it, over the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import PieceEncoder, TextEncoder, tokenizer_path
from panelkit.llm.words import batches
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

# Pairs of ids that are broadcast, 32 MB of them; rarer ones are looked up by a shuffled join.
BROADCAST_PAIRS = 1 << 20
_SIDE = 32  # a pair of ids is one number, the first side's id in the upper half
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Vocabulary:
    """What each id of a tokenizer spells, for many ids at once."""

    def __init__(self, spellings: Sequence[bytes]):
        self.sizes = np.array([len(s) for s in spellings])
        self._begins = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(spellings), np.uint8)
        numbers = [str(i).encode() for i in range(len(spellings))]
        self.printed = {end: np.array([n + end for n in numbers], dtype=object) for end in (b",", b"|", b";", b"")}

    def spell(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._begins[ids] - ends + sizes, sizes)].tobytes()


@lru_cache(maxsize=1)
def _sides(first: str, second: str) -> tuple:
    """The worker process's own encoders and vocabularies, loaded once."""
    a, b = TextEncoder(first, 0, special_as_text=True), PieceEncoder(second)
    return lambda text: a.encode(text)[:-4], b.encode, Vocabulary(a.spellings()), Vocabulary(b.spellings())


def covering_tokens(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """Place of the token of `others` that covers the start of each of `tokens` (start, document), both in order."""
    numbered = others.assign(place=np.arange(len(others)))
    return pd.merge_asof(tokens, numbered, on="start", by="document")["place"].to_numpy(np.int64)


def align(texts: list[str | None], first: str, second: str) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, n_links, groups, pairs, times) of each text.

    `groups` prints the ids of both sides group by group, `pairs` are the
    different pairs of overlapping ids and `times` how often each occurs.
    """
    encode_a, encode_b, words_a, words_b = _sides(first, second)
    found = []
    for text in texts:
        ids = [np.zeros(0, np.uint32)] * 2
        if text:
            tried = [np.frombuffer(encode_a(" " + text), "<u4"), np.frombuffer(encode_b(text), "<u4")]
            whole = (" " + text).encode("utf-8", "surrogatepass")
            if words_a.spell(tried[0]) == whole == words_b.spell(tried[1]):
                ids = tried
        found.append(ids)
    sides = []
    for side, words in enumerate((words_a, words_b)):
        ids, counts = np.concatenate([f[side] for f in found]), np.array([len(f[side]) for f in found])
        sizes = words.sizes[ids]
        # Both sides spell the same bytes, so positions in the whole batch agree and rise from token to token.
        starts = np.cumsum(sizes) - sizes
        table = pd.DataFrame({"start": starts, "document": np.repeat(np.arange(len(texts)), counts)})
        sides.append((ids, np.concatenate([[0], np.cumsum(counts)]), table))
    (ids_a, bounds_a, a), (ids_b, bounds_b, b) = sides
    over_a, over_b = covering_tokens(a, b), covering_tokens(b, a)
    starts_a, starts_b = a["start"].to_numpy(), b["start"].to_numpy()
    # Tokens that begin together begin a group; other starts of the second side are links of their own.
    opens_a, opens_b = starts_b[over_a] == starts_a, starts_a[over_b] == starts_b
    group_a, group_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
    links_a = ids_a.astype(np.int64) << _SIDE | ids_b[over_a]
    links_b = ids_a[over_b].astype(np.int64) << _SIDE | ids_b
    printed = _print_groups((ids_a, group_a, words_a), (ids_b, group_b, words_b), bounds_b)
    for i in range(len(texts)):
        (a0, a1), (b0, b1) = bounds_a[i : i + 2], bounds_b[i : i + 2]
        links = np.concatenate([links_a[a0:a1], links_b[b0:b1][~opens_b[b0:b1]]])
        pairs, times = np.unique(links, return_counts=True)
        groups = b"".join(printed[a0 + b0 : a1 + b1])
        yield a1 - a0, b1 - b0, opens_a[a0:a1].sum(), len(links), groups, pairs, times


def _print_groups(first: tuple, second: tuple, bounds: np.ndarray) -> np.ndarray:
    """Each id as text with the mark that follows it, group by group and the first side before the second."""
    (ids_a, group_a, words_a), (ids_b, group_b, words_b) = first, second
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    before = [np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))]) for g in (group_a, group_b)]
    places = np.arange(len(ids_a)) + before[1][group_a], np.arange(len(ids_b)) + before[0][group_b + 1]
    out = np.empty(len(ids_a) + len(ids_b), dtype=object)
    out[places[0]], out[places[1]] = words_a.printed[b","][ids_a], words_b.printed[b","][ids_b]
    last_a, last_b = before[0][1:] - 1, before[1][1:] - 1
    out[places[0][last_a]] = words_a.printed[b"|"][ids_a[last_a]]
    out[places[1][last_b]] = words_b.printed[b";"][ids_b[last_b]]
    ends = np.unique(bounds[1:])  # the last token of a text
    ends = ends[ends > 0] - 1
    out[places[1][ends]] = words_b.printed[b""][ids_b[ends]]
    return out


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """doc_id, counts, groups_sha256, pairs and times of every row of `docs`; see `align`."""
    lists = [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in _COUNTS], ("groups_sha256", pa.string()), *lists])

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for start, end in batches(texts):
                *counts, groups, pairs, times = zip(*align(texts[start:end], first, second))
                digests = [sha256(g).hexdigest() if g else "" for g in groups]
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32))
                columns = [
                    batch.column(0).slice(start, end - start),
                    *[pa.array([int(n) for n in c], pa.int64()) for c in counts],
                    pa.array(digests),
                    *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v).astype(np.int64))) for v in (pairs, times)],
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    counts = ", ".join(f"{n} bigint" for n in _COUNTS)
    columns = f"doc_id bigint, {counts}, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(work, columns)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(pair, held, best): documents that hold each pair, and whether no other pair of its first id is in more."""
    counts = pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    counts = store_table(pairs.sparkSession, counts, "token_pairs")
    first = F.shiftright("pair", _SIDE).alias("first")
    highest = counts.groupBy(first).agg(F.max("held").alias("highest"))
    rated = counts.withColumn("first", first).join(highest, "first")
    return rated.select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))


def _rate_links(links: DataFrame, rated: DataFrame, most: int) -> DataFrame:
    """Add `held` and `best` to (row, pair, times).

    The most frequent pairs, at most `most`, are broadcast.  They make up nearly
    all links, so few are left for a join that moves them.
    """
    level = F.floor(F.log2("held")).alias("level")
    kept, fewest, everything = 0, 64, True
    for row in sorted(rated.groupBy(level).count().collect(), reverse=True):  # a row per power of two
        kept += row["count"]
        if kept > most:
            everything = False
            break
        fewest = row["level"]
    is_frequent = level >= fewest
    looked_up = links.join(F.broadcast(rated.where(is_frequent)), "pair", "inner" if everything else "left")
    if everything:
        return looked_up
    rare = looked_up.where("held is null").drop("held", "best").join(rated.where(~is_frequent), "pair")
    return looked_up.where("held is not null").unionByName(rare)


def align_tokenizers(docs: DataFrame, first: str, second: str, most_broadcast: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level vocabulary and a piece vocabulary in every row of `docs` (doc_id, text).

    Both encode the text with a space before it.  Returns doc_id, n_a, n_b,
    n_groups, n_links (overlapping tokens), n_best (links whose pair of ids is in as many
    documents as any pair with the same first id), count_sum (documents holding the
    pair, summed over the links) and groups_sha256.  A null or empty text, or one that
    either side cannot spell exactly, has no tokens: zeros and ''.  Repeated
    rows count as often as they occur; an empty table gives an empty one; other columns are ignored.
    """
    spark = docs.sparkSession
    numbered = aligned(docs, first, second).withColumn("row", F.monotonically_increasing_id())
    stored = store_table(spark, numbered, "alignment")
    rated = store_table(spark, pair_counts(stored), "rated_token_pairs")
    links = stored.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")
    sums = _rate_links(links, rated, most_broadcast).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("held") * F.col("times")).alias("count_sum"),
    )
    whole = stored.drop("pairs", "times").join(sums, "row", "left")
    rates = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return whole.select("doc_id", *_COUNTS, *rates, "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document of the folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return align_tokenizers(
        docs, first or tokenizer_path("byte_bpe_50k.json"), second or tokenizer_path("piece_bpe_32k.model")
    )
