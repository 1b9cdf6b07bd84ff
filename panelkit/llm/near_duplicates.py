"""Joining documents whose sets of word five-grams have a Jaccard similarity of 0.8 or more.

1. Texts with equal sets of five-grams are one text from here on, so copies cost nothing.
2. Each text gets MinHash values.  Texts that agree on a whole band of them meet in a bucket.
3. Within a bucket, pairs are compared on more and more MinHash values and dropped as soon as the posterior
   probability that they reach the threshold falls below a tolerance.  What is left links texts into candidate
   groups.
4. Within a candidate group every pair is verified on the five-grams themselves.

Buckets and groups of any size are cut into blocks, and every two blocks meet in
one cell, so a task holds two blocks at most and no pair is missed.  Cells give
back one row per text, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import batches, hash_words, mix, shingles
from panelkit.operators.components import propagate_labels
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

THRESHOLD = 0.8
WIDTH = 5
BANDS, ROWS = 24, 4  # a pair at the threshold misses every band with probability 3e-6
TOLERANCE = 1e-4
_VALUES = BANDS * ROWS
_STEPS = (16, 32, 64, _VALUES)
_MASKS = mix(np.arange(1, _VALUES + 1, dtype=np.uint64))
_FACTORS = mix(_MASKS) | np.uint64(1)
BUCKET_BLOCK, GROUP_BLOCK = 4096, 512


def posterior(matches: int, values: int, threshold: float) -> float:
    """Probability that the similarity is at least `threshold` after `matches` of `values`, from a uniform prior."""
    n = values + 1
    return sum(comb(n, j) * threshold**j * (1 - threshold) ** (n - j) for j in range(matches + 1))


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, fewest matches with which a pair stays in)."""
    return [(n, next(m for m in range(n + 1) if posterior(m, n, threshold) >= tolerance)) for n in _STEPS]


def min_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(MinHash values, number of five-grams, 16-byte digest of their set) of each text."""
    found, bounds = shingles(*hash_words(texts), WIDTH)
    counts = np.diff(bounds)
    values = np.full((len(texts), _VALUES), np.iinfo(np.uint64).max, np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        for i, (mask, factor) in enumerate(zip(_MASKS, _FACTORS)):
            values[filled, i] = np.minimum.reduceat((found ^ mask) * factor, bounds[:-1][filled])
    digests = [blake2b(np.unique(found[a:b]).tobytes(), digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]
    return values, counts, np.array(digests, dtype=object)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, node, content, grams, bands, sketch) of every row; `sketch` keeps one byte of each MinHash value."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("node", pa.binary()), ("content", pa.binary()), ("grams", pa.int64())]
        + [("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]
    )

    def sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for start, end in batches(texts):
                values, grams, content = min_hashes(texts[start:end])
                bands = np.zeros((end - start, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    bands = mix(bands * np.uint64(31) + values[:, i::ROWS])
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                sketch = (values >> np.uint64(16)).astype(np.uint8)
                columns = [
                    *[batch.column(i).slice(start, end - start) for i in (0, 2)],
                    pa.array(content.tolist(), pa.binary()),
                    pa.array(grams.astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text", text_name().alias("node")).mapInArrow(
        sign, "doc_id bigint, node binary, content binary, grams bigint, bands array<bigint>, sketch binary"
    )


def text_name() -> Column:
    """What a text is known by, whatever the ids of its rows: a digest, the same for a null and an empty text."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def in_cells(rows: DataFrame, key: str, order: str, block: int) -> DataFrame:
    """Add `cell`, `part` (0 or 1) and `paired` to rows that share a `key` with others; the rest is left out.

    The rows of a key are dealt by the hash of `order` into blocks of about `block`
    rows.  Each block has a cell of its own and one with every other block, where
    `paired` is true.  Keys are counted with partial sums and the counts joined
    back, so no task has to hold all rows of a frequent key.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block)
    counted = rows.join(counts, key).withColumn("_block", F.pmod(F.xxhash64(F.lit(block), order), blocks))
    met = counted.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    return met.select(
        *rows.columns,
        F.xxhash64(key, F.least("_block", "_other"), F.greatest("_block", "_other")).alias("cell"),
        (F.col("_block") > F.col("_other")).cast("int").alias("part"),
        (F.col("_block") != F.col("_other")).alias("paired"),
    )


def by_cell(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply `work` to the rows of each cell.

    Most cells hold two or three rows, so a task walks through sorted cells
    instead of starting anew for each.
    """

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for frame in frames:
            if rest and frame["cell"].iloc[0] == rest[0]["cell"].iloc[0] == frame["cell"].iloc[-1]:
                rest.append(frame)
                continue
            frame = pd.concat([*rest, frame], ignore_index=True)
            cells = frame["cell"].to_numpy()
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
            done = [work(frame.iloc[a:b]) for a, b in zip(edges, edges[1:])]
            if done:
                yield pd.concat(done, ignore_index=True)
            rest = [frame.iloc[edges[-1] :]]
        if rest:
            yield work(pd.concat(rest, ignore_index=True))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(walk, schema)


def linked_sets(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each item's connected set; `near(i, others)` tells which of `others` item i links to."""
    first, waiting = np.arange(n), np.arange(n)
    while len(waiting):
        seed, waiting = waiting[0], waiting[1:]
        reached = [seed]
        while reached and len(waiting):
            linked = near(reached.pop(), waiting)
            first[waiting[linked]] = seed
            reached.extend(waiting[linked])
            waiting = waiting[~linked]
    return first


def _plausible_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Texts of a bucket that may reach the threshold, as (node, bunch) rows."""
    sketch = np.frombuffer(b"".join(cell["sketch"]), np.uint8).reshape(len(cell), _VALUES)
    part, paired = cell["part"].to_numpy(), cell["paired"].iloc[0]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        alive = np.flatnonzero(part[others] != part[i]) if paired else np.arange(len(others))
        matches, before = np.zeros(len(alive), np.int64), 0
        for values, fewest in _FEWEST:
            matches += (sketch[others[alive], before:values] == sketch[i, before:values]).sum(axis=1)
            stay = matches >= fewest
            alive, matches, before = alive[stay], matches[stay], values
            if not len(alive):
                break
        linked = np.zeros(len(others), bool)
        linked[alive] = True
        return linked

    return _as_bunches(cell, linked_sets(len(cell), near))


def _as_bunches(cell: pd.DataFrame, first: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
    """One row per text that is linked to another, with the number of its set."""
    keep = np.bincount(first, minlength=len(first))[first] > 1
    names = mix(cell["cell"].to_numpy().view(np.uint64) + first.astype(np.uint64)).view(np.int64)
    columns = {"node": cell["node"].to_numpy(), "bunch": names, **more}
    return pd.DataFrame({k: v[keep] for k, v in columns.items()})


_FEWEST = fewest_matches()


def _verified_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Sets of texts linked by exact similarity, with each text's number of links in this cell."""
    cell = cell.drop_duplicates("node")
    n = len(cell)
    found, bounds = shingles(*hash_words(cell["text"].tolist()), WIDTH)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((owner, found))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    owner, found = owner[new], found[new]
    sizes = np.bincount(owner, minlength=n)
    # Common five-grams of every two texts: products of 0/1 matrices, some thousand five-grams at a time.
    _, gram, times = np.unique(found, return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    gram, owner = np.unique(gram[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((n, n), np.float32)
    step = 4096
    for low in range(0, int(gram.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(gram, [low, low + step])
        has = np.zeros((n, step), np.float32)
        has[owner[a:b], gram[a:b] - low] = 1
        common += has @ has.T
    links = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(links, False)
    if cell["paired"].iloc[0]:
        part = cell["part"].to_numpy()
        links &= part[:, None] != part[None, :]
    first = linked_sets(n, lambda i, others: links[i, others])
    return _as_bunches(cell, first, texts=links.sum(axis=1), documents=links @ cell["copies"].to_numpy())


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, node, class, documents, texts) of every row of `docs`: its text's name, its class and its links."""
    spark = docs.sparkSession
    signed = store_table(spark, signatures(docs), "signatures")
    worded = signed.where("grams > 0")
    texts = worded.groupBy("content").agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    )
    texts = store_table(spark, texts, "distinct_texts")

    met = in_cells(texts.select("node", F.explode("bands").alias("band")), "band", "node", BUCKET_BLOCK)
    buckets = met.drop("band").join(texts.select("node", "sketch"), "node")
    candidates = by_cell(buckets, _plausible_links, "node binary, bunch bigint")
    groups = _connected(candidates)

    met = in_cells(groups.select("node", "component"), "component", "node", GROUP_BLOCK)
    members = met.drop("component").join(texts.select("node", "copies"), "node")
    # Copies of a text have its name too; one of them is enough.
    named = docs.select(text_name().alias("node"), "text").join(groups.select("node"), "node", "left_semi")
    whole = members.join(named.dropDuplicates(["node"]), "node")
    links = store_table(
        spark,
        by_cell(whole, _verified_links, "node binary, bunch bigint, texts bigint, documents bigint"),
        "links",
    )
    counts = links.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    linked = texts.select("content", F.col("node").alias("first"), "copies").join(
        counts.withColumnRenamed("node", "first"), "first", "left"
    )
    linked = linked.join(_connected(links).withColumnRenamed("node", "first"), "first", "left")
    found = signed.select("doc_id", "node", "content", "grams").join(linked, "content", "left")
    return found.select(
        "doc_id",
        "node",
        F.when(F.col("grams") > 0, F.coalesce("component", "first")).alias("class"),
        (F.coalesce("documents", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("documents"),
        F.coalesce("texts", F.lit(0)).alias("texts"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and number of links of every row of `docs` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of the class), n_links
    (other documents with a similarity of 0.8 or more, copies included) and
    n_text_links (the different texts among them).  Texts of one to four words
    have one gram made of all their words.  A null or empty text, or one without
    words, is in a class of its own with no links.  Repeated rows are copies of
    each other.  Texts are known by their content, so rows without an id, or with
    another text's id, have their links too; a class without any id has a null
    class_id.  Other columns are ignored.
    """
    rows = store_table(docs.sparkSession, _classes(docs), "near_duplicates")
    names = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class", "left").select(
        "doc_id",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.col("documents").cast("bigint").alias("n_links"),
        F.col("texts").cast("bigint").alias("n_text_links"),
    )


def _connected(bunches: DataFrame) -> DataFrame:
    """(node, component): texts connected through shared bunches, named by the smallest of them."""
    labels = propagate_labels(bunches.select(F.col("node").alias("cbsa"), F.col("bunch").alias("name")).distinct())
    return labels.withColumnRenamed("cbsa", "node")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each class only the row with the smallest doc_id stays.

    Rows are told apart by id and text, so different texts that share an id are
    judged each on its own.  Of rows that repeat both, one stays, and so does one of all rows
    without words that share an id.  Rows without an id stay as they are.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    rows = _classes(known)
    # A text without words is a class of its own, with each of its ids.
    apart = F.when(F.col("class").isNull(), F.col("doc_id"))
    first = rows.groupBy(F.coalesce("class", "node").alias("text"), apart.alias("apart")).agg(F.min(F.struct("doc_id", "node")).alias("kept")).select("kept")
    whole = known.select(F.struct(*[known[c] for c in known.columns]).alias("row"), F.struct(F.col("doc_id").cast("bigint"), text_name().alias("node")).alias("kept"))
    kept = whole.join(first, "kept", "left_semi").dropDuplicates(["kept"]).select("row.*")
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes over every document of the folder."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
