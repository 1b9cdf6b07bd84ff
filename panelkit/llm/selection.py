"""Choosing training documents by importance resampling.

Hashed n-gram models are fitted to wanted text, to all raw text and to the two
labelled kinds of raw text that are not wanted.  A document's importance weight
is the lowest ratio of its probability as wanted text to that under the others,
and the documents are drawn without replacement in proportion to
a power of their weights: Gumbel noise is added to each log weight and the k
largest sums are kept (Gumbel top-k).  k is the number of documents that are
more probable as wanted text.

Only n-grams that tell the two kinds apart clearly count.  The many that barely
do would otherwise add up to more than a few telling ones in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import batches, hash_words, mix
from panelkit.operators.ordering import with_position
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

BUCKETS = 1 << 18
SAMPLE = 4000
SHARPNESS = 20.0
_TOTAL = BUCKETS  # one more bucket, where the totals are kept
_REPEATED = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Features:
    """Which n-grams a model counts: up to pairs of words or single words, each occurrence or once per text."""

    pairs: bool
    once: bool
    smoothing: float
    least_ratio: float

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text number, bucket) of every n-gram."""
        words, bounds = hash_words(texts, marks_apart=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found = words % np.uint64(BUCKETS)
        if self.pairs and len(words):
            pair = mix(words[:-1] * np.uint64(3) + words[1:])
            pair[words[:-1] == words[1:]] = _REPEATED  # a repeated word counts as such, whichever it is
            within = owner[:-1] == owner[1:]
            found = np.concatenate([found, pair[within] % np.uint64(BUCKETS)])
            owner = np.concatenate([owner, owner[:-1][within]])
        found = found.astype(np.int64)
        if self.once:
            both = np.unique(owner * BUCKETS + found)
            owner, found = both // BUCKETS, both % BUCKETS
        return owner, found


# Poor text shows in how often ordinary n-grams occur, toxic text in words that other texts hardly contain.
# Raw text shows junk of kinds without labels: words that are common in the corpus but not in wanted text.
MODELS = {
    "poor": Features(pairs=True, once=False, smoothing=1e-6, least_ratio=1.0),
    "toxic": Features(pairs=False, once=True, smoothing=5e-3, least_ratio=2.0),
    "raw": Features(pairs=False, once=True, smoothing=5e-3, least_ratio=2.0),
}


def count_ngrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts of all (kind, text) rows of a task: at most one row per model, kind and bucket."""
    counts: dict[tuple[str, str], np.ndarray] = {}
    for frame in frames:
        for kind, group in frame.groupby("kind"):
            texts = group["text"].tolist()
            for name, features in MODELS.items():
                if kind not in (name, "wanted"):
                    continue
                sums = counts.setdefault((name, kind), np.zeros(BUCKETS + 1, np.int64))
                for start, end in batches(texts):
                    found = features.of(texts[start:end])[1]
                    sums += np.bincount(found, minlength=BUCKETS + 1)
                    sums[_TOTAL] += end - start if features.once else len(found)
    for (name, kind), sums in counts.items():
        seen = np.flatnonzero(sums)
        yield pd.DataFrame({"model": name, "kind": kind, "bucket": seen, "n": sums[seen]})


def sampled(known: DataFrame, sample: int) -> DataFrame:
    """About `sample` rows of each `kind`, chosen by the hash of their doc_id; all where there are fewer."""
    sizes = known.groupBy("kind").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    return known.join(F.broadcast(sizes), "kind").where(chance < F.col("share")).select("doc_id", "kind")


def learn_weights(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Log ratios of n-gram probabilities: wanted against poor, toxic and raw text.

    `labels` (doc_id, quality 0/1, toxic 0/1) covers some of `docs`.  About
    `sample` labelled documents of each kind are counted, and every row of
    `docs` as raw text; the counts are summed by Spark into one table of a fixed
    number of buckets.
    """
    kind = F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "wanted")
    known = labels.select("doc_id", kind.alias("kind")).where("kind is not null and doc_id is not null")
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled(known, sample)), "doc_id").select("kind", "text")
    every = texts.unionByName(docs.select(F.lit("raw").alias("kind"), "text"))
    counted = every.mapInPandas(count_ngrams, "model string, kind string, bucket bigint, n bigint")
    is_wanted = F.col("kind") == "wanted"
    sides = [F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(n) for c, n in ((is_wanted, "wanted"), (~is_wanted, "other"))]
    table = store_table(docs.sparkSession, counted.groupBy("model", "bucket").agg(*sides), "ngrams")
    totals = {r["model"]: r for r in table.where(F.col("bucket") == _TOTAL).collect()}
    weights = {}
    for name, features in MODELS.items():
        weights[name] = np.zeros(BUCKETS, np.float32)
        total = totals.get(name)
        if total is None or not total["wanted"] or not total["other"]:
            continue  # nothing to compare: the model says nothing
        wanted, other = (F.col(c) / F.lit(float(total[c])) + features.smoothing for c in ("wanted", "other"))
        ratios = table.where((F.col("model") == name) & (F.col("bucket") != _TOTAL)).select(
            "bucket", F.log(wanted / other).alias("ratio")
        )
        for row in ratios.where(F.abs("ratio") > features.least_ratio).toLocalIterator():
            weights[name][row["bucket"]] = row["ratio"]
    return weights


def log_weight(text: Column | str, weights: dict[str, np.ndarray]) -> Column:
    """Log importance weight of a text: the lowest of its log ratios; 0 for a text without words."""

    @F.pandas_udf("double")
    def weighed(texts: pd.Series) -> pd.Series:
        listed, out = texts.tolist(), np.zeros(len(texts))
        for start, end in batches(listed):
            found, sums = {}, []
            for name, features in MODELS.items():
                counted = (features.pairs, features.once)
                if counted not in found:
                    found[counted] = features.of(listed[start:end])
                owner, buckets = found[counted]
                sums.append(np.bincount(owner, weights[name][buckets], minlength=end - start))
            out[start:end] = np.min(sums, axis=0)
        return pd.Series(out)

    return weighed(text)


def gumbel_key(weight: Column | str, seed: int = 0) -> Column:
    """The sharpened log weight plus Gumbel noise that depends on the document and the seed alone."""
    weight = F.col(weight) if isinstance(weight, str) else weight
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(1 << 53))
    return weight * SHARPNESS - F.log(-F.log(chance))


def select(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",), seed: int = 0) -> tuple[DataFrame, float]:
    """Weigh every row of `docs` once; returns the stored rows and the lowest key kept.

    A stored row has the `columns` of its document in `row`, its `log_weight` and its
    `key`.  Rows that equal each other are kept or dropped together.  A null or
    empty text has log weight 0 and counts as wanted; without labels everything does.
    """
    weight = log_weight("text", learn_weights(docs, labels))
    weighed = docs.select(F.struct(*columns).alias("row"), "doc_id", weight.alias("log_weight"))
    keyed = weighed.select("row", "log_weight", gumbel_key("log_weight", seed).alias("key"))
    stored = store_table(docs.sparkSession, keyed, "importance")
    k = stored.where("log_weight >= 0").count()
    last = with_position(stored.select("key"), [F.col("key").desc()]).where(F.col("position") == k).head()
    return stored, last["key"] if last else float("inf")


def keep_selected(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of `docs` that the resampling keeps, with all their columns."""
    stored, lowest = select(docs, labels, ["*"], seed)
    return stored.where(F.col("key") >= lowest).select("row.*")


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight and verdict for every document of the folder."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    stored, lowest = select(docs, labels)
    return stored.select("row.doc_id", "log_weight", "key", (F.col("key") >= lowest).alias("kept"))
