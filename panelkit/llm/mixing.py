"""Mixing sources to target weights, with a limit on how often a source repeats.

Every source should supply its weight's share of the words.  A source too small
for its share is held at `max_epochs` times its size, and what it cannot supply
goes to the others in proportion to their weights until none is above its limit
(capped water-filling).  A document is then repeated as often as its source's
whole epochs say; the fraction left over takes the first documents of a seeded
random order until their words fill it.  Of rows that equal each other, and so
share a place in that order, only as many are taken as fit.

Only word counts are aggregated and sorted; texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.ordering import with_position
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 53
_BIN_BITS = 12  # a source's random order is cut into 4,096 bins, so no task sorts a whole source


def word_count(text: Column | str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: Column | str) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def _draw(seed: int) -> Column:
    """A document's place in the seeded random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")))), 64 - _DRAW_BITS)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add `target`: each source's share of `total` by `weight`, at most `max_epochs` times `source_size`.

    Sources are clamped in the order in which a rising level reaches their
    limits.  Clamping raises the level of the rest until the first source that
    stays below its limit, so the level sought is the highest one met.  The
    table has one row per source of the mixture.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), "source_key")
    clamped = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (total - clamped) / weight)
    highest = F.max("_level").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least(limit, highest * F.col("weight"))).drop("_level")


@dataclass
class Mixture:
    """How often each document is taken: `sized` has one row per document, `sources` one per source."""

    sized: DataFrame
    sources: DataFrame
    seed: int
    max_epochs: float

    def counted(self, rows: DataFrame) -> DataFrame:
        """`rows` (source_key, draw and more) with their source's plan and `copies`, how often each is taken."""
        planned = rows.join(self.sources.drop("source"), "source_key")
        partly = (F.col("draw") == F.col("last_draw")) & (F.col("last_taken") < F.col("last_rows"))
        most = F.lit(int(-(-self.max_epochs // 1)))

        def copies(extra: Column) -> Column:
            return F.least(F.col("epochs") + extra.cast("bigint"), most).cast("bigint")

        if self.sources.where("last_taken < last_rows").isEmpty():
            return planned.withColumn("copies", copies(F.col("draw") <= F.col("last_draw")))
        # Equal rows share a draw.  Where only some of them fit, they are stored once, numbered, and taken up to a place.
        tied = planned.where(partly).withColumn("_place", F.monotonically_increasing_id())
        tied = store_table(rows.sparkSession, tied, "mixture_ties")
        numbered = with_position(tied.select("source_key", "_place", "last_taken"), ["source_key", "_place"])
        first = numbered.groupBy("source_key").agg(F.min("position").alias("first"))
        fits = numbered.join(F.broadcast(first), "source_key").where("position < first + last_taken")
        upto = fits.groupBy("source_key").agg(F.max("_place").alias("_upto"))
        some = tied.join(F.broadcast(upto), "source_key").withColumn("copies", copies(F.col("_place") <= F.col("_upto")))
        others = planned.where(~partly).withColumn("copies", copies(F.col("draw") <= F.col("last_draw")))
        return others.unionByName(some.drop("_place", "_upto"))

    def repeat(self, docs: DataFrame) -> DataFrame:
        """The rows of `docs`, each as often as the mixture takes it, with the columns they came with."""
        whole = F.struct(*[docs[c] for c in docs.columns])
        rows = docs.select(whole.alias("row"), _source_key("source").alias("source_key"), _draw(self.seed).alias("draw"))
        taken = self.counted(rows).where("copies > 0")
        again = taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"))
        return again.select("row.*")


def mix(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0, weights: DataFrame | None = None) -> Mixture:
    """Plan a mixture of `docs` (doc_id, text, source) that has as many words as `docs`.

    `weights` (source, weight) defaults to 5, 2 and 1 in turn.  A null source
    is a source of its own; texts without words weigh nothing; repeated rows
    count as often as they occur; an empty table gives an empty mixture.
    """
    spark = docs.sparkSession
    columns = [F.col("doc_id"), _source_key("source").alias("source_key"), "source", word_count("text").alias("size")]
    sized = store_table(spark, docs.select(*columns, _draw(seed).alias("draw")), "mixture")
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cyclic_weights(sources)
    else:
        given = weights.select(_source_key("source").alias("source_key"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, "source_key")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = water_fill(sources, F.sum("source_size").over(everything), max_epochs)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("epochs", F.floor(share)).withColumn(
        "wanted", F.col("target") - F.col("epochs") * F.col("source_size")
    )

    # The bin of the random order in which the wanted words are reached, then the last document taken in it.
    shift = _DRAW_BITS - _BIN_BITS
    binned = sized.withColumn("bin", F.shiftright("draw", shift))
    bins = binned.groupBy("source_key", "bin").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    reached = bins.join(sources.select("source_key", "wanted"), "source_key").where(
        "before < wanted and wanted <= before + words"
    )
    # Rows that equal each other have one draw, so each draw is one row here, however many copies it stands for.
    draws = binned.join(reached.select("source_key", "bin", "before", "wanted"), ["source_key", "bin"])
    draws = draws.groupBy("source_key", "bin", "before", "wanted", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    earlier = Window.partitionBy("source_key").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("wanted") - F.col("before") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    fitting = F.when(F.col("words") > 0, F.floor(F.col("room") * F.col("rows") / F.col("words") + 0.5))
    fitting = F.coalesce(fitting, F.when(F.col("room") >= 0, F.col("rows")), F.lit(0))
    fitted = draws.withColumn("room", room).withColumn("taken", F.least(fitting, "rows"))
    some = F.when(F.col("taken") > 0, F.struct("draw", "taken", "rows"))
    last = fitted.groupBy("source_key").agg(F.max(some).alias("last"), F.min("bin").alias("bin"))
    last = last.select(
        "source_key",
        F.coalesce("last.draw", F.shiftleft("bin", shift) - 1).alias("last_draw"),
        F.coalesce("last.taken", F.lit(0)).alias("last_taken"),
        F.coalesce("last.rows", F.lit(0)).alias("last_rows"),
    )
    sources = sources.join(last, "source_key", "left").fillna(-1, ["last_draw"]).fillna(0, ["last_taken", "last_rows"])
    return Mixture(sized, store_table(spark, sources, "mixture_sources"), seed, max_epochs)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes from every document of the folder."""
    mixture = mix(spark.read.parquet(table_path(data_dir, "documents")))
    rows = mixture.counted(mixture.sized)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", taken, "copies", "source")
