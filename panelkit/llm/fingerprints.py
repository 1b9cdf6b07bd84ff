"""Document fingerprints: Merkle trees over sections and paragraphs.

A paragraph is hashed with SHA-256, a section by the hashes of its paragraphs
and a document by the hashes of its sections, so equal roots mean equal texts,
and following the hashes that differ leads to the edited paragraphs.

The fingerprint is a short string: the root, then the smallest hashes of the
text's word runs.  The share of runs that two texts have in common is estimated
from these alone, at a size that does not grow with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans.common import table_path

_SECTION_ENDS = r"(?<=\n\n)(?=[^\n])"
_PARAGRAPH_ENDS = r"(?<=\n)(?=[^\n])"
# Up to four words, fewer where a sentence ends; every character lies in exactly one run.
_RUN = r"(?:\S++(?<![.!?])\s++){0,3}+\S*+\s*+"
SKETCH = 128


def merkle_tree(text: Column | str) -> Column:
    """Sections of a text, each with its `hash` and the hashes of its `paragraphs`.

    Blank lines end sections and line feeds end paragraphs.  A null text is
    treated as empty: one section with one empty paragraph.
    """
    text = F.coalesce(text, F.lit(""))
    leaves = F.transform(
        F.split(text, _SECTION_ENDS),
        lambda section: F.transform(F.split(section, _PARAGRAPH_ENDS), lambda p: F.sha2(p, 256)),
    )
    return F.transform(
        leaves, lambda hashes: F.struct(F.sha2(F.array_join(hashes, ""), 256).alias("hash"), hashes.alias("paragraphs"))
    )


def root(tree: Column | str) -> Column:
    """The hash of a whole tree; equal for equal texts only."""
    tree = F.col(tree) if isinstance(tree, str) else tree
    return F.sha2(F.array_join(F.transform(tree, lambda s: s["hash"]), ""), 256)


def _first_difference(one: Column, other: Column) -> Column:
    """Place, from 0, of the first pair of hashes that differ; null if the lists are equal."""
    place = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(place > 0, (place - 1).cast("int"))


def _paragraphs(tree: Column, section: Column) -> Column:
    return F.coalesce(F.get(tree, section)["paragraphs"], F.array().cast("array<string>"))


def edit_start(tree: Column | str, other: Column | str) -> Column:
    """(section, paragraph), from 0, where two trees begin to differ; null for equal trees.

    Only the section whose hash differs first is looked into.
    """
    tree, other = (F.col(t) if isinstance(t, str) else t for t in (tree, other))
    section = _first_difference(*(F.transform(t, lambda s: s["hash"]) for t in (tree, other)))
    paragraph = _first_difference(_paragraphs(tree, section), _paragraphs(other, section))
    return F.when(section.isNotNull(), F.struct(section.alias("section"), paragraph.alias("paragraph")))


def edit_end(tree: Column | str, other: Column | str) -> Column:
    """(section, paragraph), counted from 0 at the end of the texts, of the last difference; null for equal trees."""

    def reverse(t: Column | str) -> Column:
        return F.transform(F.reverse(t), lambda s: F.struct(s["hash"].alias("hash"), F.reverse(s["paragraphs"]).alias("paragraphs")))

    return edit_start(reverse(tree), reverse(other))


def fingerprint(text: Column | str) -> Column:
    """Root hash, a colon, and the sorted sketch of word runs as 8 hexadecimal digits each."""
    text = F.coalesce(text, F.lit(""))
    runs = F.filter(F.regexp_extract_all(text, F.lit(_RUN), F.lit(0)), lambda run: run != "")
    hashes = F.transform(runs, lambda run: F.xxhash64(run).bitwiseAND(F.lit(0xFFFFFFFF)))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)
    sketch = F.transform(smallest, lambda h: F.lpad(F.hex(h), 8, "0"))
    return F.concat(root(merkle_tree(text)), F.lit(":"), F.array_join(sketch, ","))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share (0 to 1) of word runs that two fingerprinted texts have in common; 1 for equal texts."""
    a, b = (F.split(F.split_part(F.col(x) if isinstance(x, str) else x, F.lit(":"), F.lit(2)), ",") for x in (one, other))
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    jaccard = F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)
    return F.when(F.col(one) == F.col(other), F.lit(1.0)).otherwise(2 * jaccard / (1 + jaccard))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the columns of the row with the next higher doc_id, after the last the first.

    Rows are dealt once into blocks of consecutive ids and looked ahead within
    them; the first row of each block is sent to the block before as well, so
    no block needs another.  Blocks follow approximate quantiles of the ids and
    there are as many as shuffle partitions.  Null ids come first; rows with
    equal ids follow each other in no particular order.
    """
    spark = docs.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * blocks)).head()[0] or []
    bounds = F.lit(sorted(set(found))) if found else F.array(F.lit(0).cast("bigint"))
    # Binary search: how many bounds are at or below the id.
    steps = [1 << i for i in reversed(range(len(found).bit_length() + 1))]
    doc_id = F.col("doc_id").cast("bigint")
    block = F.aggregate(
        F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(bounds, low + step - 1) <= doc_id, low + step).otherwise(low)
    )
    dealt = docs.withColumn("_block", block)
    firsts = dealt.groupBy("_block").agg(F.min("doc_id").alias("_first"))
    around = Window.orderBy("_block")
    every = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous = F.coalesce(F.lag("_block").over(around), F.last("_block").over(every))
    borders = firsts.select("_first", previous.alias("_before"))
    home = F.struct(F.col("_block").alias("_block"), F.lit(False).alias("_border"))
    earlier = F.struct(F.col("_before").alias("_block"), F.lit(True).alias("_border"))
    homes = F.when(F.col("_before").isNull(), F.array(home)).otherwise(F.array(home, earlier))
    sent = dealt.join(F.broadcast(borders), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    sent = sent.select(*docs.columns, F.inline(homes))
    ahead = Window.partitionBy("_block").orderBy("_border", "doc_id")
    looked = sent.select("*", *[F.lead(c).over(ahead).alias(f"next_{c}") for c in columns])
    return looked.where(~F.col("_border")).drop("_block", "_border")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document of the folder and a half-edited copy of it.

    The copy's second half is replaced by the beginning of the next document, so
    `near_edited` shows how a large edit shows up, beside the likeness of
    neighbouring documents, and `edit_start` and `edit_end` say between which
    paragraphs, counted from either end, the copy differs.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text")).withColumn("fingerprint", fingerprint("text"))
    pairs = with_next(own, ["text", "fingerprint"])
    replaced = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - replaced), F.substring(F.col("next_text"), F.lit(1), replaced)
    )
    copies = pairs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", "text", edited.alias("edited"))
    copies = copies.withColumns({"tree": merkle_tree("text"), "edited_tree": merkle_tree("edited")})
    printed = copies.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint("edited").alias("edited_fingerprint"),
        "next_fingerprint",
        edit_start("edited_tree", "tree").alias("edit_start"),
        edit_end("edited_tree", "tree").alias("edit_end"),
    )
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
        "edit_start",
        "edit_end",
    )
