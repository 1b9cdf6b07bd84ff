"""Quality rules whose thresholds follow the data of each language and source.

Counts of every text are taken in place with array functions.  Their spread is
then described by one mergeable quantile sketch (KLL) per language, source and
measure, and a document is dropped when a measure lies far outside the middle
half of its own language and source.  Sketches are a few kilobytes whatever the
number of rows, so a very large source costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.common import table_path
from panelkit.sources.store import store_table

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Measure, and the least width of the middle half that its threshold assumes, so
# that a measure which is constant in a group does not reject the first exception.
MEASURES = {
    "symbols_per_word": 0.01,
    "chars_per_word": 0.25,
    "duplicate_lines": 0.5,
    "repeated_share": 0.05,
}
FENCE = 6.0


def _without(text: Column, letters: str) -> Column:
    return F.length(F.translate(text, letters, ""))


def _repeated_words(places: str) -> Column:
    """Words covered by windows whose hash occurs more than once.

    `places` is the sorted array of (hash, position) of a text that has such
    windows and null otherwise; equal hashes are neighbours in it.
    """
    entry = F.col(places)
    again = F.filter(
        entry,
        lambda x, i: (F.get(entry, i - 1)["hash"] == x["hash"]) | (F.get(entry, i + 1)["hash"] == x["hash"]),
    )
    positions = F.sort_array(F.transform(again, lambda x: x["at"]))
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(
        positions,
        start,
        lambda s, at: F.struct(
            (s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda s: s["words"],
    )
    return F.when(F.col(places).isNull(), F.lit(0).cast("bigint")).otherwise(covered)


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """`keep` columns of `docs` and the counts of their whole `text` (null: no words).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in runs of
    eight that occur twice or more, the first occurrence included).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *keep,
        _without(text, _SPACES).cast("bigint").alias("word_chars"),
        (F.length(text) - _without(text, _SYMBOLS)).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
    )
    last = F.size("_words") - WINDOW
    runs = F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("_words", i + 1, F.lit(WINDOW)))),
    )
    kept = [*keep, "word_chars", "n_symbols"]
    hashed = split.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        runs.alias("_runs"),
    )
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    located = F.when(
        repeats, F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    )
    sorted_runs = hashed.select(*kept, "n_words", "n_dup_lines", located.alias("_places"))
    return sorted_runs.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", _repeated_words("_places").alias("n_repeat_words")
    )


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "repeated_share": F.col("n_repeat_words") / words,
    }


def thresholds(counts: DataFrame) -> DataFrame:
    """Per language and source: `<measure>_low` and `<measure>_high`, from quantile sketches.

    Only documents that pass the base rule are described, so junk does not
    widen what counts as usual.
    """
    usual = counts.where(~F.col("base_failed")).select("lang", "source", *[m.alias(n) for n, m in _measures().items()])
    sketches = usual.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n).alias(n) for n in MEASURES])
    bounds = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        bounds += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return sketches.select("lang", "source", *bounds)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, `base_failed` and `kept` for every row of `docs` (doc_id, text, lang, source).

    The base rule fails texts of fewer than 20 words and texts of which more
    than 30% lies in repeated runs of eight words.  The others are kept if
    every measure is within the bounds of their language and source; a null
    language or source is a group of its own, and a group's only document sets
    its own bounds and is kept.  Rows are judged one by one, repeated or not.
    Other columns are ignored.
    """
    counts = text_counts(docs, "doc_id", "lang", "source")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = store_table(docs.sparkSession, counts.withColumn("base_failed", failed), "text_counts")
    bounds = thresholds(counts).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for name, measure in _measures().items():
        inside = inside & measure.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    judged = counts.join(bounds, same, "left")
    return judged.select(*counts.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the adaptive quality rules on every document of the folder."""
    judged = apply_rules(spark.read.parquet(table_path(data_dir, "documents")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "lang", "source")
