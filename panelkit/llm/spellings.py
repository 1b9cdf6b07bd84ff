"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

Two such words share a prefix and a suffix that together cover all but one letter
of the longer word, so they also share either their first or their last half.  Words
are grouped by these halves, and within a group they are laid out as matrices of code
points, padded to one width, and compared block by block: the common prefix and suffix
lengths of every two rows tell which are one edit apart.

Groups of any size are cut into blocks that meet in cells, so a task holds two
blocks at most.  A cell gives back one row per word, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.near_duplicates import in_cells
from panelkit.sources.store import store_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK, TILE = 2048, 256
_NEAR = "word string, n_near bigint, order bigint, form string"


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of letters in `docs`, in lower case as far as A to Z go."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    lowered = F.translate("word", _CAPITALS, _CAPITALS.lower())
    # Most words have no capital, and comparing is cheaper than translating letter by letter.
    return runs.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lowered))


def _matrix(words: np.ndarray, width: int, padding: int, align_end: bool) -> np.ndarray:
    """Code points of the words, one row each, padded after the last letter or before the first."""
    joined = np.array([w.rjust(width, "\0") for w in words] if align_end else words, dtype=f"U{width}")
    points = joined.view(np.uint32).reshape(len(words), width)
    return np.where(points == 0, np.uint32(padding), points)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading columns every row of `left` shares with every row of `right`."""
    alive = np.ones((len(left), len(right)), bool)
    length = np.zeros(alive.shape, np.int32)
    for a, b in zip(left.T, right.T):
        alive &= a[:, None] == b[None, :]
        if not alive.any():
            break
        length += alive
    return length


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which words of `left` and `right` are one edit apart, length of their common prefixes), as matrices."""
    sizes = [np.array([len(w) for w in side]) for side in (left, right)]
    width = max(int(s.max(initial=1)) for s in sizes)
    # Different padding on the two sides never counts as common.
    rows = [_matrix(side, width, 0x110000 + i, False) for i, side in enumerate((left, right))]
    ends = [_matrix(side, width, 0x110000 + i, True)[:, ::-1] for i, side in enumerate((left, right))]
    prefix, suffix = _common(*rows), _common(*ends)
    shorter, longer = np.minimum.outer(*sizes), np.maximum.outer(*sizes)
    same = (prefix == longer) & (shorter == longer)
    return (prefix + suffix >= longer - 1) & (longer - shorter <= 1) & ~same, prefix


def _near_words(tile: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one, of each word of one or more cells."""
    tile = tile.sort_values(["order", "word"])
    paired = bool(tile["paired"].iloc[0])
    left, right = (tile[tile["part"] == part] for part in (0, 1)) if paired else (tile, tile)
    if not len(left) or not len(right):
        return pd.DataFrame({"word": [], "n_near": [], "order": [], "form": []})
    words = left["word"].to_numpy(), right["word"].to_numpy()
    near, prefix = one_edit_apart(*words)
    # Two words meet for their shorter length only, and by their last half only if the first one differs.
    shorter = np.minimum.outer(*[np.array([len(w) for w in side]) for side in words])
    length = left["length"].to_numpy()[:, None]
    near &= (left["cell"].to_numpy()[:, None] == right["cell"].to_numpy()[None, :]) & (shorter == length)
    near &= (prefix >= length // 2) == left["first_half"].to_numpy()[:, None]
    found = []
    for side, other, links in ((left, right, near), (right, left, near.T))[: 1 + paired]:
        count = links.sum(axis=1)
        some = np.flatnonzero(count)
        best = links[some].argmax(axis=1)  # rows are in the order in which forms are preferred
        names = side["word"].to_numpy(object)[some], other["word"].to_numpy(object)[best]
        found.append((names[0], count[some], other["order"].to_numpy()[best], names[1]))
    return pd.DataFrame(dict(zip(("word", "n_near", "order", "form"), map(np.concatenate, zip(*found)))))


def _walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of sorted cells, several small cells at a time."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if rest and frame["cell"].iloc[-1] == rest[0]["cell"].iloc[0]:
            rest.append(frame)
            continue
        frame = pd.concat([*rest, frame], ignore_index=True)
        yield from filter(len, _tiles(frame, whole=False))
        rest = [frame[frame["cell"] == frame["cell"].iloc[-1]]]
    if rest:
        yield from filter(len, _tiles(pd.concat(rest, ignore_index=True), whole=True))


def _tiles(frame: pd.DataFrame, whole: bool) -> Iterator[pd.DataFrame]:
    """Results of all cells of `frame`, or of all but the last one, which may go on."""
    cells = frame["cell"].to_numpy()
    edges = [*(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), *([len(cells)] if whole else [])]
    begin, until = 0, 0
    for edge in edges:
        paired = frame["paired"].iat[edge - 1]  # two blocks of a large group, which stay on their own
        if until > begin and (paired or edge - begin > TILE):
            yield _near_words(frame.iloc[begin:until])
            begin = until
        until = edge
        if paired:
            yield _near_words(frame.iloc[begin:until])
            begin = until
    if until > begin:
        yield _near_words(frame.iloc[begin:until])


def near_words(words: DataFrame, least_length: int = 1) -> DataFrame:
    """(word, n_near, form, form_n) of the words (word, n) that have others one edit away.

    `form` is the most frequent of these others, of equally frequent ones the
    first in code-point order.
    """
    length = F.length("word")
    # A pair is found where its shorter word has `length` letters, by its first or last half.
    places = [
        F.struct(at.alias("length"), F.lit(first).alias("first_half"), half(F.col("word"), F.floor(at / 2).cast("int")).alias("half"))
        for at in (length, length - 1)
        for first, half in ((True, F.left), (False, F.right))
    ]
    placed = words.select("word", (-F.col("n")).alias("order"), F.inline(F.array(*places))).where(F.col("length") >= least_length)
    keyed = placed.select("word", "order", "length", "first_half", F.xxhash64("length", "first_half", "half").alias("key"))
    cells = in_cells(keyed, "key", "word", BLOCK).drop("key").repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInPandas(_walk, _NEAR).groupBy("word")
    best = found.agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms (word, form) ends.

    Every round doubles the number of steps taken, and a form is at least twice as
    frequent as its word, so a handful of rounds is enough for any corpus.
    """
    spark = forms.sparkSession
    steps = store_table(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        moved = joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = store_table(spark, moved, "spelling_roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Group the spellings among `words` (one row per occurrence, column `word`).

    One row per different word of at least `least_length` code points that occurs
    at least `least_count` times: word, form (its most frequent near word, if
    that is at least `ratio` times as frequent), root (where the forms lead in the end, the
    word itself without a form), n, n_near and form_n.  Null and empty words are
    left out; an empty table gives an empty one; other columns are ignored.
    `ratio` must be above 1, or two words could be each other's form.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, not {ratio}")
    spark = words.sparkSession
    counts = words.where(F.length("word") >= max(1, least_length)).groupBy("word").agg(F.count("*").alias("n"))
    counts = store_table(spark, counts.where(F.col("n") >= least_count), "word_counts")
    near = store_table(spark, near_words(counts, least_length), "near_words")
    frequent = F.col("form_n") >= F.col("n") * ratio
    found = counts.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("form_n")).cast("bigint").alias("form_n"),
    )
    found = store_table(spark, found, "spelling_forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
