"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, and the contiguous run with the highest sum is the main content; one
linear scan finds it.  The scores are log-odds learned from labelled pages: how
often a tag, or a word inside a kind of element, occurs within the article and
outside it.  Elements that are never part of an article, such as scripts, forms
or reader comments, are left out even inside the run.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.common import table_path

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|title|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements within a line of text; all others begin and end blocks.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never article text, and words in class or id names that mark such parts.
_OUTSIDE = set("nav footer aside form menu dialog head".split())
_OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
# Names that say what an element has or lacks, such as has-sidebar or no-comments, not what it is.
_ABOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S*", re.I)
_ARTICLE = ("article", "main")


def page_tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, ignored, in_article): kind is '#<element>' for text and the tag itself for a tag.

    `ignored` marks what lies in parts that are never article text.
    """
    tokens: list[tuple[str, str, bool, bool]] = []
    open_elements: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    at = 0

    def text(until: int) -> None:
        if until > at:
            _, label, ignored, inside = open_elements[-1]
            tokens.append((f"#{label}", page[at:until], ignored, inside))

    for match in _TOKENS.finditer(page):
        text(match.start())
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        closing = bool(match[2])
        _, label, ignored, inside = open_elements[-1]
        if name in _INLINE:
            tokens.append((f"{match[2]}{name}", "", ignored, inside))
        elif closing:
            tokens.append((f"/{name}", "", ignored, inside))
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        else:
            names = " ".join(x for found in _NAMES.findall(match[4] or "") for x in found if x)
            outside = name in _OUTSIDE or (name == "header" and not inside) or bool(_OUTSIDE_NAMES.search(_ABOUT.sub("", names)))
            outside = outside and name not in ("html", "body", *_ARTICLE)
            kind = f"{name}.{names.split()[0].lower()}" if names else name
            if name == "p" and open_elements[-1][0] == "p":
                open_elements.pop()
                _, label, ignored, inside = open_elements[-1]
            tokens.append((kind, "", ignored or outside, inside))
            if name not in _EMPTY:
                # Paragraphs and the like belong to the element around them.
                own = kind if name in ("div", "section", "ul", "ol", "table", "header", *_OUTSIDE, *_ARTICLE) else label
                open_elements.append((name, own, ignored or outside, inside or name in _ARTICLE))
    text(len(page))
    return tokens


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Log-odds of tags and of words per element, from pages that mark their article themselves.

    Parts that are never article text say nothing here: links and lists fill menus, but articles have them too.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for kind, text, ignored, within in page_tokens(page):
            if ignored:
                continue
            (inside if within else outside)[kind] += len(text.split()) if kind[0] == "#" else 1
    weights = {}
    totals = sum(inside.values()) + 1, sum(outside.values()) + 1
    for kind in inside.keys() | outside.keys():
        odds = math.log((inside[kind] + 0.5) / totals[0]) - math.log((outside[kind] + 0.5) / totals[1])
        # Words of an article count for it and tags against it, however common they are in articles.
        weights[kind] = odds if kind[0] == "#" and inside[kind] <= outside[kind] else 1.0 if kind[0] == "#" else min(odds, -0.1)
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The best run's text: one line per block, white space collapsed, character references decoded."""
    tokens = page_tokens(page or "")
    best, total, first, run = 0.0, 0.0, 0, (0, 0)
    for i, (kind, text, ignored, _) in enumerate(tokens):
        if ignored:  # left out of the text anyway, so it must not part what stands before and after it
            score = 0.0
        elif kind[0] == "#":
            score = len(text.split()) * weights.get(kind, 1.0)
        else:
            score = weights.get(kind, -0.5)
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, run = total, (first, i + 1)
    blocks, line = [], []
    for kind, text, ignored, _ in tokens[run[0] : run[1]]:
        if kind[0] == "#":
            if not ignored:
                line.append(text)
        elif kind in ("br", "/br"):
            line.append(" ")
        elif kind.lstrip("/").split(".")[0] not in _INLINE:
            blocks.append(line)
            line = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, line])
    return "\n".join(x for x in lines if x)


def labelled_sample(pages: DataFrame, most: int = 500) -> list[str]:
    """At most `most` pages that mark their article with an element of its own, chosen by hash."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html", F.xxhash64("html").alias("draw"))
    # The hashes alone settle which pages are chosen, so each task sends few bytes however many tasks there are.
    last = marked.select("draw").orderBy("draw").limit(most).agg(F.max("draw")).head()[0]
    return [r[0] for r in marked.where(F.col("draw") <= last).select("html").limit(most).collect()]


def extract_text(page: Column | str, weights: dict[str, float]) -> Column:
    """The main text of each page; a null or empty page has an empty text.

    Every row is read on its own, repeated or not; an empty table gives an empty one.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p, weights))

    return extracted(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the folder."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    texts = pages.select("page_id", "url", extract_text("html", learn_weights(labelled_sample(pages))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
