"""Finding credentials in texts with a trigram inverted index.

A text can only match a rule's pattern if it holds certain runs of three
characters.  These are derived from the pattern as a Boolean query: alternatives,
each a set of trigrams that must all occur.  An inverted index lists the texts
that hold each trigram; intersecting its lists within an alternative and joining
the alternatives gives the candidates of a rule, and only these are searched with the
pattern itself.  A pattern without such trigrams, like a long run of hexadecimal
digits, is searched for in every text.

The lists are cut into shards of bounded size by a hash of the row, so neither
a trigram that most texts hold nor a large table makes a list that a task cannot hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.common import table_path

SHARD_ROWS = 1 << 15
_GAP = "\0"  # stands for unknown text, possibly none
_MOST_ALTERNATIVES = 64
_BATCH = 256


@dataclass(frozen=True)
class Rule:
    """What a kind of credential looks like: matches whose `group` is shorter than `least` characters do not count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=16),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def _texts(part: Sequence[tuple]) -> list[str]:
    """What a parsed pattern matches, as alternatives in lower case with gaps for what is open."""
    found = [""]
    for op, value in part:
        if op is ops.LITERAL:
            more = [chr(value).lower() if value < 128 else _GAP]
        elif op is ops.IN and len(value) <= 8 and all(o is ops.LITERAL and v < 128 for o, v in value):
            more = [chr(v).lower() for _, v in value]
        elif op is ops.BRANCH:
            more = [text for branch in value[1] for text in _texts(branch)]
        elif op is ops.SUBPATTERN:
            more = _texts(value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, inner = value
            more = [text if most == 1 else text + _GAP for text in _texts(inner)] if least else [_GAP]
            if (least, most) == (0, 1):
                more = ["", *_texts(inner)]
        elif op is ops.AT:
            more = [""]
        else:
            more = [_GAP]
        joined = sorted({a + b for a in found for b in more})
        found = joined if len(joined) <= _MOST_ALTERNATIVES else sorted({a + _GAP for a in found})
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case: each match of `pattern` holds all trigrams of one of them.

    Empty if the pattern can match without any particular trigram.
    """
    held = set()
    for text in _texts(_parser.parse(pattern)):
        parts = text.split(_GAP)
        held.add(frozenset(part[i : i + 3] for part in parts for i in range(len(part) - 2)))
    if frozenset() in held:
        return []
    return sorted((a for a in held if not any(b < a for b in held)), key=sorted)


def _row_key() -> Column:
    """Names a row by its content; rows that share a key by chance only make more candidates."""
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, trigrams: Sequence[str], shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(shard, trigram, rows): which rows of `docs` hold each of `trigrams`, in either case."""
    shards = docs.count() // shard_rows + 1
    lowered = docs.select(_row_key().alias("row"), F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.col("text").contains(t), F.lit(t)) for t in trigrams]))
    listed = lowered.select("row", F.explode(held).alias("trigram"))
    shard = F.pmod("row", F.lit(shards)).alias("shard")
    return listed.groupBy(shard, "trigram").agg(F.collect_set("row").alias("rows"))


def candidates(index: DataFrame, queries: Sequence[Sequence[frozenset[str]]]) -> DataFrame:
    """(row, asked): the rows that satisfy each query, with the numbers of the queries."""
    nothing = F.array().cast("array<bigint>")
    shards = index.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "rows"))).alias("lists"))

    def holding(trigrams: frozenset[str]) -> Column:
        return reduce(F.array_intersect, [F.coalesce(F.try_element_at("lists", F.lit(t)), nothing) for t in sorted(trigrams)])

    def answers(number: int, query: Sequence[frozenset[str]]) -> Column:
        rows = reduce(F.array_union, map(holding, query))
        return F.transform(rows, lambda row: F.struct(row.alias("row"), F.lit(number).alias("query")))

    found = [answers(number, query) for number, query in enumerate(queries) if query]
    pairs = shards.select(F.inline(F.flatten(F.array(*found))))
    return pairs.groupBy("row").agg(F.collect_set("query").alias("asked"))


def _pieces(text: Column, pattern: str) -> Column:
    """Each match of `pattern` with the number of code points between it and the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pieces = F.zip_with(found, between, lambda m, b: F.struct(m.alias("match"), F.length(b).alias("before")))
    return F.when(text.rlike(pattern), pieces)


def _spans(pieces: str, rule: Rule, number: int) -> Column:
    """(start, number, end) of the matches in a column made by `_pieces` that are long enough."""
    none = F.array().cast("array<struct<start: bigint, rule: int, end: bigint>>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["before"]
        end = start + F.length(piece["match"])
        spans = F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))))
        if rule.least:
            long_enough = F.length(F.regexp_extract(piece["match"], rule.pattern, rule.group)) >= rule.least
            spans = F.when(long_enough, spans).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_batch(so_far: Column, batch: Column) -> Column:
        more = F.aggregate(batch, F.struct(so_far["at"].alias("at"), none.alias("spans")), add)
        # Going through an array names the result, so that it is worked out once.
        joined = F.transform(
            F.array(more), lambda m: F.struct(m["at"].alias("at"), F.concat(so_far["spans"], m["spans"]).alias("spans"))
        )
        return F.get(joined, 0)

    # Appending to an array copies it, so a text with very many matches is taken in batches.
    starts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(_BATCH))
    batches = F.transform(starts, lambda at: F.slice(pieces, at, F.lit(_BATCH)))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.coalesce(F.aggregate(batches, begin, add_batch, lambda s: s["spans"]), none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of `docs` (doc_id, text).

    `spans` are (start, end, kind) in code points, in order of their start and
    then of `rules`.  A null or empty text has none.  Repeated rows and rows
    without an id are searched like any other; an empty table gives an empty
    one.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for held in query for t in held})
    searched = docs.withColumn("row", _row_key())
    if trigrams:
        searched = searched.join(candidates(trigram_index(docs, trigrams), queries), "row", "left")
    else:
        searched = searched.withColumn("asked", F.lit(None).cast("array<int>"))

    def asked(number: int) -> Column:
        pieces = _pieces(F.col("text"), rules[number].pattern)
        return F.when(F.array_contains("asked", number), pieces) if queries[number] else pieces

    found = searched.select("doc_id", *[asked(number).alias(f"found_{number}") for number in range(len(rules))])
    spans = F.array_sort(F.flatten(F.array(*[_spans(f"found_{i}", rule, i) for i, rule in enumerate(rules)])))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rule"]).alias("kind")))
    return found.select("doc_id", spans.alias("spans")).select("doc_id", named.alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the folder holds credentials, with counts and a digest of the three general kinds."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    general = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*general))), 256)
    return found.select("doc_id", *map(count, general), digest.alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
