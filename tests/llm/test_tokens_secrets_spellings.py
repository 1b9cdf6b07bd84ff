"""Tokenizer alignment, secret scan and spelling variants against brute force, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelkit.llm import alignment, secret_scan, spellings
from panelkit.llm.tokens import PieceEncoder, TextEncoder, tokenizer_path

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = [None, "", " ", "  a  b \n\n c  ", "x▁y", "🙂 <|endoftext|> <s></s>\x00\x07", "é ﬁ ½\r\n\tz", "a" * 3000, "\nfoo\n bar", "same", "same"]


def ids_of(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def test_special_tokens_keep_their_ids_unless_they_are_text():
    # Made-up text that holds the string of a special token.
    text, path = "before <|endoftext|> after", tokenizer_path(FIRST)
    plain = Tokenizer.from_file(path)
    assert ids_of(TextEncoder(path, 9).encode(text)) == [*plain.encode(text, add_special_tokens=False).ids, 9]
    plain.encode_special_tokens = True
    own = TextEncoder(path, 9, special_as_text=True)
    assert ids_of(own.encode(text)) == [*plain.encode(text, add_special_tokens=False).ids, 9]
    assert ids_of(own.encode(text)) != ids_of(TextEncoder(path, 9).encode(text))


def test_piece_encoder_equals_the_model():
    own, plain = PieceEncoder(tokenizer_path(SECOND)), SentencePieceProcessor(model_file=tokenizer_path(SECOND))
    for text in [t for t in ODD if t] + ["One  line.\nNext one,\n\n and an end \n", "don't  x "]:
        assert ids_of(own.encode(text)) == plain.encode(text)


def aligned_by_walking(texts: list[str | None]) -> list[tuple]:
    """Walk along both token lists of each text at once."""
    a, b = Tokenizer.from_file(tokenizer_path(FIRST)), SentencePieceProcessor(model_file=tokenizer_path(SECOND))
    a.encode_special_tokens = True
    spell_a, spell_b = TextEncoder(tokenizer_path(FIRST), 0).spellings(), PieceEncoder(tokenizer_path(SECOND)).spellings()
    found = []
    for text in texts:
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(spell_a[i] for i in left) != whole or b"".join(spell_b[i] for i in right) != whole:
            left = right = []
        links, groups, i, j, end_a, end_b = [], [], 0, 0, 0, 0
        while i < len(left):
            if end_a == end_b:
                groups.append(([], []))
            if end_a <= end_b:
                groups[-1][0].append(left[i])
            if end_b <= end_a:
                groups[-1][1].append(right[j])
            end_a, end_b = (
                end_a + len(spell_a[left[i]]) if end_a <= end_b else end_a,
                end_b + len(spell_b[right[j]]) if end_b <= end_a else end_b,
            )
            links.append((left[i], right[j]))
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        found.append((left, right, groups, links))
    held = Counter(pair for *_, links in found for pair in set(links))
    highest = defaultdict(int)
    for (first, _), n in held.items():
        highest[first] = max(highest[first], n)
    rows = []
    for left, right, groups, links in found:
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(held[p] == highest[p[0]] for p in links)
        digest = sha256(printed.encode()).hexdigest() if printed else ""
        rows.append((len(left), len(right), len(groups), len(links), best, sum(held[p] for p in links), digest))
    return rows


@pytest.mark.parametrize("most_broadcast", [1 << 20, 5, 0])
def test_alignment_equals_walking_along_both_sides(spark, most_broadcast):
    chance = random.Random(3)
    # Made-up words of random letters, which both tokenizers cut in many ways.
    texts = [*ODD, *(" ".join("".join(chance.choices("aeinrst", k=chance.randint(1, 9))) for _ in range(60)) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("row", F.lit("x"))
    paths = tokenizer_path(FIRST), tokenizer_path(SECOND)
    rows = sorted(alignment.align_tokenizers(docs, *paths, most_broadcast=most_broadcast).collect())
    assert [tuple(r)[1:] for r in rows] == aligned_by_walking(texts)
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_trigram_queries():
    query = secret_scan.trigram_query
    assert query("abc|xabcd") == [{"abc"}]
    assert query("(?i:Key)_?ring") == [{"key", "ey_", "y_r", "_ri", "rin", "ing"}, {"key", "eyr", "yri", "rin", "ing"}]
    assert query("abcd+e.fgh") == [{"abc", "bcd", "fgh"}]
    assert query("[0-9a-f]+") == query("(abc)?") == query("ab") == query("é" * 5) == []


def test_every_match_satisfies_its_trigram_query():
    # Made-up credentials of every kind.
    samples = {
        "assign": ["PassWord = 'abcdefgh'", "passwd:12345678", 'secret": "x/y+z=123"', "api_key=aaaaaaaa", "APIKEY : bbbbbbbbb"],
        "access": ["AKIA" + "Z9" * 8],
        "github": ["ghp_" + "a1" * 18, "ghs_" + "B" * 40],
        "google": ["AIza" + "x-_" * 11 + "yz"],
        "slack": ["xoxb-1234567890-abc"],
        "private_key": ["-----BEGIN PRIVATE KEY-----", "-----BEGIN RSA PRIVATE KEY-----"],
    }
    for rule in secret_scan.RULES:
        for sample in samples.get(rule.kind, []):
            assert re.search(rule.pattern, sample)
            assert any(all(t in sample.lower() for t in held) for held in secret_scan.trigram_query(rule.pattern)), sample


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials among other words, some too short to count.
    texts = [
        None,
        "",
        "é🙂 SeCret:\"aaaa\" token='bbbbbbbbb' secret=token:abcdefgh12 " + "a" * 40 + "Key",
        "api_key=short apikey: longenough1 " + "0123456789abcdef" * 2,
        "ghp_" + "A1" * 20 + " AKIAAKIA12 AKIA" + "Q" * 12,
        "password is not shown, tokens neither",
        "token = abcdefgh " * 1000,
        "password = abcdefgh1",
        "password = abcdefgh1",
    ]
    rows = [(None if i == 7 else i // 2, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, asked string, row int")
    expected = []
    for i, text, *_ in rows:
        spans = [
            (m.start(), number, m.end(), rule.kind)
            for number, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.least
        ]
        expected.append((i, [(start, end, kind) for start, _, end, kind in sorted(spans)]))
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.find_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
    only_hex = [r for r in secret_scan.RULES if r.kind == "hex"]
    assert sum(len(r.spans) for r in secret_scan.find_secrets(docs, only_hex).collect()) == 2


def edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 7])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "BLOCK", block)
    chance = random.Random(11)
    # Made-up words over few letters, so that many are one edit apart and edits repeat letters.
    counts = Counter({"".join(chance.choices("abé", k=chance.randint(1, 8))): chance.randint(1, 40) for _ in range(500)})
    counts["aaaaaaaaaaaaaaaa"], counts["aaaaaaaaaaaaaaaaa"] = 3, 90
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    words = spark.createDataFrame(rows, "word string, form int").repartition(3)
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    near = {w: [v for v in kept if edit_apart(w, v)] for w in kept}
    form = {w: min(others, key=lambda v: (-kept[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in form.items() if kept[v] >= 2 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), kept[w], len(near[w]), kept.get(form.get(w))) for w in kept}
    found = spellings.spelling_variants(words, least_length=4).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 200
    assert spellings.spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spellings.spelling_variants(words, ratio=1.0)


def test_words_keep_capitals_beyond_z(spark):
    docs = spark.createDataFrame([(1, "Été À-b x×Y 12Z"), (2, None), (None, "")], "doc_id bigint, text string")
    assert [r.word for r in spellings.words_of(docs).collect()] == ["Été", "À", "b", "x×y", "z"]
