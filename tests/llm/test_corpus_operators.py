"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import datetime
import hashlib
import html
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelkit.llm import archive, fingerprints, mixing, near_duplicates, packing, pages, pseudonyms, rules, selection, shards
from panelkit.llm.tokens import TextEncoder, tokenizer_path
from tests.conftest import table_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, cell string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample_texts() -> list[str | None]:
    """Made-up texts: prose with near copies, exact copies, empty and null ones, one very long, odd characters."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefgh", k=chance.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(chance.choices(words, k=chance.randint(5, 300))) + ".\nNext line." for _ in range(60)]
    for i in range(12):
        near = prose[0].split(" ")
        near[i * 2 % len(near)] = f"new{i}"
        prose.append(" ".join(near))
    odd = [None, None, "", "", "   \n\t ", "one", "one", "two words", "日本語 テキスト x 🙂", "a\x0bb\x0cc\x85d", "!! ** !!"]
    return [*prose, *prose[:5], *odd, " ".join(chance.choices(words, k=60_000))]


@pytest.fixture(scope="module")
def texts():
    return sample_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [
        (i * 3, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "x", "y", "z")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    own, plain = TextEncoder(tokenizer_path(name), 7), Tokenizer.from_file(tokenizer_path(name))
    for text in [t for t in texts if t][:90] + ["It's  they'LL \r\n x-1,000 Ünï <|endoftext|"]:
        expected = [*plain.encode(text, add_special_tokens=False).ids, 7]
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected


def test_archive_round_trip(spark, docs, texts, nothing, tmp_path):
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    path = archive.write_archive(docs, str(tmp_path / "a"), tokenizer, 2)
    rows = sorted(archive.read_archive(spark, path).collect())
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(texts))]
    for row, text in zip(rows, texts):
        ids = np.frombuffer(row.ids, "<u4")
        assert row.start == start and row.n_tokens == len(ids) and ids[-1] == 2
        assert plain.decode(ids[:-1].tolist()) == (text or "")
        start += len(ids)
    assert archive.read_archive(spark, path, doc_id=30).collect() == [rows[10]]
    empty = archive.write_archive(nothing, str(tmp_path / "b"), tokenizer, 2)
    assert archive.read_archive(spark, empty).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    table = packing.pack(docs.union(docs.limit(3)), tokenizer, 1, length=256).toPandas()
    for _, part in table.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 256
    once = table.drop_duplicates(["doc_id", "start"])
    assert (once.groupby("doc_id")["length"].sum() == once.groupby("doc_id")["doc_tokens"].first()).all()
    assert packing.pack(nothing, tokenizer, 1).count() == 0


def test_first_fit_decreasing_equals_a_plain_scan():
    chance = random.Random(1)
    sizes = [chance.randint(1, 100) for _ in range(500)]
    room: list[int] = []
    expected = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        if at == len(room):
            room.append(100)
        expected[i] = (at, 100 - room[at])
        room[at] -= sizes[i]
    assert packing.first_fit_decreasing(sizes, 100) == [expected[i] for i in range(len(sizes))]


def test_fingerprints(docs, texts, nothing):
    table = docs.select("doc_id", "text", fingerprints.fingerprint("text").alias("f")).toPandas()
    assert table["f"].nunique() == len({t or "" for t in texts})
    looked = fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id"]).toPandas().set_index("doc_id")["next_doc_id"]
    n = len(texts)
    assert looked.to_dict() == {i * 3: (i + 1) % n * 3 for i in range(n)}
    assert fingerprints.with_next(nothing.select("doc_id", "text"), ["text"]).count() == 0


def test_edits_are_located(spark):
    rows = [("a\nb\n\nc\nd", "a\nb\n\nc\nX"), ("a", "a"), ("a\nb\nc", "a\nnew\nb\nc"), ("a\n\nb", "a\n\nb\n\nc"), (None, "a")]
    table = spark.createDataFrame(rows, "old string, new string")
    old, new = fingerprints.merkle_tree("old"), fingerprints.merkle_tree("new")
    ends = table.select(fingerprints.edit_start(new, old), fingerprints.edit_end(new, old)).collect()
    places = [tuple(p and tuple(p) for p in r) for r in ends]
    # A last line without a line feed differs from the same line with one.
    assert places == [((1, 1), (0, 0)), (None, None), ((0, 1), (0, 2)), ((1, 0), (0, 0)), ((0, 0), (0, 0))]


def test_fingerprint_query_equals_plain_python(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table = fingerprints.document_fingerprints(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    whole = [t or "" for t in texts]
    following = [*whole[1:], whole[0]]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(whole, following)]
    assert table["n_chars"].tolist() == [len(t) for t in whole]
    assert table["edited_sha256"].tolist() == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert table["edit_start"].isna().tolist() == [a == b for a, b in zip(whole, edited)]
    runs = re.compile(r"(?:\S++(?<![.!?])\s++){0,3}+\S*+\s*+")

    def shared(one: str, other: str) -> float:
        a, b = ({r for r in runs.findall(t) if r} for t in (one, other))
        return 1.0 if one == other else 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0

    for column, others in (("near_edited", edited), ("near_next", following)):
        exact = np.array([shared(a, b) for a, b in zip(whole, others)])
        small = np.array([len(runs.findall(a + b)) < fingerprints.SKETCH for a, b in zip(whole, others)])
        error = np.abs(table[column].to_numpy() - exact)
        assert small.sum() > 40 and error[small].max() < 1e-9 and error.max() < 0.2


def test_shards_are_balanced_and_gapless(spark, nothing):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("text"))
    table = shards.shard(docs, shards=24).toPandas()
    loads = table.groupby("shard")["size"].sum()
    assert len(table) == 20_000 and loads.min() > 0.95 * loads.mean() and loads.max() < 1.02 * loads.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in table.groupby("shard")["slot"])
    grown = shards.shard(docs, shards=25).toPandas().merge(table, on="doc_id")
    assert (grown["shard_x"] != grown["shard_y"]).mean() < 0.35
    assert shards.shard(nothing).count() == 0


def test_pseudonyms_keep_format_and_links():
    key = b"k" * 32
    assert sorted(pseudonyms.permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))
    # Made-up values: the card and account numbers are well-known test numbers.
    text = "Pay 4111 1111 1111 1111 from DE89 3704 0044 0532 0130 00 on 2021-02-28, mail jo.doe1@mail.example.com, ip 10.0.0.1"
    new = pseudonyms.pseudonymise(text, key)
    assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", new.split(", ip")[0])) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text.split(", ip")[0]))
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert card != "4111111111111111" and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert card in pseudonyms.pseudonymise("again 4111111111111111.", key)
    for kept in ("4111 1111 1111 1112 is no card", "2021-02-30", "12345678 and 3.14", "", None):
        assert pseudonyms.pseudonymise(kept, key) == kept


def test_card_numbers_beside_other_numbers():
    key = b"k" * 32
    # Made-up sentences around well-known test card numbers and an invented one of no card network.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4111111111111111", "7536784127813050"]
    new = {card: pseudonyms.pseudonymise(card, key) for card in cards}
    for card in cards:
        assert new[card] != card
        for form in ("{} 12/25", "{} 123 ok", "{} 12/25 123", "no 7 {}", "12/25 {}", "2024 {} 1234 56", "{0} {0}", "{} 1 2 3 4 5 6 7 8"):
            assert pseudonyms.pseudonymise(form.format(card), key) == form.format(new[card]), form.format(card)
    dated = pseudonyms.pseudonymise("4111 1111 1111 1111 2021-02-28", key)
    assert dated == f"{new[cards[0]]} {pseudonyms.pseudonymise('2021-02-28', key)}"
    years = " ".join(map(str, range(1990, 2030)))
    assert pseudonyms.pseudonymise(years, key) == years


def test_dates_with_slashes_in_either_order():
    key = b"k" * 32
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(i) for i in range(366)]
    written = {d.strftime(form) for d in days for form in ("%m/%d/%Y", "%d/%m/%Y")}
    new = {date: pseudonyms.pseudonymise(date, key) for date in written}
    assert all(date != other for date, other in new.items()) and len(set(new.values())) == len(written)
    for date, other in new.items():
        datetime.datetime.strptime(other, "%d/%m/%Y" if int(date[:2]) > 12 else "%m/%d/%Y")
    assert pseudonyms.pseudonymise("31/02/2020 and 13/13/2020", key) == "31/02/2020 and 13/13/2020"


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages_table = spark.read.parquet(os.path.join(table_dir("sf0.01"), "pages.parquet")).toPandas()["html"].tolist()
    weights = pages.learn_weights(pages_table[:100])
    for page in pages_table[100:]:
        body = re.search("<article>(.*?)</article>", page, re.S)[1]
        expected = html.unescape(re.sub(r"<[^>]*>", "", re.sub(r"</?(?:p|h1)>|<br>", "\n", body)))
        assert pages.main_text(page, weights).split() == expected.split()
    # A made-up page without semantic markup.
    page = (
        "<div class='menu'><a>Home</a> Shop</div><div><h2>News &amp; more</h2><p>Many words of an\n article <i>he</i>re."
        "<script>var x='</p>'</script><form>Mail <input></form><p>Second part of it.</div>"
        "<div id=comments><p>Nice post, I liked it a lot and will tell all my friends</div><footer>(c)</footer>"
    )
    assert pages.main_text(page, weights) == "News & more\nMany words of an article here.\nSecond part of it."
    assert [pages.main_text(p, weights) for p in ("", None, "<", "<p>")] == ["", "", "<", ""]
    # A made-up article with long asides after a short introduction and before a short last paragraph.
    aside = f"<aside><h3>More</h3><p>{'Read <a>this</a> as well. ' * 40}</p></aside>"
    middle = "The long middle part goes on. " * 5
    page = f"<article><h1>Title</h1><p>A short introduction.</p>{aside}<p>{middle}</p>{aside}<p>These are the last words.</p></article>"
    assert pages.main_text(page, weights) == f"Title\nA short introduction.\n{middle.strip()}\nThese are the last words."


def test_articles_keep_links_lists_and_tables(spark):
    weights = pages.learn_weights(r[0] for r in spark.read.parquet(os.path.join(table_dir("sf0.01"), "pages.parquet")).select("html").collect())
    # A made-up page whose wrappers name what they have or lack.
    page = (
        '<body class="with-nav"><nav class="main-nav"><a href=x>Home</a> <a>Shop now</a></nav><div class="content has-sidebar">'
        '<article class="post no-comments"><h1>Title</h1><p>See <a href=a>this link</a> and <a>that\none</a>.</p>'
        "<ul><li>one</li><li><a>two</a></li></ul><table><tr><td>a</td></tr><tr><td>b</td></tr></table>"
        f"<p>{'Many words here. ' * 20}</p><p>The end.</p></article></div>"
        '<div class="site-footer"><a>Imprint</a> and other words</div></body>'
    )
    expected = ["Title", "See this link and that one.", "one", "two", "a", "b", ("Many words here. " * 20).strip(), "The end."]
    assert pages.main_text(page, weights) == "\n".join(expected)
    none = spark.createDataFrame([], "html string").select(pages.extract_text("html", weights).alias("text"))
    assert none.count() == 0


def test_account_numbers_beside_capitalised_words():
    key = b"k" * 32
    # Well-known example account numbers of several countries.
    for account in ("ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO9386011117947"):
        new = pseudonyms.pseudonymise(account, key)
        assert new != account and new[:2] == account[:2] and len(new) == len(account)
        for form in ("{} BIC", "IBAN {} PAID IN FULL", "AB12 {} EUR", "to {}.", "X1 {} {}"):
            assert pseudonyms.pseudonymise(form.format(account, account), key) == form.format(new, new)
    plain = "AB12 " + "A" * 5000 + "a"
    assert pseudonyms.pseudonymise(plain, key) == plain


def test_ordinary_words_after_a_secrets_name_stay():
    key = b"k" * 32
    for text in ("The secret: patience wins.", "Password: Required field", "token: well-known"):
        assert pseudonyms.pseudonymise(text, key) == text
    # Made-up secrets.
    for text, value in {'secret: "patience"': "patience", "password=patience": "patience", "token: abc123def": "abc123def", "auth: aBcdefgh": "aBcdefgh"}.items():
        assert value not in pseudonyms.pseudonymise(text, key)


def test_water_filling(spark):
    rows = [("a", "a", 100, 5.0), ("b", "b", 10, 5.0), ("c", "c", 1, 1.0), ("d", "d", 500, 2.0), ("e", "e", 0, 1.0)]
    table = spark.createDataFrame(rows, "source_key string, source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixing.water_fill(table, F.lit(611.0), 3.0).collect()}
    clamped: set[int] = set()
    while True:  # clamp and share out again until no source is above its limit
        free = [r for i, r in enumerate(rows) if i not in clamped]
        level = (611 - sum(3 * rows[i][2] for i in clamped)) / sum(r[3] for r in free)
        above = {i for i, r in enumerate(rows) if i not in clamped and level * r[3] > 3 * r[2]}
        if not above:
            break
        clamped |= above
    assert got == pytest.approx({r[0]: 3 * r[2] if i in clamped else level * r[3] for i, r in enumerate(rows)})


def test_mixture_comes_near_its_targets(docs, nothing):
    mixture = mixing.mix(docs)
    rows = mixture.counted(mixture.sized).toPandas()
    taken = (rows["size"] * rows["copies"]).groupby(rows["source_key"]).sum()
    miss = (taken - rows.groupby("source_key")["target"].first()).abs()
    assert (miss <= rows.groupby("source_key")["size"].max() / 2 + 1).all() and rows["copies"].max() <= 3
    again = mixture.repeat(docs)
    assert again.columns == docs.columns and again.count() == rows["copies"].sum()
    assert mixing.mix(nothing).repeat(nothing).count() == 0


def test_only_as_many_equal_rows_are_taken_as_fit(spark):
    # Made-up rows: a source of 1,000 copies of one row beside two sources of different rows.
    rows = [(1, "eight words are in this text of copies", "a")] * 1000
    rows += [(i, " ".join(["word"] * (i % 9)), "b" if i % 2 else None) for i in range(2, 900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(7)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    mixture = mixing.mix(docs, weights=weights)
    counted = mixture.counted(mixture.sized).toPandas()
    taken = (counted["size"] * counted["copies"]).groupby(counted["source_key"]).sum()
    miss = (taken - counted.groupby("source_key")["target"].first()).abs()
    assert len(counted) == len(rows) and (miss <= 4.5).all()
    again = mixture.repeat(docs).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in again} == {
        None if key == "null" else key[1:]: n for key, n in counted.groupby("source_key")["copies"].sum().items()
    }


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    grams = []
    for text in texts:
        words = WORD.findall(text or "")
        grams.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    n = len(texts)
    near = [[i != j and len(a & b) >= 0.8 * len(a | b) > 0 for j, b in enumerate(grams)] for i, a in enumerate(grams)]
    first = near_duplicates.linked_sets(n, lambda i, others: np.array(near[i])[others])
    table = near_duplicates.near_duplicates(docs).toPandas().sort_values("doc_id")
    assert table["n_links"].tolist() == [sum(row) for row in near]
    assert table["class_id"].tolist() == (first * 3).tolist()
    assert near_duplicates.keep_one_per_class(docs).count() == len(set(first))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    # Made-up texts: the second nearly equals the first, the third has its id but other words.
    one, other = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    rows = [(3, one), (7, one + " end"), (7, other), (7, other), (9, other + " end"), (None, one)]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in kept} == {(3, one), (7, other), (None, one)} and len(kept) == 3


def test_links_do_not_depend_on_ids(spark):
    # Made-up texts: near copies without an id, and one whose near copy has another text's id.
    one, other = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    rows = [(None, one), (None, one + " end"), (5, other), (5, "something else entirely in here"), (8, other + " end"), (9, None), (None, "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, _row string, node int")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == sorted(
        [("None", "None", 1)] * 2 + [("5", "5", 1), ("5", "5", 0), ("8", "5", 1), ("9", "9", 0), ("None", "None", 0)]
    )
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r._row for r in kept.collect()} == {"x"}
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["5", "5", "9", "None", "None", "None"]


def test_large_buckets_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 5)
    # Made-up near copies: every two differ in two of 60 words, so each links to all others.
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:60], f"x{i}", *words[60:]])) for i in range(33)]
    table = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    assert set(table["class_id"]) == {0} and set(table["n_links"]) == {32}


def test_selection_on_held_out_labels(spark, nothing):
    data = table_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("documents", "labels"))
    known = labels.where("doc_id % 2 = 0")
    weighed, lowest = selection.select(docs, known)
    held = weighed.select("row.doc_id", "key").join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    kept, wanted = held["key"] >= lowest, (held["quality"] == 1) & (held["toxic"] == 0)
    assert kept[wanted].mean() > 0.95 and kept[held["quality"] == 0].mean() < 0.05 and kept[held["toxic"] == 1].mean() < 0.25
    assert selection.keep_selected(nothing, labels).count() == 0
    assert selection.keep_selected(docs, labels.limit(0)).count() == docs.count()


def test_ngram_counts_and_weights_equal_brute_force(spark):
    # Made-up texts: "spam" is common in the corpus and no wanted text has it, yet no label names it.
    rows = [(i, f"good words number{i} here") for i in range(60)] + [(100 + i, f"spam words number{i}") for i in range(30)]
    docs = spark.createDataFrame([*rows, (None, "spam"), (7, None)], "doc_id bigint, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int")
    weights = selection.learn_weights(docs, labels)
    assert not weights["poor"].any() and not weights["toxic"].any()
    features = selection.MODELS["raw"]
    spam = features.of(["spam"])[1][0]
    ratio = np.log(features.smoothing / (31 / 92 + features.smoothing))
    assert np.flatnonzero(weights["raw"]).tolist() == [spam] and weights["raw"][spam] == pytest.approx(ratio, rel=1e-5)
    kept = selection.keep_selected(docs, labels)
    assert kept.columns == docs.columns and kept.where("text like 'spam%'").count() == 0 and kept.count() == 61


def test_quality_counts_equal_brute_force(docs, texts, nothing):
    table = rules.apply_rules(docs).toPandas().sort_values("doc_id")

    def repeated(text: str) -> int:
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        return len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)})

    whole = [t or "" for t in texts]
    assert table["n_words"].tolist() == [len(WORD.findall(t)) for t in whole]
    assert table["n_repeat_words"].tolist() == [repeated(t) for t in whole]
    assert not table.loc[table["base_failed"], "kept"].any() and table["kept"].mean() > 0.5
    assert rules.apply_rules(nothing).count() == 0


def test_pipeline_keeps_columns_and_odd_rows(spark):
    data = table_dir("odd")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data).checkpoint()
        assert docs.columns == columns and docs.count() > 500
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).count() > 500
