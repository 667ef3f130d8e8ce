"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, urls and pages here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from gamepulse.llm import (decontamination, fingerprints, languages, near_duplicates, sentence_pieces, sharding, token_files,
                           url_rules, warc)
from gamepulse.llm.main_text import main_text

ODD_TEXTS = ["", None, "one", "One two three four", "  ", "a b c d e f g h i j k l", "a b c d e f g h i j k l",
             "é ü 漢字 🙂\n\nnew\tline", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_url_rules(spark):
    urls = ["http://a.COM/x", "https://example.com/en/1?q", "http://www.example.com/en/", "http://m.example.com/en", "ftp://x.net/es/1",
            "http://x.net/", "http://notexample.com#a", None, "nonsense", "http://com", "http://example.com/en/1?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")

    def expected(url):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h), len(p), h + p, v) for h, p, v in url_rules.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    got = {r[0]: tuple(r[1:]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: expected(url) for i, url in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_round_trip_and_fetch(spark, tmp_path):
    same = "<p>é</p>" * 200
    html = [same, "short", same, None, "short", "line\r\n\r\nend", same + "!"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    got = {r["id"]: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert sorted(got) == list(range(len(html)))
    assert got[0].refers_to == 2 and got[0].record_type == "revisit" and got[0].payload_bytes == len(same.encode())
    assert all(bytes(got[i].payload).decode() == (h or "") for i, h in enumerate(html) if i)
    one = warc.fetch(index, str(tmp_path), spark.createDataFrame([(5,)], "id long")).collect()
    assert [bytes(r.payload).decode() for r in one] == [html[5]]


@pytest.mark.parametrize("block_bytes", [1 << 25, 40])
def test_passages_equal_brute_force(spark, block_bytes):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice("abcd") for _ in range(n))
    items = [(i, text(draw.choice([3, 9, 10, 14]))) for i in range(8)] + [(90, None), (91, "...")]
    rows = [(i, text(draw.randint(0, 400))) for i in range(30)] + [(99, None)]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for r in found.collect():
        words, hit, held = (r["text"] or "").split(), set(), set()
        for item, passage in items:
            own = [w for w in (passage or "").split() if w.isalpha()]
            k = min(10, len(own))
            for j in range(len(own) - k + 1 if own else 0):
                for at in range(len(words) - k + 1):
                    if words[at : at + k] == own[j : j + k]:
                        hit.update(range(at, at + k))
                        held.add(item)
        assert (r.n_words, set(r.hit_words), set(r["items"])) == (len(words), hit, held)


def test_languages_held_out(spark, sf, docs):
    got = languages.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    share = got.where("held_out and lang is not null").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert share > 0.95
    model = languages.Model(["aa", "bb"], np.log([0.5, 0.5]), np.full((2, languages.BUCKETS), -11.0))
    odd = {r.doc_id: r for r in languages.predict(docs, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 4)] == ["und", "und", "aa", "und"]


def test_fingerprints_insert_delete_and_order(spark, docs):
    texts = [(1, "first line\nsecond line here"), (2, "second line here\nfirst line"), (3, "first line"), (4, "second line here")]
    got = {r[0]: r[1] for r in fingerprints.fingerprint(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1] == got[2] == fingerprints.combine(got[3], got[4])
    assert fingerprints.combine(got[1], got[4], -1) == got[3] != got[4]
    rows = fingerprints.compare_with_next(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    for r in rows:
        text, after = ODD_TEXTS[r.doc_id] or "", ODD_TEXTS[r.doc_id - 1] or ""
        assert r.edited == text[: len(text) - len(text) // 2] + after[: len(text) // 2]


def test_shards_hold_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}" if i % 5 else None) for i in range(1003)]
    got = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string")).toPandas()
    counts = got.groupby("shard").size()
    assert counts.max() - counts.min() <= 1 and len(got) == 1003
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    per_source = got[got.source == "big"].groupby("shard").size()
    assert per_source.max() - per_source.min() < 2 * got.source.nunique(dropna=False)


def test_main_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>t</b>wo"
            "<p>three<br>four<div class='ad-box'>Buy</div><form><input><p>Sign up</p></form></article>"
            "<div class=comments><article>Nice text, I liked it a lot</article></div><footer>Foot</footer></body>")
    assert main_text(page) == "A & B One two three four"
    assert main_text(None) == main_text("") == ""


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=x>", "", "<body><article><p>"])
def test_main_text_without_end_of_head(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>\n{start}The article's text</html>"
    assert main_text(page) == "The article's text"


def test_token_files_equal_the_library(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(50, "Don't<|endoftext|> stop…\"", "")], docs.schema)
    index = token_files.write_tokens(docs.unionByName(extra), str(tmp_path), path)
    start = 0
    for r in token_files.read_tokens(index, str(tmp_path)).orderBy("id").collect():
        text = "Don't<|endoftext|> stop…\"" if r.id == 50 else ODD_TEXTS[r.id] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_pieces_equal_the_library_and_decode(spark, docs):
    from sentencepiece import SentencePieceProcessor

    model = sentence_pieces.piece_model()
    library = SentencePieceProcessor(model_file=model)
    for r in sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert (r.ids, r["text"]) == (library.encode(text), text)


def test_near_duplicates_equal_brute_force(spark, docs):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghijklmnop") * 2 + str(draw.randint(0, 99)) for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(6):
            texts.append(" ".join(w if draw.random() > 0.02 else "changed" for w in words))
    texts += ODD_TEXTS
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_groups(rows, words=4).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_sketches_take_four_bytes_a_minimum(spark, docs):
    rows = docs.selectExpr("doc_id as id", "text")
    sizes = {len(row.minima) for row in near_duplicates._sketches(rows, 4).collect() if row.minima is not None}
    assert sizes == {4 * near_duplicates.BANDS * near_duplicates.DEPTHS[0]}


def test_near_duplicates_among_many_of_one_template(spark):
    """Made-up documents share most words; only each pair's own words make it alike enough."""
    template = " ".join(f"t{i}" for i in range(165))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    texts = [f"{template} {own(f'single{i}', 26)}" for i in range(3000)]
    for i in range(200):
        texts += [f"{template} {own(f'pair{i}', 6)} {own(f'{side}{i}', 20)}" for side in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.find_groups(rows, words=4).collect()}
    assert got == {i: i - (i >= 3000 and i % 2) for i in range(len(texts))}


def test_pipeline_drops_languages_without_labels(spark, sf):
    labelled = spark.read.parquet(f"{sf}/documents.parquet")
    unlearned = ["Все люди рождаются свободными и равными в своем достоинстве и правах.",
                 "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
                 "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα."]
    learned = ["All human beings are born free and equal in dignity and rights."]
    more = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(learned + unlearned)], "doc_id long, text string")
    docs = labelled.unionByName(more, allowMissingColumns=True)
    kept = corpus_pipeline.known_language(spark, docs, sf)
    assert kept.where("lang is not null").count() == labelled.count()
    assert [r.doc_id for r in kept.where("lang is null").collect()] == [-1]


def test_pipeline_groups_rows_with_null_and_repeated_ids(spark, sf):
    rows = [(None, "a text of its own without an id"), (None, "another text without an id"), (7, "the same row twice"),
            (7, "the same row twice"), (None, "a copy with and without id"), (9, "a copy with and without id"), (7, "same id but other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, sf)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {(None, "a copy with and without id")}, key=str)


def test_pipeline_keeps_documents_with_a_short_benchmark_answer(spark, tmp_path):
    items = [(1, "Paris"), (2, "one two three four five six"), (3, None), (4, "été 漢字")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We went to Paris in the spring", "Paris!", "so one two three four five six it is", "l' été 漢字", "nothing", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_pipeline_keeps_columns_and_clean_documents(spark, sf):
    kept = spark.read.parquet(f"{sf}/documents.parquet").withColumnRenamed("n_chars", "score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf)
        assert kept.columns == ["doc_id", "text", "lang", "source", "score"]
    assert kept.count() > 800
