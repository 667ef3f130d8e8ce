"""Large ids, very long texts and clashing names leave results exact. All rows are made up for the tests."""

import pytest

from gamepulse.llm import fingerprints, languages, sharding, url_rules, warc

LARGE = 1 << 60


def test_large_page_ids_keep_their_digits(spark, tmp_path):
    same = "<p>again</p>" * 200
    rows = [(LARGE + i, f"http://www.example.com/en/{i}", same if i < 3 else None) for i in range(1, 5)]
    pages = spark.createDataFrame([*rows, (None, "http://x.net/fr/", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules)
    assert judged.schema["page_id"].dataType == pages.schema["page_id"].dataType
    assert {r.page_id for r in judged.collect()} == {None, *(row[0] for row in rows)}
    index = warc.write_archives(pages.where("page_id is not null"), str(tmp_path))
    records = {r.id: r.refers_to for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert records == {LARGE + 1: LARGE + 2, LARGE + 2: None, LARGE + 3: None, LARGE + 4: None}


def test_a_language_does_not_depend_on_the_texts_around(spark):
    texts = ["the cat and the dog", "der Hund und die Katze", "de", "el perro y el gato", "d", "und"]
    learned = spark.createDataFrame([(t, lang) for t, lang in zip(texts, ("en", "de", "es", "es", "de", "en"))] * 5, "text string, lang string")
    model = languages.learn(learned)
    frame = lambda found: spark.createDataFrame([(t,) for t in found], "text string").coalesce(1)
    score = lambda found: {tuple(r) for r in languages.predict(frame(found), model, with_fit=True).collect()}
    assert score(texts) == score(texts[::-1]) == set().union(*(score([t]) for t in texts))


def test_likeness_of_very_repetitive_texts(spark):
    rows = [(1, "word " * 100_000), (2, "word " * 50_000), (3, "other thing here")]
    found = {r.doc_id: r.near_next for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == pytest.approx(1.0) and found[3] < 0.5


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "source", "_size", "_of", "_draw", "_rank", "_share", "_place", "_row"]
    docs = spark.createDataFrame([(i, "ab"[i % 2], *[i] * 7) for i in range(20)], f"{names[0]} long, source string, " + ", ".join(f"{n} int" for n in names[2:]))
    out = sharding.interleave(docs, 3)
    assert out.columns == [*names, "shard", "slot"]
    assert sorted(r[:9] for r in out.collect()) == sorted(tuple(r) for r in docs.collect())
