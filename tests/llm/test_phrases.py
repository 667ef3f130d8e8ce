"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gamepulse.llm import phrases


def ngrams(words, depth):
    return Counter(tuple(words[i : i + k]) for k in range(1, depth + 1) for i in range(len(words) - k + 1))


def expected(rows, min_count, top, max_words=3):
    counts, total = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(ngrams(words, max_words))
    out = set()
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("depth", [1, 2, 3, 5])
def test_index_counts_every_phrase(depth):
    draw = np.random.default_rng(depth)
    runs = [draw.integers(1, 5, draw.integers(1, 30)) for _ in range(40)]
    ids = np.concatenate([np.append(run, 0) for run in runs])
    got = {tuple(map(int, words)): int(n) for found, sizes in phrases.PhraseIndex(ids, depth).phrases() for words, n in zip(found, sizes)}
    assert got == sum((ngrams(run.tolist(), depth) for run in runs), Counter())


@pytest.mark.parametrize("max_words", [3, 4])
def test_collocations_equal_plain_counting(spark, max_words):
    rng = random.Random(4)
    vocabulary = ["New", "york", "é", "a\\b", "漢", "the", "x_%"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None, "und"])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("...", "en"), ("only once here", "fr"), ("long way home " * 4000, "en"), ("same same " * 9, "de")] * 2
    docs = spark.createDataFrame([(*row, 1, "extra") for row in rows], "text string, lang string, n int, phrase string").repartition(5)
    got = phrases.collocations(docs, max_words, min_count=4, top=25).collect()
    assert {tuple(row) for row in got} == expected(rows, 4, 25, max_words)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_counted(spark):
    docs = spark.createDataFrame([("red sun. sun dog. " * 5 + "red sun dog.", "en")], "text string, lang string")
    got = {row.phrase: row.n for row in phrases.phrase_counts(docs, 3, 4).collect()}
    assert got == {"": 23, "red": 6, "sun": 11, "dog": 6, "red sun": 6, "sun dog": 6}
