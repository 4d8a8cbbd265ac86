"""Spelling variants against a comparison of all words."""

import collections
import random
import re

import pytest

from wardstone.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[at:] == b[at + 1:] or (len(a) == len(b) and a[at + 1:] == b[at + 1:]))


def expected(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(words):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}


@pytest.mark.parametrize("crowd", [2, 64])
def test_variants(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    dice = random.Random(5)
    # Made-up words of few letters, so that many are near each other and letters repeat.
    words = {"".join(dice.choices("abé", k=dice.randint(5, 9))) for _ in range(400)}
    counts = {w: int(10 ** dice.uniform(0, 5)) for w in sorted(words)}
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_long_chains_end_at_one_root(spark):
    # made-up: each word is a variant of the next one
    words = [("aaaaaaaaaa"[:k] + "bbbbbbbbbb"[k:], 10 ** k) for k in range(10)]
    rows = found(spark.createDataFrame(words, "word string, n long"))
    assert {r[1] for r in rows.values()} == {"aaaaaaaaab"} and rows == expected(dict(words))


def test_counts(spark):
    texts = [None, "", "Grammar, GRAMMAR and grammar-school schools", "ÉCOLEÉCOLE écoleécole ÉCOLEÉCOLE", "short x1longer2",
             "a" * 5000 + " " + "a" * 5000]
    docs = spark.createDataFrame([(None, t, 1, "x") for t in texts], "doc_id long, text string, n int, word string")
    want = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", (t or "").encode().lower().decode()))
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {w: n for w, n in want.items() if n > 1}
    none = spelling.count_words(docs.limit(0))
    assert none.count() == spelling.spelling_variants(none).count() == 0
