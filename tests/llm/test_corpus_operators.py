"""Corpus operators against brute force, on small rows with odd cases."""

import collections
import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from wardstone.llm import (backoff_model, decontamination, exact_dedup, language_id, licences, near_duplicates,
                           personal_data, quality, toxicity)

WORDS = "the a of river stone bridge water runs under old green field north wind walks slowly home again".split()


def sentence(seed: int, n: int) -> str:
    """Made-up text that differs from seed to seed."""
    return " ".join(WORDS[(seed * 7 + k * k * (seed % 5 + 1) + k) % len(WORDS)] + str((seed * k) % 11) for k in range(n))


LONG = sentence(3, 4000)
TEXTS = [None, "", "   \n", "One", "one", "ONE", "É", "é", sentence(1, 60), sentence(1, 60), sentence(1, 60) + " end",
         sentence(2, 80), sentence(2, 79), LONG, LONG.upper(), LONG + " more", "under the MIT License. mit license",
         "GNU General Public License", "Licensed under CC BY-NC 4.0."]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that clash with names used inside the operators stay out of their way.
    rows = [(i, t, "x", 0, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int, `group` int")


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates(docs):
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[lowered(t)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(docs, words, percent):
    sets = []
    for t in TEXTS:
        w = lowered(t).split()
        sets.append({tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:  # often enough for any chain
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicates(docs, words, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_versions_that_differ_in_a_frequent_word(spark, words, percent):
    # Their rare shingles are the same, and no other document shares them.
    rare, common = " ".join(f"rare{k}" for k in range(60)), "the of and to in is it on at"
    texts = [f"{rare} {common}", f"{rare} {common.replace('in', 'by')}", *[f"{common} by " * k for k in range(20, 25)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows, words, percent).collect()}
    assert (got[0], got[1], got[2]) == (0, 0, 2)


def test_a_passage_that_unrelated_texts_share_does_not_bring_them_together(spark):
    passage = " ".join(f"notice{k}" for k in range(40))
    texts = [" ".join([passage, *(f"own{i}x{k}" for k in range(160))]) for i in range(12)]
    texts += [f"{texts[0]} end", f"{texts[5]} end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.signatures(rows, 5, 80)
    clusters = {r.group: r.cluster for r in near_duplicates.candidate_clusters(groups, 80).collect()}
    named = {r.doc_id: clusters.get(r.group) for r in groups.collect()}
    assert {i for i, cluster in named.items() if cluster is not None} == {0, 5, 12, 13}
    assert named[0] == named[12] != named[5] == named[13]


def test_frequent_passages_do_not_chain_unrelated_texts(spark):
    # All share one notice, and each shares a remark with the next one: too little to be similar, however many do.
    dice = random.Random(2)
    notice = " ".join(f"notice{k}" for k in range(14))
    remarks = [" ".join(f"remark{i}x{k}" for k in range(9)) for i in range(41)]
    texts = [" ".join([notice, *dice.choices(WORDS, k=80), remarks[i], *dice.choices(WORDS, k=80), remarks[i + 1]])
             for i in range(40)]
    texts.append(f"{texts[7]} end")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.signatures(rows, 5, 80)
    clusters = {r.group: r.cluster for r in near_duplicates.candidate_clusters(groups, 80).collect()}
    named = {r.doc_id: clusters.get(r.group) for r in groups.collect()}
    assert {i for i, cluster in named.items() if cluster is not None} == {7, 40}


@pytest.mark.parametrize("paired", [1, 4, 1000])
def test_links_do_not_depend_on_how_groups_meet(spark, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    dice, texts = random.Random(5), []
    for _ in range(25):
        text = [f"w{int(dice.paretovariate(0.6)) % 3000}" for _ in range(dice.randint(4, 90))]
        for _ in range(dice.randint(1, 9)):
            texts.append(" ".join(text))
            text[dice.randrange(len(text))] = f"new{dice.randrange(40)}"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for _ in range(10):  # longer than any chain of versions
        for i, j in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                component[i] = component[j] = min(component[i], component[j])
    assert component == [r.component_id for r in near_duplicates.near_duplicates(rows).orderBy("doc_id").collect()]


@pytest.mark.parametrize("limit", [{"BLOCK": 3}, {"BLOCK_BYTES": 3000}])
def test_large_groups_are_verified_in_blocks(spark, monkeypatch, limit):
    for name, most in limit.items():
        monkeypatch.setattr(near_duplicates, name, most)
    base = sentence(4, 120).split()
    texts = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 120, 10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(rows).collect()} == {0}


@pytest.mark.parametrize(("block", "keys"), [(700_000, 2_000_000), (50, 7)])
def test_text_probabilities(spark, docs, monkeypatch, block, keys):
    # Scores are the same however texts are cut into blocks and counts into ranges.
    monkeypatch.setattr(backoff_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(backoff_model, "RANGE_KEYS", keys)
    held = {i for i in range(len(TEXTS)) if i % 4 == 0}
    tokens = [[None, *lowered(t).split(), None] for t in TEXTS]
    training = [t for i, t in enumerate(tokens) if i not in held]
    counts = collections.Counter(w for t in training for w in t[1:])
    pairs = collections.Counter(p for t in training for p in itertools.pairwise(t))
    total = sum(counts.values())

    def alone(word):
        return (counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))

    found = backoff_model.score_texts(docs.withColumn("held_out", F.col("doc_id") % 4 == 0)).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) - 1, sum(counts[w] > 0 for w in own[1:]), total)
        assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in own[1:]))
        assert r.score == pytest.approx(sum(
            math.log10((pairs[a, b] + 64 * alone(b)) / (counts[a] + 64)) for a, b in itertools.pairwise(own)))


def test_texts_without_id_are_scored_too(spark):
    big = 2**60 + 1  # no floating-point number holds it
    rows = spark.createDataFrame([(None, "one two", False), (big, "one two", False), (big, None, None)],
                                 "doc_id long, text string, held_out boolean")
    found = sorted(((r.doc_id, r.held_out, r.n_tokens) for r in backoff_model.score_texts(rows.coalesce(1)).collect()), key=str)
    assert found == sorted([(None, False, 3), (big, False, 3), (big, False, 1)], key=str)


def test_licences(docs):
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert [(p.label, p.start) for p in got[16].phrases] == [("mit", 2), ("mit", 4)]
    assert {n.label for n in got[17].notices} == {"gpl"} and {n.label for n in got[18].notices} == {"cc-by-nc"}
    for i, t in enumerate(TEXTS):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
        assert got[i].n_words == len(words)
    assert not got[0].phrases and not got[8].notices


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = ["a@b.co, x.y@c-d.example.org", "1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999",
             "a@@b.c @x.y", "é see https://example.org/a?b=c.", "IBAN: GB82 WEST 1234 5698 7654 32", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.spans]
           for r in personal_data.find_personal_data(rows).collect()}
    assert got[0] == [("email", "a@b.co"), ("email", "x.y@c-d.example.org")]
    assert got[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert got[2] == [("card", texts[2])] and got[3] == [("phone", texts[3])] and got[4] == []
    assert got[5] == [("url", "https://example.org/a?b=c")] and got[6] == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert got[7] == got[8] == []


def plain_spans(text):
    """Addresses and numbers by one expression for each kind, left to right."""
    text = text or ""
    yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    for m in re.finditer(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)", text):
        if all(int(g[-4:]) <= 255 and not g[:-4].strip("0") for g in m.groups()):
            yield "ip", *m.span()
    for m in re.finditer("[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            yield "phone", *m.span()


def test_personal_data_equals_plain_expressions(spark):
    # made-up text: pieces of addresses and numbers in random order
    dice = random.Random(3)
    parts = ["a", "b.c", "@", "@x.org", ".", " ", "-", "+", "+49 30 ", "(0)", "1", "255", "256", "0007", "192.168.1.1",
             "4111 1111 1111 1111", "4111-1111", "é", "https://", "\n", "%"]
    texts = ["".join(dice.choices(parts, k=dice.randint(1, 25))) for _ in range(3000)]
    texts += [None, "", "x " + "0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "x" * 5000 + "@" * 5000]
    rows = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id int, text string, spans int, kind string")
    for r in personal_data.find_personal_data(rows).collect():
        assert [tuple(s) for s in r.spans if s.kind not in ("url", "account")] == list(plain_spans(texts[r.doc_id]))


def test_benchmark_leaks(spark):
    # made-up questions
    items = spark.createDataFrame([(1, "Anna has 12 apples and gives 3 apples to her friend Bob, how many are left?"),
                                   (2, None), (3, "two words")], "item_id int, text string")
    rows = spark.createDataFrame([
        (1, "Look. Maria has 70 apples and gives 9 apples to her friend Tom, how many are left? Yes."),
        (2, "Anna has 12 apples and gives 3 apples to her friend Bob, how many are left?"),
        (3, "Anna has 12 apples and walks home with all of them, two words."), (4, None), (5, "")],
        "doc_id int, text string")
    assert {(r.doc_id, r.item_id, r.literal) for r in decontamination.find_leaks(rows, items).collect()} == {
        (1, 1, False), (2, 1, True)}
    assert {r.doc_id for r in decontamination.drop_contaminated(rows, items).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_word_for_word_copies_of_any_item(spark):
    # made-up benchmark
    texts = ["Who wrote The Old Man and the Sea?", "What is 12 + 35 * 4 - 7?", "Who wrote Hamlet?", "Define entropy.",
             "How many legs does a spider have?", "What is 3.5 * 2?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    copies = [f"Some text, {t} And more." for t in texts[:3]] + [f"Some text. {texts[3]} And more.", f"Ask ({texts[4]})"]
    others = ["They define entropy as disorder.", "What is 3.7 * 2?", "Who wrote The Young Woman and the Lake?"]
    rows = spark.createDataFrame(list(enumerate(copies + others)), "doc_id int, text string")
    assert {(r.doc_id, r.item_id, r.share, r.literal) for r in decontamination.find_leaks(rows, items).collect()} == {
        (k, k, 1.0, True) for k in range(5)}


def test_copies_with_one_value_changed_in_two_ways(spark):
    # made-up questions
    town = ("In the morning Anna takes the old bus to the market and buys bread for her mother, and in the evening "
            "the driver asks Anna why she never takes the train home")
    texts = ["How far do 2 workers walk in 2 days?", town, "Last week the teacher told Anna that her friend Bob was ill"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    copies = ["How far do 3 workers walk in 5 days?", town.replace("asks Anna", "asks Maria"),
              texts[2].replace("Anna", "Maria").replace("Bob", "Tom"),
              town.replace("Anna", "Maria", 1).replace("asks Anna", "asks Clara")]
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id int, text string")
    assert {(r.doc_id, r.item_id, r.literal) for r in decontamination.find_leaks(rows, items).collect()} == {
        (0, 0, False), (1, 1, False), (2, 2, False), (3, 1, False)}


def test_classifiers_take_odd_texts_and_missing_labels(docs):
    languages = language_id.identify_languages(docs, language_id.learn_languages(
        docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))).collect()
    assert {r.lang_pred for r in languages} == {"und"}
    good = quality.learn_quality(docs.select("doc_id", "text", F.lit(1).alias("quality")))
    assert {r.predicted for r in quality.score_quality(docs, good).collect()} == {1}
    clean = toxicity.learn_toxicity(docs.select("doc_id", "text", F.lit(0).alias("toxic")))
    assert {r.predicted for r in toxicity.score_toxicity(docs, clean).collect()} == {0}


def test_quality_learns_from_every_labelled_text(spark):
    # made-up texts: bad ones hold more exclamation marks, but not always
    draw = random.Random(1)
    rows = [(k, int(k % 3 > 0), " ".join("word"[:draw.randint(1, 4)] + "!" * (draw.random() < (0.2 if k % 3 else 0.5))
                                         for _ in range(40))) for k in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    for model in (quality.learn_quality(table), quality.learn_quality(table.drop("text"), table.drop("quality"))):
        scored = quality.score_quality(table, model).toPandas().sort_values("doc_id")
        assert abs((scored.predicted == 0).sum() - 3000) <= 1
        assert (scored.predicted == [r[1] for r in rows]).mean() > 0.9


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert backoff_model.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
    assert licences.scan_licences(none).count() == personal_data.find_personal_data(none).count() == 0
