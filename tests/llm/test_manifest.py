"""Manifests against a tree built in plain Python, and the rows that they find changed."""

import hashlib

import pytest

from wardstone.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, path=()):
    """The root over ``(name, digest)`` pairs, and the siblings on every name's way up."""
    groups, ways = [([name], digest) for name, digest in nodes], {name: [] for name, _ in nodes}
    while len(groups) > 1:
        grown = []
        for k in range(0, len(groups), manifest.FANOUT):
            run = groups[k:k + manifest.FANOUT]
            for j, (names, _) in enumerate(run):
                for name in names:
                    ways[name].append(("".join(d for _, d in run[:j]), "".join(d for _, d in run[j + 1:])))
            grown.append(([n for names, _ in run for n in names], sha(*[d for _, d in run])))
        groups = grown
    return groups[0][1], ways


ROWS = ([(k, "large", "en", k, f"text {k}") for k in range(300)] + [(k, "", None, None, None) for k in range(300, 317)]
        + [(k, None, "é", 1, "") for k in range(400, 416)] + [(500 + k, f"s{k:02}", "en", 3, "one") for k in range(20)])
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.fixture(scope="module")
def kept(spark):
    return manifest.build_manifest(spark.createDataFrame(ROWS[::-1], SCHEMA))


def test_proofs(kept):
    sources = sorted({r[1] for r in ROWS}, key=lambda s: (s is not None, s or ""))
    trees = {s: tree([(r[0], leaf(r)) for r in ROWS if r[1] == s]) for s in sources}
    root, above = tree([(s, trees[s][0]) for s in sources])
    want = {r[0]: (leaf(r), trees[r[1]][0], root, trees[r[1]][1][r[0]] + above[r[1]]) for r in ROWS}
    assert {r.doc_id: (r.digest, r.subroot, r.root, [tuple(p) for p in r.path])
            for r in manifest.prove(kept).collect()} == want


def test_changes_are_found_after_saving(spark, kept, tmp_path):
    kept.save(f"{tmp_path}/kept")
    changed = [r for r in ROWS if r[0] != 7]
    changed[3] = (*changed[3][:4], "another text")
    now = spark.createDataFrame([*changed, (999, "new", None, None, None)], SCHEMA).withColumn("digest", manifest.F.lit(1))
    found = {r.doc_id: r for r in manifest.verify(now, manifest.Manifest.load(spark, f"{tmp_path}/kept")).collect()}
    assert len(found) == len(ROWS) + 1
    assert {k for k, r in found.items() if not r.verified} == {3, 7, 999}
    assert found[3].folded_root not in (None, found[3].root) and found[7].folded_root is None and found[999].root is None


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a", None, None, "x"), (1, "a", None, None, "x"), (1, "a", None, None, "y"), (None, None, None, None, None),
            (None, None, None, None, "z"), (2, "a", None, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify(docs, manifest.build_manifest(docs)).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    none = manifest.build_manifest(docs.limit(0))
    assert manifest.prove(none).count() == 0 and manifest.verify(docs.limit(0), none).count() == 0
    alone = manifest.prove(manifest.build_manifest(docs.where("doc_id = 2"))).first()
    assert alone.path == [] and alone.root == alone.subroot == alone.digest
