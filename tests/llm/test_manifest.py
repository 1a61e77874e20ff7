"""Merkle manifests against a tree built in plain Python, on made-up rows."""

import hashlib

import pytest

from wreckyard.llm import manifest

COLUMNS = "id long, text string, lang string, tree string, digest int, position long"
FIELDS = ["id", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]))


def grown(row):
    levels = [row]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_folding_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    texts = [None, "", "é", "same", "same", "long " * 50_000]
    sizes = {None: 1, "": 9, "b": 2, "a": 137, "ä": 8, "z": 64}
    rows = [(7 * i - 20, texts[i % len(texts)], lang, "t", 3, 9) for lang, n in sizes.items() for i in range(n)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)] + [(None, "no id", "a", "t", 3, 9)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    changed = [(r[0], "other" if r[0] and r[0] % 10 == 3 else r[1], *r[2:]) for r in rows if r[0] != 50]

    key = lambda r: (r[0] is not None, r[0])
    langs = sorted(sizes, key=lambda x: b"" if x is None else b":" + x.encode())
    held = {lang: sorted((r for r in rows if r[2] == lang), key=key) for lang in langs}
    trees = {lang: grown([leaf(r) for r in held[lang]]) for lang in langs}
    top = grown([trees[lang][-1][0] for lang in langs])
    found, want = {r[0]: leaf(r) for r in changed}, set()
    for at, lang in enumerate(langs):
        for place, row in enumerate(held[lang]):
            proof, up = "", found.get(row[0])
            for tree, i in ((trees[lang], place), (top, at)):
                for level in tree[:-1]:
                    start = i // 8 * 8
                    left, right = level[start:i], level[i + 1 : start + 8]
                    proof += "".join(left + right)
                    up = up and digest(*left, up, *right)
                    i //= 8
            want.add((row[0], leaf(row), trees[lang][-1][0], top[-1][0], digest(proof), up, up == top[-1][0]))
    made = manifest.build_manifest(docs, "id", "lang", FIELDS)
    got = [tuple(r) for r in manifest.verify(made, spark.createDataFrame(changed, COLUMNS), "id", FIELDS).collect()]
    assert len(got) == len(want)
    assert set(got) == want


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a", None, "", 0, 0), (1, "a", None, "", 0, 0), (1, "b", None, "", 0, 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    made = manifest.build_manifest(docs, "id", "lang", FIELDS)
    assert [r.verified for r in manifest.verify(made, docs, "id", FIELDS).collect()] == [True] * 3
    empty = docs.limit(0)
    assert [r.verified for r in manifest.verify(made, empty, "id", FIELDS).collect()] == [False] * 3
    assert manifest.verify(manifest.build_manifest(empty, "id", "lang", FIELDS), docs, "id", FIELDS).count() == 0
