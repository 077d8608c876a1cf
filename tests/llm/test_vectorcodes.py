"""Vector codes against a plain nearest-entry search."""

import hashlib
import math
import random

import numpy as np
import pytest

from shopflow.llm import vectorcodes
from tests.llm.tables import save


def _plain(rows, parts=16, size=64, rounds=2):
    """vec_id -> (code, error), and the final entries, by comparing every part with every entry."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    split = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v, _ in kept}
    books = [[split[i][p] for i in sorted(split)[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in split.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, found in members.items():
                book[n] = tuple(sum(x) // len(found) for x in zip(*found))
    codes = {}
    for i, v in split.items():
        found = [nearest(part, book) for part, book in zip(v, books)]
        codes[i] = "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def _check(spark, folder, rows):
    save(spark, folder, "embeddings", rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vectorcodes.compress_embeddings(spark, folder).collect()}
    codes, digest = _plain(rows)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == codes
    assert {r["codebooks_sha256"] for r in got.values()} == {digest}
    labels = {i: label for i, _, label in rows}
    for i, r in got.items():
        assert r["label_error"] == sum(error for j, (_, error) in codes.items() if labels[j] == labels[i])


def test_codes_equal_a_plain_search(spark, scratch):
    rng = random.Random(3)
    vectors = [[float(np.float32(rng.gauss(0, 0.2))) for _ in range(32)] for _ in range(150)]
    rows = [(i * 7 % 1000, v, i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[5], 1) for i in range(40)]                        # many copies of one vector
    rows += [(3000, None, 1), (3001, [None] + [0.5] * 31, 2), (3002, [float("nan")] * 32, 2),
             (3003, [float("inf")] + [0.0] * 31, None), (-4, [0.0] * 32, 9)]
    _check(spark, scratch, rows)


def test_fewer_vectors_than_entries(spark, scratch):
    _check(spark, scratch, [(i, [i / 7.0] * 16, None) for i in range(5)])


def test_empty_table(spark, scratch):
    save(spark, scratch, "embeddings", [(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vectorcodes.compress_embeddings(spark, scratch).collect() == []


@pytest.mark.parametrize("few", [1, 3, 10_000])
def test_trie_walk_depth_first_and_by_level(monkeypatch, few):
    monkeypatch.setattr(vectorcodes, "LEVEL_NODES", few)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 5, (2000, 4)), rng.integers(-4, 5, (30, 4))
    leaves, count, place = vectorcodes.distinct(parts)
    assert (leaves[place] == parts).all() and count.sum() == len(parts)
    entry, distance = vectorcodes.nearest(leaves, entries)
    every = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_a_code_restores_a_near_vector(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.normal(scale=0.01, size=32)]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    books = vectorcodes.learn_codebooks(vectors, "id", "vector")
    for r in vectorcodes.encode_vectors(vectors, books, "vector").collect():
        assert np.abs(books.restore(r["code"]) - np.array(rows[r["row"]["id"]][1])).max() < 0.1
