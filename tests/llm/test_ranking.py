"""Ranked search against scoring every text for every query."""

import math
import random
import re

import pytest

from shopflow.llm import ranking
from tests.llm.tables import save

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENTS, ITEMS = "doc_id long, text string, query string, n long", "item_id long, text string, n long"


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _plain(docs, items, k=10):
    texts = [(i, _terms(t)) for i, t, *_ in docs]
    texts = [(i, t) for i, t in texts if t]
    n, words = len(texts), sum(len(t) for _, t in texts)
    out = []
    for item, text, *_ in items:
        terms = {t: 0 for t in _terms(text)}
        for t in terms:
            terms[t] = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in texts) + 1)))
        scores = []
        for i, d in texts:
            m = 10 + 90 * len(d) * n // words
            score = sum(w * (10 ** 9 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t, w in terms.items() if t in d)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture
def tables():
    rng = random.Random(4)
    common = ["the", "of", "Él", "und", "x1", "9"]
    rare = [f"{a}{b}" for a in "klmnprst" for b in ("ar", "el", "in", "ÓN", "us")]
    def text(n):
        return "".join(rng.choice(common if rng.random() < 0.6 else rare) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 80)), "q", None) for i in range(400)]
    docs += [(1000 + i, docs[7][1], None, 1) for i in range(30)]                     # many equal scores
    docs += [(2000, None, None, None), (2001, "", None, 2), (2002, " .,-_ ", None, 2), (2003, "the " * 200_000 + "kar", "", 3)]
    items = [(i, text(rng.randrange(1, 30)), 5) for i in range(40)]
    items += [(50, None, 1), (51, "...", 1), (52, "nowhere to be found", 1), (53, "THE the The", 1), (54, docs[7][1], 1),
              (55, text(3000), 1)]
    return docs, items


@pytest.mark.parametrize("cells, queries, terms", [(4_000_000, 500, 10_000), (600, 20, 250)])
def test_best_texts_equal_full_scoring(spark, scratch, monkeypatch, tables, cells, queries, terms):
    for name, value in (("CELLS", cells), ("BLOCK_QUERIES", queries), ("BLOCK_TERMS", terms), ("FIRST_TEXTS", 60)):
        monkeypatch.setattr(ranking, name, value)
    docs, items = tables
    save(spark, scratch, "documents", docs, DOCUMENTS)
    save(spark, scratch, "benchmark", items, ITEMS)
    got = ranking.search_documents(spark, scratch)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _plain(docs, items)


def test_empty_sides_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a")], "item_id long, text string")
    for d, q in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text IS NULL"), items)):
        assert ranking.search_texts(d, q).collect() == []
    extra = docs.union(spark.createDataFrame([(i, "c") for i in range(9)], docs.schema))
    for item in (None, 1):
        got = ranking.search_texts(extra, items, k=2).where(f"item_id <=> {item or 'NULL'}").orderBy("rank").collect()
        assert [r["doc_id"] for r in got] == [3, 3]
    assert [r["doc_id"] for r in ranking.search_texts(extra, items.where("item_id = 1")).orderBy("rank").collect()] == [3, 3, None]
