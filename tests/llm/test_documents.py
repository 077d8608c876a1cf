"""The document reports, all columns, against plain Python over the odd documents and some made-up ones."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shopflow.llm import (bpe, decontamination, language, licenses, passages, quality, secrets, sharding, simhash,
                          tokenfiles)
from tests.llm.tables import save

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
                    r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up(items):
    """Odd texts, all made up: credentials, license phrases, long benchmark passages, copies and strange blanks."""
    rng = random.Random(11)
    key = "0123456789abcdef" * 2
    long_text = " ".join(f"w{rng.randrange(5000)}" for _ in range(9000))
    return [
        f'"Api_Key": "{key}" and PASSWD = \'Sup3r/Long+Value==\' 😀 token:short secret=AKIA{"Z" * 14}',
        f"password=password=abcdefgh token = {key}{key} é {key[:31]} AKIASHORT AKIAAKIA{'9' * 9}",
        " ".join(f"token={i:08d}" for i in range(3000)),
        "The MIT-License, mit license; Apache\nLicense and a GENERAL public license, mit licenses",
        long_text, long_text, long_text[:20_000] + " changed " + long_text[20_000:],
        f"Before it {items[0]} after\x0b{items[1].upper()}", " ".join(items[2].split()[3:15]), "\x1c\x85   \x00 x",
        "a" * 200_000, "", " \n\t", None, "one", "one two", "ONE two", "Zürich İstanbul ſ K", "a\r\nb\na\n\na\r\n",
    ]


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """The folder of the tables, the documents' texts by id, and the benchmark's by item."""
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    items = {r.item_id: r.text for r in spark.read.parquet(f"{data_root}/odd/benchmark.parquet").collect()}
    rows = {r.doc_id: tuple(r) for r in odd.collect() if r.doc_id is not None}
    first = max(rows) + 1
    for i, text in enumerate(made_up([t for t in items.values() if t])):
        rows[first + i] = (first + i, text, None, f"s{i}", None)
    folder = f"file://{tmp_path_factory.mktemp('corpus')}"
    items |= {9_001: "mit license", 9_002: None, 9_003: " .. "}
    save(spark, folder, "documents", list(rows.values()), odd.schema, files=5)
    save(spark, folder, "benchmark", list(items.items()), "item_id long, text string", files=2)
    return folder, {i: r[1] or "" for i, r in sorted(rows.items())}, items


def report(spark, corpus, job):
    rows = job(spark, corpus[0]).collect()
    assert collections.Counter(r.doc_id for r in rows) == dict.fromkeys(corpus[1], 1)
    return {r.doc_id: r for r in rows}


def same(got, want, columns):
    assert {i: tuple(got[i][c] for c in columns.split()) for i in want} == want


def test_document_shards(spark, corpus):
    got, slots, sizes = report(spark, corpus, sharding.document_shards), collections.defaultdict(list), collections.Counter()
    same(got, {i: (len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes", None) for i, t in corpus[1].items()},
         "size text_crc32 law grown_shard")
    for r in got.values():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair, largest = sum(sizes.values()) / 24, max(r.size for r in got.values())
    assert all(abs(sizes[s] - fair) <= 0.001 * fair + largest for s in range(24))


def test_document_passages(spark, corpus):
    seen, want = {}, {}
    for i, text in corpus[1].items():
        words, gone = SPACED.findall(text), set()
        for a in range(len(words) - 49):
            if seen.setdefault(hashlib.md5(" ".join(words[a:a + 50]).encode()).digest(), i) < i:
                gone.update(range(a, a + 50))
        want[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    same(report(spark, corpus, passages.document_passages), want, "n_words n_removed kept_sha256")


def test_document_secrets(spark, corpus):
    got, kinds = report(spark, corpus, secrets.document_secrets), ["assign", "access", "hex"]
    for i, text in corpus[1].items():
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        base = [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        r, count = got[i], collections.Counter(k for _, k, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (count[0], count[1], count[2], sha(",".join(base))), i
        every = r.spans.split(",") if r.spans else []
        assert [s for s in every if not s.startswith(("live", "example"))] == base
        assert [int(s.split(":")[1]) for s in every] == sorted(int(s.split(":")[1]) for s in every)


def test_document_licenses(spark, corpus):
    got = report(spark, corpus, licenses.document_licenses)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, text in corpus[1].items():
        words = PLAIN.findall(text.translate(LOWER))
        hits = [(a, label) for p, label in phrases.items() for a in range(len(words)) if words[a:a + p.count(" ") + 1] == p.split()]
        at, labels, r = [a for a, _ in hits], {label for _, label in hits}, got[i]
        assert tuple(r)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))), i
        every = r.labels.split(",") if r.labels else []
        assert every == sorted(set(every)) and labels <= set(every) and 0 <= r.score <= 1


def test_document_tokens(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, {}
    for i, text in corpus[1].items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        want[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    same(report(spark, corpus, tokenfiles.document_tokens), want, "start n_tokens ids_crc32")


def test_document_groups(spark, corpus):
    prints = {}
    for i, text in corpus[1].items():
        words = SPACED.findall(text.translate(LOWER))
        grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(g.encode(), 42) for g in grams], dtype=np.uint64)
        prints[i] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(grams))
    ids, value = np.array(list(prints)), np.array(list(prints.values()), dtype=np.uint64)
    near, group = np.bitwise_count(value[:, None] ^ value) <= 3, ids.copy()
    while True:
        smaller = np.where(near, group, ids.max()).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    want = {int(i): (f"{int(v):016x}", int(g)) for i, v, g in zip(ids, value, group)}
    same(report(spark, corpus, simhash.document_groups), want, "fingerprint component_id")


def test_document_quality(spark, corpus):
    want, got = {}, report(spark, corpus, quality.document_quality)
    for i, text in corpus[1].items():
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = collections.Counter(grams)
        repeated = len({k + d for k, g in enumerate(grams) if count[g] > 1 for d in range(3)})
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                   repeated, len(words) < 50 or 100 * repeated > 50 * len(words))
    same(got, want, "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed")
    assert not any(r.kept and r.base_failed for r in got.values()) and any(r.kept for r in got.values())


def test_document_contamination(spark, corpus):
    runs, want = collections.defaultdict(set), {}
    for item, text in corpus[2].items():
        words = PLAIN.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            runs[tuple(words[a:a + n])].add(str(item))
    lengths = {len(r) for r in runs}
    for i, text in corpus[1].items():
        words, hit, items = PLAIN.findall(text.translate(LOWER)), set(), set()
        for n in lengths:
            for a in range(len(words) - n + 1):
                if tuple(words[a:a + n]) in runs:
                    hit.update(range(a, a + n))
                    items |= runs[tuple(words[a:a + n])]
        want[i] = len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    assert sum(w[4] for w in want.values()) > 3
    same(report(spark, corpus, decontamination.document_contamination), want, "n_words n_hit n_items items_sha256 contaminated")


def test_document_round_trip(spark, corpus):
    tokenizer, want = Tokenizer.from_file(bpe.word_vocabulary_file()), {}
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, text in corpus[1].items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   sha(tokenizer.decode(ids, skip_special_tokens=False)))
    same(report(spark, corpus, bpe.document_round_trip), want, "n_tokens ids_sha256 decoded_sha256")


def test_document_languages(spark, corpus):
    got = report(spark, corpus, language.document_languages)
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{corpus[0]}/documents.parquet").select("doc_id", "lang").collect()}
    for i, text in corpus[1].items():
        r = got[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text)) and r.lang_pred in {"und", *truth.values()}
    held = [r.lang_pred == truth[i] for i, r in got.items() if r.held_out and truth[i] and r.lang_pred != "und"]
    assert sum(held) >= 0.9 * len(held) > 100


def test_masks_of_long_texts(spark):
    # Made-up keys, some overlapping, with characters of one to four bytes between them.
    rng = random.Random(3)
    parts = [rng.choice(["é", "字 ", "😀", " plain words "]) * rng.randrange(1, 90)
             + rng.choice(["token=", "secret: ", "", "x "]) + f"{rng.getrandbits(160):040x}" for _ in range(700)]
    texts = ["".join(parts), "".join(parts[:3]) + "é" * 5000, "token=abcdefgh", "é" * 1024]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' as source")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    for i, text in enumerate(texts):
        spans = {m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 8}
        spans |= {m.span() for m in re.finditer("[0-9a-f]{32,}", text)}
        out, at = "", 0
        for start, end in sorted(spans):
            if start >= at:
                out += text[at:start] + "[secret]"
            at = max(at, end)
        assert masked[i] == out + text[at:]


@pytest.mark.parametrize("window", [1, 3, 20, 110])
def test_texts_with_equal_short_hashes_are_told_apart(spark, monkeypatch, window):
    full = passages.text_hash
    monkeypatch.setattr(passages, "text_hash", lambda text, number: full(text, number) % (2 if number == 0 else 1 << 60))
    rng = random.Random(window)
    shared = [f"s{i}" for i in range(130)]
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(150))] + shared[rng.randrange(9):rng.randrange(100, 130)] * (i % 3 > 0)
             for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + texts[:5])], "doc_id long, text string")
    seen, want = {}, {}
    for i, words in enumerate(texts + texts[:5]):
        gone = set()
        for a in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[a:a + window]), i) < i:
                gone.update(range(a, a + window))
        want[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: tuple(r)[1:] for r in passages.remove_repeated(docs, window=window).collect()}
    assert got == want
