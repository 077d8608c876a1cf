"""The whole corpus pipeline on odd and empty tables."""

import hashlib

import pytest

import corpus_pipeline
from shopflow.llm import bpe
from tests.llm.tables import save


def _plain_ids(texts):
    codec = bpe.Codec(bpe.word_vocabulary_file())
    return sorted(hashlib.sha256(codec.encode(t)[0]).hexdigest() for t in texts)


def test_run_on_odd_rows(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    # A passage that the benchmark holds, a near copy, null and repeated ids, null and empty texts: all made up.
    good = " ".join(f"made{i} up{i * 7}" for i in range(60))
    other = " ".join(f"quite{i} other{i * 5}" for i in range(60))
    leak = " ".join(f"asked{i}" for i in range(80))
    rows = [(None, good, "xx", "s", 1), (None, good, "xx", "s", 1), (5, other, "xx", None, 1), (5, leak, "xx", None, 1),
            (6, None, None, None, None), (7, "", None, None, None), (8, "too short", "xx", "s", 1)]
    save(spark, scratch, "documents", rows, docs.schema)
    save(spark, scratch, "benchmark", [(1, " ".join(leak.split()[10:40])), (2, None), (None, "")],
         "item_id long, text string")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in got) == [(False, 5), (True, None)]
    assert sorted(hashlib.sha256(r.ids).hexdigest() for r in got) == _plain_ids([good, other])
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)


@pytest.mark.parametrize("benchmark", [[], [(1, "a b c")]])
def test_run_on_an_empty_table(spark, data_root, scratch, benchmark):
    schema = spark.read.parquet(f"{data_root}/odd/documents.parquet").schema
    save(spark, scratch, "documents", [], schema, files=1)
    save(spark, scratch, "benchmark", benchmark, "item_id long, text string", files=1)
    assert corpus_pipeline.run(spark, scratch).collect() == []
