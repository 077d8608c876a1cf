"""Language identification in two steps: first the family, then the language.

Languages of one family look alike, so a single classifier mixes them up. One
linear support vector machine per family tells the families apart; within a
family, one machine for each pair of languages decides between those two.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.wordhash import LOWER, mix, text_slices
from shopflow.session import written
from shopflow.sources.tables import table_path

# Families of languages by their ISO 639-1 codes; a language not listed is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
BUCKETS = 4096           # hashed three-byte sequences
SAMPLE_ROWS = 500        # distinct labelled texts per language that the classifiers learn from
UNKNOWN = "und"


class Machine(NamedTuple):
    """A linear classifier: positive for ``yes``, else ``no``."""

    yes: str
    no: str | None
    weights: list[float]
    bias: float


def features(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed three-byte sequences."""
    parts = [np.zeros((0, BUCKETS), dtype=np.float32)]
    for i in range(0, len(texts), 256):                      # bounds the dense result
        for _, offsets, data in text_slices(texts[i:i + 256]):
            n = len(offsets) - 1
            data = LOWER[data].astype(np.uint64)
            row = np.repeat(np.arange(n), np.diff(offsets))
            codes = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:] if len(data) > 2 else data[:0]
            whole = row[:len(codes)] == row[len(row) - len(codes):]
            at = row[:len(codes)] * BUCKETS + (mix(codes) % np.uint64(BUCKETS)).astype(np.int64)
            counts = np.bincount(at[whole], minlength=n * BUCKETS).reshape(n, BUCKETS)
            parts.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(parts)


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def train_machines(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Machine]:
    """Learn from about SAMPLE_ROWS texts of each language, chosen by a hash of the text.

    Copies count once, so a text that stands in many rows weighs no more than
    any other, and a language with few different texts is learned from them all.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    hashed = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = {r["lang"]: r["count"] for r in hashed.groupBy("lang").count().collect()}
    if not counts:
        return []
    every = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, math.ceil(n / SAMPLE_ROWS))))
    sample = rows.filter(F.pmod(F.xxhash64("text"), every[F.col("lang")]) == 0).distinct()

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array(
                    list(features(part["text"]).astype(np.float64)), pa.list_(pa.float64()))], names=["lang", "x"])

    learned = written(sample.mapInArrow(run, "lang string, x array<double>"), "language_features").select(
        "lang", array_to_vector("x").alias("features")).coalesce(4).persist()      # a few thousand rows

    def fit(yes: list[str], no: list[str], names: tuple[str, str | None]) -> Machine:
        of_both = learned.filter(F.col("lang").isin(yes + no)).withColumn(
            "label", F.col("lang").isin(yes).cast("double"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(of_both)
        return Machine(*names, model.coefficients.toArray().tolist(), model.intercept)

    langs = sorted(r["lang"] for r in learned.select("lang").distinct().collect())
    families = {f: list(members) for f, members in itertools.groupby(sorted(langs, key=family_of), family_of)}
    machines = [Machine(lang, lang, [], 0.0) for lang in langs]
    if len(families) > 1:
        machines += [fit(members, [x for x in langs if x not in members], (f, None)) for f, members in families.items()]
    for members in families.values():
        machines += [fit([a], [b], (a, b)) for a, b in itertools.combinations(members, 2)]
    learned.unpersist()
    return machines


def predict(texts: pa.Array, machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text, and how sure both steps are together."""
    langs = [m.yes for m in machines if m.yes == m.no]
    trained = [m for m in machines if m.weights]
    x = features(texts)
    margins = x @ np.array([m.weights for m in trained], dtype=np.float32).reshape(-1, BUCKETS).T
    sure = 1 / (1 + np.exp(-np.clip(margins + np.array([m.bias for m in trained]), -30, 30)))
    family = {m.yes: sure[:, i] for i, m in enumerate(trained) if m.no is None}
    score = np.ones((len(x), len(langs)))
    for k, lang in enumerate(langs):
        duels = [sure[:, i] if m.yes == lang else 1 - sure[:, i]
                 for i, m in enumerate(trained) if m.no is not None and lang in (m.yes, m.no)]
        if duels:
            score[:, k] = np.mean(duels, axis=0)
    if family:
        names = list(family)
        best = np.stack([family[f] for f in names], axis=1).argmax(axis=1)
        inside = np.array([names.index(family_of(lang)) for lang in langs])[None, :] == best[:, None]
        score = np.where(inside, score * np.stack([family[family_of(lang)] for lang in langs], axis=1), -1)
    pick = score.argmax(axis=1)
    return np.array(langs, dtype=object)[pick], score[np.arange(len(x)), pick]


def identify_language(docs: DataFrame, machines: list[Machine], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns id, lang_pred and score (0 to 1). Texts that are null or have no
    letter are ``und`` with score 0, and so is everything if no language was
    learned. Null ids, repeated rows and empty tables are passed through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    plain = [tuple(m) for m in machines]

    def run(batches):
        learned = [Machine(*m) for m in plain]
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                letters = part["letters"].to_numpy(zero_copy_only=False)
                lang, score = predict(part["text"], learned) if learned else (np.full(len(part), UNKNOWN), letters * 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.where(letters, lang, UNKNOWN).tolist(), pa.string()),
                     pa.array(np.where(letters, score, 0.0))], names=["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    machines = train_machines(docs.filter(~held_out))
    return identify_language(docs, machines).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
