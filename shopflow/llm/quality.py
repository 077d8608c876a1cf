"""Text quality rules with thresholds that follow each language and source.

Fixed cut-offs fit one kind of text and misjudge others. Here every measure is
summed up per language and source in a mergeable quantile sketch; a text is
rejected where it lies far outside what is usual among its own kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.session import written
from shopflow.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Each measure with the least distance above the upper quartile that rejects a text.
# It matters where nearly all texts of a kind are alike and the quartiles coincide.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.4, "word_length": 1.5}
FENCE = 3.0              # quartile distances above the upper quartile that are still usual
PRIOR_ROWS = 10          # a kind's own range counts as much as its language's when it has so many texts


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and repetition counts of the text column to every row.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier line) and n_repeat_words (words in three-word
    windows that occur more than once in the text). A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumns({
        "_words": F.filter(F.split(whole, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    })
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
    })
    # Only texts with a repeated window need it located: sorted, equal hashes are neighbours.
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def repeated(window: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1)["h"], F.get("_sorted", i + 1)["h"]
        return F.coalesce(window["h"] == before, F.lit(False)) | F.coalesce(window["h"] == after, F.lit(False))

    covered = F.flatten(F.transform(F.filter("_sorted", repeated),
                                    lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))
    return rows.withColumn("n_repeat_words", F.coalesce(
        F.when(F.col("_sorted").isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)).cast("long")
    ).drop("_words", "_lines", "_windows", "_sorted")


def usual_ranges(measured: DataFrame, prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """Per kind (language and source), the largest usual value of every measure.

    The kinds' quantile sketches are merged into one per language and one of
    everything. A kind's limit is the mean of its own and that of its language,
    weighted by its texts and ``prior_rows``, and likewise a language's: the fewer
    texts there are, the more the wider sketch counts.
    """
    kinds = measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))

    def fence(sketch: str, measure: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(FENCE * (high - low), F.lit(MEASURES[measure]))

    langs = kinds.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("rows").alias("lang_rows"), *(
        F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    overall = kinds.agg(F.count("*").alias("kinds"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)).where(
        "kinds > 0").select(*(fence(m, m).alias(m) for m in MEASURES)).first() or dict.fromkeys(MEASURES, 0.0)

    def mean(rows: str, own: Column, wider: Column) -> Column:
        return (F.col(rows) * own + prior_rows * wider) / (F.col(rows) + prior_rows)

    def limit(measure: str) -> Column:
        lang = mean("lang_rows", fence(f"lang_{measure}", measure), F.lit(overall[measure]))
        return mean("rows", fence(measure, measure), lang)

    wide = kinds.join(langs, F.col("lang").eqNullSafe(F.col("of_lang")))
    return wide.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                       *(limit(m).alias(f"max_{m}") for m in MEASURES))


def judge_quality(docs: DataFrame, carry: list[str] | None = None, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every text by base rules and by what is usual for its language and source.

    Returns one row per input row: ``row``, a struct of the ``carry`` columns
    (default all), the counts of ``text_measures``, ``base_failed`` (under 50
    words, or over half of them in repeated three-word windows) and ``kept``
    (base rules passed and no measure above its kind's usual range).

    A null or empty text has no words and fails. Null languages and sources
    are kinds of their own, repeated rows are judged alike, an empty table
    gives an empty result, and clashing names are safe inside ``row``.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"),
                       F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       F.col(source_col).alias("source"))
    measured = written(text_measures(rows).drop("text").withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }), "quality_measures")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    ranges = small_side(written(usual_ranges(measured), "quality_ranges"))
    judged = measured.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")))
    return judged.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & usual).alias("kept"))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, unchanged."""
    return judge_quality(docs).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return judge_quality(docs, carry=["doc_id"]).select("row.doc_id", "n_words", "word_chars", "n_symbols",
                                                        "n_dup_lines", "n_repeat_words", "base_failed", "kept")
