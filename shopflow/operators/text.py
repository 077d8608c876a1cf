"""Token and keyword frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import normalize_keyword
from shopflow.operators.actions import with_actions


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of tokens split on the single space U+0020, most frequent first.

    No case folding or trimming; empty tokens are dropped. Counting is a
    partial aggregate, so a very common token costs one row per task.
    """
    words = df.select(F.explode(F.split(F.col(col), " ")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("word"))


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches and distinct searchers per normalized keyword.

    Rows are first reduced to distinct (raw keyword, user) pairs with their
    counts. The Python normalizer then runs once per distinct raw keyword,
    and that keyword map (far smaller than the pairs) is joined back, so
    the pairs never pass through Python; the final aggregate regroups by
    the normalized form.
    """
    pairs = (actions.where(F.col("search_keyword").isNotNull())
             .groupBy("search_keyword", "user_id").agg(F.count(F.lit(1)).alias("n")))
    keywords = (pairs.select("search_keyword").distinct()
                .select("search_keyword", normalize_keyword("search_keyword").alias("keyword")))
    normalized = pairs.join(keywords, "search_keyword").select("keyword", "user_id", "n")
    return (normalized.where(F.col("keyword") != "")
            .groupBy("keyword").agg(F.sum("n").alias("searches"),
                                    F.count_distinct("user_id").alias("users")))


# The same results stated in DuckDB SQL, checked by the tests.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"

NORMALIZED_KEYWORD_SQL = f"""
lower(regexp_replace(regexp_replace(nfc_normalize(search_keyword), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))"""

SEARCH_KEYWORD_COUNTS_SQL = with_actions(f"""
, norm AS (
  SELECT {NORMALIZED_KEYWORD_SQL} AS keyword, user_id
  FROM actions WHERE search_keyword IS NOT NULL
)
SELECT keyword, count(*) AS searches, count(DISTINCT user_id) AS users FROM norm
WHERE keyword <> '' GROUP BY keyword
""")
