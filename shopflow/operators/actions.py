"""Site actions: binding raw rows to typed records, validation and row filters.

Raw action rows are an untagged union of search, click, order and payment.
``normalize_actions`` turns them into one typed row per action_id and
``rejected_actions`` lists the rows whose time cannot be trusted; the two
are disjoint and together cover every action_id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    is_blank, no_id, parse_day, parse_id_list, parse_wall_clock,
)

ID_LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

ACTION_COLUMNS = (
    "action_id", "action_date", "action_time", "load_date", "user_id", "session_id", "page_id",
    "search_keyword", "click_category_id", "click_product_id", *ID_LIST_COLUMNS, "city_id",
)


# Raw column each typed column is built from.
RAW_SOURCE = {"action_date": "action_time", "load_date": "date"}


def raw_columns(columns) -> list[str]:
    """Raw columns needed to build the given typed columns (id and time always)."""
    needed = ["action_id", "action_time", *[RAW_SOURCE.get(c, c) for c in columns]]
    return list(dict.fromkeys(needed))


def dedup_actions(raw: DataFrame, columns=None) -> DataFrame:
    """One row per action_id; rows sharing an action_id are copies of one action.

    With ``columns`` (typed column names) only the raw columns they need are
    kept and copies are removed with a hash-based DISTINCT over them: since
    copies are equal rows, this equals de-duplication by action_id, and it
    avoids the sort-based aggregate that ``first()`` over text columns
    needs. Without ``columns`` every raw column is kept.
    """
    if columns is None:
        return raw.dropDuplicates(["action_id"])
    return raw.select(*raw_columns(columns)).distinct()


def _typed_column(name: str):
    if name == "action_time":
        return parse_wall_clock(F.col("action_time")).alias("action_time")
    if name == "load_date":
        return parse_day(F.col("date")).alias("load_date")
    if name in ("click_category_id", "click_product_id"):
        return no_id(F.col(name)).alias(name)
    if name in ID_LIST_COLUMNS:
        return parse_id_list(F.col(name)).alias(name)
    return F.col(name)


def normalize_actions(raw: DataFrame, deduplicate: bool = True, columns=None,
                      dropped: Observation | None = None) -> DataFrame:
    """Bind raw visit actions to the typed action record.

    Keeps one row per action_id whose trimmed action_time is exactly
    'yyyy-MM-dd HH:mm:ss' and names a real time. action_date is the date of
    action_time (late-loaded rows keep their own day); load_date is the
    ``date`` load partition parsed. -1 ids become null and id lists become
    arrays of valid ids. ``columns`` limits the output to the typed columns
    a caller needs (action_id, action_time and action_date are always
    present) so the scan and the de-duplication carry nothing else. Pass
    ``deduplicate=False`` when the input is already unique by action_id (a
    loaded typed table, a de-duplicated stream). After an action on the
    result, ``dropped.get["dropped"]`` is the number of actions left out for
    their time, counted in the same pass.
    """
    wanted = ACTION_COLUMNS if columns is None else [
        c for c in ACTION_COLUMNS if c in {"action_id", "action_time", "action_date", *columns}]
    src = dedup_actions(raw, None if columns is None else wanted) if deduplicate else raw
    typed = src.select(*[_typed_column(c) for c in wanted if c != "action_date"])
    if dropped is not None:
        typed = typed.observe(dropped, F.count_if(F.col("action_time").isNull()).alias("dropped"))
    typed = typed.where(F.col("action_time").isNotNull())
    return typed.select(*[F.to_date("action_time").alias(c) if c == "action_date" else c
                          for c in wanted])


def rejected_actions(raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Actions whose action_time cannot be parsed, with 'missing' or 'malformed'."""
    src = dedup_actions(raw, []) if deduplicate else raw
    return (
        src.where(parse_wall_clock(F.col("action_time")).isNull())
        .select(
            "action_id", "action_time",
            F.when(is_blank(F.col("action_time")), F.lit("missing"))
            .otherwise(F.lit("malformed")).alias("reason"),
        )
    )


def filter_period(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep actions with start <= action_time < end; a missing bound does not filter.

    Bounds are dates ('yyyy-MM-dd'), compared as zone-free timestamps at
    midnight, so the end day is excluded as a whole. Because both bounds are
    midnights, the same test holds on action_date; it is stated on both
    columns so that a typed table partitioned by action_date is pruned to
    the period's partitions.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("action_time") >= F.lit(start).cast("timestamp_ntz"))
        if "action_date" in actions.columns:
            cond = cond & (F.col("action_date") >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col("action_time") < F.lit(end).cast("timestamp_ntz"))
        if "action_date" in actions.columns:
            cond = cond & (F.col("action_date") < F.lit(end).cast("date"))
    return actions.where(cond)


def segment_users(users: DataFrame, min_age: int | None = None, max_age: int | None = None,
                  professions: Iterable[str] | None = None, gender: str | None = None) -> DataFrame:
    """Distinct user_ids with at least one profile row meeting every set condition."""
    cond = F.lit(True)
    if min_age is not None:
        cond = cond & F.col("age").isNotNull() & (F.col("age") >= min_age)
    if max_age is not None:
        cond = cond & F.col("age").isNotNull() & (F.col("age") <= max_age)
    professions = list(professions or [])
    if professions:
        cond = cond & F.col("professional").isin(professions)
    if gender:
        cond = cond & (F.col("gender") == gender)
    return users.where(cond & F.col("user_id").isNotNull()).select("user_id").distinct()


def filter_segment(actions: DataFrame, users: DataFrame, min_age: int | None = None,
                   max_age: int | None = None, professions: Iterable[str] | None = None,
                   gender: str | None = None) -> DataFrame:
    """Restrict actions to users of a demographic segment (semi join on user_id).

    The segment is a distinct user list whose size grows with the user base,
    so the join strategy is left to adaptive execution, which broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    segment = segment_users(users, min_age, max_age, professions, gender)
    return actions.join(segment, "user_id", "left_semi")


def filter_cities(actions: DataFrame, city_ids: Iterable[int] | None) -> DataFrame:
    """Keep actions in the listed cities; an empty list keeps all, a null city never matches."""
    ids = list(city_ids or [])
    return actions.where(F.col("city_id").isin(ids)) if ids else actions


def filter_keywords(actions: DataFrame, keywords: Iterable[str] | None) -> DataFrame:
    """Exact keyword match: case, blanks and Unicode form all matter."""
    words = list(keywords or [])
    return actions.where(F.col("search_keyword").isin(words)) if words else actions


def filter_categories(actions: DataFrame, category_ids: Iterable[int] | None) -> DataFrame:
    """Actions touching a category by click, order or payment, whatever their kind."""
    ids = list(category_ids or [])
    if not ids:
        return actions
    wanted = F.array(*[F.lit(int(i)).cast("bigint") for i in ids])
    return actions.where(
        F.col("click_category_id").isin(ids)
        | F.coalesce(F.arrays_overlap(F.col("order_category_ids"), wanted), F.lit(False))
        | F.coalesce(F.arrays_overlap(F.col("pay_category_ids"), wanted), F.lit(False))
    )


def load_lag(actions: DataFrame) -> DataFrame:
    """Actions per (load_date, action_date) with the lag between them in days."""
    return (
        actions.groupBy("load_date", "action_date").agg(F.count(F.lit(1)).alias("actions"))
        .select("load_date", "action_date", "actions",
                F.datediff("load_date", "action_date").alias("lag_days"))
    )


# The typed actions stated in DuckDB SQL (the same rules), checked by the tests.
NORMALIZED_ACTIONS_SQL = r"""
WITH dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY action_id) AS copy_no FROM visit_actions
  ) WHERE copy_no = 1
), trimmed AS (
  SELECT *, regexp_replace(action_time, '^\s+|\s+$', '', 'g') AS t FROM dedup
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM trimmed
)
SELECT action_id,
       CAST(ts AS DATE) AS action_date,
       ts AS action_time,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS load_date,
       user_id, session_id, page_id, search_keyword,
       CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
       CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
       {order_category_ids} AS order_category_ids,
       {order_product_ids} AS order_product_ids,
       {pay_category_ids} AS pay_category_ids,
       {pay_product_ids} AS pay_product_ids,
       city_id
FROM timed WHERE ts IS NOT NULL
"""


def _duck_id_list(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN list_filter(list_transform(list_filter("
        f"list_transform(string_split({col}, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),"
        f" lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)),"
        f" lambda x: x IS NOT NULL) END"
    )


for _col in ID_LIST_COLUMNS:
    NORMALIZED_ACTIONS_SQL = NORMALIZED_ACTIONS_SQL.replace("{%s}" % _col, _duck_id_list(_col))


def with_actions(sql: str) -> str:
    """Prefix a DuckDB query with the typed-actions view ``actions``."""
    return f"WITH actions AS ({NORMALIZED_ACTIONS_SQL})\n{sql}"


ACTIONS_NORMALIZED_SQL = with_actions("SELECT * FROM actions")

ACTIONS_REJECTED_SQL = r"""
WITH dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY action_id) AS copy_no FROM visit_actions
  ) WHERE copy_no = 1
), trimmed AS (
  SELECT action_id, action_time, regexp_replace(action_time, '^\s+|\s+$', '', 'g') AS t FROM dedup
)
SELECT action_id, action_time,
       CASE WHEN t IS NULL OR t = '' THEN 'missing' ELSE 'malformed' END AS reason
FROM trimmed
WHERE NOT coalesce(regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
"""

ACTIONS_IN_PERIOD_SQL = with_actions("""
SELECT action_id, action_time, session_id, page_id FROM actions
WHERE action_time >= TIMESTAMP '2026-03-05 00:00:00' AND action_time < TIMESTAMP '2026-03-26 00:00:00'
""")

ACTIONS_BY_SEGMENT_SQL = with_actions("""
SELECT a.action_id, a.user_id FROM actions a
WHERE a.user_id IN (SELECT user_id FROM user_info WHERE age IS NOT NULL AND age BETWEEN 20 AND 50)
""")

ACTIONS_BY_CITY_SQL = with_actions(
    "SELECT action_id, city_id FROM actions WHERE city_id IN (1, 2, 24)")

ACTIONS_BY_KEYWORD_SQL = with_actions(
    "SELECT action_id, search_keyword FROM actions WHERE search_keyword IN ('laptop', 'café beans')")

ACTIONS_BY_CATEGORY_SQL = with_actions("""
SELECT action_id FROM actions
WHERE click_category_id IN (3, 7)
   OR coalesce(list_has_any(order_category_ids, [3, 7]::BIGINT[]), false)
   OR coalesce(list_has_any(pay_category_ids, [3, 7]::BIGINT[]), false)
""")

DEDUP_VISIT_ACTIONS_SQL = "SELECT DISTINCT * FROM visit_actions"

LOAD_LAG_REPORT_SQL = with_actions("""
SELECT load_date, action_date, count(*) AS actions,
       CAST(load_date - action_date AS INTEGER) AS lag_days
FROM actions GROUP BY load_date, action_date
""")

REPLACE_ACTIONS_LIVE_SQL = with_actions("""
, earlier AS (SELECT DISTINCT action_id FROM visit_actions WHERE date < (SELECT max(date) FROM visit_actions))
SELECT action_date, count(e.action_id) AS actions_before, count(*) AS actions_after
FROM actions LEFT JOIN earlier e USING (action_id) GROUP BY action_date
""")
