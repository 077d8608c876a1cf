"""Session page sequences: hops, conversion rates, funnels and session profiles.

A session's actions are ordered by (action_time, action_id). One crawler
session can hold a large share of all rows, so no operator here puts a whole
session in one task: oversized sessions are cut into slices of bounded size, each
slice is ordered in its own task, and the seams between slices are stitched with
a small per-slice summary (one row per session and slice).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.operators.actions import with_actions
from shopflow.session import written

# Actions after which a session is cut. Only larger sessions have more than one slice.
SLICE_ROWS = 20_000

# Actions that one task orders, about 100 MB of memory. Larger tables have more tasks, not larger ones.
TASK_ROWS = 500_000

ORDER_KEY = ("action_time", "action_id")


def second_of(ts: Column) -> Column:
    """A zone-free, time-ordered number of a TIMESTAMP_NTZ value's second."""
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86_400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


class Cuts(NamedTuple):
    """How many actions there are, and the slices of large sessions (None if no session is large)."""

    rows: int
    slices: DataFrame | None


def session_cuts(actions: DataFrame, max_rows: int = SLICE_ROWS) -> Cuts:
    """For each second of every session with over ``max_rows`` actions: its slice.

    A session's running total of actions says where its slices begin. A single
    second with too many actions is split further into ``parts`` by action_id.
    """
    sizes = actions.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    total = Observation()
    sizes = sizes.observe(total, F.sum("n").alias("rows"))
    large = written(sizes.where(F.col("n") > max_rows).select("session_id"), "large_sessions")
    rows = total.get["rows"] or 0
    if large.isEmpty():
        return Cuts(rows, None)
    seconds = actions.join(small_side(large), "session_id", "left_semi").groupBy(
        "session_id", second_of(F.col("action_time")).alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.min("action_id").alias("low"), F.max("action_id").alias("high"))
    earlier = Window.partitionBy("session_id").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    return Cuts(rows, written(seconds.select(
        F.col("session_id").alias("cut_session"), F.col("second").alias("cut_second"),
        F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / max_rows).alias("first"),
        F.ceil(F.col("n") / max_rows).alias("parts"), "low", "high"), "session_cuts"))


def sliced(actions: DataFrame, columns: Sequence[str] = (), dedup: bool = False,
           cuts: Cuts | None = None) -> DataFrame:
    """Actions keyed by (session_id, slice) and hash-partitioned, one slice for each session without ``cuts``.

    Slices follow each other in time and hold at most about twice as many
    actions as the cuts were made for. Cuts also tell how many tasks it takes. With ``dedup=True`` repeated copies of an
    action are removed inside the same exchange: copies share session, time and
    id, hence the slice, so the de-duplication needs no shuffle of its own.
    """
    cols = list(dict.fromkeys(["session_id", "action_time", "action_id", "page_id", *columns]))
    # Actions without a session have no neighbours.
    known = actions.where(F.col("session_id").isNotNull()).select(*cols)
    tasks = ceil(cuts.rows / TASK_ROWS) if cuts else 0
    # Fewer tasks than cores are left to adaptive execution.
    count = [tasks] if tasks > actions.sparkSession.sparkContext.defaultParallelism else []
    if cuts is None or cuts.slices is None:
        keyed = known.withColumn("slice", F.lit(0).cast("bigint")).repartition(*count, "session_id")
    else:
        cut = known.join(small_side(cuts.slices), (F.col("session_id") == F.col("cut_session"))
                         & (second_of(F.col("action_time")) == F.col("cut_second")), "left")
        part = F.floor((F.col("action_id") - F.col("low")) / (F.col("high") - F.col("low") + 1) * F.col("parts"))
        keyed = cut.select(*cols, F.coalesce(F.col("first") * 1_000_000 + part, F.lit(0)).alias("slice"))
        keyed = keyed.repartition(*count, "session_id", "slice")
    if dedup:
        keyed = keyed.dropDuplicates(["session_id", "slice", "action_id"])
    return keyed


def page_hops(actions: DataFrame, columns: Sequence[str] = (), dedup: bool = False,
              keep_last: bool = False, max_rows: int = SLICE_ROWS) -> DataFrame:
    """Pair each action's page with the next page of its session.

    Returns action_id, session_id, from_page, to_page and the ``columns``
    asked for. The last action of a session has no next page; it is dropped
    unless ``keep_last`` (then to_page is null), which lets one pass count
    both hops and visits.
    """
    cuts = session_cuts(actions, max_rows)
    keyed = sliced(actions, columns, cuts=cuts)
    in_slice = Window.partitionBy("session_id", "slice").orderBy(*ORDER_KEY)
    if dedup:
        # Copies stand side by side in this order, so the sort that pairs pages also tells them.
        keyed = keyed.withColumn("previous", F.lag(F.struct("action_id")).over(in_slice)).where(
            ~F.col("previous").eqNullSafe(F.struct("action_id"))).drop("previous")
    rows = keyed.withColumn("next_page", F.lead("page_id").over(in_slice))
    if cuts.slices is not None:
        # Seams: the first page of the next slice of the same session, taken
        # from the same ordered slices (one exchange serves both branches).
        # Only large sessions have any.
        by_slice = Window.partitionBy("session_id").orderBy("slice")
        rows = rows.withColumn("pos", F.row_number().over(in_slice))
        seams = rows.where(F.col("pos") == 1).select(
            "session_id", "slice", F.lead("page_id").over(by_slice).alias("next_slice_page")).where(
            F.col("next_slice_page").isNotNull())
        rows = rows.join(seams, ["session_id", "slice"], "left").withColumn(
            "next_page", F.coalesce("next_page", "next_slice_page"))

    hops = rows.select(
        "action_id", "session_id", F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"),
        *[c for c in columns if c not in ("action_id", "session_id")])
    return hops if keep_last else hops.where(F.col("to_page").isNotNull())


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    """Adjacent pairs of a page flow, each pair once, in flow order."""
    return list(dict.fromkeys(pairwise(int(p) for p in flow)))


def _pair_filter(pairs: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    return cond


def page_transitions(actions: DataFrame, flow: Sequence[int] | None = None,
                     dedup: bool = False) -> DataFrame:
    """Number of hops per (from_page, to_page); with a flow, only its adjacent pairs."""
    hops = page_hops(actions, dedup=dedup)
    if flow:
        hops = hops.where(_pair_filter(flow_pairs(flow)))
    return hops.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))


def page_visits(actions: DataFrame, flow: Sequence[int] | None = None) -> DataFrame:
    """Number of actions per page; with a flow, only pages in it."""
    if flow:
        actions = actions.where(F.col("page_id").isin([int(p) for p in flow]))
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_conversion(actions: DataFrame, flow: Sequence[int], by: Sequence[str] = (),
                    dedup: bool = False) -> DataFrame:
    """Single-hop conversion along a page flow, in one pass over the actions.

    Every action is counted once by (from_page, to_page) with a null to_page
    for a session's last action; visits of a page are the sum of its row
    counts, transitions the counts of the flow pairs. ``by`` adds grouping
    keys taken from the from-action (for example action_date).
    """
    pairs = flow_pairs(flow)
    flow_pages = sorted({a for a, _ in pairs})
    hops = page_hops(actions, columns=by, dedup=dedup, keep_last=True)
    counts = (hops.where(F.col("from_page").isin(flow_pages))
              .groupBy(*by, "from_page", "to_page").agg(F.count(F.lit(1)).alias("n")))
    per_page = Window.partitionBy(*by, "from_page")
    return (
        counts.withColumn("visits", F.sum("n").over(per_page))
        .where(_pair_filter(pairs))
        .select(*by, "from_page", "to_page", F.col("n").alias("transitions"), "visits",
                F.floor(F.col("n").cast("double") / F.col("visits") * 100).cast("int")
                .alias("rate_pct"))
    )


def session_exit_pages(actions: DataFrame, dedup: bool = False) -> DataFrame:
    """Where sessions end: per page, its visits, the sessions whose last action
    was on it, and the share of its visits that were exits."""
    hops = page_hops(actions, dedup=dedup, keep_last=True)
    return (hops.groupBy(F.col("from_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("to_page").isNull()).alias("exits"))
            .select("page_id", "visits", "exits",
                    (F.col("exits") / F.col("visits")).cast("double").alias("exit_rate")))


def session_paths(actions: DataFrame, dedup: bool = False,
                  max_rows: int = SLICE_ROWS) -> DataFrame:
    """Time-ordered page list of every session.

    Each slice's list is sorted in its own task; the per-session step only
    concatenates the already-sorted slice lists in slice order.
    """
    keyed = sliced(actions, dedup=dedup, cuts=session_cuts(actions, max_rows))
    pieces = keyed.groupBy("session_id", "slice").agg(
        F.sort_array(F.collect_list(F.struct(*ORDER_KEY, "page_id"))).alias("steps"))
    pieces = pieces.select("session_id", "slice",
                           F.transform("steps", lambda s: s.getField("page_id")).alias("pages"))
    return (
        pieces.groupBy("session_id")
        .agg(F.sort_array(F.collect_list(F.struct("slice", "pages"))).alias("parts"))
        .select("session_id",
                F.flatten(F.transform("parts", lambda p: p.getField("pages"))).alias("pages"))
        .select("session_id", "pages", F.size("pages").cast("bigint").alias("n_actions"))
    )


def frequent_page_paths(paths: DataFrame, lengths: Sequence[int] = (3, 4, 5, 6, 7),
                        share: float = 0.001) -> DataFrame:
    """Runs of consecutive pages that at least ``share`` of all sessions hold, from ``session_paths``.

    A session's runs are told apart where its pages are, so each counts once
    and a path is one partial sum for each task.
    """
    def runs(length: int) -> Column:
        starts = F.slice("pages", F.lit(1), F.greatest(F.size("pages") - length + 1, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda _, i: F.array_join(
            F.slice("pages", i + 1, length).cast("array<string>"), ",")))

    paths = written(paths, "session_paths")
    sessions = paths.count()
    found = paths.select(F.explode(F.concat(*map(runs, lengths))).alias("path"))
    return (found.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= share * sessions)
            .select("path", F.size(F.split("path", ",")).alias("length"), "sessions",
                    (F.col("sessions") / sessions).cast("double").alias("share")))


def funnel_completion(actions: DataFrame, flow: Sequence[int], dedup: bool = False,
                      max_rows: int = SLICE_ROWS) -> DataFrame:
    """Sessions reaching each step of a flow in order, other pages allowed between.

    Matching a flow as a subsequence is a small state machine (state = steps
    reached). Each slice is summarised as the map ``start state -> end
    state`` for every start state; maps compose in slice order, so slices
    are matched in parallel and a session only composes its slice maps.
    """
    flow = [int(p) for p in flow]
    k = len(flow)
    flow_arr = F.array(*[F.lit(p).cast("bigint") for p in flow])
    start = F.array(*[F.lit(s) for s in range(k + 1)])

    def advance(states: Column, page: Column) -> Column:
        return F.transform(states, lambda s: s + F.when(
            (s < k) & (F.element_at(flow_arr, s + 1) == page), 1).otherwise(0))

    keyed = sliced(actions, dedup=dedup, cuts=session_cuts(actions, max_rows))
    slice_maps = (
        keyed.groupBy("session_id", "slice")
        .agg(F.sort_array(F.collect_list(F.struct(*ORDER_KEY, "page_id"))).alias("steps"))
        .select("session_id", "slice",
                F.aggregate("steps", start,
                            lambda acc, st: advance(acc, st.getField("page_id"))).alias("m"))
    )
    reached = (
        slice_maps.groupBy("session_id")
        .agg(F.sort_array(F.collect_list(F.struct("slice", "m"))).alias("maps"))
        .select(F.aggregate("maps", F.lit(0),
                            lambda s, x: F.element_at(x.getField("m"), s + 1)).alias("state"))
    )
    totals = reached.agg(*[F.count_if(F.col("state") >= i).alias(f"s{i}") for i in range(1, k + 1)])
    rows = F.array(*[
        F.struct(F.lit(i).cast("int").alias("step"), F.lit(flow[i - 1]).cast("bigint").alias("page_id"),
                 F.col(f"s{i}").cast("bigint").alias("sessions"))
        for i in range(1, k + 1)
    ])
    return totals.select(F.inline(rows))


def _kind_flags() -> dict[str, Column]:
    click = F.col("click_category_id").isNotNull()
    order = ~click & F.col("order_category_ids").isNotNull()
    pay = ~click & F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    search = ~click & ~order & ~pay & F.col("search_keyword").isNotNull()
    return {"click": click, "order": order, "pay": pay, "search": search}


def session_summary(actions: DataFrame) -> DataFrame:
    """Per-session user, first and last time, duration and action mix."""
    k = _kind_flags()
    return (
        actions.groupBy("session_id").agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"),
            F.count(F.lit(1)).alias("n_actions"),
            F.count_if(k["click"]).alias("n_clicks"), F.count_if(k["order"]).alias("n_orders"),
            F.count_if(k["pay"]).alias("n_pays"), F.count_if(k["search"]).alias("n_searches"),
        )
        .select("session_id", "user_id", "first_time", "last_time",
                F.timestamp_diff("SECOND", "first_time", "last_time").cast("bigint").alias("duration_s"),
                "n_actions", "n_clicks", "n_orders", "n_pays", "n_searches")
    )


def user_retention_by_cohort(actions: DataFrame) -> DataFrame:
    """Users by first active day (cohort) and how many return on each later day.

    Activity is reduced to distinct (user, day) pairs first; each user's
    first day comes from an aggregate of those pairs and is joined back on
    user_id, so neither step holds more than one row per user and day.
    """
    active = actions.select("user_id", "action_date").distinct()
    first = active.groupBy("user_id").agg(F.min("action_date").alias("cohort_date"))
    joined = active.join(first, "user_id")
    counts = (joined.groupBy("cohort_date",
                             F.datediff("action_date", "cohort_date").alias("day_offset"))
              .agg(F.count(F.lit(1)).alias("users")))
    sizes = Window.partitionBy("cohort_date")
    return counts.select(
        "cohort_date", "day_offset", "users",
        F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(sizes).alias("cohort_users"))


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per-user actions, distinct sessions, action kinds and active period."""
    k = _kind_flags()
    return actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(k["click"]).alias("clicks"), F.count_if(k["order"]).alias("orders"),
        F.count_if(k["pay"]).alias("pays"), F.count_if(k["search"]).alias("searches"),
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"),
    )


# The same results stated in DuckDB SQL, checked by the tests.
_HOPS_SQL = """
hops AS (
  SELECT action_id, session_id, action_date, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS to_page
  FROM actions
)"""


def with_hops(sql: str, actions_filter: str = "") -> str:
    """Prefix a DuckDB query with ``actions`` and their next-page ``hops``."""
    hops = _HOPS_SQL
    if actions_filter:
        hops = hops.replace("FROM actions", f"FROM actions WHERE {actions_filter}")
    return with_actions(f", {hops.strip()}\n{sql}")


_FLOW_PAIRS_SQL = "(VALUES (1,2),(2,3),(3,4),(4,5),(5,6),(6,7)) AS f(a, b)"

PAGE_HOPS_SQL = with_hops(
    "SELECT action_id, session_id, from_page, to_page FROM hops WHERE to_page IS NOT NULL")

PAGE_TRANSITIONS_SQL = with_hops(
    "SELECT from_page, to_page, count(*) AS transitions FROM hops WHERE to_page IS NOT NULL GROUP BY 1, 2")

SESSION_EXIT_PAGES_SQL = with_hops("""
SELECT from_page AS page_id, count(*) AS visits, count_if(to_page IS NULL) AS exits,
       count_if(to_page IS NULL) / count(*) AS exit_rate
FROM hops GROUP BY from_page
""")

PAGE_VISITS_SQL = with_actions("SELECT page_id, count(*) AS visits FROM actions GROUP BY 1")


def _conversion_sql(actions_filter: str = "", by: str = "") -> str:
    key = f"{by}, " if by else ""
    join_key = f"t.{by} = v.{by} AND " if by else ""
    return with_hops(f"""
, t AS (SELECT {key}from_page, to_page, count(*) AS transitions FROM hops
        JOIN {_FLOW_PAIRS_SQL} ON from_page = f.a AND to_page = f.b GROUP BY ALL)
, v AS (SELECT {key}from_page, count(*) AS visits FROM hops GROUP BY ALL)
SELECT {('t.' + by + ', ') if by else ''}t.from_page, t.to_page, transitions, visits,
       CAST(floor(transitions::DOUBLE / visits * 100) AS INTEGER) AS rate_pct
FROM t JOIN v ON {join_key}t.from_page = v.from_page
""", actions_filter)


PAGE_CONVERSION_SQL = _conversion_sql()

PAGE_CONVERSION_DAILY_SQL = _conversion_sql(by="action_date")

PAGE_CONVERSION_BY_SEGMENT_SQL = _conversion_sql(
    "user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)")

SESSION_PATHS_SQL = with_actions("""
SELECT session_id, list(page_id ORDER BY action_time, action_id) AS pages, count(*) AS n_actions
FROM actions GROUP BY session_id
""")

FREQUENT_PAGE_PATHS_SQL = with_actions("""
, paths AS (SELECT session_id, list(page_id ORDER BY action_time, action_id) AS pages FROM actions GROUP BY session_id)
, runs AS (
  SELECT DISTINCT session_id, n, array_to_string(pages[i:i + n - 1], ',') AS path
  FROM (SELECT *, unnest(range(1, len(pages) - n + 2)) AS i FROM paths, range(3, 8) AS r(n))
)
SELECT path, CAST(n AS INTEGER) AS length, count(*) AS sessions, count(*) / (SELECT count(*) FROM paths) AS share
FROM runs GROUP BY path, n HAVING count(*) >= 0.001 * (SELECT count(*) FROM paths)
""")

FUNNEL_COMPLETION_SQL = with_actions("""
, flow AS (SELECT * FROM (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)) AS f(step, page_id))
, reached AS (
  SELECT session_id,
         list_reduce(list(page_id ORDER BY action_time, action_id),
                     lambda acc, p: acc + CASE WHEN acc < 7 AND p = [1, 2, 3, 4, 5, 6, 7][acc + 1]
                                               THEN 1 ELSE 0 END, 0) AS state
  FROM actions GROUP BY session_id
)
SELECT CAST(f.step AS INTEGER) AS step, CAST(f.page_id AS BIGINT) AS page_id,
       (SELECT count(*) FROM reached WHERE state >= f.step) AS sessions
FROM flow f
""")

_KINDS_SQL = """
count_if(click_category_id IS NOT NULL) AS {p}clicks,
count_if(click_category_id IS NULL AND order_category_ids IS NOT NULL) AS {p}orders,
count_if(click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS {p}pays,
count_if(click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NULL
         AND search_keyword IS NOT NULL) AS {p}searches"""

SESSION_SUMMARY_SQL = with_actions(f"""
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS duration_s,
       count(*) AS n_actions, {_KINDS_SQL.format(p='n_')}
FROM actions GROUP BY session_id
""")

USER_RETENTION_BY_COHORT_SQL = with_actions("""
, active AS (SELECT DISTINCT user_id, action_date FROM actions)
, first AS (SELECT user_id, min(action_date) AS cohort_date FROM active GROUP BY user_id)
, counts AS (
  SELECT f.cohort_date, CAST(a.action_date - f.cohort_date AS INTEGER) AS day_offset, count(*) AS users
  FROM active a JOIN first f USING (user_id) GROUP BY 1, 2
)
SELECT c.*, s.users AS cohort_users FROM counts c
JOIN counts s ON s.cohort_date = c.cohort_date AND s.day_offset = 0
""")

USER_ACTIVITY_SUMMARY_SQL = with_actions(f"""
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
       {_KINDS_SQL.format(p='')}, min(action_time) AS first_time, max(action_time) AS last_time
FROM actions GROUP BY user_id
""")
