"""Sliced session algorithms agree with a direct computation on random sessions."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import actions as A
from shopflow.operators import paths as PT
from shopflow.schemas import RAW_VISIT_ACTIONS

FLOW = [1, 2, 3]


def _rows(seed, sessions, per_session):
    rng = random.Random(seed)
    rows, action_id = [], 0
    for s in range(sessions):
        t = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 3000))
        for _ in range(rng.randrange(1, per_session)):
            # Gaps from zero seconds (ties broken by action_id) to several hours (slice seams).
            t += dt.timedelta(seconds=rng.choice([0, 0, 1, 30, 3600, 4 * 3600 + 7]))
            action_id += 1
            rows.append((rng.randrange(10_000) * 1000 + action_id, "2020-01-01", 1, f"s{s}",
                         rng.choice([1, 2, 3, 4]), t.strftime("%Y-%m-%d %H:%M:%S"), None, -1, -1,
                         None, None, None, None, 1))
    return rows


def _ordered(rows):
    by_session = {}
    for r in sorted(rows, key=lambda r: (r[3], r[5], r[0])):
        by_session.setdefault(r[3], []).append(r)
    return by_session


def _reached(pages):
    state = 0
    for p in pages:
        if state < len(FLOW) and p == FLOW[state]:
            state += 1
    return state


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), max_rows=st.sampled_from([1, 3, 1000]))
def test_hops_paths_and_funnel(spark, seed, max_rows):
    rows = _rows(seed, sessions=6, per_session=25)
    actions = A.normalize_actions(spark.createDataFrame(rows, RAW_VISIT_ACTIONS))
    sessions = _ordered(rows)

    want_hops = sorted((a[0], a[4], b[4]) for acts in sessions.values()
                       for a, b in zip(acts, acts[1:]))
    got_hops = sorted((r.action_id, r.from_page, r.to_page)
                      for r in PT.page_hops(actions, max_rows=max_rows).collect())
    assert got_hops == want_hops

    paths = {r.session_id: r.pages for r in PT.session_paths(actions, max_rows=max_rows).collect()}
    assert paths == {s: [a[4] for a in acts] for s, acts in sessions.items()}

    reached = [_reached([a[4] for a in acts]) for acts in sessions.values()]
    funnel = {r.step: r.sessions for r in PT.funnel_completion(actions, FLOW, max_rows=max_rows).collect()}
    assert funnel == {k: sum(1 for x in reached if x >= k) for k in range(1, len(FLOW) + 1)}
