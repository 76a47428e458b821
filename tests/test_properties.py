"""Property checks of sessionizing against a brute-force Python version.

Event times are drawn around the 30-minute gap and across slot
edges, so numbering within and across slots is
exercised; visitors include the NULL visitor.  All data is made up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpath.operators import sessions as S
from tests.frames import feed

BASE = dt.datetime(2024, 3, 1, 0, 50)
GAPS = st.sampled_from([0, 1, 60_000_000, 1_799_999_999, 1_800_000_000, 1_800_000_001, 3_600_000_000,
                        7_200_000_000, 90_000_000_000])


def brute_force(rows):
    """visitor -> list of (event_id, session_number) by walking sorted events."""
    by_visitor = {}
    for eid, anon, user, when in rows:
        by_visitor.setdefault(user or anon, []).append((when, eid))
    out = {}
    for visitor, evs in by_visitor.items():
        evs.sort()
        n, prev = 0, None
        for when, eid in evs:
            if prev is None or (when - prev) > dt.timedelta(minutes=30):
                n += 1
            out[eid] = (visitor, n)
            prev = when
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([None, "u"]), GAPS),
                min_size=1, max_size=40))
def test_bucketed_sessions_match_brute_force(spark, spec):
    rows, clock = [], {}
    for i, (anon, user, gap) in enumerate(spec):
        key = user or anon
        clock[key] = clock.get(key, BASE) + dt.timedelta(microseconds=gap)
        rows.append((f"e{i:03d}", anon, user, clock[key]))
    df = feed(spark, "web_events", [dict(event_id=e, anonymous_id=a, user_id=u, event_timestamp=w,
                                         loaded_at="2024-04-01 00:00:00") for e, a, u, w in rows])
    got = {r.event_id: (r.visitor_id, r.session_number) for r in S.sessionize(S.clean_events(df)).collect()}
    assert got == brute_force(rows)
    sessions = S.build_sessions(df).collect()
    assert sum(r.event_count for r in sessions) == len(rows)
