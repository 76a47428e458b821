"""How sessions are planned: what grows with the events must be shuffled once and never be windowed."""

import re

from clickpath.operators import sessions as S
from clickpath.sources.feeds import read_table


def operators(df, name: str) -> list[str]:
    """The plan's nodes called ``name``, each with its output columns."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(rf"^\(\d+\) {name}\n(.*?)\n\n", text, re.S | re.M)


def test_events_meet_their_session_numbers_in_one_exchange(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for slots too many to broadcast
    try:
        plan = S.build_sessions(read_table(spark, sf001, "web_events"))
        by_slot = [node for node in operators(plan, "Exchange") if re.search(r"hashpartitioning\([^)]*_slot", node)]
        events = [node for node in by_slot if "utm_source" in node or "page_url" in node or "event_id" in node]
        assert by_slot and len(events) == 1
        windows = operators(plan, "Window")
        assert windows and not any("event_id" in node or "page_url" in node for node in windows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_whole_events_are_sorted_once_between_exchanges(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for slots too many to broadcast
    try:
        events = read_table(spark, sf001, "web_events")
        assert len(operators(S.clean_events(events), "Sort")) == 1
        by_slot = [node for node in operators(S.build_sessions(events), "Sort") if re.search(r"Arguments: \[[^]]*_slot", node)]
        assert by_slot and not any("page_url" in node for node in by_slot)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_slots_of_other_lengths_and_times_before_1970(spark):
    rows = spark.createDataFrame(
        [("a", 1, "1969-12-31 23:50:00"), ("a", 2, "1970-01-01 00:05:00"), ("a", 3, "1970-01-01 00:20:00.000001"),
         ("a", 4, "9999-12-31 23:44:59.999999"), ("a", 5, "9999-12-31 23:59:59.999999"), (None, 6, "1970-01-01 00:00:00")],
        "anonymous_id string, event_id int, at string").selectExpr(
        "anonymous_id", "event_id", "cast(null as string) user_id", "cast(at as timestamp_ntz) event_timestamp")
    got = {r.event_id: (r.session_number, r.seconds_since_previous) for r in S.sessionize(rows, 15).collect()}
    assert [got[i][0] for i in range(1, 7)] == [1, 1, 2, 3, 3, 1]
    assert got[1][1] is None and got[2][1] == 900 and got[3][1] == 900.000001 and got[5][1] == 900 and got[6] == (1, None)
