"""Jobs linking cookies and user ids into persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import identity as I
from clickpath.operators import journeys as J
from clickpath.operators import reporting as R
from clickpath.plans import inputs
from clickpath.plans.core import JOURNEYS_CTE, stored_sessions


def _all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.web_events(spark, data_dir).unionByName(inputs.web_events_late(spark, data_dir))


def identity_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie and user id pairs seen together on an event or conversion."""
    return I.identity_link_pairs(_all_events(spark, data_dir), inputs.conversions(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person key per linked cookie or user id."""
    return I.identity_stitching(_all_events(spark, data_dir), inputs.conversions(spark, data_dir))


def stitched_customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys over persons: each conversion pairs with the sessions of all
    cookies and user ids linked to it."""
    persons = identity_stitching(spark, data_dir)
    sessions = stored_sessions(spark, data_dir)
    return J.build_journeys_by_person(inputs.conversions(spark, data_dir), sessions,
                                      inputs.ad_impressions(spark, data_dir), persons)


def stitched_campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign report over stitched journeys: compared with the plain
    report, it shows how credit moves once logins no longer split visits."""
    persons = identity_stitching(spark, data_dir)
    sessions = stored_sessions(spark, data_dir)
    journeys = J.build_journeys_by_person(inputs.conversions(spark, data_dir), sessions,
                                          inputs.ad_impressions(spark, data_dir), persons)
    return R.build_campaign_roi(journeys, sessions)


# Reference SQL (DuckDB) for the cookie-to-user links.
IDENTITY_LINK_PAIRS_SQL = """WITH l AS (
  SELECT anonymous_id, user_id, event_id, NULL::VARCHAR AS conversion_id, event_timestamp AS ts FROM web_events
  UNION ALL SELECT anonymous_id, user_id, event_id, NULL, event_timestamp FROM web_events_late
  UNION ALL SELECT anonymous_id, user_id, NULL, conversion_id, conversion_timestamp FROM conversions)
SELECT anonymous_id, user_id, count(DISTINCT event_id) AS events, count(DISTINCT conversion_id) AS conversions,
  min(ts) AS first_seen
FROM l WHERE anonymous_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2"""

# Components by recursive reachability: every node reaches every node of its
# component; the person is the smallest user id, else the smallest cookie.
PERSONS_CTE = """l AS (
  SELECT DISTINCT anonymous_id AS a, user_id AS u FROM (
    SELECT anonymous_id, user_id FROM web_events UNION ALL SELECT anonymous_id, user_id FROM web_events_late
    UNION ALL SELECT anonymous_id, user_id FROM conversions)
  WHERE anonymous_id IS NOT NULL AND user_id IS NOT NULL),
e AS (SELECT 'anonymous' AS st, a AS si, 'user' AS dt, u AS di FROM l
      UNION ALL SELECT 'user', u, 'anonymous', a FROM l),
reach(nt, ni, rt, ri) AS (
  SELECT DISTINCT st, si, st, si FROM e
  UNION
  SELECT r.nt, r.ni, e.dt, e.di FROM reach r JOIN e ON e.st = r.rt AND e.si = r.ri),
comp AS (
  SELECT nt, ni, min(CASE WHEN rt = 'user' THEN '0' ELSE '1' END || ri) AS lab, count(*) AS size
  FROM reach GROUP BY 1, 2)"""

IDENTITY_STITCHING_SQL = f"""WITH RECURSIVE {PERSONS_CTE}
SELECT nt AS id_type, ni AS id, substr(lab, 2) AS person_id, size AS component_size FROM comp"""


def _person_of(kind: str, ident: str) -> str:
    return (f"(SELECT coalesce(max('person:' || substr(x.lab, 2)), {kind} || ':' || {ident}) "
            f"FROM comp x WHERE x.nt = {kind} AND x.ni = {ident})")


_CONV_KIND = "CASE WHEN c.user_id IS NOT NULL THEN 'user' ELSE 'anonymous' END"
_SESS_KIND = "CASE WHEN s.user_id IS NOT NULL THEN 'user' ELSE 'anonymous' END"

STITCHED_JOURNEYS_SQL = "WITH RECURSIVE " + PERSONS_CTE + ",\n" + JOURNEYS_CTE.replace(
    "ON (c.user_id = s.user_id OR c.anonymous_id = s.visitor_id)",
    f"ON {_person_of(_CONV_KIND, 'coalesce(c.user_id, c.anonymous_id)')} = "
    f"{_person_of(_SESS_KIND, 's.visitor_id')} AND s.visitor_id IS NOT NULL",
) + "\nSELECT * FROM journeys"
