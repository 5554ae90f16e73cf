"""DuckDB reference SQL for the fixture queries that do not require a model."""

from matchform.plans.form_sql import LAST_FIVE_SUMS, LATEST_FORM, MATCH_FEATURES
from matchform.plans.matches_sql import TEAM_VIEWS

TEAM_LIST = f"""
WITH f AS ({MATCH_FEATURES}),
hosts AS (FROM f QUALIFY row_number() OVER (PARTITION BY home_team ORDER BY match_date DESC, away_team DESC) = 1)
SELECT home_team AS team, row_number() OVER (ORDER BY home_team) AS team_no, league, division,
       home_team IN (SELECT away_team FROM f) AS has_away_form
FROM hosts"""

CANDIDATE_FIXTURES = f"""
WITH teams AS ({TEAM_LIST})
SELECT division, h.team AS home_team, a.team AS away_team, a.has_away_form AS can_score
FROM teams h JOIN teams a USING (division) WHERE h.team <> a.team"""

FIXTURE_FEATURES = f"""
WITH served AS ({LATEST_FORM}),
looked_up AS (
    SELECT r.*,
           CASE WHEN (home_team <> away_team) IS NOT TRUE THEN 'invalid' WHEN h.team IS NULL THEN 'no_home_form'
                WHEN a.team IS NULL THEN 'no_away_form' ELSE 'ok' END AS status,
           h.points_last_5 AS home_points_last_5, a.points_last_5 AS away_points_last_5,
           h.gf_last_5 AS home_goals_for_last_5, a.gf_last_5 AS away_goals_for_last_5,
           h.ga_last_5 AS home_goals_against_last_5, a.ga_last_5 AS away_goals_against_last_5,
           h.venue_points_last_5 AS home_home_points_last_5, a.venue_points_last_5 AS away_away_points_last_5
    FROM (SELECT DISTINCT request_id, home_team, away_team FROM fixture_requests) r
    LEFT JOIN (FROM served WHERE side = 'home') h ON h.team = r.home_team
    LEFT JOIN (FROM served WHERE side = 'away') a ON a.team = r.away_team)
SELECT request_id, home_team, away_team, status, if(status = 'ok', COLUMNS('_last_5$'), NULL) FROM looked_up"""

FORM_COMPARISON = f"""
SELECT request_id, home_team, away_team, unnest([1, 2, 3, 4]) AS metric_no,
       unnest(['Points (Last 5)', 'Goals Scored (Last 5)', 'Goals Conceded (Last 5)', 'Venue Form Points'])
           AS metric,
       unnest([home_points_last_5, home_goals_for_last_5, home_goals_against_last_5, home_home_points_last_5])::INT
           AS home_value,
       unnest([away_points_last_5, away_goals_for_last_5, away_goals_against_last_5, away_away_points_last_5])::INT
           AS away_value
FROM ({FIXTURE_FEATURES}) WHERE status = 'ok'"""

FIXTURE_FEATURES_AS_OF = f"""
WITH r AS (
    SELECT DISTINCT request_id, home_team, away_team, make_timestamp(epoch_us(requested_at))::DATE AS as_of
    FROM fixture_requests),
form AS (
    SELECT team, as_of, {LAST_FIVE_SUMS}
    FROM (SELECT home_team AS team, as_of FROM r UNION SELECT away_team, as_of FROM r)
    JOIN ({TEAM_VIEWS}) USING (team) WHERE match_date < as_of GROUP BY team, as_of)
SELECT r.*, h.points_last_5 AS home_points_last_5, a.points_last_5 AS away_points_last_5,
       h.gf_last_5 AS home_goals_for_last_5, a.gf_last_5 AS away_goals_for_last_5,
       h.ga_last_5 AS home_goals_against_last_5, a.ga_last_5 AS away_goals_against_last_5,
       h.home_venue_points AS home_home_points_last_5, a.away_venue_points AS away_away_points_last_5
FROM r
LEFT JOIN form h ON h.team = r.home_team AND h.as_of = r.as_of
LEFT JOIN form a ON a.team = r.away_team AND a.as_of = r.as_of"""

POPULAR_FIXTURES = """
SELECT home_team, away_team, count(DISTINCT request_id) AS n_requests, (sum(n_requests) OVER ())::BIGINT AS n_total
FROM fixture_requests WHERE home_team <> away_team GROUP BY home_team, away_team
QUALIFY 200 * n_requests >= n_total"""
