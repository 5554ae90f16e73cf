"""DuckDB reference SQL for the team form queries."""

from matchform.plans.matches_sql import (
    CHECKED_LINES,
    CLEAN_MATCHES,
    MATCH_ORDER,
    TEAM_VIEWS,
)

TEAM_MATCHES = f"SELECT row_id, is_home, match_date, team, opponent, gf, ga, ftr, points FROM ({TEAM_VIEWS})"

# CTEs that compute rolling team form and join it to each match. They read from a relation named matches.
FORM_CTES = f"""
sides AS (
    SELECT *, if(is_home = 1, home_team, away_team) AS team,
           if(is_home = 1, fthg, ftag) AS gf, if(is_home = 1, ftag, fthg) AS ga,
           CASE ftr WHEN 'D' THEN 1 WHEN 'H' THEN 3 * is_home WHEN 'A' THEN 3 - 3 * is_home END AS points
    FROM (SELECT *, unnest([0, 1]) AS is_home FROM matches) WHERE team IS NOT NULL),
form AS (
    SELECT row_id, is_home, match_date, team,
           if(count(points) OVER anywhere = 5, sum(points) OVER anywhere, NULL)::DOUBLE AS points_last_5,
           if(count(gf) OVER anywhere = 5, sum(gf) OVER anywhere, NULL)::DOUBLE AS gf_last_5,
           if(count(ga) OVER anywhere = 5, sum(ga) OVER anywhere, NULL)::DOUBLE AS ga_last_5,
           if(count(points) OVER venue = 5, sum(points) OVER venue, NULL)::DOUBLE AS venue_points_last_5,
           count(*) OVER venue AS n_at_venue
    FROM sides
    WINDOW anywhere AS (PARTITION BY team ORDER BY {MATCH_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           venue AS (PARTITION BY team, is_home ORDER BY {MATCH_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
attached AS (
    SELECT m.*, h.points_last_5 AS home_points_last_5, h.gf_last_5 AS home_goals_for_last_5,
           h.ga_last_5 AS home_goals_against_last_5, h.venue_points_last_5 AS home_home_points_last_5,
           a.points_last_5 AS away_points_last_5, a.gf_last_5 AS away_goals_for_last_5,
           a.ga_last_5 AS away_goals_against_last_5, a.venue_points_last_5 AS away_away_points_last_5,
           CASE WHEN m.home_team IS NULL OR m.away_team IS NULL THEN 'missing_team'
                WHEN h.n_at_venue < 5 OR a.n_at_venue < 5 THEN 'short_history'
                WHEN h.points_last_5 + h.venue_points_last_5 + a.points_last_5 + a.venue_points_last_5 IS NULL
                     THEN 'unknown_result'
                ELSE 'complete' END AS status
    FROM matches m
    LEFT JOIN (FROM form WHERE is_home = 1) h ON h.row_id = m.row_id
    LEFT JOIN (FROM form WHERE is_home = 0) a ON a.row_id = m.row_id)"""

_CLEAN_FORM_CTES = f"WITH matches AS ({CLEAN_MATCHES}), {FORM_CTES}"
ROLLING_TEAM_FORM = f"{_CLEAN_FORM_CTES} SELECT * EXCLUDE (n_at_venue) FROM form"
ATTACH_FORM = f"{_CLEAN_FORM_CTES} SELECT * EXCLUDE (league, division, season, fthg, ftag, ftr) FROM attached"
MATCH_FEATURES = f"{_CLEAN_FORM_CTES} SELECT * EXCLUDE (row_id, status) FROM attached WHERE status = 'complete'"

# Aggregate expressions over TEAM_VIEWS rows that compute the five form sums as of the latest match, inclusive.
LAST_FIVE_SUMS = ", ".join(
    f"""if(list_count((list({column} ORDER BY match_no DESC) FILTER ({venue_filter}))[:5]) = 5,
           list_sum((list({column} ORDER BY match_no DESC) FILTER ({venue_filter}))[:5]), NULL)::DOUBLE AS {alias}"""
    for alias, column, venue_filter in (
        ("points_last_5", "points", "true"),
        ("gf_last_5", "gf", "true"),
        ("ga_last_5", "ga", "true"),
        ("home_venue_points", "points", "is_home = 1"),
        ("away_venue_points", "points", "is_home = 0"),
    )
)

CURRENT_FORM = f"""
SELECT team, count(*) AS n_matches, max(match_date) AS last_date, {LAST_FIVE_SUMS}
FROM ({TEAM_VIEWS}) GROUP BY team"""

LATEST_FORM = f"""
WITH f AS ({MATCH_FEATURES})
SELECT * FROM (
    SELECT home_team AS team, 'home' AS side, match_date, away_team AS opponent,
           home_points_last_5 AS points_last_5, home_goals_for_last_5 AS gf_last_5,
           home_goals_against_last_5 AS ga_last_5, home_home_points_last_5 AS venue_points_last_5 FROM f
    UNION ALL
    SELECT away_team, 'away', match_date, home_team, away_points_last_5, away_goals_for_last_5,
           away_goals_against_last_5, away_away_points_last_5 FROM f)
QUALIFY row_number() OVER (PARTITION BY team, side ORDER BY match_date DESC, opponent DESC) = 1"""

SERVED_FORM_STALENESS = f"""
WITH ages AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_no DESC) AS age FROM ({TEAM_VIEWS}))
SELECT s.team, s.side, s.match_date AS served_date, a.age AS matches_missed,
       (c.last_date - s.match_date)::INT AS days_behind, c.points_last_5 - s.points_last_5 AS points_gap,
       c.gf_last_5 - s.gf_last_5 AS gf_gap, c.ga_last_5 - s.ga_last_5 AS ga_gap,
       if(s.side = 'home', c.home_venue_points, c.away_venue_points) - s.venue_points_last_5 AS venue_points_gap
FROM ({LATEST_FORM}) s
JOIN ({CURRENT_FORM}) c ON c.team = s.team
JOIN ages a ON a.team = s.team AND a.match_date = s.match_date AND a.opponent = s.opponent
               AND a.is_home = (s.side = 'home')::INT"""

HEAD_TO_HEAD_FORM = f"""
SELECT row_id, (count(*) OVER met)::INT AS n_meetings,
       if(count(points) OVER met = count(*) OVER met, sum(points) OVER met, NULL)::INT AS h2h_points,
       (sum(gf) OVER met)::INT AS h2h_goals_for, (sum(ga) OVER met)::INT AS h2h_goals_against,
       (match_date - max(match_date) OVER met)::INT AS days_since_meeting
FROM ({TEAM_VIEWS}) WHERE opponent IS NOT NULL
WINDOW met AS (PARTITION BY team, opponent ORDER BY match_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY is_home = 1"""

LEAGUE_SCORING_TREND = f"""
SELECT row_id, league, match_date, count(*) OVER past AS n_past,
       sum(fthg + ftag) OVER past / count(*) OVER past AS avg_total_goals,
       sum((fthg + ftag > 2.5)::INT) OVER past / count(*) OVER past AS over_rate,
       sum(fthg - ftag) OVER past / count(*) OVER past AS home_goal_edge
FROM ({CLEAN_MATCHES}) WHERE league IS NOT NULL
WINDOW past AS (PARTITION BY league ORDER BY match_date
                RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

LATE_RESULT_LEAKAGE = f"""
WITH f AS ({MATCH_FEATURES}),
lines AS (
    SELECT *, if(is_home = 1, home_team, away_team) AS team, dense_rank() OVER (ORDER BY {MATCH_ORDER}) AS match_no,
           if(is_home = 1, fthg, ftag) AS gf, if(is_home = 1, ftag, fthg) AS ga,
           CASE ftr WHEN 'D' THEN 1 WHEN 'H' THEN 3 * is_home WHEN 'A' THEN 3 - 3 * is_home END AS points
    FROM (SELECT *, unnest([0, 1]) AS is_home FROM ({CHECKED_LINES}) WHERE fault IS NULL)),
seen AS (
    SELECT * FROM (SELECT DISTINCT unnest([home_team, away_team]) AS team, match_date AS day FROM f)
    JOIN lines USING (team) WHERE match_date < day AND epoch_us(loaded_at) < epoch_us(day::TIMESTAMP)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY team, day, match_no)),
known AS (SELECT team, day, {LAST_FIVE_SUMS} FROM seen GROUP BY team, day)
SELECT match_date, home_team, away_team, if(match_date < DATE '2023-08-01', 'train', 'test') AS split,
       (8 - len(list_filter([
           h.points_last_5 = home_points_last_5, h.gf_last_5 = home_goals_for_last_5,
           h.ga_last_5 = home_goals_against_last_5, h.home_venue_points = home_home_points_last_5,
           a.points_last_5 = away_points_last_5, a.gf_last_5 = away_goals_for_last_5,
           a.ga_last_5 = away_goals_against_last_5, a.away_venue_points = away_away_points_last_5
       ], lambda same: same)))::INT AS n_differing,
       h.points_last_5 AS known_home_points_last_5, h.gf_last_5 AS known_home_goals_for_last_5,
       h.ga_last_5 AS known_home_goals_against_last_5, h.home_venue_points AS known_home_home_points_last_5,
       a.points_last_5 AS known_away_points_last_5, a.gf_last_5 AS known_away_goals_for_last_5,
       a.ga_last_5 AS known_away_goals_against_last_5, a.away_venue_points AS known_away_away_points_last_5
FROM f LEFT JOIN known h ON h.team = home_team AND h.day = match_date
LEFT JOIN known a ON a.team = away_team AND a.day = match_date
WHERE n_differing > 0"""
