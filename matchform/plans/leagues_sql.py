"""DuckDB SQL equivalents of the league queries that have an exact result."""

from matchform.plans.matches_sql import CLEAN_MATCHES, TEAM_VIEWS

DIVISION_STANDINGS = f"""
SELECT division, season, team,
       (rank() OVER (PARTITION BY division, season
                     ORDER BY sum(v.points) DESC, sum(gf - ga) DESC, sum(gf) DESC))::INT AS place,
       count(*) AS played, count(*) FILTER (v.points = 3) AS won, count(*) FILTER (v.points = 1) AS drawn,
       count(*) FILTER (v.points = 0) AS lost, sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       sum(v.points)::BIGINT AS points
FROM ({TEAM_VIEWS}) v WHERE v.points IS NOT NULL AND division IS NOT NULL AND season IS NOT NULL
GROUP BY division, season, team"""

LEAGUE_SEASON_SUMMARY = f"""
SELECT CASE grouping(country, league, season)
            WHEN 0 THEN 'season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
       country, league, season, count(*) AS n_matches,
       avg((code = 'H')::INT) AS home_rate, avg((code = 'D')::INT) AS draw_rate,
       avg((code = 'A')::INT) AS away_rate, avg(fthg) AS avg_home_goals, avg(ftag) AS avg_away_goals,
       avg((fthg + ftag >= 3)::INT) AS over_rate, avg((least(fthg, ftag) > 0)::INT) AS btts_rate
FROM (SELECT *, if(ftr IN ('H', 'D', 'A'), ftr, NULL) AS code
      FROM ({CLEAN_MATCHES}) LEFT JOIN leagues USING (league))
GROUP BY ROLLUP (country, league, season) HAVING count(*) > 0"""

TEAM_POOLS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT team, opponent FROM ({TEAM_VIEWS})),
reach(origin, team) AS (
    (SELECT team, team FROM links GROUP BY team HAVING coalesce(min(opponent) > team, true))
    UNION
    SELECT origin, opponent FROM reach JOIN links USING (team) WHERE opponent > origin)
SELECT team, min(origin) AS pool, count(*) OVER (PARTITION BY min(origin)) AS pool_size FROM reach GROUP BY team"""
