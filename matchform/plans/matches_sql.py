"""DuckDB SQL equivalents of the cleaning and validation queries."""

MATCH_ORDER = "match_date, home_team NULLS LAST, away_team NULLS LAST"

# Parses the date_text column to a date, or null if it is invalid.
PARSED_DATE = r"""
CASE WHEN regexp_full_match(date_text, ' *\d{1,2}/\d{1,2}/\d\d *') THEN try_strptime(trim(date_text), '%d/%m/%y')
     WHEN regexp_full_match(date_text, ' *\d{1,2}/\d{1,2}/(19|20)\d\d *')
          THEN try_strptime(trim(date_text), '%d/%m/%Y')
     WHEN regexp_full_match(date_text, ' *(19|20)\d\d-\d\d-\d\d *') THEN try_strptime(trim(date_text), '%Y-%m-%d')
END::DATE"""

CHECKED_LINES = f"""
SELECT *, CASE WHEN fthg IS NULL OR ftag IS NULL OR ftr IS NULL THEN 'unplayed'
               WHEN match_date IS NULL THEN 'bad_date'
               WHEN least(fthg, ftag) < 0 OR greatest(fthg, ftag) > 99 THEN 'bad_goals'
               WHEN home_team IS NOT DISTINCT FROM away_team THEN 'bad_teams' END AS fault
FROM (SELECT *, {PARSED_DATE} AS match_date
      FROM (SELECT * RENAME (match_date AS date_text) FROM match_results))"""

CLEAN_MATCHES = f"""
SELECT row_id, league, division, season, match_date, home_team, away_team, fthg, ftag, ftr
FROM ({CHECKED_LINES}) WHERE fault IS NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY match_date, home_team, away_team)"""

TEAM_VIEWS = f"""
WITH m AS (SELECT *, row_number() OVER (ORDER BY {MATCH_ORDER}) AS match_no FROM ({CLEAN_MATCHES}))
SELECT *, 1 AS is_home, home_team AS team, away_team AS opponent, fthg AS gf, ftag AS ga,
       CASE ftr WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
FROM m WHERE home_team IS NOT NULL
UNION ALL
SELECT *, 0, away_team, home_team, ftag, fthg, CASE ftr WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
FROM m WHERE away_team IS NOT NULL"""

REJECTED_MATCH_ROWS = f"""
SELECT l.row_id,
       coalesce(l.fault, if((l.fthg, l.ftag, l.ftr) = (k.fthg, k.ftag, k.ftr), 'repeated', 'corrected')) AS reason,
       if(l.fault IS NULL, k.row_id, NULL) AS kept_row_id, l.date_text, l.home_team, l.away_team
FROM ({CHECKED_LINES}) l LEFT JOIN ({CLEAN_MATCHES}) k
  ON l.match_date = k.match_date AND l.home_team IS NOT DISTINCT FROM k.home_team
     AND l.away_team IS NOT DISTINCT FROM k.away_team
WHERE l.row_id IS DISTINCT FROM k.row_id"""

RESULT_CODE_CONFLICTS = f"""
SELECT row_id, match_date, home_team, away_team, fthg, ftag, ftr,
       CASE sign(fthg - ftag) WHEN 1 THEN 'H' WHEN -1 THEN 'A' ELSE 'D' END AS derived_result,
       if(ftr IN ('H', 'D', 'A'), 'contradicts_score', 'unknown_code') AS problem
FROM ({CLEAN_MATCHES}) WHERE ftr <> derived_result"""

SAME_DAY_CLASHES = f"""
SELECT team, match_date, count(*) AS n_matches, sum(is_home)::BIGINT AS n_home,
       arg_min(row_id, match_no) AS first_row_id, arg_max(row_id, match_no) AS last_row_id
FROM ({TEAM_VIEWS}) GROUP BY team, match_date HAVING count(*) > 1"""

TEAM_NAME_VARIANTS = rf"""
WITH spellings AS (
    SELECT team, count(*) AS n_matches, trim(regexp_replace(lower(team), '[ \t\xA0]+', ' ', 'g'), ' ') AS folded
    FROM ({TEAM_VIEWS}) GROUP BY team)
SELECT team, first(team) OVER (PARTITION BY folded ORDER BY n_matches DESC, team) AS usual_name, n_matches,
       count(*) OVER (PARTITION BY folded) AS n_spellings
FROM spellings QUALIFY n_spellings > 1"""

CHRONOLOGICAL_ORDER = f"""
SELECT row_id, league, match_date, home_team, away_team,
       row_number() OVER (ORDER BY {MATCH_ORDER}) AS match_no,
       row_number() OVER (PARTITION BY league ORDER BY {MATCH_ORDER}) AS league_match_no
FROM ({CLEAN_MATCHES})"""

DATASET_COUNTS = f"""
WITH ready_sides AS (
    SELECT row_id, match_date FROM ({TEAM_VIEWS})
    QUALIFY count(points) OVER (PARTITION BY team ORDER BY match_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
            + count(points) OVER (PARTITION BY team, is_home ORDER BY match_no
                                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 10),
featured AS (SELECT row_id, match_date FROM ready_sides GROUP BY ALL HAVING count(*) = 2)
SELECT r.league, count(*) AS n_raw, count(c.row_id) AS n_clean, count(f.row_id) AS n_features,
       count(*) FILTER (f.match_date < DATE '2023-08-01') AS n_train,
       count(*) FILTER (f.match_date >= DATE '2023-08-01') AS n_test
FROM match_results r
LEFT JOIN ({CLEAN_MATCHES}) c ON c.row_id = r.row_id
LEFT JOIN featured f ON f.row_id = r.row_id
GROUP BY r.league"""
