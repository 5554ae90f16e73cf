"""DuckDB SQL equivalents of the season file queries."""

from matchform.plans.form_sql import FORM_CTES
from matchform.plans.matches_sql import PARSED_DATE

_REQUIRED_HEADERS = "['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR']"

SPLIT_LINES = rf"""
WITH texts AS (
    SELECT file_name, regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM season_files WHERE file_name GLOB 'EPL_*.csv')
SELECT file_name, line_no, line,
       [if(regexp_full_match(cell, '(?s)".*"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts)"""

FILE_HEADERS = f"""
SELECT file_name, cells AS header, [name FOR name IN {_REQUIRED_HEADERS} IF NOT list_contains(cells, name)] AS lacking
FROM ({SPLIT_LINES}) WHERE line_no = 1"""

TYPED_LINES = rf"""
WITH picked AS (
    SELECT file_name, line_no, line,
           [if(list_contains(['', 'NA', 'N/A', 'NULL', 'NaN'], cell), NULL, cell)
            FOR cell IN [cells[list_position(header, name)] FOR name IN {_REQUIRED_HEADERS}]] AS v, v[1] AS date_text
    FROM ({SPLIT_LINES}) JOIN ({FILE_HEADERS}) USING (file_name)
    WHERE line_no > 1 AND line <> '' AND len(lacking) = 0)
SELECT file_name, line_no, line, {PARSED_DATE} AS match_date, v[2] AS home_team, v[3] AS away_team,
       try_cast(regexp_extract(v[4], '^(\d\d?)(\.0)?$', 1) AS INT) AS fthg,
       try_cast(regexp_extract(v[5], '^(\d\d?)(\.0)?$', 1) AS INT) AS ftag, v[6] AS ftr,
       CASE WHEN list_count(v[4:]) < 3 THEN 'unplayed'
            WHEN date_text IS NOT NULL AND match_date IS NULL THEN 'bad_date'
            WHEN fthg + ftag IS NULL THEN 'bad_goals' ELSE 'loaded' END AS verdict
FROM picked"""

LOAD_SEASON_FILES = f"SELECT * EXCLUDE (line_no, line, verdict) FROM ({TYPED_LINES}) WHERE verdict = 'loaded'"

REJECTED_SEASON_LINES = f"""
SELECT file_name, line_no::INT AS line_no, verdict AS reason, line AS detail
FROM ({TYPED_LINES}) WHERE verdict IN ('bad_date', 'bad_goals')
UNION ALL
SELECT file_name, 1, 'missing_columns', array_to_string(lacking, ',') FROM ({FILE_HEADERS}) WHERE len(lacking) > 0"""

NEWEST_DOWNLOADED_MATCHES = f"""
SELECT match_date, home_team, away_team, fthg, ftag, ftr, file_name
FROM ({LOAD_SEASON_FILES}) JOIN season_files USING (file_name)
WHERE match_date IS NOT NULL AND home_team IS DISTINCT FROM away_team
QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team
                           ORDER BY downloaded_at DESC, file_name DESC, fthg DESC, ftag DESC, ftr DESC) = 1"""

SEASON_FEATURE_TABLE = f"""
WITH matches AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({NEWEST_DOWNLOADED_MATCHES})),
{FORM_CTES}
SELECT * EXCLUDE (file_name, row_id, status) FROM attached WHERE status = 'complete'"""

DATASET_REGISTER = f"""
WITH tallies AS (
    SELECT file_name, count(verdict) AS n_lines, count(*) FILTER (verdict = 'unplayed') AS n_unplayed,
           count(*) FILTER (verdict IN ('bad_date', 'bad_goals')) AS n_rejected,
           count(*) FILTER (verdict = 'loaded') AS n_loaded,
           min(match_date) FILTER (verdict = 'loaded') AS first_date,
           max(match_date) FILTER (verdict = 'loaded') AS last_date
    FROM ({FILE_HEADERS}) LEFT JOIN ({TYPED_LINES}) USING (file_name) WHERE len(lacking) = 0 GROUP BY file_name)
SELECT file_name, source_site, league, division, season,
       make_timestamp(epoch_us(downloaded_at))::DATE AS download_date,
       CASE WHEN lacking IS NULL THEN 'ignored' WHEN len(lacking) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       nullif(array_to_string(lacking, ','), '') AS missing_columns, tallies.* EXCLUDE (file_name)
FROM season_files LEFT JOIN ({FILE_HEADERS}) USING (file_name) LEFT JOIN tallies USING (file_name)"""

SEASON_HEADER_DRIFT = f"""
WITH headers AS (
    SELECT file_name, season, header, count(*) OVER (PARTITION BY season) AS n_season
    FROM ({FILE_HEADERS}) JOIN season_files USING (file_name)),
places AS (
    SELECT file_name, season, n_season, column_name, min(place)::INT AS place
    FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headers)
    WHERE column_name <> '' GROUP BY ALL)
SELECT season, column_name, count(*) AS n_files, count(*) / n_season AS file_share, min(place) AS min_position,
       max(place) AS max_position, list_contains({_REQUIRED_HEADERS}, column_name) AS is_required
FROM places GROUP BY season, n_season, column_name"""

SEASON_DOWNLOAD_CHANGES = f"""
WITH loaded AS ({LOAD_SEASON_FILES}),
pairs AS (
    SELECT file_name,
           lag(file_name) OVER (PARTITION BY division, season ORDER BY downloaded_at, file_name) AS previous_file
    FROM season_files
    WHERE division IS NOT NULL AND season IS NOT NULL AND file_name IN (SELECT file_name FROM loaded)
    QUALIFY previous_file IS NOT NULL),
kept AS (
    SELECT * RENAME (file_name AS origin) FROM loaded
    WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, match_date, home_team, away_team
                               ORDER BY fthg DESC, ftag DESC, ftr DESC) = 1)
SELECT file_name, previous_file, match_date, home_team, away_team,
       CASE WHEN o.ftr IS NULL THEN 'added' WHEN n.ftr IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.fthg AS old_fthg, o.ftag AS old_ftag, o.ftr AS old_ftr,
       n.fthg AS new_fthg, n.ftag AS new_ftag, n.ftr AS new_ftr
FROM (FROM pairs JOIN kept ON origin = previous_file) o
FULL JOIN (FROM pairs JOIN kept ON origin = file_name) n
     USING (file_name, previous_file, match_date, home_team, away_team)
WHERE o.fthg IS DISTINCT FROM n.fthg OR o.ftag IS DISTINCT FROM n.ftag OR o.ftr IS DISTINCT FROM n.ftr"""
