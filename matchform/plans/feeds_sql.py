"""DuckDB reference SQL for the final results of the merge and streaming queries."""

from matchform.plans.forecasts_sql import LATEST_PRE_MATCH_FORECASTS
from matchform.plans.form_sql import FORM_CTES, MATCH_FEATURES
from matchform.plans.matches_sql import CLEAN_MATCHES

CHECKED_UPDATES = """
SELECT DISTINCT *,
       (match_date IS NOT NULL AND home_team <> away_team
        AND (change_kind = 'void' OR change_kind = 'result' AND ftr IS NOT NULL
                                     AND fthg BETWEEN 0 AND 99 AND ftag BETWEEN 0 AND 99)) IS TRUE AS is_valid
FROM result_updates"""

MATCH_STATES = f"""
SELECT match_date, home_team, away_team, if(change_kind = 'void', 'void', 'played') AS status,
       if(change_kind = 'void', NULL, COLUMNS(['fthg', 'ftag', 'ftr'])), update_id,
       count(*) OVER same_match AS n_updates
FROM ({CHECKED_UPDATES}) WHERE is_valid
WINDOW same_match AS (PARTITION BY match_date, home_team, away_team)
QUALIFY row_number() OVER (same_match ORDER BY issued_at DESC, update_id DESC) = 1"""

MERGED_MATCHES = f"""
SELECT match_date, home_team, away_team,
       coalesce(u.fthg, m.fthg) AS fthg, coalesce(u.ftag, m.ftag) AS ftag, coalesce(u.ftr, m.ftr) AS ftr,
       CASE WHEN update_id IS NULL THEN 'stored' WHEN row_id IS NULL THEN 'inserted'
            WHEN (u.fthg, u.ftag, u.ftr) = (m.fthg, m.ftag, m.ftr) THEN 'confirmed' ELSE 'updated' END AS origin,
       update_id
FROM ({CLEAN_MATCHES}) m FULL JOIN ({MATCH_STATES}) u USING (match_date, home_team, away_team)
WHERE status IS DISTINCT FROM 'void'"""

CHANGED_FEATURES = f"""
WITH matches AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({MERGED_MATCHES})), {FORM_CTES},
fresh AS (SELECT * EXCLUDE (origin, update_id, row_id, status) FROM attached WHERE status = 'complete'),
stale AS (SELECT * EXCLUDE (league, division, season) FROM ({MATCH_FEATURES}))
SELECT 'added' AS change_type, * FROM fresh ANTI JOIN stale USING (match_date, home_team, away_team)
UNION ALL SELECT 'removed', * FROM stale ANTI JOIN fresh USING (match_date, home_team, away_team)
UNION ALL
SELECT 'changed', * FROM (FROM fresh EXCEPT FROM stale) SEMI JOIN stale USING (match_date, home_team, away_team)"""

FEED_SETTLEMENTS = f"""
SELECT forecaster, match_date, home_team, away_team, forecast_id, update_id, ftr,
       predicted_result = ftr AS result_hit, predicted_over = (fthg + ftag > 2.5) AS over_hit
FROM ({LATEST_PRE_MATCH_FORECASTS}) JOIN ({MATCH_STATES}) USING (match_date, home_team, away_team)
WHERE ftr IN ('H', 'D', 'A')"""

FEED_ACTIVITY = f"""
SELECT league, make_timestamp(epoch_us(issued_at))::DATE AS issue_date,
       count(*) FILTER (is_valid AND change_kind = 'result') AS n_results,
       count(*) FILTER (is_valid AND change_kind = 'void') AS n_voids, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (delay > 3600) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(issued_at)) / 1e6 AS delay FROM ({CHECKED_UPDATES}))
GROUP BY league, issue_date"""
