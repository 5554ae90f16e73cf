"""DuckDB reference SQL for the external forecast queries."""

from matchform.plans.matches_sql import CLEAN_MATCHES

FORECASTS_WITH_PREDICTIONS = """
SELECT *, greatest(p_home, p_draw, p_away) AS top, exp_home + exp_away AS total,
       CASE top WHEN p_away THEN 'A' WHEN p_draw THEN 'D' ELSE 'H' END AS predicted_result,
       total > 2.5 AS predicted_over,
       CASE WHEN top >= 0.55::DOUBLE THEN 1 WHEN top >= 0.42::DOUBLE THEN 2 ELSE 3 END AS tier,
       ['HIGH CONFIDENCE', 'MODERATE CONFIDENCE', 'LOW CONFIDENCE / UNPREDICTABLE'][tier] AS confidence
FROM outside_forecasts
WHERE match_date IS NOT NULL AND home_team <> away_team
      AND p_home BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1
      AND exp_home BETWEEN 0 AND 20 AND exp_away BETWEEN 0 AND 20
      AND NOT isnan(p_home + p_draw + p_away + exp_home + exp_away)"""

FORECAST_RECOMMENDATIONS = f"""
SELECT forecast_id, predicted_result, predicted_over, confidence,
       ['green', 'yellow', 'red'][tier] AS confidence_marker,
       CASE predicted_result WHEN 'H' THEN home_team || ' Win' WHEN 'A' THEN away_team || ' Win'
            ELSE 'Draw / Double Chance' END AS primary_market,
       if(predicted_over AND predicted_result <> 'D', 'Over', 'Under') || ' 2.5 Goals' AS secondary_market,
       coalesce(CASE predicted_result WHEN 'H' THEN home_team || ' should win at home'
                     WHEN 'A' THEN away_team || ' should win on the road' END
                || if(predicted_over, ', with plenty of goals.', ', though goals look scarce.'),
                'Little separates the sides, so a draw is likeliest.') AS narrative
FROM ({FORECASTS_WITH_PREDICTIONS})"""

FORECAST_LABELS = f"""
SELECT forecast_id, match_date::VARCHAR AS date_text, printf('%s (%s)', predicted_result, confidence) AS verdict,
       printf('%.1f - %.1f', abs(exp_home), abs(exp_away)) AS scoreline, printf('%.2f', abs(total)) AS total_text,
       if(predicted_over, 'OVER 2.5', 'UNDER 2.5') AS goals_call, printf('%.1f%%', abs(p_home) * 100) AS home_pct,
       printf('%.1f%%', abs(p_draw) * 100) AS draw_pct, printf('%.1f%%', abs(p_away) * 100) AS away_pct
FROM ({FORECASTS_WITH_PREDICTIONS})"""

GOAL_MARKET_PROBABILITIES = f"""
SELECT forecast_id, 1 - exp(-total) * (1 + total) AS p_over_1_5,
       1 - exp(-total) * (1 + total + total ^ 2 / 2) AS p_over_2_5,
       1 - exp(-total) * (1 + total + total ^ 2 / 2 + total ^ 3 / 6) AS p_over_3_5,
       (1 - exp(-exp_home)) * (1 - exp(-exp_away)) AS p_btts,
       len([k FOR k IN range(1, 21) IF k < exp_home])::INT AS likely_home,
       len([k FOR k IN range(1, 21) IF k < exp_away])::INT AS likely_away,
       exp(-total) * exp_home ^ likely_home / gamma(likely_home + 1)
           * exp_away ^ likely_away / gamma(likely_away + 1) AS p_likely_score,
       predicted_over <> (p_over_2_5 > 0.5) AS calls_differ
FROM ({FORECASTS_WITH_PREDICTIONS})"""

LATEST_PRE_MATCH_FORECASTS = f"""
FROM ({FORECASTS_WITH_PREDICTIONS}) WHERE epoch_us(issued_at) < epoch_us(match_date::TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY forecaster, match_date, home_team, away_team
                           ORDER BY issued_at DESC, forecast_id DESC) = 1"""

FORECAST_OUTCOMES = f"""
SELECT f.*, league, ftr, fthg + ftag AS total_goals, predicted_result = ftr AS result_hit,
       predicted_over = (total_goals > 2.5) AS over_hit, abs(total_goals - total) AS goals_error
FROM ({LATEST_PRE_MATCH_FORECASTS}) f
LEFT JOIN (FROM ({CLEAN_MATCHES}) WHERE ftr IN ('H', 'D', 'A')) USING (match_date, home_team, away_team)"""

SETTLED_FORECASTS = f"FROM ({FORECAST_OUTCOMES}) WHERE ftr IS NOT NULL"

SETTLE_FORECASTS = f"""
SELECT forecast_id, forecaster, if(ftr IS NULL, 'open', 'settled') AS status, league, ftr, total_goals,
       result_hit, over_hit, goals_error
FROM ({FORECAST_OUTCOMES})"""

OUTCOME_PROBABILITIES = f"""
SELECT *, unnest(['H', 'D', 'A']) AS outcome, unnest([p_home, p_draw, p_away]) AS p FROM ({SETTLED_FORECASTS})"""

FORECASTER_SCORECARD = f"""
WITH claims AS ({OUTCOME_PROBABILITIES}),
classes AS (
    SELECT forecaster, 2 * sum(result_hit::INT) / (count(*) + sum(result_hit::INT)) AS f1
    FROM claims WHERE outcome IN (ftr, predicted_result) GROUP BY forecaster, outcome)
SELECT forecaster, count(*) // 3 AS n, avg(result_hit::INT) AS accuracy, any_value(f1) AS macro_f1,
       avg(-ln(greatest(p, 1e-15))) FILTER (outcome = ftr) AS log_loss,
       3 * avg((p - (outcome = ftr)::INT) ^ 2) AS brier, avg(goals_error) AS mae,
       avg(over_hit::INT) AS over_accuracy
FROM claims JOIN (SELECT forecaster, avg(f1) AS f1 FROM classes GROUP BY forecaster) USING (forecaster)
GROUP BY forecaster"""

FORECAST_CALIBRATION = f"""
SELECT forecaster, outcome, least(floor(p * 10), 9)::INT AS bin_no, count(*) AS n,
       count(*) FILTER (ftr = outcome) AS n_true, avg(p) AS mean_probability, n_true / n AS observed_rate
FROM ({OUTCOME_PROBABILITIES}) GROUP BY forecaster, outcome, bin_no"""

CONFIDENCE_THRESHOLD_SWEEP = f"""
SELECT forecaster, threshold_pct, count(*) FILTER (top >= threshold_pct / 100) AS n_picked,
       count(*) FILTER (top >= threshold_pct / 100 AND result_hit) AS n_hit,
       n_picked / count(*) AS coverage, n_hit / nullif(n_picked, 0) AS accuracy
FROM (SELECT *, unnest(range(33, 101))::INT AS threshold_pct FROM ({SETTLED_FORECASTS}))
GROUP BY forecaster, threshold_pct"""
