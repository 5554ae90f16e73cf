"""DuckDB reference SQL for the feature table queries."""

from itertools import combinations

from matchform.plans.form_sql import MATCH_FEATURES
from matchform.schema import FEATURES

SPLIT_FEATURES = f"SELECT *, if(match_date < DATE '2023-08-01', 'train', 'test') AS split FROM ({MATCH_FEATURES})"

GOAL_TARGETS = f"""
SELECT match_date, home_team, away_team, split, fthg + ftag AS total_goals,
       (fthg + ftag >= 3)::INT AS over_2_5, (least(fthg, ftag) > 0)::INT AS btts
FROM ({SPLIT_FEATURES})"""

_STANDARD_SCORES = ", ".join(
    f"""({name} - (SELECT sum({name}) / count(*) FROM train))
        / (SELECT if(stddev_pop({name}) = 0, 1, stddev_pop({name})) FROM train) AS z_{name}"""
    for name in FEATURES
)
STANDARDIZED_FEATURES = f"""
WITH f AS ({SPLIT_FEATURES}), train AS (FROM f WHERE split = 'train')
SELECT match_date, home_team, away_team, split, ftr, {_STANDARD_SCORES} FROM f"""

LEAGUE_BASELINES = f"""
WITH f AS ({SPLIT_FEATURES}),
labels AS (
    SELECT league, split, 'result' AS target, ftr AS actual FROM f WHERE ftr IN ('H', 'D', 'A')
    UNION ALL SELECT league, split, 'over_2_5', if(fthg + ftag >= 3, '1', '0') FROM f),
majorities AS (
    SELECT league, target, actual AS majority, (sum(count(*)) OVER (PARTITION BY league, target))::BIGINT AS n_train
    FROM labels WHERE split = 'train' GROUP BY league, target, actual
    QUALIFY row_number() OVER (PARTITION BY league, target ORDER BY count(*) DESC, actual) = 1),
tested AS (
    SELECT m.*, count(actual) AS n_test, count(*) FILTER (actual = majority) AS n_right,
           1 + count(DISTINCT nullif(actual, majority)) AS n_labels
    FROM majorities m LEFT JOIN (FROM labels WHERE split = 'test') t
      ON t.league IS NOT DISTINCT FROM m.league AND t.target = m.target
    GROUP BY ALL)
SELECT league, target, n_train, n_test, majority, n_right / nullif(n_test, 0) AS accuracy,
       2 * n_right / nullif(n_test + n_right, 0) / n_labels AS macro_f1
FROM tested"""

FEATURE_DRIFT = f"""
WITH stacked AS (
    UNPIVOT (SELECT league, split, {", ".join(FEATURES)} FROM ({SPLIT_FEATURES}))
    ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
gaps AS (
    SELECT *, abs(sum((split = 'train')::INT) OVER below / sum((split = 'train')::INT) OVER whole
                  - sum((split = 'test')::INT) OVER below / sum((split = 'test')::INT) OVER whole) AS gap
    FROM stacked WINDOW whole AS (PARTITION BY league, feature), below AS (whole ORDER BY x))
SELECT league, feature, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       avg(x) FILTER (split = 'train') AS train_mean, avg(x) FILTER (split = 'test') AS test_mean,
       stddev_pop(x) FILTER (split = 'train') AS train_std, stddev_pop(x) FILTER (split = 'test') AS test_std,
       max(gap) AS max_cdf_gap
FROM gaps GROUP BY league, feature HAVING n_train > 0 AND n_test > 0"""

_PAIR_ROWS = " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM train"""
    for a, b in combinations(sorted((*FEATURES, "fthg", "ftag")), 2)
)
FEATURE_CORRELATIONS = f"WITH train AS MATERIALIZED (FROM ({SPLIT_FEATURES}) WHERE split = 'train') {_PAIR_ROWS}"
