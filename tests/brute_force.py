"""Brute-force reference implementations of queries that SQL can't express, sharing no code with the models.

Each public method of `BruteForceReference` returns the expected rows for the corresponding query. Models are
fitted by gradient descent, which neither MLlib nor the library uses.
"""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import date
from functools import cached_property
from itertools import permutations, product
from statistics import fmean

import numpy as np

from matchform.plans import (
    feeds_sql,
    fixtures_sql,
    form_sql,
    leagues_sql,
    matches_sql,
    seasons_sql,
)
from matchform.schema import AWAY_FEATURES, FEATURES, HOME_FEATURES

SPLIT = date(2023, 8, 1)
VALIDATION = date(2022, 8, 1)


def gradient_descent(gradient_fn, initial_weights, learning_rate):
    """Run gradient descent with Nesterov momentum, resetting the momentum whenever it points uphill."""
    weights = initial_weights
    velocity = 0 * initial_weights
    for _ in range(500_000):
        gradient = gradient_fn(weights + velocity)
        if np.abs(gradient).max() < 1e-11:
            return weights + velocity
        velocity = (
            velocity if np.vdot(gradient, velocity) <= 0 else 0
        ) - learning_rate * gradient
        weights = weights + velocity
    raise AssertionError("no convergence")


class StandardizedModel:
    def __init__(self, rows, features):
        self.features = features
        values = np.array([[getattr(row, name) for name in features] for row in rows])
        self.means = values.mean(0)
        self.deviations = np.where(values.std(0) > 0, values.std(0), 1)

    def inputs(self, row):
        return np.append(
            ([getattr(row, name) for name in self.features] - self.means)
            / self.deviations,
            1,
        )

    def solve(self, rows, targets, inverse_link, l2_penalty, learning_rate):
        design, targets = np.array([self.inputs(row) for row in rows]), np.array(
            targets, float
        )
        penalty_mask = np.append(np.ones(len(self.features)), 0)[:, None]
        self.weights = gradient_descent(
            lambda w: design.T @ (inverse_link(design @ w) - targets) / len(design)
            + l2_penalty * penalty_mask * w,
            np.zeros((design.shape[1], targets.shape[1])),
            learning_rate / (1 + l2_penalty),
        )


class WinnerModel(StandardizedModel):
    def __init__(self, rows, features=FEATURES, c=1.0):
        super().__init__(rows, features)
        rows = filter_labelled(rows)
        self.classes = sorted({row.ftr for row in rows})
        targets = [[row.ftr == label for label in self.classes] for row in rows]
        self.solve(
            rows,
            targets,
            lambda m: np.exp(m) / np.exp(m).sum(1, keepdims=True),
            1 / (c * len(rows)),
            0.2,
        )

    def chances(self, row):
        exp_logits = np.exp(self.inputs(row) @ self.weights)
        return dict.fromkeys("HDA", 0.0) | dict(
            zip(self.classes, (exp_logits / exp_logits.sum()).tolist())
        )

    def predict(self, row):
        return max("ADH", key=self.chances(row).get)

    def log_loss(self, rows):
        return fmean(
            -math.log(max(self.chances(row)[row.ftr], 1e-15))
            for row in filter_labelled(rows)
        )


class Goals(StandardizedModel):
    def __init__(self, rows, alpha=1.0):
        super().__init__(rows, FEATURES)
        self.solve(rows, [[row.fthg, row.ftag] for row in rows], np.exp, alpha, 0.02)

    def means_of(self, row):
        return np.exp(self.inputs(row) @ self.weights).tolist()

    def mae(self, rows):
        return fmean(abs(sum(self.means_of(row)) - row.fthg - row.ftag) for row in rows)

    def over_accuracy(self, rows):
        return fmean((sum(self.means_of(row)) > 2.5) == is_over(row) for row in rows)


class BinaryEventModel(StandardizedModel):
    def __init__(self, rows, happened):
        super().__init__(rows, FEATURES)
        self.solve(
            rows,
            [[happened(row)] for row in rows],
            lambda m: 1 / (1 + np.exp(-m)),
            1 / len(rows),
            0.4,
        )

    def chance(self, row):
        return 1 / (1 + math.exp(-(self.inputs(row) @ self.weights)[0]))


def filter_labelled(rows):
    return [row for row in rows if row.ftr in ("H", "D", "A")]


def between(rows, start=date.min, end=date.max):
    return [row for row in rows if start <= row.match_date < end]


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return {key: group for key, group in groups.items() if None not in key}


def is_over(row):
    return row.fthg + row.ftag > 2.5


def key(row):
    return row.match_date, row.home_team, row.away_team


def majority_class(rows):
    return max("ADH", key=Counter(row.ftr for row in rows).__getitem__)


def accuracy_and_f1(rows, predict):
    pairs = [(row.ftr, predict(row)) for row in filter_labelled(rows)]
    labels = [label for pair in pairs for label in pair]
    f1_scores = (
        2 * pairs.count((label, label)) / labels.count(label) for label in set(labels)
    )
    return fmean(a == b for a, b in pairs), fmean(f1_scores)


def answer(row, winner_model, goals_model):
    """Return a fixture's predictions and recommendations, excluding the free-text narrative."""
    probs = winner_model.chances(row)
    means = goals_model.means_of(row)
    result = winner_model.predict(row)
    over = sum(means) > 2.5
    max_prob = max(probs.values())
    tiers = [
        ("LOW CONFIDENCE / UNPREDICTABLE", "red"),
        ("MODERATE CONFIDENCE", "yellow"),
        ("HIGH CONFIDENCE", "green"),
    ]
    primary = {
        "H": f"{row.home_team} Win",
        "A": f"{row.away_team} Win",
        "D": "Draw / Double Chance",
    }[result]
    secondary = "Over 2.5 Goals" if over and result != "D" else "Under 2.5 Goals"
    tier = tiers[(max_prob >= 0.42) + (max_prob >= 0.55)]
    return (
        *probs.values(),
        *means,
        sum(means),
        result,
        over,
        *tier,
        primary,
        secondary,
    )


class FixturePredictor:
    """Scores home/away team pairs using a feature table and the models fitted on it."""

    Fixture = namedtuple(
        "Fixture", ("home_team", "away_team", *HOME_FEATURES, *AWAY_FEATURES)
    )

    def __init__(self, features, models=None):
        self.hosts = {row.home_team: row for row in sorted(features, key=key)}
        self.visitors = {row.away_team: row for row in sorted(features, key=key)}
        self.models = models or (
            WinnerModel(between(features, end=SPLIT)),
            Goals(between(features, end=SPLIT)),
        )

    def answer(self, home, away):
        for status, applies in (
            ("invalid", None in (home, away) or home == away),
            ("no_home_form", home not in self.hosts),
            ("no_away_form", away not in self.visitors),
        ):
            if applies:
                return home, away, status, *[None] * 12
        feature_values = [getattr(self.hosts[home], name) for name in HOME_FEATURES]
        feature_values += [getattr(self.visitors[away], name) for name in AWAY_FEATURES]
        return (
            home,
            away,
            "ok",
            *answer(self.Fixture(home, away, *feature_values), *self.models),
        )


def compute_elo_ratings(matches):
    ratings = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    for row in sorted(
        (row for row in filter_labelled(matches) if None not in key(row)), key=key
    ):
        expected = 1 / (
            1 + 10 ** ((ratings[row.away_team] - ratings[row.home_team]) / 400)
        )
        for team, sign in ((row.home_team, 1), (row.away_team, -1)):
            ratings[team] += sign * 20 * ("ADH".index(row.ftr) / 2 - expected)
            history[team].append(ratings[team])
    return [
        (team, len(values), values[-1], max(values)) for team, values in history.items()
    ]


def compute_strengths(matches):
    groups = group_rows(
        [row for row in matches if None not in key(row)], "division", "season"
    )
    return [
        (*group_key, *row)
        for group_key, group in groups.items()
        for row in _fit_table_strengths(group)
    ]


def _fit_table_strengths(matches):
    sides = [(row.home_team, row.away_team, 1, row.fthg) for row in matches]
    sides += [(row.away_team, row.home_team, 0, row.ftag) for row in matches]
    match_counts = Counter(team for team, *_ in sides)
    team_index = {team: i for i, team in enumerate(match_counts)}
    n_teams = len(match_counts)
    design = np.zeros((len(sides), 2 * n_teams + 2))
    goals = np.array([scored for *_, scored in sides])
    for design_row, (team, opponent, is_home, _) in zip(design, sides):
        design_row[[team_index[team], n_teams + team_index[opponent], -2, -1]] = (
            1,
            -1,
            1,
            is_home,
        )
    step = 1 / (3 * (goals + 1).sum())
    weights = gradient_descent(
        lambda w: design.T @ (np.exp(design @ w) - goals) + w,
        np.zeros(2 * n_teams + 2),
        step,
    )
    factors = np.exp(weights).tolist()
    return [
        (team, match_counts[team], factors[i], factors[n_teams + i], *factors[-2:])
        for team, i in team_index.items()
    ]


def weight_rows(model, outputs):
    terms = product(enumerate(outputs), enumerate((*FEATURES, "intercept")))
    return [
        (output, term, model.weights[j, k], math.exp(model.weights[j, k]))
        for (k, output), (j, term) in terms
    ]


class BruteForceReference:
    def __init__(self, connection, features_sql=form_sql.MATCH_FEATURES):
        self.connection = connection
        self.features = self.rows(features_sql)
        self.train, self.test = between(self.features, end=SPLIT), between(
            self.features, SPLIT
        )

    def rows(self, sql):
        result = self.connection.sql(sql)
        return list(map(namedtuple("Row", result.columns)._make, result.fetchall()))

    @cached_property
    def desk(self):
        return FixturePredictor(self.features)

    @property
    def winner(self):
        return self.desk.models[0]

    @property
    def goals(self):
        return self.desk.models[1]

    def train_winner_model(self):
        sizes = (len(filter_labelled(self.train)), len(filter_labelled(self.test)))
        majority = majority_class(self.train)
        return [
            ("winner", *sizes, *accuracy_and_f1(self.test, self.winner.predict)),
            ("baseline", *sizes, *accuracy_and_f1(self.test, lambda row: majority)),
        ]

    def train_goals_model(self):
        baseline = int(fmean(map(is_over, self.train)) > 0.5)
        metrics = self.goals.mae(self.test), self.goals.over_accuracy(self.test)
        baseline_accuracy = fmean(is_over(row) == baseline for row in self.test)
        return [
            (len(self.train), len(self.test), *metrics, baseline, baseline_accuracy)
        ]

    def winner_model_weights(self):
        return weight_rows(self.winner, self.winner.classes)

    def goals_model_weights(self):
        return weight_rows(self.goals, ("home", "away"))

    def winner_predictions(self):
        return [
            (
                *key(row),
                row.ftr,
                *self.winner.chances(row).values(),
                self.winner.predict(row),
            )
            for row in self.test
        ]

    def goal_predictions(self):
        scored = ((row, self.goals.means_of(row)) for row in self.test)
        return [
            (*key(row), row.fthg + row.ftag, *means, sum(means), sum(means) > 2.5)
            for row, means in scored
        ]

    def winner_confusion_matrix(self):
        counts = Counter((row.ftr, self.winner.predict(row)) for row in self.test)
        return [
            (a, *(counts[a, b] for b in "ADH"), sum(counts[a, b] for b in "ADH"))
            for a in "ADH"
        ]

    def winner_classification_report(self):
        pairs = [
            (row.ftr, self.winner.predict(row)) for row in filter_labelled(self.test)
        ]
        rows = []
        for label, name in zip("ADH", ("Away (A)", "Draw (D)", "Home (H)")):
            n_correct, n_actual, n_predicted = pairs.count((label, label)), *(
                labels.count(label) for labels in zip(*pairs)
            )
            f1 = 2 * n_correct / (n_actual + n_predicted or 1)
            rows.append(
                (
                    name,
                    n_correct / (n_predicted or 1),
                    n_correct / (n_actual or 1),
                    f1,
                    n_actual,
                )
            )
        _, *scores, support = zip(*rows)
        return rows + [
            ("accuracy", None, None, fmean(a == b for a, b in pairs), len(pairs)),
            ("macro avg", *map(fmean, scores), len(pairs)),
            ("weighted avg", *(fmean(score, support) for score in scores), len(pairs)),
        ]

    def sample_match_prediction(self):
        row = min(self.test, key=key)
        means = self.goals.means_of(row)
        outcome = (row.fthg, row.ftag, row.ftr, row.fthg + row.ftag)
        over_labels = (
            "Yes" if over else "No" for over in (sum(means) > 2.5, is_over(row))
        )
        prediction = (*self.winner.chances(row).values(), self.winner.predict(row))
        return [(*key(row), *outcome, *prediction, *means, sum(means), *over_labels)]

    def _market(self, happened, implied_prob):
        model = BinaryEventModel(self.train, happened)
        return [
            (
                *key(row),
                int(happened(row)),
                model.chance(row),
                implied_prob(*self.goals.means_of(row)),
            )
            for row in self.test
        ]

    def train_btts_model(self):
        return self._market(
            lambda row: row.fthg * row.ftag > 0,
            lambda h, a: (1 - math.exp(-h)) * (1 - math.exp(-a)),
        )

    def train_over_under_model(self):
        return self._market(
            is_over, lambda h, a: 1 - math.exp(-h - a) * (1 + h + a + (h + a) ** 2 / 2)
        )

    def recommendation_backtest(self):
        tiers = defaultdict(list)
        rows = filter_labelled(self.test)
        for row in rows:
            *_, result, _, tier, _, _, secondary = answer(row, self.winner, self.goals)
            hits = result == row.ftr, secondary.startswith("Over") == is_over(row)
            tiers[tier].append((*hits, all(hits)))
        return [
            (tier, len(hits), len(hits) / len(rows), *map(fmean, zip(*hits)))
            for tier, hits in tiers.items()
        ]

    def served_form_backtest(self):
        latest_home = {}
        latest_away = {}
        rows = defaultdict(list)
        for row in sorted(self.features, key=key):
            home_row, away_row = latest_home.get(row.home_team), latest_away.get(
                row.away_team
            )
            if (
                home_row
                and away_row
                and row.match_date >= SPLIT
                and filter_labelled([row])
            ):
                served = {
                    name: getattr(home_row if name in HOME_FEATURES else away_row, name)
                    for name in FEATURES
                }
                rows["true"].append(row)
                rows["served"].append(row._replace(**served))
            latest_home[row.home_team] = latest_away[row.away_team] = row
        return [
            (
                form,
                len(test),
                accuracy_and_f1(test, self.winner.predict)[0],
                self.winner.log_loss(test),
                self.goals.mae(test),
            )
            for form, test in rows.items()
        ]

    def winner_models_by_league(self):
        rows = []
        for (league,), group in group_rows(self.features, "league").items():
            train, test = between(group, end=SPLIT), filter_labelled(
                between(group, SPLIT)
            )
            if test and {row.ftr for row in train} >= set("HDA"):
                losses = WinnerModel(train).log_loss(test), self.winner.log_loss(test)
                rows.append((league, len(filter_labelled(train)), len(test), *losses))
        return rows

    def goals_models_by_division(self):
        rows = []
        for (division,), group in group_rows(self.features, "division").items():
            train, test = between(group, end=SPLIT), between(group, SPLIT)
            if (
                test
                and any(row.fthg for row in train)
                and any(row.ftag for row in train)
            ):
                model = Goals(train)
                means = map(fmean, zip(*map(model.means_of, test)))
                rows.append((division, len(train), len(test), *means, model.mae(test)))
        return rows

    def walk_forward_backtest(self):
        rows = []
        for year in {
            row.match_date.year - offset for row in self.features for offset in (0, 1)
        }:
            cutoff = date(year, 8, 1)
            train, test = between(self.features, end=cutoff), between(
                self.features, cutoff, date(year + 1, 8, 1)
            )
            if filter_labelled(test) and {row.ftr for row in train} >= set("HDA"):
                goals_model, majority = Goals(train), majority_class(train)
                sizes = len(filter_labelled(train)), len(filter_labelled(test))
                baseline = fmean(row.ftr == majority for row in filter_labelled(test))
                metrics = (*accuracy_and_f1(test, WinnerModel(train).predict), baseline)
                rows.append(
                    (
                        cutoff,
                        *sizes,
                        *metrics,
                        goals_model.mae(test),
                        goals_model.over_accuracy(test),
                    )
                )
        return rows

    def tune_winner_model(self):
        def build_features(window):
            sql = form_sql.MATCH_FEATURES
            for fragment in ("= 5,", "< 5 ", "5 PRECEDING"):
                sql = sql.replace(fragment, fragment.replace("5", str(window)))
            return filter_labelled(self.rows(sql))

        eligible_keys, rows = set(map(key, build_features(8))), []
        for window in (3, 5, 8):
            features = [
                row for row in build_features(window) if key(row) in eligible_keys
            ]
            train, valid = between(features, end=VALIDATION), between(
                features, VALIDATION, SPLIT
            )
            rows += [
                (
                    window,
                    c,
                    len(train),
                    len(valid),
                    WinnerModel(train, c=c).log_loss(valid),
                )
                for c in (0.0001, 0.01, 1.0)
            ]
        return [(*row, row is min(rows, key=lambda row: row[-1])) for row in rows]

    def tune_goals_model(self):
        train = between(self.features, end=VALIDATION)
        valid = between(self.features, VALIDATION, SPLIT)
        deviances = defaultdict(dict)
        for alpha in (10.0, 1.0, 0.1, 0.01):
            model = Goals(train, alpha)
            for i, side in enumerate(("home", "away")):
                pairs = (
                    ((row.fthg, row.ftag)[i], model.means_of(row)[i]) for row in valid
                )
                deviances[side][alpha] = fmean(
                    2 * ((y and y * math.log(y / m)) - y + m) for y, m in pairs
                )
        return [
            (
                side,
                alpha,
                len(train),
                len(valid),
                deviance,
                alpha == min(by_alpha, key=by_alpha.get),
            )
            for side, by_alpha in deviances.items()
            for alpha, deviance in by_alpha.items()
        ]

    def winner_feature_ablation(self):
        dropped = {
            "none": (),
            "points": FEATURES[:2],
            "goals_for": FEATURES[2:4],
            "goals_against": FEATURES[4:6],
            "venue_points": FEATURES[6:],
            "home_side": FEATURES[::2],
            "away_side": FEATURES[1::2],
        }
        subsets = {
            name: [feature for feature in FEATURES if feature not in group]
            for name, group in dropped.items()
        }
        n_test = len(filter_labelled(self.test))
        return [
            (
                name,
                len(subset),
                n_test,
                WinnerModel(self.train, subset).log_loss(self.test),
            )
            for name, subset in subsets.items()
        ]

    def fixture_analysis(self):
        requests = self.rows(
            "SELECT DISTINCT request_id, home_team, away_team FROM fixture_requests"
        )
        return [
            (request_id, *self.desk.answer(home, away))
            for request_id, home, away in requests
        ]

    stream_fixture_analysis = fixture_analysis

    def fixture_reports(self):
        def format_report(
            p_home,
            p_draw,
            p_away,
            home,
            away,
            total,
            result,
            over,
            tier,
            *recommendation,
        ):
            goals = (
                f"{home:.1f} - {away:.1f}",
                f"{home:.2f}",
                f"{away:.2f}",
                f"{total:.2f}",
            )
            percentages = (f"{prob:.1%}" for prob in (p_home, p_draw, p_away))
            return (
                f"{result} ({tier})",
                *goals,
                "OVER 2.5" if over else "UNDER 2.5",
                *percentages,
                *recommendation,
            )

        return [
            (*row[:4], *(format_report(*row[4:]) if row[3] == "ok" else [None] * 12))
            for row in self.fixture_analysis()
        ]

    def serve_all_models(self):
        models = BinaryEventModel(
            self.train, lambda row: row.fthg * row.ftag > 0
        ), BinaryEventModel(self.train, is_over)
        rows = []
        for row in self.rows(fixtures_sql.FIXTURE_FEATURES):
            scores = [None] * 17
            if row.status == "ok":
                prediction, (btts, over) = answer(row, self.winner, self.goals), (
                    model.chance(row) for model in models
                )
                scores = (
                    *prediction[:6],
                    btts,
                    over,
                    *prediction[6:],
                    btts > 0.5,
                    over > 0.5,
                    (over > 0.5) == prediction[7],
                )
            rows.append(
                (
                    *row[:4],
                    *(getattr(row, name) for name in HOME_FEATURES + AWAY_FEATURES),
                    *scores,
                )
            )
        return rows

    def _upcoming(self, matches_query):
        sorted_matches = self.rows(f"FROM ({matches_query}) ORDER BY match_date")
        last_played = {
            team: row.match_date for row in sorted_matches for team in key(row)[1:]
        }
        unplayed = self.rows(
            f"""SELECT division, season, match_date, home_team, away_team FROM ({matches_sql.CHECKED_LINES})
                WHERE coalesce(fthg, ftag) IS NULL AND ftr IS NULL
                      AND match_date IS NOT NULL AND home_team <> away_team"""
        )
        return [
            row
            for row in unplayed
            if all(
                last_played.get(team, date.min) < row.match_date
                for team in key(row)[1:]
            )
        ]

    def score_unplayed_matches(self):
        upcoming = set(map(key, self._upcoming(matches_sql.CLEAN_MATCHES)))
        return [(day, *self.desk.answer(*teams)) for day, *teams in upcoming]

    def stream_live_predictions(self):
        row_id_select = f"SELECT row_number() OVER (ORDER BY {matches_sql.MATCH_ORDER}) AS row_id, *"
        features = self.rows(
            f"""WITH matches AS ({row_id_select} FROM ({feeds_sql.MERGED_MATCHES})), {form_sql.FORM_CTES}
                FROM attached WHERE status = 'complete'"""
        )
        predictor = FixturePredictor(features, self.desk.models)
        return [
            (day, *predictor.answer(*teams))
            for day, *teams in set(map(key, self._upcoming(feeds_sql.MERGED_MATCHES)))
        ]

    def running_seasons(self):
        """Yield the (division, season) key, team records and remaining fixtures of each season in progress.

        Each team record is (played, points, goals for, goals against).
        """
        priors = [
            fmean(row.ftr == label for row in filter_labelled(self.train))
            for label in "HDA"
        ]
        standings = group_rows(
            self.rows(leagues_sql.DIVISION_STANDINGS), "division", "season"
        )
        for group_key, upcoming in group_rows(
            self._upcoming(matches_sql.CLEAN_MATCHES), "division", "season"
        ).items():
            predictions = {
                self.desk.answer(row.home_team, row.away_team)[:6] for row in upcoming
            }
            fixtures = [
                (*row[:3], *(row[3:] if row[2] == "ok" else priors))
                for row in predictions
            ]
            records = {
                team: (0, 0, 0, 0) for fixture in fixtures for team in fixture[:2]
            }
            records |= {
                r.team: (r.played, r.points, r.goals_for, r.goals_against)
                for r in standings.get(group_key, ())
            }
            yield group_key, records, fixtures

    def projected_standings(self):
        rows = []
        for group_key, records, fixtures in self.running_seasons():
            projections, sort_keys = {}, {}
            for team, (_, points, scored, conceded) in records.items():
                remaining = [
                    (status, 3 * win + draw)
                    for home, _, status, win, draw, _ in fixtures
                    if home == team
                ]
                remaining += [
                    (status, 3 * win + draw)
                    for _, away, status, _, draw, win in fixtures
                    if away == team
                ]
                expected = math.fsum(match_points for _, match_points in remaining)
                projections[team] = (
                    len(remaining),
                    sum(status != "ok" for status, _ in remaining),
                    expected,
                    points + expected,
                )
                sort_keys[team] = points + expected, scored - conceded, scored
            ranks = {
                team: 1 + sum(other > sort_keys[team] for other in sort_keys.values())
                for team in records
            }
            rows += [
                (*group_key, team, *records[team], *projections[team], ranks[team])
                for team in records
            ]
        return rows

    def finishing_place_chances(self):
        rows = []
        for group_key, records, fixtures in self.running_seasons():
            rank_probs = dict.fromkeys(
                product(records, range(1, len(records) + 1)), 0.0
            )
            for results in product(range(3), repeat=len(fixtures)):
                sort_keys = {
                    team: [points, gf - ga, gf]
                    for team, (_, points, gf, ga) in records.items()
                }
                for (home, away, *_), result in zip(fixtures, results):
                    sort_keys[home][0] += (3, 1, 0)[result]
                    sort_keys[away][0] += (0, 1, 3)[result]
                prob = math.prod(
                    fixture[3 + result] for fixture, result in zip(fixtures, results)
                )
                for team in records:
                    rank_probs[
                        team,
                        1
                        + sum(other > sort_keys[team] for other in sort_keys.values()),
                    ] += prob
            rows += [
                (*group_key, *team_rank, prob) for team_rank, prob in rank_probs.items()
            ]
        return rows

    def season_files_training_report(self):
        reference = BruteForceReference(
            self.connection, seasons_sql.SEASON_FEATURE_TABLE
        )
        sample_measures = """match_date home_team away_team fthg ftag ftr total_goals p_home p_draw p_away predicted_result
                    exp_home exp_away exp_total called_over actual_over"""
        goals_measures = (
            "n_train n_test mae over_accuracy baseline_over baseline_accuracy"
        )
        sections = (
            (
                "winner",
                "n_train n_test accuracy macro_f1",
                reference.train_winner_model(),
            ),
            (
                "winner",
                "predicted_result",
                [("baseline", majority_class(reference.train))],
            ),
            ("goals", goals_measures, [("all", *reference.train_goals_model()[0])]),
            (
                "report",
                "precision recall f1 support",
                reference.winner_classification_report(),
            ),
            (
                "confusion",
                "pred_a pred_d pred_h support",
                reference.winner_confusion_matrix(),
            ),
            (
                "sample",
                sample_measures,
                [("first", *reference.sample_match_prediction()[0])],
            ),
        )

        def format_measure(measure, value):
            if isinstance(value, (str, date)):
                return measure, None, str(value)
            template = {"p": "{:.2%}", "exp": "{:.2f}"}.get(measure.split("_")[0])
            return (
                measure,
                None if value is None else float(value),
                template and template.format(value),
            )

        return [
            (section, item, *format_measure(*pair))
            for section, measures, rows in sections
            for item, *values in rows
            for pair in zip(measures.split(), values, strict=True)
        ]

    def explain_fixture_predictions(self):
        fixtures = self.rows(
            f"SELECT DISTINCT * EXCLUDE (request_id) FROM ({fixtures_sql.FIXTURE_FEATURES}) WHERE status = 'ok'"
        )
        log_odds_weights = self.winner.weights[:, -1] - self.winner.weights[:, 0]
        return [
            (
                row.home_team,
                row.away_team,
                term,
                getattr(row, term, None),
                math.exp(effect),
            )
            for row in fixtures
            for term, effect in zip(
                (*FEATURES, "intercept"), log_odds_weights * self.winner.inputs(row)
            )
        ]

    def season_files_to_recommendations(self):
        predictor = FixturePredictor(
            self.rows(
                f"""SELECT f.*, division FROM ({seasons_sql.SEASON_FEATURE_TABLE}) f
                    JOIN ({seasons_sql.NEWEST_DOWNLOADED_MATCHES}) USING (match_date, home_team, away_team)
                    JOIN season_files USING (file_name)"""
            )
        )
        return [
            (division, *predictor.answer(home.home_team, away.home_team))
            for (division,), teams in group_rows(
                predictor.hosts.values(), "division"
            ).items()
            for home, away in permutations(teams, 2)
        ]

    def elo_ratings(self):
        return compute_elo_ratings(self.rows(matches_sql.CLEAN_MATCHES))

    def attack_defence_strengths(self):
        return compute_strengths(self.rows(matches_sql.CLEAN_MATCHES))
