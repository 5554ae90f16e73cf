"""Attack and defence strengths, from one ridge Poisson model per league table (division and season).

A side's log expected goals are ``base + home (if playing at home) + its attack + its opponent's leak``, where
``leak`` is negated defence. All parameters have the same unit L2 penalty, which makes the optimum unique.

Most league tables are small, so they are hashed into buckets, each solved in a single task. A league table too
large for one task is solved with distributed joins instead, keeping its parameters in a DataFrame.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.models.linear import sql_double
from matchform.operators.form import team_matches
from matchform.operators.keyed import null_safe_join
from matchform.schema import SCORE_COLUMNS, TEAM_COLUMNS
from matchform.sources.scratch import Steps, materialize

MAX_MATCHES_PER_TASK = 500_000
_MATCHES_PER_BUCKET = 3_000
TOLERANCE = 1e-7
_MAX_ITERATIONS = 2_000
_ANDERSON_DEPTH = 15
# Optimise one parameter with all others fixed: solve goals = exposure * exp(x) + x by Newton's method.
_OPTIMUM_SQL = """aggregate(sequence(1, 30), greatest(0D, ln((goals + 1) / exposure)),
                        (x, step) -> x + (goals - exposure * exp(x) - x) / (exposure * exp(x) + 1))"""

_LEAGUE_TABLE_KEY = ("division", "season")
_TEAM_KEY = (*_LEAGUE_TABLE_KEY, "team")
_LOG_STRENGTHS_SCHEMA = (
    "division string, season string, team string, n_matches bigint, "
    "attack double, leak double, base double, home double"
)


def attack_defence_strengths(
    matches: DataFrame, task_matches: int = MAX_MATCHES_PER_TASK
) -> DataFrame:
    """Estimate team attack and defence strengths, the base goal rate and home advantage per division and season."""
    valid_df = matches.select(
        *_LEAGUE_TABLE_KEY, *TEAM_COLUMNS, *SCORE_COLUMNS
    ).dropna()
    counts_df = valid_df.groupBy(*_LEAGUE_TABLE_KEY).count()
    total_matches, max_matches = counts_df.selectExpr(
        "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
    ).first()

    def solve_by_bucket(df: DataFrame) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*_LEAGUE_TABLE_KEY),
            F.lit(total_matches // _MATCHES_PER_BUCKET + 1),
        )
        return (
            df.withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInArrow(_solve_tables, _LOG_STRENGTHS_SCHEMA)
        )

    if max_matches <= task_matches:
        strengths_df = solve_by_bucket(valid_df)
    else:
        large_keys_df = materialize(counts_df.filter(F.col("count") > task_matches))
        with Steps() as steps:
            large_strengths_df = materialize(
                _solve_by_joins(
                    steps,
                    null_safe_join(valid_df, large_keys_df, _LEAGUE_TABLE_KEY, "semi"),
                )
            )
        strengths_df = solve_by_bucket(
            null_safe_join(valid_df, large_keys_df, _LEAGUE_TABLE_KEY, "anti")
        ).unionByName(large_strengths_df)
    return strengths_df.selectExpr(
        *_LEAGUE_TABLE_KEY,
        "team",
        "n_matches",
        "exp(attack) AS attack",
        "exp(-leak) AS defence",
        "exp(base) AS base_goals",
        "exp(home) AS home_factor",
    )


def _factorize(*columns: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct composite key, and the group ID of every row."""
    group_ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_idx, group_ids = np.unique(
            group_ids * len(codes) + codes, return_index=True, return_inverse=True
        )
    return first_idx, group_ids


def _solve_tables(matches: pa.Table) -> pa.Table:
    """Fit all league tables in a bucket together, using matrix-free Newton-CG."""
    sides = pa.concat_tables(
        matches.select([*_LEAGUE_TABLE_KEY, team_col, goals_col]).rename_columns(
            [*_TEAM_KEY, "goals"]
        )
        for team_col, goals_col in (("home_team", "fthg"), ("away_team", "ftag"))
    )
    goals = sides["goals"].to_numpy()
    is_home = np.repeat([1.0, 0.0], len(matches))
    table_first_idx, table_ids = _factorize(sides["division"], sides["season"])
    team_first_idx, team_ids = _factorize(
        sides["division"], sides["season"], sides["team"]
    )
    opponent_ids = np.roll(team_ids, len(matches))
    offsets = np.cumsum(
        [len(team_first_idx), len(team_first_idx), len(table_first_idx)]
    )

    def compute_margins(params: np.ndarray) -> np.ndarray:
        attack, leak, base, home = np.split(params, offsets)
        return (
            attack[team_ids]
            + leak[opponent_ids]
            + base[table_ids]
            + is_home * home[table_ids]
        )

    def sum_by_param(values: np.ndarray) -> np.ndarray:
        blocks = (
            (team_ids, values),
            (opponent_ids, values),
            (table_ids, values),
            (table_ids, is_home * values),
        )
        return np.concatenate(
            [np.bincount(group_ids, weights) for group_ids, weights in blocks]
        )

    params = np.zeros(offsets[-1] + len(table_first_idx))
    for _ in range(_MAX_ITERATIONS):
        expected_goals = np.exp(compute_margins(params))
        step = _conjugate_gradient(
            lambda direction: direction
            + sum_by_param(expected_goals * compute_margins(direction)),
            diagonal=1 + sum_by_param(expected_goals),
            target=sum_by_param(goals - expected_goals) - params,
        )
        # Damping the step by log(1 + max_change) / max_change guarantees descent for a log link.
        max_change = np.abs(compute_margins(step)).max()
        params += step * (math.log1p(max_change) / max_change if max_change else 1.0)
        if np.abs(step).max() < TOLERANCE:
            break
    else:
        raise ArithmeticError("Team strengths did not converge.")

    attack, leak, base, home = np.split(params, offsets)
    team_table_ids = table_ids[team_first_idx]
    key_cols = {name: sides[name].take(team_first_idx) for name in _TEAM_KEY}
    param_cols = {
        "attack": attack,
        "leak": leak,
        "base": base[team_table_ids],
        "home": home[team_table_ids],
    }
    return pa.table({**key_cols, "n_matches": np.bincount(team_ids), **param_cols})


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` to a relative residual of 1%, using `diagonal` as a Jacobi preconditioner."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-4 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, previous_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution


def _solve_by_joins(steps: Steps, matches: DataFrame) -> DataFrame:
    """Repeat `_run_coordinate_sweep` until convergence.

    Plain iteration would take hundreds of sweeps. Anderson acceleration starts each sweep from the combination of
    recent iterates that minimises the residual, which takes tens of sweeps and collects only a few inner products.
    """
    sides_df = steps.keep(
        team_matches(matches).select(*_TEAM_KEY, "opponent", "is_home", "gf", "ga")
    )
    empty_history = (
        f"CAST(array() AS array<array<double>>) AS {name}"
        for name in ("results", "moves")
    )
    state_df = steps.keep(
        sides_df.select(*_TEAM_KEY)
        .distinct()
        .selectExpr("*", "array(0D, 0D, 0D) AS start", *empty_history)
    )
    start_df, gram = state_df, np.zeros((0, 0))
    for _ in range(_MAX_ITERATIONS):
        with Steps() as sweep_steps:
            updated_df = _run_coordinate_sweep(sweep_steps, sides_df, start_df).join(
                start_df, list(_TEAM_KEY)
            )
            with_history_df = updated_df.selectExpr(
                "* EXCEPT (start, results, moves)",
                f"slice(array_prepend(results, array(leak, base, home)), 1, {_ANDERSON_DEPTH}) AS results",
                "array(leak - start[0], base - start[1], home - start[2]) AS move",
                f"slice(array_prepend(moves, move), 1, {_ANDERSON_DEPTH}) AS moves",
            )
            previous_df, state_df = state_df, steps.keep(with_history_df)
        steps.release(previous_df)
        lags = range(min(len(gram) + 1, _ANDERSON_DEPTH))
        dot_exprs = (
            f"sum({' + '.join(f'move[{i}] * moves[{lag}][{i}]' for i in range(3))})"
            for lag in lags
        )
        max_change, *dot_products = state_df.selectExpr(
            "max(greatest(array_max(move), -array_min(move)))", *dot_exprs
        ).first()
        if max_change < TOLERANCE:
            return state_df.drop("results", "move", "moves")

        gram = np.pad(gram, (1, 0))[: len(lags), : len(lags)]
        gram[0] = gram[:, 0] = dot_products
        weights = np.linalg.solve(
            gram + 1e-10 * np.diag(gram.diagonal()), np.ones(len(lags))
        )
        weights /= weights.sum()
        start_exprs = (
            " + ".join(
                f"{sql_double(weights[lag])} * results[{lag}][{i}]" for lag in lags
            )
            for i in range(3)
        )
        start_df = state_df.selectExpr(
            *_TEAM_KEY, f"array({', '.join(start_exprs)}) AS start", "results", "moves"
        )
    raise ArithmeticError("Team strengths did not converge.")


def _run_coordinate_sweep(
    steps: Steps, sides_df: DataFrame, start_df: DataFrame
) -> DataFrame:
    """Run one block coordinate descent sweep from `start_df`, updating ``attack``, then ``leak``, then ``home``."""
    leak_df = start_df.selectExpr(
        *_TEAM_KEY, "start[0] AS value", "start[1] AS base", "start[2] AS home"
    )
    attack_df = steps.keep(
        _solve_coordinate_block(
            sides_df.selectExpr("*", "gf AS goals", "is_home AS by_host"), leak_df
        )
    )
    leak_df = _solve_coordinate_block(
        sides_df.selectExpr("*", "ga AS goals", "1 - is_home AS by_host"), attack_df
    )
    teams_df = steps.keep(
        leak_df.join(
            attack_df.selectExpr(*_TEAM_KEY, "value AS attack"), list(_TEAM_KEY)
        )
    )

    # Expected goals depend on base, mean attack and mean leak only through their sum. Redistribute that sum
    # across the three to minimise the penalty, since coordinate descent alone would converge to this slowly.
    tables_df = teams_df.groupBy(*_LEAGUE_TABLE_KEY).agg(
        F.count("*").alias("n_teams"),
        F.avg("attack").alias("mean_attack"),
        F.avg("value").alias("mean_leak"),
        F.expr("avg(base + attack + value) / (count(*) + 2) AS portion"),
        F.sum("host_goals").alias("goals"),
        F.expr("sum(host_exposure * exp(value - home)) AS exposure"),
    )
    tables_df = tables_df.withColumn("best_home", F.expr(_OPTIMUM_SQL)).drop(
        "goals", "exposure"
    )
    return null_safe_join(teams_df, tables_df, _LEAGUE_TABLE_KEY).selectExpr(
        *_TEAM_KEY,
        "n_matches",
        "attack - mean_attack + portion AS attack",
        "value - mean_leak + portion AS leak",
        "n_teams * portion AS base",
        "best_home AS home",
    )


def _solve_coordinate_block(sides_df: DataFrame, opponents_df: DataFrame) -> DataFrame:
    """Fit each team's ``value`` parameter to its ``goals``, holding its opponents' parameters fixed."""
    fixed_params_df = opponents_df.selectExpr(
        *_LEAGUE_TABLE_KEY, "team AS opponent", "value", "base", "home"
    )
    return (
        null_safe_join(sides_df, fixed_params_df, (*_LEAGUE_TABLE_KEY, "opponent"))
        .withColumn("exposure", F.expr("exp(value + base + by_host * home)"))
        .groupBy(*_TEAM_KEY)
        .agg(
            F.max("base").alias("base"),
            F.max("home").alias("home"),
            F.count("*").alias("n_matches"),
            F.sum("goals").alias("goals"),
            F.sum("exposure").alias("exposure"),
            F.expr("sum(by_host * goals) AS host_goals"),
            F.expr("sum(by_host * exposure) AS host_exposure"),
        )
        .withColumn("value", F.expr(_OPTIMUM_SQL))
    )
