"""Feature serving: model inputs for fixtures, looked up from the feature table.

The served form comes from a team's latest feature row on the requested side (home or away). It is the form
*before* that match, so it lags the current form; `served_form_staleness` measures by how much.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.matches import has_distinct_teams, match_sort_key
from matchform.operators.form import (
    pivot_sides,
    repartition_by_team,
    explode_feature_sides,
    home_away_team_columns,
    recent_matches,
    team_matches,
    with_current_sums,
)
from matchform.operators.keyed import null_safe_join, get_latest_per_key
from matchform.operators.pieces import (
    CHUNK_ID,
    drop_overlap,
    split_with_overlap,
    with_pieces,
)
from matchform.operators.sieve import DEFAULT_EXPECTED_KEYS, prefilter_latest_dates
from matchform.schema import (
    AWAY_FEATURES,
    FEATURES,
    FORM_COLUMNS,
    FORM_LENGTH,
    HOME_FEATURES,
    MATCH_KEY,
    SCORE_COLUMNS,
    TEAM_COLUMNS,
    side_features,
)
from matchform.sources.scratch import materialize

# Display labels for the four form metrics, in the order of FORM_COLUMNS.
FORM_CAPTIONS = (
    "Points (Last 5)",
    "Goals Scored (Last 5)",
    "Goals Conceded (Last 5)",
    "Venue Form Points",
)
TEAMS_PER_BLOCK = 500
_OPPONENT_COLUMN_BY_SIDE = {"home": "away_team", "away": "home_team"}


def _side_rows(features: DataFrame, side: str) -> DataFrame:
    rows = features.select(
        f"{side}_team",
        F.lit(side),
        "match_date",
        _OPPONENT_COLUMN_BY_SIDE[side],
        *side_features(side),
    )
    return rows.toDF("team", "side", "match_date", "opponent", *FORM_COLUMNS)


def _last_match_dates(features: DataFrame) -> DataFrame:
    """Compute each team's latest ``home`` and ``away`` match dates in a single aggregation.

    ``visited`` is true if the team has any away row.
    """
    sides = features.selectExpr(
        "match_date", "stack(2, home_team, 'home', away_team, 'away') AS (team, side)"
    )
    last_dates = (
        F.expr(f"max(if(side = '{side}', match_date, NULL)) AS {side}")
        for side in _OPPONENT_COLUMN_BY_SIDE
    )
    return sides.groupBy("team").agg(
        *last_dates, F.expr("some(side = 'away') AS visited")
    )


def latest_form(features: DataFrame) -> DataFrame:
    """Return each team's latest home and latest away feature row."""
    sort_key = F.struct("match_date", "opponent")
    last_dates = _last_match_dates(features).selectExpr(
        "team", "stack(2, 'home', home, 'away', away) AS (side, match_date)"
    )
    # Both sides use the same prefilter, so Spark builds it once.
    candidates = (
        prefilter_latest_dates(
            _side_rows(features, side), "team", last_dates, 2 * DEFAULT_EXPECTED_KEYS
        )
        for side in _OPPONENT_COLUMN_BY_SIDE
    )
    home_form, away_form = (
        get_latest_per_key(rows, ("team", "side"), sort_key) for rows in candidates
    )
    return home_form.unionByName(away_form)


def fixture_features(fixtures: DataFrame, served: DataFrame) -> DataFrame:
    """Add a status and the eight model inputs from `latest_form`. The inputs are null unless the status is ``ok``."""
    joined = fixtures
    for side in ("home", "away"):
        form = served.filter(F.col("side") == side).select("team", *FORM_COLUMNS)
        joined = null_safe_join(
            joined, form.toDF(f"{side}_team", *side_features(side)), [f"{side}_team"]
        )
    status = (
        F.when(~has_distinct_teams(), "invalid")
        .when(F.col(HOME_FEATURES[0]).isNull(), "no_home_form")
        .when(F.col(AWAY_FEATURES[0]).isNull(), "no_away_form")
        .otherwise("ok")
    )
    feature_exprs = (f"if(status = 'ok', {name}, NULL) AS {name}" for name in FEATURES)
    return joined.withColumn("status", status).selectExpr(
        *fixtures.columns, "status", *feature_exprs
    )


def form_comparison(fixtures: DataFrame) -> DataFrame:
    """Unpivot each scorable `fixture_features` row into four metric rows with home and away values."""
    metrics = ", ".join(
        f"{metric_no}, '{caption}', int({home}), int({away})"
        for metric_no, (caption, home, away) in enumerate(
            zip(FORM_CAPTIONS, HOME_FEATURES, AWAY_FEATURES), 1
        )
    )
    stack_expr = f"stack({len(FORM_CAPTIONS)}, {metrics}) AS (metric_no, metric, home_value, away_value)"
    return (
        fixtures.filter("status = 'ok'")
        .selectExpr("*", stack_expr)
        .drop("status", *FEATURES)
    )


def selectable_teams(features: DataFrame, details: Sequence[str]) -> DataFrame:
    """Return teams that have a home feature row, with the latest one's `details` columns and ``has_away_form``."""
    last_home_row = F.max_by(F.struct(*details), F.struct("match_date", "away_team"))
    last_dates = materialize(_last_match_dates(features))
    last_home_dates = last_dates.selectExpr("team AS home_team", "home AS match_date")
    candidates = prefilter_latest_dates(
        features, "home_team", last_home_dates, last_dates.count()
    )
    home_teams = candidates.groupBy(F.col("home_team").alias("team")).agg(
        last_home_row.alias("last")
    )
    return home_teams.join(last_dates, "team", "left").selectExpr(
        "team", "last.*", "ifnull(visited, false) AS has_away_form"
    )


def division_pairings(
    teams: DataFrame, teams_per_block: int = TEAMS_PER_BLOCK
) -> DataFrame:
    """Generate all home/away pairings per division. The away team's ``has_away_form``, if any, becomes ``can_score``.

    The output is inherently quadratic in division size. Large divisions are hashed into blocks and
    joined on block pairs, which bounds the output of any single join key.
    """
    division_teams = materialize(teams.filter("division IS NOT NULL"))
    block_counts = division_teams.groupBy("division").agg(
        F.ceil(F.count("*") / teams_per_block).alias("n_blocks")
    )
    replicated = null_safe_join(division_teams, block_counts, ["division"]).selectExpr(
        "*",
        "pmod(xxhash64(team), n_blocks) AS own_block",
        "explode(sequence(0L, n_blocks - 1)) AS other_block",
    )
    join_keys = ["division", "home_block", "away_block"]
    home_teams = replicated.select("division", "own_block", "other_block", "team").toDF(
        *join_keys, "home_team"
    )
    renames = {
        "other_block": "home_block",
        "own_block": "away_block",
        "team": "away_team",
        "has_away_form": "can_score",
    }
    # A fixed partition count stops Spark from coalescing partitions whose input is small but whose output is large.
    n_partitions = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        home_teams.repartition(n_partitions, *join_keys)
        .join(replicated.withColumnsRenamed(renames).hint("merge"), join_keys)
        .filter("home_team <> away_team")
        .drop("home_block", "away_block", "n_blocks")
    )


def with_form_as_served(features: DataFrame) -> DataFrame:
    """Add ``home_served`` and ``away_served`` structs with the form that would have been served at prediction time.

    The values come from the team's previous feature row on that side, and are null if there is none.
    """
    sort_key = F.struct("match_date", "opponent", "is_home")
    sides = explode_feature_sides(features)
    n_sides = 2 * features.count()
    sides = repartition_by_team(
        split_with_overlap(sides, ["team"], sort_key, 1, ["is_home"], n_rows=n_sides),
        n_sides,
    )
    side_window = Window.partitionBy("team", CHUNK_ID, "is_home").orderBy(
        "match_date", "opponent"
    )
    lagged = drop_overlap(
        sides.withColumns(
            {f"served_{name}": F.lag(name).over(side_window) for name in FORM_COLUMNS}
        )
    )
    renames_by_side = {
        side: {
            prefix + name: prefix + alias
            for name, alias in zip(FORM_COLUMNS, side_features(side))
            for prefix in ("", "served_")
        }
        for side in _OPPONENT_COLUMN_BY_SIDE
    }
    shared_cols = [
        name for name in features.columns if name not in (*MATCH_KEY, *FEATURES)
    ]
    pivoted = pivot_sides(lagged, shared_cols, renames_by_side, n_sides)

    def build_served_struct(side: str) -> Column:
        form_cols = [
            F.col(f"served_{name}").alias(name) for name in side_features(side)
        ]
        return F.when(F.coalesce(*form_cols).isNotNull(), F.struct(*form_cols)).alias(
            f"{side}_served"
        )

    return pivoted.select(
        *features.columns, *map(build_served_struct, _OPPONENT_COLUMN_BY_SIDE)
    )


def _count_matches_since(served: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the last five matches at each venue and the served rows (non-null ``side``) per team and chunk.

    ``n_since`` counts the chunk's matches at or after a row, and ``n_in_piece`` counts all matches in the chunk.
    """
    markers = served.selectExpr(
        "team", "side", "match_date", "opponent", "int(side = 'home') AS is_home"
    )
    sides = team_matches(matches.select(*MATCH_KEY, *SCORE_COLUMNS))
    n_sides = 2 * matches.count()
    timeline = sides.unionByName(
        markers.withColumns(home_away_team_columns()), allowMissingColumns=True
    )
    timeline, _ = with_pieces(timeline, ["team"], match_sort_key(), n_rows=n_sides)
    newest_first = (
        *map(F.desc_nulls_first, ("match_date", "host_rank", "opponent")),
        "side",
    )
    window = Window.partitionBy("team", CHUNK_ID).orderBy(*newest_first)
    running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    counts = {
        "n_since": F.expr("count_if(side IS NULL)").over(running_window),
        "n_at_home": F.expr("count_if(side IS NULL AND is_home = 1)").over(
            running_window
        ),
        "n_in_piece": F.expr("count_if(side IS NULL)").over(full_window),
    }
    is_served_or_recent = f"side IS NOT NULL OR if(is_home = 1, n_at_home, n_since - n_at_home) <= {FORM_LENGTH}"
    return (
        repartition_by_team(timeline, n_sides)
        .withColumns(counts)
        .filter(is_served_or_recent)
    )


def served_form_staleness(served: DataFrame, matches: DataFrame) -> DataFrame:
    """Measure how far each stored `latest_form` row lags the team's current form in matches, days, points and goals."""
    counted = materialize(
        _count_matches_since(served, matches).drop(*TEAM_COLUMNS)
    ).withColumns(home_away_team_columns())
    latest_matches = counted.filter("side IS NULL")
    chunk_sizes = latest_matches.filter("n_since = 1").selectExpr(
        "team", f"{CHUNK_ID} AS other", "n_in_piece AS n_other"
    )
    missed_counts = (
        null_safe_join(
            counted.filter("side IS NOT NULL"), chunk_sizes, ["team"], "inner"
        )
        .filter(F.col("other") >= F.col(CHUNK_ID))
        .groupBy("team", "side")
        .agg(F.expr(f"sum(if(other = {CHUNK_ID}, n_since, n_other)) AS matches_missed"))
        .filter("matches_missed > 0")
    )
    current_form = (
        with_current_sums(recent_matches(latest_matches))
        .drop("recent")
        .select("team", F.struct("*").alias("now"))
    )
    *overall_cols, venue_col = FORM_COLUMNS
    return (
        served.join(missed_counts, ["team", "side"])
        .join(current_form, "team")
        .selectExpr(
            "team",
            "side",
            "match_date AS served_date",
            "matches_missed",
            "datediff(now.last_date, match_date) AS days_behind",
            *(
                f"now.{name} - {name} AS {stat}_gap"
                for name, stat in zip(overall_cols, ("points", "gf", "ga"))
            ),
            f"if(side = 'home', now.home_venue_points, now.away_venue_points) - {venue_col} AS venue_points_gap",
        )
    )


def popular_fixtures(requests: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return fixtures with at least ``1 / share_denominator`` of the valid distinct requests, using exact counts."""
    counts = (
        requests.filter(has_distinct_teams())
        .groupBy("home_team", "away_team")
        .agg(F.count("*").alias("n_requests"))
    )
    n_total = counts.agg(F.sum("n_requests")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        F.col("n_requests") * share_denominator >= F.col("n_total")
    )
