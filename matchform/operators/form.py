"""Team form: rolling sums over a team's most recent matches.

Every function that takes ``matches`` expects one row per match key, as returned by `clean_matches`. History never
resets: it spans seasons, leagues and gaps. A sum is null if any of its values is missing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform.functions.matches import has_distinct_teams, match_sort_key, points
from matchform.functions.text import prevent_inlining
from matchform.operators.keyed import null_safe_join
from matchform.operators.packing import (
    PAIR_KEY,
    repartition_by_pair,
    repartition_packed,
)
from matchform.operators.pieces import (
    MIN_CHUNK_ROWS,
    CHUNK_ID,
    drop_overlap,
    split_with_overlap,
    with_pieces,
)
from matchform.schema import (
    FEATURES,
    FORM_COLUMNS,
    FORM_LENGTH,
    MATCH_KEY,
    TEAM_COLUMNS,
    form_columns,
    side_features,
)
from matchform.sources.scratch import materialize

# The is_home flag of each side.
SIDES = {"home": 1, "away": 0}
CURRENT_FORM_COLUMNS = (
    "team",
    "n_matches",
    "last_date",
    *FORM_COLUMNS[:3],
    "home_venue_points",
    "away_venue_points",
)
# Replaces nulls in running totals. It is far larger than any real sum, so affected sums can be detected.
_NULL_SENTINEL = 1 << 36


def team_matches(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per non-null team, adding is_home, team, opponent, gf, ga and points."""
    sides = matches.selectExpr("*", "explode(array(1, 0)) AS is_home")
    return sides.withColumns(
        {
            "team": F.expr("if(is_home = 1, home_team, away_team)"),
            "opponent": F.expr("if(is_home = 1, away_team, home_team)"),
            **_team_score_columns(),
        }
    ).filter("team IS NOT NULL")


def explode_feature_sides(features: DataFrame) -> DataFrame:
    """Explode feature rows into `team_matches` rows, with each side's own sums renamed to `FORM_COLUMNS`."""
    column_names = zip(FORM_COLUMNS, side_features("home"), side_features("away"))
    sums = {
        name: F.expr(f"if(is_home = 1, {home}, {away})")
        for name, home, away in column_names
    }
    return team_matches(features).withColumns(sums).drop(*FEATURES)


def _team_score_columns() -> dict[str, Column]:
    return {
        "gf": F.expr("if(is_home = 1, fthg, ftag)"),
        "ga": F.expr("if(is_home = 1, ftag, fthg)"),
        "points": points(F.col("is_home") == 1),
    }


def home_away_team_columns() -> dict[str, Column]:
    """Return expressions that derive home_team and away_team from team, opponent and is_home."""
    return {
        name: F.expr(f"if(is_home = {is_home}, team, opponent)")
        for name, is_home in zip(TEAM_COLUMNS, SIDES.values())
    }


def repartition_by_team(sides: DataFrame, n_sides: int = 0) -> DataFrame:
    """Repartition `team_matches` rows by team and `CHUNK_ID`, recomputing derived columns instead of shuffling them.

    Within a team, sorting by match_date, the added ``host_rank`` and opponent (nulls last) gives match order.
    `n_sides` is an approximate row count used to size the tasks.
    """
    shuffled = _repartition_by_team_and_chunk(
        sides.drop(*_team_score_columns()), n_sides
    ).withColumns(_team_score_columns())
    return shuffled.select(*dict.fromkeys([*sides.columns, *shuffled.columns]))


def _repartition_by_team_and_chunk(sides: DataFrame, n_sides: int = 0) -> DataFrame:
    # Spark would prune a constant chunk ID from the window keys but not the repartition keys, causing a second shuffle.
    shuffled = repartition_packed(
        sides.withColumn(CHUNK_ID, prevent_inlining(F.col(CHUNK_ID))),
        "team",
        CHUNK_ID,
        n_rows=n_sides,
    )
    host_rank = F.expr(
        "CASE WHEN is_home = 1 THEN 0 WHEN opponent < team THEN -1 ELSE 1 END"
    )
    return shuffled.withColumns({**home_away_team_columns(), "host_rank": host_rank})


def pivot_sides(
    sides: DataFrame,
    shared_columns: Sequence[str],
    aliases_by_side: Mapping[str, Mapping[str, str]],
    n_sides: int = 0,
) -> DataFrame:
    """Pivot `team_matches` rows into one row per match, keeping only matches with both sides present.

    The output has the match key, `shared_columns` and the ``home`` and ``away`` columns renamed by `aliases_by_side`.
    `n_sides` is an approximate row count used to size the tasks.
    """
    # Group by the string columns too: with only numeric buffers, Spark uses hash rather than sort aggregation.
    string_columns = [
        name
        for name, dtype in sides.dtypes
        if name in shared_columns and dtype == "string"
    ]
    other_columns = [name for name in shared_columns if name not in string_columns]
    home_values = (
        F.when(F.col("is_home") == 1, F.col(name)).alias(name) for name in other_columns
    )
    projected = sides.select(
        "team",
        "opponent",
        "match_date",
        "is_home",
        *aliases_by_side["home"],
        *home_values,
        *string_columns,
    )
    pivot_exprs = (
        F.expr(f"max(if(is_home = {is_home}, {name}, NULL)) AS {new_name}")
        for side, is_home in SIDES.items()
        for name, new_name in aliases_by_side[side].items()
    )
    return (
        repartition_by_pair(projected, ("team", "opponent"), n_sides)
        .withColumns(home_away_team_columns())
        .groupBy(PAIR_KEY, *MATCH_KEY, *string_columns)
        .agg(
            F.count("*").alias("_n_sides"),
            *(F.first(name, ignorenulls=True).alias(name) for name in other_columns),
            *pivot_exprs,
        )
        .filter("_n_sides > 1")
        .drop(PAIR_KEY, "_n_sides")
    )


def rolling_form(
    matches: DataFrame,
    lengths: Sequence[int] = (FORM_LENGTH,),
    include_match: bool = False,
    min_piece_rows: int = MIN_CHUNK_ROWS,
    n_matches: int | None = None,
) -> DataFrame:
    """Return `team_matches` rows with the four pre-match `form_columns` for each window length.

    With `include_match`, the sums include the current match. ``has_history`` indicates whether the team has played
    enough matches at this venue for the longest window. Each sum is the difference of two running totals, so all share
    one shuffle and one sort. `n_matches` is an approximate row count used to size the tasks and the chunks of skewed
    teams. If omitted, the matches are counted.
    """
    max_length = max(lengths)
    sides = team_matches(matches)
    n_sides = 2 * (matches.count() if n_matches is None else n_matches)
    sides = split_with_overlap(
        sides,
        ["team"],
        match_sort_key(),
        max_length,
        ["is_home"],
        min_piece_rows,
        n_sides,
    )
    sides = repartition_by_team(sides, n_sides)
    team_window = Window.partitionBy("team", CHUNK_ID).orderBy(
        "match_date", "host_rank", F.asc_nulls_last("opponent")
    )
    preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    values = {name: name for name in ("points", "gf", "ga")}
    values |= {
        side: f"if(is_home = {is_home}, points, 0)" for side, is_home in SIDES.items()
    }
    values = {
        f"_{name}_so_far": F.expr(f"coalesce({value}, {_NULL_SENTINEL})")
        for name, value in values.items()
    }
    running_totals = {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
    *overall_totals, home_total, away_total = running_totals

    def rolling_sum(
        total_column: str, length: int, is_home: int | None = None
    ) -> Column:
        """Sum the last `length` matches, overall or at one venue, from a running total. Null if there are too few."""
        offset = length - include_match
        venue_lag = (
            f"lag(if(is_home = {is_home}, {total_column}, NULL), {offset}) IGNORE NULLS"
        )
        start_total = F.expr(
            f"lag({total_column}, {offset})" if is_home is None else venue_lag
        ).over(team_window)
        return (
            F.col(total_column)
            - start_total
            + (values[total_column] if include_match else 0)
        )

    raw_sums = {}
    for length in lengths:
        venue_sum = F.when(
            F.col("is_home") == 1, rolling_sum(home_total, length, 1)
        ).otherwise(rolling_sum(away_total, length, 0))
        raw_sums |= zip(
            form_columns(length),
            (*(rolling_sum(total, length) for total in overall_totals), venue_sum),
        )
    sums = {
        name: F.expr(f"double(if({name} < {_NULL_SENTINEL // 2}, {name}, NULL))")
        for name in raw_sums
    }
    sums["has_history"] = F.col(form_columns(max_length)[-1]).isNotNull()
    return drop_overlap(
        sides.withColumns(running_totals).withColumns(raw_sums).withColumns(sums)
    ).drop("host_rank", *running_totals)


def with_row_ids(matches: DataFrame) -> DataFrame:
    """Add a unique ``row_id``. The IDs are nondeterministic, so materialize the result before reusing it."""
    return matches.withColumn("row_id", F.monotonically_increasing_id())


def match_features(
    matches: DataFrame,
    lengths: Sequence[int] = (FORM_LENGTH,),
    min_piece_rows: int = MIN_CHUNK_ROWS,
    n_matches: int | None = None,
) -> DataFrame:
    """Return the matches with complete pre-match form for both sides, with eight sums per window length.

    Form is computed on each match's two team rows, which are then pivoted back into one row to avoid a join.
    Any ``row_id`` column is dropped.
    """
    matches = matches.drop("row_id")
    n_matches = matches.count() if n_matches is None else n_matches
    aliases_by_side = {
        side: {
            name: alias
            for length in lengths
            for name, alias in zip(form_columns(length), side_features(side, length))
        }
        for side in SIDES
    }
    form = rolling_form(
        matches, lengths, min_piece_rows=min_piece_rows, n_matches=n_matches
    )
    complete_form = form.dropna(subset=["opponent", *form_columns(max(lengths))])
    pivoted = pivot_sides(
        complete_form,
        [name for name in matches.columns if name not in MATCH_KEY],
        aliases_by_side,
        2 * n_matches,
    )
    feature_columns = (
        name
        for length in lengths
        for side in SIDES
        for name in side_features(side, length)
    )
    return pivoted.select(*matches.columns, *feature_columns)


def attach_form(matches: DataFrame, form: DataFrame) -> DataFrame:
    """Left join both sides' `rolling_form` sums to each match and add a ``status`` indicating whether it is usable."""
    joined = matches
    for side, is_home in SIDES.items():
        side_form = form.filter(F.col("is_home") == is_home).select(
            "row_id", "has_history", *FORM_COLUMNS
        )
        side_form = side_form.toDF("row_id", f"{side}_history", *side_features(side))
        joined = joined.join(side_form.hint("merge"), "row_id", "left")
    status = (
        F.when(~has_distinct_teams(), "missing_team")
        .when(F.expr("NOT (home_history AND away_history)"), "short_history")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in FEATURES)),
            "unknown_result",
        )
        .otherwise("complete")
    )
    return joined.withColumn("status", status).drop("home_history", "away_history")


def recent_matches(sides: DataFrame) -> DataFrame:
    """Collect each team's last five home and last five away `team_matches` rows into ``recent``, newest first.

    These ten rows determine its current form. Spark applies the limit in every task before the shuffle, so
    a team's full history is never shuffled to a single partition.
    """
    venue_window = Window.partitionBy("team", "is_home").orderBy(
        *map(F.desc_nulls_first, MATCH_KEY)
    )
    latest = sides.withColumn("age", F.row_number().over(venue_window)).filter(
        F.col("age") <= FORM_LENGTH
    )
    entry = F.struct(match_sort_key().alias("place"), "is_home", "points", "gf", "ga")
    return latest.groupBy("team").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("recent")
    )


def limit_recent_per_venue(sorted_matches: Column) -> Column:
    """Trim a newest-first array of a team's matches, each with ``is_home``, to those that `recent_matches` keeps."""

    def get_latest_at_venue(is_home: int) -> Column:
        return F.slice(
            F.filter(sorted_matches, lambda match: match["is_home"] == is_home),
            1,
            FORM_LENGTH,
        )

    return F.sort_array(F.concat(*map(get_latest_at_venue, SIDES.values())), asc=False)


def with_current_sums(teams: DataFrame) -> DataFrame:
    """Add last_date and the five current form sums, computed from the ``recent`` array of `recent_matches`."""

    def sum_recent(array_expr: str) -> Column:
        return F.expr(
            " + ".join(f"get({array_expr}, {index})" for index in range(FORM_LENGTH))
        ).cast("double")

    sums = {
        name: sum_recent(f"recent.{field}")
        for name, field in zip(FORM_COLUMNS, ("points", "gf", "ga"))
    }
    venues = {f"{side}_venue_points": is_home for side, is_home in SIDES.items()}
    return teams.withColumns(
        {
            name: F.expr(f"filter(recent, m -> m.is_home = {is_home}).points")
            for name, is_home in venues.items()
        }
    ).withColumns(
        {
            "last_date": F.expr("get(recent, 0).place.match_date"),
            **sums,
            **{name: sum_recent(name) for name in venues},
        }
    )


def current_form(matches: DataFrame) -> DataFrame:
    """Compute each team's form after its latest match, which is the pre-match form for its next one."""
    sides = team_matches(matches)
    counts = sides.groupBy("team").agg(F.count("*").alias("n_matches"))
    return (
        with_current_sums(recent_matches(sides))
        .join(counts, "team")
        .select(*CURRENT_FORM_COLUMNS)
    )


def update_current_form(
    changes: DataFrame,
    previous_form: DataFrame | None,
    min_piece_rows: int = MIN_CHUNK_ROWS,
) -> DataFrame:
    """Incrementally update `current_form` and ``recent`` from materialized `changed_matches` output.

    The result covers the teams in `changes` and those in `previous_form`, this function's previous output.
    The changes and previous state share one packed shuffle. A second is needed only if a team is split into chunks.
    """
    columns = ("team", "opponent", "is_home", "match_date", "points", "gf", "ga")
    sides = team_matches(changes).selectExpr(
        *columns, "bigint(is_new) AS n_matches", "true AS is_change"
    )
    sides, is_chunked = with_pieces(
        sides.withColumns(home_away_team_columns()),
        ["team"],
        match_sort_key(),
        min_piece_rows,
        2 * changes.count(),
    )
    if previous_form is not None:
        sides = sides.unionByName(
            _explode_recent_matches(previous_form).withColumn(CHUNK_ID, F.lit(0))
        )

    newest_first = map(F.desc_nulls_first, ("match_date", "host_rank", "opponent"))
    venue_window = Window.partitionBy("team", CHUNK_ID, "is_home").orderBy(
        *newest_first
    )
    unbounded_window = venue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_on_first_row = F.when(
        F.row_number().over(venue_window) == 1,
        F.sum("n_matches").over(unbounded_window),
    )
    ranked = _repartition_by_team_and_chunk(sides).withColumns(
        {"age": F.dense_rank().over(venue_window), "n_matches": count_on_first_row}
    )
    entry = F.struct(
        match_sort_key().alias("place"), "is_change", "is_home", "points", "gf", "ga"
    )
    n_matches = F.sum("n_matches").alias("n_matches")
    latest = ranked.filter(F.col("age") <= FORM_LENGTH)
    teams = latest.groupBy("team", CHUNK_ID).agg(
        n_matches, F.collect_list(entry).alias("recent")
    )
    if is_chunked is not None:
        teams = teams.groupBy("team").agg(
            n_matches, F.flatten(F.collect_list("recent")).alias("recent")
        )
    # A corrected match appears twice. The correction sorts first, so keep the first entry.
    deduplicated = F.expr(
        "filter(recent, (m, at) -> NOT m.place <=> get(recent, at - 1).place)"
    )
    teams = teams.select(
        "team",
        "n_matches",
        prevent_inlining(F.sort_array("recent", asc=False)).alias("recent"),
    )
    return with_current_sums(
        teams.withColumn(
            "recent",
            (
                deduplicated
                if is_chunked is None
                else limit_recent_per_venue(deduplicated)
            ),
        )
    )


def _explode_recent_matches(teams: DataFrame) -> DataFrame:
    """Explode ``recent`` into one row per team and match. Only a team's first row carries its match count."""
    entries = teams.selectExpr("team", "n_matches", "posexplode(recent) AS (age, m)")
    return entries.selectExpr(
        "team",
        "if(m.is_home = 1, m.place.away_team, m.place.home_team) AS opponent",
        *(f"m.place.{name}" for name in MATCH_KEY),
        *(f"m.{name}" for name in ("is_home", "points", "gf", "ga")),
        "if(age = 0, n_matches, 0) AS n_matches",
        "false AS is_change",
    )


def form_as_of(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the eight point-in-time form sums to each fixture, as of the start of its ``as_of`` date.

    Both inputs are reduced to one row per team and day before they are unioned into a timeline, so a team's
    window partition is bounded by the number of dates, regardless of how many matches or fixtures it has.
    """
    post_match_form = rolling_form(matches, include_match=True)
    # Wrap each state in a struct so that a null sum overwrites an older non-null one during the forward fill.
    states = {"overall": F.max_by(F.struct(*FORM_COLUMNS[:3]), match_sort_key())}
    for side, is_home in SIDES.items():
        states[side] = F.max_by(
            F.struct(FORM_COLUMNS[3]),
            F.when(F.col("is_home") == is_home, match_sort_key()),
        )
    end_of_day_form = post_match_form.groupBy(
        "team", F.col("match_date").alias("as_of")
    ).agg(
        F.lit(True).alias("is_evening"),
        *(state.alias(name) for name, state in states.items()),
    )
    lookup_keys = (
        fixtures.select(F.explode(F.array(*TEAM_COLUMNS)).alias("team"), "as_of")
        .dropna()
        .distinct()
    )
    timeline = end_of_day_form.unionByName(
        lookup_keys.withColumn("is_evening", F.lit(False)), allowMissingColumns=True
    )

    fill_window = (
        Window.partitionBy("team")
        .orderBy("as_of", "is_evening")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumns(
        {name: F.last(name, ignorenulls=True).over(fill_window) for name in states}
    )
    start_of_day_form = materialize(forward_filled.filter("NOT is_evening"))

    joined = fixtures
    for side in SIDES:
        side_form = start_of_day_form.select("team", "as_of", "overall.*", f"{side}.*")
        join_keys = (f"{side}_team", "as_of")
        joined = null_safe_join(
            joined, side_form.toDF(*join_keys, *side_features(side)), join_keys
        )
    return joined
