"""Detection of missing matches in the schedules of finished seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import season_year
from matchform.functions.matches import has_distinct_teams
from matchform.operators.form import team_matches
from matchform.operators.keyed import null_safe_join
from matchform.operators.serving import division_pairings
from matchform.operators.sieve import BloomFilter, bloom_semi_join
from matchform.schema import TEAM_COLUMNS
from matchform.sources.scratch import materialize

_LEAGUE_TABLE_KEY = ("division", "season")


def missing_return_matches(matches: DataFrame, as_of_date: Column) -> DataFrame:
    """Return expected matches that have no result in a division's finished seasons.

    Pass stored matches with `under_club_names` applied.

    A season is finished if the next one has begun by `as_of_date`. A match is expected if its reverse fixture was
    played, on ``first_leg_date``, or if both teams are regulars, meaning they have played at least half of the other
    teams in their league table. It counts as played even if its row lacks the division or season. ``cause`` is
    ``doubtful_name`` if a row with a null or non-regular team could be that match, and ``no_result`` otherwise.
    """
    with_year = matches.withColumn("year", season_year(F.col("match_date")))
    league_matches = with_year.dropna(subset=_LEAGUE_TABLE_KEY)
    meetings = materialize(_first_meetings(league_matches))
    season_teams = _finished_season_teams(league_matches, meetings, as_of_date)

    # A match can only be missing for a pair with one leg played, or for two teams that both have unplayed opponents.
    incomplete_teams = season_teams.filter("is_regular AND NOT has_met_all")
    pairings = division_pairings(
        incomplete_teams.select(F.struct(*_LEAGUE_TABLE_KEY).alias("division"), "team")
    )
    return_legs = meetings.filter(
        "other IS NOT NULL AND (hosted IS NULL OR visited IS NULL)"
    ).selectExpr(
        *_LEAGUE_TABLE_KEY,
        "if(hosted IS NULL, one, other) AS home_team",
        "if(hosted IS NULL, other, one) AS away_team",
        "coalesce(hosted, visited) AS match_date",
    )
    expected = materialize(
        return_legs.unionByName(
            pairings.select("division.*", *TEAM_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_LEAGUE_TABLE_KEY, *TEAM_COLUMNS)
        .agg(F.min("match_date").alias("first_leg_date"))
    )
    played = materialize(
        BloomFilter(expected, TEAM_COLUMNS, expected.count())
        .narrow(with_year)
        .select("season", "year", *TEAM_COLUMNS)
    )

    sides = team_matches(league_matches)
    non_regulars = season_teams.filter("NOT is_regular").withColumnRenamed(
        "team", "opponent"
    )
    ambiguous = bloom_semi_join(
        sides, non_regulars, (*_LEAGUE_TABLE_KEY, "opponent")
    ).union(sides.filter("opponent IS NULL"))
    venues = ambiguous.groupBy(*_LEAGUE_TABLE_KEY, "team").agg(
        F.collect_set("is_home").alias("unclear_venues")
    )
    teams = materialize(
        null_safe_join(season_teams, venues, (*_LEAGUE_TABLE_KEY, "team"))
    )
    for team_col, is_home in zip(TEAM_COLUMNS, (1, 0)):
        is_doubtful = f"NOT is_regular OR array_contains(unclear_venues, {is_home}) AS {team_col}_doubtful"
        team_flags = teams.selectExpr(
            *_LEAGUE_TABLE_KEY, f"team AS {team_col}", "year", is_doubtful
        )
        expected = null_safe_join(
            expected.drop("year"), team_flags, (*_LEAGUE_TABLE_KEY, team_col), "inner"
        )
    for period in ("season", "year"):
        expected = null_safe_join(
            expected,
            played.select(period, *TEAM_COLUMNS),
            (*TEAM_COLUMNS, period),
            "anti",
        )
    cause = "if(home_team_doubtful OR away_team_doubtful, 'doubtful_name', 'no_result') AS cause"
    return expected.selectExpr(
        *_LEAGUE_TABLE_KEY, *TEAM_COLUMNS, "first_leg_date", cause
    )


def _first_meetings(league_matches: DataFrame) -> DataFrame:
    """Return one row per league table and team pair, with the first home and away match dates of team ``one``.

    ``other`` is the opponent, or null unless the match names two distinct teams.
    """
    team = F.least(*TEAM_COLUMNS)
    opponent = F.when(has_distinct_teams(), F.greatest(*TEAM_COLUMNS))
    return (
        league_matches.withColumns({"one": team, "other": opponent})
        .groupBy(*_LEAGUE_TABLE_KEY, "one", "other")
        .agg(
            F.expr("min(if(home_team = one, match_date, NULL)) AS hosted"),
            F.expr("min(if(away_team = one, match_date, NULL)) AS visited"),
        )
    )


def _finished_season_teams(
    league_matches: DataFrame, meetings: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return the teams in each finished league table, with ``is_regular`` and ``has_met_all`` flags.

    ``year`` is the most frequent season year among the league table's matches.
    """
    sides = meetings.selectExpr(
        *_LEAGUE_TABLE_KEY, "other", "explode(array(one, other)) AS team"
    ).filter("team IS NOT NULL")
    opponent_counts = materialize(
        sides.groupBy(*_LEAGUE_TABLE_KEY, "team").agg(F.count("other").alias("n_met"))
    )
    year_counts = league_matches.groupBy(*_LEAGUE_TABLE_KEY, "year").count()
    season_years = year_counts.groupBy(*_LEAGUE_TABLE_KEY).agg(
        F.expr("min_by(year, struct(-count, year)) AS year")
    )
    seasons = (
        opponent_counts.groupBy(*_LEAGUE_TABLE_KEY)
        .count()
        .join(season_years, list(_LEAGUE_TABLE_KEY))
    )
    finished = null_safe_join(
        opponent_counts,
        seasons.filter(F.col("year") < season_year(as_of_date)),
        _LEAGUE_TABLE_KEY,
        "inner",
    )
    flags = ("2 * n_met >= count - 1 AS is_regular", "n_met = count - 1 AS has_met_all")
    return materialize(finished.selectExpr(*_LEAGUE_TABLE_KEY, "team", "year", *flags))
