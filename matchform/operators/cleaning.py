"""Validate, parse and deduplicate raw result lines into one typed row per played match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import parse_match_date
from matchform.functions.matches import (
    has_plausible_goals,
    has_distinct_teams,
    is_played,
)
from matchform.functions.text import prevent_inlining
from matchform.operators.keyed import null_safe_join, get_latest_per_key
from matchform.operators.packing import PAIR_KEY, repartition_by_pair
from matchform.schema import (
    COMPETITION_COLUMNS,
    MATCH_KEY,
    OUTCOMES,
    SCORE_COLUMNS,
    TEAM_COLUMNS,
)
from matchform.sources.tables import require_columns


def _with_parsed_date(lines: DataFrame) -> DataFrame:
    require_columns(lines, ("row_id", *MATCH_KEY, *SCORE_COLUMNS), "the result lines")
    return lines.withColumn(
        "match_date", prevent_inlining(parse_match_date(F.col("match_date")))
    )


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a line must satisfy, keyed by rejection reason, in order of precedence."""
    return {
        "unplayed": is_played(),
        "bad_date": F.col("match_date").isNotNull(),
        "bad_goals": has_plausible_goals(),
        "bad_teams": F.expr("home_team IS DISTINCT FROM away_team"),
    }


def filter_valid_lines(
    lines: DataFrame, details: Sequence[str] = COMPETITION_COLUMNS
) -> DataFrame:
    """Return the valid lines for played matches, with parsed dates. Supports streaming DataFrames.

    One null team is allowed, since the match still counts for the other. The result code is not validated.
    Columns in `details` are kept if present in the input.
    """
    valid = _with_parsed_date(lines)
    for rule in _validation_rules().values():
        valid = valid.filter(rule)
    return valid.select(
        "row_id",
        *(name for name in details if name in lines.columns),
        *MATCH_KEY,
        *SCORE_COLUMNS,
    )


def clean_matches(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Deduplicate valid lines, keeping the most recently loaded line for each played match.

    The output is clustered by team pair, which reduces the size of later shuffles of the stored result.
    `n_lines` is an approximate row count used to size the tasks. If omitted, the lines are counted.
    """
    partitioned = repartition_by_pair(
        filter_valid_lines(lines), n_rows=lines.count() if n_lines is None else n_lines
    )
    return get_latest_per_key(
        partitioned, (PAIR_KEY, *MATCH_KEY), F.col("row_id")
    ).drop(PAIR_KEY)


def changed_matches(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the latest `incoming` line per match, unless an `existing` line supersedes it.

    Expects the output of `filter_valid_lines`. ``is_new`` distinguishes inserts from updates.
    An unknown result code becomes null.
    """
    # Encode the result as an integer: with only numeric buffers, Spark uses hash rather than sort aggregation.
    result_index = F.array_position(F.lit(list(OUTCOMES)), F.col("ftr")).cast("int")
    lines = incoming.withColumns({"result_no": result_index, "is_new": F.lit(1)}).drop(
        "ftr"
    )
    if existing is not None:
        lines = lines.unionByName(
            existing.selectExpr("row_id", *MATCH_KEY, "0 AS is_new"),
            allowMissingColumns=True,
        )
    latest_exprs = (
        f"max_by({name}, row_id) AS {name}" for name in ("fthg", "ftag", "result_no")
    )
    return (
        repartition_by_pair(lines)
        .groupBy(PAIR_KEY, *MATCH_KEY)
        .agg(
            *map(
                F.expr,
                ("max(row_id) AS row_id", "min(is_new) = 1 AS is_new", *latest_exprs),
            )
        )
        .filter("is_new OR result_no IS NOT NULL")
        .sortWithinPartitions(PAIR_KEY)
        .withColumn("ftr", F.get(F.lit(list(OUTCOMES)), F.col("result_no") - 1))
        .drop(PAIR_KEY, "result_no")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `clean_matches` drops, unchanged, with ``reason`` and ``kept_row_id`` added.

    A valid line superseded by a later one is marked ``repeated`` if their scores match, otherwise ``corrected``.
    """
    duplicate_keys = (
        filter_valid_lines(lines)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.max("row_id").alias("kept_row_id"),
            F.max_by(F.struct(*SCORE_COLUMNS), "row_id").alias("kept_score"),
        )
        .filter("n_lines > 1")
    )
    validation_error = F.coalesce(
        *(F.when(~rule, reason) for reason, rule in _validation_rules().items())
    )
    validated = _with_parsed_date(
        lines.withColumn("date_text", F.col("match_date"))
    ).withColumn("fault", validation_error)
    duplicate_reason = F.when(
        F.struct(*SCORE_COLUMNS) == F.col("kept_score"), "repeated"
    ).otherwise("corrected")
    return (
        null_safe_join(validated, duplicate_keys, MATCH_KEY)
        .filter("fault IS NOT NULL OR row_id < kept_row_id")
        .withColumns(
            {
                "match_date": F.col("date_text"),
                "reason": F.coalesce("fault", duplicate_reason),
                "kept_row_id": F.when(F.col("fault").isNull(), F.col("kept_row_id")),
            }
        )
        .select(*lines.columns, "reason", "kept_row_id")
    )


def listed_fixtures(lines: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Return the distinct fixtures listed without a score, dropping any with a null in the match key or `details`."""
    unplayed = lines.filter("fthg IS NULL AND ftag IS NULL AND ftr IS NULL").filter(
        has_distinct_teams()
    )
    return _with_parsed_date(unplayed).select(*MATCH_KEY, *details).dropna().distinct()


def upcoming_fixtures(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Filter `listed_fixtures` to those where neither team has played on or after the fixture date."""
    last_played = (
        matches.select(F.explode(F.array(*TEAM_COLUMNS)).alias("team"), "match_date")
        .groupBy("team")
        .agg(F.max("match_date").alias("last_played"))
    )
    for team_column in TEAM_COLUMNS:
        joined = null_safe_join(
            fixtures, last_played.withColumnRenamed("team", team_column), [team_column]
        )
        fixtures = joined.filter(
            "last_played IS NULL OR last_played < match_date"
        ).drop("last_played")
    return fixtures


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. A retry repeats the whole row, so a plain distinct is enough."""
    return requests.select("request_id", *TEAM_COLUMNS).distinct()
