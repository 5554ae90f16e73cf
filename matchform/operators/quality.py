"""Data quality checks for match history issues that pass cleaning but distort form."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.matches import (
    has_known_result,
    match_sort_key,
    result_from_score,
    split_name,
)
from matchform.functions.text import normalise_name
from matchform.operators.form import team_matches
from matchform.operators.keyed import null_safe_join
from matchform.schema import SPLIT_DATE
from matchform.sources.scratch import materialize


def result_code_conflicts(matches: DataFrame) -> DataFrame:
    """Return matches whose result code is unknown or inconsistent with the score."""
    problem = F.when(has_known_result(), "contradicts_score").otherwise("unknown_code")
    checked = matches.withColumns(
        {"derived_result": result_from_score(), "problem": problem}
    )
    return checked.filter("ftr <> derived_result")


def same_day_clashes(matches: DataFrame) -> DataFrame:
    """Return teams with multiple matches on one date, whose form may leak a result not known at kickoff."""
    return (
        team_matches(matches)
        .groupBy("team", "match_date")
        .agg(
            F.count("*").alias("n_matches"),
            F.sum("is_home").alias("n_home"),
            F.min_by("row_id", match_sort_key()).alias("first_row_id"),
            F.max_by("row_id", match_sort_key()).alias("last_row_id"),
        )
        .filter("n_matches > 1")
    )


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Return team names that differ only in case or whitespace, with the most frequent variant as ``usual_name``."""
    match_counts = (
        team_matches(matches).groupBy("team").agg(F.count("*").alias("n_matches"))
    )
    spellings = materialize(
        match_counts.withColumn("folded", normalise_name(F.col("team")))
    )
    duplicates = (
        spellings.groupBy("folded")
        .agg(
            F.expr("min_by(team, struct(-n_matches, team)) AS usual_name"),
            F.count("*").alias("n_spellings"),
        )
        .filter("n_spellings > 1")
    )
    return null_safe_join(spellings, duplicates, ["folded"], "inner").select(
        "team", "usual_name", "n_matches", "n_spellings"
    )


def dataset_counts(
    lines: DataFrame,
    matches: DataFrame,
    features: DataFrame,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Count rows per league at each pipeline stage, from raw lines to the training and test sets."""
    stages = (
        lines.select("league", F.lit("raw").alias("stage"))
        .union(matches.select("league", F.lit("clean")))
        .union(features.select("league", split_name(split_date)))
    )
    counts = (
        F.expr(f"count_if(stage = '{stage}') AS n_{stage}")
        for stage in ("raw", "clean", "train", "test")
    )
    return (
        stages.groupBy("league")
        .agg(*counts)
        .selectExpr(
            "league",
            "n_raw",
            "n_clean",
            "n_train + n_test AS n_features",
            "n_train",
            "n_test",
        )
    )
