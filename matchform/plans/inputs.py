"""Common input tables for the queries, rebuilt from a data directory on each call.

Of league, division and season, only the columns listed in `keep` are read and passed downstream. Tables are
partitioned by season only for queries that go on to update them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.results import store_clean_matches, store_match_features
from matchform.jobs.tables import feature_table
from matchform.jobs.training import Market, read_training_set, train_for_scoring
from matchform.operators.cleaning import clean_matches, deduplicate_requests
from matchform.operators.form import match_features
from matchform.schema import COMPETITION_COLUMNS
from matchform.sources.scratch import new_scratch_path
from matchform.sources.tables import read_table


class Folders(NamedTuple):
    """Directories where a query's jobs store the match table, the feature table and the models."""

    matches: str
    features: str
    models: str


def read_result_lines(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the raw match result records."""
    raw_df = read_table(spark, data_dir, "match_results")
    return raw_df.drop(*(name for name in COMPETITION_COLUMNS if name not in keep))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixture requests and deduplicate retries."""
    return deduplicate_requests(read_table(spark, data_dir, "fixture_requests"))


def matches(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return the clean matches without materializing them, for queries that read them once."""
    return clean_matches(read_result_lines(spark, data_dir, keep))


def stored_matches(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize and return the clean matches, for queries that read them several times."""
    return store_clean_matches(
        read_result_lines(spark, data_dir, keep),
        new_scratch_path(spark, "matches"),
        by_season=False,
    )


def features(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return the feature table without materializing it, for queries that read it once."""
    return match_features(stored_matches(spark, data_dir, keep))


def stored_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize and return the feature table, for queries that read it several times."""
    return feature_table(spark, prepare_folders(spark, data_dir, keep).features).read()


def prepare_folders(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    by_season: bool = False,
) -> Folders:
    """Write the match and feature tables to new scratch directories and return the paths. No models are trained."""
    folders = Folders(*(new_scratch_path(spark, name) for name in Folders._fields))
    store_clean_matches(
        read_result_lines(spark, data_dir, keep), folders.matches, by_season
    )
    store_match_features(spark, folders.matches, folders.features, by_season)
    return folders


def prepare_trained_folders(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[Market] = (),
    by_season: bool = False,
) -> Folders:
    """Run `prepare_folders`, then train and save the winner and goals models and the models for `markets`."""
    folders = prepare_folders(spark, data_dir, by_season=by_season)
    train_for_scoring(
        read_training_set(spark, folders.features), folders.models, markets
    )
    return folders
