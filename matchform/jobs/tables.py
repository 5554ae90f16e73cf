"""Definitions of the stored tables shared between jobs."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matchform.functions.dates import season_year
from matchform.schema import FEATURE_TABLE_SCHEMA, MATCH_KEY
from matchform.sources.stored import StoredTable

# Only placeholder dates fall outside this range; they are clamped to the first or last partition.
FIRST_SEASON, LAST_SEASON = 1990, 2100


def season_partition() -> Column:
    """Return a match's partition value: the start year of its season."""
    return F.least(
        F.greatest(season_year(F.col("match_date")), F.lit(FIRST_SEASON)),
        F.lit(LAST_SEASON),
    )


def match_table(
    spark: SparkSession, folder: str, by_season: bool = True
) -> StoredTable:
    """Return a table with one row per match or fixture.

    With `by_season`, it is partitioned so that updates read only the affected seasons. Otherwise all matches between
    two teams are co-located, which reduces file and shuffle sizes. The layout is transparent to readers.
    """
    return StoredTable(
        spark, folder, MATCH_KEY, season_partition if by_season else None
    )


def feature_table(
    spark: SparkSession, folder: str, by_season: bool = True
) -> StoredTable:
    """Return the table of matches and their eight form sums, stored as Parquet or CSV with the `match_table` layout."""
    return StoredTable(
        spark,
        folder,
        MATCH_KEY,
        season_partition if by_season else None,
        FEATURE_TABLE_SCHEMA,
    )
