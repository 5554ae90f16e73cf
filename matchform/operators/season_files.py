"""Parsing of season CSV files into DataFrames. Each file is parsed in the JVM using its own header.

``files`` has one row per file with ``file_name`` and ``file_text``; it may come from a batch or streaming read of
a raw folder, or from an archive table.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.dates import parse_match_date, to_utc_date
from matchform.functions.text import (
    parse_csv_cell,
    prevent_inlining,
    parse_goals,
    split_csv_line,
    unquote,
)
from matchform.operators.keyed import null_safe_join, get_latest_per_key
from matchform.operators.pieces import CHUNK_ID, drop_overlap, split_with_overlap
from matchform.schema import COMPETITION_COLUMNS, MATCH_KEY, SCORE_COLUMNS
from matchform.sources.raw_folder import SEASON_FILE_PATTERN, is_readable_file_name
from matchform.sources.scratch import materialize

# Header names required in a season file, in the order of MATCH_KEY and SCORE_COLUMNS.
REQUIRED_HEADERS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")
# The ``verdict`` values from `parse_season_lines` that mark a file or line as rejected.
REJECTION_REASONS = ("missing_columns", "bad_date", "bad_goals")
HAS_VALID_MATCH_KEY = "match_date IS NOT NULL AND home_team IS DISTINCT FROM away_team"


def _with_header(files: DataFrame, pattern: str) -> DataFrame:
    """Filter files by the glob `pattern` and split their text into ``header`` names and ``lines``."""
    name_regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    lines = F.split(F.regexp_replace("file_text", r"\A\uFEFF", ""), r"\r?\n")
    return (
        files.filter(F.col("file_name").rlike(rf"(?s)\A{name_regex}\z"))
        .withColumn("lines", lines)
        .withColumn("header", F.transform(split_csv_line(F.col("lines")[0]), unquote))
        .drop("file_text")
    )


def parse_season_lines(
    files: DataFrame, pattern: str = SEASON_FILE_PATTERN
) -> DataFrame:
    """Parse each data line into typed match columns, with the file's metadata and a validation ``verdict``.

    ``verdict`` is ``loaded``, ``blank``, ``unplayed`` or one of `REJECTION_REASONS`. A file with a missing required
    column or no data lines produces a single row. ``detail`` holds the missing column names or the rejected line.
    """
    metadata_cols = [name for name in files.columns if name != "file_text"]
    header_positions = {
        f"{name}_at": F.array_position("header", name).cast("int")
        for name in REQUIRED_HEADERS
    }
    missing_headers_sql = ", ".join(
        f"if({name}_at = 0, '{name}', NULL)" for name in REQUIRED_HEADERS
    )
    cells = (
        _with_header(files, pattern)
        .withColumns(header_positions)
        .withColumn(
            "lacking", F.expr(f"nullif(concat_ws(',', {missing_headers_sql}), '')")
        )
        .selectExpr(
            *metadata_cols,
            *header_positions,
            "lacking",
            "posexplode_outer(if(lacking IS NULL, slice(lines, 2, size(lines)), NULL)) AS (offset, line)",
        )
        .withColumn("cells", split_csv_line(F.col("line")))
        .withColumns(
            {
                f"{name}_cell": F.expr(f"get(cells, {name}_at - 1)")
                for name in REQUIRED_HEADERS
            }
        )
        .withColumns(
            {
                f"{name}_cell": parse_csv_cell(F.col(f"{name}_cell"))
                for name in REQUIRED_HEADERS
            }
        )
    )
    typed = cells.withColumns(
        {
            "match_date": parse_match_date(F.col("Date_cell")),
            "home_team": F.col("HomeTeam_cell"),
            "away_team": F.col("AwayTeam_cell"),
            "fthg": parse_goals(F.col("FTHG_cell")),
            "ftag": parse_goals(F.col("FTAG_cell")),
            "ftr": F.col("FTR_cell"),
        }
    )
    verdict = F.expr("""CASE WHEN lacking IS NOT NULL THEN 'missing_columns'
                WHEN line IS NULL OR line = '' THEN 'blank'
                WHEN FTHG_cell IS NULL OR FTAG_cell IS NULL OR ftr IS NULL THEN 'unplayed'
                WHEN Date_cell IS NOT NULL AND match_date IS NULL THEN 'bad_date'
                WHEN fthg IS NULL OR ftag IS NULL THEN 'bad_goals'
                ELSE 'loaded' END AS verdict""")
    return typed.withColumn(
        "parsed", prevent_inlining(F.struct(*MATCH_KEY, *SCORE_COLUMNS, verdict))
    ).select(
        *metadata_cols,
        F.expr("coalesce(offset + 2, 1) AS line_no"),
        "parsed.*",
        F.when(
            F.col("parsed.verdict").isin(*REJECTION_REASONS),
            F.coalesce("lacking", "line"),
        ).alias("detail"),
    )


def loaded_lines(lines: DataFrame) -> DataFrame:
    """Filter `parse_season_lines` output to played matches. Duplicates, null teams and null dates are kept."""
    return lines.filter("verdict = 'loaded'").drop("line_no", "verdict", "detail")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Filter `parse_season_lines` output to rejected files and lines, with the rejection reason."""
    rejected = lines.filter(F.col("verdict").isin(*REJECTION_REASONS))
    return rejected.selectExpr("file_name", "line_no", "verdict AS reason", "detail")


def rejected_files(skipped_files: DataFrame) -> DataFrame:
    """Build rows in the `rejected_lines` schema for files that scans skip: empty files and invalid file names."""
    is_empty = is_readable_file_name(F.col("file_name"))
    return skipped_files.select(
        "file_name",
        F.lit(1).alias("line_no"),
        F.when(is_empty, "missing_columns").otherwise("bad_file_name").alias("reason"),
        F.when(is_empty, ",".join(REQUIRED_HEADERS))
        .otherwise("a name must have no colon")
        .alias("detail"),
    )


def download_order() -> Column:
    """Return the sort key for deduplicating a match's rows. The row with the highest value is kept."""
    return F.struct("downloaded_at", "file_name", *SCORE_COLUMNS)


def deduplicate_matches(loaded: DataFrame) -> DataFrame:
    """Deduplicate `loaded_lines` output to one row per valid match key, keeping the latest download."""
    return get_latest_per_key(
        loaded.filter(HAS_VALID_MATCH_KEY), MATCH_KEY, download_order()
    )


def dataset_register(files: DataFrame, pattern: str = SEASON_FILE_PATTERN) -> DataFrame:
    """Return each file's provenance, load status, line counts and match date range."""

    def if_loaded(count: Column) -> Column:
        return F.when(F.bool_and(F.col("verdict") != "missing_columns"), count)

    verdict = F.col("verdict")
    count_conditions = {
        "n_lines": verdict != "blank",
        "n_unplayed": verdict == "unplayed",
        "n_rejected": verdict.isin(*REJECTION_REASONS),
        "n_loaded": verdict == "loaded",
    }
    load_stats = (
        parse_season_lines(files.select("file_name", "file_text"), pattern)
        .groupBy("file_name")
        .agg(
            F.expr(
                "max(if(verdict = 'missing_columns', detail, NULL)) AS missing_columns"
            ),
            *(
                if_loaded(F.count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.expr("min(if(verdict = 'loaded', match_date, NULL)) AS first_date"),
            F.expr("max(if(verdict = 'loaded', match_date, NULL)) AS last_date"),
        )
    )
    status = (
        F.when(F.col("n_lines").isNotNull(), "loaded")
        .when(F.col("missing_columns").isNotNull(), "rejected")
        .otherwise("ignored")
    )
    return files.join(load_stats, "file_name", "left").select(
        "file_name",
        "source_site",
        *COMPETITION_COLUMNS,
        to_utc_date(F.col("downloaded_at")).alias("download_date"),
        status.alias("status"),
        *load_stats.columns[1:],
    )


def header_drift(files: DataFrame, pattern: str = SEASON_FILE_PATTERN) -> DataFrame:
    """Report schema drift: the file count and position range of each header name per season."""
    with_header = _with_header(files, pattern)
    totals = with_header.groupBy("season").agg(F.count("*").alias("season_files"))
    position = F.expr("int(array_position(header, column_name))")
    column_stats = (
        with_header.selectExpr(
            "season",
            "header",
            "explode(array_remove(array_distinct(header), '')) AS column_name",
        )
        .groupBy("season", "column_name")
        .agg(
            F.count("*").alias("n_files"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    return null_safe_join(column_stats, totals, ["season"]).select(
        "season",
        "column_name",
        "n_files",
        F.expr("n_files / season_files AS file_share"),
        "min_position",
        "max_position",
        F.col("column_name").isin(*REQUIRED_HEADERS).alias("is_required"),
    )


def download_changes(files: DataFrame, pattern: str = SEASON_FILE_PATTERN) -> DataFrame:
    """Return results added, changed or removed between consecutive downloads of a division's season."""
    keys = ("division", "season")
    season_files = files.dropna(subset=keys).select(
        "file_name", *keys, "downloaded_at", "file_text"
    )
    loaded = materialize(loaded_lines(parse_season_lines(season_files, pattern)))

    sort_key = F.struct("downloaded_at", "file_name")
    downloads = split_with_overlap(
        loaded.select(*keys, "downloaded_at", "file_name").distinct(), keys, sort_key, 1
    )
    previous_file = F.lag("file_name").over(
        Window.partitionBy(*keys, CHUNK_ID).orderBy(sort_key)
    )
    comparisons = drop_overlap(
        downloads.withColumn("previous_file", previous_file)
    ).filter("previous_file IS NOT NULL")
    # A file's lines join to at most two comparisons: as the new version in its own and the old version in the next.
    sources = comparisons.selectExpr(
        "file_name",
        "previous_file",
        "explode(array(file_name, previous_file)) AS source",
    )

    keyed_lines = loaded.dropna(subset=MATCH_KEY).select(
        F.col("file_name").alias("source"), *MATCH_KEY, *SCORE_COLUMNS
    )
    scores = (
        null_safe_join(keyed_lines, sources, ["source"], "inner")
        .groupBy("file_name", "previous_file", *MATCH_KEY)
        .agg(
            F.max(
                F.when(F.expr("source = previous_file"), F.struct(*SCORE_COLUMNS))
            ).alias("old"),
            F.max(F.when(F.expr("source = file_name"), F.struct(*SCORE_COLUMNS))).alias(
                "new"
            ),
        )
    )
    return scores.filter("old IS DISTINCT FROM new").selectExpr(
        "file_name",
        "previous_file",
        *MATCH_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{version}.{name} AS {version}_{name}"
            for version in ("old", "new")
            for name in SCORE_COLUMNS
        ),
    )
