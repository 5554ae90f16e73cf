"""Streaming job that incrementally updates each team's current form as result lines arrive.

Each team's row stores its last five home and five away matches alongside the totals. Matches are never deleted, so
these ten and the new lines are enough to recompute the totals: a late or corrected match outside them has no effect.

Previously seen matches are stored in a separate table rather than in streaming state, so no executor holds the history.
Both tables record how many batches they have applied, so replaying an interrupted batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.cleaning import changed_matches, filter_valid_lines
from matchform.operators.form import update_current_form
from matchform.operators.sieve import BloomFilter
from matchform.schema import MATCH_KEY, TEAM_COLUMNS
from matchform.sources.stored import StoredTable
from matchform.streaming.runner import RunningJob, start_writing

TEAM_PARTITIONS = 16
# Once a batch reaches this fraction of the history, a Bloom filter on its matches costs about as much as it saves.
_TEAM_FILTER_THRESHOLD = 0.25


def _team_partition() -> Column:
    return F.pmod(F.xxhash64("team"), F.lit(TEAM_PARTITIONS))


def start_team_form_stream(
    lines: DataFrame, work_folder: str, every: str | None = None
) -> RunningJob:
    """Maintain each team's current form, and the recent matches it is computed from, in ``team_form``."""
    form_table = StoredTable(
        lines.sparkSession, f"{work_folder}/team_form", ["team"], _team_partition
    )
    history_table = StoredTable(
        lines.sparkSession, f"{form_table.folder}/matches", MATCH_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_pending(history_table, batch_id):
            changes = changed_matches(
                batch_df, _read_stored_lines(history_table, batch_df)
            )
            history_table.upsert(
                changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id + 1,
            )
        if _is_batch_pending(form_table, batch_id):
            changes = history_table.revisions().filter(F.col("batch_id") == batch_id)
            form_table.upsert(
                update_current_form(changes, _read_stored_form(form_table, changes)),
                batch_id + 1,
            )

    return RunningJob(
        [
            start_writing(
                filter_valid_lines(lines, details=()), form_table, every, upsert_batch
            )
        ],
        form_table,
    )


def _is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    return not table.exists() or table.source_version() != batch_id + 1


def _read_stored_lines(
    history_table: StoredTable, batch_df: DataFrame
) -> DataFrame | None:
    """Read the stored lines for the matches in a batch. The result may include other matches."""
    if not history_table.exists():
        return None
    n_batch_rows = batch_df.count()
    if n_batch_rows >= _TEAM_FILTER_THRESHOLD * history_table.rows_written():
        return history_table.revisions()
    return BloomFilter(batch_df, MATCH_KEY, n_batch_rows).narrow(
        history_table.revisions()
    )


def _read_stored_form(form_table: StoredTable, matches: DataFrame) -> DataFrame | None:
    """Read the stored form of at least the teams in `matches`. Filtering is only worthwhile for few matches."""
    if not form_table.exists():
        return None
    if matches.count() >= form_table.rows_written():
        return form_table.read()
    return form_table.candidates(
        matches.select(F.explode(F.array(*TEAM_COLUMNS)).alias("team"))
    )
