"""Tests that looking up or upserting a few keys does not shuffle an entire large table."""

from matchform.operators.sieve import bloom_semi_join
from matchform.sources.stored import StoredTable
from matchform.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_shuffle_row_counts


def test_read_and_lookup_after_upsert_shuffle_few_rows(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("string(id) AS team", "id AS points")
    table = StoredTable(spark, str(tmp_path), ["team"]).replace(df)
    table.upsert(df.filter("points < 50").selectExpr("team", "-points AS points"))
    matched_df = table.look_up(df.filter("points IN (49, 50)"))

    assert (
        max(
            collect_shuffle_row_counts(table.read())
            + collect_shuffle_row_counts(matched_df)
        )
        < 500
    )
    assert_same_rows(matched_df, [("49", -49), ("50", 50)])


def test_bloom_semi_join_handles_null_keys_and_mismatched_key_types(spark):
    df = spark.range(1_000).selectExpr("nullif(id, 0) AS id")

    assert_same_rows(
        bloom_semi_join(
            df, create_local_dataframe(spark, [(None,), (7,), (7,)], "id int"), ["id"]
        ),
        [(None,), (7,)],
    )
