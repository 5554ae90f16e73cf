"""Test helpers for building small DataFrames and comparing results."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from matchform.operators.cleaning import clean_matches
from matchform.sources.scratch import materialize
from tests import made_up


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in made_up.SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def create_input_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(made_up.table(table_name, rows))


def create_match_df(spark, matches: list[dict]) -> DataFrame:
    """Create a cleaned, materialized DataFrame of the given matches."""
    return materialize(
        clean_matches(
            create_input_df(spark, "match_results", made_up.to_result_lines(matches))
        )
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a data directory. Unspecified tables are written empty."""
    return made_up.write_tables(
        data_dir,
        {name: made_up.table(name, tables.get(name, [])) for name in made_up.SCHEMAS},
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan, after adaptive query execution, of an already collected DataFrame."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_and_get_plan(df: DataFrame) -> str:
    """Collect the DataFrame and return its executed plan."""
    df.collect()
    return get_executed_plan(df)


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Collect the DataFrame and return the approximate row count of each shuffle in the final plan."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(row_count))
        for row_count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def sort_rows(rows):
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(map(tuple, rows), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
                for v in expected_row
            )
