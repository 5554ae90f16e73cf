"""Tests that jobs tolerate placeholder dates in years 1 and 10000, which can't be passed to Spark as Python dates."""

import pyarrow as pa
import pytest

from matchform.plans import forecasts
from tests import made_up
from tests.helpers import assert_same_rows, connect_duckdb

# 0001-01-01 and 10000-01-01 as days since the Unix epoch.
OUT_OF_RANGE_EPOCH_DAYS = [-719_162, 2_932_897]


@pytest.fixture(scope="module")
def far_dir(tmp_path_factory):
    tables = made_up.generate_tables()
    for name in ("result_updates", "outside_forecasts"):
        columns = dict(zip(tables[name].column_names, tables[name][:2].columns))
        columns |= {
            side: tables["result_updates"][side][:2]
            for side in ("home_team", "away_team")
        }
        columns |= {
            tables[name].column_names[0]: [1, 2],
            "match_date": pa.array(OUT_OF_RANGE_EPOCH_DAYS, pa.date32()),
        }
        tables[name] = pa.concat_tables(
            [tables[name], pa.table(columns, tables[name].schema)]
        )
    return made_up.write_tables(tmp_path_factory.mktemp("far"), tables)


def to_rows_with_epoch_days(table):
    return zip(
        *(
            (
                column.cast(pa.int32()) if column.type == pa.date32() else column
            ).to_pylist()
            for column in table
        )
    )


def test_out_of_range_forecast_dates_do_not_affect_error_quantiles(
    spark, far_dir, made_up_dir
):
    assert_same_rows(
        *(
            forecasts.approx_goal_error_quantiles(spark, data_dir)
            for data_dir in (far_dir, made_up_dir)
        )
    )
