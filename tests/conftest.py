import os
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from matchform.plans import inputs
from matchform.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs never repay the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Far from UTC on purpose: no result may depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("matchform-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Changes session settings for one test."""
    before = {}

    def change(values):
        for key, value in values.items():
            before.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch):
    """The physical plans of everything that is written during a test, intermediate results included."""
    plans, start = [], DataFrameWriter.__init__

    def start_and_record(writer, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        start(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", start_and_record)
    return plans


@pytest.fixture
def scalable_plans(written_plans):
    """Fails a test in which a written plan, or one added to this list, has a cross join or row-wise Python."""
    yield written_plans
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(written_plans)
    )


@pytest.fixture(scope="session", autouse=True)
def shared_inputs():
    """Builds each read-only input table once for all tests, and not once for every query."""

    def remembered(build):
        once = cache(build)
        return lambda spark, data_dir, keep=(): once(spark, data_dir, tuple(keep))

    with pytest.MonkeyPatch.context() as patch:
        for build in (inputs.stored_matches, inputs.stored_features):
            patch.setattr(inputs, build.__name__, remembered(build))
        yield


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """A data folder of small invented tables, odd rows included."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("made_up"), made_up.generate_tables()
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory):
    """The smallest sample tables, plus the invented rows and a placeholder team that plays a third of all matches."""
    samples = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = {
        name: pa.concat_tables(
            [pq.read_table(samples / f"{name}.parquet").cast(table.schema), table]
        )
        for name, table in made_up.generate_tables(placeholder_matches=2_700).items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("mixed"), tables)
