import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_bpe import reference_token_ids

BENCHMARK_ITEM = generate_text("item", 30)
# The email address is synthetic test data.
ROWS = [
    (1, generate_text(1, 100).upper().replace("É", "é").replace("Ö", "ö")),
    (2, generate_text(1, 100)),
    (3, generate_text(1, 98)),
    (4, f"{generate_text(4, 50)} {BENCHMARK_ITEM}"),
    (5, f"{generate_text(5, 50)} kim@example.com"),
    (6, "too short"),
    (7, None),
]


def write_data_folder(data_dir, rows):
    for name, id_column, table_rows in (
        ("documents", "doc_id", rows),
        ("benchmark", "item_id", [(0, BENCHMARK_ITEM)]),
    ):
        schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, ROWS))

    expected = {
        2: reference_token_ids(generate_text(1, 100)),
        5: reference_token_ids(f"{generate_text(5, 50)} [EMAIL]"),
    }
    assert {row.doc_id: row.ids for row in encoded_df.collect()} == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    ("stage_no", "n_dropped"), [(0, 7), (1, 1), (2, 0), (3, 0), (4, 0)]
)
def test_each_stage_handles_edge_cases_and_output_is_writable(
    spark, tmp_path, stage_no, n_dropped
):
    docs_df, (_, stage) = (
        create_documents_df(spark, EDGE_CASE_ROWS),
        corpus_pipeline.STAGES[stage_no],
    )

    stage(spark, docs_df, write_data_folder(tmp_path, [])).write.parquet(
        str(tmp_path / "written")
    )

    output_df = spark.read.parquet(str(tmp_path / "written"))
    assert output_df.count() == len(EDGE_CASE_ROWS) - n_dropped
    assert output_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode
