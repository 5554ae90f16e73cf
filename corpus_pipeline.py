"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from matchform.llm.decontamination import drop_contaminated
from matchform.llm.near_duplicates import drop_near_duplicates
from matchform.llm.pii import mask_pii
from matchform.llm.quality import drop_low_quality
from matchform.llm.queries import summarise_tokenization
from matchform.sources.scratch import Steps, materialize
from matchform.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Rows without words or an id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and update ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_pii(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text. Null text produces no ids."""
    return summarise_tokenization(docs, "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Steps() as steps:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, steps.keep(stage(spark, docs, sf_dir))
            steps.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
