"""Named corpus queries. Each runs one operator with its production settings on a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import pii_candidates, secret_scan
from matchform.llm.bpe import encode_documents
from matchform.llm.codec import get_tokenizer_path
from matchform.llm.decontamination import build_contamination_report
from matchform.llm.licences import scan_licences
from matchform.llm.near_duplicates import cluster_near_duplicates
from matchform.llm.pii import find_pii
from matchform.llm.quality import build_quality_report
from matchform.llm.repeats import remove_repeated_passages
from matchform.llm.spans import summarise_spans
from matchform.llm.token_shards import read_token_shards, write_token_shards
from matchform.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from matchform.sources.scratch import new_scratch_path
from matchform.sources.tables import read_table, create_local_dataframe

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is retained after deduplication."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(
        docs, shard_dir, get_tokenizer_path(WORD_VOCABULARY), END_OF_DOCUMENT_ID
    )
    shards_df = read_token_shards(spark, shard_dir, packed=True)
    return shards_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return summarise_tokenization(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the credential spans detected in each document."""
    return summarise_spans(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes all rules."""
    return build_quality_report(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark passage."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the IDs of the matching sentences."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("family").isNotNull().alias("has_licence"),
        "family",
        *(F.array_join(name, ",").alias(name) for name in ("licences", "sentence_ids")),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated and removed word counts, removed spans and a digest of the remaining text."""

    def count_words(spans_col: str) -> Column:
        return F.aggregate(
            spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
        )

    removed_ranges = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeat"),
        count_words("repeated").alias("n_repeated_words"),
        count_words("removed").alias("n_removed_words"),
        F.array_join(removed_ranges, ",").alias("removed_spans"),
        F.sha2("text", 256).alias("remaining_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII spans detected in each document."""
    return summarise_spans(
        find_pii(read_table(spark, data_dir, "documents")), pii_candidates.BASE_KINDS
    )


def summarise_tokenization(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's byte-level token count, digests of its token IDs and decoded text, and `extra_columns`."""
    return encode_documents(
        docs,
        get_tokenizer_path(BYTE_VOCABULARY),
        ["packed_ids", "decoded", *extra_columns],
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_columns,
    )
