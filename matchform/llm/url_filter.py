"""Filter URLs with allowlists and blocklists of any size.

Reversing a host's labels makes its key a prefix of its subdomains' keys. One range join then matches each URL
to rules for its host or parent domains, and a second matches the path prefixes under those hosts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import split_by_keys
from matchform.llm.prefix_join import prefix_join
from matchform.sources.scratch import Steps, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the URL's. The longest
    match takes precedence; ties prefer the longer host, then blocking. Unmatched URLs get the `default` verdict.

    A null URL or one without ``://`` has an empty host and path. Duplicate rows and null ids are evaluated
    normally. A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.
    """
    with Steps() as steps:
        urls_df = steps.keep(
            pages_df.select(
                F.monotonically_increasing_id().alias("row_no"),
                "page_id",
                *_extract_host_and_path()
            )
        )
        valid_rules_df = steps.keep(_normalise_rules(rules_df))
        host_matches_df = prefix_join(
            urls_df.select(
                _reverse_host_key(F.col("host")).alias("key"), "row_no", "path"
            ),
            steps.keep(
                valid_rules_df.selectExpr("host_key AS key", "host_key").distinct()
            ),
        )
        path_key = F.concat_ws("/", "host_key", "path").alias("key")
        path_matches_df = prefix_join(
            steps.keep(host_matches_df.select(path_key, "row_no")),
            valid_rules_df.select(path_key, "ranked"),
        )
        best_matches_df = path_matches_df.groupBy("row_no").agg(
            F.max("ranked").alias("winner")
        )
        verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
        joined_df = urls_df.join(best_matches_df, "row_no", "left")
        return materialize(
            joined_df.select("page_id", "host", "path", "winner.rule", verdict)
        )


def drop_blocked(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages allowed by `apply_url_rules`, preserving all columns."""
    blocked_df = apply_url_rules(pages_df, rules_df, default).filter(
        F.col("verdict") == BLOCK
    )
    blocked_keys_df = blocked_df.select(
        "page_id", F.xxhash64("host", "path").alias("address")
    ).distinct()
    _, allowed_df = split_by_keys(
        pages_df,
        blocked_keys_df,
        "page_id",
        F.xxhash64(*_extract_host_and_path()).alias("address"),
    )
    return allowed_df


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _reverse_host_key(host: Column) -> Column:
    """Convert ``example.net`` to ``net.example.``. The trailing dot prevents a prefix match on ``examples.net``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalise_rules(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(F.col("host")).alias("host")
    path = F.coalesce("path", F.lit("")).alias("path")
    deduplicated_df = valid_df.groupBy(host, path).agg(
        F.max("verdict").alias("verdict")
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated_df.select(
        _reverse_host_key(F.col("host")).alias("host_key"),
        "path",
        priority.alias("ranked"),
    )
