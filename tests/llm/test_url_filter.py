import random
import re
from collections import Counter

import duckdb

from matchform.llm import prefix_join, queries, statements
from matchform.llm.url_filter import RULE_SCHEMA, drop_blocked, apply_url_rules
from matchform.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, sample_dir


def create_pages_df(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string").selectExpr(
        "*", "1 AS host", "2 AS row_no", "3 AS row"
    )


def reference_url_decision(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in host_rules
        if path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_example_urls_get_expected_decisions(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/x?a=/de/": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/#top": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://example.com/de/?u=ftp://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/\n"
        + "x" * 100_000: ("É.org", "/fr/\n" + "x" * 100_000, "org/fr/", "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "com", ""),
        (None, "org", None),
    ]
    rules_df = create_local_dataframe(
        spark, [*queries.URL_RULES, *invalid_rules], RULE_SCHEMA
    )
    pages_df = create_pages_df(spark, [(1, url) for url in cases])

    assert to_multiset(
        apply_url_rules(pages_df, rules_df).drop("page_id")
    ) == to_multiset(cases.values())
    assert to_multiset(drop_blocked(pages_df, rules_df)) == to_multiset(
        (1, url, 1, 2, 3) for url in cases if cases[url][3] == "allow"
    )


def test_nested_and_tied_rules_match_brute_force_across_range_partitions(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(3)

    def generate_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "😀", "\uffee"], k=rng.randint(1, 3))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/."], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(400)
    ]
    rows = [(n, f"http://{generate_host()}{generate_path()}") for n in range(2_000)] + [
        (None, "http://a.ab/x")
    ] * 1_000

    decisions_df = apply_url_rules(
        create_pages_df(spark, rows), create_local_dataframe(spark, rules, RULE_SCHEMA)
    )

    assert to_multiset(decisions_df) == to_multiset(
        reference_url_decision(*row, rules) for row in rows
    )


def test_hot_key_is_split_across_range_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id AS row_no"
    )

    boundaries = prefix_join._sample_range_boundaries(skewed_df, 30)

    assert (
        max(
            Counter(
                prefix_join._assign_ranges(boundaries, *row)[0]
                for row in skewed_df.collect()
            ).values()
        )
        < 600
    )


def test_empty_tables(spark):
    empty_rules_df = create_local_dataframe(spark, [], RULE_SCHEMA)

    assert apply_url_rules(create_pages_df(spark, []), empty_rules_df).count() == 0
    assert to_multiset(
        apply_url_rules(
            create_pages_df(spark, [(1, "x://a/")]), empty_rules_df, "block"
        )
    ) == to_multiset([(1, "a", "/", None, "block")])


def test_query_matches_reference_sql(spark):
    duckdb.read_parquet(f"{sample_dir()}/pages.parquet").create_view("pages")

    assert to_multiset(queries.url_verdicts(spark, sample_dir())) == to_multiset(
        duckdb.sql(statements.URL_VERDICTS_SQL).fetchall()
    )
