import random
import re
from collections import Counter

from pyspark.sql import functions as F

from matchform.llm import queries
from matchform.llm.quality import (
    ABUSE_RULE,
    BASE_RULES,
    QualityRule,
    RuleProfile,
    drop_low_quality,
    first_failed_rule,
    order_rules,
    profile_rules,
    build_quality_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
    sample_dir,
    read_sample_documents,
    read_sample_rows,
    words,
)

# Synthetic texts designed to fail the quality rules.
LOW_QUALITY_TEXTS = {
    1: "### ".join(words(1, 40)),
    2: generate_text(2, 40).upper(),
    3: " ".join(map(str, range(10_000, 10_040))),
    4: " ".join("abcdefghijklmnopqrstuvwxyz"),
    5: "\n".join(f"menu\n{word}\nhome" for word in words(5, 20)),
    6: " ".join(f"{word} {word}" for word in words(6, 20)),
}


def reference_quality_metrics(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0d]+", segment)

    tokens = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_brute_force_and_filter_matches_report(spark):
    rng = random.Random(7)
    parts = ["aa ", "aa ", "bé ", "bé ", "cc\n", "\n", "\r\n", "<#>\t"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 90)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (500 + n, f"{generate_text(1, 5)} {generate_text(2, n)} {generate_text(1, 5)}")
        for n in (39, 40)
    ] + [(600, "a " * 60_000)]
    docs_df = create_documents_df(spark, rows)

    report = build_quality_report(docs_df).collect()
    filtered_df = drop_low_quality(docs_df)

    assert to_multiset(row[:7] for row in report) == to_multiset(
        reference_quality_metrics(*row) for row in rows
    )
    assert [
        row.doc_id for row in report if row.doc_id in (539, 540, 900) and row.kept
    ] == [540]
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        row[:1] for row in report if row.kept
    )
    assert filtered_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(filtered_df))


def test_query_matches_brute_force_and_quality_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, sample_dir())
    report = verdicts_df.collect()
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in report
        if row.doc_id in labels and not row.base_failed
    ]

    assert to_multiset(row[:7] for row in report) == to_multiset(
        reference_quality_metrics(*row) for row in read_sample_documents()
    )
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(verdicts_df))


def test_low_quality_texts_are_rejected_and_abuse_filter_is_opt_in(spark):
    docs_df = create_documents_df(
        spark,
        [
            *LOW_QUALITY_TEXTS.items(),
            (7, f"{generate_text(7, 40)} Idiots!"),
            (8, f"{generate_text(8, 40)} closer"),
        ],
    )

    report_df = build_quality_report(docs_df).select(
        "doc_id", "base_failed", "kept", "abusive"
    )

    rejected = [(doc_id, False, False, False) for doc_id in LOW_QUALITY_TEXTS]
    assert to_multiset(report_df) == to_multiset(
        [*rejected, (7, False, True, True), (8, False, True, False)]
    )
    assert (
        drop_low_quality(docs_df, [ABUSE_RULE]).where("doc_id > 6").first().doc_id == 8
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [QualityRule(name, None) for name in ("slow", "shadowed", "idle", "quick")]
    seconds = {"slow": 10, "shadowed": 2, "idle": 1, "quick": 1}
    rejections = {
        frozenset({"quick", "shadowed"}): 50,
        frozenset({"slow"}): 80,
        frozenset(): 870,
    }

    ordered_rules = order_rules(rules, RuleProfile(seconds, rejections))

    assert [rule.name for rule in ordered_rules] == [
        "quick",
        "slow",
        "idle",
        "shadowed",
    ]


def test_profile_measures_cost_and_selectivity(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 3 if n < 10 else 3_000)) for n in range(40)]
    )

    profile = profile_rules(docs_df, BASE_RULES)

    assert profile.rejections == {frozenset({"too_few_words"}): 10, frozenset(): 30}
    assert profile.seconds["repeated_phrases"] > profile.seconds["too_few_words"]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    rules = [
        QualityRule("first", lambda metric: metric("id") >= 0),
        QualityRule("never", lambda metric: F.raise_error("ran").isNull()),
    ]

    assert to_multiset(
        spark.range(3).select(first_failed_rule(rules, F.col))
    ) == to_multiset([("first",)] * 3)


def test_empty_input_returns_empty_report(spark):
    assert build_quality_report(create_documents_df(spark, [])).count() == 0
