"""Quality filtering with a rule cascade that short-circuits on the first failure. Runs entirely in Spark SQL.

Rules are profiled on a sample, and the rule with the most rejections per second runs first.
The sample affects only evaluation order: a document is kept if it passes every rule.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import bind_once
from matchform.llm.documents import select_id_and_text, sanitised_text
from matchform.llm.text_measures import measure, split_words

SAMPLE_DOCUMENTS = 2_000
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps a metric name to its column expression.
MetricLookup = Callable[[str], Column]


class QualityRule(NamedTuple):
    """A named predicate over a document's metrics that is true when the document should be rejected."""

    name: str
    rejects: Callable[[MetricLookup], Column]


BASE_RULES = (
    QualityRule("too_few_words", lambda m: m("n_words") < 10),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")
    ),
)
EXTRA_RULES = (
    QualityRule("symbols", lambda m: 100 * m("n_symbols") > 10 * m("n_words")),
    QualityRule("shouting", lambda m: 100 * m("n_capitals") > 40 * m("word_chars")),
    QualityRule("mostly_digits", lambda m: 100 * m("n_digits") > 60 * m("word_chars")),
    QualityRule(
        "odd_word_length",
        lambda m: ~F.try_divide(m("word_chars"), m("n_words")).between(2, 20),
    ),
    QualityRule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    QualityRule("stuttering", lambda m: 100 * m("n_echoed_words") > 30 * m("n_words")),
)
# Abusive language is not a structural defect, so it is always reported but only filtered if this rule is added.
ABUSE_RULE = QualityRule("abuse", lambda m: m("n_abusive_words") > 0)


class RuleProfile(NamedTuple):
    """Profiling results for a sample: runtime in seconds per rule, and document counts per set of failed rules."""

    seconds: dict[str, float]
    rejections: dict[frozenset[str], int]


def build_quality_report(
    docs: DataFrame,
    extra_rules: Sequence[QualityRule] = EXTRA_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, `REPORTED_METRICS`, ``base_failed`` (per `BASE_RULES`), ``kept`` and ``abusive`` for each row.

    Null and empty texts fail because they have no words. Duplicate rows and rows with a null ID are evaluated normally.
    """
    rules = (*BASE_RULES, *extra_rules)
    ordered_rules = order_rules(
        rules, profile_rules(docs, rules, sample_size, REPORTED_METRICS)
    )
    metrics_df, get_metric = _with_metrics(select_id_and_text(docs), REPORTED_METRICS)
    return metrics_df.select(
        "doc_id",
        *REPORTED_METRICS,
        first_failed_rule(BASE_RULES, get_metric).isNotNull().alias("base_failed"),
        first_failed_rule(ordered_rules, get_metric).isNull().alias("kept"),
        ABUSE_RULE.rejects(get_metric).alias("abusive"),
    )


def drop_low_quality(
    docs: DataFrame,
    extra_rules: Sequence[QualityRule] = EXTRA_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the documents `build_quality_report` marks as kept. Metrics are computed only if their rule is reached."""
    rules = (*BASE_RULES, *extra_rules)
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_size))

    def get_rejection_reason(text: Column) -> Column:
        return bind_once(
            split_words(text),
            lambda words: first_failed_rule(
                ordered_rules, lambda name: measure(name, text, words)
            ),
        )

    return docs.filter(bind_once(sanitised_text(), get_rejection_reason).isNull())


def first_failed_rule(rules: Sequence[QualityRule], get_metric: MetricLookup) -> Column:
    """Return the name of the first failed rule, or null if all pass. Spark short-circuits the remaining branches."""
    failed_rule = F.when(rules[0].rejects(get_metric), rules[0].name)
    for rule in rules[1:]:
        failed_rule = failed_rule.when(rule.rejects(get_metric), rule.name)
    return failed_rule


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_size: int = SAMPLE_DOCUMENTS,
    precomputed_metrics: Sequence[str] = (),
) -> RuleProfile:
    """Profile each rule on a random sample of about `sample_size` rows. Timings exclude `precomputed_metrics`."""
    sample = select_id_and_text(docs).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    metrics_df, get_metric = _with_metrics(sample, precomputed_metrics)
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    timed_df = metrics_df.select(
        *(
            F.struct(
                nano_time.alias("start"),
                rule.rejects(get_metric).alias("rejects"),
                nano_time.alias("end"),
            ).alias(rule.name)
            for rule in rules
        )
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(timed_df[rule.name]["rejects"], rule.name) for rule in rules))
    )
    durations_ns = (
        F.sum(timed_df[rule.name]["end"] - timed_df[rule.name]["start"]).alias(
            rule.name
        )
        for rule in rules
    )
    stats = timed_df.groupBy(failed_rules).agg(F.count("*"), *durations_ns).collect()
    return RuleProfile(
        seconds={
            rule.name: sum(row[rule.name] for row in stats) / 1e9 for rule in rules
        },
        rejections={frozenset(row[0]): row[1] for row in stats},
    )


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile
) -> list[QualityRule]:
    """Greedily order rules by rejections per second on the remaining sample. Ties preserve input order."""
    pending_rules, remaining_rejections, ordered_rules = (
        list(rules),
        profile.rejections,
        [],
    )

    def rejections_per_second(rule: QualityRule) -> float:
        n_rejected = sum(
            count for names, count in remaining_rejections.items() if rule.name in names
        )
        # Smooth the count by 0.5 so that rules with no rejections are ordered by cost.
        return (n_rejected + 0.5) / max(profile.seconds[rule.name], 1e-9)

    while pending_rules:
        best_rule = max(pending_rules, key=rejections_per_second)
        pending_rules.remove(best_rule)
        ordered_rules.append(best_rule)
        remaining_rejections = {
            names: count
            for names, count in remaining_rejections.items()
            if best_rule.name not in names
        }
    return ordered_rules


def _with_metrics(
    texts: DataFrame, metric_names: Sequence[str]
) -> tuple[DataFrame, MetricLookup]:
    """Return the DataFrame with the given metrics as columns, and a lookup that computes other metrics on demand."""
    text, words = F.col("text"), F.col("words")
    metrics_df = texts.withColumn("words", split_words(text)).withColumns(
        {name: measure(name, text, words) for name in metric_names}
    )
    return metrics_df, lambda name: (
        F.col(name) if name in metric_names else measure(name, text, words)
    )
