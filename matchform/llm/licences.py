"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), implemented entirely in Spark SQL.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to known sentence IDs,
and ordered rules then rewrite the ID sequence into licences. No shuffle is required.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import bind_once
from matchform.llm.documents import select_id_and_text
from matchform.llm.licence_catalog import (
    FAMILIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_LICENCE_PATTERN,
    LicenceRule,
)

# Don't split on a single newline, because licence headers are line-wrapped, or on the dot in "v. 2.0".
_SENTENCE_END_PATTERN = r"\.(?<!\bv\.)\s|\n[ \t\r]*\n"


def scan_licences(
    docs: DataFrame,
    rules: Sequence[LicenceRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``sentence_ids``, ``licences`` and ``family`` for each row, with arrays in text order.

    ``family`` is the first entry of `FAMILIES` with a detected licence, so a grant takes precedence over "all rights
    reserved". Texts with no licence statement, including null and empty texts, get empty arrays and a null family.
    Negated licence mentions are ignored. Duplicate rows and rows with a null ID are scanned normally.
    """

    def has_keyword(text: Column) -> Column:
        return F.exists(F.lit(list(keywords)), lambda keyword: text.contains(keyword))

    def extract_sentence_ids(lower_text: Column) -> Column:
        sentences = F.when(
            has_keyword(lower_text), F.split(lower_text, _SENTENCE_END_PATTERN)
        ).otherwise(F.array())
        legal_sentences = F.filter(sentences, has_keyword)
        return F.flatten(
            F.transform(
                F.transform(legal_sentences, _normalise_sentence),
                lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
            )
        )

    sentence_ids_df = select_id_and_text(docs).select(
        "doc_id", bind_once(F.lower("text"), extract_sentence_ids).alias("sentence_ids")
    )
    licences = F.when(
        F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"), rules)
    ).otherwise(F.array())
    licences_by_family = {
        family: [rule.licence for rule in rules if rule.family == family]
        for family in FAMILIES
    }
    family_matches = (
        F.when(F.arrays_overlap("licences", F.lit(names)), family)
        for family, names in licences_by_family.items()
        if names
    )
    return sentence_ids_df.withColumn("licences", licences).withColumn(
        "family", F.coalesce(*family_matches)
    )


def _normalise_sentence(sentence: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.replace(sentence, F.lit("licenc"), F.lit("licens")),
            r"[^\p{L}\p{N}]+",
            " ",
        )
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return matching sentence IDs ordered by position. Several may match, as lines without a full stop are merged."""
    positions = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in sentence_patterns.items()
    )
    matched_ids = F.sort_array(
        F.filter(F.array(*positions), lambda entry: entry["place"] > 0)
    )["name"]

    def add_unknown_fallback(names: Column) -> Column:
        has_no_licence_match = F.forall(
            names, lambda name: name.isin("Copyright", "Denial")
        )
        is_unknown = has_no_licence_match & sentence.rlike(UNKNOWN_LICENCE_PATTERN)
        return F.when(is_unknown, F.array_append(names, "Unknown")).otherwise(names)

    return bind_once(matched_ids, add_unknown_fallback)


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "))
    sequence = F.regexp_replace(sequence, r" Denial \w+", "")
    for rule in rules:
        pattern_parts = (
            rf"(?: {name.rstrip('?')}\b){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        sequence = F.regexp_replace(
            sequence, "".join(pattern_parts), f" <{rule.licence}>"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))
