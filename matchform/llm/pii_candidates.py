"""Candidate PII span extraction. Base kinds are always treated as PII; other kinds are scored by the labelers."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from string import ascii_letters, digits

import pyarrow as pa
import regex

from matchform.llm.documents import iter_matching_texts
from matchform.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}(?:-\p{Lu}\p{Ll}{1,24})?"
_TITLE_PATTERN = r"\b(?:Mr|Mrs|Ms|Mx|Dr|Prof)\. "
_AT = r"(?: ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# High-recall patterns by kind, keyed by a cheap RE2 prefilter that accepts every text they can match.
_LOOSE_PATTERNS = {
    "[0-9]": {
        "local_phone": r"(?<![\w+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]|0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?)"
        r"[0-9]{3,4}\b",
        "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "ipv6": r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
        "address": rf"\b[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}\b",
        "birth_date": r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    },
    f"{_AT}|{_DOT}": {
        "masked_email": rf"\b[\w.+-]{{1,64}}(?:{_AT}| at )[\w-]{{1,63}}(?:(?:{_DOT}|\.)[\w-]{{1,63}}){{1,8}}",
    },
    rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|{_TITLE_PATTERN}": {
        "person": rf"(?<![\w-])(?:{_NAME_PATTERN}(?: \p{{Lu}}\.)? |(?<={_TITLE_PATTERN})){_NAME_PATTERN}\b",
    },
}
KINDS = (
    *BASE_KINDS,
    *(kind for patterns in _LOOSE_PATTERNS.values() for kind in patterns),
)


def candidates(texts: pa.Array) -> dict[int, list[Span]]:
    """Return possibly overlapping spans of all `KINDS`, keyed by batch row index. Rows with no spans are omitted."""
    spans_by_row = defaultdict(list)
    for row, text in iter_matching_texts(texts, "[0-9@]"):
        spans_by_row[row] += find_base_spans(text)
    for prefilter, patterns in _LOOSE_PATTERNS.items():
        compiled = {kind: regex.compile(pattern) for kind, pattern in patterns.items()}
        for row, text in iter_matching_texts(texts, prefilter):
            for kind, pattern in compiled.items():
                # Allow overlapping names so that "Contact Ann Lee" yields "Ann Lee" as well as "Contact Ann".
                matches = pattern.finditer(text, overlapped=kind == "person")
                spans_by_row[row] += [Span(kind, *match.span()) for match in matches]
    return {row: spans for row, spans in spans_by_row.items() if spans}


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass validation. Runs in linear time."""
    return [
        *_find_email_spans(text),
        *_find_valid_spans(
            "ip", _IP_PATTERN, text, lambda value: all(map(_is_octet, value.split(".")))
        ),
        *_find_valid_spans(
            "card",
            _CARD_PATTERN,
            text,
            lambda value: 12 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        *_find_valid_spans(
            "phone",
            _PHONE_PATTERN,
            text,
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    ]


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    reversed_digits = _extract_digits(number)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def _find_valid_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @. Matching the mailbox first is quadratic on long runs of letters."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        has_mailbox = start < domain.start()
        if has_mailbox:
            yield Span("email", start, domain.end())
        search_start = domain.end() if has_mailbox else domain.start()
