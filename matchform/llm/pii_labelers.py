"""Labeling functions for weakly supervised PII detection. Each votes yes (1), no (-1) or abstain (0) on a span."""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

from matchform.llm.pii_candidates import BASE_KINDS, passes_luhn
from matchform.llm.spans import Span

YES, NO, ABSTAIN = 1, -1, 0
_CONTEXT_CHARS = 40

# Gazetteers: common English, German, French and Spanish given and family names, street suffixes, and words that
# appear in place, organisation and document names.
_GIVEN_NAMES = frozenset("""
    alice ana andrea andrew anna anne antonio barbara bob carlos carmen carol charles claire daniel david elena
    elizabeth emily emma francisco george hans helen jacques james jane javier jean jennifer jessica john jose josé
    joseph juan julia karen karl klaus laura linda lisa luis maria maría marie mark mary michael michel monika olivia
    patricia paul peter pierre richard robert sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
_FAMILY_NAMES = frozenset("""
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález harris
    hernández jackson johnson jones lee lewis lopez lópez martin martinez martínez meyer miller moore moreau müller
    pérez petit robinson rodriguez rodríguez sánchez schmidt schneider smith taylor thompson wagner walker weber
    williams wilson
    """.split())
_STREET_SUFFIXES = frozenset(
    "avenue ave boulevard blvd court drive lane place road rd square street st way".split()
)
_NON_PERSON_WORDS = frozenset("""
    association bank city college commons company corporation east foundation general hospital hotel inc institute
    island kingdom lake licence license museum new north park public river saint san school software south states the
    united university version west
    """.split())

# Context cues that typically precede each kind of PII, and negative cues for numbers that only resemble PII.
_PHONE_CUE = (
    r"\b(?:call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone)\b"
)
_EMAIL_CUE = r"\b(?:contact|correo|courriel|e-?mail|mail|reach|write)\b"
_IP_CUE = r"\b(?:address|client|host|ip|ipv6|login)\b"
_CUES = {
    "email": _EMAIL_CUE,
    "ip": _IP_CUE,
    "card": r"\b(?:amex|card|carte|karte|mastercard|tarjeta|visa)\b",
    "phone": _PHONE_CUE,
    "local_phone": _PHONE_CUE,
    "national_id": r"\b(?:social security|ssn|tax id)\b",
    "iban": r"\b(?:account|bank|compte|cuenta|iban|konto)\b",
    "ipv6": _IP_CUE,
    "address": r"\b(?:address|deliver|home|lives?|resides?|ship)\b",
    "birth_date": r"\b(?:birth|birthday|born|dob|geboren|nacid[ao]|née?)\b",
    "masked_email": _EMAIL_CUE,
    "person": r"\b(?:dear|dr|frau|herr|madame|monsieur|mrs?|ms|mx|name is|name:|prof|señora?|signed by)\.? $",
}
_NEGATIVE_CUE = r"\b(?:build|invoice|isbn|model|order|part|published|released?|serial|sku|ticket|version)\W+(?:\w+\W+)?$"
# Well-formed social security numbers, North American phone numbers and obfuscated email addresses.
_STRICT_PATTERNS = {
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "local_phone": r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
    "masked_email": r".*[\[(](?:at|dot)[\])].*|.* dot (?:com|org|net|edu)",
}


class Mention(NamedTuple):
    """A span's kind and text, with its lowercased left and right context."""

    kind: str
    text: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        """Extract a span and its context window from a text."""
        before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARS]
        return cls(
            span.kind, text[span.start : span.end], before.lower(), after.lower()
        )

    @property
    def words(self) -> list[str]:
        """The span's words in lower case."""
        return self.text.lower().split()


def strict_form(mention: Mention) -> int:
    """Vote yes if the span is a base kind or matches the strict pattern for its kind."""
    pattern = _STRICT_PATTERNS.get(mention.kind)
    return (
        YES
        if mention.kind in BASE_KINDS
        or (pattern and re.fullmatch(pattern, mention.text))
        else ABSTAIN
    )


def valid_number(mention: Mention) -> int:
    """Vote yes for a valid card or IBAN checksum or a public IP address, and no for a bad checksum or malformed IP."""
    if mention.kind == "card":
        return YES if passes_luhn(mention.text) else NO
    if mention.kind == "iban":
        iban = mention.text.replace(" ", "")
        return (
            YES
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else NO
        )
    if mention.kind in ("ip", "ipv6"):
        try:
            return YES if ipaddress.ip_address(mention.text).is_global else ABSTAIN
        except ValueError:
            return NO
    return ABSTAIN


def given_name(mention: Mention) -> int:
    """Vote yes if a person span starts with a known given name."""
    return (
        YES
        if mention.kind == "person" and mention.words[0] in _GIVEN_NAMES
        else ABSTAIN
    )


def family_name(mention: Mention) -> int:
    """Vote yes if a person span ends with a known family name."""
    return (
        YES
        if mention.kind == "person" and mention.words[-1] in _FAMILY_NAMES
        else ABSTAIN
    )


def street(mention: Mention) -> int:
    """If the span contains a street suffix, vote yes for an address and no for a person."""
    if _STREET_SUFFIXES.isdisjoint(mention.words[1:]):
        return ABSTAIN
    return {"address": YES, "person": NO}.get(mention.kind, ABSTAIN)


def impersonal_name(mention: Mention) -> int:
    """Vote no if a person span looks like a place, organisation or document name."""
    words = [*mention.words, *mention.after.replace(".", " ").split()[:1]]
    return (
        NO
        if mention.kind == "person" and not _NON_PERSON_WORDS.isdisjoint(words)
        else ABSTAIN
    )


def personal_context(mention: Mention) -> int:
    """Vote yes if the left context contains a cue for the span's kind."""
    return YES if re.search(_CUES[mention.kind], mention.before) else ABSTAIN


def impersonal_context(mention: Mention) -> int:
    """Vote no if the left context indicates a product, order or publication."""
    return NO if re.search(_NEGATIVE_CUE, mention.before) else ABSTAIN


LABELERS: tuple[Callable[[Mention], int], ...] = (
    strict_form,
    valid_number,
    given_name,
    family_name,
    street,
    impersonal_name,
    personal_context,
    impersonal_context,
)
