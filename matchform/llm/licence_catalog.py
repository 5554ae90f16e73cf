"""Regex patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lowercased, with punctuation collapsed to single spaces and "licence" spelt
"license". Each pattern must contain one of `KEYWORDS`.
"""

from typing import NamedTuple

KEYWORDS = (
    "licen",
    "right",
    "permi",
    "redistribut",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "gpl",
    "cc",
)

# Ordered from most to least restrictive.
FAMILIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "proprietary",
    "unknown",
)

_LICENSED_UNDER_PATTERN = (
    r"(?:under|license identifier|license is|license|subject to|governed by)(?: the| an?)?"
    r"(?: terms (?:and conditions )?of(?: the)?)?"
)
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"
_GNU_NAME_PATTERNS = {
    "Gpl": r"(?:gnu )?(?:general public license|gpl)",
    "Lgpl": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "Agpl": r"(?:gnu )?(?:affero general public license|agpl)",
}
_VERSION_PREFIX_PATTERN = r"(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"

SENTENCE_PATTERNS = {
    "Denial": r"(?:not|never|no longer) (?:licensed|released|distributed|available|published)(?= under)",
    "Copyright": r"copyright (?:c )?\d{4}",
    "RightsReserved": r"all rights reserved",
    "MitName": rf"{_LICENSED_UNDER_PATTERN} mit license|license identifier mit|^(?:the )?mit license",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice shall be included",
    "IscName": rf"{_LICENSED_UNDER_PATTERN} isc license|license identifier isc",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "Bsd2Name": r"(?:bsd 2 clause|2 clause bsd|simplified bsd) license|license identifier bsd 2 clause",
    "Bsd3Name": r"(?:bsd 3 clause|3 clause bsd|new bsd) license|license identifier bsd 3 clause",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"used to endorse or promote products derived from this software",
    "Apache2": r"apache license (?:version |v ?)?2|apache 2(?: 0)? license|license (?:identifier )?apache 2",
    "Mpl2": r"mozilla public license (?:version |v ?)?2|mpl 2(?: 0)? license|license (?:identifier )?mpl 2",
    "Epl2": r"eclipse public license (?:version |v ?)?2|license (?:identifier )?epl 2",
    **{
        f"{name}{version}": rf"(?:^|{_LICENSED_UNDER_PATTERN} ){pattern}{_VERSION_PREFIX_PATTERN}{version}"
        for name, pattern in _GNU_NAME_PATTERNS.items()
        for version in (2, 3)
    },
    **{
        name: rf"{_LICENSED_UNDER_PATTERN} {pattern}(?!{_VERSION_PREFIX_PATTERN}[23])"
        for name, pattern in _GNU_NAME_PATTERNS.items()
    },
    "OrLater": r"(?:license|[0-3]) or (?:at your option )?(?:any )?later",
    "CcBy": rf"{_CC_BY_PATTERN}(?! (?:{_NC}|{_SA}|{_ND})\b)",
    "CcBySa": rf"{_CC_BY_PATTERN} {_SA}",
    "CcByNd": rf"{_CC_BY_PATTERN} {_ND}",
    "CcByNc": rf"{_CC_BY_PATTERN} {_NC}(?! (?:{_SA}|{_ND})\b)",
    "CcByNcSa": rf"{_CC_BY_PATTERN} {_NC} {_SA}",
    "CcByNcNd": rf"{_CC_BY_PATTERN} {_NC} {_ND}",
    "Cc0": r"cc0|creative commons zero",
    "Unencumbered": r"free and unencumbered software(?= released into the public domain)",
    "PublicDomain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
}
# Fallback for licence statements that match none of the patterns above.
UNKNOWN_LICENCE_PATTERN = r"licensed under|(?:released|distributed|available) under (?:\w+ ){1,8}license|license identifier"


class LicenceRule(NamedTuple):
    """A licence (SPDX name where available) and its ordered sentence IDs. A ``?`` suffix marks an ID as optional."""

    licence: str
    family: str
    sentences: str


# Rules consume the sentences they match, so specific rules must precede the more general rules they contain.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "RightsReserved? BsdGrant BsdSource BsdBinary BsdAdvertising",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "RightsReserved? BsdGrant BsdSource BsdBinary BsdEndorsement",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "RightsReserved? BsdGrant BsdSource BsdBinary"
    ),
    LicenceRule("BSD-3-Clause", "permissive", "RightsReserved? Bsd3Name"),
    LicenceRule("BSD-2-Clause", "permissive", "RightsReserved? Bsd2Name"),
    LicenceRule("MIT", "permissive", "RightsReserved? MitGrant MitNotice?"),
    LicenceRule("MIT", "permissive", "MitName"),
    LicenceRule("ISC", "permissive", "IscGrant"),
    LicenceRule("ISC", "permissive", "IscName"),
    LicenceRule("Zlib", "permissive", "ZlibGrant"),
    LicenceRule("Apache-2.0", "permissive", "Copyright RightsReserved Apache2"),
    LicenceRule("Apache-2.0", "permissive", "Apache2"),
    LicenceRule("MPL-2.0", "copyleft", "Mpl2"),
    LicenceRule("EPL-2.0", "copyleft", "Epl2"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "Agpl3 OrLater"),
    LicenceRule("AGPL-3.0-only", "copyleft", "Agpl3"),
    LicenceRule("AGPL", "copyleft", "Agpl"),
    LicenceRule("LGPL-3.0-or-later", "copyleft", "Lgpl3 OrLater"),
    LicenceRule("LGPL-3.0-only", "copyleft", "Lgpl3"),
    LicenceRule("LGPL-2.1-or-later", "copyleft", "Lgpl2 OrLater"),
    LicenceRule("LGPL-2.1-only", "copyleft", "Lgpl2"),
    LicenceRule("LGPL", "copyleft", "Lgpl"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "Gpl3 OrLater"),
    LicenceRule("GPL-3.0-only", "copyleft", "Gpl3"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "Gpl2 OrLater"),
    LicenceRule("GPL-2.0-only", "copyleft", "Gpl2"),
    LicenceRule("GPL", "copyleft", "Gpl"),
    LicenceRule("CC-BY-NC-SA", "noncommercial", "CcByNcSa"),
    LicenceRule("CC-BY-NC-ND", "noncommercial", "CcByNcNd"),
    LicenceRule("CC-BY-NC", "noncommercial", "CcByNc"),
    LicenceRule("CC-BY-ND", "no_derivatives", "CcByNd"),
    LicenceRule("CC-BY-SA", "copyleft", "CcBySa"),
    LicenceRule("CC-BY", "permissive", "CcBy"),
    LicenceRule("CC0-1.0", "public_domain", "PublicDomain? Cc0 PublicDomain?"),
    LicenceRule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    LicenceRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "RightsReserved"),
    LicenceRule("Unrecognised", "unknown", "BsdGrant"),
    LicenceRule("Unrecognised", "unknown", "Unknown"),
)
