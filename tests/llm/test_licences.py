"""Licence detection tests using synthetic notices based on the wording of public licences."""

import re

from matchform.llm import queries
from matchform.llm.licence_catalog import FAMILIES, RULES, SENTENCE_PATTERNS
from matchform.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
    sample_dir,
    read_sample_documents,
)

BSD_GRANT_CLAUSE = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:\n"
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
CASES = {
    f"Copyright 2020 Nobody. All rights reserved.\n{BSD_GRANT_CLAUSE}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}": (
        "permissive",
        "BSD-3-Clause",
    ),
    BSD_GRANT_CLAUSE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: ("permissive", "BSD-2-Clause"),
    BSD_GRANT_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ("unknown", "Unrecognised"),
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of it.": (
        "permissive",
        "MIT",
    ),
    f"{generate_text(1, 40_000)}. RELEASED!! UNDER!! THE!! MIT!! LICENCE": (
        "permissive",
        "MIT",
    ),
    "SPDX-License-Identifier: Apache-2.0": ("permissive", "Apache-2.0"),
    "SPDX-License-Identifier: GPL-2.0-or-later": ("copyleft", "GPL-2.0-or-later"),
    "Licensed under GPLv3.": ("copyleft", "GPL-3.0-only"),
    "Use it under the terms of the GNU General Public License.": ("copyleft", "GPL"),
    "Modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License, or (at your option) any later version.": (
        "copyleft",
        "LGPL-2.1-or-later",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "copyleft",
        "MPL-2.0",
    ),
    "Code under the MIT License. Images: CC BY-NC-SA 4.0.": (
        "noncommercial",
        "MIT",
        "CC-BY-NC-SA",
    ),
    "Creative Commons Attribution-ShareAlike": ("copyleft", "CC-BY-SA"),
    "This is free and unencumbered software released into the public domain.": (
        "public_domain",
        "Unlicense",
    ),
    "All rights reserved.\nAll rights reserved.": (
        "proprietary",
        "All-Rights-Reserved",
    ),
    "Licensed under the Frobnitz Community Terms.": ("unknown", "Unrecognised"),
    "It is not released under the MIT License. It is licensed under CC BY 4.0.": (
        "permissive",
        "CC-BY",
    ),
    "They studied at MIT and lost a driving licence. Copyright law is hard.": (None,),
}


def test_detects_licences_by_sentence_sequence(spark):
    rows = (
        scan_licences(create_documents_df(spark, list(enumerate(CASES))))
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.family, *row.licences) for row in rows] == list(CASES.values())
    assert rows[1].sentence_ids == ["BsdGrant", "BsdSource", "BsdBinary"]


def test_edge_case_rows_and_empty_input_have_no_licence(spark):
    result_df = scan_licences(create_documents_df(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(licences)", "family"
    )

    assert to_multiset(result_df) == to_multiset(
        (doc_id, 0, None) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licences(create_documents_df(spark, [])).count() == 0


def test_rules_reference_only_known_sentences_and_families():
    assert {name.rstrip("?") for rule in RULES for name in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS,
        "Unknown",
    }
    assert {rule.family for rule in RULES} == set(FAMILIES)


def test_query_matches_substring_search(spark):
    licence_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "general public license": "GPL-3.0-only",
        "by nc": "CC-BY-NC",
        "all rights reserved": "All-Rights-Reserved",
    }
    normalised = {
        doc_id: re.sub(r"\W+", " ", text.lower())
        for doc_id, text in read_sample_documents()
    }

    result_df = queries.licences(spark, sample_dir())

    actual = {
        (row.doc_id, name)
        for row in result_df.collect()
        if row.has_licence
        for name in row.licences.split(",")
    }
    assert actual == {
        (doc_id, name)
        for doc_id in normalised
        for phrase, name in licence_by_phrase.items()
        if phrase in normalised[doc_id]
    }
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
