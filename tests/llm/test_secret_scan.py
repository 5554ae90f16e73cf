"""Secret scanning tests. All credentials in this module are fake."""

import hashlib
import random
import re
from string import ascii_letters, digits

import pyarrow as pa

from matchform.llm import queries
from matchform.llm.secret_scan import (
    BASE_KINDS,
    build_dictionary,
    find_secrets,
    mask_secrets,
    scan_texts,
)
from matchform.llm.spans import summarise_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_documents,
)

FAKE_API_KEY = "q7Zp2LxV9mKd4RtW8yBn3HcF"
NON_SECRET_NAMES = """
    getAccessTokenFromCache DEFAULT_CONNECTION_TIMEOUT your-api-key-goes-here AbstractSingletonProxyFactoryBean
    /etc/ssl/private/server-certificate load_user_credentials_v2 XXXXXXXXXXXXXXXXXXXXXXXX OAuth2AuthorizationRequest
    internationalization_settings application/x-www-form-urlencoded 0000-0000-0000-0000-0000 maximumRetriesBeforeFailure
""".split()


def reference_secret_scan(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(
                assignment_pattern, text or "", re.ASCII | re.IGNORECASE
            )
            if len(match[2]) >= 8
        ],
        [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 16
        ],
        [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 32
        ],
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )
    serialised_spans = ",".join(
        f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return (
        doc_id,
        *map(len, matches_by_kind),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


def find_novel_strings(texts):
    spans_by_row = scan_texts(build_dictionary([]), pa.array(texts))
    return [
        [
            text[span.start : span.end]
            for span in spans_by_row.get(index, [])
            if span.kind == "novel"
        ]
        for index, text in enumerate(texts)
    ]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(5)
    parts = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
    ]
    parts += ["AKIA0123AB", "0123456789abcdef", "0123456789012345", "x", "\n"]
    rows = (
        [(n, "".join(rng.choices(parts, k=60))) for n in range(400)]
        + EDGE_CASE_ROWS
        + [(1, "token=" + "a" * 300_000)]
    )

    summary_df = summarise_spans(
        find_secrets(create_documents_df(spark, rows)), BASE_KINDS
    )

    assert to_multiset(summary_df.drop("spans")) == to_multiset(
        reference_secret_scan(*row) for row in rows
    )


def test_query_matches_brute_force_and_finds_no_novel_spans_in_prose(spark):
    summary = queries.secrets(spark, sample_dir()).collect()

    assert to_multiset(row[:-1] for row in summary) == to_multiset(
        reference_secret_scan(*row) for row in read_sample_documents()
    )
    assert not any("novel" in row.spans for row in summary)


def test_flags_random_keys_but_not_identifiers():
    rng = random.Random(6)
    alphabets = (
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        digits + "ABCDEF",
        ascii_letters[:26] + digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sorted((16, 24, 40, 130) * 20)
    ]
    templates = (
        "Authorization: Bearer {}",
        f"{generate_text(1, 60)}\nclient.signing_key({{}})\n{generate_text(2, 60)}",
    )

    for template in templates:
        detected = [
            matches == [key]
            for key, matches in zip(
                keys, find_novel_strings([*map(template.format, keys)])
            )
        ]
        assert sum(detected) >= 0.98 * len(keys)
        assert find_novel_strings([*map(template.format, NON_SECRET_NAMES)]) == [
            []
        ] * len(NON_SECRET_NAMES)


def test_candidate_selection_depends_on_context():
    cases = {
        f"image {FAKE_API_KEY}": [],
        f"postgres://app:{FAKE_API_KEY}@db": [FAKE_API_KEY],
        f"see ghp_{FAKE_API_KEY}": [f"ghp_{FAKE_API_KEY}"],
        f"auth({FAKE_API_KEY}) or auth({FAKE_API_KEY})": [FAKE_API_KEY, FAKE_API_KEY],
        f"{FAKE_API_KEY}_a = 1; keys.add({FAKE_API_KEY}_b)": [],
        f"BEGIN PRIVATE KEY\n{FAKE_API_KEY}{FAKE_API_KEY[::-1]}\n{FAKE_API_KEY.swapcase()}": [
            FAKE_API_KEY + FAKE_API_KEY[::-1],
            FAKE_API_KEY.swapcase(),
        ],
    }

    assert find_novel_strings(list(cases)) == list(cases.values())


def test_identifiers_learned_from_corpus_are_not_flagged(spark):
    identifier = "zqxKvjWpfJxqVzkQgb"
    usage_rows = [(1, f"auth.use({identifier})")]
    declaration_rows = [(n, f"def {identifier}(): pass") for n in (2, 3)]

    assert (
        find_secrets(create_documents_df(spark, usage_rows))
        .filter("size(spans) > 0")
        .count()
        == 1
    )
    assert (
        find_secrets(create_documents_df(spark, usage_rows + declaration_rows))
        .filter("size(spans) > 0")
        .count()
        == 0
    )


def test_overlapping_spans_are_masked_once(spark):
    rows = [(1, f"é token={'ab' * 20}, bearer {FAKE_API_KEY}."), (2, None)]

    assert to_multiset(
        mask_secrets(create_documents_df(spark, rows)).select("text")
    ) == to_multiset([("é [ASSIGN], bearer [NOVEL].",), (None,)])
    assert find_secrets(create_documents_df(spark, [])).count() == 0
