"""Tests for regex-based and randomness-based secret detection. All credentials here are fake."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from orderstar.llm.secret_scan import build_training_tokens, scan_secrets, train_models
from tests.llm.corpora import assert_native_plan, documents, generate_text
from tests.support import in_order, collect_rows

RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FRAGMENTS = [
    *[
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "passwd",
        "to\u212aen",
        "=",
        ":",
        " = ",
        '"',
        "'",
    ],
    *[
        "AKIA",
        "EXAMPLE0",
        "abcdef012345",
        "abcde",
        "x",
        "😀",
        "é",
        " ",
        "\n",
        "token=",
        "0" * 23,
    ],
]
IDENTIFIERS = [
    "getUserAccountSettings",
    "MAX_CONNECTION_POOL_SIZE",
    "AbstractSingletonProxyFactoryBean",
    "internationalization",
    "src/main/resources/templates",
    "monthly_report_2024_final",
    "content-security-policy",
]


@pytest.fixture(scope="module")
def models(spark):
    return train_models(
        build_training_tokens(
            documents(spark, [(n, generate_text(n, 80)) for n in range(60)])
        )
    )


def brute_force_scan(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_regex_rules_match_brute_force_scan(spark, models):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "token=token: abcdefg"),
        *[(402, "passwd:123456")] * 2,
    ]
    rows += [
        (403, "AKIA" + "X" * 15 + " AKIA" + "X" * 16),
        (404, "😀 secret='abcdef' " * 30_000),
    ]
    scanned_df = scan_secrets(documents(spark, rows), models)
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind in RULES])
        for doc_id, spans in collect_rows(scanned_df)
    ]
    assert in_order(actual) == in_order(
        (doc_id, brute_force_scan(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for _, _, kind in spans} == set(RULES)
    assert_native_plan(scanned_df)


def test_flags_unseen_random_strings_but_not_long_identifiers(spark, models):
    rng = random.Random(5)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=32)) for n in range(300)]
    words = [generate_text(n, 6).replace(" ", "") for n in range(300)]
    tokens = keys + IDENTIFIERS + words
    docs = documents(spark, [(n, f"née {token}.") for n, token in enumerate(tokens)])
    spans = dict(collect_rows(scan_secrets(docs, models)))
    assert sum(spans[n] == [(4, 36, "random")] for n in range(len(keys))) >= 0.98 * len(
        keys
    )
    assert [
        token for n, token in enumerate(tokens) if n >= len(keys) and spans[n]
    ] == []


def test_models_learn_from_custom_labels(spark):
    samples = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("é", False),
        ("x", None),
    ]
    models = train_models(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    docs = documents(spark, [(1, "ab" * 8 + " " + "cd" * 8)])
    assert collect_rows(scan_secrets(docs, models)) == [(1, [(0, 16, "random")])]


def test_empty_corpus_yields_zero_log_ratios_and_no_findings(spark):
    docs = documents(spark, [])
    models = train_models(build_training_tokens(docs))
    assert not any(models.log_ratios)
    assert scan_secrets(docs, models).collect() == []
