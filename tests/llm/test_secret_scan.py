"""Test spans, entropy and redaction against pure Python references. All credentials are fake."""

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billflow.llm import queries
from billflow.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import documents, edge_case_rows, sample

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
MIXED = "q7Zp2Lx9Vb4Kt1Wm8Rd5Hc3Ny6Gs"
HEX = "9f3b7c1e5a0d48629f3b7c1e5a0d4862"


def reference_max_entropy(candidate, window):
    window_counts = (
        Counter(candidate[i : i + window]) for i in range(len(candidate) - window + 1)
    )
    entropies = (
        sum(c / window * math.log2(window / c) for c in counts.values())
        for counts in window_counts
    )
    return max(entropies, default=None)


def reference_spans(text, classes=CHARACTER_CLASSES, whole=False):
    spans = [
        (match.start(0 if whole else group), kind, match.end(group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    for kind, alphabet, window, min_bits in classes:
        existing_spans = {(start, end) for start, _, end in spans}
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text or ""):
            allow_pattern = re.compile("|".join(ALLOW_LIST))
            fragments = (
                fragment
                for part in allow_pattern.split(match[0])
                for fragment in allow_pattern.split(part)
            )
            max_entropy = max(
                reference_max_entropy(fragment, window) or 0 for fragment in fragments
            )
            if match.span() not in existing_spans and max_entropy >= min_bits:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans, key=lambda span: span[0])


def reference_redaction(text):
    secret_positions = {
        pos for start, _, end in reference_spans(text) for pos in range(start, end)
    }
    parts = (
        "[SECRET]" * (i - 1 not in secret_positions) if i in secret_positions else c
        for i, c in enumerate(text)
    )
    return "".join(parts)


def rows_with_secrets():
    parts = [
        "Token",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "secret=",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    parts += [
        "\n",
        "😀",
        "é",
        "\ufeff",
        "short",
        "long.enough",
        "AKIA",
        "Q7ZP2LX9VB4K",
        "T1WM8RD5",
    ]
    parts += [MIXED, HEX, HEX[1:], HEX.upper()]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)
    ]
    many_secrets_text = "".join(f"é token={n:08d} " for n in range(5000))
    return [
        *edge_case_rows(),
        *enumerate([*random_texts, many_secrets_text, "token=secret: abcdefghi"]),
    ]


def test_spans_match_regex_reference(spark):
    rows = rows_with_secrets()
    actual = scan_secrets(
        documents(spark, rows).withColumn("SECRETS", F.lit(1))
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.secrets)) == reference_spans(row.text), row.text
    assert len({span.kind for row in actual for span in row.secrets}) == 7


def test_redacts_only_detected_spans(spark):
    rows = rows_with_secrets()
    actual = redact_secrets(documents(spark, rows)).collect()
    assert Counter(row.text for row in actual) == Counter(
        t and reference_redaction(t) for _, t in rows
    )


def test_incremental_entropy_matches_per_window_reference(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("abcde"[: 1 + n % 5], k=1 + n % 37)))
        for n in range(200)
    ]
    entropy_df = documents(spark, rows).select(
        "text", max_window_entropy(F.col("text"), "abcde", 8)
    )
    for text, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(reference_max_entropy(text, 8), abs=1e-8)


def test_sliding_window_detects_secret_in_low_entropy_string(spark):
    padded = "A" * 200 + MIXED + "A" * 200
    assert reference_max_entropy(padded, len(padded)) < 1
    spans = scan_secrets(documents(spark, [(1, f"é {padded}.")])).first().secrets
    assert spans == [(2, "entropy_mixed", 2 + len(padded))]


def test_redacts_standalone_lowercase_and_short_mixed_case_tokens(spark):
    # These tokens are randomly generated, not real credentials.
    lower = string.ascii_lowercase + string.digits
    mixed = string.ascii_letters + string.digits
    token_formats = [
        (lower, 20),
        (lower, 24),
        (lower, 32),
        (lower, 40),
        (mixed, 20),
        (mixed, 22),
    ]
    rng = random.Random(2)
    rows = [
        (format_id, f"use {''.join(rng.choices(alphabet, k=length))} here")
        for format_id, (alphabet, length) in enumerate(token_formats)
        for _ in range(300)
    ]
    redacted_rows = redact_secrets(documents(spark, rows)).collect()
    redacted_counts = Counter(
        row.doc_id for row in redacted_rows if row.text == "use [SECRET] here"
    )
    assert (
        min(redacted_counts[format_id] for format_id in range(len(token_formats)))
        >= 270
    ), redacted_counts


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    false_positives = [
        "docs/quick-brown-fox/jumps_over/v2",
        "quickBrownFoxJumpsOverLazyDog",
        "convertUTF8ToBase64String",
        "AFTSurvivalRegressionModel",
        "BuildHtmlMessageAndEnumDescriptors",
        "org/apache/spark/sql/execution/HashAggregateExec",
        "https://en.example.org/wiki/List_of_iPhone_models_by_McDonald_2nd",
        f"{MIXED[:14]}EXAMPLE{MIXED[14:]}",
        string.ascii_letters,
    ]
    docs = documents(spark, enumerate([*false_positives, "password: example-only"]))
    assert all(row.secrets for row in scan_secrets(docs, allow_list=()).collect())
    assert [row.doc_id for row in scan_secrets(docs).collect() if row.secrets] == [
        len(false_positives)
    ]


def test_redacts_token_next_to_placeholder_or_inside_path(spark):
    templates = [
        "example_{}",
        "/examples/{}",
        "{}EXAMPLE",
        "api/HashAggregateExec/{}/details",
    ]
    docs = documents(
        spark, enumerate(f"see {template.format(MIXED)} now" for template in templates)
    )
    assert {row.text for row in redact_secrets(docs).collect()} == {"see [SECRET] now"}


def test_scans_large_low_entropy_text_quickly_without_missing_secrets(spark):
    rows = [(1, "a1" * 500_000), (2, "a1" * 500_000 + MIXED)]
    start_time = time.monotonic()
    kinds_by_id = dict(
        scan_secrets(documents(spark, rows)).select("doc_id", "secrets.kind").collect()
    )
    assert kinds_by_id == {1: ["hex"], 2: ["hex", "entropy_mixed"]}
    assert time.monotonic() - start_time < 60


def test_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)

    expected = []
    for doc in sample(sample_dir, "documents"):
        pattern_spans = reference_spans(doc["text"], classes=(), whole=True)
        counts = [
            sum(span[1] == kind for span in pattern_spans)
            for kind, *_ in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        spans = format_spans(reference_spans(doc["text"], whole=True))
        expected.append((doc["doc_id"], *counts, digest, spans))
    assert sorted(queries.secret_findings(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}" passwd=1234567 APIKEY:AKIAQ7ZP2LX9VB4K')]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    (actual,) = queries.secret_findings(spark, str(tmp_path)).collect()
    expected_spans = b"assign:2:43,hex:11:43,assign:60:83,access:67:83"
    assert actual[:5] == (1, 2, 1, 1, hashlib.sha256(expected_spans).hexdigest())
