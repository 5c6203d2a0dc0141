"""Test secret spans against a Python regex reference, and entropy against the Shannon formula.

All credentials here are synthetic test data and grant no access.
"""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskmill.llm import queries
from riskmill.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_prose,
    table,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan, rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def make_random_string(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), pattern_index, f"{secret_type}:{match.start()}:{match.end()}")
        for pattern_index, (secret_type, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_index for span in spans)
        for pattern_index in range(len(SECRET_PATTERNS))
    ]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_detects_known_patterns_at_exact_offsets(spark, tmp_path):
    fragments = [
        *"token PassWD api_Key ſecret = 😀 AKIA abc12".split(),
        ": ",
        '"',
        " ",
        "\n",
        "Z9" * 8,
        "0af" * 4,
    ]
    texts = [make_random_string(fragments, 60, seed) for seed in range(300)] + [
        "token=token = abcdefgh",
        "é secret:abcdef " * 20_000,
    ]
    records = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    with_conflicting_columns(table(spark, records)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert bag(findings_df.drop("spans")) == Counter(
        (doc_id, *reference_secret_scan(text)) for doc_id, text in records
    )
    assert not re.search("Python|Exchange", get_physical_plan(findings_df))


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    spans_by_text = {
        "😀 Token = 'abcdef'": "assign:2:17",
        "password = 'abcde'": "",
        "api_key:" + "a" * 24: "assign:0:32,hex:8:32",
    }
    table(spark, list(enumerate(spans_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    expected = [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]
    assert sorted(rows(findings_df, "doc_id", "spans", "base_sha256")) == expected


def test_max_window_entropy_matches_brute_force(spark):
    def shannon_entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    texts = [
        "a" * 8,
        "abcdefgh",
        *(
            make_random_string("abcdefgh"[: 2 + seed % 7], 8 + seed, seed)
            for seed in range(40)
        ),
    ]
    actual = rows(
        table(spark, list(enumerate(texts))),
        max_window_entropy(F.col("text"), "abcdefgh", 8),
    )
    expected = [
        max(shannon_entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert [bits for (bits,) in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_in_each_alphabet_without_a_keyword(spark):
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    )
    secrets = [
        make_random_string(alphabet, 40, seed)
        for alphabet in (*alphabets, string.ascii_letters)
        for seed in range(50)
    ]
    findings = rows(
        scan_secrets(
            table(spark, [(0, f"é use {secret}, then") for secret in secrets])
        ),
        "secrets",
    )
    assert [[span[1:] for span in spans] for (spans,) in findings] == [[(6, 46)]] * len(
        secrets
    )


def test_benign_high_entropy_strings_are_not_flagged(spark):
    benign_texts = [
        "Rindfleischetikettierungsaufgabengesetz thequickbrownfoxjumpsoverlazydogs",
        "AbstractSingletonProxyFactoryBean getHTTPResponseWithBackoffJitter MAX_RETRY_BACKOFF_MILLIS_V2",
        "https://docs.example.org/wiki/Quick_brown_fox-2019/jumped-over-45678",
        "123e4567-e89b-12d3-a456-426614174f0c 48632088195228375501 sha256-"
        + make_random_string(string.ascii_letters, 43),
        "YOUR_EXAMPLE_k3Y9xQ7zLm2Vb8 " + string.ascii_letters,
        make_prose(200, 0),
    ]
    scanned_df = scan_secrets(table(spark, list(enumerate(benign_texts))))
    assert rows(scanned_df.filter("size(secrets) > 0"), "text", "secrets") == []


def test_redaction_replaces_only_secrets(spark):
    key = make_random_string("0123456789abcdef", 32)
    expected_by_text = {
        key: "#",
        f"😀 token = '{key}'\ufeff and {key}\ufeff.": "😀 token = '#'\ufeff and #\ufeff.",
        f"password: x{key}.y{key}z end": "password: # end",
        "é secret:abcdef " * 20_000: "é secret:# " * 20_000,
    }
    documents_df = with_conflicting_columns(
        table(spark, [*enumerate(expected_by_text), *EDGE_CASE_DOCUMENTS])
    )
    redacted_df = redact_secrets(documents_df, mask="#")
    assert redacted_df.columns == documents_df.columns
    assert rows(redacted_df, "doc_id", "text") == [
        *enumerate(expected_by_text.values()),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert rows(scan_secrets(redact_secrets(table(spark, [])))) == []
