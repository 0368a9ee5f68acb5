"""Tests for secret detection against reference regexes, and for incremental scanning with the ledger."""

from dataclasses import replace

import pytest

from citegraph.llm.secret_ledger import BASE_RULES, RULES, SecretLedger
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.sessions import table

# Fake credentials, for testing only.
KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
SECRET_SAMPLES = [
    f'\N{GRINNING FACE} Token = "{HEX}" and {KEY}, {KEY[:-1]}, {HEX[:23]}',
    "password=short passwd:'longer1' APIKEY\"  :x/y+z_1 secret=token=abcdefg api_key=\nnextline",
    "to\N{KELVIN SIGN}en=abcdefgh " + "secret=123456 " * 3000,
]


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path / "ledger"))


def history(spark, *versions):
    return table(spark, "path string, commit int, text string", versions)


def collect_finding_kinds(scan) -> dict:
    return {
        (row.path, row.commit): [span.kind for span in row.spans]
        for row in scan.findings.collect()
    }


def test_findings_match_reference_on_edge_cases(spark, ledger):
    rows = (
        [row[:2] for row in make_edge_case_rows()]
        + list(enumerate(SECRET_SAMPLES, 20))
        + [(None, SECRET_SAMPLES[0]), (20, SECRET_SAMPLES[0])]
    )
    findings = ledger.scan(
        with_conflicting_columns(make_documents_df(spark, rows)), ["doc_id"]
    ).findings.collect()
    actual = [
        (doc_id, blob_hash, [(span.kind, span.start, span.end) for span in spans])
        for doc_id, blob_hash, spans in findings
    ]
    expected = [
        (doc_id, plain.sha256(text or ""), plain.find_secrets(text))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_extended_rules_detect_additional_secret_kinds(spark, ledger):
    text = f"-----BEGIN TEST PRIVATE KEY-----\n{'Q' * 20}\n db://user:made-up@host eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}"
    scan = ledger.scan(history(spark, ("a", 1, text)), ["path", "commit"])
    assert (collect_finding_kinds(scan), scan.scanned_pairs) == (
        {("a", 1): ["private_key", "url_password", "web_token"]},
        len(RULES),
    )


def test_scans_only_new_blob_rule_pairs(strained, tmp_path):
    ledger = SecretLedger(strained, str(tmp_path / "ledger"))

    def scan_and_verify(versions, rules, expected_pairs):
        pairs_before = ledger.entries().selectExpr("explode(rules)").count()
        result = ledger.scan(history(strained, *versions), ["path", "commit"], rules)
        assert (
            ledger.entries().selectExpr("explode(rules)").count() - pairs_before
            == result.scanned_pairs
            == expected_pairs
        )
        return collect_finding_kinds(result)

    initial_versions = [("a", 1, KEY), ("a", 2, "removed"), ("b", 1, None)] + [
        (f"copy{n}", 1, KEY) for n in range(100)
    ]
    initial_findings = scan_and_verify(initial_versions, BASE_RULES, 3 * 3)
    assert initial_findings == {
        (path, commit): ["access"] * (text == KEY)
        for path, commit, text in initial_versions
    }

    all_versions = [*initial_versions, ("moved", 3, KEY), ("b", 3, HEX)]
    assert scan_and_verify(all_versions, BASE_RULES, 1 * 3) == initial_findings | {
        ("moved", 3): ["access"],
        ("b", 3): ["hex"],
    }

    stricter_rules = [
        replace(rule, min_length=21) if rule.kind == "access" else rule
        for rule in BASE_RULES
    ]
    assert {
        version: kinds
        for version, kinds in scan_and_verify(
            all_versions, stricter_rules, 4 * 1
        ).items()
        if kinds
    } == {("b", 3): ["hex"]}
    assert scan_and_verify(initial_versions, BASE_RULES, 0) == initial_findings


def test_empty_table(ledger, no_docs):
    scan = ledger.scan(no_docs, ["doc_id"])
    assert_rows(scan.findings, [])
    assert scan.scanned_pairs == 0
