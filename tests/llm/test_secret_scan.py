"""Every key, password and host here is made up for the tests."""

import random
import re

import pytest

from priceband.llm.secret_scan import PATTERNS, find_secrets
from tests.llm.corpus import LARGE_TABLE_CONF, EDGE_CASE_DOCUMENTS, documents
from tests.support import session_settings

ACCESS = "AKIA" + "MADEUP0" * 3
OPAQUE = "Made/Up+9" * 5
HEX = "0f" * 12

CASES = {
    f"\N{GRINNING FACE}é Token = '{HEX}'": [("assign", HEX), ("hex", HEX)],
    f"token=token =abcdefgh secret: 12345 {ACCESS[:19]} {HEX[1:]}": [],
    f"{OPAQUE} stands alone, and so does https://example.test/{OPAQUE}": [],
    f"{ACCESS},{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{OPAQUE}{' ' * 200}{ACCESS}": [("opaque", OPAQUE), ("access", ACCESS)],
    f"{OPAQUE}{' ' * 201}{ACCESS}": [("access", ACCESS)],
    f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS)],
    "[one]\nuser=ann\n[two]\npwd=abc\nhost = db.test:54": [
        ("password", "abc"),
        ("endpoint", "db.test:54"),
    ],
    "db://ann:s3!x@db.test/main": [
        ("user", "ann"),
        ("password", "s3!x"),
        ("endpoint", "db.test"),
    ],
    f"client_id: app7, secret={OPAQUE}": [("user", "app7"), ("assign", OPAQUE)],
    "user: ann, host: db.test": [],
}


def reference_standalone_findings(
    text: str, group: int = 2
) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_regex, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def reference_linked_findings(
    text: str, max_distance: int
) -> set[tuple[str, int, int]]:
    scope_boundaries = [
        m.start(1) for m in re.finditer(r"\n[ \t\r]*(\n|\[[^\[\]\n]+\])", text)
    ]
    candidates = [
        (
            pattern,
            *m.span(1),
            sum(boundary <= m.start(1) for boundary in scope_boundaries),
        )
        for pattern in PATTERNS
        for m in re.finditer(pattern.regex, text, re.ASCII)
        if re.search(pattern.valid, m[1])
    ]
    return {
        (pattern.kind, start, end)
        for pattern, start, end, scope in candidates
        for other_pattern, other_start, other_end, other_scope in candidates
        if other_pattern.kind in pattern.partners
        and scope == other_scope
        and max(other_start - end, start - other_end) <= max_distance
        if not any(
            span_start <= start and end <= span_end
            for _, span_start, span_end in reference_standalone_findings(text)
        )
    }


@pytest.fixture(scope="module")
def worked(spark):
    rows = find_secrets(documents(spark, enumerate(CASES))).collect()
    return {
        row.text: [
            (finding.kind, row.text[finding.start : finding.end])
            for finding in row.secrets
        ]
        for row in rows
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_weak_matches_are_reported_only_near_a_partner_match(worked, text):
    assert worked[text] == CASES[text]


def test_findings_in_random_credential_fragments_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        OPAQUE,
        HEX,
        "AKIA",
        "PassWord",
        "api_key",
        "pwd",
        "user",
        "host",
        "://",
        "a.test",
    ]
    fragments += ["\N{GRINNING FACE}", "to\N{KELVIN SIGN}en"]
    fragments += [
        "=",
        ": ",
        "'",
        "@",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "[x]",
        "pwd=abc ",
        " user=bo ",
        "K",
        " " * 20,
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i % 250, "".join(rng.choices(fragments, k=60))) for i in range(300)),
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        scanned_rows = find_secrets(
            documents(spark, rows + rows[-5:]), reach=25
        ).collect()
    assert len(scanned_rows) == len(rows) + 5
    for row in scanned_rows:
        assert [
            s[:3] for s in row.secrets if not s.linked
        ] == reference_standalone_findings(row.text or "")
        assert sorted(s[:3] for s in row.secrets if s.linked) == sorted(
            reference_linked_findings(row.text or "", 25)
        )


def test_handles_long_text_with_many_findings(spark):
    text = f"user=ann token={HEX} " * 20_000 + "f" * 500_000
    (secrets,) = find_secrets(documents(spark, [(1, text)])).select("secrets").first()
    assert len(secrets) == 60_001 and secrets[-1] == (
        "hex",
        len(text) - 500_000,
        len(text),
        False,
    )
