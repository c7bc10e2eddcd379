"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from playtrail.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from playtrail.llm.queries import run_secret_scan
from playtrail.sources.parquet import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    get_physical_plan,
)

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
OPAQUE_KEY = "MadeUpKey0" * 4
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_high_confidence_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def is_accepted(rule, matched_text):
    flags = re.IGNORECASE if "(?i)" in rule.must_match else 0
    return re.search(rule.must_match.replace("(?i)", ""), matched_text, flags)


def reference_all_spans(text, max_distance):
    """Compute the expected spans by brute-force pairwise comparison of candidates."""
    candidates = [
        (rule, *match.span())
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if is_accepted(rule, match[0])
    ]

    def has_nearby_complement(rule, start, end):
        return any(
            (other.role == SECRET) != (rule.role == SECRET)
            and max(start, other_start) - min(end, other_end) <= max_distance
            and not re.search(
                r"\n *\n", text[min(start, other_start) : max(start, other_start)]
            )
            for other, other_start, other_end in candidates
        )

    spans = [
        (rule.kind, *span)
        for rule, *span in candidates
        if rule.strong or has_nearby_complement(rule, *span)
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts, **options):
    rows = scan_secrets(documents(spark, list(enumerate(texts))), **options).collect()
    return [list(map(tuple, row.spans)) for row in sorted(rows)]


def test_high_confidence_pattern_boundaries(spark):
    texts = [
        "password=" + "x" * 11,
        "😀é PassWord' : \"" + "x" * 12 + '"',
        "token=secret = " + "x" * 12,
        f"{ACCESS_ID[:17]} {ACCESS_ID[:18]}",
        "0" * 15 + " " + "f" * 16 + "F",
        "api_key=" + "ab" * 10,
        "toKen=" + "x" * 12,
    ]
    assert scan_texts(spark, texts) == [
        [],
        [("assign", 3, 28)],
        [],
        [("access", 18, 36)],
        [("hex", 16, 32)],
        [("assign", 0, 28), ("hex", 8, 28)],
        [("assign", 0, 18)],
    ]


def test_low_confidence_candidates_require_nearby_complement(spark):
    texts = [
        "pwd=tulip",
        "user=ada host=db.example.com",
        "user=ada pwd=tulip host=db.example.com",
        "user=ada\n\npwd=tulip",
        "user=ada\n[other]\npwd=tulip",
        "user=ada" + " " * 200 + "pwd=tulip",
        "user=ada" + " " * 201 + "pwd=tulip",
        OPAQUE_KEY,
        f"{ACCESS_ID}\n{OPAQUE_KEY}",
        "postgres://ada:tulip@db.example.com/shop",
        "see https://example.com/docs",
    ]
    assert [[span[0] for span in spans] for spans in scan_texts(spark, texts)] == [
        [],
        [],
        ["login", "password", "endpoint"],
        [],
        [],
        ["login", "password"],
        [],
        [],
        ["access", "opaque_key"],
        ["endpoint", "url_login"],
        [],
    ]


def test_interval_join_matches_brute_force(spark):
    fragments = [
        "user=ada",
        "pwd=tulip",
        "http://example.com",
        ACCESS_ID,
        OPAQUE_KEY,
        "c0de" * 4,
    ]
    fragments += [
        "secret=" + "z" * 12,
        "\n",
        "\n\n",
        "😀",
        *("plain" * n for n in range(1, 9)),
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(80)]
    assert scan_texts(spark, texts, reach=20) == [
        reference_all_spans(text, 20) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"{ACCESS_ID} and so on " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, ACCESS_ID),
        (3, ACCESS_ID),
        (3, "clean"),
        (None, ACCESS_ID),
    ]
    actual = scan_secrets(documents(spark, [*rows, (4, long_text)])).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(
        (doc_id, reference_high_confidence_spans(text or ""))
        for doc_id, text in [*rows, (4, long_text)]
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_redaction_merges_overlaps_and_preserves_other_data(spark):
    expected_by_text = {
        None: None,
        "": "",
        "pwd=tulip": "pwd=tulip",
        ACCESS_ID: "#",
        f"😀 token = {'ab' * 10} and {ACCESS_ID}.": "😀 # and #.",
        "use ftp://ada:tulip@example.com/files now": "use # now",
    }
    rows = [*enumerate(expected_by_text), (3, ACCESS_ID), (None, ACCESS_ID)]
    redacted_df = redact_secrets(documents(spark, rows), "#")
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sort_rows(redacted_df.collect()) == sort_rows(
        (n, expected_by_text[text], *CONFLICTING_COLUMN_NAMES) for n, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = run_secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_high_confidence_spans(texts[row.doc_id])
        kinds = [kind for kind, _, _ in spans]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert set(serialized_spans.split(",")) <= {"", *row.spans.split(",")}
