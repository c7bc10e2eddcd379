import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm.license_terms import LICENSE_FAMILIES, evaluate_expression
from playtrail.llm.licenses import scan_licenses, scan_text
from playtrail.llm.queries import run_license_scan
from playtrail.sources.parquet import read_table
from tests.llm.corpus import documents, sort_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
FRAGMENTS = [*" -\n_é\x00\xa0:(", "CC", "by", *PHRASES, "SPDX-License-Identifier"]


def reference_license_scan(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        sorted({label for _, label in matches}),
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_notices_match_reference_scan(fragments):
    text = "".join(fragments)
    assert tuple(scan_text(text.encode()).values())[:5] == reference_license_scan(text)


@pytest.mark.parametrize(
    ("expression", "labels", "score"),
    [
        ("MIT", ["mit"], 0.1),
        ("GPL-2.0+ OR MIT */", ["gpl", "mit"], 0.1),
        ("MIT AND GPL-3.0-or-later", ["gpl", "mit"], 0.6),
        ("MIT OR MPL-2.0 AND AGPL-3.0", ["agpl", "mit", "mpl"], 0.1),
        ("(MIT OR MPL-2.0) AND AGPL-3.0", ["agpl", "mit", "mpl"], 0.7),
        ("CC0-1.0 AND GPL-2.0 WITH Classpath-exception-2.0", ["cc0", "gpl"], 0.4),
        ("Apache-2.0 OR CC-BY-NC-4.0", ["apache", "cc-by", "cc-by-nc"], 0.1),
        ("LicenseRef-Own -->", ["unknown"], 0.5),
        ("MIT applies to this file", ["mit"], 0.1),
        ("MIT\nAND GPL-3.0", ["mit"], 0.1),
        ("(GPL-3.0 OR MIT", ["gpl", "mit", "unknown"], 0.6),
        ("MIT OR", ["mit", "unknown"], 0.5),
        ("", ["unknown"], 0.5),
        ("MIT. All rights reserved.", ["mit", "reserved"], 1.0),
    ],
)
def test_spdx_tag_labels_and_scores(expression, labels, score):
    result = scan_text(f"/* SPDX-License-Identifier: {expression}".encode())
    assert (result["labels"], result["score"]) == (labels, score)


@given(
    st.recursive(
        st.sampled_from(sorted(LICENSE_FAMILIES)).map(
            lambda name: ([name], LICENSE_FAMILIES[name], "and")
        ),
        lambda children: st.builds(
            lambda operator, *operands: (
                [
                    *to_parenthesized_tokens(operands[0], operator),
                    operator,
                    *to_parenthesized_tokens(operands[1], operator),
                ],
                {"or": min, "and": max}[operator](operand[1] for operand in operands),
                operator,
            ),
            st.sampled_from(["and", "or"]),
            children,
            children,
        ),
    )
)
def test_evaluates_arbitrary_expression_trees(tree):
    tokens, expected, _ = tree
    assert evaluate_expression(tokens).restriction == expected


def to_parenthesized_tokens(tree, parent_op):
    tokens, _, child_op = tree
    return ["(", *tokens, ")"] if (parent_op, child_op) == ("and", "or") else tokens


def test_longest_matching_notice_determines_score():
    result = scan_text(b"Under the GNU Lesser General\nPublic License.")
    assert (result["base_labels"], result["labels"]) == (["gpl"], ["gpl", "lgpl"])
    assert result["score"] == 0.4


def test_handles_edge_case_rows(spark):
    nested = "SPDX-License-Identifier: " + "(" * 5000 + "MIT" + ")" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, "CC BY"),
        (3, "cc by " * 100_000),
        (4, nested),
        (4, nested),
    ]
    result_df = scan_licenses(documents(spark, rows)).drop("labels", "expressions")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *reference_license_scan(text or ""), score)
        for (doc_id, text), score in zip(rows, [0.0, 0.0, 0.2, 0.2, 0.1, 0.1])
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = run_license_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        *stats, labels = reference_license_scan(texts[row.doc_id])
        assert row[1:6] == (*stats, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
