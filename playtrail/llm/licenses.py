"""Detect licence notices and SPDX tags in documents."""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame

from playtrail.llm.documents import text_or_empty
from playtrail.llm.license_terms import (
    LICENSE_FAMILIES,
    LicenseTerms,
    evaluate_expression,
    family_of,
    tokenize_expression,
)
from playtrail.llm.tasks import apply_arrow_udf

# Notices whose match counts and positions are reported: lower-case phrase to licence family.
BASE_NOTICES = {
    "all rights reserved": "reserved",
    "cc by": "cc-by",
    "general public license": "gpl",
}
# Additional licence notice phrases.
OTHER_NOTICES = {
    "affero general public license": "agpl",
    "alle rechte vorbehalten": "reserved",
    "apache licence": "apache",
    "apache license": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd licence": "bsd",
    "bsd license": "bsd",
    "business source license": "busl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "common development and distribution license": "cddl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "reserved",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "server side public license": "sspl",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}
_NOTICES = BASE_NOTICES | OTHER_NOTICES
_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_SEPARATOR = re.compile(rb"""["']?[\t ]*:[\t ]*["']?""")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_DELIMITERS_TO_SPACE = bytes(
    b if _WORD.match(bytes([b])) else ord(" ") for b in range(256)
)
_FINDINGS_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
    " base_labels array<string>, labels array<string>, expressions array<string>, score double"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and licence findings.

    ASCII letters are lower-cased, and words are split on non-alphanumeric ASCII characters. A
    single Aho-Corasick automaton matches every notice and ``SPDX-License-Identifier`` tag.

    - ``n_words``: the word count.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``BASE_NOTICES``
      matches, the word offsets of the first and last (null if none), and their families.
    - ``labels``: the families of all notices and tags, distinct and sorted.
    - ``expressions``: the SPDX expressions, in document order.
    - ``score``: how much reuse is restricted, from 0 (unrestricted, or no match) to 1 (all rights
      reserved). The most restrictive match sets the score. A notice nested in a longer notice or
      an SPDX expression is not scored separately. A malformed expression is treated as every
      family it names, plus ``unknown``.

    Returns one row per input row, including duplicates and null ids; empty input returns no rows.
    Null text is treated as empty. Texts are never truncated, and no shuffle is required.
    """
    findings = apply_arrow_udf(
        scan_text, _FINDINGS_SCHEMA, text_or_empty().cast("binary")
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def scan_text(text: bytes) -> dict:
    """Return the :func:`scan_licenses` findings for a single UTF-8 text."""
    text = text.lower()
    words = text.translate(_DELIMITERS_TO_SPACE).split()
    matches = _find_phrases(words)
    base_matches = [
        (start, phrase) for start, _, phrase in matches if phrase in BASE_NOTICES
    ]

    license_terms, expressions = [], []
    has_tag = any(phrase == _SPDX_TAG for _, _, phrase in matches)
    word_ends = [word.end() for word in _WORD.finditer(text)] if has_tag else []
    consumed_end = 0
    for _, end, phrase in matches:
        if end <= consumed_end:
            continue
        consumed_end = end
        if phrase != _SPDX_TAG:
            license_terms.append(_build_license_terms({_NOTICES[phrase]}))
        elif separator := _SPDX_TAG_SEPARATOR.match(text, word_ends[end - 1]):
            tokens, expression_end = tokenize_expression(text, separator.end())
            consumed_end += len(_WORD.findall(text, separator.end(), expression_end))
            expressions.append(text[separator.end() : expression_end].decode())
            try:
                license_terms.append(evaluate_expression(tokens))
            except ValueError:
                license_terms.append(
                    _build_license_terms({"unknown", *map(family_of, tokens)})
                )

    labels = {_NOTICES[phrase] for _, _, phrase in matches if phrase != _SPDX_TAG}
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": base_matches[0][0] if base_matches else None,
        "last_word": base_matches[-1][0] if base_matches else None,
        "base_labels": sorted({BASE_NOTICES[phrase] for _, phrase in base_matches}),
        "labels": sorted(labels.union(*(terms.families for terms in license_terms))),
        "expressions": expressions,
        "score": max((terms.restriction for terms in license_terms), default=0.0),
    }


def _build_license_terms(families: set[str]) -> LicenseTerms:
    return LicenseTerms(
        frozenset(families), max(LICENSE_FAMILIES[family] for family in families)
    )


def _find_phrases(words: list[bytes]) -> list[tuple[int, int, str]]:
    """Return ``(start, end, phrase)`` matches in word offsets, sorted by start, longest first."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, prev_end_index, n_spaces = [], 0, 0
    for end_index, phrase in _build_automaton().iter(padded_text):
        n_spaces += padded_text.count(" ", prev_end_index, end_index)
        prev_end_index = end_index
        matches.append((n_spaces - phrase.count(" ") - 1, n_spaces, phrase))
    return sorted(matches, key=lambda match: (match[0], -match[1]))


@functools.cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build a matcher over bytes decoded as Latin-1. Space padding enforces word boundaries."""
    automaton = ahocorasick.Automaton()
    for phrase in (*_NOTICES, _SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton
