"""Credential detection and redaction using only built-in Spark functions.

*Strong* candidates are identified by their format alone. Others, such as a username, a short
password or a host, are sensitive only in combination. These *weak* candidates are reported when a
complementary part of a credential appears nearby.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.documents import document_key, text_or_empty
from playtrail.llm.tasks import materialize

DEFAULT_MAX_DISTANCE = 200
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one part of a credential. Patterns must not match across lines."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    # Validation regex. Matches that fail it are dropped, but their text is not rescanned.
    must_match: str = ""
    # Prefilter substrings. Every match contains one, and they are far cheaper to check than the regex.
    markers: tuple[str, ...] = ("",)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = r"(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNMENT
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_KEY_CHAR = r"[A-Za-z0-9+/_-]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"{_SECRET_ASSIGNMENT}{_VALUE_CHAR}+",
        strong=True,
        must_match=rf"^{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{12}}",
        markers=(":", "="),
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong=True, markers=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}", strong=True),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(pass(word|wd|phrase)|pwd|secret|token|api_?key){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        must_match=rf"^(?!{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{12,}}$)",
        markers=(":", "="),
    ),
    CredentialPattern(
        "url_login", SECRET, r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", markers=("://",)
    ),
    CredentialPattern(
        "opaque_key",
        SECRET,
        rf"(?<![A-Za-z0-9+/_.:-])(?={_KEY_CHAR}{{24}})(?={_KEY_CHAR}*\d){_KEY_CHAR}+={{0,2}}",
        must_match=r"^(?=.*[a-z])(?=.*[A-Z])",
    ),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name)?|login|uid|(client|account|app)_?id){_ASSIGNMENT}[\w.@+-]{{3,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"""(?i)(?<![a-z0-9])([a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
        rf"|(host(name)?|server|endpoint){_ASSIGNMENT}[\w.-]{{3,}}+(?!://)(:\d+)?"
        r"|(\d{1,3}\.){3}\d{1,3}:\d{2,5})",
    ),
)
# A scope ends at a blank line or before a configuration section header.
_SCOPE_DELIMITER = r"\n(?=[\t\r ]*\n|\[[^\]\n]+\][\t\r ]*\n)"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def scan_secrets(docs_df: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Return each document's ``doc_id`` and detected ``spans`` (``kind``, ``start``, ``end``).

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start,
    then by kind in ``CREDENTIAL_PATTERNS`` order. Only spans of different kinds can overlap. A weak
    secret is reported if an identifier or an endpoint is within ``reach`` characters in the same
    scope. A weak identifier or endpoint likewise requires a nearby secret.

    Produces one row per input row, including duplicates and null IDs; empty input gives an empty
    result. Null and empty texts have no spans. Texts of any length are scanned in full.
    """
    spans_df = _find_spans_by_document(docs_df.where(_may_contain_secret()), reach)
    joined_df = docs_df.select(document_key().alias("key")).join(
        spans_df, "key", "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return joined_df.select("key.doc_id", spans.alias("spans"))


def redact_secrets(
    docs_df: DataFrame,
    placeholder: str = "[REDACTED]",
    reach: int = DEFAULT_MAX_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace credentials in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping findings share one placeholder. If given, ``length_column`` is set to the new length
    of each redacted text. Documents that cannot contain a finding, including those with null text,
    pass through without a shuffle.
    """
    candidate_docs_df = materialize(docs_df.where(_may_contain_secret()))
    keyed_df = candidate_docs_df.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    joined_df = keyed_df.join(
        _find_spans_by_document(candidate_docs_df, reach), "key", "left"
    )
    text = F.col("document.text")
    spans = F.col("cuts")

    def extract_text_before(span: Column) -> Column:
        return F.substring(text, span["covered"] + 1, span["start"] - span["covered"])

    leading_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > span["covered"])
    )
    suffix = F.substring(text, F.array_max(spans["end"]) + 1, F.length(text))
    redacted_text = F.array_join(
        F.array_append(F.transform(leading_spans, extract_text_before), suffix),
        placeholder,
    )
    redacted_doc = F.col("document").withField("text", F.col("redacted"))
    if length_column:
        length = F.length("redacted").cast(docs_df.schema[length_column].dataType)
        redacted_doc = redacted_doc.withField(length_column, length)
    document = (
        F.when(F.isnull("redacted"), F.col("document"))
        .otherwise(redacted_doc)
        .alias("document")
    )
    redacted_df = (
        joined_df.withColumn("redacted", redacted_text)
        .select(document)
        .select("document.*")
    )
    return docs_df.where(~_may_contain_secret()).union(redacted_df)


def _may_contain_secret() -> Column:
    """Build a prefilter for texts matching a strong or secret pattern, which any finding requires."""
    text = text_or_empty()

    def matches_rule(rule: CredentialPattern) -> Column:
        has_marker = functools.reduce(operator.or_, map(text.contains, rule.markers))
        return has_marker & text.rlike(rule.pattern)

    prefilter_rules = [
        rule for rule in CREDENTIAL_PATTERNS if rule.strong or rule.role == SECRET
    ]
    return functools.reduce(operator.or_, map(matches_rule, prefilter_rules))


def _find_spans_by_document(docs_df: DataFrame, reach: int) -> DataFrame:
    """Return ``spans`` and ``cuts`` for each document ``key`` with findings.

    ``cuts`` holds the same spans along with ``covered``, the maximum end offset of preceding spans.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates_df = materialize(_extract_candidates(docs_df))
    findings_df = candidates_df.where("strong").unionByName(
        _find_paired_candidates(candidates_df, reach)
    )
    document_window = Window.partitionBy("key").orderBy("start", "part")
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "part", "end", "kind", "covered"))
    )

    def to_span(finding: Column) -> Column:
        return F.struct(
            *[finding[name].alias(name) for name in ("kind", "start", "end")]
        )

    grouped_df = (
        findings_df.withColumn("covered", max_previous_end)
        .groupBy("key")
        .agg(sorted_findings.alias("cuts"))
    )
    return grouped_df.withColumn("spans", F.transform("cuts", to_span))


def _extract_candidates(docs_df: DataFrame) -> DataFrame:
    """Extract all valid credential pattern matches with their offsets and scope index.

    Spark's regex extraction does not return offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """

    def extract_matches(rule_index: int, rule: CredentialPattern) -> Column:
        def build_match_struct(gap: Column, match: Column) -> Column:
            return F.struct(
                F.lit(rule_index).alias("part"),
                F.length(gap).alias("gap"),
                F.length(match).alias("width"),
                F.regexp_count(gap, F.lit(_SCOPE_DELIMITER)).alias("breaks"),
                match.rlike(rule.must_match).alias("accepted"),
            )

        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        return F.zip_with(F.split("text", rule.pattern), matches, build_match_struct)

    def get_rule_field(field: str) -> Column:
        return F.get(
            F.lit([getattr(rule, field) for rule in CREDENTIAL_PATTERNS]), "part"
        ).alias(field)

    all_matches = F.concat(
        *[
            extract_matches(rule_index, rule)
            for rule_index, rule in enumerate(CREDENTIAL_PATTERNS)
        ]
    )
    matches_df = (
        docs_df.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(all_matches).alias("step_no", "step"))
        .select("key", "step_no", "step.*")
        .where(F.col("width").isNotNull())
        .distinct()
    )
    cumulative_window = Window.partitionBy("key", "part").orderBy("step_no")
    end = F.sum(F.col("gap") + F.col("width")).over(cumulative_window)
    with_offsets_df = matches_df.withColumns(
        {"end": end, "scope": F.sum("breaks").over(cumulative_window)}
    )
    return with_offsets_df.where("accepted").select(
        "key",
        "scope",
        "part",
        (F.col("end") - F.col("width")).alias("start"),
        "end",
        *map(get_rule_field, ("kind", "role", "strong")),
    )


def _find_paired_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Find weak candidates with a complementary match within ``reach``, using a binned range join.

    A candidate padded by ``reach`` is longer than a bin, so it covers an edge of every bin it
    overlaps. The minimum start and maximum end per bin are therefore enough to test for overlap,
    which avoids generating candidate pairs.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    start, end = F.col("start"), F.col("end")
    is_secret = F.col("role") == SECRET
    bin_bounds_df = (
        candidates_df.withColumn("bin", explode_bins(start, end))
        .groupBy("key", "scope", "bin", is_secret.alias("partner_is_secret"))
        .agg(F.min(start).alias("partner_start"), F.max(end).alias("partner_end"))
    )
    binned_weak_df = candidates_df.where(~F.col("strong")).withColumn(
        "bin", explode_bins(start - reach, end + reach)
    )
    overlaps = (F.col("partner_start") <= end + reach) & (
        F.col("partner_end") >= start - reach
    )
    return (
        binned_weak_df.join(bin_bounds_df, ["key", "scope", "bin"])
        .where(overlaps & (is_secret != F.col("partner_is_secret")))
        .select(*candidates_df.columns)
        .distinct()
    )
