"""Score documents for toxicity using lexicon matches and their context."""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.documents import text_or_empty
from playtrail.llm.lexicon import LexiconMatcher
from playtrail.llm.tasks import apply_arrow_udf

DEFAULT_THRESHOLD = 0.3
# Common English insults, used as the default lexicon until one is trained on labelled documents.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scumbag stupid".split()
)
SEED_WEIGHT = 0.8
# Weight of a misspelling relative to the correct spelling, unless overridden by training.
MISSPELLING_WEIGHT_FACTOR = 0.7
# The logistic coefficients of ToxicityModel.features before any training.
PRIOR_COEFFICIENTS = (-4.0, 6.0, 6.0, 0.0)

# Context window sizes, in words on either side of a term.
QUOTE_WINDOW, CUE_WINDOW = 12, 4
# Cue words for reported speech and for addressing the reader directly.
REPORTING_CUES = frozenset(
    "called calling calls insult means quote quoted quoting said says shouted slur term word words"
    " wrote".split()
)
ADDRESSING_CUES = frozenset("u ur you your youre yours yourself yourselves".split())
QUOTED, REPORTED, ADDRESSED = 0.2, 0.45, 1.5

_WORD = re.compile(r"([^\W_]+)")
# Match a quotation mark in a separator, attached to the next (opening) or previous (closing) word.
_OPENING_QUOTE = re.compile(r"""[\s(\[:]["'“„«‘]\Z|«\s\Z""")
_CLOSING_QUOTE = re.compile(r"""^\S{0,4}["'”“’»]\W|^\s»""")
_QUOTED_LINE = re.compile(r"\n[\t ]*>[^\n]*$")
_MAX_CACHED_WORDS = 300_000


class LexiconHit(NamedTuple):
    """One occurrence of a word that matches the lexicon, with its context weight."""

    word: str
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic model that converts its hits into a score."""

    # For each entry, the probability that it alone makes a document toxic.
    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    misspelling_shares: Mapping[str, float] = field(default_factory=dict)
    # Allowlist of valid words that fuzzy-match a term, such as "lower" for "loser".
    ordinary_words: frozenset[str] = frozenset(
        "batch birch botch boron closer ditch hitch idiom laser loner looser loses lover lower"
        " maroon mormon pitch poser witch".split()
    )
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    def score(self, text: str) -> float:
        """Return the probability that ``text`` is toxic."""
        features = self.features(*self.hits(text))
        logit = sum(value * coef for value, coef in zip(features, self.coefficients))
        return (1 + math.tanh(logit / 2)) / 2

    def hits(self, text: str) -> tuple[list[LexiconHit], int]:
        """Return all lexicon hits in ``text`` and its total word count."""
        tokens = _WORD.split(f"\n{text.lower()}\n")
        words, separators = tokens[1::2], tokens[::2]
        matched_words = self._matching(set(words))
        if not matched_words:
            return [], len(words)
        hits, in_quoted_line = [], False
        for index, word in enumerate(words):
            if "\n" in separators[index]:
                in_quoted_line = bool(_QUOTED_LINE.search(separators[index]))
            if word in matched_words:
                hits.append(
                    LexiconHit(
                        word,
                        (
                            QUOTED
                            if in_quoted_line
                            else _compute_context_weight(words, separators, index)
                        ),
                    )
                )
        return hits, len(words)

    def features(self, hits: Sequence[LexiconHit], n_words: int) -> tuple[float, ...]:
        """Return the intercept, strongest hit, combined other hits and text length interaction."""
        strengths = sorted(self.word_weight(word) * context for word, context in hits)
        max_strength = min(strengths.pop(), 1.0) if strengths else 0.0
        # Squaring keeps many weak hits, such as a series of quotations, from scoring as toxic.
        remaining_strength = math.log1p(sum(strength**2 for strength in strengths))
        return (
            1.0,
            max_strength,
            remaining_strength,
            max_strength * math.log((n_words + 1) / 256),
        )

    def word_weight(self, word: str) -> float:
        """Return the probability that ``word`` alone makes a text toxic."""
        matches = self.matcher.match(word)
        if exact_matches := [entry for entry, edits in matches if not edits]:
            return max(self.weights[entry] for entry in exact_matches)
        if word in self.ordinary_words:
            return 0.0
        fuzzy_weights = [
            self.word_weight(term)
            * self.misspelling_shares.get(term, MISSPELLING_WEIGHT_FACTOR)
            for term, _ in matches
        ]
        return max(fuzzy_weights, default=0.0)

    @functools.cached_property
    def matcher(self) -> LexiconMatcher:
        return LexiconMatcher(self.weights)

    @functools.cached_property
    def _harmless_words(self) -> set[str]:
        return set()

    def _matching(self, words: set[str]) -> set[str]:
        negative_cache = self._harmless_words
        uncached_words = words - negative_cache
        matched_words = set(filter(self.matcher.match, uncached_words))
        if len(negative_cache) < _MAX_CACHED_WORDS:
            negative_cache.update(
                word for word in uncached_words - matched_words if len(word) < 32
            )
        return matched_words

    def __getstate__(self) -> dict:
        """Exclude cached state when the model is serialized for the executors."""
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def extract_words(text: str) -> list[str]:
    """Split ``text`` into lowercase alphanumeric words for lexicon matching."""
    return _WORD.findall(text.lower())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 at or above ``threshold``).

    Every word is matched against the model's lexicon, allowing for misspellings. Hits are
    downweighted in quotations or reported speech, and upweighted when directed at the reader.

    Scores depend only on the text. There is one output row per input row, including duplicates and
    null ids, so an empty input returns no rows. Null and empty texts score like any text with no
    hits. Texts are never truncated, and no shuffle is required.
    """
    scored = docs.select("doc_id", _build_score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # Workers reuse a broadcast across tasks, which preserves the lazily built automaton.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_arrow_udf(
        lambda text: broadcast_model.value.score(text), "double", text_or_empty()
    )


def _compute_context_weight(
    words: list[str], separators: list[str], index: int
) -> float:
    """Return the context weight of ``words[index]``. ``separators[n]`` precedes ``words[n]``."""
    preceding = reversed(separators[max(index - QUOTE_WINDOW, 0) : index + 1])
    following = separators[index + 1 : index + QUOTE_WINDOW + 2]
    quotes = (
        sep
        for sep in preceding
        if _OPENING_QUOTE.search(sep) or _CLOSING_QUOTE.search(sep)
    )
    if _OPENING_QUOTE.search(next(quotes, "")) and any(
        map(_CLOSING_QUOTE.search, following)
    ):
        return QUOTED
    context_words = words[max(index - CUE_WINDOW, 0) : index + CUE_WINDOW + 1]
    reporting_factor = 1.0 if REPORTING_CUES.isdisjoint(context_words) else REPORTED
    return reporting_factor * (
        1.0 if ADDRESSING_CUES.isdisjoint(context_words) else ADDRESSED
    )
