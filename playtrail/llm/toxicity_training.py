"""Train a toxicity lexicon, in any language, from labelled documents."""

from __future__ import annotations

import dataclasses
import functools
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.documents import text_or_empty
from playtrail.llm.lexicon import STEM_WILDCARD
from playtrail.llm.stretches import hash_ngrams, hash_words
from playtrail.llm.tasks import (
    apply_arrow_udf,
    map_batches,
    materialize,
    iter_text_chunks,
)
from playtrail.llm.toxicity import (
    MISSPELLING_WEIGHT_FACTOR,
    PRIOR_COEFFICIENTS,
    SEED_TERMS,
    SEED_WEIGHT,
    ToxicityModel,
    extract_words,
)

MAX_EXAMPLES = 50_000
MAX_ENTRIES = 20_000
STEM_LENGTHS = range(4, 8)
_ROOT_LENGTH = STEM_LENGTHS[0]
_MAX_WORD_LENGTH = 40
_MIN_WEIGHT = 0.25
# An entry with at least this weight explains the label of every toxic example that contains it.
_EXPLAINING_WEIGHT = 0.5
# A word or stem must occur in more toxic examples than this to be a candidate.
_CHANCE_OCCURRENCES = 2
# Prior odds that an entry is a toxic term. With so many rare words, some occur only in toxic
# examples by chance, so the prior is low unless there is other evidence for the entry.
_TERM_ODDS, _SUSPECT_ODDS = 1e-6, 1e-3
_NUM_BANDS = 8
# A fuzzy match must occur in at least this many clean examples to be allowlisted.
_MIN_CLEAN_OCCURRENCES = 2
_CHUNK_BYTES = 4 * 2**20


class _OccurrenceCounts(NamedTuple):
    toxic: float
    clean: float


class _ToxicExamples(NamedTuple):
    """Per-example sample weights (``votes``) and the example and entry index of each occurrence."""

    votes: np.ndarray
    example_nos: np.ndarray
    entry_nos: np.ndarray

    def without_users_of(self, entry_indices: list[int]) -> _ToxicExamples:
        sample_weights = self.votes.copy()
        sample_weights[self.example_nos[np.isin(self.entry_nos, entry_indices)]] = 0
        mask = sample_weights[self.example_nos] > 0
        return _ToxicExamples(
            sample_weights, self.example_nos[mask], self.entry_nos[mask]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled rows are sampled by a hash of their ids, and at most
    ``max_entries`` words and stems are considered for the lexicon. These two limits bound all
    collected and broadcast data.

    Null labels and null ids are ignored, and examples are deduplicated by text and label. If either
    class has no examples, the untrained model with the default English lexicon is returned.
    """
    examples = _sample_examples(docs, labels, max_examples)
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return ToxicityModel()
    model = ToxicityModel(_learn_lexicon(examples, class_sizes, max_entries))
    model = _learn_misspellings(examples, model, max_entries)
    return dataclasses.replace(model, coefficients=_calibrate(examples, model))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )


def _extract_entries(text: str) -> set[str]:
    """Return the distinct words in ``text`` and their stems."""
    words = {word for word in set(extract_words(text)) if len(word) <= _MAX_WORD_LENGTH}
    stems = {word[:n] for n in STEM_LENGTHS for word in words if len(word) >= n}
    return words | {stem + STEM_WILDCARD for stem in stems}


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        doc_counts, toxic_counts = Counter(), Counter()
        for text, toxic in zip(chunk["text"].to_pylist(), chunk["toxic"].to_pylist()):
            entries = _extract_entries(text)
            doc_counts.update(entries)
            if toxic:
                toxic_counts.update(entries)
        yield [
            list(doc_counts),
            list(doc_counts.values()),
            [toxic_counts.get(entry, 0) for entry in doc_counts],
        ]


def _learn_lexicon(
    examples: DataFrame, class_sizes: dict[int, int], max_entries: int
) -> dict[str, float]:
    """Find the words and stems associated with the toxic label and compute their weights."""
    clean_uses = _find_candidate_entries(examples, class_sizes, max_entries)
    entries = sorted({*clean_uses, *SEED_TERMS})
    toxic = _collect_toxic_examples(examples.where("toxic = 1"), entries)
    return _choose_entries(entries, toxic, clean_uses, class_sizes[0])


def _choose_entries(
    entries: list[str], toxic: _ToxicExamples, clean_uses: dict[str, int], n_clean: int
) -> dict[str, float]:
    """Select high-confidence entries, then add weaker candidates that have supporting evidence.

    A toxic example with no known term must contain an unknown one, e.g. in a rare language. These
    terms are selected greedily by weight, which excludes harmless words that co-occur in the same
    few examples. Finally, rare variants are added: entries that share a prefix with a selected
    entry or with each other.
    """
    entry_to_index = {entry: index for index, entry in enumerate(entries)}
    compute_weights = functools.partial(
        _compute_entry_weights, entries, clean_uses=clean_uses, n_clean=n_clean
    )
    weights, unexplained = compute_weights(toxic, odds=_TERM_ODDS), toxic
    selected = [
        entry for entry, weight in weights.items() if weight >= _EXPLAINING_WEIGHT
    ]
    while selected:
        unexplained = unexplained.without_users_of(
            [entry_to_index[entry] for entry in selected]
        )
        residual_weights = compute_weights(
            unexplained, odds=_SUSPECT_ODDS, more_uses_than=_CHANCE_OCCURRENCES
        )
        best = sorted(
            residual_weights, key=lambda entry: (residual_weights[entry], len(entry))
        )[-1:]
        selected = [
            entry for entry in best if residual_weights[entry] >= _EXPLAINING_WEIGHT
        ]
        weights |= {entry: residual_weights[entry] for entry in selected}

    candidates = compute_weights(toxic, odds=_SUSPECT_ODDS)
    roots = {entry[:_ROOT_LENGTH] for entry in weights}
    n_variants = Counter(
        entry[:_ROOT_LENGTH] for entry in candidates if STEM_WILDCARD not in entry
    )
    for entry, weight in candidates.items():
        if entry[:_ROOT_LENGTH] in roots or n_variants[entry[:_ROOT_LENGTH]] > 1:
            weights[entry] = max(weight, weights.get(entry, 0))
    return weights


def _compute_entry_weights(
    entries: list[str],
    toxic: _ToxicExamples,
    clean_uses: dict[str, int],
    n_clean: int,
    odds: float,
    more_uses_than: float = -math.inf,
) -> dict[str, float]:
    """Weight entries using the given toxic examples and all clean ones, dropping low weights."""
    toxic_counts = np.bincount(
        toxic.entry_nos, toxic.votes[toxic.example_nos], len(entries)
    )
    n_toxic = float(toxic.votes.sum())
    entry_counts = {
        entry: _OccurrenceCounts(n, clean_uses.get(entry, 0))
        for entry, n in zip(entries, toxic_counts.round(9).tolist())
        if n > more_uses_than
    }

    # Score a stem by its marginal counts over its most frequent longer form. This excludes "idio*"
    # when "idiot" covers it, but keeps stems with many suffixes.
    longer_form_counts: dict[str, _OccurrenceCounts] = {}
    for entry, counts in entry_counts.items():
        for stem in {
            entry.removesuffix(STEM_WILDCARD)[:n] + STEM_WILDCARD for n in STEM_LENGTHS
        } - {entry}:
            longer_form_counts[stem] = max(counts, longer_form_counts.get(stem, counts))

    base_rate = n_toxic / (n_toxic + n_clean)
    weights = {}
    for entry, counts in entry_counts.items():
        if entry in SEED_TERMS:
            weights[entry] = (counts.toxic + SEED_WEIGHT) / (
                counts.toxic + counts.clean + 1
            )
        else:
            covered = longer_form_counts.get(entry, _OccurrenceCounts(0, 0))
            marginal = _OccurrenceCounts(
                counts.toxic - covered.toxic, counts.clean - covered.clean
            )
            weights[entry] = _estimate_weight(*marginal, base_rate, odds)
    return {
        entry: round(weight, 4)
        for entry, weight in weights.items()
        if weight >= _MIN_WEIGHT
    }


def _find_candidate_entries(
    examples: DataFrame, class_sizes: dict[int, int], max_entries: int
) -> dict[str, int]:
    """Return clean-example counts for seed terms and entries overrepresented in toxic examples."""
    base_rate = class_sizes[1] / sum(class_sizes.values())
    n_docs = F.col("n_docs")
    n_toxic = F.col("n_toxic")
    counts = (
        map_batches(
            examples, _count_entries, "entry string, n_docs bigint, n_toxic bigint"
        )
        .groupBy("entry")
        .agg(F.sum(n_docs).alias("n_docs"), F.sum(n_toxic).alias("n_toxic"))
    )
    is_seed = F.col("entry").isin(*SEED_TERMS)
    is_overrepresented = (n_toxic > _CHANCE_OCCURRENCES) & (
        n_toxic > n_docs * min(3 * base_rate, 0.5)
    )
    association_score = (n_toxic - n_docs * base_rate) / F.sqrt(n_docs)
    ranked = counts.where(is_seed | is_overrepresented).orderBy(
        is_seed.desc(), association_score.desc(), "entry"
    )
    return dict(ranked.limit(max_entries).select("entry", n_docs - n_toxic).collect())


def _collect_toxic_examples(examples: DataFrame, entries: list[str]) -> _ToxicExamples:
    """Collect the entries that each example contains and compute its sample weight.

    Near-duplicates, detected with MinHash, share a total weight of one. Otherwise every harmless
    word in a heavily duplicated toxic text would look like a toxic term.
    """
    entry_to_index = {entry: index for index, entry in enumerate(entries)}
    hash_multipliers = np.random.default_rng(0).integers(
        0, 2**64, (_NUM_BANDS, 2), np.uint64
    ) | np.uint64(1)

    def extract_entries_and_bands(text: str) -> tuple[list[int], list[int]]:
        shingles = hash_ngrams(hash_words([b"", b"", b"", *text.encode().split()]), 3)
        bands = [
            sum(int((shingles * n).min()) >> 2 for n in band)
            for band in hash_multipliers
        ]
        return [
            entry_to_index[entry]
            for entry in _extract_entries(text) & entry_to_index.keys()
        ], bands

    entries_and_bands = apply_arrow_udf(
        extract_entries_and_bands, "used array<int>, bands array<bigint>", F.col("text")
    )
    table = examples.select(entries_and_bands.alias("text")).select("text.*").toArrow()
    n_copies = np.ones(len(table))
    for band in np.array(table["bands"].to_pylist()).T:
        _, bucket_indices, bucket_sizes = np.unique(
            band, return_inverse=True, return_counts=True
        )
        n_copies = np.maximum(n_copies, bucket_sizes[bucket_indices])
    entry_lists = table["used"].combine_chunks()
    example_indices = entry_lists.value_parent_indices().to_numpy()
    entry_indices = entry_lists.flatten().to_numpy()
    return _ToxicExamples(1 / n_copies, example_indices, entry_indices)


def _estimate_weight(
    n_toxic: float, n_clean: float, base_rate: float, odds: float
) -> float:
    """Return an entry's normalized excess toxic rate times the posterior that it is a toxic term.

    Documents containing a toxic term are assumed to be toxic at a rate drawn from Beta(2, 1), and
    those containing any other entry at the base rate.
    """
    n_docs = n_toxic + n_clean
    term_log_likelihood = (
        math.lgamma(n_toxic + 2) + math.lgamma(n_clean + 1) - math.lgamma(n_docs + 3)
    )
    null_log_likelihood = n_toxic * math.log(base_rate) + n_clean * math.log1p(
        -base_rate
    )
    log_odds = math.log(2 * odds) + term_log_likelihood - null_log_likelihood
    rate = (n_toxic + 2) / (n_docs + 3)
    return (1 + math.tanh(log_odds / 2)) / 2 * (rate - base_rate) / (1 - base_rate)


def _learn_misspellings(
    examples: DataFrame, model: ToxicityModel, limit: int
) -> ToxicityModel:
    """Allowlist fuzzy matches that are valid words and fit each term's misspelling factor."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def find_fuzzy_matches(text: str) -> list[str]:
        words = {hit.word for hit in broadcast_model.value.hits(text)[0]}
        return [
            word
            for word in words
            if all(edits for _, edits in broadcast_model.value.matcher.match(word))
        ]

    words = apply_arrow_udf(find_fuzzy_matches, "array<string>", F.col("text"))
    word_counts = (
        examples.select("toxic", F.explode_outer(words).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count("*").alias("n_docs"), F.sum("toxic").alias("n_toxic"))
        .orderBy(F.desc("n_docs"), "word")
    )
    allowlist = set(model.ordinary_words)
    n_spellings = Counter()
    toxic_rate_sums = Counter()
    for row in word_counts.limit(limit).collect():
        if row.n_docs - row.n_toxic >= max(_MIN_CLEAN_OCCURRENCES, row.n_toxic):
            allowlist.add(row.word)
        for term, _ in model.matcher.match(row.word):
            # Weight spellings equally, so terms with many harmless fuzzy matches get a low factor.
            n_spellings[term] += 1
            toxic_rate_sums[term] += row.n_toxic / row.n_docs
    factors = {
        term: (toxic_rate_sums[term] + MISSPELLING_WEIGHT_FACTOR) / (n + 1)
        for term, n in n_spellings.items()
    }
    return dataclasses.replace(
        model, misspelling_shares=factors, ordinary_words=frozenset(allowlist)
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression on the model's features, L2-regularized towards the prior."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def extract_features(text: str) -> tuple[float, ...]:
        return broadcast_model.value.features(*broadcast_model.value.hits(text))

    features_col = apply_arrow_udf(
        extract_features, "array<double>", F.col("text")
    ).alias("features")
    table = examples.select(features_col, "toxic").toArrow()
    features = np.array(table["features"].to_pylist())
    labels = table["toxic"].to_numpy()
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
        return log_loss + np.square(candidate - prior).sum() / 2

    for _ in range(25):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min((coefficients - step / 4**n for n in range(4)), key=loss)
    return tuple(coefficients.round(4).tolist())
