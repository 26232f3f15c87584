"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labelled texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.additive import sigmoid
from plumbline.llm.characters import (
    CHAR_KINDS,
    SPACE,
    ConcatenatedTexts,
    runs,
    hash_spans,
)
from plumbline.llm.lexicon import STEM_WILDCARD, NormalizedTexts, TermMatcher
from plumbline.llm.tasks import (
    WORD_SLICE_BYTES,
    collect_model_parts,
    map_texts,
    split_batches,
    apply_text_scorer,
)
from plumbline.runtime import drops_intermediates, materialize

THRESHOLD = 0.7
# Harmless English phrases that contain a word which is also used as an insult.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# A term is redundant if this fraction of its toxic occurrences are in texts with the same stronger top term.
_COOCCURRENCE_THRESHOLD = 0.85
_SHINGLE_WORDS = 5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases, in ``TermMatcher`` syntax.

    A text's *density* is its total match weight divided by the sum of its word count and ``padding_words``.
    The padding prevents a single match from flagging a short text. The log-odds of toxicity are
    ``bias + slope * sqrt(density)``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    padding_words: int = 100
    bias: float = -4.0
    slope: float = 60.0

    def densities(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function that computes the density of each text."""
        matcher = TermMatcher(list(self.weights), self.exceptions)
        weights = np.array([*self.weights.values()])

        def compute_densities(texts: Sequence[str]) -> np.ndarray:
            matches = matcher.find(texts)
            match_weights = np.bincount(
                matches.texts, weights[matches.terms], len(texts)
            )
            return np.maximum(match_weights, 0) / np.maximum(
                matches.word_counts + self.padding_words, 1
            )

        return compute_densities


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Term selection settings for learning a lexicon.

    Candidates are whole words and their prefixes of ``stem_lengths``, normalized as in the matcher. Each distinct
    word counts as one occurrence per text, so a stem accumulates counts across its forms and repeats add nothing.
    A term needs at least ``min_precision`` of its occurrences in toxic texts and a likelihood-ratio statistic of
    at least ``min_evidence``. Qualifying terms are selected unless they overlap or co-occur with a stronger term.
    Words that match a stem but have a precision below half of ``min_precision`` are added as exceptions.
    """

    stem_lengths: range = range(3, 11)
    min_precision: float = 0.5
    min_evidence: float = 20.0


def toxicity_score(lexicon: Lexicon, text: str | Column = "text") -> Column:
    """Return the probability that the full text is toxic. Null, empty and unmatched texts get the minimum score."""
    density_fn = lexicon.densities()
    return apply_text_scorer(
        lambda texts: sigmoid(
            lexicon.bias + lexicon.slope * np.sqrt(density_fn(texts))
        ),
        text,
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns regardless of their names.

    Each row is scored independently on its full text, so ids and duplicates have no effect. Empty in, empty out.
    """
    return docs.filter(toxicity_score(lexicon) < threshold)


@drops_intermediates()
def fit_lexicon(
    examples: DataFrame,
    known: Lexicon = Lexicon({}),
    learning: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Extend ``known`` with terms learned from the bounded ``sample_labelled_texts`` output (label 1 is toxic).

    Candidates are counted, merged and pruned in Spark. Only the final lexicon is collected, after a size check.
    Terms are weighted by precision. Return ``known`` unchanged if a label is missing or no term qualifies.
    """
    examples = materialize(examples)
    deduplicated = materialize(_deduplicate_by_minhash(examples))
    word_counts = materialize(_count_word_occurrences(deduplicated))
    toxic_count, total_count, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("uses"), F.count("*")
    ).first()
    if not total_count or toxic_count in (0, total_count):
        return known
    # Correct for multiple testing: the best of n words reaches a statistic of about 2 ln n by chance alone.
    learning = replace(
        learning, min_evidence=max(learning.min_evidence, 2 * math.log(vocab_size))
    )
    terms = materialize(
        _merged(
            materialize(
                _select_candidate_terms(
                    word_counts, toxic_count / total_count, learning
                )
            ),
            learning,
        )
    )
    matched_words = materialize(
        _explode_matching_terms(word_counts, learning).join(
            terms.select("term", "strength"), "term"
        )
    )
    # Spell each term as it appears in the most frequent word that it matches.
    name_parts = F.left("word", F.length(_strip_wildcard("term"))), F.regexp_extract(
        "term", r"\*?$", 0
    )
    names = matched_words.groupBy("term").agg(
        F.max_by(F.concat(*name_parts), F.struct("uses", "word")).alias("name")
    )
    selected = terms.join(
        _find_cooccurring_terms(terms, matched_words, deduplicated), "term", "left_anti"
    ).join(names, "term")
    weights = collect_model_parts(
        selected.select("name", F.expr("toxic / (uses + 1) AS weight"))
    ).sort_by("name")
    if not len(weights):
        return known

    word_precision = matched_words.groupBy(_to_skeleton("word")).agg(
        F.max("word").alias("word"),
        F.expr("(sum(toxic) + 1) / (sum(uses) + 2) AS precision"),
    )
    exceptions = collect_model_parts(
        word_precision.filter(F.col("precision") < learning.min_precision / 2).select(
            "word"
        )
    )
    learned = replace(
        known,
        weights={**dict(zip(*weights.to_pydict().values())), **known.weights},
        exceptions=(*known.exceptions, *sorted(exceptions["word"].to_pylist())),
    )
    return _calibrate_lexicon(learned, examples)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so that words in duplicated texts do not appear significant."""

    def compute_minhashes(texts: list[str]) -> np.ndarray:
        joined = ConcatenatedTexts(texts)
        starts, ends = runs(joined.through(CHAR_KINDS) != SPACE)
        text_indices = joined.owners(starts)
        text_last_word = np.searchsorted(text_indices, text_indices, "right") - 1
        shingle_last_word = np.minimum(
            np.arange(len(starts)) + _SHINGLE_WORDS - 1, text_last_word
        )
        minhashes = np.full(len(texts), np.inf)
        np.minimum.at(
            minhashes,
            text_indices,
            hash_spans(joined.codes, starts, ends[shingle_last_word]).astype(float),
        )
        return minhashes

    hashed = examples.select(
        "label", "text", apply_text_scorer(compute_minhashes, "text").alias("family")
    )
    return hashed.groupBy("label", "family").agg(F.min("text").alias("text"))


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Return each ``word``'s document frequency across all texts (``uses``) and toxic texts (``toxic``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", WORD_SLICE_BYTES):
            total_counts, toxic_counts = Counter(), Counter()
            vocabularies = NormalizedTexts(batch["text"].to_pylist()).vocabularies()
            for label, words in zip(batch["label"].to_pylist(), vocabularies):
                total_counts.update(words)
                toxic_counts.update(words if label else ())
            if total_counts:
                columns = [
                    list(total_counts),
                    list(total_counts.values()),
                    [toxic_counts.get(word, 0) for word in total_counts],
                ]
                yield pa.record_batch(columns, ["word", "uses", "toxic"])

    partial_counts = examples.mapInArrow(
        count_words, "word string, uses bigint, toxic bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )


def _to_skeleton(word: str) -> Column:
    """Convert a word from ``NormalizedTexts.vocabularies`` to the canonical form used by the matcher."""
    return F.translate(word, "l", "i")


def _strip_wildcard(term: str) -> Column:
    return F.rtrim(term, F.lit(STEM_WILDCARD))


def _generate_stems(word: Column, learning: LexiconTrainingConfig) -> Column:
    lengths = F.filter(
        F.lit(list(learning.stem_lengths)).cast("array<int>"),
        lambda n: n <= F.length(word),
    )
    return F.transform(
        lengths, lambda length: F.concat(F.left(word, length), F.lit(STEM_WILDCARD))
    )


def _explode_matching_terms(
    words: DataFrame, learning: LexiconTrainingConfig
) -> DataFrame:
    """Explode ``words`` into one row for each ``term`` that would match the word."""
    normalized = words.withColumn("skeleton", _to_skeleton("word"))
    skeleton = F.col("skeleton")
    return normalized.withColumn(
        "term", F.explode(F.array_append(_generate_stems(skeleton, learning), skeleton))
    )


def _select_candidate_terms(
    words: DataFrame, toxic_rate: float, learning: LexiconTrainingConfig
) -> DataFrame:
    """Select significant terms. ``strength`` ranks them by likelihood-ratio statistic, then by specificity."""
    terms = _explode_matching_terms(words, learning).groupBy("term")
    counts = terms.agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    toxic = F.col("toxic")
    clean = F.expr("uses - toxic")
    precision = F.expr("toxic / uses")
    clean_log_ratio = F.coalesce(
        clean * F.log((1 - precision) / (1 - toxic_rate)), F.lit(0)
    )
    g_statistic = 2 * (toxic * F.log(precision / toxic_rate) + clean_log_ratio)
    is_significant = (precision >= max(learning.min_precision, toxic_rate)) & (
        g_statistic >= learning.min_evidence
    )
    strength = F.struct(
        g_statistic, ~F.col("term").endswith(STEM_WILDCARD), F.length("term"), "term"
    )
    return counts.filter(is_significant).withColumn("strength", strength)


def _merged(candidates: DataFrame, learning: LexiconTrainingConfig) -> DataFrame:
    """Resolve overlapping terms, equivalent to greedily selecting non-overlapping terms by descending strength.

    No sort is needed: drop each stem that covers a stronger term, then drop all terms the remaining stems cover.
    """
    stems = candidates.selectExpr("term AS stem", "strength AS stem_strength")
    term_stems = candidates.withColumn(
        "stem", F.explode(_generate_stems(_strip_wildcard("term"), learning))
    )
    overlaps = term_stems.filter("stem != term").join(stems, "stem")
    weaker_stems = overlaps.filter("strength > stem_strength").select("stem")
    subsumed_terms = overlaps.join(weaker_stems, "stem", "left_anti").select("term")
    return candidates.join(subsumed_terms.union(weaker_stems), "term", "left_anti")


def _find_cooccurring_terms(
    terms: DataFrame, matched_words: DataFrame, examples: DataFrame
) -> DataFrame:
    """Find terms that almost always co-occur with the same stronger term, as in heavily duplicated text.

    Terms are paired only with the strongest term (``leader``) of each toxic text, avoiding an all-pairs comparison.
    """

    def extract_words(texts: list[str]) -> list[list[list[str]]]:
        return [list(map(list, NormalizedTexts(texts).vocabularies()))]

    toxic_texts = map_texts(
        examples.filter("label = 1"), extract_words, "words array<string>", "family"
    )
    occurrences = toxic_texts.select("family", F.explode("words").alias("word")).join(
        matched_words, "word"
    )
    text_terms = occurrences.select("family", "term", "strength").distinct()
    with_top_term = text_terms.withColumn(
        "leader", F.max("strength").over(Window.partitionBy("family"))["term"]
    )
    pair_counts = (
        with_top_term.filter("term != leader")
        .groupBy("term", "leader")
        .agg(F.count("*").alias("texts"))
    )
    return pair_counts.join(terms, "term").filter(
        F.col("texts") >= _COOCCURRENCE_THRESHOLD * (F.col("toxic") + 1)
    )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit bias and slope with Platt scaling. Label smoothing keeps them finite on separable data."""
    density_fn = lexicon.densities()
    table = map_texts(
        examples, lambda texts: [density_fn(texts)], "density double", "label"
    ).toArrow()
    table = table.sort_by([("density", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    features = np.column_stack(
        [np.ones(len(labels)), np.sqrt(table["density"].to_numpy())]
    )
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        # Halve the Newton step to avoid overshooting when the labels are nearly separable.
        weights += (
            np.linalg.lstsq(hessian, features.T @ (targets - probabilities))[0] / 2
        )
    return replace(
        lexicon, bias=min(float(weights[0]), 0.0), slope=max(float(weights[1]), 0.0)
    )
