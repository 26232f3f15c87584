"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams are hashed into a fixed number of buckets, and each language has weights only for the buckets that
occur in its training examples. The model and optimizer state therefore scale with the n-grams seen per
language, rather than with corpus size or with languages times buckets.

Weights are trained with follow-the-regularised-leader (FTRL) using L1 and L2 penalties (McMahan et al., 2013).
Each task trains on one shard of the examples, and the shard states are averaged. Temperature scaling on a
held-out set then calibrates the predicted probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm import characters
from plumbline.llm.characters import UPPER
from plumbline.llm.sparse import SparseRows
from plumbline.llm.tasks import (
    BroadcastModel,
    collect_model_parts,
    map_texts,
    enumerate_groups,
    split_batches,
    sanitize_text,
)
from plumbline.operators.ordering import with_rank
from plumbline.runtime import drops_intermediates, get_target_parallelism, materialize

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_LETTERS_OR_SPACE = np.where(
    characters.CHAR_KINDS <= UPPER, characters.LOWER_CASE_TABLE, ord(" ")
)
_HASH_BASE = np.uint32(0x9E3779B1)
_CHARACTERS_AT_A_TIME = 1 << 19
_TEMPERATURES = np.geomspace(0.05, 20, 200)


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes lowercased n-grams of 1 to ``longest`` characters, with non-letters replaced by spaces."""

    longest: int = 3
    bucket_bits: int = 18

    def counts(self, texts: Sequence[str]) -> SparseRows:
        """Count n-grams per text and hash bucket. Large texts are processed in chunks."""
        joined = "".join(f" {text} " for text in texts)
        ends = np.cumsum([len(text) + 2 for text in texts], dtype=np.int64)
        keys, counts = np.unique(self._keys(joined, ends, 0), return_counts=True)
        for start in range(_CHARACTERS_AT_A_TIME, len(joined), _CHARACTERS_AT_A_TIME):
            chunk_keys, chunk_counts = np.unique(
                self._keys(joined, ends, start), return_counts=True
            )
            keys, inverse = np.unique(
                np.concatenate([keys, chunk_keys]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
        return SparseRows(
            len(texts), *np.divmod(keys.astype(np.int64), 1 << self.bucket_bits), counts
        )

    def _keys(self, joined: str, ends: np.ndarray, start: int) -> np.ndarray:
        """Return a packed (text index, bucket) key for each n-gram that begins in the chunk at ``start``."""
        chunk = characters.to_code_points(
            joined[start : start + _CHARACTERS_AT_A_TIME + self.longest - 1]
        )
        codes = _LETTERS_OR_SPACE.take(chunk, mode="clip")
        key_type = np.min_scalar_type((len(ends) + 1) << self.bucket_bits).type
        lengths = np.diff(np.clip(ends - start, 0, len(codes)), prepend=0)
        text_keys = np.repeat(
            np.arange(len(ends), dtype=key_type) << key_type(self.bucket_bits), lengths
        )
        hashes = np.zeros_like(codes)
        has_letter = np.zeros(len(codes), bool)
        keys = [text_keys[:0]]
        for offset in range(min(self.longest, len(codes))):
            count = min(len(codes) - offset, _CHARACTERS_AT_A_TIME)
            last_chars = slice(offset, offset + count)
            hashes = (hashes[:count] + codes[last_chars]) * _HASH_BASE
            has_letter = has_letter[:count] | (codes[last_chars] != ord(" "))
            buckets = (hashes >> (32 - self.bucket_bits)).astype(key_type, copy=False)
            keys.append(
                (text_keys[last_chars] | buckets)[
                    has_letter & (text_keys[:count] == text_keys[last_chars])
                ]
            )
        return np.concatenate(keys)


class WeightSupport(NamedTuple):
    """Sparsity pattern of the weights: each weight's language in ``labels``, each bucket's offset in ``starts``."""

    languages: int
    starts: np.ndarray
    labels: np.ndarray

    def touched_by(self, features: SparseRows) -> _ActiveFeatures:
        """Select the weights for the buckets that occur in ``features``."""
        is_active = np.zeros(len(self.starts), bool)
        bucket_to_col = np.empty(len(self.starts), np.int64)
        is_active[features.buckets] = True
        active = np.flatnonzero(is_active)
        bucket_to_col[active] = np.arange(len(active))
        entry_cols, offsets = enumerate_groups(
            self.starts[active + 1] - self.starts[active]
        )
        entries = self.starts[active][entry_cols] + offsets
        reindexed = features._replace(buckets=bucket_to_col.take(features.buckets))
        return _ActiveFeatures(
            reindexed,
            entries,
            (self.labels[entries], entry_cols),
            (self.languages, len(active)),
        )


class _ActiveFeatures(NamedTuple):
    """Features reindexed to their active buckets, with those buckets' weight indices and matrix coordinates."""

    features: SparseRows
    entries: np.ndarray
    cells: tuple[np.ndarray, np.ndarray]
    shape: tuple[int, int]

    def logits(self, weights: np.ndarray) -> np.ndarray:
        matrix = np.zeros(self.shape, np.float32)
        matrix[self.cells] = weights
        return self.features.times(matrix)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``languages`` is sorted, and ``weights`` has one value per ``support`` entry."""

    languages: tuple[str, ...]
    ngrams: NgramFeaturizer
    inverse_frequencies: np.ndarray
    support: WeightSupport
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, texts: Sequence[str]) -> SparseRows:
        """Return L2-normalized TF-IDF rows with sublinear term frequencies."""
        counts = self.ngrams.counts(texts)
        values = (
            1 + np.log(counts.values, dtype=np.float32)
        ) * self.inverse_frequencies.take(counts.buckets)
        norms = np.sqrt(np.bincount(counts.rows, values * values, counts.count))
        return counts._replace(values=values / norms[counts.rows])

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        active = self.support.touched_by(self.features(texts))
        return active.logits(self.weights[active.entries])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings.

    Up to ``max_texts_per_language`` distinct texts are sampled, and one in ``calibration_one_in`` is held out
    for temperature scaling. Each text is augmented with ``excerpts`` random spans of up to ``excerpt_words``
    words, so that the model also handles short texts. Each shard holds about ``shard_texts`` texts. ``alpha``
    and ``beta`` control the per-weight learning rates.
    """

    ngrams: NgramFeaturizer = NgramFeaturizer()
    max_texts_per_language: int = 1_000
    calibration_one_in: int = 10
    excerpts: int = 12
    excerpt_words: int = 6
    shard_texts: int = 1_000
    epochs: int = 2
    batch_texts: int = 32
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a calibrated ``score`` per row, including null ids and duplicates.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Texts are never truncated.
    An empty input produces an empty result.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def predict(texts: list[str]) -> tuple[list[str], np.ndarray]:
        local_model = broadcast_model.get()
        if not local_model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = np.exp(
            _log_softmax(local_model.logits(texts) / local_model.temperature)
        )
        has_letter = np.array([bool(_LETTER.search(text)) for text in texts])
        predictions = np.where(has_letter, probs.argmax(axis=1), -1)
        names = (*local_model.languages, UNDETERMINED)
        return [names[index] for index in predictions], probs.max(axis=1) * has_letter

    return map_texts(docs, predict, "lang_pred string, score double")


@drops_intermediates()
def fit_languages(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of ``docs``, ignoring rows with no language or no letters.

    Document frequencies are computed over all valid rows, while weights are trained on a bounded sample per
    language. Any number of languages is supported, as long as the model fits in a ``BroadcastModel``.
    """
    valid_docs = docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    valid_docs = valid_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER.pattern)
    )
    count_exprs = F.count("*").alias("rows"), F.approx_count_distinct("text").alias(
        "size"
    )
    lang_stats = collect_model_parts(
        valid_docs.groupBy("lang").agg(*count_exprs)
    ).sort_by("lang")
    doc_freqs = _compute_document_frequencies(valid_docs, training.ngrams)
    idf = 1 + np.log(
        (1 + lang_stats["rows"].to_numpy().sum()) / (1 + doc_freqs), dtype=np.float32
    )

    sample = materialize(_sample_examples(valid_docs, lang_stats, training))
    examples = sample.filter("NOT calibrates")
    languages = tuple(lang_stats["lang"].to_pylist())
    support = _build_support(examples, len(languages), training.ngrams)
    num_shards = math.ceil(examples.count() / training.shard_texts)
    optimizer = FtrlOptimizer(
        training, support, *np.zeros((2, len(support.labels)), np.float32)
    )
    model = LanguageModel(languages, training.ngrams, idf, support, optimizer.sums)
    for epoch in range(training.epochs if num_shards else 0):
        optimizer = _train_sharded_epoch(optimizer, model, examples, num_shards, epoch)
    model = replace(model, weights=optimizer.weights(slice(None)))
    return replace(
        model, temperature=_fit_temperature(model, sample.filter("calibrates"))
    )


@dataclass
class FtrlOptimizer:
    """FTRL-Proximal state: the adjusted gradient sum and the sum of squared gradients for each weight."""

    training: TrainingConfig
    support: WeightSupport
    sums: np.ndarray
    squares: np.ndarray

    def weights(self, entries: np.ndarray | slice) -> np.ndarray:
        """Compute the weights in closed form. The L1 penalty sets uninformative n-grams to exactly zero."""
        sums, config = self.sums[entries], self.training
        thresholded = np.sign(sums) * np.maximum(np.abs(sums) - config.l1, 0)
        return -thresholded / (
            (config.beta + np.sqrt(self.squares[entries])) / config.alpha + config.l2
        )

    def learn(self, features: SparseRows, labels: Sequence[int]) -> None:
        """Run one mini-batch step, updating only the weights of the buckets that occur in the batch."""
        active = self.support.touched_by(features)
        weights = self.weights(active.entries)
        errors = np.exp(_log_softmax(active.logits(weights)))
        errors[np.arange(features.count), labels] -= 1
        gradients = active.features.slopes(errors, active.shape[1])[active.cells]
        old_squares = self.squares[active.entries]
        self.squares[active.entries] = new_squares = old_squares + gradients**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.training.alpha
        self.sums[active.entries] += gradients - sigma * weights


def _compute_document_frequencies(
    docs: DataFrame, ngrams: NgramFeaturizer
) -> np.ndarray:
    num_buckets = 1 << ngrams.bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(doc_counts, ngrams.counts(batch["text"].to_pylist()).buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), num_buckets
    )


def _sample_examples(
    docs: DataFrame, lang_stats: pa.Table, training: TrainingConfig
) -> DataFrame:
    """Sample examples with their ``label``, ``text``, per-language ``rank`` and ``calibrates`` holdout flag.

    Texts are downsampled by hash before any shuffle. The sampling rate is based on each language's distinct
    text count, so that a heavily duplicated text does not reduce the sample of the others.
    """
    labels = lang_stats.append_column("label", pa.array(np.arange(len(lang_stats))))
    labelled = docs.join(F.broadcast(docs.sparkSession.createDataFrame(labels)), "lang")
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    downsampled = hashed.filter(
        F.pmod("draw", "size") < training.max_texts_per_language
    )
    ranked = with_rank(
        downsampled.select("label", "draw", "text").distinct(),
        ["label"],
        ["draw"],
        "rank",
    )
    sampled = ranked.filter(F.col("rank") <= training.max_texts_per_language)
    return sampled.withColumn(
        "calibrates", F.col("rank") % training.calibration_one_in == 0
    )


def _build_support(
    examples: DataFrame, num_languages: int, ngrams: NgramFeaturizer
) -> WeightSupport:
    def encode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            counts = ngrams.counts(batch["text"].to_pylist())
            pair_keys = (
                counts.buckets * num_languages + batch["label"].to_numpy()[counts.rows]
            )
            yield pa.record_batch({"pair": np.unique(pair_keys)})

    pairs = np.sort(
        collect_model_parts(
            examples.mapInArrow(encode_pairs, "pair bigint").distinct()
        )["pair"].to_numpy()
    )
    starts = np.searchsorted(
        pairs, np.arange((1 << ngrams.bucket_bits) + 1) * num_languages
    )
    return WeightSupport(
        num_languages, starts, (pairs % num_languages).astype(np.int32)
    )


def _train_sharded_epoch(
    optimizer: FtrlOptimizer,
    model: LanguageModel,
    examples: DataFrame,
    num_shards: int,
    epoch: int,
) -> FtrlOptimizer:
    training = optimizer.training
    broadcast_state = BroadcastModel(examples.sparkSession, (optimizer, model))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial, local_model = broadcast_state.get()
        local_optimizer = FtrlOptimizer(
            training, initial.support, initial.sums.copy(), initial.squares.copy()
        )
        rng = np.random.default_rng([epoch, shard["shard"][0].as_py()])
        augmented = list(_augment_with_excerpts(shard, training, rng))
        for batch in batched(rng.permutation(len(augmented)), training.batch_texts):
            texts, labels = zip(*(augmented[index] for index in batch))
            local_optimizer.learn(local_model.features(texts), list(labels))
        sum_deltas = local_optimizer.sums - initial.sums
        square_deltas = local_optimizer.squares - initial.squares
        changed = np.flatnonzero(sum_deltas)
        return pa.table(
            {
                "weight": changed,
                "sums": sum_deltas[changed],
                "squares": square_deltas[changed],
            }
        )

    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("draw", F.lit(epoch)), num_shards)
    )
    grouped = sharded.repartition(
        get_target_parallelism(examples.sparkSession), "shard"
    ).groupBy("shard")
    deltas = grouped.applyInArrow(
        train_shard, "weight bigint, sums float, squares float"
    )
    mean_deltas = (
        deltas.groupBy("weight").agg(F.avg("sums"), F.avg("squares")).toArrow()
    )
    state = np.stack([optimizer.sums, optimizer.squares])
    state[:, mean_deltas[0].to_numpy()] += [
        mean_deltas[1].to_numpy(),
        mean_deltas[2].to_numpy(),
    ]
    return FtrlOptimizer(training, optimizer.support, *state)


def _augment_with_excerpts(
    shard: pa.Table, training: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple]:
    shard = shard.sort_by([("label", "ascending"), ("rank", "ascending")])
    for text, label in zip(shard["text"].to_pylist(), shard["label"].to_pylist()):
        yield text, label
        words = text.split()
        starts = rng.integers(len(words), size=training.excerpts)
        for start, size in zip(
            starts, rng.integers(training.excerpt_words, size=training.excerpts) + 1
        ):
            yield " ".join(words[start : start + size]), label


def _fit_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises log-loss on ``holdout``.

    Labels are smoothed with one pseudo-example; otherwise an error-free holdout would cause overconfidence.
    """
    broadcast_model = BroadcastModel(holdout.sparkSession, model)
    count = holdout.count()
    num_classes = len(model.languages)
    if not count:
        return 1.0

    def score_temperatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            logits = broadcast_model.get().logits(batch["text"].to_pylist())
            targets = (
                batch["label"].to_numpy()[:, None] == np.arange(num_classes)
            ) * count + 1 / num_classes
            log_likelihoods = [
                np.sum(targets * _log_softmax(logits / temperature))
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch(
                {"temperature": _TEMPERATURES, "fit": log_likelihoods}
            )

    scores = (
        holdout.mapInArrow(score_temperatures, "temperature double, fit double")
        .groupBy("temperature")
        .sum("fit")
    )
    return max((score, temperature) for temperature, score in scores.collect())[1]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
