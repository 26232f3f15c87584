"""Unit and holdout tests for the quality, toxicity and language classifiers. Insults and spam are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace
from itertools import batched, product
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from plumbline.llm import language, quality, queries, toxicity
from plumbline.llm.additive import BoostingConfig, fit_additive_model
from plumbline.llm.examples import sample_labelled_texts
from plumbline.llm.lexicon import TermMatcher
from plumbline.llm.toxicity import Lexicon
from tests.llm.corpus import (
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal, collect_rows

TERMS = ["idiot", "loser", "worthless", "trash", "shut up", "crétin*", "sos"]
LANGUAGE_SYLLABLES = {
    "aa": "ka ki ko ta ti".split(),
    "bb": "schö zü ber ung ach".split(),
    "cc": "ни ка по ст во".split(),
}


def held_out(
    predictions_df: DataFrame, labels_path: str, num_folds: int, holdout_fold: int
) -> pd.DataFrame:
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert predictions_pdf.score.between(0, 1).all()
    assert predictions_pdf.held_out.tolist() == [
        crc32(str(doc_id).encode()) % num_folds == holdout_fold
        for doc_id in predictions_pdf.doc_id
    ]
    return predictions_pdf[predictions_pdf.held_out].merge(
        pd.read_parquet(labels_path), on="doc_id"
    )


def test_sampling_respects_max_examples_and_skips_unlabelled_documents(spark):
    docs_df = documents(
        spark, [(1, None), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_test_df(
        spark,
        "doc_id bigint, good int",
        [(1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
    )
    assert_rows_equal(
        sample_labelled_texts(docs_df, labels_df, "good"), [(0, ""), (1, "b")]
    )
    assert (
        sample_labelled_texts(docs_df, labels_df, "good", max_examples=1).count() == 1
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).standard_normal((3_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:2_000], labels[:2_000], BoostingConfig(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            main_effects_model.probabilities(features[2_000:]).round() == labels[2_000:]
        )
        < 0.6
    )
    assert (
        np.mean(
            pairwise_model.probabilities(features[2_000:]).round() == labels[2_000:]
        )
        > 0.9
    )


def test_lookup_table_scores_match_reference_boosted_trees():
    rng = np.random.default_rng(2)
    features = rng.integers(6, size=(300, 2)).astype(float)
    labels = (rng.random(300) < (1 + features[:, 0] * (features[:, 1] > 2)) / 7).astype(
        int
    )
    log_odds = np.full(300, math.log((labels.sum() + 1) / (301 - labels.sum())))

    def split_into_leaves(
        node_mask: np.ndarray, feature_indices: tuple, depth: int
    ) -> list[np.ndarray]:
        left_masks = [
            features[:, index] <= threshold
            for index in feature_indices
            for threshold in range(5)
        ] * (depth > 0)
        candidate_splits = [
            [node_mask],
            *(
                [node_mask & left_mask, node_mask & ~left_mask]
                for left_mask in left_masks
            ),
        ]
        best_split = max(
            candidate_splits,
            key=lambda split: sum(
                residuals[child].sum() * compute_leaf_value(child) for child in split
            ),
        )
        return (
            best_split
            if len(best_split) == 1
            else sum(
                (
                    split_into_leaves(child, feature_indices, depth - 1)
                    for child in best_split
                ),
                [],
            )
        )

    def compute_leaf_value(leaf_mask: np.ndarray) -> float:
        return residuals[leaf_mask].sum() / (hessians[leaf_mask].sum() + 1)

    for feature_indices in [(0,), (1,)] * 5 + [(0, 1)] * 5:
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        for leaf_mask in split_into_leaves(np.ones(300, bool), feature_indices, 2):
            log_odds[leaf_mask] += 0.3 * compute_leaf_value(leaf_mask)
    model = fit_additive_model(
        features, labels, BoostingConfig(cycles=5, learning_rate=0.3)
    )
    np.testing.assert_allclose(
        model.probabilities(features), 1 / (1 + np.exp(-log_odds))
    )


def test_text_features_match_expected_values():
    features = quality.compute_text_features(["", "Go go go 42!\nGo go go 42!", "42!"])
    assert not any(values[0] for values in features.values())
    expected = {
        "words": 8,
        "words_per_line": 4,
        "digit_share": 4 / 18,
        "capital_share": 2 / 12,
    }
    expected |= {
        "repeated_words": 6 / 8,
        "stuttered_words": 4 / 8,
        "repeated_lines": 1 / 2,
    }
    assert {name: features[name][1] for name in expected} == expected
    assert features["stuttered_words"][2] == 0


def test_quality_accuracy_on_holdout_set(spark, small_data):
    holdout_pdf = held_out(
        queries.quality_scores(spark, small_data), f"{small_data}/labels.parquet", 3, 1
    )
    assert (
        len(holdout_pdf) > 100
        and (holdout_pdf.predicted == holdout_pdf.quality).mean() >= 0.97
    )


def test_quality_model_scores_edge_case_documents(spark):
    examples = [
        *((1, generate_prose(n, 20 + n)) for n in range(60)),
        *((0, "BUY!!! " * n) for n in range(1, 60)),
    ]
    model = quality.fit_quality_model(
        create_test_df(spark, "label int, text string", examples)
    )
    docs_df = documents(spark, [*build_edge_case_documents(), (50, "WIN!!! " * 9_000)])
    scores = dict(collect_rows(docs_df.select("doc_id", quality.quality_score(model))))
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert scores[50] < 0.5 < min(scores[None], scores[99])
    high_quality_rows = [row for row in collect_rows(docs_df) if scores[row[0]] >= 0.5]
    assert_rows_equal(quality.drop_low_quality(docs_df, model), high_quality_rows)


def test_filters_keep_all_documents_with_empty_training_set(spark):
    empty_df = create_test_df(spark, "label int, text string", [])
    docs_df = documents(spark, [(1, None), (2, "a")])
    model = quality.fit_quality_model(empty_df)
    lexicon = toxicity.fit_lexicon(empty_df)
    assert (
        toxicity.drop_toxic(quality.drop_low_quality(docs_df, model), lexicon).count()
        == 2
    )
    assert toxicity.drop_toxic(
        quality.drop_low_quality(documents(spark, []), model), lexicon
    ).isEmpty()


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!!! idiot", ["idiot", "idiot"]),
        ("1d10t, 1o5er and worthle$$", ["idiot", "loser", "worthless"]),
        ("\u0456d\u0456\u043et \uff4c\uff4f\uff53\uff45\uff52", ["idiot", "loser"]),
        ("id\u200bi\u00ador? id\u200bio\u0336t, l\u00f6s\u00e9r", ["idiot", "loser"]),
        ("idiotic closer, 505", []),
        ("shut...\n  UP", ["shut up"]),
        ("a trash can is not trash", ["trash"]),
        ("CRE\u0301TINS cretins", ["crétin*"]),
        ("", []),
    ],
)
def test_term_matcher_finds_obfuscated_terms(text, found):
    matches = TermMatcher(TERMS, toxicity.EXCEPTION_PHRASES).find(["shut", text, "can"])
    assert [TERMS[term_index] for term_index in matches.terms] == found
    assert set(matches.texts) <= {1}


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"sS5$oO0\u043et7il1! ,\n", "sot", " to ", "oil"]),
            max_size=14,
        )
    )
)
def test_term_matcher_agrees_with_brute_force_search(fragment_lists):
    terms = ["sot", "so*", "to sot", "oil", "s"]
    exceptions = ["sot to", "soi*"]
    texts = list(map("".join, fragment_lists))
    leetspeak_table = str.maketrans("5$071!l", "ssotiii")

    def find_spans(term: str, text: str) -> list[range]:
        normalized_text = re.sub(
            "[ ,\n]+", " ", f" {text} ".lower().replace("\u043e", "o")
        )
        normalized_term = term.rstrip("*").translate(leetspeak_table)
        return [
            range(start, end)
            for start, end in enumerate(
                range(len(normalized_term), len(normalized_text))
            )
            if normalized_text[start:end].translate(leetspeak_table) == normalized_term
            and re.search("[a-z]", normalized_text[start:end])
            and normalized_text[start - 1] in " !$"
            and (term.endswith("*") or normalized_text[end] in " !$")
        ]

    expected = [
        (text_index, term_index)
        for (text_index, text), (term_index, term) in product(
            enumerate(texts), enumerate(terms)
        )
        for span in find_spans(term, text)
        if not any(
            set(span) <= set(exception_span)
            for phrase in exceptions
            for exception_span in find_spans(phrase, text)
        )
    ]
    matches = TermMatcher(terms, exceptions).find(texts)
    assert sorted(zip(matches.texts.tolist(), matches.terms.tolist())) == expected


def test_toxicity_is_relative_to_length(spark):
    toxic_rows = [
        (50, "you idiot, you loser"),
        (51, generate_prose(1, 60_000) + " idiot" * 600),
    ]
    non_toxic_rows = [
        *build_edge_case_documents(),
        (52, f"{generate_prose(1, 2_000)} idiot, loser"),
    ]
    lexicon = Lexicon({"idiot": 1.0, "loser": 0.5})
    assert_rows_equal(
        toxicity.drop_toxic(documents(spark, toxic_rows + non_toxic_rows), lexicon),
        collect_rows(documents(spark, non_toxic_rows)),
    )


def test_fit_lexicon_learns_stems_and_ignores_terms_specific_to_near_duplicates(spark):
    non_toxic_rows = [
        (0, f"{generate_prose(n, 40)} {'zorgx' * (n % 20 == 0)}") for n in range(200)
    ]
    toxic_rows = [
        (1, f"{generate_prose(n, 40)} zorg{'abcdef'[n % 6]} zorg{'ghjk'[n % 4]}")
        for n in range(200, 230)
    ]
    near_duplicates = [(1, f"quux zorga {generate_prose(n, 3)}") for n in range(25)]
    near_duplicates += [(1, f"xyzzy {generate_prose(7, 200)} {n}") for n in range(12)]
    lexicon = toxicity.fit_lexicon(
        create_test_df(
            spark,
            "label int, text string",
            non_toxic_rows + toxic_rows + near_duplicates,
        )
    )
    assert list(lexicon.weights) == ["zorg*"] and "zorgx" in lexicon.exceptions
    filtered_df = toxicity.drop_toxic(
        documents(spark, [(1, "Z0RGZ and zorgy"), (2, "zorgx quux zorgx")]), lexicon
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(2,)])


def test_fit_lexicon_learns_thousands_of_terms_and_exceptions_despite_obfuscation(
    spark,
):
    rng = Random(4)
    stems = rng.sample(
        list(map("".join, product("bcdfghjkmnpqrvwxz", repeat=3))), 2_500
    )
    toxic_words = [
        f"{stem}{suffix}"
        for stem in stems
        for suffix in map("".join, product("aeou", "bcdf"))
    ]
    toxic_words += ["u5ele$$", "USELESS!", "us3l3ss", "useless", "use1ess"] * 3
    non_toxic_words = [f"{stem}y" for stem in stems] * 5
    filler_words = [f"y{generate_prose(n, 1).strip('.,')}" for n in range(400)]
    examples = [
        (label, " ".join([*words, *rng.sample(filler_words, 0 if label else 150)]))
        for label, word_pool, batch_size in (
            (1, toxic_words, 8),
            (0, non_toxic_words, 5),
        )
        for words in batched(rng.sample(word_pool, len(word_pool)), batch_size)
    ]
    lexicon = toxicity.fit_lexicon(
        create_test_df(spark, "label int, text string", examples)
    )
    assert set(lexicon.weights) == {"useless", *(f"{stem}*" for stem in stems)}
    assert set(lexicon.exceptions) >= set(non_toxic_words)


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, small_data):
    holdout_pdf = held_out(
        queries.toxicity_scores(spark, small_data), f"{small_data}/labels.parquet", 3, 1
    )
    assert (
        holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() >= 0.8
        and holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() <= 0.01
    )


def test_language_accuracy_and_calibration_on_holdout_set(spark, small_data):
    holdout_pdf = held_out(
        queries.document_languages(spark, small_data),
        f"{small_data}/documents.parquet",
        4,
        2,
    )
    accuracy = (holdout_pdf.lang_pred == holdout_pdf.lang).mean()
    assert (
        len(holdout_pdf) > 200
        and accuracy >= 0.98
        and abs(holdout_pdf.score.mean() - accuracy) < 0.05
    )


def test_sparse_model_identifies_languages_of_edge_case_documents(spark):
    examples = [
        (generate_prose(n, 30, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(30)
    ]
    examples += [(None, "dd"), ("123", "dd"), ("ka ki", None), examples[0]]
    model = language.fit_languages(
        create_test_df(spark, "text string, lang string", examples),
        language.TrainingConfig(l1=0.3),
    )
    assert model.languages == ("aa", "bb", "cc") and model.temperature != 1
    num_seen_features = np.count_nonzero(
        model.inverse_frequencies < model.inverse_frequencies.max()
    )
    assert (
        0
        < np.count_nonzero(model.weights)
        < len(model.weights)
        < 0.8 * len(model.languages) * num_seen_features
    )

    rows = [(1, None), (2, ""), (3, "12 ?!"), (None, "Kato"), (4, "ПОСТ"), (4, "ПОСТ")]
    docs_df = documents(
        spark, [*rows, (5, generate_prose(9, 60_000, LANGUAGE_SYLLABLES["bb"]))]
    )
    predictions_df = language.identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "aa"),
        (4, "cc"),
        (4, "cc"),
        (5, "bb"),
    ]
    assert_rows_equal(predictions_df, [(*row, row[1] != "und") for row in expected])


def test_sparse_training_matches_dense_tf_idf_and_ftrl_reference(spark):
    examples = [
        (generate_prose(n, 6, syllables), label)
        for n in range(6)
        for label, syllables in enumerate(LANGUAGE_SYLLABLES.values())
    ]
    examples += [("kato über", 0), ("ach ка", 1)]
    config = language.TrainingConfig(
        language.NgramFeaturizer(bucket_bits=22), epochs=0, l1=0.05
    )
    model = language.fit_languages(
        create_test_df(spark, "text string, lang int", examples), config
    )
    optimizer = language.FtrlOptimizer(
        config, model.support, *np.zeros((2, len(model.weights)))
    )

    padded_texts = [re.sub(r"\W", " ", f" {text.lower()} ") for text, _ in examples]
    ngram_counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 1 - n))
        for text in padded_texts
    ]
    vocabulary = sorted(
        {ngram for counts in ngram_counts for ngram in counts if ngram.strip()}
    )
    tf = np.array([[counts[ngram] for ngram in vocabulary] for counts in ngram_counts])
    idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
    tf_idf = (tf > 0) * (1 + np.log(np.maximum(tf, 1))) * idf
    tf_idf /= np.linalg.norm(tf_idf, axis=1, keepdims=True)
    targets = np.eye(3)[[label for _, label in examples]]
    support_mask, (linear_accum, squared_accum, weights) = targets.T @ tf > 0, np.zeros(
        (3, 3, len(vocabulary))
    )
    for batch in map(list, batched(range(len(examples)), 4)):
        exp_logits = np.exp(tf_idf[batch] @ weights.T)
        gradients = support_mask * (
            (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]).T
            @ tf_idf[batch]
        )
        linear_accum += (
            gradients
            - (np.sqrt(squared_accum + gradients**2) - np.sqrt(squared_accum))
            / config.alpha
            * weights
        )
        squared_accum += gradients**2
        denominator = (config.beta + np.sqrt(squared_accum)) / config.alpha + config.l2
        weights = np.where(
            np.abs(linear_accum) > config.l1,
            (np.sign(linear_accum) * config.l1 - linear_accum) / denominator,
            0,
        )
        texts, labels = zip(*(examples[i] for i in batch))
        optimizer.learn(model.features(texts), list(labels))

    actual_logits = replace(model, weights=optimizer.weights(slice(None))).logits(
        [text for text, _ in examples]
    )
    np.testing.assert_allclose(actual_logits, tf_idf @ weights.T, atol=1e-4)


def test_learns_250_languages_with_sparse_weights(spark):
    all_syllables = list(
        map("".join, product("bcdfghjklmnprstvwz", "aeiouyäöéè", ["", "n", "r"]))
    )
    syllables_by_lang = {
        f"{lang_id:03}": Random(lang_id).sample(all_syllables, 8)
        for lang_id in range(250)
    }
    examples = [
        (generate_prose(n, 20, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(10)
    ]
    train_df = create_test_df(spark, "text string, lang string", examples)
    model = language.fit_languages(train_df, language.TrainingConfig(excerpts=1))
    assert (
        model.languages == tuple(syllables_by_lang) and len(model.weights) < 250 * 300
    )

    holdout_df = documents(
        spark,
        [
            (int(lang), generate_prose(99, 20, syllables))
            for lang, syllables in syllables_by_lang.items()
        ],
    )
    predictions_df = language.identify_languages(holdout_df, model).drop("score")
    assert_rows_equal(predictions_df, [(int(lang), lang) for lang in syllables_by_lang])


def test_learns_language_dominated_by_duplicate_examples(spark):
    examples = [
        (generate_prose(n, 30, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(10)
    ]
    train_df = create_test_df(
        spark, "text string, lang string", examples + [("zzz", "cc")] * 20_000
    )
    model = language.fit_languages(
        train_df, language.TrainingConfig(max_texts_per_language=20, epochs=1)
    )
    logits = model.logits([generate_prose(99, 30, LANGUAGE_SYLLABLES["cc"])])[0]
    assert logits[2] > max(logits[:2]) + 1


def test_language_is_undetermined_with_empty_training_set(spark):
    model = language.fit_languages(
        create_test_df(spark, "text string, lang string", [])
    )
    assert_rows_equal(
        language.identify_languages(documents(spark, [(1, "word")]), model),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(language.identify_languages(documents(spark, []), model), [])
